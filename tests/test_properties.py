"""Properties over generated stores: laws of the reports and independence from partitioning."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from storeline.operators import payouts
from storeline.sources.tables import STORED_SCHEMAS, Store

STATUSES = ["CREATED", "PENDING", "COMPLETE"]
TS = dt.datetime(2026, 1, 1)

lines_strategy = st.lists(st.tuples(st.integers(1, 6), st.integers(1, 5), st.integers(1, 400)),
                          min_size=1, max_size=40)
statuses_strategy = st.lists(st.sampled_from(STATUSES), min_size=6, max_size=6)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def store_of(spark, lines, statuses, partitions):
    products = spark.createDataFrame([(p, f"P{p}", Decimal("1.5")) for p in range(1, 5)], STORED_SCHEMAS["products"])
    orders = spark.createDataFrame([(o, Decimal("10"), s, TS, f"b{o}@example.com") for o, s in enumerate(statuses, 1)],
                                   STORED_SCHEMAS["shop_orders"])
    rows = [(o, i, p, q) for i, (o, p, q) in enumerate(lines)]
    order_lines = spark.createDataFrame(rows, STORED_SCHEMAS["order_lines"]).repartition(partitions)
    return Store.from_frames(spark, products=products, shop_orders=orders, order_lines=order_lines)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(amounts=st.lists(st.integers(0, 10**18), min_size=1, max_size=20))
def test_shares_add_up(spark, amounts):
    df = spark.createDataFrame([(a,) for a in amounts], "amount bigint")
    for r in df.select("amount", *payouts.shares("amount")).collect():
        assert r.owner_share == r.amount * 8 // 10
        assert r.courier_share == r.amount * 2 // 10
        assert r.owner_share + r.courier_share + r.remainder == r.amount
        assert r.remainder == (0 if r.amount % 5 == 0 else 1)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(0, 9))),
                     min_size=1, max_size=60),
       block=st.sampled_from([1, 3, 8, 1000]))
def test_previous_in_key_matches_a_loop(spark, rows, block):
    from storeline.functions.sequences import with_previous

    data = [(seq * 2 + 1, key, value) for seq, (key, value) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq bigint, k string, v bigint").repartition(3)
    plain = {r.seq: r.p for r in with_previous(df, "k", "seq", "v", "p", block=block).collect()}
    skipping = {r.seq: r.p for r in with_previous(df, "k", "seq", "v", "p", ignore_nulls=True, block=block).collect()}
    last, last_nonnull = {}, {}
    for seq, key, value in data:
        assert plain[seq] == (last.get(key) if key is not None else None)
        assert skipping[seq] == (last_nonnull.get(key) if key is not None else None)
        if key is not None:
            last[key] = value
            if value is not None:
                last_nonnull[key] = value
