"""Catalog updates in log order, conversions, baskets and waiting orders, each against a plain one-by-one version."""

import datetime as dt
import json
import random
import re
from collections import Counter

import pytest

from storeline.functions.json_fields import parse_body
from storeline.operators import accounts, audit, buyers, conversion, lifecycle, search
from storeline.sources.tables import SCHEMAS, Store
from tests import brute_force as bf
from tests.compare import multiset_diff
from tests.conftest import data_root, rows

TIME = dt.datetime(2026, 3, 1)


def made_store(spark, **tables) -> Store:
    """A store of the given rows; every other table is empty."""
    return Store.from_frames(spark, **{name: spark.createDataFrame(tables.get(name, []), schema) for name, schema in SCHEMAS.items()})


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def shop(request, spark):
    root = data_root(request.param)
    return root, Store.open(spark, root)


def granted(root):
    return bf.sender_roles(*(rows(root, t) for t in ("accounts", "user_roles", "roles")))


def test_grams_of_texts_are_not_broadcast(spark):
    texts = spark.range(200).selectExpr("id as key", "concat('Desk lamp ', id) as text")
    found = search.pattern_matches(spark.createDataFrame([("lamp 19",), ("K L",), ("p%7",), ("desk lamp 200",)], "term string"), texts)
    assert Counter(r.term for r in found.collect()) == {"lamp 19": 11, "K L": 200, "p%7": 38}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin(\(\w+=\w+\))? \[gram#\d+\], \[gram#\d+\], Inner", plan)
    assert not re.search(r"BroadcastHashJoin \[gram#\d+\], \[gram#\d+\], Inner", plan)


def test_zero_result_searches_meet_sums_of_products(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(search, "_shelved", lambda found, sums=search._shelved: kept.append(sums(found)) or kept[0])
    asked = [("lamp", "desk"), ("LAMP", "des"), ("lamp", "bed"), ("lamp", "d"), ("sofa", ""), ("Sofa", ""), ("", "bath"), ("lamp", "")]
    requests = [(i, TIME, f"{'Aa'[i % 2]}@x", "search", json.dumps({"name": n, "category": c})) for i, (n, c) in enumerate(asked * 2)]
    store = made_store(spark, store_requests=requests, categories=[(1, "Desk"), (2, "Bed"), (3, "Bath")],
                       products=[(i, f"Lamp {i}", bf.decimal.Decimal(1)) for i in range(300)],
                       product_categories=[(i, c) for i in range(300) for c in (1, 1)])
    found = {tuple(r) for r in search.zero_result_searches(store).collect()}
    assert found == {("lamp", "bed", 2, 1), ("sofa", "", 2, 1), ("Sofa", "", 2, 1), ("", "bath", 2, 1)}
    assert {(r._name, r.shelf, r.n) for r in kept[0].collect()} == {("", 1, 300), ("lamp", 1, 300)}


def test_tasks_of_the_store_report_follow_the_order_lines(spark, monkeypatch):
    monkeypatch.setattr(audit, "SHARE", 10)
    lines = [(i, 0, 1 + i % 2, 1) for i in range(120)]
    report = audit.validate_store(made_store(spark, order_lines=lines, products=[(1, "Cup", bf.decimal.Decimal(1))]))
    assert Counter((r.table, r.rule) for r in report.collect()) == {("order_lines", "missing order"): 120, ("order_lines", "missing product"): 60}
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(order_id#\d+L, 13\), REPARTITION_BY_NUM", plan)


def test_search_conversion_stores_no_pairs(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(conversion, "saved", lambda df, purpose, save=conversion.saved: kept.append(save(df, purpose)) or kept[-1])
    order = {"requests": [{"id": i, "quantity": 1} for i in range(1, 101)], "address": "0x" + "a" * 40}
    requests = [(i, TIME, "a@x", "search", json.dumps({"name": f"cup {i}"})) for i in range(1, 101)]
    requests += [(101, TIME + dt.timedelta(hours=1), "a@x", "order", json.dumps(order))]
    store = made_store(spark, store_requests=requests, products=[(i, f"Cup {i}", bf.decimal.Decimal(1)) for i in range(1, 101)],
                       accounts=[(1, "a@x", "", "")], user_roles=[(1, 1)], roles=[(1, "customer")])
    assert {tuple(r)[2:] for r in conversion.search_conversion(store).collect()} == {(1, 1, 1.0)}
    assert sum(df.count() for df in kept) <= 100 + 2 * 100


def test_retention_has_rows_for_months_without_orders(spark):
    orders = [(i, 1, "CREATED", at, email) for i, (at, email) in enumerate([
        (dt.datetime(2026, 1, 31, 23), "A@x"), (dt.datetime(2026, 4, 1), "a@x"), (dt.datetime(2026, 4, 2), "b@x")])]
    orders = [(i, bf.decimal.Decimal(p), s, at.replace(tzinfo=dt.timezone.utc), e) for i, p, s, at, e in orders]
    found = {(str(r.cohort), r.months_after): (r.buyers, r.active) for r in buyers.buyer_retention(made_store(spark, shop_orders=orders)).collect()}
    assert found == {("2026-01-01", 0): (1, 1), ("2026-01-01", 1): (1, 0), ("2026-01-01", 2): (1, 0), ("2026-01-01", 3): (1, 1),
                     ("2026-04-01", 0): (1, 1)}
    assert buyers.buyer_retention(made_store(spark)).count() == 0


def test_stale_paid_orders(shop):
    root, store = shop
    log = bf.distinct_by_seq(rows(root, "store_requests"))
    verdicts, state = bf.apply_events(log, rows(root, "shop_orders"), rows(root, "escrow"))
    times = {r["seq"]: r["ts"] for r in log}
    paid = {r["order_id"]: r["requested_at"] for r in rows(root, "escrow_payments")}
    paid |= {order: times[seq] for seq, order, action, error in verdicts if action == "pay" and error is None}
    emails = {o["order_id"]: o["email"] for o in rows(root, "shop_orders")}
    latest = max(times.values())
    expected = [(i, emails[i], s["amount"], paid[i], (latest - paid[i]).days) for i, s in state.items()
                if s["status"] == "CREATED" and s["paid"] and i in paid and latest - paid[i] > dt.timedelta(days=7)]
    assert expected and multiset_diff(lifecycle.stale_paid_orders(store).collect(), expected) == ""


def test_accounts_after_requests(shop):
    root, store = shop
    names = {r["role_id"]: r["name"] for r in rows(root, "roles")}
    held = {(r["user_id"], names[r["role_id"]]) for r in rows(root, "user_roles") if r["role_id"] in names}
    people = {a["user_id"]: (a["email"], a["forename"], a["surname"], tuple(sorted(n for u, n in held if u == a["user_id"])))
              for a in rows(root, "accounts")}
    log = {r["seq"]: r for r in rows(root, "auth_requests")}
    for r in sorted(accounts.replay_account_requests(store).filter("error is null").collect(), key=lambda r: r.seq):
        if r.action == "delete":
            del people[r.user_id]
        else:
            body = json.loads(log[r.seq]["body"])
            people[r.user_id] = (body["email"], body["forename"], body["surname"], ("customer" if r.action == "register_customer" else "courier",))
    expected = [(i, *fields) for i, fields in people.items()]
    assert multiset_diff(accounts.accounts_after_requests(store).collect(), expected) == ""


def test_text_after_a_json_value_is_refused(spark):
    bodies = ['{"id":1}', ' {"id":1} ', '{"id":1}, "end of body"] x', '{"id":1}, 5', '{"id":1}]', '{"id":1} {"id":2}', "", None]
    found = spark.createDataFrame([(b,) for b in bodies], "body string").select(parse_body("body").isNotNull()).collect()
    assert [r[0] for r in found] == [True, True] + [False] * 6
