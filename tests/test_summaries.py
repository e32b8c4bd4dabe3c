"""Approximate and summary jobs against exact answers computed in plain Python."""

import collections

import pytest

from storeline.operators import lifecycle, traffic
from storeline.sources.tables import Store
from tests import brute_force as bf
from tests.conftest import data_root, rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def shop(request, spark):
    root = data_root(request.param)
    return root, Store.open(spark, root)


def test_heavy_hitters_exact(shop):
    root, store = shop
    counts = collections.Counter(r["email"].lower() for r in bf.distinct_by_seq(rows(root, "store_requests"))
                                 if r["email"] is not None)
    n = sum(counts.values())
    got = {r.email: r.requests for r in traffic.heavy_hitter_senders(store).collect()}
    assert got == {e: c for e, c in counts.items() if c >= 0.01 * n}


def test_milestones_and_pickups(shop):
    root, store = shop
    requests = rows(root, "store_requests")
    verdicts, _ = bf.apply_events(requests, rows(root, "shop_orders"), rows(root, "escrow"))
    events = {e["seq"]: e for e in (bf.parse_event(r) for r in bf.distinct_by_seq(requests))}
    known = {o["order_id"] for o in rows(root, "shop_orders")}
    per_order = {}
    activity = collections.defaultdict(lambda: [0, 0, set()])
    for seq, order_id, action, error in sorted(verdicts):
        if order_id in known:
            m = per_order.setdefault(order_id, {"pay": None, "pick_up": None, "deliver": None, "n": 0, "bad": 0})
            m["n"] += 1
            m["bad"] += error is not None
            if error is None:
                m[action] = seq
        ev = events[seq]
        if action == "pick_up" and ev["address_state"] == "ok":
            a = activity[ev["wallet"]]
            a[0] += 1
            a[1] += error is None
            if ev["email"] is not None:
                a[2].add(ev["email"].lower())
    got = {r.order_id: (r.paid_seq, r.picked_seq, r.delivered_seq, r.events, r.rejected)
           for r in lifecycle.order_milestones(store).collect()}
    assert got == {k: (m["pay"], m["pick_up"], m["deliver"], m["n"], m["bad"]) for k, m in per_order.items()}
    got = {r.wallet: (r.attempts, r.accepted, r.senders) for r in lifecycle.courier_pickup_activity(store).collect()}
    assert got == {w: (a[0], a[1], len(a[2])) for w, a in activity.items()}
