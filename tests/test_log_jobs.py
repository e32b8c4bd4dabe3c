"""Log-driven jobs against one-request-at-a-time references on the shop tables."""

import collections
import datetime as dt

import pytest

from storeline.operators import accounts, intake, lifecycle, search
from storeline.sources.tables import Store
from tests import brute_force as bf
from tests.compare import multiset_diff
from tests.conftest import data_root, rows

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def shop(request, spark):
    root = data_root(request.param)
    return root, Store.open(spark, root)


def test_parse_order_events(shop):
    root, store = shop
    expected = [bf.parse_event(r) for r in bf.distinct_by_seq(rows(root, "store_requests"))
                if r["action"] in ("pay", "pick_up", "deliver")]
    expected = [(e["seq"], e["action"], e["id_state"], e["order_id"], e["address_state"], e["wallet"]) for e in expected]
    got = lifecycle.parse_order_events(store).select(
        "seq", "action", "id_state", "order_id", "address_state", "wallet").collect()
    assert multiset_diff(got, expected) == ""


def test_apply_order_events_and_state(shop):
    root, store = shop
    verdicts, state = bf.apply_events(rows(root, "store_requests"), rows(root, "shop_orders"), rows(root, "escrow"))
    got = lifecycle.apply_order_events(store).collect()
    assert multiset_diff(got, verdicts) == ""
    expected_state = [(k, s["status"], s["paid"], s["amount"], s["customer_address"], s["courier"])
                      for k, s in state.items()]
    assert multiset_diff(lifecycle.order_state_after_events(store).collect(), expected_state) == ""


def test_order_milestones_law(shop):
    _, store = shop
    m = lifecycle.order_milestones(store).collect()
    for r in m:
        if r.paid_seq is not None and r.picked_seq is not None:
            assert r.paid_seq < r.picked_seq
        if r.picked_seq is not None and r.delivered_seq is not None:
            assert r.picked_seq < r.delivered_seq
        assert 0 <= r.rejected <= r.events


def test_validate_orders(shop):
    root, store = shop
    prices = {p["product_id"]: p["price"] for p in rows(root, "products")}
    expected, totals = [], {}
    for r in bf.distinct_by_seq(rows(root, "store_requests")):
        if r["action"] == "order":
            err, total = bf.validate_order(r, prices)
            expected.append((r["seq"], r["email"], err))
            totals[r["seq"]] = total
    assert multiset_diff(intake.validate_orders(store).collect(), expected) == ""
    placed = intake.place_orders(store).collect()
    ids = sorted(r.order_id for r in placed)
    start = max(o["order_id"] for o in rows(root, "shop_orders")) + 1
    assert ids == list(range(start, start + len(ids)))
    assert [r.order_id for r in sorted(placed, key=lambda r: r.seq)] == ids
    for r in placed:
        assert totals[r.seq] == r.price


def test_register_delete_replay(shop):
    root, store = shop
    log, accts = rows(root, "auth_requests"), rows(root, "accounts")
    regs = bf.replay_accounts(log, accts, only={"register_customer", "register_courier"})
    got = accounts.register_accounts(store).select("seq", "email", "error", "user_id").collect()
    assert multiset_diff(got, [(s, e, err, u) for s, _, e, err, u in regs]) == ""
    dels = bf.replay_accounts(log, accts, interleaved=False, only={"delete"})
    got = accounts.delete_accounts(store).collect()
    assert multiset_diff(got, [(s, e, err, u) for s, _, e, err, u in dels]) == ""
    full = bf.replay_accounts(log, accts)
    assert multiset_diff(accounts.replay_account_requests(store).collect(), full) == ""


def test_batch_search(shop):
    root, store = shop
    products, links, cats = rows(root, "products"), rows(root, "product_categories"), rows(root, "categories")
    got = {r.seq: (r.name, r.category, r.products, r.categories) for r in search.batch_search(store).collect()}
    cache = {}
    for r in bf.distinct_by_seq(rows(root, "store_requests")):
        if r["action"] != "search":
            continue
        v = bf.load(r["body"])
        name = bf.get(v, "name") if isinstance(bf.get(v, "name"), str) else ""
        category = bf.get(v, "category") if isinstance(bf.get(v, "category"), str) else ""
        if (name, category) not in cache:
            found, found_cats = bf.search(products, links, cats, name, category)
            cache[(name, category)] = (len(found), len(found_cats))
        assert got[r["seq"]] == (name, category) + cache[(name, category)], r


def test_courier_delivery_times(shop):
    root, store = shop
    requests = rows(root, "store_requests")
    verdicts, _ = bf.apply_events(requests, rows(root, "shop_orders"), rows(root, "escrow"))
    ts = {r["seq"]: r["ts"] for r in requests}
    picked, per_courier = {}, {}
    events = {e["seq"]: e for e in (bf.parse_event(r) for r in bf.distinct_by_seq(requests))}
    for seq, order_id, action, error in sorted(verdicts):
        if error is not None:
            continue
        if action == "pick_up":
            picked[order_id] = (seq, events[seq]["wallet"])
        elif action == "deliver" and order_id in picked:
            p_seq, wallet = picked[order_id]
            hours = (ts[seq] - ts[p_seq]).total_seconds() / 3600
            per_courier.setdefault(wallet, []).append(hours)
    got = {r.wallet: (r.deliveries, round(r.mean_hours, 6), round(r.max_hours, 6))
           for r in lifecycle.courier_delivery_times(store).collect()}
    expected = {w: (len(h), round(sum(h) / len(h), 6), round(max(h), 6)) for w, h in per_courier.items()}
    assert got == expected


def test_order_history_documents(shop):
    root, store = shop
    from storeline.operators import orders as order_views

    products = {p["product_id"]: p for p in rows(root, "products")}
    cat_names = {c["category_id"]: c["name"] for c in rows(root, "categories")}
    linked = collections.defaultdict(list)
    for link in rows(root, "product_categories"):
        linked[link["product_id"]].append(cat_names[link["category_id"]])
    lines = collections.defaultdict(list)
    for line in rows(root, "order_lines"):
        lines[line["order_id"]].append(line)
    expected = []
    for o in rows(root, "shop_orders"):
        items = []
        for line in sorted(lines[o["order_id"]], key=lambda x: x["line_no"]):
            p = products.get(line["product_id"])
            items.append((p["name"] if p else None, p["price"] if p else None, line["quantity"],
                          sorted(linked.get(line["product_id"], []), key=lambda n: n.encode("utf-8"))))
        ts = o["created_at"].astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        expected.append((o["order_id"], o["email"], o["price"], o["status"], ts, items))
    got = order_views.order_history(store).collect()
    assert [r.order_id for r in got] == sorted(r.order_id for r in got)
    assert multiset_diff(got, expected) == ""


def test_wallet_audit_and_top_terms(shop):
    root, store = shop
    counts, terms = collections.Counter(), collections.Counter()
    for r in bf.distinct_by_seq(rows(root, "store_requests")):
        v = bf.load(r["body"])
        if r["action"] in ("order", "pay", "pick_up", "deliver") and isinstance(bf.get(v, "address"), str):
            counts[bf.get(v, "address")] += 1
        if r["action"] == "search" and isinstance(bf.get(v, "name"), str):
            term = bf.get(v, "name").strip(bf.WS).lower()
            if term:
                terms[term] += 1
    expected = []
    for address, n in counts.items():
        m = bf.HEX_WALLET.fullmatch(address)
        expected.append((address, m is not None, "0x" + m.group(1).lower() if m else None, n))
    assert multiset_diff(lifecycle.wallet_audit(store).collect(), expected) == ""
    top = sorted(terms.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:20]
    got = [(r.rank, r.term, r.requests) for r in search.top_search_terms(store).collect()]
    assert sorted(got) == [(i + 1, t, n) for i, (t, n) in enumerate(top)]
