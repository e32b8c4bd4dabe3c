"""Plain-Python, one-request-at-a-time versions of the log jobs, used as test references.

They follow the written rules literally (a loop in arrival order holding a
dict of state) and share no code with the Spark jobs.
"""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import re

WS = " \t\n\x0b\x0c\r"
HEX_WALLET = re.compile(r"(?:0x)?([0-9a-fA-F]{40})")
WHOLE_TEXT = re.compile(r"[" + re.escape(WS) + r"]*[+-]?[0-9]+[" + re.escape(WS) + r"]*")
EMAIL = re.compile(r"[^@\s]+@(?:[^\W_]|[0-9-])+(?:\.(?:[^\W_]|[0-9-])+)*\.[^\W\d_]{2,}")


def load(body):
    try:
        v = json.loads(body, parse_float=decimal.Decimal)
    except (ValueError, TypeError):
        return None
    return v


def get(obj, key):
    return obj.get(key, None) if isinstance(obj, dict) else None


def missing(v, containers=True):
    if v is None:
        return True
    if isinstance(v, bool):
        return not v
    if isinstance(v, (int, decimal.Decimal, float)):
        return v == 0
    if isinstance(v, str):
        return v == ""
    if containers and isinstance(v, (list, dict)):
        return len(v) == 0
    return False


def whole(v, bits):
    if isinstance(v, bool):
        n = int(v)
    elif isinstance(v, int):
        n = v
    elif isinstance(v, decimal.Decimal):
        if not v.is_finite():
            return None
        n = int(v)
    elif isinstance(v, float):
        if not math.isfinite(v):
            return None
        n = int(v)
    elif isinstance(v, str) and WHOLE_TEXT.fullmatch(v):
        n = int(v.strip(WS))
    else:
        return None
    lo, hi = -(1 << (bits - 1)), (1 << (bits - 1)) - 1
    return n if lo <= n <= hi else None


def positive_state(v, bits):
    if missing(v):
        return "missing", None
    n = whole(v, bits)
    if n is None or n <= 0:
        return "invalid", None
    return "ok", n


def wallet_state(v, containers):
    if missing(v, containers):
        return "missing", None
    if isinstance(v, str):
        m = HEX_WALLET.fullmatch(v)
        if m:
            return "ok", "0x" + m.group(1).lower()
    return "invalid", None


def distinct_by_seq(rows):
    seen = {}
    for r in rows:
        seen.setdefault(r["seq"], r)
    return [seen[k] for k in sorted(seen)]


# ------------------------------------------------------------------ lifecycle

def parse_event(r):
    v = load(r["body"])
    id_state, order_id = positive_state(get(v, "id"), 64)
    address_state, wallet = wallet_state(get(v, "address"), containers=False)
    return dict(seq=r["seq"], ts=r["ts"], email=r["email"], action=r["action"], id_state=id_state,
                order_id=order_id, address_state=address_state, wallet=wallet)


def initial_state(orders, escrow):
    esc = {e["order_id"]: e for e in escrow}
    state = {}
    for o in orders:
        e = esc.get(o["order_id"], {})
        state[o["order_id"]] = dict(status=o["status"], paid=bool(e.get("paid") or False),
                                    cust=(e.get("customer_address") or "").lower() or None,
                                    amount=e.get("amount"), courier=e.get("courier_address"),
                                    price=o["price"], customer_address=e.get("customer_address"))
    return state


def step(state, ev):
    """Apply one parsed event to ``state``; return its error (None when accepted)."""
    if ev["id_state"] == "missing":
        return "Missing order id."
    if ev["id_state"] == "invalid" or ev["order_id"] not in state:
        return "Invalid order id."
    s = state[ev["order_id"]]
    match = ev["wallet"] is not None and ev["wallet"] == s["cust"]
    if ev["action"] == "pay":
        if s["status"] != "CREATED":
            return "Invalid order id."
        if not match:
            return "Invalid customer account."
        if s["paid"]:
            return "Transfer already complete."
        s["paid"] = True
        s["amount"] = int(math.floor(s["price"]))
        return None
    if ev["action"] == "pick_up":
        if s["status"] != "CREATED":
            return "Invalid order id."
        if ev["address_state"] == "missing":
            return "Missing address."
        if ev["address_state"] == "invalid":
            return "Invalid address."
        if not s["paid"]:
            return "Transfer not complete."
        s["status"] = "PENDING"
        s["courier"] = ev["wallet"]
        return None
    if ev["action"] == "deliver":
        if s["status"] != "PENDING":
            return "Invalid order id."
        if not match:
            return "Invalid customer account."
        s["status"] = "COMPLETE"
        return None
    return "Invalid order id."


def apply_events(requests, orders, escrow):
    state = initial_state(orders, escrow)
    events = [parse_event(r) for r in distinct_by_seq(requests) if r["action"] in ("pay", "pick_up", "deliver")]
    out = []
    for ev in events:
        out.append((ev["seq"], ev["order_id"], ev["action"], step(state, ev)))
    return out, state


# ------------------------------------------------------------------ intake

def parse_order(r):
    v = load(r["body"])
    reqs = get(v, "requests")
    items = reqs if isinstance(reqs, list) and len(reqs) > 0 else None
    address_state, wallet = wallet_state(get(v, "address"), containers=True)
    parsed = []
    for i, item in enumerate(items or []):
        id_state, pid = positive_state(get(item, "id"), 64)
        q_state, qty = positive_state(get(item, "quantity"), 32)
        parsed.append(dict(item_no=i, id_state=id_state, product_id=pid, quantity_state=q_state, quantity=qty))
    return items is not None, parsed, address_state, wallet


def validate_order(r, prices):
    has_items, items, address_state, wallet = parse_order(r)
    if not has_items:
        return "Field requests is missing.", None
    for it in items:
        i = it["item_no"]
        if it["id_state"] == "missing":
            return f"Product id is missing for request number {i}.", None
        if it["quantity_state"] == "missing":
            return f"Product quantity is missing for request number {i}.", None
        if it["id_state"] == "invalid":
            return f"Invalid product id for request number {i}.", None
        if it["quantity_state"] == "invalid":
            return f"Invalid product quantity for request number {i}.", None
        if it["product_id"] not in prices:
            return f"Invalid product for request number {i}.", None
    if address_state == "missing":
        return "Field address is missing.", None
    if address_state == "invalid":
        return "Invalid address.", None
    total = sum(prices[it["product_id"]] * it["quantity"] for it in items)
    return None, total


# ------------------------------------------------------------------ catalog

def csv_fields(value):
    if value == "":
        return []
    fields, cur, quoted, i = [], [], False, 0
    starts_quoted = False
    while i < len(value):
        ch = value[i]
        if quoted:
            if ch == '"' and i + 1 < len(value) and value[i + 1] == '"':
                cur.append('"'); i += 2; continue
            if ch == '"':
                quoted = False; i += 1; continue
            cur.append(ch)
        elif ch == '"' and not cur and not starts_quoted:
            quoted = True; starts_quoted = True
        elif ch == ",":
            fields.append("".join(cur)); cur = []; starts_quoted = False
        else:
            cur.append(ch)
        i += 1
    fields.append("".join(cur))
    return fields


NUMBER = re.compile(r"[" + re.escape(WS) + r"]*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[" + re.escape(WS) + r"]*")


def price_of(text):
    if text is None or not NUMBER.fullmatch(text):
        return None
    d = decimal.Decimal(text.strip(WS)).quantize(decimal.Decimal("0.0001"), rounding=decimal.ROUND_HALF_UP)
    if d <= 0 or d >= decimal.Decimal("1e14"):
        return None
    return d


def validate_catalog(uploads, product_names, order_key=lambda r: r["file"]):
    lines = sorted(uploads, key=lambda r: (order_key(r), r["line_no"]))
    seen = {n.lower() for n in product_names}
    out, file_error = [], {}
    for r in lines:
        f = csv_fields(r["value"])
        i = r["line_no"]
        cats = name = price = None
        if len(f) != 3:
            err = f"Incorrect number of values on line {i}."
        else:
            cats, name = f[0].split("|"), f[1]
            price = price_of(f[2])
            if price is None:
                err = f"Incorrect price on line {i}."
            elif name.lower() in seen:
                err = f"Product {name} already exists."
            else:
                err = None
            seen.add(name.lower())
        if err is not None and r["file"] not in file_error:
            file_error[r["file"]] = err
        out.append(dict(file=r["file"], line_no=i, categories=cats, name=name, price=price, error=err))
    for row in out:
        row["file_error"] = file_error.get(row["file"])
    return out


def import_catalog(checked, products, categories, order_key=lambda r: r["file"]):
    next_pid = max([p["product_id"] for p in products], default=0) + 1
    next_cid = max([c["category_id"] for c in categories], default=0) + 1
    known = {}
    for c in sorted(categories, key=lambda c: c["category_id"]):
        known.setdefault(c["name"].lower(), (c["category_id"], c["name"]))
    imported = []
    for row in sorted(checked, key=lambda r: (order_key(r), r["line_no"])):
        if row["file_error"] is not None:
            continue
        names = []
        for part in row["categories"]:
            key = part.lower()
            if key not in known:
                known[key] = (next_cid, part)
                next_cid += 1
            names.append(known[key][1])
        imported.append((next_pid, row["name"], row["price"], sorted(names)))
        next_pid += 1
    return imported


# ------------------------------------------------------------------ accounts

def registration_error(body):
    v = load(body)
    vals = {}
    for f in ("forename", "surname", "email", "password"):
        x = get(v, f)
        vals[f] = x if isinstance(x, str) else None
    for f in ("forename", "surname", "email", "password"):
        if vals[f] is None or vals[f] == "":
            return f"Field {f} is missing.", vals
    if not EMAIL.fullmatch(vals["email"]):
        return "Invalid email.", vals
    if len(vals["password"]) < 8:
        return "Invalid password.", vals
    return None, vals


def replay_accounts(requests, accounts, interleaved=True, only=None):
    """Verdicts for the account log; ``interleaved`` applies deletes and registrations in one pass."""
    existing = {a["email"].lower(): a["user_id"] for a in accounts}
    stored = dict(existing)
    next_id = max([a["user_id"] for a in accounts], default=0) + 1
    out = []
    for r in distinct_by_seq(requests):
        if only and r["action"] not in only:
            continue
        if r["action"] in ("register_customer", "register_courier"):
            err, vals = registration_error(r["body"])
            uid = None
            if err is None:
                key = vals["email"].lower()
                if key in existing:
                    err = "Email already exists."
                else:
                    uid = next_id; next_id += 1
                    existing[key] = uid
            out.append((r["seq"], r["action"], vals["email"], err, uid))
        elif r["action"] == "delete":
            if r["email"] is None:
                out.append((r["seq"], r["action"], None, "Missing Authorization Header", None)); continue
            key = r["email"].lower()
            table = existing if interleaved else stored
            if key in table:
                uid = table.pop(key)
                if interleaved is False:
                    existing.pop(key, None)
                out.append((r["seq"], r["action"], r["email"], None, uid))
            else:
                out.append((r["seq"], r["action"], r["email"], "Unknown user.", None))
    return out


# ------------------------------------------------------------------ search

def like_contains(text, term):
    pattern = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in term.lower())
    return re.search(pattern, text.lower(), re.DOTALL) is not None


def search(products, links, categories, name, category):
    cat_name = {c["category_id"]: c["name"] for c in categories}
    linked = {}
    for l in links:
        linked.setdefault(l["product_id"], []).append(l["category_id"])
    found = []
    for p in products:
        if name and not like_contains(p["name"], name):
            continue
        if category and not any(like_contains(cat_name[c], category) for c in linked.get(p["product_id"], []) if c in cat_name):
            continue
        found.append(p["product_id"])
    cats = set()
    for pid in found:
        for c in linked.get(pid, []):
            if c in cat_name and (not category or like_contains(cat_name[c], category)):
                cats.add(c)
    return found, cats


# ------------------------------------------------------------------ roles and whole-log replay


def sender_roles(accounts, user_roles, roles):
    names = {r["role_id"]: r["name"] for r in roles}
    by_user = {}
    for link in user_roles:
        if link["role_id"] in names:
            by_user.setdefault(link["user_id"], set()).add(names[link["role_id"]])
    return {a["email"].lower(): by_user.get(a["user_id"], set()) for a in accounts}


# ------------------------------------------------------------------ catalog updates and searches
