"""The shop's own scenarios: catalog import, search, order intake, lifecycle, payouts, accounts.

Every store here is built from literal rows; emails, wallets and passwords
are made up for the tests.
"""

import datetime as dt
import json
from decimal import Decimal

import pytest

from storeline.operators import accounts, intake, lifecycle, payouts, search
from storeline.sources.tables import STORED_SCHEMAS, LOG_SCHEMAS, Store

TS = dt.datetime(2026, 3, 1, 12, 0, 0)
CUSTOMER = "customer@example.com"
WALLET = "0x" + "ab" * 20
COURIER = "0x" + "cd" * 20
OTHER = "0x" + "ef" * 20

BASE_CATALOG = """Category0,Product0,27.34
Category0,Product1,41.44
Category1|Category2,Product2,29.89
Category2,Product3,37.36
Category6,Product4,13.64
Category3,Product5,26.33
Category5,Product6,20.09
Category4,Product7,47.75
Category4,Product8,15.47
Category0,Product9,41.3
Category0|Category1|Category2,Product10,17.98""".split("\n")


def empty(spark, name):
    return spark.createDataFrame([], STORED_SCHEMAS.get(name) or LOG_SCHEMAS[name])


def uploads(spark, files):
    rows = [(f, i, v, TS) for f, lines in files.items() for i, v in enumerate(lines)]
    return spark.createDataFrame(rows, LOG_SCHEMAS["catalog_uploads"])


def shop(spark, **frames):
    names = list(STORED_SCHEMAS) + list(LOG_SCHEMAS)
    base = {n: empty(spark, n) for n in names}
    base["roles"] = spark.createDataFrame([(1, "customer"), (2, "owner"), (3, "courier")], STORED_SCHEMAS["roles"])
    base.update(frames)
    return Store.from_frames(spark, **base)


def requests_log(spark, rows):
    """(seq, action, body dict or text) to store_requests rows from the customer."""
    out = []
    for seq, action, body in rows:
        text = body if isinstance(body, str) else json.dumps(body)
        out.append((seq, TS, CUSTOMER, action, text))
    return spark.createDataFrame(out, LOG_SCHEMAS["store_requests"])


def accounts_frames(spark):
    accts = spark.createDataFrame([(1, "owner@example.com", "Shop", "Owner"), (2, CUSTOMER, "Ana", "Buyer"),
                                   (3, "courier@example.com", "Cody", "Rider")], STORED_SCHEMAS["accounts"])
    links = spark.createDataFrame([(1, 2), (2, 1), (3, 3)], STORED_SCHEMAS["user_roles"])
    return {"accounts": accts, "user_roles": links}


ORDERS = [
    [{"id": 1, "quantity": 2}, {"id": 2, "quantity": 3}],
    [{"id": 1, "quantity": 2}, {"id": 2, "quantity": 8}],
    [{"id": 5, "quantity": 22}, {"id": 7, "quantity": 22}],
    [{"id": 6, "quantity": 30}],
]


EVENTS = [
    (1, "pay", {}, "Missing order id."),
    (2, "pay", {"id": -1}, "Invalid order id."),
    (3, "pay", {"id": "x"}, "Invalid order id."),
    (4, "pay", {"id": 10000000000}, "Invalid order id."),
    (5, "pick_up", {"id": 1}, "Missing address."),
    (6, "pick_up", {"id": 1, "address": "aaaa"}, "Invalid address."),
    (7, "pick_up", {"id": 1, "address": COURIER}, "Transfer not complete."),
    (8, "deliver", {"id": 1, "address": WALLET}, "Invalid order id."),
    (9, "pay", {"id": 1, "address": WALLET}, None),
    (10, "pay", {"id": 1, "address": WALLET}, "Transfer already complete."),
    (11, "pick_up", {"id": 1, "address": COURIER}, None),
    (12, "deliver", {"id": 1, "address": OTHER}, "Invalid customer account."),
    (13, "pick_up", {"id": 1, "address": COURIER}, "Invalid order id."),
    (14, "deliver", {"id": 1, "address": WALLET}, None),
    (15, "pick_up", {"id": 1, "address": COURIER}, "Invalid order id."),
]


def auth_log(spark, rows):
    out = [(seq, TS, sender, action, json.dumps(body)) for seq, sender, action, body in rows]
    return spark.createDataFrame(out, LOG_SCHEMAS["auth_requests"])


def registration(**fields):
    base = {"forename": " ", "surname": " ", "email": "new.person@example.com", "password": "longenough"}
    base.update(fields)
    return {k: v for k, v in base.items() if v is not None}


@pytest.mark.parametrize("body, error", [
    (registration(forename=None), "Field forename is missing."),
    (registration(forename=""), "Field forename is missing."),
    (registration(surname=""), "Field surname is missing."),
    (registration(email=None), "Field email is missing."),
    (registration(password=""), "Field password is missing."),
    (registration(email=" "), "Invalid email."),
    (registration(email="john"), "Invalid email."),
    (registration(email="john@"), "Invalid email."),
    (registration(email="john@example"), "Invalid email."),
    (registration(email="john@example."), "Invalid email."),
    (registration(email="john@example.a"), "Invalid email."),
    (registration(password=" "), "Invalid password."),
    (registration(password="aaaa"), "Invalid password."),
    (registration(email="owner@example.com"), "Email already exists."),
    (registration(), None),
])
def test_registration_rules(spark, body, error):
    store = shop(spark, auth_requests=auth_log(spark, [(1, None, "register_customer", body)]), **accounts_frames(spark))
    assert [r.error for r in accounts.register_accounts(store).collect()] == [error]


def test_register_then_delete_twice(spark):
    log = auth_log(spark, [
        (1, None, "register_courier", registration(email="rider@example.com")),
        (2, None, "register_customer", registration(email="buyer@example.com")),
        (3, "rider@example.com", "delete", {}), (4, "buyer@example.com", "delete", {}),
        (5, "rider@example.com", "delete", {}), (6, "buyer@example.com", "delete", {}),
    ])
    store = shop(spark, auth_requests=log, **accounts_frames(spark))
    got = [(r.action, r.error, r.user_id) for r in accounts.replay_account_requests(store).collect()]
    assert got == [("register_courier", None, 4), ("register_customer", None, 5), ("delete", None, 4),
                   ("delete", None, 5), ("delete", "Unknown user.", None), ("delete", "Unknown user.", None)]
    roles = {r.seq: (r.user_id, r.role_id) for r in accounts.register_accounts(store).collect()}
    assert roles == {1: (4, 3), 2: (5, 1)}


def test_wrong_role_is_refused(spark):
    log = spark.createDataFrame([(1, TS, CUSTOMER, "update", "{}"), (2, TS, "courier@example.com", "update", "{}"),
                                 (3, TS, "owner@example.com", "update", "{}"), (4, TS, None, "search", "{}")],
                                LOG_SCHEMAS["store_requests"])
    store = shop(spark, store_requests=log, **accounts_frames(spark))
    got = {r.seq: r.error for r in accounts.check_roles(store).collect()}
    assert got == {1: "Missing Authorization Header", 2: "Missing Authorization Header", 3: None,
                   4: "Missing Authorization Header"}
