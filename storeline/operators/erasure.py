"""Erase people who no longer have an account from stored orders and from both request logs.

An email is replaced by a token, a hash with a secret: one person keeps one token everywhere, so orders still count
as before, and nobody without the secret can tell which email a token stands for. Whoever drops the secret makes
this final; whoever passes the same one again gets the same tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.functions.json_fields import as_string, field, parse_body
from storeline.operators.accounts import account_operations, email_key, judge_operations, store_after
from storeline.session import materialize
from storeline.sources.logs import distinct_requests
from storeline.sources.tables import Store

PERSONAL_FIELDS = ["email", "forename", "surname", "password"]


def former_emails(store: Store) -> DataFrame:
    """Lower-cased emails that had an account or an order, and have no account once the account log is applied."""
    judged = materialize(judge_operations(account_operations(distinct_requests(store.auth_requests)), store))
    key = email_key(F.col("email")).alias("email")
    known = (store.accounts.select(key).unionByName(store.shop_orders.select(key))
             .unionByName(judged.filter("is_registration and error is null").select(F.col("email_key").alias("email"))))
    return known.distinct().join(store_after(store, judged).accounts.select(key), "email", "left_anti")


def _without_person(value: Column, person: Column) -> Column:
    """A JSON object as text, with ``person`` as its email and without name and password."""
    kept = F.map_filter(F.try_variant_get(value, "$", "map<string,variant>"), lambda k, _: ~k.isin(PERSONAL_FIELDS))
    return F.to_json(F.map_concat(kept, F.create_map(F.lit("email"), person.cast("variant"))))


def erase_former_accounts(store: Store, secret: str) -> tuple[DataFrame, Store]:
    """(table, item and person of every place that held an erased email, the store without those emails)."""
    tokens = materialize(former_emails(store).withColumn("person", F.sha2(F.concat(F.lit(secret), "email"), 256)))

    def marked(rows: DataFrame, email: Column, name: str) -> DataFrame:
        """``rows`` with the token of ``email`` as ``name``, null unless it is erased."""
        found = tokens.select(F.col("email").alias("_key"), F.col("person").alias(name))
        return rows.withColumn("_key", email_key(email)).join(found, "_key", "left").drop("_key")

    orders = marked(store.shop_orders, F.col("email"), "person")
    requests = marked(store.store_requests, F.col("email"), "person")
    body = parse_body("body")
    accounts = marked(marked(store.auth_requests, F.col("email"), "sender"), as_string(field(body, "email")), "named")
    accounts = accounts.withColumn("person", F.coalesce("sender", "named"))

    places = [rows.filter("person is not null").select(F.lit(table).alias("table"), F.col(item).cast("string").alias("item"), "person")
              for table, item, rows in (("shop_orders", "order_id", orders), ("store_requests", "seq", requests),
                                        ("auth_requests", "seq", accounts))]
    bodies = F.when(F.col("named").isNotNull(), _without_person(body, F.col("named"))).otherwise(F.col("body"))
    erased = store.replace(
        shop_orders=orders.withColumn("email", F.coalesce("person", "email")).select(store.shop_orders.columns),
        store_requests=requests.withColumn("email", F.coalesce("person", "email")).select(store.store_requests.columns),
        auth_requests=accounts.withColumn("body", bodies).withColumn("email", F.coalesce("sender", "email"))
        .select(store.auth_requests.columns))
    return places[0].unionByName(places[1]).unionByName(places[2]).distinct(), erased
