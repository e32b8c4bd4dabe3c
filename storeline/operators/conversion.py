"""Which searches lead to orders.

A search converts if its sender soon orders a product that the search returned. Time is cut into buckets as long as
the time allowed, so a search meets only orders of its own bucket and the next one.

In a sender's bucket, each search looks through the products ordered until one matches that was ordered in time, and
only the search itself is kept. So what moves and is stored grows with searches and orders, never with their pairs.
A sender with very many orders in a bucket has them dealt into parts, each a key of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.functions.patterns import matches, matches_column
from storeline.operators.accounts import email_key, role_verdicts
from storeline.operators.intake import order_requests, order_verdicts, request_items
from storeline.operators.search import search_requests
from storeline.session import saved
from storeline.sources.tables import Store

PART = 2000


def _bucket(at: Column, hours: int) -> Column:
    return F.floor(at / (hours * 3_600_000_000)).cast("bigint")


def timed_searches(store: Store) -> DataFrame:
    """seq, sender, name, category (lower-cased) and microseconds of every search whose sender is known."""
    return search_requests(store).filter("email is not null").select(
        "seq", email_key(F.col("email")).alias("sender"), F.lower("name").alias("name"), F.lower("category").alias("category"),
        F.unix_micros("ts").alias("at"))


def timed_purchases(store: Store) -> DataFrame:
    """Distinct sender, product_id and microseconds of the products in accepted orders."""
    valid = order_verdicts(store).filter("error is null").select("seq", "ts", "email", F.lit("order").alias("action"))
    orders = role_verdicts(valid, store).filter("error is null").select(
        "seq", email_key(F.col("email")).alias("sender"), F.unix_micros("ts").alias("at"))
    items = request_items(order_requests(store)).select("seq", "product_id")
    return items.join(orders, "seq").select("sender", "product_id", "at").distinct()


def described_products(store: Store) -> DataFrame:
    """What a search looks at in a product: its name, also lower-cased, and the names of its categories."""
    shelves = (store.product_categories.join(store.categories.select("category_id", F.col("name").alias("shelf")), "category_id")
               .groupBy("product_id").agg(F.collect_set("shelf").alias("shelves")))
    products = store.products.select("product_id", F.col("name").alias("title"), F.lower("name").alias("low_title"))
    return products.join(shelves, "product_id", "left")


def _returned() -> Column:
    """Whether the search (lower-cased name and category) returns the product."""
    named = F.when(F.col("wildcards"), matches(F.col("title"), F.col("name"))).otherwise(F.contains("low_title", "name"))
    on_shelf = F.exists("shelves", lambda shelf: matches_column(shelf, F.col("category")))
    return ((F.col("name") == "") | named) & ((F.col("category") == "") | on_shelf)


def search_conversion(store: Store, hours: int = 24) -> DataFrame:
    """Per search name and category: searches, those followed within ``hours`` by an order for a product found, and their share."""
    place = ["sender", "bucket"]
    searches = saved(timed_searches(store).withColumn("bucket", _bucket(F.col("at"), hours)), "searches")
    bought = timed_purchases(store).withColumn("own", _bucket(F.col("at"), hours))
    bought = saved(bought.select("sender", "product_id", F.col("at").alias("order_at"), F.explode(F.array("own", F.col("own") - 1)).alias("bucket"))
                   .join(searches.select(*place), place, "left_semi"), "bought")

    parts = bought.groupBy(*place).agg(F.ceil(F.count(F.lit(1)) / PART).cast("int").alias("parts"))
    dealt = (bought.join(parts, place).withColumn("part", F.pmod(F.xxhash64("product_id", "order_at"), "parts").cast("int"))
             .drop("parts").join(described_products(store), "product_id"))
    looking = (searches.join(parts, place).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
               .withColumn("wildcards", F.col("name").rlike("[%_]")))
    in_time = (F.col("order_at") > F.col("at")) & (F.col("order_at") - F.col("at") <= hours * 3_600_000_000)
    same = [F.col(f"s.{c}") == F.col(f"b.{c}") for c in (*place, "part")]
    hits = looking.alias("s").join(dealt.alias("b"), [*same, in_time, _returned()], "left_semi").select("seq", "at", "name", "category").distinct()

    key = ["name", "category"]
    counted = searches.groupBy(*key).agg(F.count(F.lit(1)).alias("searches"))
    converted = F.coalesce("converted", F.lit(0))
    return (counted.join(hits.groupBy(*key).agg(F.count(F.lit(1)).alias("converted")), key, "left")
            .select(*key, "searches", converted.alias("converted"), (converted / F.col("searches")).alias("rate")))
