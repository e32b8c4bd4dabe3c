"""Request traffic: landing the logs, daily volume, heavy senders, status answers, error mix."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeline.functions.times import utc_date
from storeline.sources.logs import distinct_requests, land_requests
from storeline.sources.tables import Store


def ingest_store_requests(store: Store) -> DataFrame:
    """The store log with copies collapsed per seq, copy counts and body validity."""
    return land_requests(store.store_requests)


def ingest_auth_requests(store: Store) -> DataFrame:
    """The account log with copies collapsed per seq, copy counts and body validity."""
    return land_requests(store.auth_requests)


def request_volume_by_action(store: Store) -> DataFrame:
    """Requests, distinct senders and anonymous requests per UTC day (client time) and action."""
    reqs = distinct_requests(store.store_requests).select("ts", "email", "action")
    return (reqs.groupBy(utc_date(F.col("ts")).alias("day"), "action")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_distinct(F.lower("email")).alias("senders"),
                 F.count(F.when(F.col("email").isNull(), True)).alias("anonymous")))


def heavy_hitter_senders(store: Store, share: float = 0.01) -> DataFrame:
    """Senders with about ``share`` of all non-anonymous requests or more, with estimated counts.

    Each task keeps a sketch of frequent items, of a size that depends on ``share`` alone, and sketches are merged. An estimate
    is never below the true count and at most a tenth of ``share`` of all requests above it, so no
    sender with ``share`` is missed and none with less than nine tenths of it is listed.
    """
    senders = (distinct_requests(store.store_requests.select("seq", "email")).filter(F.col("email").isNotNull())
               .select(F.lower("email").alias("email")))
    # A sketch of n counters is off by at most 3.5 / n of all rows.
    counters, most = math.ceil(35 / share), math.ceil(2 / share)
    found = senders.agg(F.expr(f"approx_top_k(email, {most}, {counters})").alias("top"), F.count(F.lit(1)).alias("total"))
    return (found.select("total", F.inline("top")).filter(F.col("count") >= F.col("total") * F.lit(share))
            .select(F.col("item").alias("email"), F.col("count").alias("requests")))


def answer_status_requests(store: Store) -> DataFrame:
    """Each status request answered with the sender's order counts by stored status."""
    reqs = (distinct_requests(store.store_requests, ["status"]).filter(F.col("email").isNotNull())
            .select("seq", "email", F.lower("email").alias("_key")))
    per_buyer = (store.shop_orders.groupBy(F.lower("email").alias("_key"))
                 .agg(F.count(F.lit(1)).alias("orders"),
                      F.count(F.when(F.col("status") == "CREATED", True)).alias("created"),
                      F.count(F.when(F.col("status") == "PENDING", True)).alias("pending"),
                      F.count(F.when(F.col("status") == "COMPLETE", True)).alias("completed")))
    out = reqs.join(per_buyer, "_key", "left")
    return out.select("seq", "email", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                        for c in ("orders", "created", "pending", "completed")])


def rejection_summary(store: Store) -> DataFrame:
    """How often each error occurs in order intake, lifecycle events and role checks."""
    from storeline.operators.accounts import check_roles
    from storeline.operators.intake import validate_orders
    from storeline.operators.lifecycle import apply_order_events

    verdicts = (validate_orders(store).select(F.lit("order").alias("source"), "error")
                .unionByName(apply_order_events(store).select(F.lit("event").alias("source"), "error"))
                .unionByName(check_roles(store).select(F.lit("role").alias("source"), "error")))
    per_error = verdicts.groupBy("source", "error").agg(F.count(F.lit(1)).alias("requests"))
    every = F.sum("requests").over(Window.partitionBy("source"))  # a few rows, one for each error
    return (per_error.withColumn("_all", every).filter(F.col("error").isNotNull())
            .select("source", "error", "requests",
                    (F.col("requests") / F.col("_all")).cast("double").alias("share")))
