"""Requests cut into visits to the shop."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeline.operators.accounts import email_key
from storeline.sources.logs import distinct_requests
from storeline.sources.tables import Store


def sender_visits(store: Store, minutes: int = 30) -> DataFrame:
    """Each sender's visits: requests of which each comes at most ``minutes`` after the one before.

    Time is cut into slots as long as that gap. Requests of one slot always share a visit, so they are summed first,
    and only slots are put in order: a sender has as many as the log's time holds, however many requests it sent.
    """
    gap = minutes * 60_000_000
    at = F.unix_micros("ts")
    requests = distinct_requests(store.store_requests.select("seq", "ts", "email", "action")).filter("email is not null")
    slots = (requests.groupBy(email_key(F.col("email")).alias("email"), F.floor(at / max(gap, 1)).alias("slot"))
             .agg(F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), F.count(F.lit(1)).alias("requests"),
                  *(F.count_if(F.col("action") == action).alias(name)
                    for name, action in (("searches", "search"), ("orders", "order"), ("payments", "pay")))))
    in_time = Window.partitionBy("email").orderBy("slot")
    pause = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(in_time))
    numbered = slots.withColumn("_new", F.coalesce(pause > gap, F.lit(True)).cast("int")).withColumn("_visit", F.sum("_new").over(in_time))
    return numbered.groupBy("email", "_visit").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        *(F.sum(c).alias(c) for c in ("requests", "searches", "orders", "payments"))).drop("_visit")
