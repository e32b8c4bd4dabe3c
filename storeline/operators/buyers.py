"""Who comes back: buyers by first order, and those with orders on several days. A buyer is an email, ignoring case."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.functions.times import utc_date
from storeline.session import materialize
from storeline.sources.tables import Store


def buyer_retention(store: Store) -> DataFrame:
    """Per month of first order and month since: the cohort's buyers, and those who ordered in that month.

    Every month up to that of the latest order has a row, also one in which nobody ordered.
    """
    month = F.trunc(utc_date(F.col("created_at")), "month")
    active = store.shop_orders.select(F.lower("email").alias("buyer"), month.alias("month")).distinct()
    first = active.groupBy("buyer").agg(F.min("month").alias("cohort"))
    counts = materialize(active.join(first, "buyer").groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active")))
    latest = counts.agg(F.max("month")).scalar()
    grid = (counts.filter("month = cohort").select("cohort", F.col("active").alias("buyers"))
            .withColumn("month", F.explode(F.sequence(F.col("cohort"), latest, F.expr("interval 1 month")))))
    found = F.coalesce("active", F.lit(0)).cast("bigint")
    return grid.join(counts, ["cohort", "month"], "left").select(
        "cohort", F.months_between("month", "cohort").cast("int").alias("months_after"), "buyers",
        found.alias("active"), (found / F.col("buyers")).alias("share"))


def repeat_buyers(store: Store) -> DataFrame:
    """Buyers with orders on at least two days: orders, days, and days from the first to the last."""
    days = (store.shop_orders.groupBy(F.lower("email").alias("email"), utc_date(F.col("created_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("orders")))
    buyers = days.groupBy("email").agg(F.sum("orders").alias("orders"), F.count(F.lit(1)).alias("order_days"),
                                       F.date_diff(F.max("day"), F.min("day")).alias("days_between"))
    return buyers.filter("order_days > 1")
