"""How many units of each product the next weeks will bring.

A product's demand is its weighted mean of past weeks, in which a week counts half as much as the one
``half_life`` weeks later. The half-life is chosen on the store's own past: each candidate forecasts the last
``WEEKS`` weeks from those before, and the one with the smallest squared error over all products wins.
Everything is one sum per product and candidate, so a best-selling product is no larger group than another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.functions.times import utc_date
from storeline.session import materialize
from storeline.sources.tables import Store

WEEKS = 4
HALF_LIVES = [2, 4, 8, 16, 32, 1000]


def weekly_units(store: Store) -> DataFrame:
    """product_id, age (whole weeks before the week that ends with the latest order) and units."""
    orders = store.shop_orders.select("order_id", utc_date(F.col("created_at")).alias("day"))
    latest = store.shop_orders.agg(utc_date(F.max("created_at"))).scalar()
    lines = store.order_lines.select("order_id", "product_id", "quantity").join(orders, "order_id")
    age = F.floor(F.date_diff(latest, F.col("day")) / 7).cast("int")
    return lines.groupBy("product_id", age.alias("age")).agg(F.sum("quantity").cast("double").alias("units"))


def weighted_mean(half_life: int, first: int, weeks: int) -> F.Column:
    """Aggregate: mean weekly units over ages ``first`` to ``weeks`` - 1, with recent weeks weighing more."""
    weight = F.pow(F.lit(0.5), (F.col("age") - first) / half_life)
    total = sum(0.5 ** (age / half_life) for age in range(weeks - first))
    used = (F.col("age") >= first) & (F.col("age") < weeks)
    return F.coalesce(F.sum(F.when(used, F.col("units") * weight)), F.lit(0.0)) / total


def best_half_life(weekly: DataFrame, weeks: int) -> int:
    """The half-life whose forecasts of the last weeks would have been best; the longest if there is too little past."""
    if weeks <= WEEKS:
        return HALF_LIVES[-1]
    recent = F.coalesce(F.sum(F.when(F.col("age") < WEEKS, F.col("units"))), F.lit(0.0))
    tried = weekly.groupBy("product_id").agg(recent.alias("recent"), *(weighted_mean(h, WEEKS, weeks).alias(f"h{h}") for h in HALF_LIVES))
    # Squared errors without the part that no forecast changes.
    errors = tried.agg(*(F.sum(WEEKS * F.col(f"h{h}") ** 2 - 2 * F.col(f"h{h}") * F.col("recent")) for h in HALF_LIVES)).first()
    return min(zip(errors, HALF_LIVES, strict=True), key=lambda e: (e[0], -e[1]))[1]


def forecast_demand(store: Store) -> DataFrame:
    """Expected units of every product in each of the four weeks after the day of the latest order.

    Products that were never ordered are expected to stay so. Without any order there is no such week, and no row.
    """
    day = utc_date(F.col("created_at"))
    first, latest = store.shop_orders.agg(F.min(day), F.max(day)).first()
    weekly = materialize(weekly_units(store))
    if latest is None:
        weeks, starts = 1, F.array().cast("array<date>")
    else:
        # The oldest week counts only if it is whole.
        weeks = max(1, ((latest - first).days + 1) // 7)
        starts = F.transform(F.sequence(F.lit(0), F.lit(WEEKS - 1)), lambda n: F.date_add(F.lit(latest), n * 7 + 1))
    means = weekly.groupBy("product_id").agg(weighted_mean(best_half_life(weekly, weeks), 0, weeks).alias("mean"))
    return store.products.select("product_id").join(means, "product_id", "left").select(
        "product_id", F.explode(starts).alias("week_start"), F.greatest(F.coalesce("mean", F.lit(0.0)), F.lit(0.0)).alias("units"))
