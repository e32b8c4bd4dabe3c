"""Sales reports kept current while order events stream in.

Only an accepted delivery changes a report: its order's lines move from waiting to sold (and back, if an
event that arrives late undoes the delivery). Units sold and waiting are stored per product after each micro-batch, and
the next one adds its changes to them. Order lines are copied once, in buckets of their order, so a batch reads those of
its own orders and not the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeline.operators import reports
from storeline.sources.tables import Store, read_if_exists
from storeline.streaming import order_events
from storeline.streaming.io import keep_start, read_epochs

LINE_SCHEMA = "order_id bigint, product_id bigint, quantity int"
TOTAL_SCHEMA = "product_id bigint, sold bigint, waiting bigint"


def totals(spark: SparkSession, out: str, epoch: int | None = None) -> DataFrame:
    """Units sold and waiting per ordered product after a micro-batch, by default the last one; -1 is the start."""
    if epoch is None:
        rows = read_if_exists(spark, f"{out}/totals", f"{TOTAL_SCHEMA}, epoch bigint")
        epoch = rows.agg(F.coalesce(F.max("epoch"), F.lit(-1))).first()[0]
    if epoch < 0:
        return read_epochs(spark, f"{out}/start/totals", TOTAL_SCHEMA).drop("epoch")
    return spark.read.schema(TOTAL_SCHEMA).parquet(f"{out}/totals/epoch={epoch}")


def product_report(spark: SparkSession, store: Store, out: str, epoch: int | None = None) -> DataFrame:
    """product_statistics after the events consumed so far."""
    named = totals(spark, out, epoch).join(store.products.select("product_id", "name"), "product_id")
    return named.groupBy("name").agg(F.sum("sold").alias("sold"), F.sum("waiting").alias("waiting")).orderBy("name")


def category_report(spark: SparkSession, store: Store, out: str, epoch: int | None = None) -> DataFrame:
    """category_statistics after the events consumed so far."""
    units = totals(spark, out, epoch).join(store.products.select("product_id"), "product_id", "left_semi")
    per_category = (store.product_categories.select("product_id", "category_id")
                    .join(units, "product_id").groupBy("category_id").agg(F.sum("sold").alias("units")))
    named = (store.categories.select("category_id", "name").join(per_category, "category_id", "left")
             .groupBy("name").agg(F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("completed")))
    ranking = Window.orderBy(F.desc("completed"), F.asc("name"))
    return named.withColumn("rank", F.row_number().over(ranking).cast("int")).orderBy("rank")


def run_report_stream(spark: SparkSession, store: Store, folder: str, out: str,
                      pattern: str | None = None, files_per_batch: int | None = None) -> None:
    """Consume order events, storing new totals and both reports after every batch."""
    sums = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("sold", "waiting")]
    keep_start(spark, out, {"lines": (store.order_lines.select("order_id", "product_id", "quantity"), "order_id"),
                                         "totals": (reports.units_by_product(store).select("product_id", *sums), "product_id")})

    def on_batch(states: DataFrame, buckets: list[int], epoch: int) -> None:
        known = order_events.current_order_state(spark, out, buckets, before=epoch).select(
            "order_id", (F.col("status") == reports.COMPLETE).cast("int").alias("_was"))
        turned = (states.join(known, "order_id")
                  .select("order_id", ((F.col("status") == reports.COMPLETE).cast("int") - F.col("_was")).alias("_change"))
                  .filter("_change <> 0"))
        units = F.sum(F.col("quantity") * F.col("_change"))
        changes = (read_epochs(spark, f"{out}/start/lines", LINE_SCHEMA, buckets).join(turned, "order_id")
                   .groupBy("product_id").agg(units.alias("sold"), (-units).alias("waiting")))
        now = totals(spark, out, epoch - 1).unionByName(changes).groupBy("product_id").agg(
            F.sum("sold").alias("sold"), F.sum("waiting").alias("waiting"))
        now.write.mode("overwrite").parquet(f"{out}/totals/epoch={epoch}")
        product_report(spark, store, out, epoch).write.mode("overwrite").json(f"{out}/product_report/epoch={epoch}")
        category_report(spark, store, out, epoch).write.mode("overwrite").json(f"{out}/category_report/epoch={epoch}")

    order_events.run_order_event_stream(spark, store, folder, out, pattern, files_per_batch, on_batch=on_batch)
