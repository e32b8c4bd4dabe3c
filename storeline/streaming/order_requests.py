"""Order requests validated and placed per micro-batch.

New order ids continue after the largest id stored or placed by an earlier
batch; requests already judged by an earlier batch (same seq) are dropped
before validation.  Every output of micro-batch N is written under
``epoch=N`` with overwrite, and only earlier epochs count as prior state, so
a batch replayed after a failure recomputes the same ids and replaces its
half-written output instead of placing its orders twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.functions.keys import next_id, with_consecutive_ids
from storeline.operators import intake
from storeline.operators.accounts import role_verdicts
from storeline.sources.tables import STORED_SCHEMAS, Store
from storeline.streaming.io import log_stream, read_if_exists, run_to_end

VERDICT_SCHEMA = "seq bigint, error string, price decimal(38,4), order_id bigint"
SCHEMAS = {
    "verdicts": VERDICT_SCHEMA,
    "shop_orders": STORED_SCHEMAS["shop_orders"],
    "order_lines": STORED_SCHEMAS["order_lines"],
    "escrow": STORED_SCHEMAS["escrow"],
}


def _table(spark: SparkSession, out: str, name: str, before: int | None = None) -> DataFrame:
    """All epochs of an output table, or only those before epoch ``before``."""
    df = read_if_exists(spark, f"{out}/{name}", f"{SCHEMAS[name]}, epoch bigint")
    if before is not None:
        df = df.filter(F.col("epoch") < before)
    return df.drop("epoch")


def run_order_request_stream(spark: SparkSession, store: Store, folder: str, out: str,
                             pattern: str | None = None, files_per_batch: int | None = None) -> None:
    log = log_stream(spark, folder, "store_requests", pattern, files_per_batch)

    def sink(batch: DataFrame, epoch: int) -> None:
        done = _table(spark, out, "verdicts", epoch).select("seq")
        requests = (batch.filter(F.col("action") == "order").dropDuplicates(["seq"])
                    .join(done, "seq", "left_anti"))
        now = store.replace(store_requests=requests,
                            shop_orders=store.shop_orders.unionByName(_table(spark, out, "shop_orders", epoch)))
        judged = intake.order_verdicts(now).checkpoint(eager=True)
        valid = judged.filter(F.col("error").isNull()).drop("error")
        allowed = role_verdicts(valid.withColumn("action", F.lit("order")), now)
        ok = allowed.filter(F.col("error").isNull()).drop("error", "action")
        placed = with_consecutive_ids(ok, ["seq"], "order_id", next_id(now.shop_orders, "order_id"))
        outputs = dict(intake.placement_rows(now, placed))
        outputs["verdicts"] = (judged.select("seq", "error")
                               .join(placed.select("seq", "price", "order_id"), "seq", "left")
                               .select("seq", "error", F.col("price").cast("decimal(38,4)"), "order_id"))
        for name, df in outputs.items():
            df.write.mode("overwrite").parquet(f"{out}/{name}/epoch={epoch}")

    run_to_end(log.writeStream.foreachBatch(sink), f"{out}/checkpoint")


def verdicts(spark: SparkSession, out: str) -> DataFrame:
    return _table(spark, out, "verdicts")
