"""Role checks over the store request stream (stateless; the sink drops repeated seqs)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeline.operators.accounts import role_verdicts
from storeline.sources.tables import Store
from storeline.streaming.io import append_new, log_stream, read_if_exists, run_to_end

VERDICT_SCHEMA = "seq bigint, email string, action string, error string"


def run_role_check_stream(spark: SparkSession, store: Store, folder: str, out: str,
                          pattern: str | None = None, files_per_batch: int | None = None) -> None:
    log = log_stream(spark, folder, "store_requests", pattern, files_per_batch)

    def sink(batch: DataFrame, epoch: int) -> None:
        requests = batch.dropDuplicates(["seq"]).select("seq", "email", "action")
        append_new(role_verdicts(requests, store), f"{out}/verdicts", ["seq"])

    run_to_end(log.writeStream.foreachBatch(sink), f"{out}/checkpoint")


def verdicts(spark: SparkSession, out: str) -> DataFrame:
    return read_if_exists(spark, f"{out}/verdicts", VERDICT_SCHEMA)
