"""Account registrations and deletions applied as they arrive, by the batch replay.

The starting accounts are copied once, in buckets of their lower-cased email, and operations land in the same
buckets, once per seq and without their passwords. A micro-batch's emails are replayed from all their landed operations, so
one that arrives late takes its place in seq order, and the newest verdict of each seq counts. New ids are
the largest id at the start plus the request's seq: unique, above every stored id, and
the same whenever the request is judged again.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.operators import accounts as acc
from storeline.sources.sinks import write_table
from storeline.sources.tables import STORED_SCHEMAS, Store, read_if_exists
from storeline.streaming.io import bucket_of, keep_start, log_stream, newest, read_epochs, run_to_end, write_epoch

LANDED_SCHEMA = f"{acc.OPERATION_SCHEMA}, place string"
ACCOUNT_SCHEMA = f"{STORED_SCHEMAS['accounts']}, place string"
VERDICT_SCHEMA = f"{acc.OPERATION_SCHEMA}, error string, user_id bigint"


def run_account_stream(spark: SparkSession, store: Store, folder: str, out: str,
                       pattern: str | None = None, files_per_batch: int | None = None) -> None:
    """Consume the log folder; ``store`` counts only in the first run for ``out``."""
    keep_start(spark, out, {"accounts": (store.accounts.withColumn("place", acc.email_key(F.col("email"))), "place"),
                            "user_roles": (store.user_roles, "user_id")})
    first_id = int(read_epochs(spark, f"{out}/start/accounts", ACCOUNT_SCHEMA).agg(F.coalesce(F.max("user_id"), F.lit(0))).first()[0])

    def sink(batch: DataFrame, epoch: int) -> None:
        # Operations that concern no account are placed by their seq, so copies of a request always meet.
        place = F.coalesce("email_key", F.col("seq").cast("string"))
        arrived = batch.distinct().withColumn("place", place).persist(StorageLevel.MEMORY_AND_DISK)
        buckets = [r[0] for r in arrived.select(bucket_of("place")).distinct().collect()]
        landed = read_epochs(spark, f"{out}/operations", LANDED_SCHEMA, buckets).filter(F.col("epoch") < epoch)
        write_epoch(arrived.join(landed.select("place", "seq"), ["place", "seq"], "left_anti"), "place", f"{out}/operations", epoch)
        arrived.unpersist()

        operations = read_epochs(spark, f"{out}/operations", LANDED_SCHEMA, buckets).filter(F.col("epoch") <= epoch)
        touched = operations.filter(F.col("epoch") == epoch).select("place").distinct()
        own = read_epochs(spark, f"{out}/start/accounts", ACCOUNT_SCHEMA, buckets).drop("epoch", "place")
        judged = acc.judge_operations(operations.join(touched, "place", "left_semi").drop("epoch", "place"),
                                      store.replace(accounts=own), first_id)
        judged.write.mode("overwrite").parquet(f"{out}/verdicts/epoch={epoch}")

    stream = acc.account_operations(log_stream(spark, folder, "auth_requests", pattern, files_per_batch))
    run_to_end(stream.writeStream.foreachBatch(sink), f"{out}/checkpoint")


def judged_operations(spark: SparkSession, out: str) -> DataFrame:
    """Every landed operation with its newest verdict."""
    return newest(read_if_exists(spark, f"{out}/verdicts", f"{VERDICT_SCHEMA}, epoch bigint"), ["seq"])


def verdicts(spark: SparkSession, out: str) -> DataFrame:
    return judged_operations(spark, out).select("seq", "action", "email", "error", "user_id")


def current_accounts(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame]:
    """(accounts, user_roles) after the consumed requests."""
    start = Store.from_frames(spark, accounts=read_epochs(spark, f"{out}/start/accounts", ACCOUNT_SCHEMA).drop("epoch", "place"),
                              user_roles=read_epochs(spark, f"{out}/start/user_roles", STORED_SCHEMAS["user_roles"]).drop("epoch"))
    after = acc.store_after(start, judged_operations(spark, out))
    return after.accounts, after.user_roles


def write_account_tables(spark: SparkSession, out: str, dest: str) -> None:
    """Write accounts and user_roles after the consumed requests to the new folder ``dest``."""
    for name, table in zip(("accounts", "user_roles"), current_accounts(spark, out), strict=True):
        write_table(table, dest, name)
