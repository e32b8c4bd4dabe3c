"""Stream sources over log folders and idempotent table sinks."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.sources.tables import SCHEMAS, read_if_exists

# Folders that keyed rows are spread over. A micro-batch reads and writes only those of its own keys.
BUCKETS = 64


def log_stream(spark: SparkSession, folder: str, table: str, pattern: str | None = None,
               files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder`` (optionally only names matching ``pattern``)."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)


def append_new(batch: DataFrame, path: str, keys: list[str]) -> None:
    """Append the rows of ``batch`` whose ``keys`` are not stored at ``path`` yet.

    Only stored rows whose first key lies within the batch's range of that
    key are read: new files are written sorted by the keys, so Parquet
    min/max statistics let the scan skip files and row groups outside the
    range, and the cost per batch follows the batch, not the whole sink.
    """
    spark = batch.sparkSession
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    stored = read_if_exists(spark, path, batch.schema)
    lead = keys[0]
    bounds = batch.agg(F.min(lead).alias("lo"), F.max(lead).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        batch.unpersist()
        return
    stored = stored.filter(F.col(lead).between(bounds["lo"], bounds["hi"])).select(*keys)
    fresh = batch.join(stored, keys, "left_anti")
    fresh.sortWithinPartitions(*keys).write.mode("append").parquet(path)
    batch.unpersist()


def bucket_of(key: str) -> Column:
    """The bucket that holds all rows of a key."""
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def write_epoch(rows: DataFrame, key: str, path: str, epoch: int) -> None:
    """Write what micro-batch ``epoch`` found, one folder for each bucket of ``key``; a repeated batch replaces its own rows."""
    placed = rows.withColumns({"bucket": bucket_of(key), "epoch": F.lit(epoch).cast("bigint")})
    (placed.hint("rebalance", "bucket").write.partitionBy("bucket", "epoch").mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").parquet(path))


def read_epochs(spark: SparkSession, path: str, schema: str, buckets: list[int] | None = None) -> DataFrame:
    """Rows with their ``epoch`` that ``write_epoch`` stored; with ``buckets``, no other folder is listed or read."""
    within = "" if buckets is None else "/{" + ",".join(f"bucket={b}" for b in [*buckets, "none"]) + "}"
    rows = read_if_exists(spark, f"{path}{within}", f"{schema}, bucket int, epoch bigint", base=path)
    return rows.drop("bucket")


def keep_start(spark: SparkSession, out: str, tables: dict[str, tuple[DataFrame, str]]) -> None:
    """Copy the tables that a stream starts from, by buckets of their key, unless an earlier run has done so.

    A stream that is started again goes on from this copy. So it does not matter whether the store it is then given
    holds the effects of requests that it has judged already.
    """
    for name, (rows, key) in tables.items():
        done = f"{out}/start/{name}-complete"
        if read_if_exists(spark, done, "id bigint").isEmpty():
            write_epoch(rows, key, f"{out}/start/{name}", -1)
            spark.range(1).write.mode("overwrite").parquet(done)


def newest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the latest epoch for each key, without its epoch."""
    rest = [c for c in rows.columns if c not in (*keys, "epoch")]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), "epoch").alias("_row"))
    return latest.select(*keys, "_row.*").select([c for c in rows.columns if c != "epoch"])


def run_to_end(query_builder, checkpoint: str):
    """Start a stream with ``checkpoint``, process everything available, and stop it."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
    return query
