"""Writing reports and new table versions.

Parquet has no transactions, so a job never overwrites a table it reads:
every new version of the store goes to a new folder, and a failed run
leaves the old version intact.  Ordered reports are written as JSON lines
from a sorted DataFrame: Spark range-partitions the sort, so the part files
taken in name order hold the rows in order, with no single-task funnel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.sources.tables import Store, read_if_exists, table_path


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write ``df`` (already sorted if order matters) as JSON lines under a new path."""
    df.write.mode("errorifexists").json(path)


def write_table(df: DataFrame, root: str, name: str) -> None:
    df.write.mode("errorifexists").parquet(table_path(root, name))


def write_store(store: Store, root: str, names: list[str]) -> Store:
    """Write the tables ``names`` of ``store`` under the new folder ``root``; return it reopened."""
    for name in names:
        write_table(store.table(name), root, name)
    return Store.open(store.spark, root)


def land_log(spark: SparkSession, landed: DataFrame, dest: str) -> int:
    """Append landed log rows whose seq is not in ``dest`` yet; quarantine bad bodies.

    ``dest``/requests holds one row per seq; ``dest``/quarantine the rows
    whose body is not a JSON object.  Rerunning on a grown log adds only
    the new seqs.  The quarantine is filled from what has landed, so a rerun
    completes a run that stopped between the two writes, and bodies are
    copied nowhere else.  Returns the number of rows appended.
    """
    target, quarantine = f"{dest}/requests", f"{dest}/quarantine"
    schema = landed.schema
    before = read_if_exists(spark, target, schema)
    count = before.count()
    landed.join(before.select("seq"), "seq", "left_anti").select(landed.columns).write.mode("append").parquet(target)
    after = spark.read.schema(schema).parquet(target)
    held = read_if_exists(spark, quarantine, schema).select("seq")
    after.filter(~F.col("body_ok")).join(held, "seq", "left_anti").write.mode("append").parquet(quarantine)
    return after.count() - count
