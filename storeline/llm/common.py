"""Helpers that the corpus operators share: checked broadcasts, free names, tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows of a few numbers each that may be sent to every executor (tens of megabytes).
BROADCAST_ROWS = 1_000_000


def small_side(stored: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``stored`` marked for broadcast if it has at most ``limit`` rows, else as it is.

    ``stored`` should come from ``saved``, so that counting it reads file footers only.
    Beyond the limit the join shuffles, and Spark splits its skewed partitions.
    """
    return F.broadcast(stored) if stored.count() <= limit else stored


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or it with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(f"{root}/{name}.parquet")
