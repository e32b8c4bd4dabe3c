"""Write rows of bytes one after another into plain files, and read whole files back, by Spark alone.

Spark's text writer copies a string column's bytes as they are and puts a fixed end
after each row, so any format whose records end alike can be written to every file system
that Spark knows, and a task that is repeated leaves no half-written file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_records(rows: DataFrame, record: Column, end: str, path: str, compression: str = "none") -> None:
    """One file for each partition of ``rows``, in the order of its rows, perhaps compressed as a whole."""
    rows.select(record.cast("string").alias("value")).write.option("lineSep", end).text(path, compression=compression)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """path and content of every file in a folder."""
    return spark.read.format("binaryFile").load(path).select("path", "content")
