"""Raw catalog upload files read as numbered lines.

CSV readers drop blank lines and do not number rows, but the verdicts name line numbers and a blank line is
an error. Files are read as text, large ones in several splits. Lines are numbered inside their split, and each
split starts where the line counts of those before it end, so a file of any size keeps its line numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeline.session import ensure_checkpoint_dir


def read_upload_files(spark: SparkSession, path: str) -> DataFrame:
    """(file, line_no, value, uploaded_at) for every line of the CSV files under ``path``; an empty file has no lines."""
    ensure_checkpoint_dir(spark)
    # Stored once: another reading could put the splits into other tasks and so change the ids.
    lines = (spark.read.text(path, lineSep="\n")
             .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("_start"),
                     F.col("_metadata.file_modification_time").alias("uploaded_at"),
                     F.regexp_replace("value", r"\r$", "").alias("value"), F.monotonically_increasing_id().alias("_id"))
             .checkpoint(eager=True))
    splits = lines.groupBy("file", "_start").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    before = F.sum("_lines").over(Window.partitionBy("file").orderBy("_start")) - F.col("_lines")
    splits = splits.select("file", "_start", (before - F.col("_first")).alias("_shift"))
    return lines.join(splits, ["file", "_start"]).select("file", (F.col("_id") + F.col("_shift")).alias("line_no"), "value", "uploaded_at")
