"""Request logs as received: at-least-once copies collapse on ``seq``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.functions.json_fields import json_type, parse_body


def distinct_requests(log: DataFrame, actions: Iterable[str] | None = None) -> DataFrame:
    """One row per seq, optionally only for some actions (the filter reaches the scan).

    Copies of a seq are identical in all columns, so equal rows collapse by
    hashing; select the needed columns first and no other is read.
    """
    if actions is not None:
        log = log.filter(F.col("action").isin(list(actions)))
    return log.distinct()


def body_is_object(body: F.Column) -> F.Column:
    """True when the body text is valid JSON whose top level is an object."""
    return F.coalesce(json_type(parse_body(body)).startswith("OBJECT"), F.lit(False))


def land_requests(log: DataFrame) -> DataFrame:
    """One row per seq with its copy count and whether the body is a JSON object.

    Copies of a seq are identical, so any one row stands for them; the
    grouping combines map-side, so a seq delivered many times costs one row
    per task before the shuffle.
    """
    landed = log.groupBy("seq", "ts", "email", "action", "body").agg(F.count(F.lit(1)).cast("int").alias("copies"))
    return landed.select("seq", "ts", "email", "action", "body", "copies",
                         body_is_object(F.col("body")).alias("body_ok"))
