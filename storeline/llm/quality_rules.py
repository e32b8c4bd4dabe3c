"""Reject documents that break text rules, and all documents of hosts that mostly break them.

Each document is measured once over its whole text. Failures are counted per
host (the ``source`` column), and each host's failure rate is drawn towards
the rate of all hosts by a beta prior fitted to the hosts themselves, so a
host with two bad pages out of two is not condemned on so little evidence.
Hosts whose drawn-in rate passes ``block_rate`` are blocked, and the verdict is
joined back to their documents.

Defined cases: a null or empty text has no words and fails the length rule; a
document without a host is judged by its own text only and counts for no host;
repeated rows are judged alike; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from storeline.llm.common import free_name, small_side, table
from storeline.llm.text_statistics import counts
from storeline.session import saved

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def text_counts(text: str) -> Column:
    """The counts of a text column, as a struct."""
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([counts(t) for t in batch], columns=STATISTICS)
    return F.pandas_udf(run, StructType([StructField(name, LongType()) for name in STATISTICS]))(text)


def base_failed(s: Column) -> Column:
    """Fewer than 50 words, or over half of the words inside repeated three-word windows."""
    return (s["n_words"] < 50) | (100 * s["n_repeat_words"] > 50 * s["n_words"])


def text_failed(s: Column) -> Column:
    """The base rules, more than one symbol for ten words, or over 30 % repeated lines."""
    return base_failed(s) | (10 * s["n_symbols"] > s["n_words"]) | (10 * s["n_dup_lines"] > 3 * s["n_lines"])


def host_verdicts(docs: DataFrame, block_rate: float = 0.5) -> DataFrame:
    """host, documents, failures, failure_rate (with the prior) and blocked, one row per host."""
    judged = docs.select(F.col("source").alias("host"), text_failed(text_counts("text")).alias("failed"))
    hosts = saved(judged.filter("host is not null").groupBy("host").agg(
        F.count(F.lit(1)).alias("documents"), F.count_if("failed").alias("failures")), "hosts")
    rate = F.col("failures") / F.col("documents")
    mean, spread, noise = hosts.agg(
        (F.sum("failures") / F.sum("documents")), F.var_pop(rate), F.avg(1 / F.col("documents"))).first()
    alpha, beta = beta_prior(mean or 0.0, spread or 0.0, noise or 0.0)
    shrunk = (F.col("failures") + alpha) / (F.col("documents") + alpha + beta)
    return hosts.withColumn("failure_rate", shrunk).withColumn("blocked", F.col("failure_rate") > block_rate)


def beta_prior(mean: float, spread: float, noise: float) -> tuple[float, float]:
    """Beta parameters by moments: hosts' rates vary by ``spread``, of which counting few documents
    explains ``mean * (1 - mean) * noise``. The prior weighs between 1 and 1,000 documents."""
    mean = min(max(mean, 1e-6), 1 - 1e-6)
    own = spread - mean * (1 - mean) * noise
    weight = min(max(mean * (1 - mean) / own - 1, 1.0), 1000.0) if own > 0 else 1000.0
    return mean * weight, (1 - mean) * weight


def with_verdict(docs: DataFrame, block_rate: float = 0.5) -> tuple[DataFrame, str, str]:
    """``docs`` with a column of its counts and a boolean column of the verdict; and their names."""
    hosts = host_verdicts(docs, block_rate).filter("blocked")
    blocked = small_side(saved(hosts.select("host"), "blocked-hosts"))
    stats, kept, host = (free_name(docs, c) for c in ("_counts", "_kept", "_blocked_host"))
    joined = (docs.withColumn(stats, text_counts("text"))
              .join(blocked.withColumnRenamed("host", host), F.col("source") == F.col(host), "left"))
    return joined.withColumn(kept, ~text_failed(F.col(stats)) & F.col(host).isNull()).drop(host), stats, kept


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document's counts, whether it fails the base rules, and whether it is kept."""
    docs = table(spark, root, "documents").select("doc_id", "text", "source")
    judged, stats, kept = with_verdict(docs)
    return judged.select("doc_id", *(F.col(stats)[c].alias(c) for c in STATISTICS),
                         base_failed(F.col(stats)).alias("base_failed"), F.col(kept).alias("kept"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their columns."""
    judged, stats, kept = with_verdict(docs)
    return judged.filter(F.col(kept)).drop(stats, kept)
