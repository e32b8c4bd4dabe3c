"""From raw documents to token ids: filter, remove near copies, mix and encode.

Each stage takes (spark, docs, root), works on all rows that its predecessor kept, and
returns a DataFrame, which is written as Parquet and read again for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeline.llm import byte_bpe, mixing, ngram_join, quality_classifier, quality_rules
from storeline.llm.common import table
from storeline.session import saved


def apply_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that break the text rules or come from blocked hosts."""
    return quality_rules.keep_good(docs)


def classify(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that a classifier, taught on all labelled documents, scores as bad."""
    model = quality_classifier.fit(table(spark, root, "documents"), table(spark, root, "labels"))
    return quality_classifier.keep_accepted(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word sequences."""
    return ngram_join.keep_one_of_each(docs)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Choose documents by weights of form, language and source; some come more than once."""
    return mixing.mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document's token ids."""
    return byte_bpe.token_ids(docs)


STAGES = [("quality rules", apply_rules), ("quality classifier", classify), ("near copies", drop_near_copies),
          ("mixture", mix), ("tokens", encode)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table in ``root``."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
