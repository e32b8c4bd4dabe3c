"""Link vectors of nearly the same direction, found through their nearest reference points.

Some vectors of the table serve as reference points, or pivots. Every vector is described by its
``LISTED`` nearest pivots, nearest first, and entered in the inverted list of each. Two vectors of one list are
compared if their descriptions share at least ``SHARED`` pivots, in the list of the first pivot they share, so
no pair is compared twice; the cosine in double precision decides.

Equal vectors are one node with a weight, so a vector that a third of all rows repeat costs no more than any
other. Lists too long for one task are cut into blocks, and each pair of blocks is its own task. A task
returns how many links each vector has and how its vectors hang together, never the pairs.

Pivots come from a sample of at most ``MOST_PIVOTS`` vectors, which grows with the root of the table's size and
in which none is close to another. Tests hold the found links against brute force.

Vectors are compared with those of their own length only. Every length that occurs more than once is a search of its own.

Defined cases: vectors that are null, zero, or that hold null or non-finite
components link with nothing; a row without an id has links, but can't name a component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.functions.components import components
from storeline.llm.common import table
from storeline.session import saved

COSINE = 0.95
LISTED = 8
SHARED = 2
MOST_PIVOTS = 8192
BLOCK = 1024

LINK_SCHEMA = "node long, links long, group long"


def directions(vectors: pd.Series) -> np.ndarray:
    """Unit vectors in double precision, one a row."""
    rows = np.stack(vectors.to_numpy()).astype(float)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def choose_pivots(nodes: DataFrame, rows: int) -> np.ndarray:
    """Unit vectors from a sample, without those that are close to an earlier one."""
    wanted = int(min(MOST_PIVOTS, max(64, 4 * rows**0.5)))
    drawn = nodes.orderBy(F.xxhash64("node", F.lit(5)), "node").limit(wanted).select("vector").toPandas()
    sample = directions(drawn["vector"])
    close = np.tril(sample @ sample.T > 0.8, -1)
    apart = np.ones(len(sample), bool)
    for i in range(len(sample)):
        apart[i] = not (close[i] & apart).any()
    return sample[apart]


def describe(nodes: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add each vector's nearest pivots, in order."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), 1000):
                part = frame.iloc[start:start + 1000].copy()
                near = directions(part["vector"]) @ pivots.T
                part["pivots"] = list(np.argsort(-near, axis=1, kind="stable")[:, :LISTED].astype(np.int32))
                yield part
    return nodes.mapInPandas(run, "node long, weight long, vector array<float>, pivots array<int>")


def compare(frame: pd.DataFrame) -> pd.DataFrame:
    """Links of each vector inside one list or pair of blocks, and the smallest node it hangs together with."""
    pivot, across = frame["pivot"].iloc[0], frame["low"].iloc[0] != frame["high"].iloc[0]
    lists = np.stack(frame["pivots"].to_numpy())
    known, place = np.unique(lists, return_inverse=True)
    member = np.zeros((len(frame), len(known)), np.float32)
    np.put_along_axis(member, place.reshape(lists.shape), 1, axis=1)
    earlier = member[:, known < pivot]
    linked = (member @ member.T >= min(SHARED, lists.shape[1])) & (earlier @ earlier.T == 0)
    unit = directions(frame["vector"])
    linked &= unit @ unit.T >= COSINE
    np.fill_diagonal(linked, False)
    if across:
        block = frame["block"].to_numpy()
        linked &= block[:, None] != block[None, :]
    some = linked.any(1)
    linked, frame = linked[some][:, some], frame[some]
    nodes, weights = frame["node"].to_numpy(), frame["weight"].to_numpy()
    group, before = nodes.copy(), None
    while before is None or (group != before).any():
        before = group
        group = np.minimum(group, np.where(linked, group[None, :], np.iinfo(np.int64).max).min(1, initial=np.iinfo(np.int64).max))
    return pd.DataFrame({"node": nodes, "links": linked @ weights, "group": group})


def links_within(nodes: DataFrame) -> DataFrame:
    """node, links and group as ``compare`` returns them, for ``nodes`` (node, weight, vector) of one length."""
    described = saved(describe(nodes.select("node", "weight", "vector"), choose_pivots(nodes, nodes.count())), "described")
    entries = described.withColumn("pivot", F.explode("pivots"))
    sizes = entries.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    entries = (entries.join(F.broadcast(sizes), "pivot")  # at most MOST_PIVOTS rows
               .withColumn("block", F.pmod("node", "blocks").cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    return saved(entries.select("pivot", "low", "high", "block", "node", "weight", "vector", "pivots")
                 .groupBy("pivot", "low", "high").applyInPandas(compare, LINK_SCHEMA), "vector-links")


def linked_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors`` (vec_id, embedding)."""
    rows = vectors.select("vec_id", F.col("embedding").cast("array<float>").alias("vector"))
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = saved(rows.withColumn("node", F.when(usable, F.xxhash64("vector"))), "vectors")
    nodes = saved(rows.filter("node is not null").groupBy("node").agg(
        F.count(F.lit(1)).alias("weight"), F.first("vector").alias("vector"), F.min("vec_id").alias("first_id")), "nodes")
    size = F.size("vector")
    lengths = [r.n for r in nodes.groupBy(size.alias("n")).count().filter("count > 1").collect()]
    found = vectors.sparkSession.createDataFrame([], LINK_SCHEMA)
    for length in lengths:
        found = found.unionByName(links_within(nodes.filter(size == length)))
    whole = components(found.select(F.col("node").alias("a"), F.col("group").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = (nodes.select("node", "weight", "first_id").join(links, "node", "left")
               .join(whole.withColumnRenamed("node", "member"), F.col("node") == F.col("member"), "left")
               .select("node", "first_id", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                       F.coalesce("component", "node").alias("component")))
    classes = saved(classes, "vector-classes")
    least = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = classes.join(least, "component").select("node", "n_links", "component_id")
    return (rows.select("vec_id", "node").join(named, "node", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id")).alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of all embeddings."""
    return linked_vectors(table(spark, root, "embeddings"))
