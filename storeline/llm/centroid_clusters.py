"""Cluster vectors around centroids, in whole numbers, so that every run gives the same result on any cluster.

1. Each component becomes a whole number on a grid. Vectors are put in the order of a Hilbert curve through
   their strongest directions and stored in blocks of neighbours, each with the least and greatest value of every
   component: a zone map.
2. The centroid nearest to the middle of a block's box is the rival of all others there. Within the box, the squared distances
   to a centroid and to its rival differ by no more than a bound; a centroid that stays further away is no candidate.
3. The block's vectors are compared with its candidates exactly. Only sums per cluster and component leave the tasks.

The directions come from ``SAMPLE`` vectors at most. They decide which vectors share a block and so how many
candidates remain, never the result. Equal vectors may lie in several blocks, so a vector that a third of all rows repeat is spread too.

Defined cases: vectors that are null, of another length, or with components that are null, not finite or of
``LARGEST`` or more in size after scaling are left out, and so are rows without an id. Rows that repeat an id count one by
one. With fewer vectors than clusters, every vector is a centroid; without any, the result is empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.llm.common import table
from storeline.session import saved

BLOCK = 256
SAMPLE = 10_000
AXES, BITS = 6, 10
# Squared distances of 64 components up to this size fit into 64 bits.
LARGEST = 1 << 27


def hilbert_order(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on a Hilbert curve of each row of ``cells``, whole numbers below 2^bits."""
    x = cells.astype(np.int64).T.copy()
    for bit in reversed(range(1, bits)):
        low = (1 << bit) - 1
        for axis in x:
            flip = (axis >> bit & 1).astype(bool)
            swap = np.where(flip, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(flip, low, swap)
            axis ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros_like(x[0])
    for bit in range(1, bits):
        turn ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turn
    place = np.zeros_like(turn)
    for bit in reversed(range(bits)):
        for axis in x:
            place = place << 1 | (axis >> bit & 1)
    return place


def on_grid(vectors: DataFrame, length: int, scale: int) -> DataFrame:
    """vec_id and the vector in whole numbers, for the vectors that can be clustered."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(scale * x.cast("double")) < LARGEST))
    rows = vectors.select("vec_id", "embedding").filter(F.col("vec_id").isNotNull() & (F.size("embedding") == length)).filter(usable)
    return rows.select("vec_id", F.transform("embedding", lambda x: F.floor(scale * x.cast("double")).cast("int")).alias("vector"))


def in_blocks(rows: DataFrame) -> DataFrame:
    """One row for each block of neighbours: ids, vectors, and the least and greatest value of each component."""
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toPandas()["vector"]
    points = np.stack(sample).astype(float) if len(sample) else np.zeros((1, 1))
    middle = points.mean(0)
    directions = np.linalg.svd(points - middle, full_matrices=False)[2][:AXES].T
    reach = np.abs((points - middle) @ directions).max(0) + 1

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                along = (np.stack(frame["vector"]) - middle) @ directions / reach
                cells = np.clip((along + 1) / 2 * (1 << BITS), 0, (1 << BITS) - 1)
                yield frame.assign(place=hilbert_order(cells, BITS))

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            blocks = []
            for first in range(0, len(frame), BLOCK):
                part = frame.iloc[first:first + BLOCK]
                vectors = np.stack(part["vector"]).astype(np.int32)
                blocks.append((part["vec_id"].to_numpy(), vectors.tobytes(), vectors.min(0), vectors.max(0)))
            yield pd.DataFrame(blocks, columns=["ids", "vectors", "low", "high"])
    placed = rows.mapInPandas(place, "vec_id long, vector array<int>, place long")
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = placed.repartitionByRange(ranges, "place", "vec_id").sortWithinPartitions("place", "vec_id")
    return saved(ordered.drop("place").mapInPandas(pack, "ids array<long>, vectors binary, low array<int>, high array<int>"), "vector-blocks")


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that can be nearest to a vector between ``low`` and ``high``."""
    rival = centroids[((2 * centroids - low - high) ** 2).sum(1).argmin()]
    # How much nearer than the rival a centroid can come is a sum over components, each largest at one end of its range.
    gain = np.maximum((low - rival) ** 2 - (low - centroids) ** 2, (high - rival) ** 2 - (high - centroids) ** 2).sum(1)
    return np.flatnonzero(gain >= 0)


def assigned(frame: pd.DataFrame, centroids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """ids, vectors, nearest centroid and squared distance for each block; of equally near ones the first."""
    for block in frame.itertuples():
        vectors = np.frombuffer(block.vectors, np.int32).reshape(len(block.ids), -1).astype(np.int64)
        chosen = candidates(block.low.astype(np.int64), block.high.astype(np.int64), centroids)
        distances = np.stack([((vectors - centroids[c]) ** 2).sum(1) for c in chosen], 1)
        nearest = distances.argmin(1)
        yield block.ids, vectors, chosen[nearest], distances[np.arange(len(vectors)), nearest]


def moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the mean of each one's vectors, rounded down; one without vectors stays."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for frame in frames:
            for _, vectors, nearest, _ in assigned(frame, centroids):
                np.add.at(sums, nearest, vectors)
                counts += np.bincount(nearest, minlength=len(counts))
        yield pd.DataFrame({"cluster": np.arange(len(counts)), "n": counts, "sums": list(sums)})
    parts = blocks.mapInPandas(run, "cluster int, n long, sums array<long>").filter("n > 0")
    totals = (parts.select("cluster", "n", F.posexplode("sums").alias("component", "part"))
              .groupBy("cluster", "component").agg(F.sum("n").alias("n"), F.sum("part").alias("total")))
    after = centroids.copy()
    for row in totals.collect():  # one row for each cluster and component
        after[row.cluster, row.component] = row.total // row.n
    return after


def clustered(vectors: DataFrame, clusters: int = 8, length: int = 64, scale: int = 1024, rounds: int = 10,
              seed: int = 3) -> DataFrame:
    """Per vector of ``vectors`` (vec_id, embedding): its cluster, squared distance, and the cluster's figures.

    Centroids start at the vectors whose ids come first in the order of a hash that ``seed`` changes.
    """
    spark = vectors.sparkSession
    rows = on_grid(vectors, length, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    starts = rows.orderBy(order, "vector").limit(clusters).collect()
    centroids = np.array([r.vector for r in starts], np.int64).reshape(-1, length)
    blocks = in_blocks(rows)
    for _ in range(rounds if starts else 0):
        before, centroids = centroids, moved(blocks, centroids)
        if (before == centroids).all():  # so every later round would end here too
            break

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for ids, _, nearest, distance in assigned(frame, centroids):
                yield pd.DataFrame({"vec_id": ids, "cluster": nearest, "distance": distance})
    found = saved(blocks.mapInPandas(run, "vec_id long, cluster int, distance long"), "assigned-vectors")
    names = spark.createDataFrame([(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
                                   for i, c in enumerate(centroids.tolist())], "cluster int, centroid_sha256 string")
    figures = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    figures = figures.crossJoin(F.broadcast(figures.agg(F.sum("cluster_inertia").alias("inertia")))).join(names, "cluster")
    return found.join(F.broadcast(figures), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Eight clusters of all embeddings."""
    return clustered(table(spark, root, "embeddings"))
