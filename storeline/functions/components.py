"""Connected components of a table of links, by repeated joins.

Alternating star contraction: every node's larger neighbours are linked to the smallest node it knows,
then every node's smaller neighbours to the smallest of them, until nothing changes. The passes grow with
the logarithm of the longest chain, minima combine before each shuffle, and links stay in Spark throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.session import saved


def _stars(links: DataFrame, upwards: bool) -> DataFrame:
    """Link each node's neighbours on one side to the smallest node around it."""
    both = links if not upwards else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    side = both.filter("b > a") if upwards else both
    pairs = side.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return (pairs if upwards else pairs.unionByName(least.select("a", F.col("least").alias("b")))).filter("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a and b, any ordered type); a component is named by its smallest node."""
    links = saved(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            break
        before = state
        links = saved(_stars(_stars(links, upwards=True), upwards=False), "stars")
    return saved(links.select(F.col("a").alias("node"), F.col("b").alias("component"))
                 .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct(), "components")
