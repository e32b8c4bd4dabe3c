"""Choose rows so that token shares follow target weights along a tree of groups.

The tree's levels are columns, such as form, language and source. The token budget is handed down from the
root: children share their parent's budget by weight, none gets more than its rows can give in
``max_epochs`` passes, and what one child cannot use goes to its siblings first. Since a
parent's own limit is the sum of its children's, a shortage reaches the parent's siblings only
when the whole branch is exhausted.

A leaf's budget is then filled from seeded epochs: every full pass takes all rows, and the last
one takes rows in a random order that depends on seed and pass until the budget is reached. The order
is cut into ``SLICES`` slices by hash; only rows of the slice where the budget ends are
sorted, so a leaf with a third of all rows never meets in one task.

Defined cases: null groups form groups of their own; rows without tokens (null or empty texts) come with every
pass and use no budget; equal rows count one by one; an empty table, or weights of 0, select nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeline.llm.common import free_name, small_side, table
from storeline.session import saved

SLICES = 4096


def token_count(text: Column) -> Column:
    """Tokens that a text will take, estimated at four bytes of UTF-8 each."""
    return F.coalesce(F.ceil(F.octet_length(text) / 4), F.lit(0))


def _share(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Add ``budget`` to children: their parent's ``given`` by weight, none above ``limit``.

    In the order of limit to weight, what is left per unit of weight rises while children are filled
    by it and falls after the first that is not, so its maximum is the level that all others get.
    """
    ordered = Window.partitionBy(*parent).orderBy(F.col("limit") / F.col("weight"), "limit", "name")
    before = F.coalesce(F.sum("limit").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights = F.sum("weight").over(ordered.rowsBetween(0, Window.unboundedFollowing))
    nodes = nodes.filter("weight > 0").withColumn("level", (F.col("given") - before) / weights)
    return (nodes.withColumn("level", F.max("level").over(Window.partitionBy(*parent)))
            .withColumn("budget", F.least("limit", F.col("level") * F.col("weight"))).drop("level"))


def budgets(leaves: DataFrame, levels: int, weights: list[dict[str, float]], tokens: float | None,
            max_epochs: float) -> DataFrame:
    """Leaves (columns g0, g1, ... and tokens) with their ``budget`` of tokens.

    ``weights`` has a dict for each level, from a group's name to its weight among siblings; names that
    are missing weigh as the least named one, or 1. ``tokens`` is the whole budget, by default as many as there are.
    """
    groups = [f"g{i}" for i in range(levels)]
    limits = leaves.withColumn("limit", F.col("tokens") * max_epochs)
    given = limits.agg(F.sum("tokens").alias("t")).select(F.lit(tokens) if tokens is not None else F.col("t")).first()[0]
    parents = None
    for i, group in enumerate(groups):
        known = F.create_map(*(F.lit(x) for pair in weights[i].items() for x in pair)) if weights[i] else None
        weight = F.coalesce(known[F.col(group)] if known is not None else F.lit(None), F.lit(min(weights[i].values(), default=1.0))).cast("double")
        nodes = (limits.groupBy(*groups[:i + 1]).agg(F.sum("limit").cast("double").alias("limit"))
                 .withColumn("weight", weight).withColumn("name", F.col(group)))
        if parents is None:
            nodes = nodes.withColumn("given", F.lit(float(given or 0)))
        else:
            same = [nodes[g].eqNullSafe(parents[g]) for g in groups[:i]]
            nodes = nodes.join(parents, same).select(nodes["*"], parents["budget"].alias("given"))
        parents = saved(_share(nodes, groups[:i]).select(*groups[:i + 1], "budget"), f"budgets-{i}")
    same = [leaves[g].eqNullSafe(parents[g]) for g in groups]
    return leaves.join(parents, same).select(leaves["*"], parents["budget"])


def mix(rows: DataFrame, levels: list[Column], tokens: Column, weights: list[dict[str, float]] | None = None,
        budget: float | None = None, max_epochs: int = 4, seed: int = 17) -> tuple[DataFrame, str]:
    """``rows`` chosen by weight, once for each pass that takes them, and the name of the column with the pass."""
    epoch, columns = free_name(rows, "_epoch"), [F.col(f"`{c}`") for c in rows.columns]
    names, size, draw = [f"n{i}" for i in range(len(levels))], "size", "draw"
    key = F.xxhash64(*([c for c in rows.columns if c in ("doc_id", "text")] or columns))
    # A row travels as one value, so its columns may have any names.
    rows = rows.select(F.struct(*columns).alias("row"), key.alias("key"), tokens.alias(size),
                       *(level.cast("string").alias(n) for n, level in zip(names, levels, strict=True)))
    leaves = saved(rows.groupBy(*(F.col(n).alias(f"g{i}") for i, n in enumerate(names)))
                   .agg(F.sum(size).alias("tokens")), "leaves")
    planned = budgets(leaves, len(names), weights or [{}] * len(names), budget, max_epochs)
    used = F.greatest("tokens", F.lit(1))
    planned = planned.select(*(f"g{i}" for i in range(len(names))), F.floor(F.col("budget") / used).cast("int").alias("full"),
                             (F.col("budget") % used).alias("part"))
    plan = small_side(saved(planned, "plan"))
    here = [F.col(n).eqNullSafe(plan[f"g{i}"]) for i, n in enumerate(names)]
    drawn = (rows.join(plan, here).withColumn(draw, F.xxhash64(F.lit(seed), F.col("full"), F.col("key"))))
    slice_of = F.pmod(F.col(draw), F.lit(SLICES)).cast("int")

    # Where, in each leaf's last pass, does the budget end?
    filled = drawn.groupBy(*names, slice_of.alias("slice")).agg(F.sum(size).alias("tokens"), F.first("part").alias("part"))
    before = F.sum("tokens").over(Window.partitionBy(*names).orderBy("slice")) - F.col("tokens")
    ends = (filled.withColumn("before", before).filter("before < part").groupBy(*(F.col(n).alias(f"e{i}") for i, n in enumerate(names)))
            .agg(F.max("slice").alias("last_slice"), F.max("before").alias("before")))
    ends = small_side(saved(ends, "slices"))
    drawn = drawn.join(ends, [F.col(n).eqNullSafe(ends[f"e{i}"]) for i, n in enumerate(names)], "left")

    passes = F.col("full") + F.coalesce((slice_of < F.col("last_slice")).cast("int"), F.lit(0))
    whole = drawn.withColumn("_passes", passes).filter("_passes > 0").select(
        "row", F.explode(F.sequence(F.lit(0), F.col("_passes") - 1)).alias(epoch))
    running = F.sum(size).over(Window.partitionBy(*names).orderBy(draw).rowsBetween(Window.unboundedPreceding, 0))
    late = (drawn.filter(slice_of == F.col("last_slice")).withColumn("_running", running - F.col(size))
            .filter(F.col("before") + F.col("_running") < F.col("part")).select("row", F.col("full").alias(epoch)))
    return whole.unionByName(late).select("row.*", epoch), epoch


def text_form(text: Column) -> Column:
    """long, medium or short, by the text's size."""
    size = F.octet_length(text)
    return F.when(size >= 16_000, "long").when(size >= 2_000, "medium").otherwise("short")


# Long texts get more than their share, so that long contexts are learnt; languages are evened out.
FORM_WEIGHTS = {"long": 0.3, "medium": 0.5, "short": 0.2}
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}


def mix_documents(docs: DataFrame) -> tuple[DataFrame, str]:
    """Documents mixed by form, language and source; sources of a language weigh the same."""
    return mix(docs, [text_form(F.col("text")), F.col("lang"), F.col("source")], token_count(F.col("text")),
               [FORM_WEIGHTS, LANGUAGE_WEIGHTS, {}])


def mixed(docs: DataFrame) -> DataFrame:
    """The rows of ``mix_documents`` with the columns of ``docs`` only."""
    chosen, epoch = mix_documents(docs)
    return chosen.drop(epoch)


def mixture(spark: SparkSession, root: str) -> DataFrame:
    """The chosen documents, a row for each pass that takes them, with their place in the tree."""
    chosen, epoch = mix_documents(table(spark, root, "documents").select("doc_id", "lang", "source", "text"))
    return chosen.select("doc_id", text_form(F.col("text")).alias("form"), "lang", "source",
                         token_count(F.col("text")).alias("n_tokens"), F.col(epoch).alias("epoch"))
