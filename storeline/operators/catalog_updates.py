"""Catalog updates answered in arrival order, each accepted file counting for the next request.

Whether a file is imported depends on the files imported before it, so the log is settled in rounds over
the names that several files claim. In a round, a file that holds the earliest claim on all its names is
imported, and every later file that claims one of them is refused; the others wait for the next round. Claims are grouped by name,
never paired, so a name in very many files is one row per task. The rounds grow with the longest
chain of files of which each waits for the one before.

A later request for a file is refused because of the names that the first one imported, so only
the first request for each file takes part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeline.functions.json_fields import as_string, field, parse_body
from storeline.operators.accounts import role_verdicts
from storeline.operators.catalog import import_lines, line_error, parse_lines
from storeline.session import materialize
from storeline.sources.logs import distinct_requests
from storeline.sources.tables import Store

FILE_MISSING = "Field file is missing."


def update_requests(store: Store) -> DataFrame:
    """seq, file (null unless a string) and refusal for lack of a role of every distinct update request."""
    asked = role_verdicts(distinct_requests(store.store_requests, ["update"]), store)
    return asked.select("seq", as_string(field(parse_body("body"), "file")).alias("file"), "error")


def own_errors(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``key`` and ``error``: what is wrong with a line whatever else is imported."""
    lines = lines.withColumn("key", F.when(F.col("fields") == 3, F.lower("name")))
    first = lines.filter("key is not null").groupBy("file", "key").agg(F.min("line_no").alias("_first"))
    stored = products.select(F.lower("name").alias("key")).distinct().withColumn("_stored", F.lit(True))
    judged = lines.join(first, ["file", "key"], "left").join(stored, "key", "left")
    taken = F.col("_stored") | (F.col("line_no") > F.col("_first"))
    return judged.withColumn("error", line_error(taken)).drop("_first", "_stored")


def settle(claims: DataFrame) -> DataFrame:
    """The ``asked`` of files that are refused, from one row (asked, key) for each name that a file claims."""
    waiting = materialize(claims.distinct())
    refused = waiting.select("asked").limit(0)
    while True:
        first = waiting.groupBy("key").agg(F.min("asked").alias("first"), F.max("asked").alias("last"))
        contested = materialize(waiting.join(first.filter("first < last"), "key"))
        if contested.isEmpty():
            return refused
        imported = (waiting.join(first, "key").groupBy("asked").agg(F.bool_and(F.col("asked") == F.col("first")).alias("_all"))
                    .filter("_all").select(F.col("asked").alias("first")))
        lost = materialize(contested.filter("asked > first").join(imported, "first", "left_semi").select("asked").distinct())
        refused = refused.unionByName(lost)
        waiting = materialize(contested.select("asked", "key").join(lost, "asked", "left_anti"))


def judged_updates(store: Store) -> tuple[DataFrame, DataFrame]:
    """(verdict of each update request, lines of the imported files with the seq that imported them)."""
    requests = materialize(update_requests(store))
    asked = requests.filter("error is null and file is not null").groupBy("file").agg(F.min("seq").alias("asked"))
    lines = materialize(own_errors(parse_lines(store.catalog_uploads).join(asked, "file"), store.products))
    broken = F.when(F.col("error").isNotNull(), F.col("line_no"))
    files = lines.groupBy("file", "asked").agg(F.count(F.lit(1)).alias("products"), F.min(broken).alias("bad_line"),
                                               F.min_by("error", broken).alias("bad_error"))
    files = materialize(files)

    sound = lines.join(files.filter("bad_line is null").select("file"), "file", "left_semi")
    imported = materialize(sound.join(settle(sound.select("asked", "key")), "asked", "left_anti"))

    # For each file, the lowest line whose name is taken falls as imports go on; each fall opens a step.
    taken = imported.select("key", F.col("asked").alias("since"))
    steps = (lines.join(taken, "key").groupBy("file", "since")
             .agg(F.min("line_no").alias("line"), F.min_by("name", "line_no").alias("name")))
    by_time = Window.partitionBy("file").orderBy("since")
    before = F.min("line").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    steps = steps.withColumn("_before", before).filter("_before is null or line < _before")
    steps = steps.withColumn("until", F.lead("since").over(by_time)).drop("_before")

    r, s = requests.alias("r"), steps.alias("s")
    judged = (r.join(files.drop("asked"), "file", "left")
              .join(s, (F.col("r.file") == F.col("s.file")) & (F.col("seq") > F.col("since"))
                    & (F.col("until").isNull() | (F.col("seq") <= F.col("until"))), "left"))
    clash = F.col("line").isNotNull() & (F.col("bad_line").isNull() | (F.col("line") < F.col("bad_line")))
    error = (F.when(F.col("r.error").isNotNull(), F.col("r.error"))
             .when(F.col("products").isNull(), F.lit(FILE_MISSING))
             .when(clash, F.concat(F.lit("Product "), F.col("s.name"), F.lit(" already exists.")))
             .otherwise(F.col("bad_error")))
    verdicts = judged.select("seq", F.col("r.file").alias("file"), error.alias("error"),
                             F.when(error.isNull(), F.col("products")).otherwise(0).cast("bigint").alias("products"))
    return verdicts, imported


def replay_catalog_updates(store: Store) -> DataFrame:
    """Every logged update request with its file, its error or null, and the number of products that it added."""
    return judged_updates(store)[0]


def updated_catalog(store: Store, imported: DataFrame) -> Store:
    """The store with the lines of all imported files added, in the order of their requests."""
    new = import_lines(imported.withColumn("file_error", F.lit(None).cast("string")), store, ["asked"])
    return store.replace(**{name: store.table(name).unionByName(new[name])
                            for name in ("products", "categories", "product_categories")})
