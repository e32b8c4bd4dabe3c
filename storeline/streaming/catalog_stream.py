"""Catalog upload files validated and imported as they arrive.

Files are taken in order of upload time, then path.  Names of three-field
lines from earlier batches are kept in a table, so a later file repeating
one is rejected as it would be in a single batch; product and category ids
continue after those stored or created by earlier batches.

Every output of micro-batch N is written under ``epoch=N`` with overwrite,
and a batch reads as prior state only the outputs of earlier epochs.  A
batch replayed after a failure therefore sees the same inputs, computes the
same rows and replaces whatever it had half written, so no row is added
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.operators import catalog
from storeline.session import ensure_checkpoint_dir
from storeline.sources.tables import STORED_SCHEMAS, Store
from storeline.streaming.io import log_stream, read_if_exists, run_to_end

ORDER = ["uploaded_at", "file"]
IMPORTED_SCHEMA = "name string, product_id bigint, price decimal(18,4), categories array<string>"
SCHEMAS = {
    "products": STORED_SCHEMAS["products"],
    "categories": STORED_SCHEMAS["categories"],
    "product_categories": STORED_SCHEMAS["product_categories"],
    "imported": IMPORTED_SCHEMA,
    "seen_names": "name string",
    "file_verdicts": "file string, file_error string",
}


def _table(spark: SparkSession, out: str, name: str, before: int | None = None) -> DataFrame:
    """All epochs of an output table, or only those before epoch ``before``."""
    df = read_if_exists(spark, f"{out}/{name}", f"{SCHEMAS[name]}, epoch bigint")
    if before is not None:
        df = df.filter(F.col("epoch") < before)
    return df.drop("epoch")


def run_catalog_stream(spark: SparkSession, store: Store, folder: str, out: str,
                       pattern: str | None = None, files_per_batch: int | None = None) -> None:
    log = log_stream(spark, folder, "catalog_uploads", pattern, files_per_batch)
    ensure_checkpoint_dir(spark)

    def sink(batch: DataFrame, epoch: int) -> None:
        seen_files = _table(spark, out, "file_verdicts", epoch)
        lines = batch.dropDuplicates(["file", "line_no"]).join(seen_files.select("file"), "file", "left_anti")
        now = store.replace(products=store.products.unionByName(_table(spark, out, "products", epoch)),
                            categories=store.categories.unionByName(_table(spark, out, "categories", epoch)))
        known_names = now.products.select("name").unionByName(_table(spark, out, "seen_names", epoch))
        checked = catalog.check_lines(catalog.parse_lines(lines), known_names, ORDER).checkpoint(eager=True)
        new = catalog.import_lines(checked, now, ORDER)
        outputs = {
            "products": new["products"],
            "categories": new["categories"],
            "product_categories": new["product_categories"],
            "imported": new["imported"].select("name", "product_id", "price", "categories"),
            "seen_names": checked.filter(F.col("fields") == 3).select("name").distinct(),
            "file_verdicts": checked.select("file", "file_error").distinct(),
        }
        for name, df in outputs.items():
            df.write.mode("overwrite").parquet(f"{out}/{name}/epoch={epoch}")

    run_to_end(log.writeStream.foreachBatch(sink), f"{out}/checkpoint")


def imported(spark: SparkSession, out: str) -> DataFrame:
    return _table(spark, out, "imported")


def current_catalog(spark: SparkSession, store: Store, out: str) -> Store:
    """The store with every file imported so far appended."""
    return store.replace(**{name: store.table(name).unionByName(_table(spark, out, name))
                            for name in ("products", "categories", "product_categories")})
