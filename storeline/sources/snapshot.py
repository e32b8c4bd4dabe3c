"""Copying the shop's live tables into the cluster before a report run.

The live tables sit in the shop's relational database.  ``jdbc_reader``
reads one table in parallel: the primary key's range is split into
``partitions`` slices, each read by its own task, instead of one task
pulling the whole table.  ``snapshot_tables`` writes every table as Parquet
under a new folder, so reports read a consistent, columnar copy and push
their filters and projections into the scan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storeline.sources.tables import STORED_SCHEMAS, read_table, table_path

# Primary key (or first key column) per stored table, used to split JDBC reads.
SPLIT_COLUMNS = {
    "roles": "role_id", "categories": "category_id", "products": "product_id",
    "product_categories": "product_id", "shop_orders": "order_id", "order_lines": "order_id",
    "escrow": "order_id", "accounts": "user_id", "user_roles": "user_id",
}

SNAPSHOT_TABLES = ["products", "categories", "product_categories", "shop_orders", "order_lines",
                   "accounts", "user_roles", "roles"]


def jdbc_reader(url: str, properties: dict[str, str], partitions: int = 64,
                names: dict[str, str] | None = None,
                columns: dict[str, dict[str, str]] | None = None) -> Callable[[SparkSession, str], DataFrame]:
    """A reader of live tables over JDBC, split on each table's key range.

    ``names`` maps our table names to the database's (for example
    ``shop_orders`` -> ``orders``), and ``columns`` maps each table's column
    names likewise (``product_id`` -> ``id``); columns are then cast to the
    declared schema.
    """
    names, columns = names or {}, columns or {}

    def read(spark: SparkSession, table: str) -> DataFrame:
        source = names.get(table, table)
        key = columns.get(table, {}).get(SPLIT_COLUMNS[table], SPLIT_COLUMNS[table])
        bounds = (spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {source}) b",
                                  properties=properties).first())
        if bounds is None or bounds["lo"] is None:
            df = spark.read.jdbc(url, source, properties=properties)
        else:
            df = spark.read.jdbc(url, source, column=key, lowerBound=int(bounds["lo"]),
                                 upperBound=int(bounds["hi"]) + 1, numPartitions=partitions,
                                 properties=properties)
        return to_declared(df, table, columns.get(table, {}))

    return read


def to_declared(df: DataFrame, table: str, columns: dict[str, str]) -> DataFrame:
    """``df`` with the names and types declared for ``table``; ``columns`` maps our names to its own."""
    declared = StructType.fromDDL(STORED_SCHEMAS[table])
    return df.select(*[F.col(columns.get(f.name, f.name)).cast(f.dataType).alias(f.name) for f in declared])


def parquet_reader(root: str) -> Callable[[SparkSession, str], DataFrame]:
    """A reader of tables already exported as Parquet under ``root``."""
    return lambda spark, table: read_table(spark, root, table)


def snapshot_tables(spark: SparkSession, read: Callable[[SparkSession, str], DataFrame], dest: str,
                    tables: list[str] | None = None) -> DataFrame:
    """Copy ``tables`` to Parquet under ``dest``; return (table, rows) of the written copy."""
    tables = tables or SNAPSHOT_TABLES
    counts = None
    for table in tables:
        read(spark, table).write.mode("errorifexists").parquet(table_path(dest, table))
        written = read_table(spark, dest, table).agg(F.count(F.lit(1)).alias("rows"))
        row = written.select(F.lit(table).alias("table"), "rows")
        counts = row if counts is None else counts.unionByName(row)
    return counts
