"""Declared schemas of the shop's tables and the ``Store`` bundle.

Tables are read with their declared schema (no inference), so a file whose
columns drift fails loudly, and Catalyst can push filters and projections
into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Stored state, as the shop's database holds it.
STORED_SCHEMAS: dict[str, str] = {
    "roles": "role_id BIGINT, name STRING",
    "categories": "category_id BIGINT, name STRING",
    "products": "product_id BIGINT, name STRING, price DECIMAL(18,4)",
    "product_categories": "product_id BIGINT, category_id BIGINT",
    "shop_orders": "order_id BIGINT, price DECIMAL(38,4), status STRING, "
                   "created_at TIMESTAMP, email STRING",
    "order_lines": "order_id BIGINT, line_no INT, product_id BIGINT, quantity INT",
    "escrow": "order_id BIGINT, customer_address STRING, courier_address STRING, "
              "amount BIGINT, paid BOOLEAN",
    "accounts": "user_id BIGINT, email STRING, forename STRING, surname STRING",
    "user_roles": "user_id BIGINT, role_id BIGINT",
}

# Raw inputs, as the services receive them.
LOG_SCHEMAS: dict[str, str] = {
    "catalog_uploads": "file STRING, line_no BIGINT, value STRING, uploaded_at TIMESTAMP",
    "store_requests": "seq BIGINT, ts TIMESTAMP, email STRING, action STRING, body STRING",
    "auth_requests": "seq BIGINT, ts TIMESTAMP, email STRING, action STRING, body STRING",
}

SCHEMAS: dict[str, str] = {**STORED_SCHEMAS, **LOG_SCHEMAS,
                           # When the request that paid a stored order was received.
                           "escrow_payments": "order_id BIGINT, requested_at TIMESTAMP"}

# The three seeded roles: id and name.
ROLE_ROWS = [(1, "customer"), (2, "owner"), (3, "courier")]


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a store folder (one Parquet dataset per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a store folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Store:
    """An immutable bundle of the shop's tables.

    Tables are DataFrames, loaded lazily from ``root`` on first use, or given
    directly (tests, or a job's output fed to the next job).  ``replace``
    returns a new bundle, which is how jobs hand on new table versions.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Store":
        return cls(spark, root)

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "Store":
        return cls(spark, None, frames)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"store has no table {name!r}")
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    def replace(self, **frames: DataFrame) -> "Store":
        merged = dict(self._frames)
        merged.update(frames)
        return Store(self.spark, self.root, merged)

    def names(self) -> Iterable[str]:
        return list(SCHEMAS)


def roles_frame(spark: SparkSession) -> DataFrame:
    """The seeded roles as literal rows (for a fresh store)."""
    return spark.createDataFrame(ROLE_ROWS, STORED_SCHEMAS["roles"])


def read_if_exists(spark: SparkSession, path: str, schema, base: str | None = None) -> DataFrame:
    """The table at ``path``, or an empty frame with ``schema`` before its first write.

    ``base`` names the table's folder if ``path`` picks some of its partitions.
    """
    reader = spark.read.schema(schema)
    try:
        return (reader.option("basePath", base) if base else reader).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
