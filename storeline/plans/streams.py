"""Streaming jobs run to the end of the logs in a store folder: ``(spark, store_root) -> DataFrame``.

Each call consumes the log with a fresh checkpoint and sink folder under the
shared scratch root and returns the final sink table.  The same runners
resume from an existing checkpoint when given the same output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeline.session import fresh_folder
from storeline.sources.tables import Store
from storeline.streaming import accounts_stream, catalog_stream, order_events, order_requests, role_checks, stats


def stream_order_events(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_folder(spark, "stream-order-events")
    order_events.run_order_event_stream(spark, Store.open(spark, root), root, out, pattern="store_requests.parquet")
    return order_events.verdicts(spark, out)


def streaming_product_statistics(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_folder(spark, "streaming-product-statistics")
    store = Store.open(spark, root)
    stats.run_report_stream(spark, store, root, out, pattern="store_requests.parquet")
    return stats.product_report(spark, store, out)


def streaming_category_statistics(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_folder(spark, "streaming-category-statistics")
    store = Store.open(spark, root)
    stats.run_report_stream(spark, store, root, out, pattern="store_requests.parquet")
    return stats.category_report(spark, store, out)


def stream_role_checks(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_folder(spark, "stream-role-checks")
    role_checks.run_role_check_stream(spark, Store.open(spark, root), root, out, pattern="store_requests.parquet")
    return role_checks.verdicts(spark, out)


def stream_order_requests(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_folder(spark, "stream-order-requests")
    order_requests.run_order_request_stream(spark, Store.open(spark, root), root, out,
                                            pattern="store_requests.parquet")
    return order_requests.verdicts(spark, out)


def stream_account_requests(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_folder(spark, "stream-account-requests")
    accounts_stream.run_account_stream(spark, Store.open(spark, root), root, out, pattern="auth_requests.parquet")
    return accounts_stream.verdicts(spark, out)


def stream_catalog_uploads(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_folder(spark, "stream-catalog-uploads")
    catalog_stream.run_catalog_stream(spark, Store.open(spark, root), root, out, pattern="catalog_uploads.parquet")
    return catalog_stream.imported(spark, out)
