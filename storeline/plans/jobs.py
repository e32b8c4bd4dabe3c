"""Jobs that read a store folder and write their results to a new folder.

Each job reads the stored tables with their declared schemas, computes its
result with the operators, and writes verdicts, reports and new table
versions under ``out``, never over its input.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from storeline.operators import accounts, catalog, catalog_updates, intake, lifecycle, orders, reports
from storeline.operators.audit import validate_store
from storeline.session import ensure_checkpoint_dir, materialize
from storeline.sources.logs import distinct_requests, land_requests
from storeline.sources.sinks import land_log, write_json_lines, write_store, write_table
from storeline.sources.tables import Store, read_table


def product_statistics_report(spark: SparkSession, root: str, out: str) -> None:
    """Product sales report as JSON lines in name order."""
    write_json_lines(reports.product_statistics(Store.open(spark, root)), out)


def category_statistics_report(spark: SparkSession, root: str, out: str) -> None:
    """Category ranking as JSON lines in rank order."""
    write_json_lines(reports.category_statistics(Store.open(spark, root)), out)


def order_history_documents(spark: SparkSession, root: str, out: str, email: str | None = None) -> None:
    """Nested order documents as JSON lines, by order id."""
    write_json_lines(orders.order_history(Store.open(spark, root), email), out)


def apply_order_events_job(spark: SparkSession, root: str, out: str) -> None:
    """Verdicts for the logged lifecycle events, and new shop_orders and escrow versions."""
    store = Store.open(spark, root)
    verdicts, milestones = lifecycle.replay_events(store)
    write_table(verdicts.select("seq", "order_id", "action", "error"), out, "order_event_verdicts")
    after = lifecycle.advance_state(lifecycle.stored_order_state(store), milestones)
    new_orders = (store.shop_orders.drop("status")
                  .join(after.select("order_id", "status"), "order_id")
                  .select("order_id", "price", "status", "created_at", "email"))
    new_escrow = after.select("order_id", "customer_address", "courier_address", "amount", "paid")
    write_table(new_orders, out, "shop_orders")
    write_table(new_escrow, out, "escrow")


def import_catalog_job(spark: SparkSession, root: str, out: str) -> None:
    """Per-line and per-file verdicts, and the store with every clean file imported."""
    store = Store.open(spark, root)
    lines = catalog.validate_catalog(store)
    write_table(lines, out, "catalog_verdicts")
    write_table(lines.select("file", "file_error").distinct(), out, "catalog_file_verdicts")
    write_store(catalog.imported_store(store), out, ["products", "categories", "product_categories"])


def replay_catalog_updates_job(spark: SparkSession, root: str, out: str) -> None:
    """Verdicts for the logged catalog updates, and the store with every accepted file imported."""
    store = Store.open(spark, root)
    verdicts, imported = catalog_updates.judged_updates(store)
    write_table(verdicts, out, "catalog_update_verdicts")
    write_store(catalog_updates.updated_catalog(store, imported), out, ["products", "categories", "product_categories"])


def place_orders_job(spark: SparkSession, root: str, out: str) -> None:
    """Order verdicts, and the store with accepted orders, lines and escrow rows appended."""
    store = Store.open(spark, root)
    write_table(intake.validate_orders(store), out, "order_verdicts")
    placed = intake.accepted_orders(store)
    write_store(intake.placed_store(store, placed), out, ["shop_orders", "order_lines", "escrow"])


def register_accounts_job(spark: SparkSession, root: str, out: str) -> None:
    store = Store.open(spark, root)
    verdicts = accounts.registration_verdicts(store)
    ensure_checkpoint_dir(spark)
    verdicts = verdicts.checkpoint(eager=True)
    write_table(verdicts.select("seq", "email", "error", "user_id", "role_id"), out, "registration_verdicts")
    write_store(accounts.registered_store(store, verdicts), out, ["accounts", "user_roles"])


def delete_accounts_job(spark: SparkSession, root: str, out: str) -> None:
    store = Store.open(spark, root)
    ensure_checkpoint_dir(spark)
    verdicts = accounts.delete_accounts(store).checkpoint(eager=True)
    write_table(verdicts, out, "deletion_verdicts")
    write_store(accounts.deleted_store(store, verdicts), out, ["accounts", "user_roles"])


def replay_account_requests_job(spark: SparkSession, root: str, out: str) -> None:
    """Verdicts for the whole account log, and the accounts and roles that it leaves."""
    store = Store.open(spark, root)
    operations = accounts.account_operations(distinct_requests(store.auth_requests))
    judged = materialize(accounts.judge_operations(operations, store))
    write_table(judged.select("seq", "action", "email", "error", "user_id"), out, "account_verdicts")
    write_store(accounts.store_after(store, judged), out, ["accounts", "user_roles"])


def replay_store_log_job(spark: SparkSession, root: str, out: str) -> None:
    """Verdicts for the whole store log, and final orders, lines and escrow."""
    store = Store.open(spark, root)
    verdicts, placed, final = lifecycle.replay_store_log(store)
    write_table(verdicts, out, "store_log_verdicts")
    grown = intake.placed_store(store, placed)
    new_orders = (grown.shop_orders.drop("status").join(final.select("order_id", "status"), "order_id")
                  .select("order_id", "price", "status", "created_at", "email"))
    write_table(new_orders, out, "shop_orders")
    write_table(grown.order_lines, out, "order_lines")
    write_table(final.select("order_id", "customer_address", "courier_address", "amount", "paid"), out, "escrow")


def validate_store_job(spark: SparkSession, root: str, out: str) -> None:
    write_table(validate_store(Store.open(spark, root)), out, "violations")


def ingest_log_job(spark: SparkSession, root: str, table: str, dest: str) -> int:
    """Land ``table`` (store_requests or auth_requests) once per seq under ``dest``."""
    ensure_checkpoint_dir(spark)
    return land_log(spark, land_requests(read_table(spark, root, table)), dest)


JOBS = {
    "product_statistics": product_statistics_report,
    "category_statistics": category_statistics_report,
    "order_history": order_history_documents,
    "apply_order_events": apply_order_events_job,
    "import_catalog": import_catalog_job,
    "replay_catalog_updates": replay_catalog_updates_job,
    "place_orders": place_orders_job,
    "register_accounts": register_accounts_job,
    "delete_accounts": delete_accounts_job,
    "replay_account_requests": replay_account_requests_job,
    "replay_store_log": replay_store_log_job,
    "validate_store": validate_store_job,
}
