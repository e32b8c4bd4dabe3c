"""One function per job: ``(spark, store_root) -> DataFrame`` with the job's output columns.

``store_root`` is a folder holding one Parquet dataset per table
(``products.parquet``, ``store_requests.parquet``, ...).  Each function opens
the store lazily, so only the tables and columns a job reads are scanned.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from storeline.operators import (accounts, audit, buyers, catalog_updates, conversion, demand, erasure,
                                 identities, intake, lifecycle, orders, payouts, search, traffic, visits)
from storeline.session import fresh_folder
from storeline.sources.sinks import write_store
from storeline.sources.snapshot import parquet_reader, snapshot_tables
from storeline.sources.tables import Store


def _on_store(job: Callable[[Store], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """``job`` as a function of the session and the store's folder."""
    return lambda spark, root: job(Store.open(spark, root))
buyer_retention = _on_store(buyers.buyer_retention)
repeat_buyers = _on_store(buyers.repeat_buyers)
forecast_demand = _on_store(demand.forecast_demand)

# ---- catalog
search_products = _on_store(search.search_products)
search_categories = _on_store(search.search_categories)
batch_search = _on_store(search.batch_search)
top_search_terms = _on_store(search.top_search_terms)
duplicate_product_links = _on_store(audit.duplicate_product_links)
duplicate_category_names = _on_store(audit.duplicate_category_names)
category_product_counts = _on_store(audit.category_product_counts)
products_without_categories = _on_store(audit.products_without_categories)
validate_store = _on_store(audit.validate_store)
replay_catalog_updates = _on_store(catalog_updates.replay_catalog_updates)

# ---- orders
order_history = _on_store(orders.order_history)
orders_to_deliver = _on_store(orders.orders_to_deliver)
unpaid_created_orders = _on_store(orders.unpaid_created_orders)
orphan_order_emails = _on_store(orders.orphan_order_emails)
order_line_values = _on_store(orders.order_line_values)
order_total_check = _on_store(orders.order_total_check)
parse_order_requests = _on_store(intake.parse_order_requests)
validate_orders = _on_store(intake.validate_orders)
place_orders = _on_store(intake.place_orders)
answer_status_requests = _on_store(traffic.answer_status_requests)

# ---- lifecycle and payouts
parse_order_events = _on_store(lifecycle.parse_order_events)
apply_order_events = _on_store(lifecycle.apply_order_events)
order_state_after_events = _on_store(lifecycle.order_state_after_events)
order_milestones = _on_store(lifecycle.order_milestones)
payouts_from_events = _on_store(lifecycle.payouts_from_events)
courier_pickup_activity = _on_store(lifecycle.courier_pickup_activity)
wallet_audit = _on_store(lifecycle.wallet_audit)
replay_store_log = _on_store(lambda store: lifecycle.replay_store_log(store)[0])
settle_orders = _on_store(payouts.settle_orders)
courier_payouts = _on_store(payouts.courier_payouts)
escrow_held_funds = _on_store(payouts.escrow_held_funds)
stale_paid_orders = _on_store(lifecycle.stale_paid_orders)

# ---- accounts and roles
account_roles = _on_store(accounts.account_roles)
accounts_without_roles = _on_store(accounts.accounts_without_roles)
email_audit = _on_store(accounts.email_audit)
check_roles = _on_store(accounts.check_roles)
role_denials_by_account = _on_store(accounts.role_denials_by_account)
register_accounts = _on_store(accounts.register_accounts)
delete_accounts = _on_store(accounts.delete_accounts)
replay_account_requests = _on_store(accounts.replay_account_requests)
accounts_after_requests = _on_store(accounts.accounts_after_requests)

# ---- traffic
ingest_store_requests = _on_store(traffic.ingest_store_requests)
ingest_auth_requests = _on_store(traffic.ingest_auth_requests)
request_volume_by_action = _on_store(traffic.request_volume_by_action)
heavy_hitter_senders = _on_store(traffic.heavy_hitter_senders)
rejection_summary = _on_store(traffic.rejection_summary)
sender_visits = _on_store(visits.sender_visits)
emails_sharing_wallets = _on_store(identities.emails_sharing_wallets)

# ---- snapshot


def live_store_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Copy the live tables (here the Parquet export under ``root``) to a fresh snapshot folder."""
    return snapshot_tables(spark, parquet_reader(root), fresh_folder(spark, "snapshot"))


def erase_former_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Write orders and logs without people who have no account any more to a fresh folder; return the places changed.

    The secret behind the tokens is new for each run and is not kept.
    """
    store, out = Store.open(spark, root), fresh_folder(spark, "erased")
    places, erased = erasure.erase_former_accounts(store, secrets.token_hex(32))
    write_store(erased, out, ["shop_orders", "store_requests", "auth_requests"])
    return places


# ---- searches and deliveries
courier_delivery_times = _on_store(lifecycle.courier_delivery_times)
zero_result_searches = _on_store(search.zero_result_searches)
search_conversion = _on_store(conversion.search_conversion)
