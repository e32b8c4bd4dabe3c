"""People behind several emails, found by the wallets that the emails named.

Emails of a wallet are linked to the smallest of them, not to one another, so a wallet that very many
emails share gives one link for each email.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.functions.components import components
from storeline.functions.json_fields import as_string, field, parse_body
from storeline.functions.wallets import normal_wallet
from storeline.operators.accounts import email_key
from storeline.operators.lifecycle import WALLET_ACTIONS
from storeline.session import materialize
from storeline.sources.tables import Store


def named_wallets(store: Store) -> DataFrame:
    """Distinct (email, wallet) from stored orders and from requests, accepted or not; emails are lower-cased."""
    stored = store.shop_orders.select("order_id", "email").join(store.escrow.select("order_id", "customer_address"), "order_id")
    logged = store.store_requests.filter(F.col("action").isin(WALLET_ACTIONS) & F.col("email").isNotNull())
    pairs = stored.select("email", F.col("customer_address").alias("address")).unionByName(
        logged.select("email", as_string(field(parse_body("body"), "address")).alias("address")))
    return (pairs.select(email_key(F.col("email")).alias("email"), normal_wallet(F.col("address")).alias("wallet"))
            .filter("email is not null and wallet is not null").distinct())


def emails_sharing_wallets(store: Store) -> DataFrame:
    """Every email that shares a wallet with another one, directly or through others, with its group's smallest email and size."""
    named = materialize(named_wallets(store))
    wallets = materialize(named.groupBy("wallet").agg(F.min("email").alias("least")))
    groups = components(named.join(wallets, "wallet").select(F.col("email").alias("a"), F.col("least").alias("b")))
    # A wallet belongs to the group of any of its emails, so counting it at the smallest counts it once.
    owned = (wallets.join(groups, F.col("least") == F.col("node")).groupBy("component").agg(F.count(F.lit(1)).alias("wallets")))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("emails")).join(owned, "component")
    return groups.join(sizes, "component").select(F.col("node").alias("email"), F.col("component").alias("group_email"), "emails", "wallets")
