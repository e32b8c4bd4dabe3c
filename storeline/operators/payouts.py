"""Escrow payouts: the 80/20 split between shop owner and courier, in whole units.

With amount = 5q + r (0 <= r < 5): owner = floor(8 * amount / 10) = 4q + max(r - 1, 0),
courier = floor(2 * amount / 10) = q, and the remainder is 1 unless r = 0.
Working from q and r keeps every step exact in 64-bit integers with no
intermediate product that could overflow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.sources.tables import Store


def shares(amount: str) -> list[Column]:
    """owner_share, courier_share and remainder columns for a bigint column ``amount``."""
    q = F.expr(f"`{amount}` div 5")
    r = F.col(amount) - q * 5
    owner = (q * 4 + F.greatest(r - 1, F.lit(0))).cast("bigint")
    courier = q.cast("bigint")
    remainder = (F.col(amount) - owner - courier).cast("bigint")
    return [owner.alias("owner_share"), courier.alias("courier_share"), remainder.alias("remainder")]


def settle(orders: DataFrame, escrow: DataFrame) -> DataFrame:
    """Payout rows for COMPLETE orders whose escrow holds an amount."""
    done = orders.filter(F.col("status") == "COMPLETE").select("order_id")
    held = escrow.filter(F.col("amount").isNotNull()).select("order_id", "courier_address", "amount")
    return (held.join(done, "order_id", "left_semi")
            .select("order_id", "courier_address", "amount", *shares("amount")))


def settle_orders(store: Store) -> DataFrame:
    """Payout ledger for delivered orders."""
    return settle(store.shop_orders, store.escrow)


def courier_payouts(store: Store) -> DataFrame:
    """Settled orders, amounts and courier earnings per courier wallet."""
    ledger = settle_orders(store).filter(F.col("courier_address").isNotNull())
    return ledger.groupBy("courier_address").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("amount").cast("bigint").alias("amount_total"),
        F.sum("courier_share").cast("bigint").alias("courier_total"))


def escrow_held_funds(store: Store) -> DataFrame:
    """Money paid into escrow and not yet released, per order status."""
    paid = store.escrow.filter(F.col("paid")).select("order_id", "amount")
    open_orders = store.shop_orders.filter(F.col("status") != "COMPLETE").select("order_id", "status")
    return (paid.join(open_orders, "order_id")
            .groupBy("status").agg(F.count(F.lit(1)).alias("orders"),
                                   F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("held")))
