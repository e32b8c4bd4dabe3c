"""Order views over the stored snapshot: history documents, courier queue, totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.functions.times import iso_seconds
from storeline.sources.tables import Store


def product_category_names(store: Store) -> DataFrame:
    """(product_id, categories): linked category names, one per link row, binary order."""
    named = (store.product_categories.select("product_id", "category_id")
             .join(store.categories.select("category_id", "name"), "category_id"))
    return named.groupBy("product_id").agg(F.sort_array(F.collect_list("name")).alias("categories"))


def order_history(store: Store, email: str | None = None) -> DataFrame:
    """Nested order documents, each line with the product's current name, price and categories.

    With ``email`` set, only orders whose email equals it ignoring case.
    Lines are ordered by line_no; an order without lines has an empty list.
    """
    orders = store.shop_orders
    if email is not None:
        orders = orders.filter(F.lower("email") == F.lower(F.lit(email)))
    orders = orders.select("order_id", "email", "price", "status", "created_at")
    lines = store.order_lines.select("order_id", "line_no", "product_id", "quantity")
    if email is not None:
        lines = lines.join(orders.select("order_id"), "order_id", "left_semi")
    # Products get their categories first, so the many lines are joined once.
    described = store.products.select("product_id", "name", "price").join(product_category_names(store), "product_id", "left")
    detailed = lines.join(described, "product_id", "left")
    item = F.struct(
        F.col("line_no"),
        F.struct(F.col("name"), F.col("price"), F.col("quantity"),
                 F.coalesce("categories", F.array().cast("array<string>")).alias("categories"))
        .alias("item"))
    nested = (detailed.groupBy("order_id")
              .agg(F.sort_array(F.collect_list(item)).alias("_items")))
    return (orders.join(nested, "order_id", "left")
            .select("order_id", "email", "price", "status",
                    iso_seconds(F.col("created_at")).alias("timestamp"),
                    F.coalesce(F.transform("_items", lambda x: x["item"]),
                               F.array().cast("array<struct<name:string,price:decimal(18,4),"
                                              "quantity:int,categories:array<string>>>"))
                    .alias("products"))
            .orderBy("order_id"))


def orders_to_deliver(store: Store) -> DataFrame:
    """Orders in status CREATED, paid or not, by order_id."""
    return (store.shop_orders.filter(F.col("status") == "CREATED")
            .select("order_id", "email").orderBy("order_id"))


def unpaid_created_orders(store: Store) -> DataFrame:
    """CREATED orders whose escrow is unpaid or absent."""
    paid = store.escrow.filter(F.col("paid")).select("order_id")
    return (store.shop_orders.filter(F.col("status") == "CREATED")
            .join(paid, "order_id", "left_anti")
            .select("order_id", "email", "price", "created_at"))


def orphan_order_emails(store: Store) -> DataFrame:
    """Lower-cased buyer emails with no current account, with order count and latest order."""
    known = store.accounts.select(F.lower("email").alias("email")).distinct()
    orders = store.shop_orders.select(F.lower("email").alias("email"), "created_at")
    return (orders.join(known, "email", "left_anti")
            .groupBy("email").agg(F.count(F.lit(1)).alias("orders"),
                                  F.max("created_at").alias("last_order")))


def order_line_values(store: Store) -> DataFrame:
    """Every order line priced at the product's current catalog price."""
    lines = store.order_lines.select("order_id", "line_no", "product_id", "quantity")
    priced = lines.join(store.products.select("product_id", F.col("price").alias("unit_price")),
                        "product_id", "left")
    return priced.select("order_id", "line_no", "product_id", "quantity", "unit_price",
                         (F.col("unit_price") * F.col("quantity").cast("decimal(10,0)"))
                         .cast("decimal(38,4)").alias("line_value"))


def order_total_check(store: Store) -> DataFrame:
    """Stored order total against its lines priced at current catalog prices."""
    lines = store.order_lines.select("order_id", "product_id", "quantity")
    priced = lines.join(store.products.select("product_id", "price"), "product_id")
    sums = priced.groupBy("order_id").agg(
        F.sum(F.col("price") * F.col("quantity").cast("decimal(10,0)")).alias("recomputed"))
    out = store.shop_orders.select("order_id", F.col("price").alias("stored")).join(sums, "order_id", "left")
    recomputed = F.coalesce("recomputed", F.lit(0)).cast("decimal(38,4)")
    return out.select("order_id", F.col("stored").cast("decimal(38,4)").alias("stored"),
                      recomputed.alias("recomputed"),
                      (F.col("stored") - recomputed).cast("decimal(38,4)").alias("difference"))
