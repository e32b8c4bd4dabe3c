"""Integrity checks and catalog housekeeping reports over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeline.sources.tables import Store

#: Order lines that are compared with orders in one task.
SHARE = 200_000
VALID_STATUSES = ["CREATED", "PENDING", "COMPLETE"]


def duplicate_product_links(store: Store) -> DataFrame:
    """(product_id, category_id) pairs stored more than once, with their copy count."""
    return (store.product_categories.groupBy("product_id", "category_id")
            .agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def duplicate_category_names(store: Store) -> DataFrame:
    """Lower-cased category names held by two or more category ids."""
    cats = store.categories.select("category_id", "name", F.lower("name").alias("name_key"))
    return (cats.groupBy("name_key")
            .agg(F.sort_array(F.collect_set("category_id")).alias("category_ids"),
                 F.sort_array(F.collect_set("name")).alias("names"))
            .filter(F.size("category_ids") > 1))


def category_product_counts(store: Store) -> DataFrame:
    """Distinct products and link rows per category, zero for unlinked categories."""
    per_category = (store.product_categories.groupBy("category_id")
                    .agg(F.count_distinct("product_id").alias("products"),
                         F.count(F.lit(1)).alias("links")))
    return (store.categories.select("category_id", "name")
            .join(per_category, "category_id", "left")
            .select("category_id", "name",
                    F.coalesce("products", F.lit(0)).cast("bigint").alias("products"),
                    F.coalesce("links", F.lit(0)).cast("bigint").alias("links")))


def products_without_categories(store: Store) -> DataFrame:
    """Products no link row points at; a category search can never find them."""
    return (store.products.select("product_id", "name", "price")
            .join(store.product_categories.select("product_id"), "product_id", "left_anti"))


def _violations(df: DataFrame, table: str, rule: str, item) -> DataFrame:
    return df.select(F.lit(table).alias("table"), F.lit(rule).alias("rule"),
                     item.cast("string").alias("item"))


def _pair(a: str, b: str):
    return F.concat_ws(":", F.col(a).cast("string"), F.col(b).cast("string"))


def _repeats_lower_key(df: DataFrame, key: str, text: str) -> DataFrame:
    """Rows whose lower-cased ``text`` equals that of a row with a smaller ``key``."""
    lowest = df.groupBy(F.lower(text).alias("_k")).agg(F.min(key).alias("_first"))
    return (df.join(lowest, F.lower(df[text]) == lowest["_k"])
            .filter(F.col(key) > F.col("_first")))


def validate_store(store: Store) -> DataFrame:
    """One row per broken key, reference or state rule across the stored tables.

    Rows of ids take little room on their way but much when sorted, so tasks are dealt by the number of order lines, not by size.
    Only lines and products are left to Spark, which splits a product with very many lines.
    """
    tasks = 1 + store.order_lines.count() // SHARE

    def joined(left: DataFrame, right: DataFrame, key: str, how: str = "left_anti") -> DataFrame:
        return left.repartition(tasks, key).join(right.repartition(tasks, key), key, how)

    products = store.products.select("product_id", "name")
    categories = store.categories.select("category_id")
    links = store.product_categories.select("product_id", "category_id")
    orders = store.shop_orders.select("order_id", "status", "price")
    lines = store.order_lines.select("order_id", "line_no", "product_id", "quantity")
    escrow = store.escrow.select("order_id", "paid", "amount")
    accounts = store.accounts.select("user_id", "email")
    user_roles = store.user_roles.select("user_id", "role_id")
    roles = store.roles.select("role_id")

    parts = [
        _violations(_repeats_lower_key(products, "product_id", "name"),
                    "products", "duplicate name", F.col("product_id")),
        _violations(joined(links, products.select("product_id"), "product_id"),
                    "product_categories", "missing product", _pair("product_id", "category_id")),
        _violations(links.join(categories, "category_id", "left_anti"),
                    "product_categories", "missing category", _pair("product_id", "category_id")),
        _violations(joined(lines, orders.select("order_id"), "order_id"),
                    "order_lines", "missing order", _pair("order_id", "line_no")),
        _violations(lines.join(products.select("product_id"), "product_id", "left_anti"),
                    "order_lines", "missing product", _pair("order_id", "line_no")),
        _violations(lines.filter(F.col("quantity") < 1),
                    "order_lines", "bad quantity", _pair("order_id", "line_no")),
        _violations(orders.filter(~F.coalesce(F.col("status").isin(VALID_STATUSES), F.lit(False))),
                    "shop_orders", "bad status", F.col("order_id")),
        _violations(joined(orders, lines.select("order_id"), "order_id"),
                    "shop_orders", "no lines", F.col("order_id")),
        _violations(joined(orders, escrow.select("order_id"), "order_id"),
                    "shop_orders", "no escrow", F.col("order_id")),
        _violations(joined(escrow, orders.select("order_id"), "order_id"),
                    "escrow", "missing order", F.col("order_id")),
        _violations(joined(escrow, orders, "order_id", "inner")
                    .filter((F.col("status") != "CREATED") & ~F.col("paid")),
                    "escrow", "unpaid but picked up", F.col("order_id")),
        _violations(joined(escrow, orders, "order_id", "inner")
                    .filter(F.col("paid") & (F.col("amount").isNull()
                                             | (F.col("amount") != F.floor("price").cast("bigint")))),
                    "escrow", "amount mismatch", F.col("order_id")),
        _violations(_repeats_lower_key(accounts, "user_id", "email"),
                    "accounts", "duplicate email", F.col("user_id")),
        _violations(user_roles.join(accounts.select("user_id"), "user_id", "left_anti"),
                    "user_roles", "missing account", _pair("user_id", "role_id")),
        _violations(user_roles.join(roles, "role_id", "left_anti"),
                    "user_roles", "missing role", _pair("user_id", "role_id")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
