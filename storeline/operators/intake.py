"""Order intake: logged order requests flattened, validated and placed.

A request's list of items is exploded with its position, each item gets its
own first failing check, and the request's verdict is the error of its
lowest failing item (``min_by``), so a request with thousands of items is
aggregated map-side like any other group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.functions.json_fields import element_list, field, parse_body, positive_whole_state
from storeline.functions.keys import next_id, with_consecutive_ids
from storeline.functions.wallets import wallet_state
from storeline.operators.accounts import role_verdicts
from storeline.sources.logs import distinct_requests
from storeline.sources.tables import Store

REQUESTS_MISSING = "Field requests is missing."
ADDRESS_MISSING = "Field address is missing."
ADDRESS_INVALID = "Invalid address."


def order_requests(store: Store) -> DataFrame:
    """Distinct order requests with their item list (null unless a non-empty list) and wallet."""
    reqs = distinct_requests(store.store_requests, ["order"])
    body = reqs.select("seq", "ts", "email", parse_body("body").alias("_v"))
    parsed = body.select("seq", "ts", "email",
                         element_list(F.col("_v"), "requests").alias("_items"),
                         field(F.col("_v"), "address").alias("_addr"))
    address_state, wallet = wallet_state(F.col("_addr"), empty_containers_missing=True)
    return parsed.select("seq", "ts", "email",
                         F.when(F.size("_items") > 0, F.col("_items")).alias("items"),
                         address_state.alias("address_state"), wallet.alias("wallet"))


def request_items(requests: DataFrame) -> DataFrame:
    """One row per list element with the states of its id and quantity."""
    exploded = requests.select("seq", "address_state", "wallet",
                               F.posexplode("items").alias("item_no", "_item"))
    fields = exploded.select("seq", F.col("item_no").cast("int").alias("item_no"),
                             "address_state", "wallet",
                             field(F.col("_item"), "id").alias("_id"),
                             field(F.col("_item"), "quantity").alias("_qty"))
    id_state, product_id = positive_whole_state(F.col("_id"), "bigint")
    qty_state, quantity = positive_whole_state(F.col("_qty"), "int")
    return fields.select("seq", "item_no", id_state.alias("id_state"), product_id.alias("product_id"),
                         qty_state.alias("quantity_state"), quantity.alias("quantity"),
                         "address_state", "wallet")


def parse_order_requests(store: Store) -> DataFrame:
    """Typed row per requested item of every logged order request."""
    return request_items(order_requests(store))


def _item_checks(items: DataFrame, products: DataFrame) -> DataFrame:
    """Items with the current unit price and their first failing check."""
    priced = items.join(products.select("product_id", F.col("price").alias("unit_price")),
                        "product_id", "left")
    n = F.col("item_no").cast("string")
    error = (F.when(F.col("id_state") == "missing", F.concat(F.lit("Product id is missing for request number "), n, F.lit(".")))
             .when(F.col("quantity_state") == "missing", F.concat(F.lit("Product quantity is missing for request number "), n, F.lit(".")))
             .when(F.col("id_state") == "invalid", F.concat(F.lit("Invalid product id for request number "), n, F.lit(".")))
             .when(F.col("quantity_state") == "invalid", F.concat(F.lit("Invalid product quantity for request number "), n, F.lit(".")))
             .when(F.col("unit_price").isNull(), F.concat(F.lit("Invalid product for request number "), n, F.lit("."))))
    return priced.withColumn("item_error", error)


def order_verdicts(store: Store) -> DataFrame:
    """Per distinct order request: first error (null when valid), total price and item count."""
    requests = order_requests(store)
    checked = _item_checks(request_items(requests), store.products)
    per_request = checked.groupBy("seq").agg(
        F.min_by(F.col("item_error"), F.when(F.col("item_error").isNotNull(), F.col("item_no"))).alias("item_error"),
        F.sum(F.col("unit_price") * F.col("quantity").cast("decimal(10,0)")).alias("price"),
        F.count(F.lit(1)).cast("int").alias("lines"))
    judged = requests.join(per_request, "seq", "left")
    error = (F.when(F.col("items").isNull(), F.lit(REQUESTS_MISSING))
             .when(F.col("item_error").isNotNull(), F.col("item_error"))
             .when(F.col("address_state") == "missing", F.lit(ADDRESS_MISSING))
             .when(F.col("address_state") == "invalid", F.lit(ADDRESS_INVALID)))
    return judged.select("seq", "ts", "email", error.alias("error"),
                         F.when(error.isNull(), F.col("price").cast("decimal(38,4)")).alias("price"),
                         F.when(error.isNull(), F.col("lines")).alias("lines"), "wallet")


def validate_orders(store: Store) -> DataFrame:
    """First failing rule of every logged order request (sender and role play no part)."""
    return order_verdicts(store).select("seq", "email", "error")


def accepted_orders(store: Store, verdicts: DataFrame | None = None) -> DataFrame:
    """Valid order requests whose sender holds the customer role, numbered as new orders.

    ``verdicts`` may pass in ``order_verdicts(store)`` already computed.
    """
    verdicts = verdicts if verdicts is not None else order_verdicts(store)
    verdicts = verdicts.filter(F.col("error").isNull()).drop("error")
    with_role = role_verdicts(verdicts.withColumn("action", F.lit("order")), store)
    ok = with_role.filter(F.col("error").isNull()).drop("error", "action")
    return with_consecutive_ids(ok, ["seq"], "order_id", next_id(store.shop_orders, "order_id"))


def place_orders(store: Store) -> DataFrame:
    """New priced orders for every accepted request, in seq order."""
    placed = accepted_orders(store)
    return placed.select("order_id", "seq", "email", "price", F.lit("CREATED").alias("status"),
                         F.col("ts").alias("created_at"), "lines")


def placement_rows(store: Store, placed: DataFrame) -> dict[str, DataFrame]:
    """Rows to append for placed orders: headers, one line per item, unpaid escrow."""
    new_orders = placed.select("order_id", "price", F.lit("CREATED").alias("status"),
                               F.col("ts").alias("created_at"), "email")
    items = request_items(order_requests(store)).select("seq", "item_no", "product_id", "quantity")
    new_lines = (items.join(placed.select("seq", "order_id"), "seq")
                 .select("order_id", F.col("item_no").alias("line_no"), "product_id", "quantity"))
    new_escrow = placed.select("order_id", F.col("wallet").alias("customer_address"),
                               F.lit(None).cast("string").alias("courier_address"),
                               F.lit(None).cast("bigint").alias("amount"), F.lit(False).alias("paid"))
    return {"shop_orders": new_orders, "order_lines": new_lines, "escrow": new_escrow}


def placed_store(store: Store, placed: DataFrame | None = None) -> Store:
    """The store with the placed orders, their lines and unpaid escrow rows appended."""
    placed = placed if placed is not None else accepted_orders(store)
    rows = placement_rows(store, placed)
    return store.replace(**{name: store.table(name).unionByName(df) for name, df in rows.items()})
