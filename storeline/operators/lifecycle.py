"""Order lifecycle: pay, pick-up and deliver events checked per order in seq order.

An order's state only moves forward (unpaid -> paid, CREATED -> PENDING ->
COMPLETE), so each order has at most three milestones: the seq of its
accepted pay (P), of its accepted pick-up (K, the first eligible one after
P) and of its accepted delivery (D, the first eligible one after K).  Each
milestone is a conditional ``min(seq)`` per order, and every event's verdict
follows from where its seq falls among them.  The whole replay is therefore
three aggregations and joins keyed by order_id: no loop, no per-order Python,
and the grouping state per order is a handful of numbers however many events
an order receives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.functions.json_fields import as_string, field, parse_body, positive_whole_state
from storeline.functions.wallets import is_wallet, normal_wallet, wallet_state
from storeline.operators.payouts import shares
from storeline.sources.logs import distinct_requests
from storeline.session import materialize
from storeline.sources.tables import Store

EVENT_ACTIONS = ["pay", "pick_up", "deliver"]
MISSING_ID = "Missing order id."
INVALID_ID = "Invalid order id."
WRONG_WALLET = "Invalid customer account."
ALREADY_PAID = "Transfer already complete."
MISSING_ADDRESS = "Missing address."
INVALID_ADDRESS = "Invalid address."
NOT_PAID = "Transfer not complete."


def parse_events(requests: DataFrame) -> DataFrame:
    """Typed events from distinct request rows: id and wallet taken from the JSON body."""
    body = requests.select("seq", "ts", "email", "action", parse_body("body").alias("_v"))
    fields = body.select("seq", "ts", "email", "action",
                         field(F.col("_v"), "id").alias("_id"),
                         field(F.col("_v"), "address").alias("_addr"))
    id_state, order_id = positive_whole_state(F.col("_id"))
    address_state, wallet = wallet_state(F.col("_addr"))
    return fields.select("seq", "ts", "email", "action",
                         id_state.alias("id_state"), order_id.alias("order_id"),
                         address_state.alias("address_state"), wallet.alias("wallet"))


def parse_order_events(store: Store) -> DataFrame:
    """Distinct pay, pick_up and deliver requests with parsed order id and wallet."""
    return parse_events(distinct_requests(store.store_requests, EVENT_ACTIONS))


def stored_order_state(store: Store) -> DataFrame:
    """Starting state per stored order: status, paid, customer wallet and the rest of escrow."""
    escrow = store.escrow.select("order_id", "customer_address", "courier_address", "amount", "paid")
    return (store.shop_orders.select("order_id", "status", "price")
            .join(escrow, "order_id", "left")
            .select("order_id", F.col("status").alias("status0"),
                    F.coalesce("paid", F.lit(False)).alias("paid0"),
                    F.lower("customer_address").alias("customer_wallet"),
                    "price", "customer_address", "courier_address", "amount",
                    F.lit(None).cast("bigint").alias("created_seq")))


def replay(events: DataFrame, state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Verdicts for ``events`` against ``state``; returns (verdicts, milestones).

    ``state`` holds order_id, status0, paid0, customer_wallet and created_seq
    (null for stored orders; an order created in the log exists only for
    events after that seq).  Events with their order's state are copied once;
    the milestones come from it by small aggregations, one for each action,
    and are joined back once.  Events without a valid id join under a key of
    their own, so they spread over all partitions.
    """
    st = state.select(F.col("order_id").alias("_key"), "status0", "paid0", "customer_wallet", "created_seq")
    keyed = events.withColumn("_key", F.coalesce("order_id", -F.col("seq") - 1))
    joined = materialize(keyed.join(st, "_key", "left").drop("_key"))
    exists = F.col("status0").isNotNull() & (F.col("created_seq").isNull()
                                             | (F.col("seq") > F.col("created_seq")))
    joined = joined.withColumn("_match", F.coalesce(F.col("wallet") == F.col("customer_wallet"), F.lit(False)))
    live = joined.filter(exists)
    created = F.col("status0") == "CREATED"

    paid = (live.filter((F.col("action") == "pay") & created & ~F.col("paid0") & F.col("_match"))
            .groupBy("order_id").agg(F.min("seq").alias("paid_seq")))
    picked = (live.filter((F.col("action") == "pick_up") & created & (F.col("address_state") == "ok"))
              .join(paid, "order_id", "left")
              .filter(F.col("paid0") | (F.col("seq") > F.col("paid_seq")))
              .groupBy("order_id")
              .agg(F.min("seq").alias("picked_seq"), F.min_by("wallet", "seq").alias("courier_wallet")))
    delivered = (live.filter((F.col("action") == "deliver") & F.col("_match"))
                 .join(picked.select("order_id", "picked_seq"), "order_id", "left")
                 .filter((F.col("status0") == "PENDING") | (created & (F.col("seq") > F.col("picked_seq"))))
                 .groupBy("order_id").agg(F.min("seq").alias("delivered_seq")))
    milestones = materialize(paid.join(picked, "order_id", "full").join(delivered, "order_id", "full"))
    judged = joined.withColumn("_key", F.coalesce("order_id", -F.col("seq") - 1)).join(
        milestones.withColumnRenamed("order_id", "_key"), "_key", "left")

    seq = F.col("seq")
    P, K, D = F.col("paid_seq"), F.col("picked_seq"), F.col("delivered_seq")
    before_d = D.isNull() | (seq <= D)
    is_created = created & (K.isNull() | (seq <= K))
    is_pending = ((created & K.isNotNull() & (seq > K)) | (F.col("status0") == "PENDING")) & before_d
    is_paid = F.col("paid0") | (P.isNotNull() & (seq > P))
    action = F.col("action")
    error = (
        F.when(action == "pay",
               F.when(~is_created, F.lit(INVALID_ID))
               .when(~F.col("_match"), F.lit(WRONG_WALLET))
               .when(is_paid, F.lit(ALREADY_PAID)))
        .when(action == "pick_up",
              F.when(~is_created, F.lit(INVALID_ID))
              .when(F.col("address_state") == "missing", F.lit(MISSING_ADDRESS))
              .when(F.col("address_state") == "invalid", F.lit(INVALID_ADDRESS))
              .when(~is_paid, F.lit(NOT_PAID)))
        .when(action == "deliver",
              F.when(~is_pending, F.lit(INVALID_ID))
              .when(~F.col("_match"), F.lit(WRONG_WALLET)))
        .otherwise(F.lit(INVALID_ID)))
    error = (F.when(F.col("id_state") == "missing", F.lit(MISSING_ID))
             .when((F.col("id_state") != "ok") | ~exists, F.lit(INVALID_ID)).otherwise(error))
    passthrough = [c for c in events.columns if c not in ("order_id",)]
    return judged.select("order_id", *passthrough, error.alias("error")), milestones


def replay_events(store: Store) -> tuple[DataFrame, DataFrame]:
    """(verdicts, milestones) of the logged events against the stored state."""
    return replay(parse_order_events(store), stored_order_state(store))


def apply_order_events(store: Store) -> DataFrame:
    """Verdict per logged pay, pick_up and deliver request (error null when accepted)."""
    verdicts, _ = replay_events(store)
    return verdicts.select("seq", "order_id", "action", "error")


def advance_state(state: DataFrame, milestones: DataFrame) -> DataFrame:
    """Order and escrow columns after the accepted events (one row per order of ``state``)."""
    m = state.join(milestones, "order_id", "left")
    return m.select(
        "order_id",
        F.when(F.col("delivered_seq").isNotNull(), F.lit("COMPLETE"))
        .when(F.col("picked_seq").isNotNull(), F.lit("PENDING"))
        .otherwise(F.col("status0")).alias("status"),
        (F.col("paid0") | F.col("paid_seq").isNotNull()).alias("paid"),
        F.when(F.col("paid_seq").isNotNull(), F.floor("price").cast("bigint"))
        .otherwise(F.col("amount")).alias("amount"),
        "customer_address",
        F.when(F.col("picked_seq").isNotNull(), F.col("courier_wallet"))
        .otherwise(F.col("courier_address")).alias("courier_address"),
        *[c for c in ("price", "paid_seq", "picked_seq", "delivered_seq") if c in m.columns])


def order_state_after_events(store: Store) -> DataFrame:
    """Status, paid, amount and wallets per stored order after the logged events."""
    _, milestones = replay_events(store)
    return advance_state(stored_order_state(store), milestones).select(
        "order_id", "status", "paid", "amount", "customer_address", "courier_address")


def statuses_after_events(store: Store) -> DataFrame:
    """(order_id, status) after the logged events, for the sales reports."""
    return order_state_after_events(store).select("order_id", "status")


def order_milestones(store: Store) -> DataFrame:
    """Accepted pay / pick-up / delivery seq and event counts per order named by an event."""
    verdicts, milestones = replay_events(store)
    known = store.shop_orders.select("order_id")
    counts = (verdicts.filter(F.col("order_id").isNotNull())
              .join(known, "order_id", "left_semi")
              .groupBy("order_id")
              .agg(F.count(F.lit(1)).alias("events"),
                   F.count("error").alias("rejected")))
    return (counts.join(milestones, "order_id", "left")
            .select("order_id", "paid_seq", "picked_seq", "delivered_seq", "events", "rejected"))


def payouts_from_events(store: Store) -> DataFrame:
    """Payout rows for the deliveries accepted in the event log."""
    _, milestones = replay_events(store)
    after = advance_state(stored_order_state(store), milestones)
    done = after.filter(F.col("delivered_seq").isNotNull())
    return done.select("order_id", "delivered_seq", "courier_address", "amount", *shares("amount"))


def courier_pickup_activity(store: Store) -> DataFrame:
    """Per courier wallet: pick-up attempts, accepted ones and distinct senders."""
    verdicts, _ = replay_events(store)
    picks = verdicts.filter((F.col("action") == "pick_up") & (F.col("address_state") == "ok"))
    return picks.groupBy("wallet").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("error").isNull(), True)).alias("accepted"),
        F.count_distinct(F.lower("email")).alias("senders"))


WALLET_ACTIONS = ["order", "pay", "pick_up", "deliver"]


def wallet_audit(store: Store) -> DataFrame:
    """Every distinct address string sent with orders and events: validity, normal form, uses."""
    reqs = distinct_requests(store.store_requests, WALLET_ACTIONS)
    texts = (reqs.select("seq", as_string(field(parse_body("body"), "address")).alias("address"))
             .filter(F.col("address").isNotNull()))
    return (texts.groupBy("address").agg(F.count(F.lit(1)).alias("requests"))
            .select("address", is_wallet(F.col("address")).alias("valid"),
                    normal_wallet(F.col("address")).alias("wallet"), "requests"))


def replay_store_log(store: Store) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Orders placed in the log, then paid, picked up and delivered later in the log.

    Returns (verdicts, placed, state): one verdict per order request and
    event in seq order; the placed orders; and the final state of every
    stored or placed order.  A placed order exists only for events after
    the seq of its request, so it enters the same milestone replay with a
    ``created_seq``.
    """
    from storeline.operators.intake import accepted_orders, order_verdicts
    from storeline.operators.accounts import role_verdicts

    intake = materialize(order_verdicts(store))
    roles = role_verdicts(intake.select("seq", "email", F.lit("order").alias("action")), store)
    placed = accepted_orders(store, intake)
    order_rows = (intake.select("seq", F.col("error").alias("_intake_error"))
                  .join(roles.select("seq", F.col("error").alias("_role_error")), "seq")
                  .join(placed.select("seq", "order_id"), "seq", "left")
                  .select("seq", F.lit("order").alias("action"), "order_id",
                          F.coalesce("_intake_error", "_role_error").alias("error")))

    new_state = placed.select(
        "order_id", F.lit("CREATED").alias("status0"), F.lit(False).alias("paid0"),
        F.col("wallet").alias("customer_wallet"), "price",
        F.col("wallet").alias("customer_address"),
        F.lit(None).cast("string").alias("courier_address"),
        F.lit(None).cast("bigint").alias("amount"), F.col("seq").alias("created_seq"))
    state = stored_order_state(store).unionByName(new_state)
    verdicts, milestones = replay(parse_order_events(store), state)
    event_rows = verdicts.select("seq", "action", "order_id", "error")
    final = advance_state(state, milestones)
    return order_rows.unionByName(event_rows).orderBy("seq"), placed, final


def courier_delivery_times(store: Store) -> DataFrame:
    """Per courier wallet: deliveries completed and hours from accepted pick-up to accepted delivery.

    Uses the client timestamps of the two accepted requests; orders
    delivered in the log but picked up before it (stored as PENDING) have no
    pick-up time and are left out of the timing.
    """
    verdicts, milestones = replay_events(store)
    accepted = verdicts.filter(F.col("error").isNull()).select("seq", "ts")
    done = milestones.filter(F.col("picked_seq").isNotNull() & F.col("delivered_seq").isNotNull())
    timed = (done.join(accepted.withColumnRenamed("seq", "picked_seq").withColumnRenamed("ts", "_picked_ts"),
                       "picked_seq")
             .join(accepted.withColumnRenamed("seq", "delivered_seq").withColumnRenamed("ts", "_delivered_ts"),
                   "delivered_seq"))
    hours = (F.unix_micros("_delivered_ts") - F.unix_micros("_picked_ts")) / F.lit(3_600_000_000.0)
    return (timed.withColumn("_hours", hours)
            .groupBy(F.col("courier_wallet").alias("wallet"))
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.avg("_hours").alias("mean_hours"),
                 F.max("_hours").alias("max_hours")))


def stale_paid_orders(store: Store, days: int = 7) -> DataFrame:
    """Orders that were paid more than ``days`` times 24 hours before the latest request and that no courier has picked up.

    An order paid in the log counts from that request, another one from the stored time of its payment.
    """
    verdicts, milestones = replay_events(store)
    after = advance_state(stored_order_state(store), milestones).filter("status = 'CREATED' and paid")
    logged = verdicts.filter("error is null").select(F.col("seq").alias("paid_seq"), F.col("ts").alias("_logged"))
    latest = store.store_requests.agg(F.unix_micros(F.max("ts"))).scalar()
    day = 24 * 3_600_000_000
    paid = (after.select("order_id", "amount", "paid_seq").join(logged, "paid_seq", "left")
            .join(store.escrow_payments, "order_id", "left").join(store.shop_orders.select("order_id", "email"), "order_id")
            .withColumn("paid_at", F.coalesce("_logged", "requested_at"))
            .withColumn("_waiting", latest - F.unix_micros("paid_at")))
    return paid.filter(F.col("_waiting") > days * day).select(
        "order_id", "email", "amount", "paid_at", F.floor(F.col("_waiting") / day).cast("int").alias("waiting_days"))
