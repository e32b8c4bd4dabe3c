"""Order lifecycle over the request stream: each micro-batch is judged by the batch replay.

The starting state of all orders is copied once, in buckets of their ids, and parsed events land in the same
buckets, once per seq. A batch replays its orders from all their landed events, so an event that arrives late takes its
place in seq order, and the verdicts and states that it changes are written anew; the newest ones
count. A batch reads and writes only the buckets of its own orders. Its outputs carry its number and
replace those of an attempt that failed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.operators import lifecycle as lc
from storeline.sources.sinks import write_table
from storeline.sources.tables import Store, read_if_exists
from storeline.streaming.io import bucket_of, keep_start, log_stream, newest, read_epochs, run_to_end, write_epoch

EVENT_SCHEMA = ("seq bigint, ts timestamp, email string, action string, id_state string, order_id bigint, "
                "address_state string, wallet string, place bigint")
VERDICT_SCHEMA = "seq bigint, order_id bigint, action string, error string"
STATE_SCHEMA = "order_id bigint, status string, paid boolean, amount bigint, customer_address string, courier_address string"
START_SCHEMA = ("order_id bigint, status0 string, paid0 boolean, customer_wallet string, price decimal(38,4), "
                "customer_address string, courier_address string, amount bigint, created_seq bigint")


def parsed_event_stream(spark: SparkSession, folder: str, pattern: str | None,
                        files_per_batch: int | None) -> DataFrame:
    log = log_stream(spark, folder, "store_requests", pattern, files_per_batch)
    return lc.parse_events(log.filter(F.col("action").isin(lc.EVENT_ACTIONS)))


def run_order_event_stream(spark: SparkSession, store: Store, folder: str, out: str,
                           pattern: str | None = None, files_per_batch: int | None = None,
                           on_batch: Callable[[DataFrame, list[int], int], None] | None = None) -> None:
    """Consume the log folder; write events, verdicts and order states under ``out``.

    ``out``/checkpoint holds the stream's offsets, so a second call after a stop resumes where the first ended;
    ``store`` counts only in the first. ``on_batch`` gets the states that a batch found, their buckets and the batch's number.
    """
    keep_start(spark, out, {"orders": (lc.stored_order_state(store), "order_id")})

    def sink(batch: DataFrame, epoch: int) -> None:
        # Events without an order are placed by their seq, so copies of a request always meet.
        arrived = batch.distinct().withColumn("place", F.coalesce("order_id", "seq")).persist(StorageLevel.MEMORY_AND_DISK)
        buckets = [r[0] for r in arrived.select(bucket_of("place")).distinct().collect()]
        landed = read_epochs(spark, f"{out}/events", EVENT_SCHEMA, buckets).filter(F.col("epoch") < epoch).drop("epoch")
        write_epoch(arrived.join(landed.select("place", "seq"), ["place", "seq"], "left_anti"), "place", f"{out}/events", epoch)
        arrived.unpersist()

        events = read_epochs(spark, f"{out}/events", EVENT_SCHEMA, buckets).filter(F.col("epoch") <= epoch)
        touched = events.filter(F.col("epoch") == epoch).select("place").distinct()
        events = events.join(touched, "place", "left_semi").drop("epoch", "place")
        start = read_epochs(spark, f"{out}/start/orders", START_SCHEMA, buckets).drop("epoch")
        start = start.join(touched.select(F.col("place").alias("order_id")), "order_id", "left_semi")
        verdicts, milestones = lc.replay(events, start)
        verdicts.select("seq", "order_id", "action", "error").write.mode("overwrite").parquet(f"{out}/verdicts/epoch={epoch}")
        write_epoch(lc.advance_state(start, milestones).select("order_id", "status", "paid", "amount", "customer_address", "courier_address"),
                    "order_id", f"{out}/states", epoch)
        if on_batch is not None:
            found = read_epochs(spark, f"{out}/states", STATE_SCHEMA, buckets).filter(F.col("epoch") == epoch).drop("epoch")
            on_batch(found, buckets, epoch)

    stream = parsed_event_stream(spark, folder, pattern, files_per_batch)
    run_to_end(stream.writeStream.foreachBatch(sink), f"{out}/checkpoint")


def verdicts(spark: SparkSession, out: str) -> DataFrame:
    """The newest verdict of each seq."""
    return newest(read_if_exists(spark, f"{out}/verdicts", f"{VERDICT_SCHEMA}, epoch bigint"), ["seq"])


def current_order_state(spark: SparkSession, out: str, buckets: list[int] | None = None, before: int | None = None) -> DataFrame:
    """Every order's newest state; if given, only of some buckets and of batches below ``before``."""
    start = read_epochs(spark, f"{out}/start/orders", START_SCHEMA, buckets).select(
        "order_id", F.col("status0").alias("status"), F.col("paid0").alias("paid"), "amount", "customer_address",
        "courier_address", "epoch")
    states = read_epochs(spark, f"{out}/states", STATE_SCHEMA, buckets)
    states = states if before is None else states.filter(F.col("epoch") < before)
    return newest(start.unionByName(states), ["order_id"])


def write_order_tables(store: Store, spark: SparkSession, out: str, dest: str) -> None:
    """Write shop_orders and escrow with the streamed states to the new folder ``dest``."""
    state = current_order_state(spark, out)
    orders = store.shop_orders.drop("status").join(state.select("order_id", "status"), "order_id")
    write_table(orders.select(store.shop_orders.columns), dest, "shop_orders")
    write_table(store.escrow.select("order_id").join(state, "order_id").select(store.escrow.columns), dest, "escrow")
