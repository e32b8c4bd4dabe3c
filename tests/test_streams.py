"""Streaming jobs equal their batch jobs, across several micro-batches and a restart."""

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from storeline.operators import accounts, intake, lifecycle
from storeline.sources.tables import Store
from storeline.streaming import accounts_stream, catalog_stream, io, order_events, order_requests, role_checks
from storeline.streaming.io import bucket_of, read_epochs, write_epoch
from tests.compare import multiset_diff
from tests.conftest import data_root

SF = "sf0.001"


def split_log(root: str, table: str, parts: int, key: str, folder: str) -> list[str]:
    """Write ``table`` as ``parts`` Parquet files cut by ``key`` ranges; return their paths."""
    t = pq.read_table(os.path.join(root, f"{table}.parquet")).sort_by(key)
    df = t.to_pandas()
    if table == "catalog_uploads":
        # An upload file arrives whole: cut only between files.
        files = df.drop_duplicates("file").sort_values(["uploaded_at", "file"])["file"].tolist()
        bucket = {f: i * parts // len(files) for i, f in enumerate(files)}
        groups = [df[df["file"].map(bucket) == i] for i in range(parts)]
    else:
        size = -(-len(df) // parts)
        groups = [df.iloc[i * size:(i + 1) * size] for i in range(parts)]
    paths = []
    for i, g in enumerate(groups):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(pa.Table.from_pandas(g, schema=t.schema, preserve_index=False), path)
        paths.append(path)
    return paths


_clock = [1_700_000_000]


def arrive(path: str, folder: str) -> None:
    """Copy a log file into the stream folder with a later modification time than any before it."""
    target = os.path.join(folder, os.path.basename(path))
    shutil.copy(path, target)
    _clock[0] += 10
    os.utime(target, (_clock[0], _clock[0]))


def staged(root, table, key, parts=4):
    """A log folder holding the first half of the parts, and the rest kept aside."""
    work = tempfile.mkdtemp(prefix="stream-test-")
    src = os.path.join(work, "all")
    log = os.path.join(work, "log")
    os.makedirs(src)
    os.makedirs(log)
    paths = split_log(root, table, parts, key, src)
    for p in paths[: parts // 2]:
        arrive(p, log)
    return work, log, paths[parts // 2:]


def release(log, rest):
    for p in rest:
        arrive(p, log)


@pytest.fixture(autouse=True)
def few_buckets(monkeypatch):
    """Small logs need few folders."""
    monkeypatch.setattr(io, "BUCKETS", 8)


@pytest.fixture(scope="module")
def store(spark):
    return Store.open(spark, data_root(SF))


def test_order_events_stream_matches_batch(spark, store):
    work, log, rest = staged(data_root(SF), "store_requests", "seq")
    out = os.path.join(work, "out")
    order_events.run_order_event_stream(spark, store, log, out, files_per_batch=1)
    release(log, rest)
    order_events.run_order_event_stream(spark, store, log, out, files_per_batch=1)
    got = order_events.verdicts(spark, out).collect()
    assert multiset_diff(got, lifecycle.apply_order_events(store).collect()) == ""
    state = order_events.current_order_state(spark, out).collect()
    assert multiset_diff(state, lifecycle.order_state_after_events(store).collect()) == ""


def test_repeated_log_rows_in_later_batch_add_nothing(spark, store):
    work, log, rest = staged(data_root(SF), "store_requests", "seq", parts=2)
    out = os.path.join(work, "out")
    order_events.run_order_event_stream(spark, store, log, out)
    # The same rows delivered again, as a later file.
    again = os.path.join(work, "again-000.parquet")
    shutil.copy(os.path.join(log, "part-000.parquet"), again)
    arrive(again, log)
    release(log, rest)
    order_events.run_order_event_stream(spark, store, log, out)
    got = order_events.verdicts(spark, out).collect()
    assert multiset_diff(got, lifecycle.apply_order_events(store).collect()) == ""


def test_late_rows_get_their_verdict_in_place(spark, store):
    """The log's second half arrives first, with a restart between: results equal the batch jobs."""
    for table, run, read, batch in (
            ("store_requests", lambda *a: order_events.run_order_event_stream(*a), order_events.verdicts,
             lifecycle.apply_order_events),
            ("auth_requests", lambda *a: accounts_stream.run_account_stream(*a), accounts_stream.verdicts,
             accounts.replay_account_requests)):
        work, log, rest = staged(data_root(SF), table, "seq", parts=2)
        out, late = os.path.join(work, "out"), os.path.join(work, "late")
        os.makedirs(late)
        release(late, rest)
        run(spark, store, late, out)
        arrive(os.path.join(log, "part-000.parquet"), late)
        run(spark, store, late, out)
        columns = ["seq", "action", "error"]
        got = read(spark, out).select(columns).collect()
        assert multiset_diff(got, batch(store).select(columns).collect()) == ""


def test_a_batch_reads_only_its_own_buckets(spark):
    folder = os.path.join(tempfile.mkdtemp(), "rows")
    for epoch in range(3):
        write_epoch(spark.range(200).select("id", F.lit(epoch).alias("n")), "id", folder, epoch)
    write_epoch(spark.range(200).select("id", F.lit(9).alias("n")), "id", folder, 1)
    bucket = spark.range(7, 8).select(bucket_of("id")).first()[0]
    own = read_epochs(spark, folder, "id long, n int", [bucket])
    assert {f"bucket={bucket}" in path for path in own.inputFiles()} == {True}
    assert sorted((r.n, r.epoch) for r in own.filter("id = 7").collect()) == [(0, 0), (2, 2), (9, 1)]
    assert read_epochs(spark, folder, "id long, n int").count() == 600
    assert read_epochs(spark, folder, "id long, n int", []).count() == 0


def test_role_check_stream_matches_batch(spark, store):
    work, log, rest = staged(data_root(SF), "store_requests", "seq")
    out = os.path.join(work, "out")
    role_checks.run_role_check_stream(spark, store, log, out, files_per_batch=1)
    release(log, rest)
    role_checks.run_role_check_stream(spark, store, log, out, files_per_batch=1)
    assert multiset_diff(role_checks.verdicts(spark, out).collect(), accounts.check_roles(store).collect()) == ""


def test_order_request_stream_matches_batch(spark, store):
    work, log, rest = staged(data_root(SF), "store_requests", "seq")
    out = os.path.join(work, "out")
    order_requests.run_order_request_stream(spark, store, log, out, files_per_batch=1)
    release(log, rest)
    order_requests.run_order_request_stream(spark, store, log, out, files_per_batch=1)
    got = order_requests.verdicts(spark, out).collect()
    expected = intake.validate_orders(store).collect()
    assert multiset_diff([(r.seq, r.error) for r in got], [(r.seq, r.error) for r in expected]) == ""
    placed = {r.seq: r.price for r in intake.place_orders(store).collect()}
    assert {r.seq: r.price for r in got if r.order_id is not None} == placed
    ids = [r.order_id for r in got if r.order_id is not None]
    stored_max = max(r.order_id for r in store.shop_orders.select("order_id").collect())
    assert len(set(ids)) == len(ids) and min(ids) > stored_max


def test_account_stream_matches_replay(spark, store):
    work, log, rest = staged(data_root(SF), "auth_requests", "seq")
    out = os.path.join(work, "out")
    accounts_stream.run_account_stream(spark, store, log, out, files_per_batch=1)
    release(log, rest)
    accounts_stream.run_account_stream(spark, store, log, out, files_per_batch=1)
    got = accounts_stream.verdicts(spark, out).collect()
    expected = accounts.replay_account_requests(store).collect()
    assert multiset_diff([r[:4] for r in got], [r[:4] for r in expected]) == ""
    stored_max = max(r.user_id for r in store.accounts.select("user_id").collect())
    new_ids = [r.user_id for r in got if r.user_id is not None and r.action != "delete"]
    assert len(set(new_ids)) == len(new_ids) and all(i > stored_max for i in new_ids)


def test_catalog_batch_replayed_after_failure_adds_nothing(spark, store):
    work, log, rest = staged(data_root(SF), "catalog_uploads", "uploaded_at", parts=2)
    out = os.path.join(work, "out")
    catalog_stream.run_catalog_stream(spark, store, log, out, files_per_batch=1)
    first = sorted(catalog_stream.imported(spark, out).collect())
    # Simulate a failure after epoch 0 wrote its outputs but before the stream
    # recorded the batch as done: forget the commit, so epoch 0 runs again.
    commits = os.path.join(out, "checkpoint", "commits")
    for name in os.listdir(commits):
        os.remove(os.path.join(commits, name))
    catalog_stream.run_catalog_stream(spark, store, log, out, files_per_batch=1)
    assert sorted(catalog_stream.imported(spark, out).collect()) == first
    links = catalog_stream.current_catalog(spark, store, out).product_categories
    assert links.count() == store.product_categories.count() + sum(len(r.categories) for r in first)


def test_order_request_batch_replayed_after_failure_adds_nothing(spark, store):
    work, log, rest = staged(data_root(SF), "store_requests", "seq", parts=2)
    out = os.path.join(work, "out")
    order_requests.run_order_request_stream(spark, store, log, out, files_per_batch=1)
    first = sorted(order_requests.verdicts(spark, out).collect())
    # Simulate a failure after the batch wrote its outputs but before the
    # stream recorded it as done: forget the commit, so the batch runs again.
    commits = os.path.join(out, "checkpoint", "commits")
    for name in os.listdir(commits):
        os.remove(os.path.join(commits, name))
    order_requests.run_order_request_stream(spark, store, log, out, files_per_batch=1)
    assert sorted(order_requests.verdicts(spark, out).collect()) == first
