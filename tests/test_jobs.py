"""Jobs that write: JSON-line reports, new store versions, log landing and upload files."""

import json
import os
import tempfile

import pytest

from storeline.operators import lifecycle
from storeline.plans import jobs
from storeline.sources.tables import Store
from storeline.sources.uploads import read_upload_files
from tests.conftest import data_root

SF = "sf0.001"


def fresh_dir():
    return os.path.join(tempfile.mkdtemp(prefix="jobs-test-"), "out")


def json_lines(folder):
    rows = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as fh:
                rows.extend(json.loads(line) for line in fh)
    return rows


def test_reports_written_in_order(spark):
    out = fresh_dir()
    jobs.category_statistics_report(spark, data_root(SF), out)
    ranks = [r["rank"] for r in json_lines(out)]
    assert ranks == list(range(1, len(ranks) + 1))
    out = fresh_dir()
    jobs.product_statistics_report(spark, data_root(SF), out)
    names = [r["name"] for r in json_lines(out)]
    assert names == sorted(names, key=lambda n: n.encode("utf-8"))


def test_event_job_writes_new_versions_and_leaves_input(spark):
    out = fresh_dir()
    before = Store.open(spark, data_root(SF)).shop_orders.collect()
    jobs.apply_order_events_job(spark, data_root(SF), out)
    new = Store.open(spark, out)
    expected = lifecycle.order_state_after_events(Store.open(spark, data_root(SF)))
    got = new.shop_orders.join(new.escrow, "order_id").select(
        "order_id", "status", "paid", "amount", "customer_address", "courier_address")
    assert sorted(got.collect()) == sorted(expected.collect())
    assert Store.open(spark, data_root(SF)).shop_orders.collect() == before


def test_ingest_rerun_adds_nothing(spark):
    dest = fresh_dir()
    first = jobs.ingest_log_job(spark, data_root(SF), "store_requests", dest)
    again = jobs.ingest_log_job(spark, data_root(SF), "store_requests", dest)
    landed = spark.read.parquet(f"{dest}/requests")
    assert first == landed.count() == landed.select("seq").distinct().count()
    assert again == 0
    assert spark.read.parquet(f"{dest}/quarantine").filter("body_ok").count() == 0


def test_upload_files_cut_into_splits_keep_their_line_numbers(spark):
    folder = tempfile.mkdtemp(prefix="uploads-")
    texts = {f"{n}.csv": ["" if i % 7 == 0 else f"c{n},line {i} é," + "9" * (i % 50) for i in range(2000 * n + 1)] for n in range(4)}
    for name, lines in texts.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("\r\n".join(lines) + "\r\n" * (name != "2.csv"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        read = read_upload_files(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    found = {(os.path.basename(r.file), r.line_no): r.value for r in read}
    assert len(read) == len(found) and found == {(name, i): line for name, lines in texts.items() for i, line in enumerate(lines)}
