"""Mixing, sharding, near vectors and archives on small tables built here."""

import base64
import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from storeline.llm import mixing, sharding
from storeline.llm.arc_files import convert, read_warc, write_warc
from storeline.llm.vector_copies import linked_vectors


def test_budgets_follow_weights_and_pass_shortages_to_siblings_first(spark):
    leaves = spark.createDataFrame([("x", "a", 10), ("x", "b", 1000), ("y", "a", 1000), ("y", None, 1000)],
                                   "g0 string, g1 string, tokens long")
    found = mixing.budgets(leaves, 2, [{"x": 0.5, "y": 0.5}, {}], 400, 2).collect()
    assert {(r.g0, r.g1): round(r.budget, 6) for r in found} == {("x", "a"): 20, ("x", "b"): 180, ("y", "a"): 100, ("y", None): 100}
    all_of_x = mixing.budgets(leaves, 2, [{"x": 0.9, "y": 0.1}, {}], 3000, 1).collect()
    assert sum(r.budget for r in all_of_x if r.g0 == "x") == pytest.approx(1010)
    assert sum(r.budget for r in all_of_x) == pytest.approx(3000)


def test_mix_fills_each_leaf_from_epochs(spark):
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 3000, "big").otherwise("small").alias("g"),
                                    F.lit(1).alias("_tokens"), F.lit("kept").alias("_epoch"))
    chosen, epoch = mixing.mix(rows, [F.col("g")], F.lit(5), [{"big": 0.4, "small": 0.6}], budget=12_500)
    taken = Counter((r.g, r.doc_id) for r in chosen.collect())
    assert 5 * sum(n for (g, _), n in taken.items() if g == "big") == 5000
    small = [taken["small", i] for i in range(3000, 4000)]
    assert 5 * sum(small) == 7500 and set(small) == {1, 2}
    assert chosen.drop(epoch).columns == rows.columns
    assert mixing.mix(rows.limit(0), [F.col("g")], F.lit(5))[0].count() == 0


def test_rows_may_have_columns_of_any_name(spark):
    names = ["part", "full", "before", "last_slice", "g0", "e0", "n0", "size", "key", "row", "draw", "_passes", "_running", "slot", "shard", "a.b"]
    rows = spark.range(300).select("id", *(F.lit(n).alias(n) for n in names))
    chosen, epoch = mixing.mix(rows, [F.col("id") % 3], F.lit(2), budget=900, max_epochs=2)
    assert chosen.drop(epoch).columns == rows.columns and chosen.count() == 450
    placed = sharding.place(rows, F.col("id"), ["a", "b"])
    assert placed.count() == 300 and {(r.shard, r.slot) for r in placed.collect()} == {("shard", "slot")}
    assert {r.shard_ for r in placed.select("shard_").collect()} == {"a", "b"}


def test_shards_are_even_and_mostly_stay(spark):
    names = [f"s{i}" for i in range(10)]
    before, after = sharding.fill_table(names, 10007), sharding.fill_table(names[:-1], 10007)
    assert max(Counter(before).values()) - min(Counter(before).values()) <= 1
    assert np.mean([a != b for a, b in zip(before, after, strict=True) if a != 9]) < 0.1
    placed = sharding.place(spark.range(5000), F.col("id"), names).collect()
    assert len(placed) == 5000 and {r.shard for r in placed} == set(names)
    with pytest.raises(ValueError, match="prime"):
        sharding.fill_table(names, 10)


def test_vectors_of_every_length_are_compared(spark):
    rows = [(1, [1.0, 2.0]), (2, [2.0, 4.0]), (3, [1.0, 2.0, 0.0]), (4, [1.0, 2.0, 0.0]), (5, [1.0, 2.0, 0.1]), (6, [3.0])]
    found = linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {1: (1, 1), 2: (1, 1), 3: (2, 3), 4: (2, 3), 5: (2, 3), 6: (0, 6)}
    assert linked_vectors(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")).count() == 1


def test_near_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(40, 32))
    rows = np.concatenate([centres, *(centres[:4] + rng.normal(size=(4, 32)) * 0.12 for _ in range(50)), [centres[9]] * 30])
    odd = [None, [0.0] * 32, [float("nan")] * 32, [None] * 32, [1.0], [float("inf")] * 32]
    table = spark.createDataFrame([(i, v) for i, v in enumerate([*rows.astype(np.float32).tolist(), *odd])],
                                  "vec_id long, embedding array<float>")
    found = {r.vec_id: r for r in linked_vectors(table).collect()}
    unit = rows.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    expected = (unit @ unit.T >= 0.95).sum(1) - 1
    got = np.array([found[i].n_links for i in range(len(rows))])
    assert got.sum() >= 0.9 * expected.sum() and (got <= expected).all()
    assert all(found[len(rows) + i].n_links == 0 and found[len(rows) + i].kept for i in range(len(odd)))
    assert len(found) == len(rows) + len(odd) and {found[i].component_id for i in range(240, 270)} == {9}
    assert linked_vectors(table.limit(0)).count() == 0


def archive(version, payloads):
    """A small ARC file made up for this test."""
    rest = b"" if version == 1 else b" 200 - - 0 f.arc"
    fields = "URL IP-address Archive-date Content-type" + (" " if version == 1 else " Result-code Checksum Location Offset Filename ")
    about = f"{version} 0 test\n{fields}Archive-length\n".encode()
    out = b"filedesc://f.arc 0.0.0.0 20200101000000 text/plain" + rest + b" %d\n" % len(about) + about + b"\n"
    for i, payload in enumerate(payloads):
        block = b"HTTP/1.1 200 OK\r\nX-Number: %d\r\n\r\n" % i + payload
        out += b"http://example.com/a b 192.0.2.1 20200102030405 text/html" + rest + b" %d\n" % len(block) + block + b"\n"
    return out


@pytest.mark.parametrize("version", [1, 2])
def test_archives_come_back_whole(spark, tmp_path, version):
    payloads = [b"one", b"", b"\x00\xff WARC/1.0\r\n\r\n\r\n", b"one", b"", b"last\n"]
    records = convert(spark.createDataFrame([("f.arc", archive(version, payloads)), ("empty.arc", None)], "path string, content binary"))
    number = F.regexp_extract(F.decode("block", "ISO-8859-1"), r"X-Number: (\d+)", 1).cast("int")
    write_warc(records, str(tmp_path / "warc"), keep_last=number)
    read = {r.n: r for r in read_warc(spark, str(tmp_path / "warc")).withColumn("n", number).collect()}
    assert [read[i].record_type for i in range(6)] == ["revisit", "revisit", "response", "response", "response", "response"]
    assert (read[0].refers_to, read[1].refers_to) == (read[3].record_id, read[4].record_id)
    for i, payload in enumerate(payloads):
        assert read[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert bytes(read[i].block).endswith(b"\r\n\r\n" + (payload if i > 1 else b""))
        assert (read[i].url, read[i].date) == ("http://example.com/a b", "2020-01-02T03:04:05Z")


def test_addresses_with_line_breaks_and_changed_records(spark, tmp_path):
    records = convert(spark.createDataFrame([("f.arc", archive(1, [b"text"]))], "path string, content binary"))
    write_warc(records.withColumn("url", F.lit("http://x/\r\nWARC-Type: none")), str(tmp_path / "warc"), keep_last=F.lit(1))
    assert [r.url for r in read_warc(spark, str(tmp_path / "warc")).collect()] == ["http://x/%0D%0AWARC-Type: none"]
    write_warc(records.withColumn("block", F.concat("block", F.lit(b"!"))), str(tmp_path / "changed"), keep_last=F.lit(1))
    with pytest.raises(Exception, match="does not match its digest"):
        read_warc(spark, str(tmp_path / "changed")).count()


def test_a_length_beyond_the_file_is_an_error(spark):
    cut = spark.createDataFrame([("f.arc", archive(1, [b"text"])[:-5])], "path string, content binary")
    with pytest.raises(Exception, match="length at byte"):
        convert(cut).count()
