"""Runs of words and centroid clusters against plain versions, on small tables built here."""

import hashlib
import random

import numpy as np

from storeline.llm import centroid_clusters
from storeline.llm.centroid_clusters import candidates, clustered, hilbert_order
from storeline.llm.periodic_runs import run_report, runs_of, with_runs


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Every run, by trying each period in turn; a stretch keeps its smallest period."""
    seen, found = set(), []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= 2 * period and not any(all(words[start + i] == words[start + i + q] for i in range(length - q))
                                                for q in range(1, period)):
                seen.add((start, length, period))
            start = end + 1
    found = [run for run in seen if run[1] >= 12]
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_plain_search():
    rng = random.Random(3)
    for _ in range(1500):
        letters = "abcdefgh"[:rng.choice([1, 2, 2, 3, 5])]
        words = [rng.choice(letters).encode() for _ in range(rng.randint(0, 60))]
        if len(words) > 5 and rng.random() < 0.5:
            first = rng.randrange(len(words))
            period = 1 + (len(words) - first) // rng.randint(2, 7)
            words = [words[i] if i < first else words[first + (i - first) % period] for i in range(len(words))]
        assert runs_of(words) == plain_runs(words), words


def test_long_runs_take_little_more_than_their_length():
    words = [b"%d" % (i % 7000) for i in range(200_000)]
    assert runs_of(words) == [(0, 200_000, 7000)]


def test_run_report_of_odd_rows(spark):
    texts = {1: None, 2: "", 3: " \t\n", 4: "x " * 12, 5: "é b\nc " * 4 + "d", 6: "a b c d e f g h i j k l m", 7: "a " * 11}
    rows = spark.createDataFrame(list(texts.items()) + [(4, texts[4]), (None, texts[5])], "doc_id long, text string")
    found = run_report(rows).collect()
    assert len(found) == 9 and sum(r.doc_id == 4 for r in found) == 2
    by_id = {r.doc_id: r for r in found}
    nothing = hashlib.sha256(b"").hexdigest()
    assert all(tuple(by_id[i])[1:] == (0, None, None, None, None, nothing, nothing) for i in (1, 2, 3))
    assert tuple(by_id[4])[1:7] == (1, 0, 12, 1, 12000, hashlib.sha256(b"0,12,1\n").hexdigest())
    assert by_id[5].collapsed_sha256 == hashlib.sha256("é b c d".encode()).hexdigest()
    assert by_id[6].n_runs == by_id[7].n_runs == 0


def test_runs_leave_other_columns_alone(spark):
    rows = spark.createDataFrame([("a b " * 6, 1, 2, 3)], "text string, found int, runs int, collapsed int")
    docs, runs, text = with_runs(rows)
    row = docs.first()
    assert (row["found"], row["runs"], row["collapsed"], row[text]) == (1, 2, 3, "a b")
    assert [tuple(r) for r in row[runs]] == [(0, 12, 2)]


def test_hilbert_order_steps_to_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    place = hilbert_order(cells, 3)
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(1) == 1).all()


def test_box_bounds_keep_every_nearest_centroid():
    rng = np.random.default_rng(4)
    centroids = rng.integers(-900, 900, (12, 5))
    left = []
    for _ in range(300):
        vectors = rng.integers(-900, 900, 5) + rng.integers(-60, 60, (40, 5))
        kept = candidates(vectors.min(0), vectors.max(0), centroids)
        assert set(((vectors[:, None] - centroids) ** 2).sum(-1).argmin(1)) <= set(kept)
        left.append(len(kept))
    assert np.mean(left) < 4


def plain_clusters(rows: list[tuple[int, list[float]]], k: int) -> dict:
    ids = [i for i, _ in rows]
    vectors = np.floor(1024 * np.array([v for _, v in rows], float)).astype(np.int64)
    first = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"3:{ids[i]}".encode()).hexdigest())[:k]
    centroids = vectors[first]
    for turn in range(11):
        squares = ((vectors[:, None] - centroids) ** 2).sum(-1)
        nearest = squares.argmin(1)
        for c in range(len(centroids) if turn < 10 else 0):
            if (nearest == c).any():
                centroids[c] = vectors[nearest == c].sum(0) // (nearest == c).sum()
    return {i: (int(nearest[n]), int(squares[n].min())) for n, i in enumerate(ids)}


def test_clusters_equal_plain_rounds(spark, monkeypatch):
    monkeypatch.setattr(centroid_clusters, "BLOCK", 16)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(6, 64))
    rows = [(i, (centres[i % 6] + 0.2 * rng.normal(size=64)).astype(np.float32).tolist()) for i in range(500)]
    rows += [(i, rows[3][1]) for i in range(500, 700)]
    odd = [(900, None), (901, [1.0] * 63), (902, [float("nan")] * 64), (903, [None] * 64), (904, [float("inf")] * 64),
           (905, [3e38] * 64), (None, [0.5] * 64)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = clustered(table).collect()
    assert {r.vec_id: (r.cluster, r.distance) for r in found} == plain_clusters(rows, 8)
    assert len(found) == 700 and {r.inertia for r in found} == {sum(r.distance for r in found)}
    assert all(r.cluster_inertia == sum(s.distance for s in found if s.cluster == r.cluster) for r in found[:50])


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5] * 64), (2, [0.25] * 64)], "vec_id long, embedding array<float>")
    assert sorted((r.vec_id, r.distance) for r in clustered(table).collect()) == [(1, 0), (2, 0)]
    assert clustered(table.limit(0)).collect() == []
