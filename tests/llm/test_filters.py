"""Quality rules, the quality classifier and near-copy joins on small tables built here."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from storeline.llm import ngram_join, quality_classifier, quality_rules
from storeline.functions.components import components
from storeline.llm.ngram_join import Similarity
from storeline.llm.text_statistics import counts

DOCS = "doc_id long, text string, lang string, source string, n_chars long, _kept boolean, _score double"


def words(rng, n, vocabulary=3000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def documents(spark, texts, source=lambda i: f"host{i % 3}"):
    """Rows with columns whose names clash with those that the filters add."""
    return spark.createDataFrame([(i, t, "en", source(i), None, None, None) for i, t in enumerate(texts)], DOCS)


def test_counts_equal_a_plain_count():
    rng = random.Random(3)
    for _ in range(300):
        text = "".join(rng.choice(["a", "b", "é", " ", "\n", "\t", "$", "\x1f", " "]) for _ in range(rng.randrange(80)))
        own = text.replace("\t", " ").replace("\n", " ").split(" ")
        own = [w for w in own if w]
        windows = Counter(zip(own, own[1:], own[2:], strict=False))
        again = {i + j for i in range(len(own) - 2) if windows[tuple(own[i:i + 3])] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if x.strip(" \t")]
        assert counts(text) == (len(own), sum(map(len, own)), text.count("$"), len(lines), len(lines) - len(set(lines)), len(again))
    assert counts(None) == counts("") == (0,) * 6


def test_rules_keep_clean_documents_and_block_bad_hosts(spark):
    rng = random.Random(1)
    good = [" ".join(words(rng, 80)) for _ in range(60)]
    bad = [None, "", "too short", "$ x " * 60, "same words again " * 40, "\n".join(["a line that is repeated often"] * 20)]
    docs = documents(spark, good + bad)
    assert {r.doc_id for r in quality_rules.keep_good(docs).collect()} == set(range(60))
    assert quality_rules.keep_good(docs).columns == docs.columns
    spam = documents(spark, good[:30] + ["short"] * 200, lambda i: "spam" if i > 28 else None if i == 0 else "fine")
    assert {r.doc_id for r in quality_rules.keep_good(spam).collect()} == set(range(29))
    assert quality_rules.keep_good(docs.limit(0)).count() == 0


def test_a_rate_from_few_documents_is_drawn_to_the_mean():
    alpha, beta = quality_rules.beta_prior(0.1, 0.01, 0.0)
    assert (2 + alpha) / (2 + alpha + beta) < 0.5 < (200 + alpha) / (200 + alpha + beta)


def test_classifier_separates_held_out_documents(spark):
    rng = random.Random(2)
    texts = [" ".join(words(rng, rng.randrange(20, 200))) if i % 3 else "!! ".join(w.upper() for w in words(rng, 60, 9))
             for i in range(600)]
    docs = documents(spark, [*texts, None])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)] + [(1, 0), (2, None)], "doc_id long, quality int")
    model = quality_classifier.fit(docs, labels)
    kept = {r.doc_id for r in quality_classifier.keep_accepted(docs, model).collect()}
    unseen = [r.doc_id for r in spark.range(600).filter("crc32(cast(id as string)) % 5 = 0").select(F.col("id").alias("doc_id")).collect()]
    assert np.mean([(i in kept) == (i % 3 > 0) for i in unseen]) > 0.97
    untaught = quality_classifier.fit(docs, labels.limit(0))
    assert quality_classifier.keep_accepted(docs, untaught).count() == 601


def test_isotonic_pools_neighbours_out_of_order():
    at, share = quality_classifier.isotonic(np.array([0.0, 1, 2]), np.array([1.0, 1, 2]), np.array([1.0, 0, 2]))
    assert at.tolist() == [0.5, 2] and share.tolist() == [0.5, 1]


def brute_classes(texts, like):
    """Smallest linked index of each text, by comparing all pairs of sets."""
    sets = []
    for text in texts:
        own = (text or "").lower().split()
        sets.append({tuple(own[i:i + like.words]) for i in range(max(1, len(own) - like.words + 1))} if own else set())
    least = list(range(len(texts)))
    for i in range(len(sets)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if sets[i] and 100 * common >= like.percent * len(sets[i] | sets[j]):
                a, b = sorted((least[i], least[j]))
                least = [a if x == b else x for x in least]
    return {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, least, strict=True))}


@pytest.mark.parametrize("like", [Similarity(3, 90), Similarity(5, 80)])
def test_near_copy_classes_equal_all_pairs(spark, like):
    rng = random.Random(4)
    texts = [None, "", "one", "ONE", "a b", "a b", " \n", *(" ".join(words(rng, rng.randrange(1, 150))) for _ in range(60))]
    passage = words(rng, 40)
    for size in (12, 40, 90, 300, 1600, 2100):
        base = words(rng, size)
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randrange(0, max(2, size // 30))):
                copy[rng.randrange(len(copy))] = f"edit{rng.random()}"
            texts.append(" ".join(copy))
        texts.append(" ".join(words(rng, size) + passage))
    texts += [" ".join(base[:1700] + words(rng, size)) for size in (150, 400, 900)]
    docs = documents(spark, texts)
    found = ngram_join.similarity_classes(docs, like).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_classes(texts, like)


def test_wide_bitmaps_never_overstate_the_difference(spark):
    rng = np.random.default_rng(5)
    rows = []
    for size, other in ((1100, 1300), (2000, 2100), (5000, 4000)):
        pool = np.unique(rng.integers(0, 2**63, 7000).astype(np.uint64))
        a, b = np.sort(pool[:size]), np.sort(pool[300:300 + other])
        rows.append(({"wide": ngram_join.wide_bitmap(a).tolist()}, {"wide": ngram_join.wide_bitmap(b).tolist()}, len(np.setxor1d(a, b))))
    pairs = spark.createDataFrame(rows, "x struct<wide:array<long>>, y struct<wide:array<long>>, differing int")
    assert all(0 < r.found <= r.differing for r in pairs.select("differing", ngram_join.differing_bits().alias("found")).collect())
    assert ngram_join.wide_bitmap(pool[:1024]) is None


def test_one_of_each_class_stays(spark):
    docs = documents(spark, ["a b c d e f", "a b c d e f", "other words altogether", None, None])
    assert sorted(r.doc_id for r in ngram_join.keep_one_of_each(docs).collect()) == [0, 2, 3, 4]
    assert ngram_join.keep_one_of_each(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(
        spark.createDataFrame([(101, 100), (102, 102)], "a long, b long"))
    assert {r.node: r.component for r in components(links).collect()} == {i: 0 for i in range(61)} | {100: 100, 101: 100}
