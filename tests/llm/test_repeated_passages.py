"""Removal of shared byte strings against a plain search, on small texts built here."""

import random

import numpy as np
import pytest

from storeline.llm import repeated_passages
from storeline.llm.repeated_passages import LENGTH, maximal_repeats, suffix_array, without_repeats


def plain_removal(rows: list[tuple[int, bytes]]) -> dict[int, tuple[bytes, int, int]]:
    """Kept bytes, removed bytes and removed runs, by looking up every string of ``LENGTH`` bytes."""
    first: dict[bytes, int] = {}
    for doc_id, text in sorted(rows):
        for i in range(len(text) - LENGTH + 1):
            first.setdefault(text[i:i + LENGTH], doc_id)
    out = {}
    for doc_id, text in rows:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - LENGTH + 1):
            if first[text[i:i + LENGTH]] < doc_id:
                gone[i:i + LENGTH] = True
        runs = int(np.diff(np.concatenate([[0], gone.astype(int)])).clip(0).sum())
        out[doc_id] = (np.frombuffer(text, np.uint8)[~gone].tobytes(), int(gone.sum()), runs)
    return out


def made_up_texts() -> list[tuple[int, str]]:
    """Texts that share passages, whole texts, one very common line and a stretch that repeats itself."""
    rng = random.Random(7)

    def prose(n: int, letters: str = "abcdeé \n") -> str:
        return "".join(rng.choice(letters) for _ in range(n))
    passages = [prose(n) for n in (49, 50, 51, 70, 300)]
    line = prose(90)
    texts = [prose(rng.randint(0, 200)) + rng.choice(passages)[rng.randint(0, 9):] + prose(rng.randint(0, 90)) + rng.choice(passages)
             for _ in range(120)]
    texts += [prose(40) + line + prose(40) for _ in range(60)]
    texts += [texts[5], texts[5], texts[7][:-1] + "!", "xy" * 90, "y" + "xy" * 60, "", "a" * 49, "\0" * 70, "b" + "\0" * 60]
    return list(enumerate(texts, 1))


@pytest.mark.parametrize("most", [20_000, 5])
def test_removal_equals_plain_search(spark, most):
    texts = made_up_texts()
    random.Random(1).shuffle(texts)
    docs, kept = without_repeats(spark.createDataFrame(texts, "doc_id long, text string"), most)
    found = {r["doc_id"]: (bytes(r[kept]["text"]), r[kept]["removed"], r[kept]["runs"]) for r in docs.collect()}
    assert found == plain_removal([(i, t.encode()) for i, t in texts])


def test_texts_longer_than_a_chunk_lose_no_stretch(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "CHUNK", 128)
    rng = random.Random(2)
    shared = "".join(rng.choice("abcdefgh") for _ in range(700))
    texts = [(1, shared), (2, "zz" + shared[100:650] + "z"), (3, shared[300:] + shared[:200])]
    pieces = [p for pieces, _ in repeated_passages.chunks([t.encode() for _, t in texts]) for p in pieces]
    stretches = {t[i:i + LENGTH].encode() for _, t in texts for i in range(len(t) - LENGTH + 1)}
    assert {p[i:i + LENGTH] for p in pieces for i in range(len(p) - LENGTH + 1)} == stretches
    docs, kept = without_repeats(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r["doc_id"]: bytes(r[kept]["text"]) for r in docs.collect()} == {1: shared.encode(), 2: b"zzz", 3: b""}


def test_repeats_are_maximal_and_complete():
    texts = [b"xxabcabcdyy", b"zabcdw", b"abc"]
    text, first, before, common = suffix_array(texts, 3)
    groups = {texts[text[a]][first[a]:first[a] + size]: sorted(zip(text[a:b + 1].tolist(), first[a:b + 1].tolist(), strict=True))
              for a, b, size, _ in maximal_repeats(before, common, text, 3)}
    assert groups == {b"abc": [(0, 2), (0, 5), (1, 1), (2, 0)], b"abcd": [(0, 5), (1, 1)]}


def test_odd_rows(spark):
    text = "".join(random.Random(3).choice("abcdefgh ") for _ in range(120))
    rows = [(1, None, 1), (None, text, 2), (4, text, 3), (4, "_" + text, 4), (5, text + ".", 5)]
    table = spark.createDataFrame(rows, "doc_id long, text string, kept int")
    docs, kept = without_repeats(table)
    assert {r["kept"]: bytes(r[kept]["text"]).decode() for r in docs.collect()} == {1: "", 2: text, 3: text, 4: "_" + text, 5: "."}
    assert without_repeats(table.limit(0))[0].count() == 0
