"""Find stretches of a text in which the same words come round again and again, and cut them down to one turn.

A *run* is a stretch of words with smallest period q (words q apart are equal) that spans at least two
periods and that no neighbouring word extends. All runs of a text are found, nested and overlapping ones too:

1. Every word of a long enough run lies in a stretch of ``GRAM`` words that the text holds twice. Arrays of
   hashes find these words; the rest of the text, nearly all of an ordinary one, is done.
2. A suffix automaton is built over each part that is left. Its suffix links form a tree in which the
   path from a prefix to the root holds all strings that end there.
3. Word by word, the path of the prefix that ends there is accessed as in a link-cut tree: it becomes one
   preferred path that remembers this end. Each piece that it takes from an older path names the last place where strings up to
   some length ended before. If that place is no further back than the length, the two copies touch: a square,
   and the length says how far its period reaches to the left. The last end at which a square is seen is where its run ends.

An access costs the logarithm of the text's length on average, so texts of any length can be done, each in one task.

Defined cases: a null text or one without words has no runs and an empty collapsed text; rows are judged one by
one, so repeated ids, ids that are null and further columns do no harm.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.llm.common import free_name

SHORTEST = 12
GRAM = SHORTEST // 2
_ODD = np.uint64(0x9E3779B97F4A7C15)


def repeated_parts(numbers: np.ndarray) -> list[tuple[int, int]]:
    """(first, end) of the parts in which every word belongs to a stretch of ``GRAM`` words found twice."""
    if len(numbers) < SHORTEST:
        return []
    hashes = np.zeros(len(numbers) - GRAM + 1, np.uint64)
    for i in range(GRAM):
        hashes = (hashes ^ (hashes >> np.uint64(29))) * _ODD + numbers[i:i + len(hashes)]
    order = np.argsort(hashes)
    same = hashes[order][1:] == hashes[order][:-1]
    if not same.any():
        return []
    steps = np.zeros(len(numbers) + 1, np.int64)
    twice = np.union1d(order[1:][same], order[:-1][same])
    steps[twice] += 1
    np.subtract.at(steps, twice + GRAM, 1)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(steps) > 0, [0]]).astype(np.int8)))
    return [(a, b) for a, b in edges.reshape(-1, 2).tolist() if b - a >= SHORTEST]


def suffix_automaton(numbers: list[int]) -> tuple[list[int], list[int], list[int]]:
    """(longest length of each state, its suffix link, the state of each prefix); state 1 is the start, 0 is none."""
    length, link, step, prefixes, last = [0, 0], [0, 0], [{}, {}], [], 1
    for number in numbers:
        new = len(length)
        length.append(length[last] + 1)
        link.append(1)
        step.append({})
        state = last
        while state and number not in step[state]:
            step[state][number] = new
            state = link[state]
        if state:
            target = step[state][number]
            if length[target] > length[state] + 1:
                copy = len(length)
                length.append(length[state] + 1)
                link.append(link[target])
                step.append(step[target].copy())
                link[target] = copy
                while state and step[state].get(number) == target:
                    step[state][number] = copy
                    state = link[state]
                target = copy
            link[new] = target
        prefixes.append(new)
        last = new
    return length, link, prefixes


class PreferredPaths:
    """A tree cut into preferred paths, each a splay tree by depth with the end that last went through it."""

    def __init__(self, parents: list[int]):
        self.up = parents[:]
        self.left = [0] * len(parents)
        self.right = [0] * len(parents)
        self.end = [-1] * len(parents)  # counts at the root of a splay tree

    def _raise(self, x: int) -> None:
        """Rotate ``x`` above its parent."""
        up, left, right = self.up, self.left, self.right
        p = up[x]
        g = up[p]
        if left[p] == x:
            child = left[p] = right[x]
            right[x] = p
        else:
            child = right[p] = left[x]
            left[x] = p
        if child:
            up[child] = p
        if left[g] == p:
            left[g] = x
        elif right[g] == p:
            right[g] = x
        up[p], up[x] = x, g

    def _splay(self, x: int) -> None:
        """Make ``x`` the root of its splay tree."""
        up, left, right = self.up, self.left, self.right
        while (p := up[x]) and (left[p] == x or right[p] == x):
            g = up[p]
            if g and (left[g] == p or right[g] == p):
                self.end[x] = self.end[g]
                self._raise(p if (left[g] == p) == (left[p] == x) else x)
            else:
                self.end[x] = self.end[p]
            self._raise(x)

    def access(self, x: int, end: int) -> list[tuple[int, int]]:
        """Prefer the path from ``x`` to the root; the (deepest node, earlier end) of each piece it takes over."""
        pieces, below = [], 0
        while x:
            self._splay(x)
            pieces.append((x, self.end[x]))
            if rest := self.right[x]:
                self.end[rest] = self.end[x]
            self.right[x] = below
            below, x = x, self.up[x]
        self.end[below] = end
        return pieces


def runs_of(words: list[bytes]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least ``SHORTEST`` words, by start, then period."""
    known: dict[bytes, int] = {}
    numbers = np.fromiter((known.setdefault(w, len(known)) for w in words), np.uint64, len(words))
    found = []
    for first, after in repeated_parts(numbers):
        length, link, prefixes = suffix_automaton(numbers[first:after].tolist())
        paths, ends = PreferredPaths(link), {}
        for end, prefix in enumerate(prefixes):
            for node, before in paths.access(prefix, end):
                period = end - before
                if before >= 0 and length[node] >= period:
                    ends[end - length[node] - period + 1, period] = end
        found += [(first + start, end - start + 1, period) for (start, period), end in ends.items()
                  if end - start + 1 >= SHORTEST]
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, without those that a run holds after its first period."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return b" ".join(words if keep.all() else [words[i] for i in np.flatnonzero(keep)])


def with_runs(docs: DataFrame) -> tuple[DataFrame, str, str]:
    """``docs`` (with a column text) and two new columns, whose names are returned: the runs, and the collapsed text."""
    @F.pandas_udf("runs array<struct<start:long,length:long,period:long>>, collapsed string")
    def found(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = (text or "").encode().split()
            runs = runs_of(words)
            rows.append(([dict(zip(("start", "length", "period"), run, strict=True)) for run in runs],
                         collapsed(words, runs).decode()))
        return pd.DataFrame(rows, columns=["runs", "collapsed"])
    both, runs, text = (free_name(docs, c) for c in ("found", "runs", "collapsed"))
    docs = docs.withColumn(both, found("text"))
    return docs.withColumns({runs: F.col(both)["runs"], text: F.col(both)["collapsed"]}).drop(both), runs, text


def run_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): the number of runs, the longest one, and digests of all runs and of the collapsed text.

    The longest run has the most words; of equally long ones, it is that with the smallest start, then period. Without a run it is null.
    """
    found, runs, text = with_runs(docs.select("doc_id", "text"))
    longest = F.element_at(F.array_sort(F.transform(runs, lambda r: F.struct(
        (-r["length"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length")))), 1)
    listed = F.array_join(F.transform(runs, lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    found = found.select("doc_id", F.size(runs).cast("long").alias("n_runs"), F.when(F.size(runs) > 0, longest).alias("best"),
                         F.when(F.size(runs) > 0, F.concat(listed, F.lit("\n"))).otherwise("").alias("listed"), F.col(text).alias("kept"))
    return found.select("doc_id", "n_runs", "best.start", "best.length", "best.period",
                        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
                        F.sha2("listed", 256).alias("runs_sha256"), F.sha2("kept", 256).alias("collapsed_sha256"))
