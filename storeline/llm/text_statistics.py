"""Counts over whole texts that quality rules and the quality classifier read.

Words are runs of characters other than space, tab, newline, vertical tab,
form feed and carriage return, which is how ``bytes.split`` cuts.
"""

from __future__ import annotations

import numpy as np

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"


def repeated_words(words: list[bytes]) -> int:
    """Words inside any three-word window that occurs at least twice in the text."""
    n = len(words)
    if n < 4:
        return 0
    numbers = {word: i for i, word in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, n)
    pairs = ids[:-1] * len(numbers) + ids[1:]
    if len(numbers) > 1_000_000:  # three numbers no longer fit in 63 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * len(numbers) + ids[2:]
    order = np.argsort(windows, kind="stable")
    same = np.diff(windows[order]) == 0
    if not same.any():
        return 0
    twice = np.zeros(n - 2, bool)
    twice[order[:-1][same]] = True
    twice[order[1:][same]] = True
    covered = np.zeros(n, bool)
    for shift in range(3):
        covered[shift:n - 2 + shift] |= twice
    return int(covered.sum())


def line_counts(text: str) -> tuple[int, int]:
    """Lines with at least one word, and how many of them equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return len(lines), len(lines) - len(set(lines))


def counts(text: str | None) -> tuple[int, int, int, int, int, int]:
    """(words, code points in words, symbols, lines, repeated lines, repeated words); zeros for null."""
    if not text:
        return 0, 0, 0, 0, 0, 0
    words = text.encode("utf-8", "surrogatepass").split()
    lines, again = line_counts(text)
    return (len(words), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)),
            lines, again, repeated_words(words))
