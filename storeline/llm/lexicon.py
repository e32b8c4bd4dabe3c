"""A word list with token ids as outputs, held as a minimal acyclic automaton in flat arrays.

Words that end alike share states. Each transition knows how many words sort before those
behind it, so walking a word adds up to its number, and the number finds its token ids. The arrays
lie one after another in one block that every worker maps into memory from a file.
"""

from __future__ import annotations

import tempfile

import numpy as np


def compile_words(words: list[bytes], outputs: list[bytes]) -> bytes:
    """The automaton of ``words`` (sorted, distinct, not empty), each with its ids as 32-bit integers."""
    register: dict[tuple, int] = {}
    states: list[tuple[bool, tuple]] = []   # final, ((byte, state), ...)
    below: list[int] = []                   # words from each state on

    def settle(node: list) -> int:
        """The number of the state equal to ``node``, made if there is none yet."""
        key = (node[0], tuple(node[1]))
        if key not in register:
            register[key] = len(states)
            states.append(key)
            below.append(node[0] + sum(below[s] for _, s in node[1]))
        return register[key]

    path, last = [[False, []]], b""
    for word in [*words, b""]:
        shared = next((i for i, (a, b) in enumerate(zip(word, last, strict=False)) if a != b), min(len(word), len(last)))
        while len(path) > shared + 1:
            node = path.pop()
            path[-1][1].append((last[len(path) - 1], settle(node)))
        path += [[False, []] for _ in word[shared:]]
        path[-1][0] = bool(word)
        last = word
    root = settle([False, path[0][1]])

    keys, targets, skips = [], [], []
    for number, (final, edges) in enumerate(states):
        before = int(final)
        for byte, target in edges:
            keys.append(number << 8 | byte)
            targets.append(target)
            skips.append(before)
            before += below[target]
    final = [int(final) for final, _ in states]
    ids = np.frombuffer(b"".join(outputs), "<i4")
    ends = np.cumsum([0, *(len(o) // 4 for o in outputs)])
    parts = [np.asarray(p, np.int32) for p in (keys, targets, skips, final, ends, ids)]
    return np.concatenate([[root], [len(p) for p in parts], *parts]).astype(np.int32).tobytes()


class Lexicon:
    """Looks up many words at once in a compiled automaton."""

    def __init__(self, compiled: bytes) -> None:
        with tempfile.TemporaryFile() as file:
            file.write(compiled)
            file.flush()
            block = np.asarray(np.memmap(file, np.int32, "r"))
        self.root = int(block[0])
        starts = 7 + np.cumsum([0, *block[1:7]])
        self.keys, self.targets, self.skips, self.final, self.ends, self.ids = (
            block[a:b] for a, b in zip(starts[:-1], starts[1:], strict=True))

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """Each word's number, or -1 for words that are not in the lexicon."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        text = np.frombuffer(b"".join(words), np.uint8)
        starts = np.cumsum(lengths) - lengths
        state, number = np.full(len(words), self.root), np.zeros(len(words), np.int64)
        alive = np.nonzero(lengths)[0] if len(self.keys) else np.empty(0, int)
        state[lengths == 0] = -1
        step = 0
        if not len(self.keys):
            state[:] = -1
        while len(alive):
            wanted = state[alive] << 8 | text[starts[alive] + step]
            at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            hit = self.keys[at] == wanted
            state[alive[~hit]] = -1
            alive, at = alive[hit], at[hit]
            number[alive] += self.skips[at]
            state[alive] = self.targets[at]
            step += 1
            alive = alive[lengths[alive] > step]
        known = state >= 0
        known[known] = self.final[state[known]] == 1
        return np.where(known, number, -1)

    def output(self, number: int) -> bytes:
        """Token ids of the word with this number."""
        return self.ids[self.ends[number]:self.ends[number + 1]].tobytes()
