"""Encode whole texts to byte-level BPE token ids, and decode them, as the public tokenizer file defines.

The corpus' frequent words are compiled with their token ids into an automaton
(``lexicon``) that workers map into memory; all other words are merged pair by pair, in the
order of the file's merge list, many words at a time.

A word is frequent if it makes up one in ``RARE`` words of some partition. Every word that is
so frequent in the corpus is so in at least one partition, so all text counts but only few words are
shuffled; ``LEXICON_WORDS`` of them at most are compiled. This decides on speed alone, not on any id.

Defined cases: a null text is encoded as an empty one, to no ids; the file's special strings
inside a text become their ids, as in the library.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.llm.common import table
from storeline.llm.lexicon import Lexicon, compile_words

LEXICON_WORDS = 50_000
RARE = 1_000_000
MEMO_WORDS = 800_000

# How byte-level BPE cuts a text into words.
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Tokens, merges and special strings of a tokenizer file."""

    def __init__(self, text: str) -> None:
        spec = json.loads(text)
        letters = byte_letters()
        ids = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [b""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, number in ids.items():
            self.tokens[number] = bytes(map(letters.__getitem__, token)) if token not in self.special else token.encode()
        for token, number in self.special.items():
            self.tokens[number] = token.encode()
        self.bytes = np.array([ids[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])], np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([self.pair(ids[a], ids[b]) for a, b in pairs], np.int64)
        self.order = np.argsort(keys)
        self.pairs = keys[self.order]
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        self.cut = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None

    @staticmethod
    def pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return a << 32 | b

    def ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Place of each pair in the merge list; its length for pairs that never merge."""
        wanted = self.pair(a, b)
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.order[at], len(self.pairs))

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word, by merging its best pair wherever it occurs until none is left.

        Ids are little-endian unsigned 32-bit integers. All words are merged at once in flat
        arrays; a pair's rank is looked up again only beside a merge.
        """
        out = [b""] * len(words)
        symbols = self.bytes[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        never = len(self.pairs)
        rank, look = np.full(len(symbols), never), np.arange(len(symbols) - 1)
        while len(symbols):
            look = look[owner[look] == owner[look + 1]]
            rank[look] = self.ranks(symbols[look], symbols[look + 1])
            first = np.nonzero(np.append(True, owner[1:] != owner[:-1]))[0]
            best, sizes = np.minimum.reduceat(rank, first), np.diff(np.append(first, len(symbols)))
            done = best == never
            ready = symbols.astype("<u4")
            for word, start, end in zip(owner[first[done]].tolist(), first[done].tolist(),
                                        (first + sizes)[done].tolist(), strict=True):
                out[word] = ready[start:end].tobytes()
            hit = (rank == np.repeat(best, sizes)) & (rank < never)
            # In a run such as "aaa" only every other pair can merge, from the left.
            at = np.arange(len(hit))
            hit &= (at - np.maximum.accumulate(np.where(hit, -1, at))) % 2 == 1
            symbols[hit] = self.merged[rank[hit]]
            rank[hit] = never
            stay = np.repeat(~done, sizes) & ~np.append(False, hit[:-1])
            symbols, owner, rank, hit = symbols[stay], owner[stay], rank[stay], hit[stay]
            beside = hit | np.append(hit[1:], False)
            rank[beside] = never
            look = np.nonzero(beside[:-1])[0]
        return out

    def words(self, text: str) -> list[str]:
        """The text's words and special strings, in order."""
        if self.cut is None or not self.cut.search(text):
            return PATTERN.findall(text)
        words, at = [], 0
        for found in self.cut.finditer(text):
            words += [*PATTERN.findall(text[at:found.start()]), found.group()]
            at = found.end()
        return words + PATTERN.findall(text[at:])


class Encoder:
    """Turns texts into ids: the lexicon first, exact merges for the rest, and a memo of both.

    The memo holds what follows a single space up to the next one, since no word reaches over
    such a space. Only texts with white space in a row are cut into words as a whole.
    """

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon) -> None:
        self.vocabulary, self.lexicon = vocabulary, lexicon
        self.words = {t: i.to_bytes(4, "little") for t, i in vocabulary.special.items()}
        self.chunks: dict[str, bytes | None] = {}

    def learn(self, words: set[str]) -> None:
        """Add the ids of words that are not known yet."""
        new = [w for w in words if w not in self.words]
        raw = [w.encode("utf-8", "surrogatepass") for w in new]
        numbers = self.lexicon.numbers(raw)
        known = numbers >= 0
        merged = iter(self.vocabulary.merge([raw[i] for i in np.nonzero(~known)[0]]))
        for word, number in zip(new, numbers.tolist(), strict=True):
            self.words[word] = next(merged) if number < 0 else self.lexicon.output(number)

    def learn_chunks(self, chunks: set[str]) -> None:
        """Add what follows a space; None where white space meets that space or the next."""
        cut = {c: None if not c or c[0].isspace() or c[-1].isspace() else self.vocabulary.words(" " + c)
               for c in chunks if c not in self.chunks}
        self.learn({w for words in cut.values() for w in words or ()})
        for chunk, words in cut.items():
            self.chunks[chunk] = None if words is None else b"".join(map(self.words.__getitem__, words))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        if len(self.chunks) + len(self.words) > MEMO_WORDS:
            self.__init__(self.vocabulary, self.lexicon)
        cut = [(t or "").split(" ") for t in texts]
        self.learn_chunks({c for chunks in cut for c in chunks[1:]})
        heads, tails = [], []
        for text, (first, *rest) in zip(texts, cut, strict=True):
            ids = list(map(self.chunks.__getitem__, rest))
            if None in ids or first[-1:].isspace():
                first, ids = text or "", []
            heads.append(self.vocabulary.words(first))
            tails.append(b"".join(ids))
        self.learn({w for words in heads for w in words})
        return [b"".join([*map(self.words.__getitem__, words), tail]) for words, tail in zip(heads, tails, strict=True)]

    def decode(self, ids: bytes) -> str:
        """The text that ids stand for; bytes that are no valid UTF-8 become replacement characters."""
        tokens = self.vocabulary.tokens
        return b"".join([tokens[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def worker_encoder(spec: str, compiled: bytes) -> Encoder:
    """One encoder for all tasks of a worker, so that its memo serves them all."""
    return Encoder(Vocabulary(spec), Lexicon(compiled))


def slices(texts: pd.Series, most: int = 2_000_000) -> Iterator[list[str | None]]:
    """The texts in lists of about ``most`` characters, so that few words lie in memory at once."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text or "")
        if size > most:
            yield part
            part, size = [], 0
    if part:
        yield part


def frequent_words(docs: DataFrame, vocabulary: Vocabulary, most: int = LEXICON_WORDS) -> list[bytes]:
    """The most frequent words of all texts, sorted; counted by what stands between two spaces."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            seen: Counter[str] = Counter()
            for text in frame["text"]:
                seen.update((text or "").split(" "))
            least = max(2, seen.total() // RARE)
            yield pd.DataFrame([(c, n) for c, n in seen.items() if n >= least], columns=["chunk", "n"])

    top = (docs.select("text").mapInPandas(count, "chunk string, n long").groupBy("chunk").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "chunk").limit(most).collect())
    seen: Counter[str] = Counter()
    for row in top:
        seen.update(dict.fromkeys(vocabulary.words(" " + row["chunk"]), row["n"]))
    return sorted(w.encode("utf-8", "surrogatepass") for w, _ in seen.most_common(most) if w not in vocabulary.special)


def encoded(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """doc_id, ids (little-endian unsigned 32-bit integers) and the text decoded from them.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json``; by default it is the folder that TOKENIZER_DIR names.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        spec = file.read()
    vocabulary = Vocabulary(spec)
    words = frequent_words(docs, vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast((spec, compile_words(words, vocabulary.merge(words))))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = worker_encoder(*shared.value)
        for frame in frames:
            at = 0
            for part in slices(frame["text"]):
                ids = encoder.encode(part)
                yield pd.DataFrame({"doc_id": frame["doc_id"].iloc[at:at + len(part)].to_numpy(), "ids": ids,
                                    "decoded": [encoder.decode(i) for i in ids]})
                at += len(part)
    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, ids binary, decoded string")


def token_ids(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """doc_id, n_tokens and ids for every row of ``docs``."""
    return encoded(docs, tokenizer_dir).select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), "ids")


def encode_and_decode(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of tokens, and hashes of its ids and of the text decoded from them."""
    return encoded(table(spark, root, "documents")).select(
        "doc_id", F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
