"""Count the tokens of whole texts under a unigram model, without writing the tokens.

A word's best cut into pieces is found from left to right: the best score up to a character depends only on the
characters before it. So new words go into a trie, each node's best score and number of tokens are
computed once for all words that begin alike, and the number at a word's last node is kept. A text's
count is the sum over its words.

Pieces come from a public vocabulary file. It orders pieces by frequency, and a piece's
log probability is taken as ``-log(order + 3)``, as frequencies of words and pieces fall. Characters without a piece
take one token for each byte of UTF-8.

Defined cases: null and empty texts have no tokens; words are what lies between white space, and each
starts with the vocabulary's mark for a space.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.llm.common import table

SPACE = "▁"
BYTE_SCORE = -13.0
MEMO_WORDS = 1_000_000


def read_pieces(model: bytes) -> dict[str, float]:
    """Log probability of each piece that stands for text."""
    from sentencepiece import SentencePieceProcessor
    reader = SentencePieceProcessor(model_proto=model)
    usable = [i for i in range(reader.get_piece_size())
              if not (reader.is_control(i) or reader.is_byte(i) or reader.is_unknown(i) or reader.is_unused(i))]
    order = sorted(usable, key=lambda i: -reader.get_score(i))
    return {reader.id_to_piece(i): -math.log(rank + 3) for rank, i in enumerate(order)}


class Node:
    """A prefix: its best score, the tokens of that cut, and what may follow."""

    __slots__ = ("after", "score", "tokens")

    def __init__(self, score: float, tokens: int) -> None:
        self.score, self.tokens, self.after = score, tokens, {}


class TokenCounter:
    """Numbers of tokens of words, remembered."""

    def __init__(self, pieces: dict[str, float]) -> None:
        self.pieces, self.longest = pieces, max(map(len, pieces), default=0)
        self.memo: dict[str, int] = {}

    def extend(self, path: list[Node], word: str, end: int) -> Node:
        """The node of ``word[:end]``: the best last piece after the best cut before it."""
        size = len(word[end - 1].encode("utf-8", "surrogatepass"))
        best, tokens = path[end - 1].score + BYTE_SCORE * size, path[end - 1].tokens + size
        for start in range(max(0, end - self.longest), end):
            score = self.pieces.get(word[start:end])
            if score is not None and path[start].score + score > best:
                best, tokens = path[start].score + score, path[start].tokens + 1
        return Node(best, tokens)

    def learn(self, words: set[str]) -> None:
        """Insert words into a trie and remember the count at each one's end."""
        root = Node(0.0, 0)
        for word in words:
            marked, path = SPACE + word, [root]
            for end, letter in enumerate(marked, 1):
                node = path[-1].after.get(letter)
                if node is None:
                    node = path[-1].after[letter] = self.extend(path, marked, end)
                path.append(node)
            self.memo[word] = path[-1].tokens

    def count(self, text: str | None) -> tuple[int, int]:
        """Words and tokens of a text."""
        words = (text or "").split()
        if len(self.memo) > MEMO_WORDS:
            self.memo.clear()
        self.learn({w for w in words if w not in self.memo})
        return len(words), sum(map(self.memo.__getitem__, words))


@lru_cache(maxsize=1)
def worker_counter(model: bytes) -> TokenCounter:
    """One counter for all tasks of a worker, so that its memo serves them all."""
    return TokenCounter(read_pieces(model))


def count_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """doc_id, n_words and n_tokens for every row of ``docs`` (doc_id, text).

    ``tokenizer_dir`` holds ``piece_bpe_32k.model``; by default it is the folder that TOKENIZER_DIR names.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("n_words long, n_tokens long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = worker_counter(shared.value)
        for batch in texts:
            yield pd.DataFrame([counter.count(t) for t in batch], columns=["n_words", "n_tokens"])
    return docs.select("doc_id", count("text").alias("counts")).select("doc_id", "counts.*")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Words and tokens of every document."""
    return count_tokens(table(spark, root, "documents"))
