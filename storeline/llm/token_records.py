"""Write token ids as length-delimited binary records with checksums, and an index for shuffled reads.

A record is: length of the body (8 bytes), masked checksum of those 8 bytes (4), body, masked
checksum of the body (4), a newline. All numbers are little-endian. The body is the document's id (8 bytes)
and its token ids (2 bytes each, so the vocabulary may have 65,536 at most). Checksums are CRC-32, rotated by 15 bits and shifted by a
constant, so that a checksum of data that holds checksums stays useful.

Files follow one another in the order of document ids, and so do the records in them. The index is a
Parquet table with each record's file, offset, length, id and first token's place in the whole
sequence, so that a reader can visit records in any order.

Texts are encoded by the ``tokenizers`` library. Since no token reaches over white space, each
distinct word is encoded once and remembered.

Defined cases: a null text is written as an empty one, with the end token alone; a row without an id is
written under the smallest 64-bit number, which reads back as null; rows that repeat an id follow each other.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storeline.llm.byte_files import read_files, write_records
from storeline.llm.common import table
from storeline.session import fresh_folder, saved

END_OF_TEXT = 1
NO_ID = -2**63
MEMO_WORDS = 800_000
LINE_WORDS = 200

_STOPS = b".,;:!?"


def masked(data: bytes) -> bytes:
    """The data's checksum, rotated and shifted."""
    crc = zlib.crc32(data)
    return ((((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF).to_bytes(4, "little")


def frame(doc_id: int, ids: bytes) -> bytes:
    """A record without its final newline."""
    body = doc_id.to_bytes(8, "little", signed=True) + ids
    length = len(body).to_bytes(8, "little")
    return b"".join([length, masked(length), body, masked(body)])


def records(content: bytes) -> Iterator[tuple[int, int, bytes]]:
    """(offset, doc_id, ids) of each record of a file; a wrong checksum or length is an error."""
    at, view = 0, memoryview(content)
    while at < len(view):
        length = int.from_bytes(view[at:at + 8], "little")
        body = bytes(view[at + 12:at + 12 + length])
        if masked(bytes(view[at:at + 8])) != view[at + 8:at + 12] or masked(body) != view[at + 12 + length:at + 16 + length]:
            raise ValueError(f"damaged record at byte {at}")
        yield at, int.from_bytes(body[:8], "little", signed=True), body[8:]
        at += length + 17


class WordEncoder:
    """Encodes texts word by word with the library, remembering each word's ids."""

    def __init__(self, spec: str) -> None:
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self.tokenizer.get_vocab_size() > 2**16:
            raise ValueError("the vocabulary has ids beyond two bytes")
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(2**16, bool)  # whether a token ends a stretch of letters
        self.last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.memo: dict[bytes, bytes] = {}

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word by itself."""
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [np.array(e.ids, "<u2").tobytes() for e in found]

    def encode_letters(self, words: list[str]) -> list[bytes]:
        """Ids of words that are letters only: they are encoded in long lines, which are cut after each last token."""
        lines = [" ".join(words[i:i + LINE_WORDS]) for i in range(0, len(words), LINE_WORDS)]
        found = self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)
        ids = np.concatenate([np.zeros(0, "<u2"), *(np.array(e.ids, "<u2") for e in found)]).astype("<u2")
        ends = (2 * (np.flatnonzero(self.last[ids]) + 1)).tolist()
        if len(ends) != len(words):  # the library counts some character as no letter
            return self.encode_words(words)
        data = ids.tobytes()
        return [data[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def learn(self, words: set[bytes]) -> None:
        """Encode new words; stops after a letter are tokens of their own, so they are cut off first."""
        stopped = [(word, stem) for word in words if len(stem := word.rstrip(_STOPS)) < len(word) and stem[-1:].isalpha()]
        new = words.difference(word for word, _ in stopped)
        new.update(stem for _, stem in stopped)
        new.update({word[len(stem):] for word, stem in stopped})
        texts = {word: word.decode("utf-8", "replace") for word in new.difference(self.memo)}
        letters = [word for word, text in texts.items() if text.isalpha()]
        other = [word for word, text in texts.items() if not text.isalpha()]
        self.memo.update(zip(letters, self.encode_letters([texts[w] for w in letters]), strict=True))
        self.memo.update(zip(other, self.encode_words([texts[w] for w in other]), strict=True))
        self.memo.update({word: self.memo[stem] + self.memo[word[len(stem):]] for word, stem in stopped})

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 16-bit integers."""
        if len(self.memo) > MEMO_WORDS:
            self.memo.clear()
        cut = []
        for text in texts:
            data = text.encode("utf-8", "replace")
            cut.append((data if b"<" in data else data.lower()).split())  # special strings are found before the case is changed
        self.learn(set().union(*cut).difference(self.memo))
        return [b"".join(map(self.memo.__getitem__, words)) for words in cut]


@lru_cache(maxsize=1)
def worker_encoder(spec: str) -> WordEncoder:
    """One encoder for all tasks of a worker, so that its memo serves them all."""
    return WordEncoder(spec)


def write_tokens(docs: DataFrame, path: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the tokens of ``docs`` (doc_id, text) under ``path`` and return the index.

    ``tokenizer_dir`` holds ``word_bpe_49k.json``; by default it is the folder that TOKENIZER_DIR names.
    """
    spark = docs.sparkSession
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, end = worker_encoder(shared.value), END_OF_TEXT.to_bytes(2, "little")
        for rows in frames:
            for start in range(0, len(rows), 500):
                part = rows.iloc[start:start + 500]
                ids = encoder.encode(part["text"].tolist())
                yield pd.DataFrame({"record": [frame(d, i + end) for d, i in zip(part["doc_id"].tolist(), ids, strict=True)]})

    files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
               .repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id"))
    write_records(ordered.mapInPandas(run, "record binary"), F.col("record"), "\n", f"{path}/records")
    index = index_of(read_tokens(spark, path))
    index.write.parquet(f"{path}/index")
    return spark.read.schema(index.schema).parquet(f"{path}/index")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """file, position, doc_id, ids (4 bytes each) and the number of tokens before them in the file, for every record."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in frames:
            for name, content in zip(files["path"], files["content"], strict=True):
                before, rows = 0, []
                for at, doc_id, ids in records(content):
                    wide = np.frombuffer(ids, "<u2").astype("<u4").tobytes()
                    rows.append((name, at, None if doc_id == NO_ID else doc_id, wide, before))
                    before += len(ids) // 2
                    if len(rows) == 2000:
                        yield _records_frame(rows)
                        rows = []
                yield _records_frame(rows)
    return read_files(spark, f"{path}/records").mapInPandas(
        run, "file string, position long, doc_id long, ids binary, before long")


def _records_frame(rows: list[tuple]) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=["file", "position", "doc_id", "ids", "before"])
    return out.astype({"doc_id": "Int64"})


def index_of(read: DataFrame) -> DataFrame:
    """Where each record lies, its tokens' start in the whole sequence, their number and checksum."""
    rows = saved(read.select("file", "position", "doc_id", "before", F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
                             F.crc32("ids").alias("ids_crc32")), "records")
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("tokens"))
    # Spark pads part numbers to five digits, so longer names come later.
    earlier = F.sum("tokens").over(Window.orderBy(F.length("file"), "file").rowsBetween(Window.unboundedPreceding, -1))
    starts = files.select("file", F.coalesce(earlier, F.lit(0)).alias("first"))
    return (rows.join(F.broadcast(starts), "file")  # one row for each file
            .select("file", "position", "doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"))


def write_and_read_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place and number of tokens in the written sequence, and its ids' checksum."""
    index = write_tokens(table(spark, root, "documents"), fresh_folder(spark, "tokens"))
    return index.select("doc_id", "start", "n_tokens", "ids_crc32", "file", "position")
