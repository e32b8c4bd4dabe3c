"""Find byte strings that several documents share, and remove them from all but the first document.

1. Of equal texts only that with the smallest id goes on.
2. In every stretch of ``LENGTH`` bytes the ``ANCHOR`` bytes with the smallest hash are its *anchor*. Neighbouring stretches with the
   same anchor form a *context*, 64 bytes on average. Equal stretches have equal anchors, so they lie in contexts with one
   key. Contexts whose key occurs once in the table are done; a filter of fixed size sorts most of them out,
   and those that it lets through cost time but change nothing.
3. Equal contexts become one, with the smallest and largest id that hold it. Contexts of a key meet in one task, where a suffix array of them is
   sorted and scanned with a stack: its common-prefix intervals form a tree, and an interval whose
   occurrences differ in the byte before them is a maximal repeat, returned with all its occurrences.
4. Contexts of a key that has too many for a task are cut into single stretches, which Spark groups.
5. Every occurrence is removed from documents that do not hold the smallest id of its group.

Memory depends on the length of a text and on ``MOST_CONTEXTS``, not on how often a passage occurs.

Defined cases: a null text is empty; a row without an id keeps its text and takes nothing from others; rows that
repeat an id take nothing from each other. Bytes are removed wherever they lie, so what is kept may not be valid UTF-8.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType

from storeline.llm.common import BROADCAST_ROWS, free_name, small_side, table
from storeline.session import saved

LENGTH = 50
ANCHOR = 24  # three times eight, as the hashes are made
MOST_CONTEXTS = 20_000
CHUNK = 1 << 20
PLACE_BITS = 22
FILTER_BITS = 27

_ODD = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(1).integers(0, 2**64, 256, dtype=np.uint64)


def anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``ANCHOR`` bytes from each position on."""
    hashes, factor = _BYTES[data], _ODD
    for size in (1, 2, 4):
        hashes = hashes[:-size] * np.uint64(factor) + hashes[size:]
        factor = factor * factor % 2**64
    hashes = (hashes[:-16] * np.uint64(factor) + hashes[8:-8]) * np.uint64(factor) + hashes[16:]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(_ODD)
    return hashes ^ (hashes >> np.uint64(29))


def least_of_each(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[:len(values) - width + size], values[width - size:]) if size < width else values


def contexts_of(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(piece, first byte, number of stretches, key) of every context, for at most 2^PLACE_BITS bytes in all."""
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    stretches = np.maximum(sizes - LENGTH + 1, 0)
    if not stretches.any():
        return (np.zeros(0, np.int64),) * 4
    hashes = anchor_hashes(np.frombuffer(b"".join(pieces), np.uint8))
    places = np.arange(len(hashes), dtype=np.uint64)
    least = least_of_each(hashes >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | places, LENGTH - ANCHOR + 1)
    piece = np.repeat(np.arange(len(pieces)), stretches)
    first = np.arange(len(piece)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
    least = least[first + np.repeat(np.cumsum(sizes) - sizes, stretches)]
    new = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (piece[1:] != piece[:-1])]))
    return piece[new], first[new], np.diff(np.append(new, len(piece))), (least[new] >> np.uint64(PLACE_BITS)).astype(np.int64)


def chunks(texts: list[bytes]) -> Iterator[tuple[list[bytes], list[tuple[int, int]]]]:
    """Texts in lists of about ``CHUNK`` bytes, long ones cut so that no stretch is lost, each with (text, first byte)."""
    pieces, origins, size = [], [], 0
    for number, text in enumerate(texts):
        for first in range(0, max(len(text) - LENGTH + 1, 0), CHUNK):
            pieces.append(text[first:first + CHUNK + LENGTH - 1])
            origins.append((number, first))
            size += len(pieces[-1])
            if size >= CHUNK:
                yield pieces, origins
                pieces, origins, size = [], [], 0
    if pieces:
        yield pieces, origins


def keys_of(docs: DataFrame) -> DataFrame:
    """The key of every context in ``docs``."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for pieces, _ in chunks([t.encode() for t in frame["text"]]):
                yield pd.DataFrame({"keys": [contexts_of(pieces)[3]]})
    return docs.select("text").mapInPandas(run, "keys array<long>").select(F.explode("keys").alias("key"))


def repeated_keys(keys: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """A test for arrays of keys: whether each may be among ``keys`` more than once.

    It looks up one of 2^FILTER_BITS bits for each key, so it never misses one but lets others through.
    """
    bit = F.col("key").bitwiseAND(F.lit((1 << FILTER_BITS) - 1)) + 1  # Spark counts them from 1
    parts = (keys.groupBy("key").count().filter("count > 1").groupBy(F.bitmap_bucket_number(bit).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")))
    bits = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for row in parts.toLocalIterator():  # 4096 rows of 4 KB at most
        part = np.frombuffer(row["bits"], np.uint8)
        bits[(row["part"] - 1) * len(part):row["part"] * len(part)] = part
    sent = keys.sparkSession.sparkContext.broadcast(bits)

    def test(keys: np.ndarray) -> np.ndarray:
        places = keys & ((1 << FILTER_BITS) - 1)
        return (sent.value[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)
    return test


def shared_contexts(docs: DataFrame, repeated: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """doc_id, version, first byte and bytes of every context whose key may occur elsewhere."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids, versions = frame["doc_id"].to_numpy(), frame["version"].to_numpy()
            for pieces, origins in chunks([t.encode() for t in frame["text"]]):
                piece, first, count, key = contexts_of(pieces)
                some = np.flatnonzero(repeated(key))
                piece, first, end = piece[some], first[some], (first + count)[some] + LENGTH - 1
                text, skipped = np.array(origins).T
                yield pd.DataFrame({"doc_id": ids[text[piece]], "version": versions[text[piece]], "first": first + skipped[piece],
                                    "context": [pieces[p][a:b] for p, a, b in zip(piece.tolist(), first.tolist(), end.tolist(), strict=True)]})
    return docs.select("doc_id", "version", "text").mapInPandas(run, "doc_id long, version int, first long, context binary")


def suffix_array(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, first byte, byte before it, bytes in common with the suffix before) of all suffixes of ``length`` bytes or more, sorted.

    The byte before the start of a text counts as unlike any other.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    counts = np.maximum(sizes - length + 1, 0)
    text = np.repeat(np.arange(len(texts)), counts)
    first = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    width = -(-int(sizes.max()) // 8) * 8
    data = np.frombuffer(b"".join(texts) + bytes(width), np.uint8)
    place = first + (np.cumsum(sizes) - sizes)[text]
    left = sizes[text] - first
    suffixes = np.where(np.arange(width) < left[:, None], data[place[:, None] + np.arange(width)], 0).astype(np.uint8)
    order = np.lexsort(suffixes.view(">u8").T[::-1])
    text, first, left, suffixes = text[order], first[order], left[order], suffixes[order]
    before = np.where(first > 0, data[place[order] - 1].astype(np.int64), -1)
    differ = suffixes[1:] != suffixes[:-1]
    common = np.where(differ.any(1), differ.argmax(1), width)
    common = np.minimum(common, np.minimum(left[1:], left[:-1]))
    return text, first, before, np.concatenate([[0], common])


def maximal_repeats(before: np.ndarray, common: np.ndarray, values: np.ndarray, length: int) -> list[tuple[int, int, int, int]]:
    """(first, last, bytes, least value) of each interval of a suffix array that is a maximal repeat of ``length`` bytes or more.

    The scan keeps the open intervals, each inside the one below it on the stack. An interval that closes is a repeat
    that no further byte to the right extends; it is maximal if the bytes before its suffixes differ, too.
    """
    found, stack = [], []
    joined = common >= length
    edges = np.flatnonzero(joined | np.concatenate([[False], joined[:-1]]) | np.concatenate([joined[1:], [False]]))
    befores, commons, leasts = before[edges].tolist(), common[edges].tolist(), values[edges].tolist()
    edges = edges.tolist()
    for n in range(1, len(edges) + 1):
        shared = commons[n] if n < len(edges) and commons[n] >= length else 0
        start, byte, least = edges[n - 1], befores[n - 1], leasts[n - 1]
        while stack and stack[-1][0] >= max(shared, 1):
            size, opened, other, lowest = stack.pop()
            byte = byte if byte == other else -1
            least, start = min(least, lowest), opened
            if size == shared:
                break
            if byte < 0:
                found.append((start, edges[n - 1], size, least))
        if shared:
            stack.append((shared, start, byte, least))
    return found


def repeats_in_contexts(frame: pd.DataFrame) -> pd.DataFrame:
    """context, offset, bytes and smallest id of every occurrence of a maximal repeat that some document must give up."""
    text, first, before, common = suffix_array(frame["bytes"].tolist(), LENGTH)
    smallest, largest = frame["smallest"].to_numpy(), frame["largest"].to_numpy()
    found = np.array(maximal_repeats(before, common, smallest[text], LENGTH), np.int64).reshape(-1, 4)
    counts = found[:, 1] - found[:, 0] + 1
    suffix = np.arange(counts.sum()) + np.repeat(found[:, 0] - np.cumsum(counts) + counts, counts)
    size, least = np.repeat(found[:, 2], counts), np.repeat(found[:, 3], counts)
    out = pd.DataFrame({"context": frame["context"].to_numpy()[text[suffix]], "at": first[suffix], "size": size, "least": least})
    return out[largest[text[suffix]] > least].sort_values("size").drop_duplicates(["context", "at", "least"], keep="last")


@F.pandas_udf(LongType())
def context_key(contexts: pd.Series) -> pd.Series:
    """The key of each context."""
    texts, keys = contexts.tolist(), []
    for first in range(0, len(texts), CHUNK // 100):
        keys.append(contexts_of(texts[first:first + CHUNK // 100])[3])
    return pd.Series(np.concatenate([np.zeros(0, np.int64), *keys]))


def repeats(contexts: DataFrame, most: int = MOST_CONTEXTS) -> DataFrame:
    """context (a hash), at, size and least for the repeats in ``contexts`` (doc_id, context), one row an occurrence."""
    once = contexts.groupBy("context").agg(F.min("doc_id").alias("smallest"), F.max("doc_id").alias("largest"))
    once = saved(once.select(F.xxhash64("context").alias("context"), F.col("context").alias("bytes"), "smallest", "largest",
                             context_key("context").alias("key")), "contexts")
    whole = once.filter("smallest < largest").select("context", F.lit(0).alias("at"), F.length("bytes").alias("size"),
                                                     F.col("smallest").alias("least"))
    repeated = repeated_keys(once.select("key"))
    several = once.filter(F.pandas_udf(lambda keys: pd.Series(repeated(keys.to_numpy())), BooleanType())("key"))
    # A key has more than ``most`` contexts, so there are few.
    crowded = small_side(saved(once.groupBy("key").count().filter(F.col("count") > most).select("key"), "crowded-keys"))
    tasks = max(1, once.count() // most)
    together = (several.join(crowded, "key", "left_anti").groupBy(F.pmod("key", F.lit(tasks)).alias("task"))
                .applyInPandas(repeats_in_contexts, "context long, at int, size int, least long"))
    single = once.join(crowded, "key").select("context", "smallest", "largest", F.explode(F.transform(
        F.sequence(F.lit(0), F.length("bytes") - LENGTH),
        lambda i: F.struct(i.alias("at"), F.xxhash64(F.col("bytes").substr(i + 1, F.lit(LENGTH))).alias("stretch")))).alias("s"))
    single = single.select("context", "smallest", "largest", "s.at", "s.stretch")
    first = single.groupBy("stretch").agg(F.min("smallest").alias("least"))
    single = (single.join(first, "stretch").filter("least < largest")
              .select("context", "at", F.lit(LENGTH).alias("size"), "least"))
    return whole.unionByName(together).unionByName(single)


@F.pandas_udf(ArrayType(LongType()))
def merged(pieces: pd.Series) -> pd.Series:
    """First byte and end of each removed run, one after the other, from pieces coded as first byte * 128 + bytes."""
    runs = []
    for codes in pieces:
        codes = np.sort(codes)
        first, end = codes >> 7, np.maximum.accumulate((codes >> 7) + (codes & 127))
        new = np.concatenate([[True], first[1:] > end[:-1]])
        runs.append(np.stack([first[new], end[np.append(np.flatnonzero(new)[1:] - 1, len(end) - 1)]], 1).ravel())
    return pd.Series(runs)


def removed_runs(docs: DataFrame, most: int = MOST_CONTEXTS) -> DataFrame:
    """doc_id, version and runs of each of ``docs`` (doc_id, version, text) that holds strings of an earlier one."""
    contexts = saved(shared_contexts(docs, repeated_keys(keys_of(docs))), "places-of-contexts")
    found = repeats(contexts.select("doc_id", "context"), most)
    found = found.groupBy("context").agg(F.collect_list(F.struct("at", "size", "least")).alias("repeats"))
    places = contexts.select(F.xxhash64("context").alias("context"), "doc_id", "version", "first").join(found, "context")
    codes = F.transform(F.filter("repeats", lambda r: r["least"] < F.col("doc_id")),
                        lambda r: (F.col("first") + r["at"]) * 128 + r["size"])
    pieces = places.select("doc_id", "version", codes.alias("pieces")).filter(F.size("pieces") > 0)
    return (pieces.groupBy("doc_id", "version").agg(F.flatten(F.collect_list("pieces")).alias("pieces"))
            .select("doc_id", "version", merged("pieces").alias("runs")))


def text_version(text: Column) -> Column:
    """Tells apart the texts of rows that repeat an id."""
    return F.xxhash64(text).bitwiseAND(F.lit(2**31 - 1)).cast("int")


def without_repeats(docs: DataFrame, most: int = MOST_CONTEXTS) -> tuple[DataFrame, str]:
    """``docs`` (doc_id, text) and a column, whose name is returned: what is kept of the text, and the bytes and runs removed."""
    rows = docs.select("doc_id", "text").filter(F.col("doc_id").isNotNull() & (F.octet_length("text") >= LENGTH))
    rows = rows.select("doc_id", "text", text_version(F.col("text")).alias("version"), F.xxhash64("text").alias("hash"))
    firsts = rows.groupBy("hash").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).filter("least < most")
    copies = saved(rows.select("doc_id", "version", "hash").join(small_side(saved(firsts, "repeated-texts")), "hash")
                   .filter("doc_id > least").select("doc_id", "version").distinct(), "copies")
    runs = saved(removed_runs(rows.join(small_side(copies), ["doc_id", "version"], "left_anti"), most), "removed-runs")
    changes = runs.unionByName(copies.withColumn("runs", F.array(F.lit(0), F.lit(2**62)).cast("array<long>")))
    numbers = runs.agg(F.coalesce(F.sum(F.size("runs")), F.lit(0))).first()[0] + 4 * copies.count()
    changes = F.broadcast(changes) if numbers <= 4 * BROADCAST_ROWS else changes

    @F.pandas_udf("text binary, removed long, runs long")
    def cut(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        kept = []
        for text, limits in zip(texts, runs, strict=True):
            data = (text or "").encode()
            if limits is None:
                kept.append((data, 0, 0))
                continue
            limits = np.minimum(limits, len(data)).tolist()
            rest = b"".join(data[a:b] for a, b in zip([0, *limits[1::2]], [*limits[::2], len(data)], strict=True))
            kept.append((rest, len(data) - len(rest), len(limits) // 2))
        return pd.DataFrame(kept, columns=["text", "removed", "runs"])
    version, ids, number, out = (free_name(docs, c) for c in ("text_version", "changed_id", "changed_runs", "kept"))
    changes = changes.select(F.col("doc_id").alias(ids), F.col("version").alias(version), F.col("runs").alias(number))
    joined = docs.join(changes, (F.col("doc_id") == F.col(ids)) & (text_version(F.col("text")) == F.col(version)), "left")
    return joined.withColumn(out, cut("text", number)).drop(ids, version, number), out


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages that earlier ones hold."""
    docs, kept = without_repeats(table(spark, root, "documents").select("doc_id", "text"))
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                       F.col(kept)["removed"].alias("n_removed"), F.col(kept)["runs"].alias("n_spans"),
                       F.sha2(F.col(kept)["text"], 256).alias("kept_sha256"))
