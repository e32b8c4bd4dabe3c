"""Join documents whose sets of word n-grams have a Jaccard similarity at or above a threshold.

Every linked pair is found; the result is the class of each document, not the
pairs inside a class.

1. A text becomes its sorted set of hashed n-grams. Equal sets are one node from here on.
2. Sizes fall into bands. Two sets of a band that are similar enough differ in at most d elements, so if
   the hash range is cut into more than d parts, some part of both is the same. A *tile* is
   all sets of a size band with one equal part; a set also enters the next band's tiles if its partner
   could lie there. Parts hold about ten n-grams, so a common line or passage does not fill tiles.
3. In each tile every set is first compared with one member picked by a hash, twice over, which joins up
   groups of near copies without pairing their members; then what the tile still holds apart is compared.
4. Both comparisons begin with bitmaps in which every n-gram flips one bit: the count of differing bits
   bounds the overlap from above, and only pairs that could reach the threshold leave the join. Sets that would
   fill the bitmap have a second one, as wide as they are large, and sets of too unequal sizes never meet.
5. The survivors are intersected exactly, as sorted arrays.

N-grams and sets are identified by 64-bit hashes. Comparing sets that share tiles without being
linked or joined through others costs time (not rows) with the square of their number.

Defined cases: a text with fewer words than n has its whole word sequence as its one n-gram; a null
text or one without words has an empty set, links with nothing and is its own class; a
row without an id links with nothing and has no class; rows that repeat an id count as one document each.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.functions.components import components
from storeline.llm.common import BROADCAST_ROWS, small_side, table
from storeline.session import saved

BITMAP_WORDS = 16
BITMAP = [f"bits{i}" for i in range(BITMAP_WORDS)]
# Hashes of words up to this length are remembered, and so many of them: some 40 MB in each Python worker.
MEMO_LETTERS = 40
MEMO_WORDS = 250_000

_LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
_ODD = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(31))) * _ODD[1]
    x = (x ^ (x >> np.uint64(27))) * _ODD[2]
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """64-bit hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(word) <= MEMO_LETTERS and len(self) < MEMO_WORDS:
            self[word] = value
        return value


_words = WordHashes()


@dataclass(frozen=True)
class Similarity:
    """What counts as a link: n-grams of ``words`` words and a Jaccard similarity of ``percent`` or more."""

    words: int = 5
    percent: int = 80
    growth: float = field(default=1.6, compare=False)

    def linked(self, common: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether sets of sizes a and b with so many common elements are similar enough."""
        return 100 * common >= self.percent * (a + b - common)

    def band(self, size: int) -> int:
        """Number of the band with sets of this size."""
        return next(i for i in range(10**6) if self.start(i + 1) > size)

    @lru_cache(maxsize=None)
    def start(self, band: int) -> int:
        """Smallest size in a band."""
        return 1 if band == 0 else max(self.start(band - 1) + 1, math.ceil(self.start(band - 1) * self.growth))

    @lru_cache(maxsize=None)
    def parts(self, band: int) -> tuple[int, int]:
        """(parts to cut the hash range into, empty parts a set may leave out).

        With d differing elements at most and e parts left out, d + e + 1 parts leave an
        equal one that both sets state. Sets with more than e empty parts state those too.
        """
        first, last = self.start(band), self.start(band + 1) - 1
        differing = (100 - self.percent) * 2 * last // (100 + self.percent)
        spare, parts = 0, differing + 1
        for _ in range(8 if differing else 0):
            empty = parts * math.exp(-first / parts)
            spare = math.ceil(empty + 4 * math.sqrt(empty))
            parts = differing + spare + 1
        return parts, spare


def ngram_set(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct hashes of the text's n-grams, with A-Z in lower case."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    if len(_words) >= MEMO_WORDS:
        _words.clear()
    hashes = np.fromiter(map(_words.__getitem__, words), np.uint64, len(words))
    n = min(n, len(words))
    grams = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        grams = mix(grams * _ODD[0] + hashes[i:i + len(grams)])
    return np.unique(grams)


def tile_keys(grams: np.ndarray, like: Similarity, band: int) -> np.ndarray:
    """48-bit hashes of (band, part number, content) for the tiles that a set enters.

    Two tiles with the same hash become one, which costs comparisons but loses none.
    """
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams))])
    keys = []
    for tier in (band, band + 1):
        if tier > band and 100 * len(grams) < like.percent * like.start(tier):
            break
        parts, spare = like.parts(tier)
        cuts = np.searchsorted(grams, np.arange(1, parts, dtype=np.uint64) * np.uint64((2**64 - 1) // parts))
        cuts = np.concatenate([[0], cuts, [len(grams)]])
        stated = np.diff(cuts) > 0
        if parts - stated.sum() > spare:
            stated[:] = True
        number = np.nonzero(stated)[0]
        content = sums[cuts[number + 1]] - sums[cuts[number]]
        keys.append(mix(content + mix(number.astype(np.uint64) + np.uint64(tier << 32))))
    return np.concatenate(keys) >> np.uint64(16)


def bitmap(grams: np.ndarray, width: int = 64 * BITMAP_WORDS) -> np.ndarray:
    """A bit for each of ``width`` (a power of two) hash values: whether an odd number of n-grams has it."""
    flips = np.bincount((grams & np.uint64(width - 1)).astype(np.int64), minlength=width)
    return np.packbits((flips & 1).astype(bool)).view(np.int64)


def wide_bitmap(grams: np.ndarray) -> np.ndarray | None:
    """A bitmap with at least one bit for each n-gram, for sets too large for the usual one."""
    return bitmap(grams, 1 << (len(grams) - 1).bit_length()) if len(grams) > 64 * BITMAP_WORDS else None


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def describe(docs: DataFrame, like: Similarity) -> DataFrame:
    """doc_id, set_id, n_shingles, bits, wide and tiles for every row of ``docs`` (doc_id, text)."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bands: dict[int, int] = {}
        for frame in frames:
            rows = []
            for text in frame["text"]:
                grams = ngram_set(text, like.words)
                size = len(grams)
                if not size:
                    rows.append((None, 0, None, None, None))
                    continue
                if size not in bands:
                    bands[size] = like.band(size)
                rows.append((xxhash.xxh3_64_intdigest(grams.tobytes()) - 2**63, size, bitmap(grams), wide_bitmap(grams),
                             _signed(tile_keys(grams, like, bands[size]))))
            out = pd.DataFrame(rows, columns=["set_id", "n_shingles", "bits", "wide", "tiles"])
            out["set_id"] = pd.array([r[0] for r in rows], "Int64")
            out.insert(0, "doc_id", frame["doc_id"].to_numpy())
            yield out
    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id long, set_id long, n_shingles long, bits array<long>, wide array<long>, tiles array<long>")


def exact_sets(docs: DataFrame, ids: DataFrame, like: Similarity) -> DataFrame:
    """set_id and the sorted n-gram hashes, for the documents in ``ids``."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sets = [ngram_set(text, like.words) for text in frame["text"]]
            yield pd.DataFrame({"set_id": [xxhash.xxh3_64_intdigest(s.tobytes()) - 2**63 for s in sets],
                                "grams": [_signed(s) for s in sets]})
    wanted = docs.select("doc_id", "text").join(small_side(ids), "doc_id", "left_semi")
    return wanted.mapInPandas(run, "set_id long, grams array<long>").dropDuplicates(["set_id"])


def verified(pairs: DataFrame, docs: DataFrame, firsts: DataFrame, like: Similarity) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough, by intersecting sorted arrays.

    Only the sets in ``pairs`` are made again, from the texts of the documents that ``firsts`` names.
    """
    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        common = np.array([np.intersect1d(x, y, assume_unique=True).size for x, y in zip(left, right, strict=True)], np.int64)
        return pd.Series(like.linked(common, left.map(len).to_numpy(np.int64), right.map(len).to_numpy(np.int64)))
    pairs = saved(pairs, "possible-links")
    wanted = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    ids = saved(firsts.join(wanted, "set_id").select(F.col("first_id").alias("doc_id")).distinct(), "compared-ids")
    sets = saved(exact_sets(docs, ids, like), "exact-sets")
    left = sets.select(F.col("set_id").alias("a"), F.col("grams").alias("left"))
    right = sets.select(F.col("set_id").alias("b"), F.col("grams").alias("right"))
    both = small_side(pairs).join(left, "a").join(right, "b")
    return saved(both.filter(similar("left", "right")).select("a", "b"), "exact-links")


def most_differing(like: Similarity) -> Column:
    """Number of elements in which linked sets of the sizes of the rows x and y can differ."""
    total = F.col("x.n_shingles") + F.col("y.n_shingles")
    return total - 2 * F.ceil(like.percent * total / (100 + like.percent) - 1e-6)


def differing_bits() -> Column:
    """Number of bits in which the wide bitmaps of the rows x and y differ, with the wider one folded to half its width; null without both."""
    narrow = F.least(F.size("x.wide"), F.size("y.wide"))

    def folded(wide: str) -> Column:
        halves = (F.slice(wide, start, narrow) for start in (F.lit(1), narrow + 1))
        return F.when(F.size(wide) > narrow, F.zip_with(*halves, lambda p, q: p.bitwiseXOR(q))).otherwise(F.col(wide))
    return F.aggregate(F.zip_with(folded("x.wide"), folded("y.wide"), lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0), lambda n, bits: n + bits)


def could_link(like: Similarity) -> Column:
    """Whether the sizes and bitmaps of the rows x and y leave enough overlap possible."""
    x, y = F.col("x.n_shingles"), F.col("y.n_shingles")
    sizes = (100 * x >= like.percent * y) & (100 * y >= like.percent * x)
    differing = sum(F.bit_count(F.col(f"x.{c}").bitwiseXOR(F.col(f"y.{c}"))) for c in BITMAP)
    most = most_differing(like)
    return sizes & (differing <= most) & F.coalesce(differing_bits() <= most, F.lit(True))


def picked_pairs(tiles: DataFrame, bitmaps: DataFrame, like: Similarity, salt: int) -> DataFrame:
    """Pairs (a, b) of each tile's members with one that is picked by a hash, if their components differ and their bitmaps allow a link.

    Tiles pick by one of four orders, so that one odd pick does not split a group.
    """
    place = F.col("set_id").bitwiseXOR(F.xxhash64(F.col("tile").bitwiseAND(F.lit(3)), F.lit(salt)))
    picked = tiles.groupBy("tile").agg(F.min_by(F.struct("set_id", "component"), place).alias("pick"))
    pairs = tiles.join(picked, "tile").filter(F.col("component") != F.col("pick.component")).select(
        F.least("set_id", "pick.set_id").alias("a"), F.greatest("set_id", "pick.set_id").alias("b")).distinct()
    return (pairs.join(bitmaps.alias("x"), F.col("a") == F.col("x.set_id"))
            .join(bitmaps.alias("y"), F.col("b") == F.col("y.set_id")).filter(could_link(like)).select("a", "b"))


def possible_pairs(tiles: DataFrame, like: Similarity) -> DataFrame:
    """Pairs of sets from one tile but different components whose bitmaps let them reach the threshold.

    ``tiles`` has tile, set_id, component, n_shingles and the columns of ``BITMAP``. The join tests the
    bound itself, so only pairs that pass leave it, and Spark splits tiles too large for a task.
    """
    x, y = tiles.alias("x"), tiles.alias("y")
    near = (F.col("x.tile") == F.col("y.tile")) & (F.col("x.set_id") < F.col("y.set_id")) \
        & (F.col("x.component") != F.col("y.component")) & could_link(like)
    return x.join(y, near).select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")).distinct()


def similarity_classes(docs: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest id reachable by links) for each row of ``docs``."""
    seen = saved(describe(docs, like), "ngram-sets")
    nodes = seen.filter("doc_id is not null and set_id is not null")
    # Of equal sets one enters tiles. Only tiles' hashes are then shuffled to find those with several sets.
    firsts = nodes.groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    surplus = small_side(saved(nodes.select("doc_id", "set_id").join(firsts, "set_id").filter("doc_id <> first_id")
                               .select("doc_id", "set_id").distinct(), "equal-sets"))
    entries = nodes.join(surplus, ["doc_id", "set_id"], "left_anti").select(F.explode("tiles").alias("tile"), "set_id")
    several = saved(entries.groupBy("tile").count().filter("count > 1").select("tile"), "several")
    shared = saved(entries.join(small_side(several, 2 * BROADCAST_ROWS), "tile", "left_semi").distinct(), "shared-tiles")
    bitmaps = nodes.select("set_id", "n_shingles", "wide", *(F.col("bits")[i].alias(c) for i, c in enumerate(BITMAP)))
    bitmaps = saved(bitmaps.join(shared.select("set_id").distinct(), "set_id", "left_semi").dropDuplicates(["set_id"]), "bitmaps")

    apart, links = shared.withColumn("component", F.col("set_id")), None
    for salt in range(2):  # a second pick joins up most of what one odd member has kept apart
        found = verified(picked_pairs(apart, bitmaps, like, salt), docs, firsts, like)
        links = found if links is None else links.unionByName(found)
        joined = components(links)
        apart = saved(shared.join(joined, F.col("set_id") == F.col("node"), "left").select(
            "tile", "set_id", F.coalesce("component", "set_id").alias("component")), "tile-members")
        # Texts that share a passage meet in many tiles; of tiles with the same members one is enough.
        open_tiles = (apart.groupBy("tile").agg(F.min("component").alias("_low"), F.max("component").alias("_high"),
                                                F.count(F.lit(1)).alias("_n"), F.bit_xor(F.xxhash64("set_id")).alias("_members"))
                      .filter("_low <> _high").groupBy("_n", "_members").agg(F.min("tile").alias("tile")).select("tile"))
        apart = apart.join(open_tiles, "tile")
    undecided = saved(apart.join(bitmaps, "set_id"), "open-tiles")
    links = links.unionByName(verified(possible_pairs(undecided, like), docs, firsts, like))

    whole = components(links)
    classes = (nodes.groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
               .join(whole, F.col("set_id") == F.col("node"), "left")
               .select("set_id", "first_id", F.coalesce("component", "set_id").alias("component")))
    classes = saved(classes, "classes")
    least = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = classes.join(least, "component").select("set_id", "component_id")
    return seen.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_copy_classes(spark: SparkSession, root: str) -> DataFrame:
    """Classes of documents that share nine tenths of their three-word sequences."""
    return similarity_classes(table(spark, root, "documents"), Similarity(words=3, percent=90))


def keep_one_of_each(docs: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """One row of ``docs`` for each class of near copies: that with the smallest id.

    Rows without an id stay, and so does every row that repeats the kept id.
    """
    classes = similarity_classes(docs, like).filter("doc_id <> component_id").select(F.col("doc_id").alias("_copy"))
    copies = small_side(saved(classes.distinct(), "copies"))
    return docs.join(copies, docs["doc_id"] == copies["_copy"], "left_anti")
