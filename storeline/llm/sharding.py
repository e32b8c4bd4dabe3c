"""Place rows on shards through a lookup table that changes little when shards come or go.

Each shard has its own order of preference over the slots of a table of prime size (a start and a
step from hashes of its name). Shards take turns, each claiming its next free slot, until the table
is full, so shares differ by one slot at most. A row's key is hashed to a slot; the table has a fixed
size whatever the data, is sent to every executor, and places a row in constant time.

Defined cases: a row without an id is placed by its other columns, so such rows spread out; equal
rows go to the same shard; an empty table gives an empty result.
"""

from __future__ import annotations

import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.llm.common import free_name, table

SLOTS = 65_537


def is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def fill_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The number of the shard that owns each slot."""
    if not shards or len(set(shards)) < len(shards) or not is_prime(slots) or slots < len(shards):
        raise ValueError("needs distinct shard names and a prime number of slots, at least one for each shard")
    place = [xxhash.xxh3_64_intdigest(name, seed=1) % slots for name in shards]
    step = [xxhash.xxh3_64_intdigest(name, seed=2) % (slots - 1) + 1 for name in shards]
    owner, left = [-1] * slots, slots
    while left:
        for shard in range(min(len(shards), left)):
            while owner[place[shard]] >= 0:
                place[shard] = (place[shard] + step[shard]) % slots
            owner[place[shard]] = shard
            left -= 1
    return owner


def lookup(spark: SparkSession, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """The table as rows of slot and shard, made by Spark SQL from one text."""
    owners = ",".join(map(str, fill_table(shards, slots)))
    names = F.array(*map(F.lit, shards))
    return (spark.range(1).select(F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "owner"))
            .select("slot", names[F.col("owner").cast("int")].alias("shard")))


def place(rows: DataFrame, key: Column, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """slot and shard beside the columns of ``rows``; underscores follow the names that ``rows`` has already."""
    slot, shard = free_name(rows, "slot"), free_name(rows, "shard")
    owners = lookup(rows.sparkSession, shards, slots).withColumnsRenamed({"slot": slot, "shard": shard})
    return rows.withColumn(slot, F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")).join(F.broadcast(owners), slot)


def shard_documents(spark: SparkSession, root: str, shards: int = 256) -> DataFrame:
    """The shard of every document."""
    docs = table(spark, root, "documents")
    key = F.coalesce("doc_id", F.xxhash64("text", "lang", "source"))
    return place(docs.select("doc_id", key.alias("key")), F.col("key"), [f"shard-{i:05d}" for i in range(shards)]).drop("key")
