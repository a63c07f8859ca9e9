"""Sharding with Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own permutation of the slots of a prime-sized lookup table, and the shards claim
their next free slot in round-robin order. Slot counts therefore differ by at most one, and adding
or removing a shard moves few rows between the others. Each row's key is hashed to a slot.

The table depends only on the shard names and is broadcast, so assigning rows needs no shuffle.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, posexplode, split, xxhash64

TABLE_SIZE = 65_537
MAX_TABLE_SIZE = 1 << 21


def shard_names(count: int) -> list[str]:
    """Generate ``count`` shard names. Names are stable as it grows, so most rows do not move."""
    return [f"shard-{index:05d}" for index in range(count)]


def build_lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """Map each slot to an index into ``shards``. Name order does not affect the assignment."""
    if not 0 < len(set(shards)) == len(shards) <= size:
        raise ValueError(
            f"give between 1 and {size} shards, each with a name of its own"
        )
    divisors = (d for d in range(2, math.isqrt(size) + 1) if size % d == 0)
    if not 2 <= size <= MAX_TABLE_SIZE or any(divisors):
        raise ValueError(f"the table size must be a prime of at most {MAX_TABLE_SIZE}")
    sorted_indices = sorted(range(len(shards)), key=shards.__getitem__)
    round_robin = cycle(
        [
            (index, _iter_preferred_slots(shards[index], size))
            for index in sorted_indices
        ]
    )
    table = [None] * size
    for index, preferences in islice(round_robin, size):
        table[next(slot for slot in preferences if table[slot] is None)] = index
    return table


def assign_shards(
    df: DataFrame,
    shards: Sequence[str],
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns, replacing any existing columns with those names.

    Only ``key`` is hashed, as a string, so its integer width has no effect, nor do nulls or long
    texts in other columns. Rows with equal keys share a shard, as do all rows with a null key. All
    rows are preserved; empty input returns no rows. With 100 slots per shard, slot counts are
    balanced to within 1%.
    """
    shard_indices_csv = ",".join(map(str, build_lookup_table(shards, table_size)))
    lookup = (
        df.sparkSession.range(1, numPartitions=1)
        .select(posexplode(split(lit(shard_indices_csv), ",")).alias("slot", "owner"))
        .select("slot", lit(list(shards))[col("owner").cast("int")].alias("shard"))
    )
    slot = pmod(xxhash64(col(key).cast("string")), lit(table_size)).cast("int")
    with_slot = df.withColumn("slot", slot).drop("shard")
    sharded = with_slot.join(broadcast(lookup), with_slot["slot"] == lookup["slot"])
    return sharded.drop(lookup["slot"])


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` to a new directory, partitioned by shard.

    A shard that is too large for one task is split across several tasks.
    """
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _iter_preferred_slots(shard: str, size: int) -> Iterator[int]:
    """Iterate over slots in preference order. ``size`` is prime, so any stride visits each once."""
    digest = hashlib.sha256(shard.encode()).digest()
    offset = int.from_bytes(digest[:16], "big") % size
    stride = int.from_bytes(digest[16:], "big") % (size - 1) + 1
    return ((offset + i * stride) % size for i in range(size))
