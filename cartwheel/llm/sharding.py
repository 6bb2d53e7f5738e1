"""Placing rows on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime
size.  The shards take turns, each claiming the first slot on its list that is
still free, until the table is full.  All shards so get the same number of
slots, give or take one, and adding or removing a shard moves few rows other
than its own.  A row's key hashes to a slot, which names its shard.

The table has a fixed number of slots whatever the number of rows, so it is
broadcast.  Rows with a null key share one slot; rows with equal keys lie on
one shard, so the key should be fine-grained (a document id, not a source).
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.sources.landing import read_table

SLOTS = 65_537
SHARDS = 256


def fill_table(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The index of the shard that owns each slot; ``slots`` must be prime."""
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shards need distinct names, at least one and at most one per slot")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    position = [int.from_bytes(d[:8], "big") % slots for d in digests]
    step = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in digests]
    owner = [-1] * slots
    for turn in range(slots):
        shard = turn % len(shards)
        while owner[position[shard]] >= 0:
            position[shard] = (position[shard] + step[shard]) % slots
        owner[position[shard]] = shard
    return owner


def assign_shards(rows: DataFrame, key: str, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """``rows`` with the added columns ``slot`` and ``shard`` (a name from ``shards``).

    Columns of these names in ``rows`` are replaced.
    """
    owners = ",".join(map(str, fill_table(shards, slots)))
    names = F.array(*[F.lit(name) for name in shards])
    table = rows.sparkSession.range(1).select(F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "owner"))
    table = table.select("slot", names[F.col("owner").cast("int")].alias("shard"))
    placed = rows.drop("shard").withColumn("slot", F.pmod(F.xxhash64(F.col(key)), F.lit(slots)).cast("int"))
    return placed.join(F.broadcast(table), "slot").select(*[c for c in placed.columns if c != "slot"], "slot", "shard")


def write_shards(rows: DataFrame, key: str, shards: Sequence[str], path: str) -> None:
    """Write ``rows`` as Parquet to a folder per shard; large shards get several files."""
    assign_shards(rows, key, shards).drop("slot").hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, by its id."""
    names = [f"shard-{k:05d}" for k in range(SHARDS)]
    return assign_shards(read_table(spark, tables_dir, "documents").select("doc_id"), "doc_id", names)
