"""Sharding by a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table with a prime number of
entries.  The shards take turns, each claiming its next free slot, until the table is full.  A
document's hash names a slot, and the slot its shard: one lookup, whatever the number of shards.
All shards get nearly equal shares, and when a shard is added or removed few documents move.

The table's size is fixed, so it can be broadcast whatever the size of the corpus.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarflow.llm.common import read_table

TABLE_SIZE = 65_537  # prime, and many times the number of shards
SHARDS = 128


def fill_table(shards: list[str], size: int = TABLE_SIZE) -> np.ndarray:
    """The shard number in each slot.  ``size`` must be a prime above the number of shards.

    A shard's preferences start at one slot and go on in equal steps, both drawn from its name.
    """
    if not shards or len(set(shards)) != len(shards) or len(shards) > size:
        raise ValueError("shards need distinct names, one at least and not more than slots")
    if size < 2 or any(size % k == 0 for k in range(2, int(size**0.5) + 1)):
        raise ValueError("the table's size must be a prime")
    draws = [hashlib.sha256(name.encode()).digest() for name in shards]
    place = [int.from_bytes(d[:8], "big") % size for d in draws]
    step = [int.from_bytes(d[8:16], "big") % (size - 1) + 1 for d in draws]
    table = np.full(size, -1, np.int32)
    free = size
    while free:
        for shard in range(len(shards)):
            while table[place[shard]] >= 0:
                place[shard] = (place[shard] + step[shard]) % size
            table[place[shard]] = shard
            free -= 1
            if not free:
                break
    return table


def place_documents(docs: DataFrame, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """``slot, shard, row`` for each document, without a shuffle; ``row`` has its own columns.

    The hash covers id and text, so repeated or missing ids spread like any others; equal rows
    share a shard.
    """
    table = fill_table(shards, size)
    lookup = docs.sparkSession.createDataFrame(
        [(slot, shards[shard]) for slot, shard in enumerate(table.tolist())], "slot int, shard string"
    )
    slot = F.pmod(F.xxhash64("doc_id", "text"), F.lit(size)).cast("int")
    placed = docs.select(slot.alias("slot"), F.struct("*").alias("row"))
    return placed.join(F.broadcast(lookup), "slot").select("slot", "shard", "row")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, and the one it has once another shard is added."""
    names = [f"shard-{k:05d}" for k in range(SHARDS + 1)]
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    docs = read_table(spark, folder, "documents").select("doc_id", "text", size.alias("n_bytes"))
    now = place_documents(docs, names[:-1]).select("row.*", F.col("shard").alias("shard_now"))
    both = place_documents(now, names)
    return both.select("row.doc_id", "slot", F.col("row.shard_now").alias("shard"), F.col("shard").alias("shard_after_growth"), "row.n_bytes")
