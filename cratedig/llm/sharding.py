"""Shards of near-equal size through fixed virtual slots.

Records are hashed into ``SLOTS`` slots, whatever their number, and a small versioned
map says which shard holds each slot.  The map is made from the bytes per slot, the
largest slots first, each to the shard with the fewest bytes so far.  To rebalance after growth or with another
number of shards, the map is edited: only slots that must leave a shard move.
Only the map ever reaches the driver; its size is fixed.

``bytes`` holds: the shards' sizes are near equal.  Within a shard, records have gapless
places from 0, by slot and doc_id.  NULL texts have no bytes of their own; a table
with repeated doc_ids still gives each row its own place.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cratedig.sources import storage
from cratedig.sources.storage import VersionedTable

SLOTS = 4096
OVERHEAD = 8


def virtual_slot(key: Column, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def record_sizes(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Per document: doc_id, size in bytes, the text's CRC-32 and the virtual slot."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", (F.octet_length(text).cast("bigint") + OVERHEAD).alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), virtual_slot(F.col("doc_id"), slots).alias("vslot"))


def balanced_map(sizes: dict[int, int], shards: int, before: dict[int, int] | None = None,
                 tolerance: float = 0.01) -> dict[int, int]:
    """Slot to shard.  With a map from before, slots stay unless their shard is gone or too full."""
    loads = [0] * shards
    placed: dict[int, int] = {}
    limit = (1 + tolerance) * sum(sizes.values()) / shards
    largest_first = sorted(sizes, key=lambda slot: (-sizes[slot], slot))
    for slot in largest_first if before else []:
        shard = before.get(slot, shards)
        if shard < shards and loads[shard] + sizes[slot] <= limit:
            placed[slot] = shard
            loads[shard] += sizes[slot]
    heap = [(load, shard) for shard, load in enumerate(loads)]
    heapq.heapify(heap)
    for slot in largest_first:
        if slot not in placed:
            load, shard = heapq.heappop(heap)
            placed[slot] = shard
            heapq.heappush(heap, (load + sizes[slot], shard))
    return placed


def update_map(records: DataFrame, shards: int, table: VersionedTable) -> DataFrame:
    """Write the next version of the slot map for these records: vslot, shard, bytes, records, first_place."""
    spark = records.sparkSession
    totals = records.groupBy("vslot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("records"))
    found = {row.vslot: row for row in totals.collect()}
    old = table.read()
    before = {row.vslot: row.shard for row in old.select("vslot", "shard").collect()} if old is not None else None
    chosen = balanced_map({slot: row["bytes"] for slot, row in found.items()}, shards, before)
    places, rows = [0] * shards, []
    for slot in sorted(found):
        shard, row = chosen[slot], found[slot]
        rows.append((slot, shard, row["bytes"], row.records, places[shard]))
        places[shard] += row.records
    schema = "vslot int, shard int, bytes bigint, records bigint, first_place bigint"
    return table.read(table.write(spark.createDataFrame(rows, schema).coalesce(1)))


def sharded(docs: DataFrame, shards: int, table: VersionedTable) -> DataFrame:
    """Per document: doc_id, size, text_crc32, its shard and its place there."""
    records = storage.materialized(docs.sparkSession, record_sizes(docs))
    slot_map = update_map(records, shards, table).select("vslot", "shard", "first_place")
    order = Window.partitionBy("vslot").orderBy("doc_id", "text_crc32")
    return (records.withColumn("nth", F.row_number().over(order) - 1).join(slot_map, "vslot")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first_place") + F.col("nth")).alias("place")))
