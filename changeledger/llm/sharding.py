"""Sharding by fixed virtual slots and a versioned slot-to-shard map.

Every record hashes into one of a few thousand virtual slots, for good.  What may change is only the small
map from slots to shards: it is built from the bytes that each slot holds, saved under a version number, and
edited when the number of shards or the data change, so that a rebalance moves few slots and nothing else.

Rows: a NULL text counts as empty (size 1, CRC of the empty string).  NULL ids and repeated rows are records
like any other.  An empty table gives an empty result.  Only the id and text columns are read.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeledger.session import new_work_dir

#: Thousands of slots keep any one of them small beside a shard, and bound what the driver sees.
SLOTS = 4096


def record_size(text: Column) -> Column:
    """Bytes that a text takes as one line: its UTF-8 length and a line break."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def with_slots(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32`` and the fixed ``virtual_slot`` of every record."""
    crc = F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8"))
    sized = docs.select("doc_id", record_size(F.col("text")).alias("size"), crc.alias("text_crc32"))
    return sized.withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slots)).cast("int"))


def slot_loads(records: DataFrame) -> dict[int, tuple[int, int]]:
    """Bytes and rows of each slot in use; as many entries as there are slots at most."""
    loads = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"))
    return {r["virtual_slot"]: (r["bytes"], r["n"]) for r in loads.collect()}


def build_map(slot_bytes: Mapping[int, int], shards: int, slots: int = SLOTS) -> list[int]:
    """The shard of every slot: the largest slots first, each to the shard with the fewest bytes."""
    heap = [(0, shard) for shard in range(shards)]
    out = [0] * slots
    for slot in sorted(range(slots), key=lambda s: (-slot_bytes.get(s, 0), s)):
        held, shard = heapq.heappop(heap)
        out[slot] = shard
        heapq.heappush(heap, (held + slot_bytes.get(slot, 0), shard))
    return out


def rebalance(current: list[int], slot_bytes: Mapping[int, int], shards: int, tolerance: float = 0.02) -> list[int]:
    """Edit a map for new loads or another number of shards, moving slots only from shards above the mean.

    Slots of shards that no longer exist move first.  Then the fullest shard gives slots to the emptiest one
    until no move helps or all shards are within ``tolerance`` of the mean.
    """
    out = list(current)
    held = [0] * shards
    owned: list[list[int]] = [[] for _ in range(shards)]
    homeless = []
    for slot, shard in enumerate(out):
        if shard < shards:
            held[shard] += slot_bytes.get(slot, 0)
            owned[shard].append(slot)
        else:
            homeless.append(slot)

    def give(slot: int, shard: int) -> None:
        out[slot] = shard
        held[shard] += slot_bytes.get(slot, 0)
        owned[shard].append(slot)

    for slot in sorted(homeless, key=lambda s: -slot_bytes.get(s, 0)):
        give(slot, held.index(min(held)))
    mean = sum(held) / shards
    while max(held) > mean * (1 + tolerance) or min(held) < mean * (1 - tolerance):
        full, spare = held.index(max(held)), held.index(min(held))
        gap = held[full] - held[spare]
        movable = [s for s in owned[full] if 0 < slot_bytes.get(s, 0) < gap]
        if not movable:
            break
        slot = min(movable, key=lambda s: (abs(2 * slot_bytes[s] - gap), s))
        owned[full].remove(slot)
        held[full] -= slot_bytes[slot]
        give(slot, spare)
    return out


def save_map(spark: SparkSession, path: str, version: int, mapping: list[int]) -> None:
    """Add one version of a map to the table of maps at ``path``."""
    rows = spark.createDataFrame([(version, slot, shard) for slot, shard in enumerate(mapping)],
                                 "version int, virtual_slot int, shard int")
    rows.coalesce(1).write.mode("append").parquet(path)


def load_map(spark: SparkSession, path: str, version: int | None = None) -> list[int]:
    """One version of the map, by default the latest."""
    maps = spark.read.parquet(path)
    if version is None:
        version = maps.agg(F.max("version")).first()[0]
    rows = maps.where(F.col("version") == version).orderBy("virtual_slot").collect()
    return [r["shard"] for r in rows]


def place(records: DataFrame, mapping: list[int], loads: Mapping[int, tuple[int, int]]) -> DataFrame:
    """Add ``shard`` and ``slot``, the record's place in its shard, counted from 0 without gaps.

    The rows of one shard stand slot by slot, so numbering needs only an order within each virtual slot.
    """
    starts, filled = [], [0] * (max(mapping) + 1)
    for slot, shard in enumerate(mapping):
        starts.append((slot, shard, filled[shard]))
        filled[shard] += loads.get(slot, (0, 0))[1]
    places = records.sparkSession.createDataFrame(starts, "virtual_slot int, shard int, start long")
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (records.withColumn("row", F.row_number().over(within))
            .join(F.broadcast(places), "virtual_slot")  # one small row for each slot
            .withColumn("slot", (F.col("start") + F.col("row") - 1).cast("long"))
            .drop("row", "start"))


def shard_documents(docs: DataFrame, shards: int, slots: int = SLOTS, map_path: str | None = None) -> DataFrame:
    """Spread all records over ``shards`` with nearly equal bytes, and save the map as version 1.

    Returns ``doc_id, size, text_crc32, virtual_slot, shard, slot``.
    """
    spark = docs.sparkSession
    records = with_slots(docs, slots)
    loads = slot_loads(records)
    map_path = map_path or f"{new_work_dir(spark, 'slot-map')}/maps"
    save_map(spark, map_path, 1, build_map({s: size for s, (size, _) in loads.items()}, shards, slots))
    return place(records, load_map(spark, map_path), loads)
