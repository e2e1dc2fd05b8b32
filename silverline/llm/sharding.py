"""Shards of near-equal size by fixed virtual slots.

Every record hashes into one of a few thousand slots, for good. A small table
says which shard holds each slot. The table is built from the bytes in each
slot and kept in versions: to rebalance, or to use more shards, a new version
moves some slots and leaves all others, so few records move.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096
MAP_SCHEMA = "version int, virtual_slot int, shard int, bytes long, rows long"


def virtual_slot(*key_cols: str, slots: int = SLOTS) -> Column:
    """The slot of a record; null keys have one like any other value."""
    return F.pmod(F.xxhash64(*key_cols), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame, size_col: str, slots: int = SLOTS) -> list[tuple[int, int, int]]:
    """``(virtual_slot, bytes, rows)`` of every slot, empty ones included.

    The driver receives one row per slot, whatever the number of records.
    """
    found = records.groupBy("virtual_slot").agg(F.sum(size_col).alias("bytes"), F.count("*").alias("rows")).collect()
    by_slot = {r["virtual_slot"]: (r["bytes"] or 0, r["rows"]) for r in found}
    return [(k, *by_slot.get(k, (0, 0))) for k in range(slots)]


def first_slot_map(sizes: list[tuple[int, int, int]], shards: int) -> list[tuple]:
    """Version 1: largest slots first, each to the shard with the fewest bytes so far."""
    loads = [(0, shard) for shard in range(shards)]
    rows = []
    for slot, size, count in sorted(sizes, key=lambda s: (-s[1], s[0])):
        load, shard = heapq.heappop(loads)
        heapq.heappush(loads, (load + size, shard))
        rows.append((1, slot, shard, size, count))
    return sorted(rows)


def next_slot_map(current: list[tuple], sizes: list[tuple[int, int, int]], shards: int, tolerance: float = 0.01) -> list[tuple]:
    """The next version for new ``sizes`` or more ``shards``, moving few slots.

    The fullest shard gives the emptiest one the largest slot that narrows
    their gap, until the gap is within ``tolerance`` of a shard's fair share or
    no slot helps.
    """
    homes = {row[1]: row[2] for row in current}
    held: dict[int, list[tuple[int, int]]] = {shard: [] for shard in range(shards)}
    for slot, size, _ in sizes:
        held[homes[slot]].append((size, slot))
    loads = {shard: sum(size for size, _ in slots) for shard, slots in held.items()}
    fair = sum(loads.values()) / shards
    while True:
        full, empty = max(loads, key=lambda s: (loads[s], -s)), min(loads, key=lambda s: (loads[s], s))
        gap = loads[full] - loads[empty]
        moving = max((s for s in held[full] if 0 < s[0] < gap and 2 * s[0] <= gap + fair * tolerance), default=None)
        if gap <= fair * tolerance or moving is None:
            break
        held[full].remove(moving)
        held[empty].append(moving)
        loads[full] -= moving[0]
        loads[empty] += moving[0]
        homes[moving[1]] = empty
    return [(current[0][0] + 1, slot, homes[slot], size, count) for slot, size, count in sizes]


def save_slot_map(spark: SparkSession, slot_map: list[tuple], path: str) -> None:
    """Add a version to the map table at ``path``; earlier versions stay."""
    spark.createDataFrame(slot_map, MAP_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def read_slot_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """One version of the map table, the latest unless ``version`` is given."""
    versions = spark.read.schema(MAP_SCHEMA).parquet(path)
    if version is None:
        version = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == version)


def sharded_documents(docs: DataFrame, shards: int, map_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, size, text_crc32, virtual_slot, shard, position)`` of every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 1; a null text counts as empty.
    ``position`` numbers a shard's rows from 0 without gaps: by slot, then id.
    The slot map is saved at ``map_path``. Repeated rows share a slot and get
    positions of their own; no rows leave every shard empty.

    No text is shuffled, and a shard's rows are numbered slot by slot, so the
    largest unit of work is one slot, not one shard.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    records = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        virtual_slot(id_col).alias("virtual_slot"),
    )
    spark = docs.sparkSession
    save_slot_map(spark, first_slot_map(slot_sizes(records, "size"), shards), map_path)
    # The map has one row per slot, so this window and the broadcast are of fixed size.
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    homes = read_slot_map(spark, map_path).select("virtual_slot", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")) - 1
    return (
        records.withColumn("within", within)
        .join(F.broadcast(homes), "virtual_slot")
        .select("doc_id", "size", "text_crc32", "virtual_slot", "shard", (F.col("before") + F.col("within")).alias("position"))
    )
