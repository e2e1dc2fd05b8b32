"""Removal of passages that an earlier document already holds.

A passage counts as repeated when a string of 50 bytes also starts in a
document with a smaller id. Repeated strings are found by merging the
Burrows-Wheeler transforms of shards of text: the interleaving of two
transforms is refined five symbols at a time, without sorting the joint
suffixes again, and after ten rounds the suffixes that still share a block
share 50 bytes.

Merging all text at once would not fit any machine, so text that may repeat is
first brought together. The least hash among a window's 26-byte strings is the
same wherever the window occurs; neighbouring windows with one least hash form
a stretch. Stretches whose hash occurs in one document only repeat nothing.
Equal stretches are decided by their equality; all others meet in one task per
hash, which merges their transforms. A phrase that stands in very many documents
gives one hash more stretches than a task can hold; their windows are compared
one by one instead, spread over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from silverline.llm.batches import map_batches
from silverline.llm.tables import remove as remove_table, stored, stored_at
from silverline.runtime import work_dir

LEAST_BYTES = 50
SEED_BYTES = 26
# Symbols by which a round of a merge refines; LEAST_BYTES is a multiple of it.
MERGED_AT_ONCE = 5
# Windows in one stretch; longer ones (periodic text) are cut.
STRETCH_WINDOWS = 64
# Bytes hashed at once, and symbols whose transforms are merged at once; a hash with more of them is not merged.
BLOCK_BYTES = 1 << 16
MERGED_SYMBOLS = 1 << 18
# Hashes are merged together up to about so many symbols, which processor caches hold.
CACHED_SYMBOLS = 1 << 16
HASH_BASE = 0x9E3779B97F4A7C15
POWERS, INVERSES = (
    np.multiply.accumulate(np.r_[np.uint64(1), np.full(BLOCK_BYTES + LEAST_BYTES, base, np.uint64)]) for base in (HASH_BASE, pow(HASH_BASE, -1, 1 << 64))
)
# Stretches handed on at once.
YIELDED_ROWS = 20_000


@np.errstate(over="ignore")
def _least_hashes(data: np.ndarray) -> np.ndarray:
    """For each window of ``LEAST_BYTES`` bytes the least hash of the seeds inside."""
    # Sums of powers of an odd number; its inverse moves each seed's sum to the first power.
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * POWERS[: len(data)], out=sums[1:])
    seed = (sums[SEED_BYTES:] - sums[:-SEED_BYTES]) * INVERSES[: len(sums) - SEED_BYTES]
    seed = (seed ^ (seed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    seed ^= seed >> np.uint64(29)
    seeds, size = LEAST_BYTES - SEED_BYTES + 1, 1
    while size * 2 <= seeds:
        seed, size = np.minimum(seed[:-size], seed[size:]), size * 2
    return np.minimum(seed[: len(seed) - (seeds - size)], seed[seeds - size :])


def stretches(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(hash, first window, windows)`` of each stretch of a text, in order."""
    found = []
    for at in range(0, len(text) - LEAST_BYTES + 1, BLOCK_BYTES):
        least = _least_hashes(np.frombuffer(text[at : at + BLOCK_BYTES + LEAST_BYTES - 1], np.uint8))
        starts = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
        sizes = np.diff(np.r_[starts, len(least)])
        if sizes.max() > STRETCH_WINDOWS:
            parts = -(-sizes // STRETCH_WINDOWS)
            nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            starts, ends = np.repeat(starts, parts) + nth * STRETCH_WINDOWS, np.repeat(starts + sizes, parts)
            sizes = np.minimum(ends - starts, STRETCH_WINDOWS)
        found.append((least[starts].view(np.int64), starts + at, sizes))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found))


def transform(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Burrows-Wheeler transform of a shard of strings, and its suffixes in order.

    The transform holds the ``MERGED_AT_ONCE`` symbols before each suffix as one
    number, so that a merge takes fewer rounds. Every string ends in a symbol 0;
    bytes count from 1. Suffixes are ordered by their first ``LEAST_BYTES``
    symbols, as far as a merge looks; a short one goes on in the next string.
    """
    joined = np.frombuffer(b"\xff".join(strings) + b"\xff", np.uint8) + np.uint8(1)
    key, size = joined.astype(np.uint64), 1
    while size < 8:
        key, size = key << np.uint64(8 * size) | np.roll(key, -size), size * 2
    order = np.argsort(key)
    # The ranks by so many symbols, taken twice, order the suffixes by up to twice as many.
    while size < LEAST_BYTES:
        ranked, rank = key[order], np.empty(len(key), np.uint64)
        rank[order] = np.cumsum(np.r_[False, ranked[1:] != ranked[:-1]])
        step = min(size, LEAST_BYTES - size)
        key, size = rank << np.uint64(32) | np.roll(rank, -step), size + step
        order = np.argsort(key)
    before = np.zeros(len(joined), np.uint64)
    for k in range(MERGED_AT_ONCE):
        before |= np.roll(joined, k + 1).astype(np.uint64) << np.uint64(8 * k)
    return before[order], order


def merge_transforms(first: np.ndarray, second: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave two transforms by the first ``depth`` symbols, a multiple of ``MERGED_AT_ONCE``, of their suffixes.

    Returns for each merged place whether its suffix is the second shard's, and
    the number of its block of suffixes with a common prefix of that length.
    """
    from_second = np.r_[np.zeros(len(first), bool), np.ones(len(second), bool)]
    block = np.zeros(len(from_second), np.int32)
    # Beside its place, a group's number fits one word; sorting such words keeps equal groups in order.
    numbers = np.unique(np.r_[first, second], return_inverse=True)[1].astype(np.uint64) << np.uint64(32)
    places, words = np.arange(len(numbers), dtype=np.uint64), np.empty_like(numbers)
    for _ in range(depth // MERGED_AT_ONCE):
        words[~from_second], words[from_second] = numbers[: len(first)], numbers[len(first) :]
        words |= places
        words.sort()
        order, symbols = (words & np.uint64(0xFFFFFFFF)).astype(np.int64), words >> np.uint64(32)
        from_second, block = from_second[order], block[order]
        block = np.r_[0, np.cumsum((symbols[1:] != symbols[:-1]) | (block[1:] != block[:-1]))].astype(np.int32)
    return from_second, block


def repeated_windows(strings: list[bytes], docs: np.ndarray) -> list[np.ndarray]:
    """For each string the windows that also occur in a string of a smaller document."""
    half = len(strings) // 2
    shards = [transform(strings[:half]), transform(strings[half:])]
    from_second, block = merge_transforms(shards[0][0], shards[1][0], LEAST_BYTES)
    sizes = np.fromiter(map(len, strings), np.int64, len(strings)) + 1
    starts = np.cumsum(sizes) - sizes
    place = np.empty(len(block), np.int64)
    place[~from_second], place[from_second] = shards[0][1], shards[1][1] + starts[half]
    owner = np.repeat(np.arange(len(strings)), sizes)[place]
    inside = place - starts[owner]
    edges = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
    least = np.minimum.reduceat(docs[owner], edges)[block]
    hit = np.flatnonzero((docs[owner] > least) & (inside + LEAST_BYTES < sizes[owner]))
    hit = hit[np.lexsort((inside[hit], owner[hit]))]
    return np.split(inside[hit], np.searchsorted(owner[hit], np.arange(1, len(strings))))


def _runs(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last window of each run of consecutive ones."""
    cuts = np.flatnonzero(np.diff(windows) > 1)
    return windows[np.r_[0, cuts + 1]], windows[np.r_[cuts, len(windows) - 1]]


def _solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge the stretches of each hash; rows arrive sorted by hash."""

    def merged(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows[rows["seed"].duplicated(keep=False)]
        part = rows["stretch"].map(len).cumsum() // CACHED_SYMBOLS
        found = []
        for _, some in rows.groupby(part.groupby(rows["seed"]).transform("first")):
            hits = repeated_windows(some["stretch"].tolist(), some["first_doc"].to_numpy())
            found += [(seed, digest, *_runs(h)) for seed, digest, h in zip(some["seed"], some["digest"], hits) if len(h)]
        return pd.DataFrame(found, columns=["seed", "digest", "firsts", "lasts"], dtype=object)

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += int(batch["stretch"].map(len)[batch["seed"].duplicated(keep=False)].sum())
        if size >= MERGED_SYMBOLS:
            rows = pd.concat(held, ignore_index=True)
            last = rows["seed"] == rows["seed"].iloc[-1]
            yield merged(rows[~last])
            held, size = [rows[last]], 0
    if held:
        yield merged(pd.concat(held, ignore_index=True))


def _equal_windows(distinct: DataFrame) -> DataFrame:
    """What ``_solve`` finds, by one row for each window of each stretch."""
    at = F.explode(F.sequence(F.lit(0), F.octet_length("stretch") - LEAST_BYTES)).alias("at")
    windows = distinct.select("seed", "digest", "first_doc", "stretch", at)
    window = F.unhex(F.md5(F.substring("stretch", F.col("at") + 1, F.lit(LEAST_BYTES))))
    windows = windows.select("seed", "digest", "first_doc", "at", window.alias("window"))
    least = windows.groupBy("seed", "window").agg(F.min("first_doc").alias("low"), F.max("first_doc").alias("high")).where("low < high")
    hits = windows.join(least, ["seed", "window"]).where("first_doc > low").groupBy("seed", "digest").agg(F.sort_array(F.collect_list("at")).alias("firsts"))
    return hits.withColumn("lasts", F.col("firsts"))


def _cut(text: bytes, spans: list[tuple[int, int]]) -> tuple[int, int, str]:
    """Bytes and runs removed, and the digest of what is left."""
    digest, at, removed, runs = hashlib.sha256(), 0, 0, 0
    for start, stop in sorted(spans):
        if start > at or not runs:
            digest.update(text[at:start])
            runs, removed, at = runs + 1, removed + stop - start, stop
        elif stop > at:
            removed, at = removed + stop - at, stop
    digest.update(text[at:])
    return removed, runs, digest.hexdigest()


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256, spans)`` of every row of ``docs``.

    Texts are UTF-8 bytes, a null one is empty. ``spans`` are the byte ranges
    ``(start, stop)`` to remove, which may overlap. Texts of under 50 bytes keep
    everything. Ids should be distinct; rows that repeat an id and its text are
    judged alike. A row without an id keeps everything and is no earlier document
    to any other.
    """
    data = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("data"))
    # Of exact copies only the first is searched; the others go whole.
    digests = data.where(F.octet_length("data") >= LEAST_BYTES).select("doc_id", F.sha2("data", 256).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    copies = digests.join(firsts.where("last_doc > first_doc"), "digest").where("doc_id > first_doc").select("doc_id").distinct()
    copies = stored(copies, "text-copies")

    def seeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                some = [(doc, np.unique(stretches(text)[0])) for doc, text in zip(batch["doc_id"][at : at + 500], batch["data"][at : at + 500])]
                yield pd.DataFrame({"seed": np.concatenate([s for _, s in some]), "doc_id": np.repeat([d for d, _ in some], [len(s) for _, s in some])})

    originals = data.where("doc_id is not null").join(copies, "doc_id", "left_anti")
    held = originals.mapInPandas(seeds, "seed long, doc_id long").repartition("seed")
    shared = held.groupBy("seed").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("seed")
    wanted = stored(held.join(shared, "seed", "left_semi").groupBy("doc_id").agg(F.collect_set("seed").alias("seeds")), "shared-seeds")

    paths = [work_dir(data.sparkSession, name) for name in ("stretches", "distinct-stretches")]

    def cut_stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: list[tuple[int, int, int, bytes]] = []
            for doc, text, seeds in zip(batch["doc_id"], batch["data"], batch["seeds"]):
                seed, start, windows = stretches(text)
                keep = np.isin(seed, seeds)
                found += [(k, doc, s, text[s : s + n + LEAST_BYTES - 1]) for k, s, n in zip(*(x[keep].tolist() for x in (seed, start, windows)))]
                if len(found) > YIELDED_ROWS:
                    yield pd.DataFrame(found, columns=["seed", "doc_id", "start", "stretch"])
                    found = []
            yield pd.DataFrame(found, columns=["seed", "doc_id", "start", "stretch"])

    found = originals.join(wanted, "doc_id").mapInPandas(cut_stretches, "seed long, doc_id long, start long, stretch binary")
    found = stored_at(found.withColumn("digest", F.xxhash64("stretch")), paths[0])
    distinct = found.groupBy("seed", "digest", "stretch").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    distinct = stored_at(distinct, paths[1])
    firsts = distinct.select("seed", "digest", "first_doc", "last_doc", F.octet_length("stretch").alias("size"))
    crowded = firsts.groupBy("seed").agg(F.sum("size").alias("symbols")).where(F.col("symbols") > MERGED_SYMBOLS).select("seed")
    crowded = F.broadcast(stored(crowded, "crowded-seeds"))
    # The window brings each hash's stretches together; one that stands alone has nothing to merge with.
    alike = F.count(F.lit(1)).over(Window.partitionBy("seed"))
    merged = distinct.join(crowded, "seed", "left_anti").withColumn("alike", alike).where("alike > 1").sortWithinPartitions("seed")
    solved = merged.mapInPandas(_solve, "seed long, digest long, firsts array<int>, lasts array<int>")
    if not crowded.isEmpty():
        solved = solved.unionByName(_equal_windows(distinct.join(crowded, "seed", "left_semi")))
    solved = solved.select("seed", "digest", F.arrays_zip("firsts", "lasts").alias("ranges"))
    known = firsts.join(solved, ["seed", "digest"], "left").where("last_doc > first_doc or ranges is not null")
    whole = F.array(F.struct(F.lit(0).alias("firsts"), (F.col("size") - LEAST_BYTES).alias("lasts")))
    ranges = F.when(F.col("doc_id") > F.col("first_doc"), whole).otherwise(F.col("ranges"))
    spans = found.select("seed", "digest", "doc_id", "start").join(known, ["seed", "digest"]).select("doc_id", "start", F.explode(ranges).alias("r"))
    span = F.struct((F.col("start") + F.col("r.firsts")).alias("start"), (F.col("start") + F.col("r.lasts") + LEAST_BYTES).alias("stop"))
    spans = spans.groupBy("doc_id").agg(F.collect_list(span).alias("spans"))
    spans = stored(spans.unionByName(copies.select("doc_id", F.lit(None).cast(spans.schema["spans"].dataType).alias("spans"))).withColumn("repeats", F.lit(True)), "passage-spans")
    for path in paths:
        remove_table(data.sparkSession, path)

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text, spans, repeats in zip(batch["doc_id"], batch["data"], batch["spans"], batch["repeats"]):
                pairs = [(s["start"], s["stop"]) for s in spans] if spans is not None else [(0, len(text))] if repeats is True else []
                rows.append((doc, len(text), *_cut(text, pairs), pairs))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"])

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<struct<start: long, stop: long>>"
    return map_batches(data.join(spans, "doc_id", "left"), remove, schema)
