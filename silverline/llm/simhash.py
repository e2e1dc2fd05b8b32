"""Near-duplicate documents by SimHash fingerprints.

Each text becomes a 64-bit fingerprint of its word shingles. Texts whose
fingerprints differ in few bits are linked, and linked documents form one
component. Links are found by an equality join on deletion variants: the
fingerprint is cut into so few segments that, of two linked fingerprints, one
segment (or one set of segments) differs by at most one bit. Every segment is
indexed once for each of its bits with that bit left out, so that the two
share a key; each shared key is then verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverline.llm.batches import map_batches
from silverline.llm.components import connected_components
from silverline.llm.tables import stored

HASH_SEED = 42
BITS = 64
# Shingles hashed at a time, which bounds memory for long texts.
BLOCK = 1 << 14
# The bits of every byte value, least first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
# Runs of equal keys up to this length are compared pair by pair at once.
SHORT_RUN = 16


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of one text as a signed 64-bit integer; 0 when it has no words.

    Words are separated by ASCII white space, A-Z is lower-cased. A bit is set
    when it is set in more than half of the shingles' hashes.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts, stops = [0, *ends[: len(words) - size].tolist()], (ends[size - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), BLOCK):
        hashes = [digest(joined[s:e], HASH_SEED) for s, e in zip(starts[at : at + BLOCK], stops[at : at + BLOCK])]
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.concatenate([np.bincount(octets[:, k], minlength=256) @ BYTE_BITS for k in range(8)])
    packed = np.packbits(ones * 2 > len(starts), bitorder="little")
    return int(packed.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, fingerprint)`` of every row of ``docs``, null texts included."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = [fingerprint(text, shingle) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": np.array(prints, np.int64)})

    return map_batches(rows, run, "doc_id long, fingerprint long")


def _least_difference(max_bits: int, segments: int, joined: int) -> int:
    """Most bits in which the ``joined`` most alike segments can differ in total."""
    each, rest = divmod(max_bits, segments)
    return each * joined + max(0, joined - (segments - rest))


def variant_masks(max_bits: int, rows: int) -> list[int]:
    """Bit masks of the signature keys for about ``rows`` distinct fingerprints.

    Takes the fewest segments whose keys are long enough for the row count, so
    that unrelated fingerprints rarely share a key. Any choice finds every
    link; more rows only make the keys longer.
    """
    shapes = [(m, j) for j in range(1, 5) for m in range(j, 13) if _least_difference(max_bits, m, j) <= 1]
    shapes.sort(key=lambda shape: len(list(combinations(range(shape[0]), shape[1]))) * shape[1] / shape[0])
    need = max(1, rows).bit_length() - 4
    segments, joined = next(((m, j) for m, j in shapes if BITS * j // m - 1 >= need), max(shapes, key=lambda shape: shape[1] / shape[0]))
    cuts = [BITS * k // segments for k in range(segments + 1)]
    masks = []
    for chosen in combinations(range(segments), joined):
        bits = [b for k in chosen for b in range(cuts[k], cuts[k + 1])]
        whole = sum(1 << b for b in bits)
        masks += [whole & ~(1 << b) for b in bits]
    return masks


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _variant_keys(fingerprint_col: Column, masks: list[int]) -> Column:
    return F.array(*[F.xxhash64(F.lit(k), fingerprint_col.bitwiseAND(F.lit(_signed(m)).cast("long"))) for k, m in enumerate(masks)])


def _spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what ``max_bits`` connects among ``prints``, one for each newly reached print.

    Each print is compared only with those not reached yet, so a dense group
    takes little more than one pass.
    """
    left, links = prints, []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(left ^ at) <= max_bits
            if near.any():
                reached = left[near]
                links.append((np.full(len(reached), at), reached))
                queue.extend(reached)
                left = left[~near]
    return links


def _links_of_runs(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> pd.DataFrame:
    """Verified links among prints with equal keys; both arrays are sorted by key."""
    edges = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])
    lengths = np.diff(edges)
    found = [_spanning_links(prints[edges[k] : edges[k + 1]], max_bits) for k in np.flatnonzero(lengths > SHORT_RUN)]
    links = [pair for pairs in found for pair in pairs]
    short = np.repeat(lengths <= SHORT_RUN, lengths)
    for step in range(1, SHORT_RUN):
        same = (keys[step:] == keys[:-step]) & short[step:]
        if not same.any():
            break
        at = np.flatnonzero(same)
        a, b = prints[at], prints[at + step]
        near = np.bitwise_count(a ^ b) <= max_bits
        links.append((a[near], b[near]))
    a = np.concatenate([x for x, _ in links] or [np.empty(0, np.uint64)])
    b = np.concatenate([x for _, x in links] or [np.empty(0, np.uint64)])
    pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1), axis=0)
    return pd.DataFrame(pairs.view(np.int64), columns=["a", "b"])


def fingerprint_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``max_bits``.

    ``prints`` has one column of distinct fingerprints. Within a group of many
    mutually close fingerprints only a spanning part of the links is returned,
    never all pairs; the connected components are the same.
    """
    (name,) = prints.columns
    masks = variant_masks(max_bits, prints.count())
    variants = prints.select(F.explode(_variant_keys(F.col(name), masks)).alias("key"), F.col(name).alias("print"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            keys, values = batch["key"].to_numpy(), batch["print"].to_numpy().view(np.uint64)
            last = np.searchsorted(keys, keys[-1])  # the last key's run may go on in the next batch
            if last or (held and held[0][0][0] != keys[0]):
                ready = [*held, (keys[:last], values[:last])]
                yield _links_of_runs(*map(np.concatenate, zip(*ready)), max_bits)
                held = []
            held.append((keys[last:], values[last:]))
        if held:
            yield _links_of_runs(*map(np.concatenate, zip(*held)), max_bits)

    return variants.repartition("key").sortWithinPartitions("key").mapInPandas(run, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every row of ``docs``.

    ``component_id`` is the least ``doc_id`` reachable over links between
    fingerprints that differ in at most ``max_bits`` bits, the row's own
    included. Texts without words (null, empty, white space) have fingerprint
    0 and are linked like any other. Repeated rows stay and share a component;
    a null ``doc_id`` takes part but never names a component unless the
    component has no other. Other columns of ``docs`` are ignored.

    Copies are collapsed to one fingerprint before any link is searched.
    """
    each = stored(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    distinct = stored(each.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    nodes = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits))
    linked = nodes.withColumnRenamed("node", "fingerprint").join(distinct, "fingerprint")
    least = linked.groupBy("component").agg(F.min("first").alias("least"))
    named = linked.join(least, "component").select("fingerprint", "least")
    classes = distinct.join(named, "fingerprint", "left").select("fingerprint", F.coalesce("least", "first").alias("component_id"))
    return each.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def fingerprint_hex(value: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))
