"""Removal of repeated lines, near repeats included.

Lines within a few edits of each other are found by a segment-partition join.
A line is cut into one segment more than the edits allowed, so at least one
segment of it occurs unchanged in any line that close, and near its own place.
Segments are indexed with their number and the line's length; longer and equal
lines probe that index with the few substrings that can match. A banded,
bit-parallel edit distance verifies lines that share a key, in large groups
first against a few lines that stand for the group, so that near copies have
few links. In short lines a few edits change the meaning, so only their exact
copies are repeats.

All work is done by DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from silverline.llm.components import connected_components
from silverline.llm.edits import MOST_EDITS, edit_distance
from silverline.llm.tables import stored

MAX_EDITS = 2
# Shorter lines repeat only lines that equal them.
LEAST_CHARS = 20
# Lines that stand for the group of lines under one key.
HEADS = 12
# Lines under one key that are compared pair by pair.
SMALL_GROUP = 32
# Line ids (8 bytes each) that may be broadcast to pick the candidates' texts.
MOST_BROADCAST_IDS = 5_000_000


def _occurrences(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(doc_id, line_no, line)`` of every line, numbered from 0."""
    # The outer form spares a filter that would split every text a second time.
    lines = F.posexplode_outer(F.split(F.col(text_col), "\n")).alias("line_no", "line")
    return docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("doc_id"), lines)


def _long(lines: DataFrame) -> DataFrame:
    return lines.where(F.char_length("line") >= LEAST_CHARS)


def _signature_keys(line: Column, length: Column, max_edits: int) -> tuple[list[Column], list[Column]]:
    """Keys under which a line is indexed, and keys with which it probes for lines up to ``max_edits`` shorter."""
    parts = max_edits + 1

    def key(part: int, indexed_length: Column, start: Column) -> Column:
        end = F.floor(indexed_length * (part + 1) / parts)
        size = (end - F.floor(indexed_length * part / parts)).cast("int")
        return F.xxhash64(F.lit(part), indexed_length, F.substring(line, (start + 1).cast("int"), size))

    index = [key(k, length, F.floor(length * k / parts)) for k in range(parts)]
    probes = []
    for shorter in range(parts):
        target = length - shorter
        for k in range(parts):
            # Edits before the segment shift it by at most k; edits after it by at most max_edits - k.
            shifts = range(max(-k, shorter - (max_edits - k)), min(k, shorter + (max_edits - k)) + 1)
            probes += [key(k, target, F.floor(target * k / parts) + s) for s in shifts if shorter or s]
    return index, probes


def _shared_segments(lines: DataFrame, max_edits: int) -> DataFrame:
    """``(key, probe, id)`` of all lines that share a key with another line, where one of them is indexed under it."""
    # The length is counted before the shuffle, or each key would count it again.
    index, probes = _signature_keys(F.col("line"), F.col("length"), max_edits)
    signed = lines.select("line", F.char_length("line").alias("length")).distinct().select(F.xxhash64("line").alias("id"), F.posexplode_outer(F.array(*index, *probes)).alias("nth", "key"))
    signed = signed.select("key", (F.col("nth") >= len(index)).alias("probe"), "id").repartition("key")
    group = Window.partitionBy("key").orderBy("probe", "id")
    met = signed.select("*", F.first("probe").over(group).alias("only_probes"), F.lag("id").over(group).alias("last"), F.lead("id").over(group).alias("next"))
    other = lambda name: F.coalesce(F.col(name) != F.col("id"), F.lit(False))
    return met.where(~F.col("only_probes") & (other("last") | other("next"))).select("key", "probe", "id")


def _links_in_small_groups(rows: DataFrame, texts: DataFrame, max_edits: int) -> DataFrame:
    """Links between lines that share a key with few others; each pair is compared once, whatever keys it shares."""
    a, b = (rows.select("key", F.col("id").alias(name), F.col("probe").alias(f"probe_{name}")) for name in "ab")
    pairs = a.join(b, "key").where((F.col("a") < F.col("b")) & (~F.col("probe_a") | ~F.col("probe_b"))).select("a", "b").distinct()
    for name in "ab":
        pairs = pairs.join(texts.toDF(name, f"line_{name}"), name)
    return pairs.where(edit_distance(F.col("line_a"), F.col("line_b"), max_edits) <= max_edits).select("a", "b")


def _links_in_large_groups(rows: DataFrame, texts: DataFrame, max_edits: int) -> DataFrame:
    """Links that connect the lines of groups of any size.

    A few lines of a group, each far from the others, are its heads. Lines near
    a head are linked to it. Two lines are compared only if no head is near
    both or shows, by its distance to each, that they are too far apart.
    """
    # These rows are few but take long, so they are dealt to all tasks; by their bytes alone one would get them all.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows, headed, most = rows.join(texts, "id").repartition(tasks, "key"), F.lit(False), min(2 * max_edits, MOST_EDITS)
    group = Window.partitionBy("key").orderBy("probe", "id").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Built once: it names columns that are the same for every head.
    apart = F.when(F.col("head").isNotNull(), edit_distance(F.col("line"), F.col("head.line"), most))
    for k in range(HEADS):
        rows = rows.withColumn("head", F.first(F.when(~headed, F.struct("id", "line")), ignorenulls=True).over(group))
        rows = rows.withColumn(f"apart_{k}", apart).withColumn(f"head_{k}", F.col("head.id")).drop("head")
        headed = headed | (F.col(f"apart_{k}") <= max_edits)
    rows = stored(rows, "segment-groups")

    near_heads = F.array_compact(F.array(*(F.when(F.col(f"apart_{k}") <= max_edits, F.col(f"head_{k}")) for k in range(HEADS))))
    to_heads = rows.select("id", F.explode(near_heads).alias("head")).where("id <> head").select(F.least("id", "head").alias("a"), F.greatest("id", "head").alias("b"))

    def settled(k: int) -> Column:
        a, b = F.col(f"a.apart_{k}"), F.col(f"b.apart_{k}")
        return F.coalesce((F.greatest(a, b) <= max_edits) | (F.abs(a - b) > max_edits), F.lit(False))

    pairs = rows.where(F.col("apart_0") > max_edits).alias("a").join(rows.alias("b"), "key").where(~F.col("a.probe") | ~F.col("b.probe"))
    once = (F.col("a.id") != F.col("b.id")) & ((F.col("b.apart_0") <= max_edits) | (F.col("a.id") < F.col("b.id")))
    for condition in (once, *(~settled(k) for k in range(HEADS)), edit_distance(F.col("a.line"), F.col("b.line"), max_edits) <= max_edits):
        pairs = pairs.where(condition)
    return to_heads.unionByName(pairs.select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")))


def near_lines(lines: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Links ``(a, b)`` between the ids of different lines that connect all those within ``max_edits`` edits.

    ``lines`` has one column ``line``, repeats allowed; a line's id is its
    64-bit hash. Near copies, however many, have a few links each.
    """
    shared = _shared_segments(lines, max_edits)
    shared = stored(shared.withColumn("size", F.count("*").over(Window.partitionBy("key"))), "shared-segments")
    needed = shared.select("id").distinct()
    if needed.count() <= MOST_BROADCAST_IDS:
        needed = F.broadcast(needed)
    texts = lines.withColumn("id", F.xxhash64("line")).join(needed, "id", "left_semi").dropDuplicates(["id"])
    texts = stored(texts.select("id", "line"), "candidate-lines")
    small, large = (shared.where(condition).drop("size") for condition in (F.col("size") <= SMALL_GROUP, F.col("size") > SMALL_GROUP))
    links = _links_in_small_groups(small, texts, max_edits)
    # Planning the work on large groups takes long, also where there are none.
    return (links if large.isEmpty() else links.unionByName(_links_in_large_groups(large, texts, max_edits))).distinct()


def repeated_lines(docs: DataFrame, max_edits: int = MAX_EDITS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, lines, removed, repeats)`` of every document with a non-null text.

    Lines linked by at most ``max_edits`` edits form a class, exact copies
    included. Only its first line stays: in the document with the least id,
    at its least line number. ``repeats`` tells for each line, in order,
    whether it goes; ``lines`` and ``removed`` count them. Lines of under 20
    characters are in a class with their exact copies only; blank ones always
    stay, as they part paragraphs. Rows that repeat a ``doc_id`` and a text count as
    one document; each id should stand for one text.
    """
    every = _occurrences(docs, id_col, text_col)
    links = near_lines(_long(every).select("line"), max_edits)
    classes = connected_components(links)

    # One row for each document and distinct line, so no frequent line is gathered in one task.
    compared = (F.char_length("line") >= LEAST_CHARS) | F.col("line").rlike(r"(?U)\S")
    by_doc = every.select("doc_id", "line_no", F.when(compared, F.xxhash64("line")).alias("id"))
    by_doc = stored(by_doc.groupBy("doc_id", "id").agg(F.sort_array(F.collect_set("line_no")).alias("places")), "document-lines")
    first = by_doc.where("id is not null").groupBy("id").agg(F.min("doc_id").alias("first_doc"), F.sum(F.size("places")).alias("uses"))
    first = first.join(classes.withColumnRenamed("node", "id"), "id", "left").where("uses > 1 or component is not null")
    first = stored(first.withColumn("component", F.coalesce("component", "id")), "repeated-lines")
    heads = first.groupBy("component").agg(F.min(F.struct("first_doc", "id")).alias("head"))
    heads = first.join(heads, "component").select("id", F.col("head.first_doc").alias("head_doc"), F.col("head.id").alias("head_id"))

    stays = F.col("head_id").isNull() | ((F.col("head_id") == F.col("id")) & F.col("head_doc").eqNullSafe(F.col("doc_id")))
    judged = by_doc.join(heads, "id", "left").select("doc_id", F.posexplode("places").alias("nth", "line_no"), "head_id", stays.alias("stays"))
    goes = F.col("head_id").isNotNull() & (~F.col("stays") | (F.col("nth") > 0))
    flags = judged.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("line_no", goes.alias("goes")))).alias("flags"))
    repeats = F.col("flags.goes")
    return flags.select("doc_id", F.size("flags").alias("lines"), F.size(F.filter(repeats, lambda x: x)).alias("removed"), repeats.alias("repeats"))


def without_repeated_lines(docs: DataFrame, max_edits: int = MAX_EDITS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the repeated lines cut out of ``text_col``; rows, columns and their order stay.

    A document all of whose lines repeat keeps an empty text; null texts stay null.
    """
    found = repeated_lines(docs, max_edits, id_col, text_col).where("removed > 0").select(F.col("doc_id").alias("__id"), F.col("repeats").alias("__repeats"))
    kept = F.array_join(F.filter(F.split(F.col(text_col), "\n"), lambda line, k: ~F.col("__repeats")[k]), "\n")
    joined = docs.join(found, F.col(id_col).eqNullSafe(F.col("__id")), "left")
    return joined.withColumn(text_col, F.when(F.col("__repeats").isNull(), F.col(text_col)).otherwise(kept)).select(*docs.columns)
