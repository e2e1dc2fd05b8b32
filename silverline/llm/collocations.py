"""Phrases whose words occur together more often than chance.

A prefix of one or two words keys a stripe: a counter of the words that come
next. Each task counts its texts into stripes; Spark brings the stripes of a
prefix together and adds them up word by word. One structure then answers
everything: a stripe's entries count phrases, its sum counts the prefix, and
its greatest entry tells whether a longer phrase subsumes the prefix. Stripes
are cut by a hash of the next word, so the stripe of a very frequent prefix is
spread over many tasks.

Most words, pairs and triples are rare. So all three are first counted by their
hashes, and a bitmap of the frequent ones tells the tasks which prefixes and
next words to name; the other pairs are counted together. The bitmap has a bounded size; once it
is full, tasks name more words and the result stays the same.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from silverline.llm.tables import stored
from silverline.llm.words import WordNumbers

UNKNOWN_LANGUAGE = "und"
LEAST_COUNT = 10
# A phrase is dropped if a longer one makes up this many percent of its occurrences.
SUBSUMED_PERCENT = 50
MOST_PHRASES = 2000
STRIPE_PARTS = 8

# Words counted before a task hands out its stripes, which bounds its memory.
_CHUNK_WORDS = 2_000_000
_SLICE_BYTES = 1 << 20
_BREAKS = b".,;:!?\n\x0b\x0c\r"
_FOLD = bytes(ord(".") if b in _BREAKS else b + 32 if 65 <= b <= 90 else b for b in range(256))
# Bits of the bitmap of frequent words, pairs and triples: so many for each, 32 MB at most.
_BITS_EACH = 64
_MOST_BITS = 1 << 28
_HASH_SEED = 42
# Digits of a hash that are counted; more would only be shuffled.
_HASH_BITS = 36
# Bits in one value of Spark's bitmap_construct_agg.
_BUCKET_BITS = 1 << 15
_STRIPES = "lang string, prefix string, prefix_words int, part int, words array<string>, counts array<bigint>"


def _slices(text: bytes) -> Iterator[bytes]:
    """The text in slices that end where a piece ends."""
    start = 0
    while start < len(text):
        end = text.find(b".", start + _SLICE_BYTES) + 1 or len(text)
        yield text[start:end]
        start = end


def _words(text: str) -> Iterator[list[bytes]]:
    """Words of a text, with ``.`` wherever a piece ends."""
    for part in _slices(text.encode("utf-8", "surrogatepass").translate(_FOLD)):
        yield part.replace(b".", b" . ").split() + [b"."]


def _batch(lang: str, words: list[bytes], names: pa.Array, prefixes: np.ndarray, texts: pa.Array, n_words: int, nexts: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Stripes of the prefixes numbered as in ``texts``, from counts of each prefix and next word; word 0 ends a piece."""
    parts = np.fromiter((zlib.crc32(w) % STRIPE_PARTS for w in words), np.int64, len(words))
    key = prefixes * STRIPE_PARTS + parts[nexts]
    order = np.argsort(key, kind="stable")
    key, nexts, counts = key[order], nexts[order], counts[order]
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    offsets = pa.array(np.r_[starts, len(key)].astype(np.int32))
    following = pc.if_else(pa.array(nexts == 0), pa.scalar(None, pa.string()), names.take(pa.array(nexts)))
    n = len(starts)
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * n, pa.string()), texts.take(pa.array(key[starts] // STRIPE_PARTS)), pa.array(np.full(n, n_words, np.int32)),
         pa.array((key[starts] % STRIPE_PARTS).astype(np.int32)), pa.ListArray.from_arrays(offsets, following),
         pa.ListArray.from_arrays(offsets, pa.array(counts))],
        names=["lang", "prefix", "prefix_words", "part", "words", "counts"])


def _hashes(ids: np.ndarray, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words of a run, of each word with the next one, and of each with the next two."""
    each = np.fromiter((xxhash.xxh64_intdigest(w, _HASH_SEED) for w in words), np.uint64, len(words))[ids]
    kept = np.uint64((1 << _HASH_BITS) - 1)
    pairs = each[:-1] ^ each[1:] << np.uint64(1)
    return each & kept, pairs & kept, (pairs[:-1] ^ each[2:] << np.uint64(2)) & kept


def _hash_counts(lang: str, ids: np.ndarray, words: list[bytes]) -> Iterator[pa.RecordBatch]:
    """Counts of the hashes of all words, pairs and triples in a run of word numbers."""
    of_words, of_pairs, of_triples = _hashes(ids, words)
    named = ids > 0
    paired = named[:-1] & named[1:]
    for hashes in (of_words[named], of_pairs[paired], of_triples[paired[:-1] & paired[1:]]):
        found, counts = np.unique(hashes, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], names=["hash", "n"])


def _stripes(bitmap: np.ndarray) -> Callable[[str, np.ndarray, list[bytes]], Iterator[pa.RecordBatch]]:
    """Stripes of one- and two-word prefixes in a run of word numbers, with names for what the bitmap holds."""

    def frequent(hashes: np.ndarray) -> np.ndarray:
        places = hashes & np.uint64(8 * len(bitmap) - 1)
        return (bitmap[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

    def stripes(lang: str, ids: np.ndarray, words: list[bytes]) -> Iterator[pa.RecordBatch]:
        known, followed, continued = map(frequent, _hashes(ids, words))
        known &= ids > 0
        followed &= known[:-1] & known[1:]
        size, names = len(words), pa.array([w.decode("utf-8", "surrogatepass") for w in words], pa.string())

        # Rare prefixes are counted under the full stop, which no word contains.
        first = np.flatnonzero(ids[:-1])
        pairs, counts = np.unique(np.where(known[first], ids[first], 0) * size + np.where(followed[first], ids[first + 1], 0), return_counts=True)
        if len(first):
            yield _batch(lang, words, names, pairs // size, names, 1, pairs % size, counts)

        first = np.flatnonzero(followed[:-1] & followed[1:] & continued)
        pairs, pair_of = np.unique(ids[first] * size + ids[first + 1], return_inverse=True)
        triples, counts = np.unique(pair_of * size + ids[first + 2], return_counts=True)
        if len(first):
            texts = pc.binary_join_element_wise(names.take(pa.array(pairs // size)), names.take(pa.array(pairs % size)), " ")
            yield _batch(lang, words, names, triples // size, texts, 2, triples % size, counts)

    return stripes


def _in_runs(counted: Callable[[str, np.ndarray, list[bytes]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Texts of a language counted a bounded run of words at a time."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_runs: dict[str, tuple[WordNumbers, list[int]]] = {}

        def hand_out(lang: str) -> Iterator[pa.RecordBatch]:
            numbers, ids = open_runs.pop(lang)
            yield from counted(lang, np.array(ids, np.int64), list(numbers))

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                for words in _words(text.as_py()):
                    if lang not in open_runs:
                        open_runs[lang] = WordNumbers(), [0]
                        open_runs[lang][0][b"."]  # numbered 0
                    numbers, ids = open_runs[lang]
                    ids.extend(map(numbers.__getitem__, words))
                    if sum(len(run) for _, run in open_runs.values()) > _CHUNK_WORDS:
                        yield from hand_out(max(open_runs, key=lambda k: len(open_runs[k][1])))
        for lang in list(open_runs):
            yield from hand_out(lang)

    return count


def _merged(stripes: DataFrame, least_count: int) -> DataFrame:
    """Stripes with equal keys added up word by word; ``entries`` keeps the words seen ``least_count`` times."""
    # Equal keys are in one task after this, so the sums below move no rows.
    counts = stripes.repartition("lang", "prefix", "part").select("lang", "prefix", "prefix_words", "part", F.explode(F.arrays_zip("words", "counts")).alias("e"))
    counts = counts.groupBy("lang", "prefix", "prefix_words", "part", F.col("e.words").alias("word")).agg(F.sum("e.counts").alias("n"))
    frequent = F.when(F.col("word").isNotNull() & (F.col("n") >= least_count), F.struct("word", "n"))
    merged = counts.groupBy("lang", "prefix", "prefix_words", "part").agg(F.sum("n").alias("total"), F.collect_list(frequent).alias("entries"))
    return merged.where((F.col("prefix_words") == 1) | (F.size("entries") > 0)).drop("part")


def _bitmap(hashes: DataFrame) -> np.ndarray:
    """Bytes with the bit set that the low digits of each hash name."""
    bits = min(max(_BITS_EACH * hashes.count(), _BUCKET_BITS), _MOST_BITS)
    bits = 1 << (bits - 1).bit_length()
    buckets = hashes.select(F.col("hash").bitwiseAND(F.lit(bits - 1).cast("long")).alias("at")).groupBy(F.floor(F.col("at") / _BUCKET_BITS).alias("bucket"))
    bitmap = np.zeros(bits // 8, np.uint8)
    for bucket, part in buckets.agg(F.call_function("bitmap_construct_agg", F.col("at") % _BUCKET_BITS)).collect():
        bitmap[bucket * len(part) : (bucket + 1) * len(part)] = np.frombuffer(part, np.uint8)
    return bitmap


def merged_stripes(docs: DataFrame, least_count: int = LEAST_COUNT, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``(lang, prefix, prefix_words, total, entries)``: stripes added up over all texts.

    ``entries`` holds the next words that follow a prefix at least
    ``least_count`` times; a prefix of two words without any has no row.
    ``total`` counts a prefix of one word; words seen less often are counted
    together, under a full stop. A prefix has a row for each part of its
    stripe, whose totals add up.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit(UNKNOWN_LANGUAGE)).cast("string").alias("lang"), F.col(text_col).alias("text")).where("text <> ''")
    hashes = texts.mapInArrow(_in_runs(_hash_counts), "hash bigint, n bigint").groupBy("hash").agg(F.sum("n").alias("n"))
    bitmap = _bitmap(stored(hashes.where(F.col("n") >= least_count).select("hash"), "frequent-hashes"))
    return stored(_merged(texts.mapInArrow(_in_runs(_stripes(bitmap)), _STRIPES), least_count), "stripes")


def _score(a: str, left: Column, right: Column) -> Column:
    """floor(1000000 * a * a / (left * right)), exact up to counts of 10^15."""
    wide = lambda c: c.cast("decimal(18,0)")
    square = (wide(F.col(a)) * wide(F.col(a))).cast("decimal(31,0)") * F.lit(1_000_000).cast("decimal(7,0)")
    return F.call_function("div", square, wide(left) * wide(right))


def _leading(scored: DataFrame, most: int) -> DataFrame:
    """Drop phrases that can't be among their language's first ``most``, before any are sorted.

    Scores fall into about 1,300 steps; whole steps go once the steps above hold enough.
    """
    stepped = scored.withColumn("step", F.floor(F.log2(F.col("score") + 1.0) * 64))
    sizes = stepped.groupBy("lang", "step").agg(F.count("*").alias("size"))
    above = Window.partitionBy("lang").orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, -1)
    needed = sizes.withColumn("above", F.coalesce(F.sum("size").over(above), F.lit(0))).where(F.col("above") < most)
    return stepped.join(needed.select("lang", "step"), ["lang", "step"]).drop("step")


def collocations(docs: DataFrame, least_count: int = LEAST_COUNT, subsumed_percent: int = SUBSUMED_PERCENT,
                 most: int = MOST_PHRASES, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: each language's phrases of two or three words that belong together.

    ``a`` counts the phrase, ``l`` and ``r`` its parts at the weakest cut, and
    ``n`` all words of the language; the score is a million times a² / (l r),
    rounded down. Phrases seen less than ``least_count`` times and those mostly
    inside one longer phrase are left out; the ``most`` best of each language
    come out. Only A-Z are lower-cased; phrases never cross punctuation or
    line ends. Null texts count as empty and a null language as ``und``;
    repeated rows count again; no words give no rows.
    """
    stripes = merged_stripes(docs, least_count, text_col, lang_col)
    words = stripes.where("prefix_words = 1").groupBy("lang", F.col("prefix").alias("word")).agg(F.sum("total").alias("f"))
    phrases = stripes.select("lang", "prefix_words", "prefix", F.explode("entries").alias("e")).select("lang", "prefix_words", "prefix", "e.word", F.col("e.n").alias("a"))
    phrases = phrases.withColumn("phrase", F.concat_ws(" ", "prefix", "word"))
    pairs, triples = phrases.where("prefix_words = 1"), phrases.where("prefix_words = 2")
    triples = triples.withColumn("first", F.substring_index("prefix", " ", 1)).withColumn("rest", F.concat_ws(" ", F.substring_index("prefix", " ", -1), "word"))

    def counted(df: DataFrame, table: DataFrame, of: str, name: str) -> DataFrame:
        return df.join(table.toDF("lang", of, name), ["lang", of])

    pair_counts = pairs.select("lang", "phrase", "a")
    pairs = counted(counted(pairs, words, "prefix", "l"), words, "word", "r").withColumn("score", _score("a", F.col("l"), F.col("r")))
    longer = triples.select("lang", F.explode(F.array("prefix", "rest")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longest"))
    pairs = pairs.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longest") < subsumed_percent * F.col("a"), F.lit(True)))

    triples = counted(counted(triples, words, "first", "l1"), pair_counts, "rest", "r1")
    triples = counted(counted(triples, pair_counts, "prefix", "l2"), words, "word", "r2")
    cuts = [F.struct(_score("a", F.col(f"l{k}"), F.col(f"r{k}")).alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")) for k in (1, 2)]
    triples = triples.withColumn("cut", F.least(*cuts)).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    scored = stored(pairs.select("lang", "phrase", "a", "l", "r", "score").unionByName(triples), "scored-phrases")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = _leading(scored, most).withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= most)
    sizes = words.groupBy("lang").agg(F.sum("f").alias("n"))
    return ranked.join(F.broadcast(sizes), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
