"""Benchmark decontamination by template windows.

Documents and benchmark items are rewritten as templates: numbers, names and
units become typed placeholders, all other words stay in lower case. Windows
of template words are joined by their hashes, so a question is also found when
only its numbers or names were changed. The values behind the placeholders
must then agree: whatever stood in for one value of the item must do so
throughout the same occurrence.

The first word of a sentence is capitalised whether it is a name or not, so
each text has two templates: one keeps such a word, one takes it for a name.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.llm.batches import map_batches
from silverline.llm.tables import stored

TOKEN = re.compile(r"[a-zA-Z]+[^\W\d_]*|\d+(?:[.,]\d+)*|[.!?\n%$€£°]|[^\W\d_]+")
SENTENCE_END = frozenset(".!?\n")
UNITS = frozenset(
    """
% $ € £ ° mm cm m km inch inches foot feet yard yards mile miles mg g kg ton tons ounce ounces pound pounds ml l liter liters litre litres
gallon gallons second seconds minute minutes hour hours day days week weeks month months year years dollar dollars cent cents euro euros
percent degree degrees meter meters metre metres kilometer kilometers kilometre kilometres gram grams kilogram kilograms
""".split()
)
NUMBER, NAME, UNIT = "<number>", "<name>", "<unit>"
PLACEHOLDERS = (NUMBER, NAME, UNIT)
WINDOW_WORDS = 5
# Words of a window that must not be placeholders.
LITERAL_WORDS = 3
LEAST_SHARE = 0.8
# Size of the bit map that tells which windows can occur in the benchmark at all.
MAP_BITS = 1 << 26
REMEMBERED_WORDS = 500_000
# Texts are taken together up to about so many characters.
CHARS_AT_ONCE = 1 << 19
HASH_BASE = 0x9E3779B97F4A7C15


class _Codes(dict):
    """Code of each token: a hash of its template word, with its kind in the last two bits."""

    PLAIN, CAPITAL, MARKED, END = range(4)

    def __missing__(self, token: str) -> int:
        if token in SENTENCE_END:
            word, kind = "", self.END
        elif token[0].isdigit():
            word, kind = NUMBER, self.MARKED
        elif (word := token.lower()) in UNITS:
            word, kind = UNIT, self.MARKED
        else:
            kind = self.CAPITAL if token.istitle() else self.PLAIN
        code = xxhash.xxh64_intdigest(word) & ~3 | kind
        if len(self) < REMEMBERED_WORDS:
            self[token] = code
        return code


def template_windows(texts: list[str | None], codes: _Codes, wanted: np.ndarray | None = None) -> list[tuple[int, int, int, int, int, list[str]]]:
    """``(text, form, position, word, hash, values)`` of each window of template words in each text.

    A capitalised word inside a sentence is a name, and neighbouring names are
    one. Form 0 keeps a sentence's first word as it is, form 1 treats it like
    any other. ``text`` is the text's place in the list. ``position`` counts the
    words of the window's own form, ``word`` those of form 0, both from the
    text's start. ``values`` are the texts behind the window's placeholders.
    A window mostly of numbers would match any other, so its hash covers its
    values too; one mostly of names is left out.
    With ``wanted``, a bit map of hashes, only windows whose bit is set are built.
    """
    tokens, starts = [], [0]
    for text in texts:
        tokens += TOKEN.findall(text or "")
        tokens.append("\n")  # no sentence goes on in the next text
        starts.append(len(tokens))
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))
    code = np.fromiter(map(codes.__getitem__, tokens), np.uint64, len(tokens))
    kind = (code & np.uint64(3)).astype(np.int8)
    code = code & ~np.uint64(3)
    end, capital, marked = kind == codes.END, kind == codes.CAPITAL, kind == codes.MARKED
    found, words = [], None
    for form, name in enumerate((capital & ~np.r_[True, end[:-1]], capital)):
        kept = ~end & ~(name & np.r_[False, name[:-1]])
        before = np.r_[0, np.cumsum(kept)]
        places = before[:-1] - before[starts][owner]
        words = places if words is None else words
        keep = np.flatnonzero(kept)
        count = len(keep) - WINDOW_WORDS + 1
        if count < 1:
            continue
        filled = name | marked
        word, slot = np.where(name, np.uint64(xxhash.xxh64_intdigest(NAME) & ~3), code)[keep], filled[keep]
        window, literal, numbers = np.full(count, form, np.uint64), np.zeros(count, np.int8), np.zeros(count, np.int8)
        for k in range(WINDOW_WORDS):
            window = (window ^ word[k : k + count]) * np.uint64(HASH_BASE)
            window ^= window >> np.uint64(32)
            literal += ~slot[k : k + count]
            numbers += marked[keep[k : k + count]]
        firsts, ends = keep[:count], np.r_[keep[1:], len(tokens)]
        whole = owner[firsts] == owner[keep[WINDOW_WORDS - 1 :]]
        fits = whole & (literal >= LITERAL_WORDS)
        exact = np.flatnonzero(whole & ~fits & (numbers > WINDOW_WORDS - LITERAL_WORDS))
        if len(exact):
            window[exact] ^= _value_hashes(tokens, filled, firsts[exact], ends[exact + WINDOW_WORDS - 1])
            fits[exact] = True
        if wanted is not None:
            place = window % np.uint64(MAP_BITS)
            fits &= (wanted[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
        for at in np.flatnonzero(fits).tolist():
            first = keep[at]
            values = [" ".join(t for t in tokens[keep[k] : ends[k]] if t not in SENTENCE_END) for k in range(at, at + WINDOW_WORDS) if slot[k]]
            found.append((int(owner[first]), form, int(places[first]), int(words[first]), int(window[at].astype(np.int64)), values))
    return found


def _value_hashes(tokens: list[str], filled: np.ndarray, firsts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash of the ``filled`` tokens, in order, of each range ``firsts`` to ``stops``; no two ranges start or stop alike."""
    edges = np.zeros(len(tokens) + 1, np.int8)
    edges[firsts] += 1
    edges[stops] -= 1
    used = filled & (np.cumsum(edges[:-1]) > 0)
    number = np.r_[0, np.cumsum(used)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(tokens[k]) for k in np.flatnonzero(used).tolist()), np.uint64, number[-1])
    # Sums of powers of an odd number; its inverse moves each range's sum to the first power.
    powers, inverses = (np.multiply.accumulate(np.full(len(hashes) + 1, base, np.uint64)) for base in (HASH_BASE, pow(HASH_BASE, -1, 1 << 64)))
    sums = np.r_[np.uint64(0), np.cumsum(hashes * powers[:-1])]
    found = (sums[number[stops]] - sums[number[firsts]]) * inverses[number[firsts]]
    return found ^ (found >> np.uint64(32))


def _windows(rows: DataFrame, id_name: str, wanted: np.ndarray | None = None) -> DataFrame:
    """Template windows of every text of ``rows`` (an id column, then ``text``)."""
    id_type = rows.schema[id_name].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = _Codes()
        for batch in batches:
            found = []
            for _, some in batch.groupby(batch["text"].fillna("").map(len).cumsum() // CHARS_AT_ONCE):
                keys = some[id_name].tolist()
                found += [(keys[text], *w) for text, *w in template_windows(some["text"].tolist(), codes, wanted)]
            yield pd.DataFrame(found, columns=[id_name, "form", "position", "word", "window", "values"])

    return map_batches(rows, run, f"{id_name} {id_type}, form int, position int, word int, window long, values array<string>")


def _bit_map(windows: DataFrame) -> np.ndarray:
    """Bit map of the window hashes, of one size whatever the benchmark's."""
    unsigned = F.pmod("window", F.lit(MAP_BITS))  # a power of two, so signed and unsigned hashes agree
    octets = windows.select(unsigned.alias("bit")).groupBy(F.shiftright("bit", 3).alias("octet"))
    found = octets.agg(F.bit_or(F.expr("shiftleft(1, cast(bit & 7 as int))")).alias("bits")).toPandas()
    wanted = np.zeros(MAP_BITS >> 3, np.uint8)
    wanted[found["octet"].to_numpy(np.int64)] = found["bits"]
    return wanted


def benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    least_share: float = LEAST_SHARE,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Documents that hold a benchmark item: ``(doc_id, item_id, share, first_word)``.

    ``share`` is the part of the item's distinct windows (five template words)
    found in the document, at least ``least_share``; ``first_word`` is where
    they start, counted in template words. A window counts only if its values
    agree with the other windows' of the same occurrence; of several
    occurrences the fullest is reported. Where an item is mostly numbers, only
    the same numbers match. Null texts and items of under five
    template words match nothing. Repeated rows of either table are reported
    once. Each id stands for one text.
    """
    items = benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text")).distinct()
    known = _windows(items, "item_id").select("item_id", "form", F.col("position").alias("item_position"), "window", F.col("values").alias("item_values"))
    known = stored(known, "item-windows")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    hits = stored(_windows(rows, "doc_id", _bit_map(known)).drop("form"), "window-hits")
    # Wrapped, a null id equals itself in joins.
    pairs = hits.withColumn("doc_id", F.struct("doc_id")).join(known, "window")
    sizes = known.groupBy("item_id", "form").agg(F.count_distinct("window").alias("windows"), (F.max("item_position") + WINDOW_WORDS).alias("length"))
    # Only where enough windows occur at all can enough of them agree.
    likely = pairs.groupBy("doc_id", "item_id", "form").agg(F.count_distinct("window").alias("found")).join(sizes, ["item_id", "form"])
    likely = likely.where(F.col("found") / F.col("windows") >= least_share).drop("found")
    pairs = stored(pairs.join(likely, ["doc_id", "item_id", "form"]), "likely-leaks")

    # Windows of one occurrence start equally far from their places in the item, or nearly so where words were
    # added or left out. Copies are at least an item's length apart; ranges that overlap by half cut no copy in two.
    # An item that is scattered over the document is found by all its windows together.
    shift, length = F.col("position") - F.col("item_position"), F.col("length")
    ranges = [shift, F.floor(shift / length), F.floor(shift / length + 0.5), F.lit(0)]
    pairs = pairs.select("*", F.posexplode(F.array(*[r.cast("long") for r in ranges])).alias("width", "nth"))
    place = ["doc_id", "item_id", "form", "width", "nth"]
    # One row per value: what each value of the item became in the occurrence.
    became = pairs.select(*place, F.explode(F.arrays_zip("item_values", "values")).alias("v"))
    votes = became.groupBy(*place, F.col("v.item_values").alias("was"), F.col("v.values").alias("now")).count()
    agreed = votes.groupBy(*place, "was").agg(F.max_by("now", F.struct("count", "now")).alias("now"))
    agreed = agreed.groupBy(*place).agg(F.map_from_entries(F.collect_list(F.struct("was", "now"))).alias("agreed"))
    matched = pairs.join(agreed, place, "left").where(
        F.forall(F.arrays_zip("item_values", "values"), lambda v: F.col("agreed")[v["item_values"]] == v["values"])
    )
    found = matched.groupBy(*place, "windows").agg(F.count_distinct("window").alias("found"), F.min("word").alias("first_word"))
    found = found.withColumn("share", F.col("found") / F.col("windows")).where(F.col("share") >= least_share)
    fullest = F.max_by(F.struct("share", "first_word"), F.struct("share", -F.col("width"), -F.col("form"), -F.col("first_word")))
    return found.groupBy("doc_id", "item_id").agg(fullest.alias("best")).select("doc_id.doc_id", "item_id", "best.share", "best.first_word")
