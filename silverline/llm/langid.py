"""Language identification by unigram pieces with all segmentations summed.

A fixed public vocabulary of word pieces gives every language a probability
for each piece. A word's probability in a language is the sum, over all ways
to cut the word into pieces, of the product of the pieces' probabilities; a
forward pass computes it without listing the cuts. A text's probability is
the product over its words. Piece probabilities are learned by expectation
maximisation on the same lattice.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, islice

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverline.llm.batches import map_batches
from silverline.llm.tables import stored
from silverline.llm.words import WordNumbers

UNDETERMINED = "und"
WORD = re.compile(r"[^\W\d_]+")
# Marks the start of a word in the vocabulary.
START = "▁"
# Longer runs of letters are scored in slices of this length.
LONGEST_WORD = 32
# Distinct words whose scores one task keeps.
CACHED_WORDS = 300_000
# Words put through the lattice at once.
LATTICE_WORDS = 10_000
# Share of a language's probability spread evenly over the whole vocabulary.
SMOOTHING = 0.01
# Probability of a letter that the vocabulary does not hold.
UNKNOWN = 1e-7
_BASE = np.uint64(0x9E3779B97F4A7C15)


def read_vocabulary(path: str) -> list[str]:
    """The lower-case letter pieces of a sentencepiece model file."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(k) for k in range(model.get_piece_size()))
    return sorted({p for p in pieces if p.removeprefix(START).isalpha() and p == p.lower()} | {START})


class Lattice:
    """Finds every vocabulary piece inside words and runs forward and backward passes."""

    def __init__(self, pieces: list[str]):
        self.unknown = len(pieces)
        prefixes: dict[str, int] = {}
        for k, piece in enumerate(pieces):
            for end in range(1, len(piece)):
                prefixes.setdefault(piece[:end], -1)
            prefixes[piece] = k
        by_length: dict[int, list[tuple[int, int]]] = {}
        for text, k in prefixes.items():
            code = 0
            for c in text:
                code = (code * int(_BASE) + ord(c) + 1) & 0xFFFFFFFFFFFFFFFF
            by_length.setdefault(len(text), []).append((code, k))
        self.tables = []
        for length in sorted(by_length):
            codes, ids = zip(*sorted(by_length[length]))
            self.tables.append((np.array(codes, np.uint64), np.array(ids, np.int64)))

    def edges(self, words: list[str]) -> tuple[list[tuple[np.ndarray, np.ndarray, np.ndarray]], np.ndarray, np.ndarray]:
        """Lattice edges ``(from, to, piece)`` in groups by end position, then the words' first and last nodes.

        Within a group no two edges share a ``to`` node, so sums need no care.
        """
        marked = [START + w for w in words]
        sizes = np.fromiter(map(len, marked), np.int64, len(marked))
        letters = np.frombuffer("".join(marked).encode("utf-32-le"), "<u4").astype(np.uint64)
        offsets = np.cumsum(sizes) - sizes
        word = np.repeat(np.arange(len(words)), sizes)
        inside = np.arange(len(letters)) - offsets[word]
        room = sizes[word] - inside
        at, code = np.arange(len(letters)), np.zeros(len(letters), np.uint64)
        found = []
        known = np.zeros(len(letters), bool)
        for length, (codes, ids) in enumerate(self.tables, 1):
            fits = room[at] >= length
            at, code = at[fits], code[fits]
            if not len(at):
                break
            code = code * _BASE + letters[at + length - 1] + np.uint64(1)
            place = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
            live = codes[place] == code
            at, code, place = at[live], code[live], ids[place[live]]
            piece = place >= 0
            found.append((at[piece], np.full(int(piece.sum()), length), place[piece]))
            if length == 1:
                known[at[piece]] = True
        missing = np.flatnonzero(~known)
        found.append((missing, np.ones(len(missing), np.int64), np.full(len(missing), self.unknown)))
        start, length, piece = (np.concatenate(x) for x in zip(*found))
        group = (inside[start] + length) * (len(self.tables) + 1) + length
        order = np.argsort(group.astype(np.uint16), kind="stable")
        start, length, piece, group = start[order], length[order], piece[order], group[order]
        node = start + word[start]
        cuts = np.flatnonzero(np.r_[True, group[1:] != group[:-1], True])
        groups = [(node[a:b], node[a:b] + length[a:b], piece[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
        first = offsets + np.arange(len(words))
        return groups, first, first + sizes

    def word_scores(self, words: list[str], chances: np.ndarray) -> np.ndarray:
        """Log probability of each word (rows) in each language (columns of ``chances``)."""
        groups, first, last = self.edges(words)
        forward = np.zeros((last[-1] + 1, chances.shape[1]))
        forward[first] = 1
        for source, target, piece in groups:
            forward[target] += forward[source] * chances[piece]
        return np.log(forward[last])

    def expected_pieces(self, words: list[str], counts: np.ndarray, chances: np.ndarray) -> np.ndarray:
        """Expected uses of each piece over all segmentations of one language's words."""
        groups, first, last = self.edges(words)
        forward, backward = np.zeros(last[-1] + 1), np.zeros(last[-1] + 1)
        forward[first], backward[last] = 1, 1
        for source, target, piece in groups:
            forward[target] += forward[source] * chances[piece]
        weight = np.repeat(counts / forward[last], last - first + 1)
        total = np.zeros(len(chances))
        # By falling end position every node is complete before it is read; edges
        # with one end position and different lengths leave different nodes.
        for source, target, piece in reversed(groups):
            share = chances[piece] * backward[target]
            backward[source] += share
            total += np.bincount(piece, forward[source] * share * weight[source], len(chances))
        return total


def _slices(word: str) -> Iterator[str]:
    return (word[k : k + LONGEST_WORD] for k in range(0, len(word), LONGEST_WORD))


def words_of(text: str | None) -> list[str]:
    """Runs of letters, lower-cased."""
    return WORD.findall((text or "").lower())


@dataclass
class LanguageModel:
    """Piece probabilities: one row per piece (the last for unknown letters), one column per language."""

    languages: list[str]
    pieces: list[str]
    chances: np.ndarray


def _sample(docs: DataFrame, rows_per_language: int) -> DataFrame:
    """About ``rows_per_language`` rows of each language, chosen by a hash of the id."""
    counts = docs.groupBy("lang").count().collect()
    if not counts:
        return docs
    shares = [F.lit(x) for r in counts for x in (r["lang"], min(1.0, rows_per_language / r["count"]))]
    return docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * F.create_map(*shares)[F.col("lang")])


def fit_languages(
    docs: DataFrame,
    vocabulary_path: str,
    rows_per_language: int = 400,
    rounds: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Learn piece probabilities of every non-null language of ``docs``.

    The fit uses about ``rows_per_language`` labelled rows of each language, or
    all of a rarer one. Rows with a null text or language teach nothing. The
    driver only ever holds one number for each piece and language.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    sample = _sample(rows.where("text is not null and lang is not null"), rows_per_language)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: dict[str, Counter] = {}
            for lang, text in zip(batch["lang"], batch["text"]):
                seen.setdefault(lang, Counter()).update(words_of(text))
            for lang, words in seen.items():
                yield pd.DataFrame({"lang": lang, "word": list(words), "n": list(words.values())})

    words = sample.select("lang", "text").mapInPandas(count, "lang string, word string, n long")
    words = stored(words.groupBy("lang", "word").agg(F.sum("n").alias("n")), "language-words")
    languages = sorted(r["lang"] for r in words.select("lang").distinct().collect())
    pieces = read_vocabulary(vocabulary_path)
    chances = np.full((len(pieces) + 1, max(1, len(languages))), 1 / len(pieces))
    chances[-1] = UNKNOWN

    for _ in range(rounds if languages else 0):

        def expect(batches: Iterator[pd.DataFrame], chances: np.ndarray = chances) -> Iterator[pd.DataFrame]:
            lattice = Lattice(pieces)
            for batch in batches:
                for lang, part in batch.groupby("lang"):
                    cut = [(s, n) for w, n in zip(part["word"], part["n"]) for s in _slices(w)]
                    uses = lattice.expected_pieces([s for s, _ in cut], np.array([n for _, n in cut]), chances[:, languages.index(lang)])
                    used = np.flatnonzero(uses)
                    yield pd.DataFrame({"lang": lang, "piece": used, "uses": uses[used]})

        uses = words.mapInPandas(expect, "lang string, piece int, uses double").groupBy("lang", "piece").agg(F.sum("uses").alias("uses")).toPandas()
        learned = np.zeros_like(chances)
        learned[uses["piece"], [languages.index(x) for x in uses["lang"]]] = uses["uses"]
        learned[-1] = 0
        chances = (1 - SMOOTHING) * learned / np.maximum(learned.sum(axis=0), 1e-300) + SMOOTHING / len(pieces)
        chances[-1] = UNKNOWN
    return LanguageModel(languages, pieces, chances)


class _Scorer:
    """Adds up word scores; remembers the words a Python worker has seen."""

    def __init__(self, model: LanguageModel):
        self.model, self.lattice = model, Lattice(model.pieces)
        self.numbers = WordNumbers()
        self.scores = np.zeros((0, self.model.chances.shape[1]))

    def learn(self) -> None:
        """Score the words numbered since the last call."""
        for words in batched(self.numbers.take_new(), LATTICE_WORDS):
            cut = [list(_slices(w)) for w in words]
            scores = self.lattice.word_scores([s for parts in cut for s in parts], self.model.chances)
            starts = np.cumsum([0, *map(len, cut[:-1])])
            self.scores = np.concatenate([self.scores, np.add.reduceat(scores, starts, axis=0)])

    def totals(self, texts: list[list[str]]) -> np.ndarray:
        """Log probability of each text (rows) in each language (columns)."""
        if len(self.numbers) > CACHED_WORDS:
            self.numbers.keep_first(CACHED_WORDS)
            self.scores = self.scores[:CACHED_WORDS]
        rows = [np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words)) for words in texts]
        self.learn()
        return np.array([self.scores[row].sum(axis=0) for row in rows])


def predict_language(
    docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text", keep_columns: bool = False
) -> DataFrame:
    """``(doc_id, lang_pred, score)`` of every row of ``docs``, judged on its whole text.

    With ``keep_columns`` the two new columns follow all columns of ``docs``
    instead, and replace columns of those names.

    ``score`` is the model's probability of ``lang_pred`` among its languages.
    Null texts and texts without a letter give ``und`` with score 0, as does a
    model without languages. Equal chances go to the language that sorts
    first. Repeated rows give repeated results; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    if keep_columns:
        rows = docs.drop("lang_pred", "score")
    text_name = text_col if keep_columns else "text"
    schema = (rows if keep_columns else rows.select("doc_id")).withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = _Scorer(model)
        for batch in batches:
            found: list[tuple[str, float]] = []
            texts = iter(batch[text_name])
            while some := [words_of(t) for t in islice(texts, 100)]:
                logs = scorer.totals(some)
                odds = np.exp(logs - logs.max(axis=1, keepdims=True))
                best, share = odds.argmax(axis=1), 1 / odds.sum(axis=1)
                found += [
                    (model.languages[k], float(p)) if model.languages and any(c.isalpha() for w in words for c in w) else (UNDETERMINED, 0.0)
                    for words, k, p in zip(some, best, share)
                ]
            kept = batch if keep_columns else batch[["doc_id"]]
            yield kept.assign(lang_pred=[x for x, _ in found], score=[p for _, p in found])

    return map_batches(rows, run, schema)


def in_held_out_fold(id_col: str, folds: int = 5) -> Column:
    """True for the fold that is never learned from: ids whose text has a checksum that ``folds`` divides."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == 0, F.lit(False))
