"""Packing of tokenised examples into training sequences.

A sequence is a bin with several limits at once: tokens, segments (examples
side by side) and loss-bearing tokens. The dot-product heuristic fills one
sequence at a time with the example whose demands, weighted by what room the
sequence still has in each dimension, fit best.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import batched, chain, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from silverline.llm.batches import map_batches
from silverline.llm.words import WordNumbers

SEQUENCE_TOKENS = 2048
# Examples side by side in one sequence; attention masks are built per segment.
SEQUENCE_SEGMENTS = 64
# Most characters that a token stands for on average.
TOKEN_CHARS = 6
# Examples packed together by one task.
BLOCK_ROWS = 2048
# Distinct words whose ids one Python worker keeps.
CACHED_WORDS = 400_000
# Words encoded at once.
ENCODED_WORDS = 8192


# Letters, then marks, that the tokenizer only lower-cases before it merges them.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([.,;:!?*#$%&|()-]*)")
# The character that stands for each byte in a byte-level vocabulary: visible
# ones for themselves, all others for those from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in _VISIBLE)}


class WordTokenizer:
    """Token ids of whole texts from a lower-casing byte-level BPE that drops white space.

    Each distinct word is encoded once and then looked up. Only spaces, tabs and
    line breaks part words here; the tokenizer deals with all other characters.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.merges = self.tokenizer.model
        self.numbers = WordNumbers()
        self.ids = np.empty(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def word_ids(self, word: str) -> list[int]:
        """Ids of one word; plain words go straight to the merges, which is several times faster."""
        plain = PLAIN_WORD.fullmatch(word)
        if not plain:
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        parts = (p.lower().encode().decode("latin-1").translate(BYTE_CHARACTERS) for p in plain.groups() if p)
        return [token.id for part in parts for token in self.merges.tokenize(part)]

    def learn(self) -> None:
        """Encode the words numbered since the last call."""
        for words in batched(self.numbers.take_new(), ENCODED_WORDS):
            ids = list(map(self.word_ids, words))
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)))])
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), np.uint32)])

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text; none for a null one."""
        if len(self.numbers) > CACHED_WORDS:
            self.numbers.keep_first(CACHED_WORDS)
            self.ends = self.ends[: CACHED_WORDS + 1]
            self.ids = self.ids[: self.ends[-1]]
        number = self.numbers.__getitem__
        split = [(t or "").replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ") for t in texts]
        rows = [np.fromiter(map(number, words), np.int64, len(words)) for words in split]
        self.learn()
        for row in rows:
            starts, ends = self.ends[row], self.ends[row + 1]
            places = np.cumsum(ends - starts)
            yield self.ids[np.arange(places[-1]) + np.repeat(ends - places, ends - starts)]


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker."""
    return WordTokenizer(path)


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int = 1,
    piece_tokens: int = SEQUENCE_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Token pieces of every row of ``docs``: ``(doc_id, start, length, ids_crc32, doc_tokens)``.

    A document's ids, with ``end_id`` after them, are cut into pieces of
    ``piece_tokens``; only the last is shorter. A null or empty text is its end
    id alone. ``ids_crc32`` covers the piece's ids as little-endian 32-bit
    numbers. The words of a text are tokenised one by one, so the tokenizer
    must be one that drops white space.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = word_tokenizer(tokenizer_path)
        for batch in batches:
            found, pairs = [], iter(zip(batch["doc_id"], batch["text"]))
            while some := list(islice(pairs, 50)):
                for (doc_id, _), ids in zip(some, tokenizer.encode([t for _, t in some])):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    for at in range(0, len(ids), piece_tokens):
                        piece = ids[at : at + piece_tokens]
                        found.append((doc_id, at, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
            yield pd.DataFrame(found, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return map_batches(rows, run, f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long")


def fill_bins(demands: np.ndarray) -> np.ndarray:
    """Bin number of each row of ``demands``, whose columns are shares of a bin's limits.

    A bin takes, again and again, the row that fits and has the largest dot
    product with the room left, each dimension weighted by the average demand;
    when none fits, the next bin opens. Ties go to the earlier row.
    """
    weights = demands.mean(axis=0)
    bins = np.empty(len(demands), np.int64)
    left, number = np.arange(len(demands)), 0
    while len(left):
        room = np.ones(demands.shape[1])
        waiting = demands[left]
        open_ = np.ones(len(left), bool)
        while True:
            open_ &= (waiting <= room + 1e-9).all(axis=1)
            if not open_.any():
                break
            best = int(np.where(open_, waiting @ (weights * room), -1.0).argmax())
            bins[left[best]] = number
            room = room - waiting[best]
            open_[best] = False
            waiting[best] = np.inf
        left = left[np.isfinite(waiting[:, 0])]
        number += 1
    return bins


def pack_examples(examples: DataFrame, limits: dict[str, int], length_col: str, key_cols: list[str], rows: int) -> DataFrame:
    """``examples`` with ``sequence_id`` and ``offset``, packed under all ``limits`` at once.

    ``limits`` maps columns of ``examples`` to the most a sequence may hold of
    each; no single example may exceed one. ``offset`` counts ``length_col``
    before the example in its sequence. ``rows``, about the number of examples,
    sets how many blocks are packed side by side: rows are dealt to blocks by a
    hash of ``key_cols``, and a block is packed in one task in the order of its
    keys, so a repeated task gives the same sequences. Nulls count as 0.
    """
    blocks = max(1, -(-rows // BLOCK_ROWS))
    dealt = examples.withColumn("sequence_id", F.pmod(F.xxhash64(*key_cols), F.lit(blocks)))
    schema = dealt.withColumn("offset", F.lit(0).cast("long")).schema

    def pack(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(key_cols, kind="stable", ignore_index=True)
        demands = np.column_stack([block[c].fillna(0).to_numpy(float) / most for c, most in limits.items()])
        if (demands > 1 + 1e-9).any():
            raise ValueError(f"an example alone exceeds the limits {limits}")
        number = fill_bins(demands)
        block["sequence_id"] = block["sequence_id"] * 2**20 + number
        lengths = block[length_col].fillna(0).astype("int64")
        block["offset"] = lengths.groupby(number).cumsum() - lengths
        return block

    return dealt.groupBy("sequence_id").applyInPandas(pack, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every token of every row of ``docs`` in sequences of at most 2048 tokens.

    One row per piece: the columns of ``token_pieces``, then ``loss_tokens``
    (all tokens of running text bear loss), ``segments`` (1), ``sequence_id``
    and ``offset``. A sequence holds at most 64 pieces, or twice as many as fill
    it on average where texts are that short. No rows give no sequences;
    repeated rows are packed each.
    """
    rows, chars = docs.agg(F.count("*"), F.coalesce(F.sum(F.char_length(text_col)), F.lit(0))).first()
    filling = math.ceil(SEQUENCE_TOKENS / (1 + chars / TOKEN_CHARS / max(rows, 1)))
    pieces = token_pieces(docs, tokenizer_path, id_col=id_col, text_col=text_col)
    pieces = pieces.withColumns({"loss_tokens": F.col("length"), "segments": F.lit(1).cast("long")})
    limits = {"length": SEQUENCE_TOKENS, "segments": max(SEQUENCE_SEGMENTS, 2 * filling), "loss_tokens": SEQUENCE_TOKENS}
    # As text, since pandas would round large ids beside null ones.
    packed = pack_examples(pieces.withColumn("doc_id", F.col("doc_id").cast("string")), limits, "length", ["doc_id", "start", "ids_crc32"], rows)
    return packed.withColumn("doc_id", F.col("doc_id").cast(pieces.schema["doc_id"].dataType))
