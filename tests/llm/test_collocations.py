"""Phrase mining against plain counting."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from silverline.llm import collocations as C
from tests.conftest import data_dir

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, least=10, percent=50, most=2000):
    count, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(FOLD)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in (1, 2, 3):
                count[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in count.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        longest = Counter()
        for p, a in phrases.items():
            if len(p) == 3:
                for part in (p[:2], p[1:]):
                    longest[part] = max(longest[part], a)
        found = []
        for p, a in phrases.items():
            if len(p) == 2 and longest[p] and 100 * longest[p] >= percent * a:
                continue
            score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (s, a, phrase, l, r) in enumerate(sorted(found)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, total[lang], -s))
    return sorted(out)


def mined(spark, rows, **options):
    return sorted(tuple(r) for r in C.collocations(spark.createDataFrame(rows, "lang string, text string"), **options).collect())


def test_counting_by_hand_over_documents(spark):
    for folder in ("odd", "sf0.001"):
        table = pq.read_table(f"{data_dir(folder)}/documents.parquet", columns=["lang", "text"]).to_pylist()
        rows = [(r["lang"], r["text"]) for r in table]
        got = mined(spark, rows)
        assert got == expected(rows) and len(got) > 100


def test_odd_texts_and_a_frequent_pair(spark, monkeypatch):
    monkeypatch.setattr(C, "_SLICE_BYTES", 40)
    monkeypatch.setattr(C, "_CHUNK_WORDS", 100)
    rows = [("en", None), (None, ""), ("en", " \t\n.."), ("en", "One"), ("de", "a b c a b c\x00 ÄB Äb"), ("en", "no end " * 500),
            (None, "New York is big. new york, NEW YORK!\n" * 9), ("en", ". ".join(f"hot pair w{i} tail" for i in range(300)))]
    for options in ({}, {"least": 2}, {"least": 1, "most": 7}):
        names = {"least": "least_count", "most": "most"}
        assert mined(spark, rows, **{names[k]: v for k, v in options.items()}) == expected(rows, **options)


def test_no_documents(spark):
    assert mined(spark, []) == []
