"""Personal data against the strict formats read by Python's regular expressions. All names and numbers are made up for the test."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from silverline.llm.personal_data import examples, fit_spans, personal_data, spans_text
from tests.conftest import data_dir

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def expected(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(x) <= 255 for x in m[0].split("."))
                    or kind == "card" and 16 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 8 <= len(digits) <= 15):
                out.append(f"{kind}:{m.start()}:{m.end()}")
    return ",".join(out)


@pytest.fixture(scope="module")
def model(spark):
    return fit_spans(examples(spark))


def found(spark, model, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = personal_data(docs, model).select("doc_id", spans_text(F.col("strict")), spans_text(F.col("spans"))).orderBy("doc_id").collect()
    return [r[1] for r in rows], [r[2] for r in rows]


ODD = [
    None, "", "a@b.c+d@e.f a@b..c @x.y a@b", "😀 x@y.zz 😀 10.0.0.1", "1.2.3.4.5.6.7.8 256.1.1.1 01.002.0003.255 1..2.3.4",
    "4111 1111 1111 1111 4111-1111-1111-1112 4111  1111 41111111111111110", "+1 (017) 555-7713 +1 555 +12345678 +1234567890123456 +1 2 ... 3 -",
    "x" * 30_000, "1" * 30_000, "a.a" * 10_000 + "@b" + ".c" * 20_000, "+1" * 5_000, " ".join(f"u{i}@h{i}.org" for i in range(3000)),
]


def test_strict_formats(spark, model):
    texts = ODD + [r["text"] for f in ("odd", "sf0.001") for r in pq.read_table(f"{data_dir(f)}/documents.parquet", columns=["text"]).to_pylist()]
    strict, spans = found(spark, model, texts)
    assert strict == [expected(t) for t in texts]
    assert all(set(filter(None, a.split(","))) <= set(b.split(",")) for a, b in zip(strict, spans))


def test_trees_add_likely_spans_only(spark, model):
    private = ["You can call me on (020) 7946 0177 after six", "phone: 0171 555 0142", "write to jo.doe (at) mail.example.com please", "my card 3714 496353 98431 is new",
               "logged in from 2001:db8:1:2:3:4:5:6 today"]
    other = ["order 100-2000 was sent", "pages 1991-1996 are missing", "serial 1000-2000-3000 is worn", "We were there in 1999 and 2003.", "see version 2.10 or 3.11 for this"]
    _, spans = found(spark, model, private + other)
    assert all(spans[:len(private)]) and not any(spans[len(private):])


def test_other_columns_stay_and_empty_tables_work(spark, model):
    docs = spark.createDataFrame([(None, "a@b.cd", "kept", "old")], "doc_id bigint, text string, kind string, spans string")
    row = personal_data(docs, model).first()
    assert row.doc_id is None and row.kind == "kept" and [tuple(s) for s in row.spans] == [("email", 0, 6)]
    assert personal_data(docs.limit(0), model).count() == 0
