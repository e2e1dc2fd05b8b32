"""Bucketed exact quantiles against a plain sort of each group's values."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from silverline.operators.quantiles import quantiles_from_counts, value_counts_by

PROBS = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]
NAMES = ["q0", "q25", "q50", "q75", "q90", "q100"]


def brute_quantile(values: list[float], p: float) -> float:
    xs = sorted(values)
    pos = p * (len(xs) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    return xs[lo] + (pos - lo) * (xs[hi] - xs[lo])


def _rows():
    rng = random.Random(7)
    rows = []
    # A large group with many repeats inside few whole-number buckets.
    rows += [("many", round(rng.uniform(-3, 3), 2)) for _ in range(400)]
    # One value many times, one single value, an even-sized group.
    rows += [("same", 5.5)] * 50
    rows += [("single", -1.25)]
    rows += [("even", v) for v in (1.0, 2.0, 10.0, 11.5)]
    # A group made only of nulls, nulls mixed into a group, and a null group key.
    rows += [("only_nulls", None)] * 3
    rows += [("even", None), ("many", None)]
    rows += [(None, v) for v in (0.5, 0.25, 100.0)]
    # Values far apart so buckets are sparse.
    rows += [("wide", v) for v in (1e6, -1e6, 0.0, 3.0, 3.0, 7.75, 1e9)]
    return rows


def test_quantiles_match_sorted_values(spark):
    schema = T.StructType([T.StructField("g", T.StringType()), T.StructField("x", T.DoubleType())])
    rows = _rows()
    df = spark.createDataFrame(rows, schema)
    got = {r["g"]: r for r in quantiles_from_counts(value_counts_by(df, ["g"], "x"), ["g"], PROBS, NAMES)
           .collect()}
    groups = {}
    for g, x in rows:
        if x is not None:
            groups.setdefault(g, []).append(x)
    assert set(got) == set(groups)
    for g, values in groups.items():
        for p, name in zip(PROBS, NAMES):
            assert got[g][name] == pytest.approx(brute_quantile(values, p), rel=1e-12, abs=1e-9), (g, p)


def test_coarse_bucket_gives_the_same_answer(spark):
    schema = T.StructType([T.StructField("g", T.StringType()), T.StructField("x", T.DoubleType())])
    rows = _rows()
    counts = value_counts_by(spark.createDataFrame(rows, schema), ["g"], "x")
    fine = {r["g"]: r.asDict() for r in quantiles_from_counts(counts, ["g"], PROBS, NAMES).collect()}
    coarse = quantiles_from_counts(counts, ["g"], PROBS, NAMES,
                                   bucket=F.floor(F.col("_v") / F.lit(1000.0)))
    coarse_rows = coarse.collect()
    assert sorted(str(r["g"]) for r in coarse_rows) == sorted(str(g) for g in fine)
    for r in coarse_rows:
        for name in NAMES:
            assert r[name] == pytest.approx(fine[r["g"]][name], rel=1e-12, abs=1e-9)
