"""Clustering against the plain algorithm in whole numbers."""

from __future__ import annotations

import hashlib
import math

import pyarrow.parquet as pq
import pytest

from silverline.llm.clusters import cluster_vectors, whole_vectors
from tests.conftest import data_dir


def expected(rows, size, scale, seed=3, count=8, rounds=10):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:count]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        nearest = assign()
        for k in range(len(centroids)):
            own = [v for (_, v), (_, at) in zip(kept, nearest) if at == k]
            if own:
                centroids[k] = [sum(x) // len(own) for x in zip(*own)]
    found = assign()
    total = sum(d for d, _ in found)
    per = [sum(d for d, at in found if at == k) for k in range(len(centroids))]
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, k, d, per[k], total, names[k]) for (i, _), (d, k) in zip(kept, found))


def clustered(spark, rows, size, scale, **options):
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    return sorted(tuple(r) for r in cluster_vectors(whole_vectors(vectors, size, scale), 3, **options).collect())


def test_embeddings(spark):
    rows = [(r["vec_id"], r["embedding"]) for r in pq.read_table(f"{data_dir('odd')}/embeddings.parquet").to_pylist()]
    assert clustered(spark, rows, 64, 1024) == expected(rows, 64, 1024)


def test_odd_vectors_ties_and_copies(spark):
    inf, nan = float("inf"), float("nan")
    rows = [(1, [0.5, -0.25]), (2, [0.5, -0.25]), (2, [0.5, -0.25]), (3, None), (4, [1.0]), (5, [nan, 0.0]), (6, [inf, 0.0]), (7, [None, 1.0]),
            (2**60 + 1, [-3.0, 4.0]), (9, [1e-9, -1e-9]), (10, [])] + [(100 + i, [i % 3 / 2, i % 5 / 4]) for i in range(40)]
    assert clustered(spark, rows, 2, 8, count=4, rounds=3) == expected(rows, 2, 8, count=4, rounds=3)
    few = [(1, [0.5, -0.25]), (2, [1.5, 2.0])]
    assert clustered(spark, few, 2, 8, rounds=2) == expected(few, 2, 8, rounds=2)
    assert clustered(spark, [], 2, 8) == []


def test_components_that_could_pass_64_bits_are_refused(spark):
    with pytest.raises(Exception, match="scaled component"):
        clustered(spark, [(1, [1e12, 0.0])], 2, 1024)
