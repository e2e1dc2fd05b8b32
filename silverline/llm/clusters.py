"""Centroid clustering of whole-number vectors by an incremental distance matrix.

Every vector keeps its exact dot product with every centroid. Between rounds
only some components of a centroid change, so the products are corrected by
those changes alone; the nearest centroid follows from them and the stored
squared lengths. All arithmetic is on whole numbers, so results don't depend on
how rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.llm.tables import remove, stored_at
from silverline.runtime import work_dir

CENTROIDS = 8
ROUNDS = 10
# With larger components products might pass 64 bits.
LARGEST_COMPONENT = 1 << 26


def whole_vectors(vectors: DataFrame, size: int, scale: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(vec_id, x)`` with every component turned into floor(scale * component).

    Vectors that are null, have another size or hold a null or non-finite
    component are left out. Components beyond 2^26 after scaling are an error.
    """
    x = F.col(vector_col)
    odd = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    too_large = F.raise_error(F.lit(f"a scaled component passes {LARGEST_COMPONENT}")).cast("bigint")
    whole = F.transform(x, lambda v: F.when(F.abs(v.cast("double") * scale) < LARGEST_COMPONENT, F.floor(v.cast("double") * scale)).otherwise(too_large))
    return vectors.where((F.size(x) == size) & ~odd).select(F.col(id_col).alias("vec_id"), whole.alias("x"))


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _corrected(old: np.ndarray | None, new: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Brings dot products from the old centroids to the new ones and assigns each vector."""
    change = new if old is None else new - old
    lengths = (new * new).sum(axis=1)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column("x"), new.shape[1])
            dots = np.zeros((len(x), len(new)), np.int64) if old is None else _matrix(batch.column("dots"), len(new)).copy()
            for k, delta in enumerate(change):
                moved = np.flatnonzero(delta)
                if len(moved):
                    dots[:, k] += x[:, moved] @ delta[moved]
            distances = (x * x).sum(axis=1)[:, None] - 2 * dots + lengths
            nearest = distances.argmin(axis=1)
            ends = pa.array(np.arange(0, dots.size + 1, len(new), dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("x"), pa.ListArray.from_arrays(ends, pa.array(dots.ravel())),
                 pa.array(nearest.astype(np.int32)), pa.array(distances[np.arange(len(x)), nearest])],
                names=["vec_id", "x", "dots", "cluster", "distance"])
    return assign


def cluster_vectors(vectors: DataFrame, seed: int, count: int = CENTROIDS, rounds: int = ROUNDS) -> DataFrame:
    """``(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256)`` of every vector.

    ``vectors`` has ``vec_id`` and ``x``, whole numbers of one length, as
    :func:`whole_vectors` gives. The first centroids are the ``count`` vectors
    with the least SHA-256 of ``seed:vec_id``, fewer if there are fewer.
    Each round assigns every vector to the nearest centroid (ties: the smaller
    number) and moves every non-empty one to the mean of its vectors, rounded
    down. Repeated rows count as vectors of their own; no vectors give no rows.
    """
    spark, folder = vectors.sparkSession, work_dir(vectors.sparkSession, "clusters")
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    start = vectors.orderBy(digest, "x").limit(count).collect()
    schema = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, x array<bigint>, dots array<bigint>, cluster int, distance bigint"
    if not start:
        empty = spark.createDataFrame([], schema).select("vec_id", "cluster", "distance")
        return empty.selectExpr("*", "distance AS cluster_inertia", "distance AS inertia", "'' AS centroid_sha256")
    old, centroids = None, np.array([r["x"] for r in start], np.int64)
    state = vectors
    for k in range(rounds + 1):
        assigned = stored_at(state.mapInArrow(_corrected(old, centroids), schema), f"{folder}/round-{k}")
        if k:
            remove(spark, f"{folder}/round-{k - 1}")
        state, old = assigned, centroids
        if k < rounds:
            # One row per centroid, combined before the shuffle.
            sums = state.groupBy("cluster").agg(F.count("*").alias("n"), *(F.sum(F.col("x")[i]).alias(f"s{i}") for i in range(centroids.shape[1]))).collect()
            centroids = centroids.copy()
            for cluster, n, *total in sums:
                centroids[cluster] = [s // n for s in total]
    inertia = {r["cluster"]: r["inertia"] for r in state.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    found = spark.createDataFrame([(k, v, sum(inertia.values()), names[k]) for k, v in inertia.items()],
                                  "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return state.select("vec_id", "cluster", "distance").join(F.broadcast(found), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
