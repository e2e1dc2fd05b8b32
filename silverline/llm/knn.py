"""Exact top-k search by a Voronoi join.

Pivots cut the space into cells; every vector belongs to its nearest pivot's
cell. A summary of each cell (its radius, and the distances of the vectors
nearest to the pivot) bounds the inner products a query can reach in it:

    q.x = q.p + q.(x - p)   lies within   q.p -/+ |q| |x - p|

The vectors nearest to the pivots already promise every query k scores of some
height, so a query is sent only to cells that may hold a higher one. Each cell
is then solved on its own, and the cells' best are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from silverline.llm.tables import stored

# Vectors and queries that one task multiplies at once.
TILE_ROWS = 8192


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors are filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for k, v in enumerate(vectors):
        out[k, : len(v)] = v
    return out


def _pivots(vectors: DataFrame, count: int) -> np.ndarray:
    """``count`` distinct vectors chosen by a hash: a bounded sample, the same on every run."""
    rows = vectors.orderBy(F.xxhash64("vector"), "vector").limit(count).toPandas()["vector"]
    return _matrix(rows, max(map(len, rows), default=1))


def _summaries(cells: DataFrame, k: int) -> pd.DataFrame:
    """Radius, row count and least distances to the pivot of each cell; one row per pivot and rank."""
    ranked = cells.withColumn("rank", F.row_number().over(Window.partitionBy("cell").orderBy("distance"))).where(F.col("rank") <= k)
    near = ranked.groupBy("cell").agg(F.sort_array(F.collect_list("distance")).alias("near"))
    sizes = cells.groupBy("cell").agg(F.max("distance").alias("radius"), F.count("*").alias("rows"), F.max(F.size("vector")).alias("width"))
    return sizes.join(near, "cell").toPandas()


def top_inner_products(
    vectors: DataFrame, queries: DataFrame, k: int = 5, pivots: int = 128, id_col: str = "vec_id", vector_col: str = "vector"
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` highest inner products of each query.

    Both tables hold an id and an array of integers (as long). A query is
    compared with all vectors but those with its own id; equal scores go to
    the smaller id, and a query with fewer partners gets fewer rows. Null
    vectors take no part; vectors of unequal length are filled up with zeros.
    No vectors or no queries give no rows.

    Equal vectors are searched once: of each distinct vector only the ``k + 1``
    smallest ids can appear in a result. Cells with many vectors or queries
    are solved in tiles of bounded size.
    """
    held = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector")).where("vector is not null and vec_id is not null").distinct()
    asked = queries.select(F.col(id_col).alias("query_id"), F.col(vector_col).alias("query")).where("query is not null and query_id is not null").distinct()
    smallest = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    ids = held.withColumn("place", smallest).where(F.col("place") <= k + 1)
    distinct = stored(ids.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "distinct-vectors")
    centres = _pivots(distinct.select("vector"), pivots)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            width = max(centres.shape[1], batch["vector"].map(len).max())
            rows, points = _matrix(batch["vector"], width), np.pad(centres, ((0, 0), (0, width - centres.shape[1])))
            squares = (rows**2).sum(axis=1)[:, None] - 2 * rows @ points.T + (points**2).sum(axis=1)
            cell = squares.argmin(axis=1)
            distance = np.sqrt(((rows - points[cell]) ** 2).sum(axis=1))
            yield batch.assign(cell=cell.astype(np.int32), distance=distance)

    cells = stored(distinct.mapInPandas(assign, "vector array<long>, ids array<long>, cell int, distance double"), "cells")
    bounds = _summaries(cells, k + 1)
    if not len(bounds):
        return asked.select("query_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("vec_id"), F.lit(0).cast("long").alias("score")).limit(0)
    cell_ids, radii = bounds["cell"].to_numpy(), bounds["radius"].to_numpy()
    tiles = -(-bounds["rows"].to_numpy() // TILE_ROWS)
    near = np.array([[*x, *[np.inf] * (k + 1 - len(x))] for x in bounds["near"]])
    known = np.where(np.isinf(near), 0.0, near)
    all_width = int(bounds["width"].max())

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            width = max(all_width, centres.shape[1], batch["query"].map(len).max())
            rows, points = _matrix(batch["query"], width), np.pad(centres, ((0, 0), (0, width - centres.shape[1])))[cell_ids]
            middle, length = rows @ points.T, np.sqrt((rows**2).sum(axis=1))
            # One of the k + 1 promised scores may be the query's own.
            promised = np.where(np.isinf(near), -np.inf, middle[:, :, None] - length[:, None, None] * known).reshape(len(rows), -1)
            least = -np.partition(-promised, k, axis=1)[:, k] if promised.shape[1] > k else np.full(len(rows), -np.inf)
            slack = 1e-6 * (1 + np.abs(middle))
            which, cell = np.nonzero(middle + length[:, None] * radii + slack >= least[:, None])
            which, cell = np.repeat(which, tiles[cell]), np.repeat(cell, tiles[cell])
            first = np.r_[True, (which[1:] != which[:-1]) | (cell[1:] != cell[:-1])]
            tile = np.arange(len(cell)) - np.flatnonzero(first)[np.cumsum(first) - 1]
            yield pd.DataFrame(
                {"cell": cell_ids[cell], "tile": tile, "query_id": batch["query_id"].to_numpy()[which], "query": batch["query"].to_numpy()[which]}
            )

    sent = asked.mapInPandas(route, "cell int, tile int, query_id long, query array<long>")
    tile_counts = F.create_map(*[F.lit(int(x)) for pair in zip(cell_ids, tiles) for x in pair])
    placed = cells.withColumn("tile", F.pmod(F.xxhash64("vector"), tile_counts[F.col("cell")]).cast("int"))

    def solve(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            width = max(left["vector"].map(len).max(), right["query"].map(len).max())
            owner = np.repeat(np.arange(len(left)), left["ids"].map(len))
            ids = np.concatenate(left["ids"].to_numpy())
            order = np.argsort(ids, kind="stable")
            owner, ids = owner[order], ids[order]
            points = _matrix(left["vector"], width)
            for at in range(0, len(right), 256):
                some = right.iloc[at : at + 256]
                scores = (_matrix(some["query"], width) @ points.T)[:, owner]
                scores[some["query_id"].to_numpy()[:, None] == ids] = -np.inf
                best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                found.append(pd.DataFrame({"query_id": np.repeat(some["query_id"].to_numpy(), best.shape[1]), "vec_id": ids[best].ravel(), "score": np.take_along_axis(scores, best, axis=1).ravel()}))
        every = pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return every[np.isfinite(every["score"].astype(float))].astype("int64")

    partial = placed.groupBy("cell", "tile").cogroup(sent.groupBy("cell", "tile")).applyInPandas(solve, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return partial.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_numbers(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """``(vec_id, vector)`` with each component as ``floor(scale * x)``.

    Vectors that are null or hold a null, infinite or undefined component are left out.
    """
    parts = F.col(vector_col)
    finite = F.forall(parts, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False)))
    whole = F.transform(parts, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return embeddings.where(finite).select(F.col(id_col).alias("vec_id"), whole.alias("vector"))
