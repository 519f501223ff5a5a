"""Exact search for the vectors with the largest inner product, by an index of pivots and distances.

Every vector is keyed by its nearest pivot and its distance to it, and the
index is sorted by that key. Consecutive vectors form annuli around a pivot.
The triangle inequality bounds the inner product of a query with anything in an
annulus, so a query leaves out all annuli that can't beat its current k-th
score. A first round in the query's own part of the index finds that score; the
second visits only those other parts that hold a promising annulus.

The answers are exact for any data. Where vectors lie close together in groups,
few annuli are read; for vectors without any structure nearly all are.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indicata.llm.vectors import is_finite, matrix
from indicata.settings import checkpoint

PIVOTS = 32
#: Vectors of a part of the index, and of an annulus, and queries that are searched together.
PART_ROWS, ANNULUS_ROWS, QUERY_ROWS = 20_000, 256, 512


def distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Euclidean distance of every row to every pivot."""
    squares = (x**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * x @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def score_bounds(queries: np.ndarray, pivots: np.ndarray, pivot: np.ndarray, near: np.ndarray, far: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """(query, annulus) upper bounds of the inner product; an annulus has a pivot, two radii and its largest norm."""
    length, away = np.linalg.norm(queries, axis=1)[:, None], distances(queries, pivots)[:, pivot]
    gap = np.maximum(0, np.maximum(away - far, near - away))
    bound = np.minimum((length**2 + norm**2 - gap**2) / 2, (queries @ pivots.T)[:, pivot] + length * far)
    bound = np.minimum(bound, length * norm)
    return bound + 1e-9 * (1 + np.abs(bound) + length * norm)  # rounding must not hide a candidate


def search_part(ids: np.ndarray, x: np.ndarray, pivot: np.ndarray, away: np.ndarray, pivots: np.ndarray,
                query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query position, id, score) of the best k of one part that reach each query's floor; rows are sorted by (pivot, distance)."""
    change = np.flatnonzero(np.diff(pivot, prepend=-1))
    starts = np.concatenate([np.arange(a, b, ANNULUS_ROWS) for a, b in zip(change, np.append(change[1:], len(pivot)))])
    ends = np.append(starts[1:], len(pivot))
    norms = np.maximum.reduceat(np.linalg.norm(x, axis=1), starts)
    bounds = score_bounds(queries, pivots, pivot[starts], away[starts], away[ends - 1], norms)
    floor, best = floor.copy(), (np.zeros(0, int), np.zeros(0, np.int64), np.zeros(0))
    for a in np.argsort(-bounds.max(axis=0, initial=-np.inf)):
        open_ = np.flatnonzero(bounds[:, a] >= floor)
        if not len(open_):
            continue
        own = slice(starts[a], ends[a])
        scores = queries[open_] @ x[own].T
        hit = (scores >= floor[open_][:, None]) & (query_ids[open_][:, None] != ids[own])
        q, c = np.nonzero(hit)
        best = tuple(np.concatenate(p) for p in zip(best, (open_[q], ids[own][c], scores[q, c])))
        order = np.lexsort((best[1], -best[2], best[0]))
        sorted_q = best[0][order]
        place = np.arange(len(order)) - np.searchsorted(sorted_q, sorted_q)
        best = tuple(p[order[place < k]] for p in best)
        last = place[place < k] == k - 1
        floor[best[0][last]] = np.maximum(floor[best[0][last]], best[2][last])
    return best


PART = "part int, guest boolean, id long, vector array<double>, pivot int, away double, floor double"


def top_inner_products(vectors: DataFrame, is_query: Column, k: int, id_col: str = "id", vector_col: str = "vector") -> DataFrame:
    """(query_id, rank, id, score): for each row that ``is_query`` marks, the k other rows with the largest inner product.

    Equal scores are ranked by the smaller id. If there are fewer than k other
    rows, all are returned. Rows without an id, and vectors that are null, empty
    or have a null, NaN or infinite component, take no part. Vectors of different
    lengths have no inner product, so each length is searched by itself. Rows that
    repeat a query's id are not its candidates. Other columns of the input are not read.
    """
    fine = vectors.where(is_finite(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    sizes = sorted(row[0] for row in fine.select(F.size("vector")).distinct().collect())
    found = reduce(DataFrame.union, [_search_length(fine.where(F.size("vector") == size), size, k) for size in sizes or [0]])
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _search_length(fine: DataFrame, size: int, k: int) -> DataFrame:
    """(query_id, id, score) with at least the k best of every query, for vectors of one length."""
    chosen = fine.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).select("vector").toPandas()["vector"]
    pivots = np.array(list(chosen), float).reshape(-1, max(size, 1))

    @F.arrow_udf("struct<pivot: int, away: double, norm: double>")
    def place(x: pa.Array) -> pa.Array:
        x = matrix(x)
        away = distances(x, pivots) if len(x) else np.zeros((0, 1))
        nearest = away.argmin(axis=1)
        return pa.StructArray.from_arrays([pa.array(nearest.astype(np.int32)), pa.array(away.min(axis=1)), pa.array(np.linalg.norm(x, axis=1))], ["pivot", "away", "norm"])

    keyed = fine.withColumn("key", place(F.col("vector"))).select("id", "vector", "asks", "key.*")
    parts = max(1, -(-fine.count() // PART_ROWS))
    index = checkpoint(keyed.repartitionByRange(parts, "pivot", "away", "id").withColumn("part", F.spark_partition_id()))
    rings = index.groupBy("part", "pivot").agg(F.min("away").alias("near"), F.max("away").alias("far"), F.max("norm").alias("norm")).orderBy("part", "pivot").toPandas()
    parts = int(rings["part"].max()) + 1 if len(rings) else 1
    own = index.select("part", F.lit(False).alias("guest"), "id", "vector", "pivot", "away", F.lit(float("-inf")).alias("floor"))
    asked = index.where("asks").select("part", F.lit(True).alias("guest"), "id", "vector", "pivot", "away", F.lit(float("-inf")).alias("floor"))

    def search(batches):
        held, data = [], None
        for batch in batches:
            guest = batch.column(1).to_numpy(zero_copy_only=False)
            if not guest.all():
                held.append(batch.filter(pa.array(~guest)))
            if not guest.any() or not held:
                continue
            if data is None:
                table = pa.Table.from_batches(held).combine_chunks()
                data = [table[c].to_numpy() for c in ("id", "pivot", "away")]
                x = matrix(table["vector"].combine_chunks())
            batch = batch.filter(pa.array(guest))
            for i in range(0, batch.num_rows, QUERY_ROWS):
                asks = batch.slice(i, QUERY_ROWS)
                query_ids = asks.column(2).to_numpy()
                q, found, score = search_part(data[0], x, data[1], data[2], pivots, query_ids, matrix(asks.column(3)), asks.column(6).to_numpy(), k)
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[q]), pa.array(found), pa.array(score)], ["query_id", "id", "score"])

    def visits(batches):
        """Every query once for each part, but its own, that may hold a better candidate than its floor."""
        for batch in batches:
            for i in range(0, batch.num_rows, QUERY_ROWS):
                asks = batch.slice(i, QUERY_ROWS)
                bounds = score_bounds(matrix(asks.column(3)), pivots, *(rings[c].to_numpy() for c in ("pivot", "near", "far", "norm")))
                q, ring = np.nonzero(bounds >= asks.column(6).to_numpy()[:, None])
                pairs = np.unique(np.column_stack((q, rings["part"].to_numpy()[ring])), axis=0)
                pairs = pairs[pairs[:, 1] != asks.column(0).to_numpy()[pairs[:, 0]]]
                for j in range(0, len(pairs), 4096):
                    rows = asks.take(pa.array(pairs[j : j + 4096, 0]))
                    yield rows.set_column(0, "part", pa.array(pairs[j : j + 4096, 1].astype(np.int32)))

    def answers(queries: DataFrame) -> DataFrame:
        together = own.union(queries).repartitionById(parts, F.col("part")).sortWithinPartitions("guest", "pivot", "away", "id")
        return together.mapInArrow(search, "query_id long, id long, score double")

    near = checkpoint(answers(asked))
    floors = near.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).otherwise(float("-inf")).alias("floor"))
    waiting = asked.drop("floor").join(floors, asked["id"] == floors["query_id"], "left").select(*asked.columns[:-1], F.coalesce("floor", F.lit(float("-inf"))).alias("floor"))
    return near.union(answers(waiting.mapInArrow(visits, PART))) if parts > 1 else near
