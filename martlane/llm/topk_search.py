"""Exact top-k inner-product search by no-random-access aggregation.

Per dimension the candidates form a list sorted by their component. Lists are
read in step from the end that a query's sign favours. What has been read is
known; for the rest, the last value read bounds a component from above and the
list's far end from below. So every candidate has a lower and an upper bound
on its score. Once few candidates have an upper bound that reaches the k-th
best lower bound, reading stops and only their scores are resolved.

Queries and candidates are dealt out in blocks, so a task's memory is fixed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlane.llm.batches import read_table
from martlane.session import ship_once

CANDIDATES = 8192
QUERIES = 1024
FIRST_UNREAD = 1 / 4
ENOUGH = 8  # times k


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    rows = column.combine_chunks()
    size = np.diff(rows.offsets.to_numpy())
    flat = rows.flatten().to_numpy()
    if (size == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(size), width), np.int64)
    out[np.arange(width) < size[:, None]] = flat
    return out


def aggregate(
    queries: np.ndarray, query_ids: np.ndarray, candidates: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query row, candidate row) that hold each query's ``k`` best
    candidates, by bounds from the sorted lists."""
    n = len(candidates)
    own = query_ids[:, None] == ids
    if n <= ENOUGH * k:
        return np.nonzero(~own)
    # Sums are exact in single precision up to 2 ** 24, in double up to 2 ** 53.
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(candidates).max(initial=0)) * queries.shape[1]
    kind = np.float32 if largest < 2**24 else np.float64
    slack = 0 if largest < 2**53 else largest * 2.0**-40
    lists = np.sort(candidates, axis=0).astype(kind)
    lowest, highest = lists[0], lists[-1]
    up, down = np.maximum(queries, 0).astype(kind), np.minimum(queries, 0).astype(kind)
    table, unread = candidates.astype(kind), FIRST_UNREAD
    while True:
        rest = int(n * unread)
        from_top, from_bottom = lists[rest], lists[n - 1 - rest]
        most = up @ np.maximum(table, from_top).T + down @ np.minimum(table, from_bottom).T
        least = up @ np.where(table >= from_top, table, lowest).T + down @ np.where(table <= from_bottom, table, highest).T
        most[own], least[own] = -np.inf, -np.inf
        bar = np.partition(least, n - k, axis=1)[:, n - k]
        open_ = (most >= (bar - slack)[:, None]) & ~own
        if rest == 0 or open_.sum(axis=1).max() <= ENOUGH * k:
            return np.nonzero(open_)
        unread /= 2


def top_k(vectors: DataFrame, is_query, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product, for each row
    where ``is_query`` holds: ``query_id``, ``rank`` (from 1), ``key``, ``score``.

    ``vector`` is an array of integers; rows where it or the key is null take
    no part, and missing components count as zero. A row is no candidate for a
    query with its own key. Ties go to the smaller key. If a query's key is
    repeated, its smallest vector is searched for.
    """
    spark = vectors.sparkSession
    ship_once(spark)
    rows = vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull()).select(
        F.col(key).alias("id"), F.col(vector).cast("array<bigint>").alias("vector")
    )
    queries = (
        vectors.where(is_query & F.col(key).isNotNull() & F.col(vector).isNotNull())
        .groupBy(F.col(key).alias("id"))
        .agg(F.min(F.col(vector).cast("array<bigint>")).alias("vector"))
    )
    blocks, query_blocks = (-(-max(1, x.count()) // size) for x, size in ((rows, CANDIDATES), (queries, QUERIES)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    left = rows.withColumn("c", block(blocks)).withColumn("q", every(query_blocks))
    right = queries.withColumn("q", block(query_blocks)).withColumn("c", every(blocks))

    def search(some: pa.Table, asked: pa.Table) -> pa.Table:
        if not some.num_rows or not asked.num_rows:
            return pa.table({"query_id": asked["id"][:0], "id": asked["id"][:0], "score": pa.array([], pa.int64())})
        size = max(int(np.diff(t["vector"].combine_chunks().offsets.to_numpy()).max()) for t in (some, asked))
        x, y = matrix(some["vector"], size), matrix(asked["vector"], size)
        ids, query_ids = some["id"].to_numpy(), asked["id"].to_numpy()
        query, found = aggregate(y, query_ids, x, ids, k)
        score = np.einsum("ij,ij->i", y[query], x[found])
        order = np.lexsort((ids[found], -score, query))
        query, found, score = query[order], found[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        best = place < k
        return pa.table({"query_id": query_ids[query[best]], "id": ids[found[best]], "score": score[best]})

    kind = vectors.schema[key].dataType.simpleString()
    found = left.groupBy("c", "q").cogroup(right.groupBy("c", "q")).applyInArrow(
        search, f"query_id {kind}, id {kind}, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(key), "score")
    )


def quantized(vector: str, scale: int = 64):
    """An array of numbers as integers, floor(``scale`` * x); null if the array
    or any component is null or not finite."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(fine, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", quantized("embedding").alias("embedding"))
    return top_k(vectors, F.col("vec_id") % 20 == 0)
