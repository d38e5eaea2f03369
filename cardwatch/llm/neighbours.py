"""Exact nearest neighbours by inner product, found through products of 8-bit tiles.

Vectors are scaled to 8-bit integers, and each keeps the length of what rounding took away. Queries and candidates are
dealt into blocks, and each pair of blocks is one tile product. A product of two rounded vectors differs from the true
one by no more than the rounding errors allow, so a candidate whose upper bound is below a query's k-th best lower
bound is out. The few that survive are computed again from the original vectors in double precision.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NEAREST = 20
#: Every such vec_id is a query of the registered search.
QUERY_STEP = 20
#: Vectors in a block at most; a task holds one block of queries and one of candidates.
QUERY_BLOCK = 32_768
CANDIDATE_BLOCK = 16_384
#: Elements of a product computed at a time.
PRODUCT_SIZE = 4_000_000


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: not null or zero, and all its numbers finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit vectors, their scales, the lengths of the rounded vectors, and the lengths of the rounding errors."""
    scale = np.abs(vectors).max(axis=1) / 127
    small = np.rint(vectors / scale[:, None]).astype(np.int8)
    rounded = small * scale[:, None]
    return small, scale, np.linalg.norm(rounded, axis=1), np.linalg.norm(vectors - rounded, axis=1)


def nearest_in_tile(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                    k: int) -> list[tuple[int, int, float]]:
    """(query_id, vec_id, score) of each query's k nearest among the vectors of one tile, itself left out."""
    small_q, scale_q, length_q, error_q = quantise(queries)
    small, scale, length, error = quantise(vectors)
    # Sums of 8-bit products are whole numbers that floats of this width hold exactly.
    exact = np.float32 if queries.shape[1] <= 1024 else np.float64
    columns, best = small.astype(exact).T, []
    step = max(1, PRODUCT_SIZE // len(vectors))
    for at in range(0, len(queries), step):
        rows = slice(at, at + step)
        near = (small_q[rows].astype(exact) @ columns).astype(np.float64) * scale_q[rows, None] * scale
        off = (error_q[rows, None] * (length + error) + length_q[rows, None] * error) * (1 + 1e-9) + 1e-300
        near[query_ids[rows, None] == ids] = -np.inf
        low = near - off
        kth = np.partition(low, -k, axis=1)[:, -k] if k < len(vectors) else np.full(len(low), -np.inf)
        row, column = np.nonzero((near + off >= kth[:, None]) & (near > -np.inf))
        score = np.empty(len(row))
        for part in range(0, len(row), 65_536):
            some = slice(part, part + 65_536)
            score[some] = (queries[at + row[some]] * vectors[column[some]]).sum(axis=1)
        bounds = np.searchsorted(row, np.arange(len(low) + 1))
        for n in range(len(low)):
            own = slice(bounds[n], bounds[n + 1])
            pairs = heapq.nsmallest(k, zip(-score[own], ids[column[own]]))
            best += [(int(query_ids[at + n]), int(i), float(-s)) for s, i in pairs]
    return best


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, k: int = NEAREST) -> DataFrame:
    """Each query's k nearest vectors by inner product: query_id, rank (from 1), vec_id, score.

    Both tables have vec_id and embedding. Nearest first, ties to the smaller vec_id; a query is no neighbour of
    itself. Vectors that are null, zero or hold a null or non-finite number take no part, and only vectors of equal
    length are compared. Every query meets every vector once, block by block; a row repeated under one vec_id counts
    once.
    """
    width = F.size("embedding").alias("width")
    asked = queries.where(usable(F.col("embedding"))).select("vec_id", "embedding", width).dropDuplicates(["vec_id"])
    given = vectors.where(usable(F.col("embedding"))).select("vec_id", "embedding", width).dropDuplicates(["vec_id"])
    tasks = queries.sparkSession.sparkContext.defaultParallelism
    query_blocks = -(-asked.count() // QUERY_BLOCK) or 1
    blocks = max(-(-given.count() // CANDIDATE_BLOCK), tasks)

    def dealt(rows: DataFrame, own: str, count: int, other: str, others: int, asks: bool) -> DataFrame:
        """Each row in one block of its own kind, next to every block of the other."""
        return rows.select("*", F.lit(asks).alias("asks"), F.pmod(F.xxhash64("vec_id"), F.lit(count)).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))

    tiles = (dealt(asked, "query_block", query_blocks, "block", blocks, True)
             .unionByName(dealt(given, "block", blocks, "query_block", query_blocks, False)))

    def search(tile: pd.DataFrame) -> pd.DataFrame:
        asks, ids = tile["asks"].to_numpy(), tile["vec_id"].to_numpy()
        found = []
        if asks.any() and not asks.all():
            numbers = np.stack(tile["embedding"].to_numpy()).astype(np.float64)
            found = nearest_in_tile(numbers[asks], ids[asks], numbers[~asks], ids[~asks], k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    found = tiles.groupBy("width", "query_block", "block").applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest neighbours of every vector whose id is divisible by QUERY_STEP, among all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_neighbours(vectors.where(F.col("vec_id") % QUERY_STEP == 0), vectors)
