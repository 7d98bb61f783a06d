"""Approximate nearest neighbours by counting collisions on single projections.

Every vector is projected on fixed random directions, and each projection is
kept as a sorted array.  Around a query's own value a window opens in every
array.  Vectors that fall into enough windows are near with high probability and
are verified on their full coordinates.  While too few are found, all windows
widen by a constant factor, which stands for hashing anew with wider buckets.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

PROJECTIONS = 80
THRESHOLD = 0.6      # share of the windows that a vector must fall into
WIDENING = 1.25      # factor from one window width to the next
VERIFIED = 0.08      # share of a block that is verified before a query stops
LEAST_VERIFIED = 400  # and the fewest vectors: a share of a small block misses too many of the nearest
BLOCK = 20_000       # vectors that one task indexes
QUERY_BLOCK = 2_000  # queries that it answers
START_WIDTH = 0.7    # of the first windows to either side; projections have variance 1

FOUND = "query_id long, vec_id long, score double"


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, all components finite, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def directions(size: int) -> np.ndarray:
    return np.random.default_rng(7).standard_normal((size, PROJECTIONS))


def candidates(places: np.ndarray, order: np.ndarray, ranked: np.ndarray, enough: int) -> list[np.ndarray]:
    """For each query, the rows of the index that collide often enough with it.

    ``order`` and ``ranked`` hold, for each projection, the rows by value and the
    values themselves; ``places`` holds the queries' values.  Every window only adds
    what lies between its old and new ends.
    """
    n_queries, n_rows = places.shape[1], ranked.shape[1]
    counts = np.zeros((n_queries, n_rows), np.int16)
    found: list[np.ndarray] = [np.empty(0, np.int64)] * n_queries
    low = high = np.array([np.searchsorted(values, x) for values, x in zip(ranked, places)])
    waiting, width = np.arange(n_queries), START_WIDTH
    while len(waiting):
        new_low = np.array([np.searchsorted(v, x - width, "left") for v, x in zip(ranked, places[:, waiting])])
        new_high = np.array([np.searchsorted(v, x + width, "right") for v, x in zip(ranked, places[:, waiting])])
        still = np.zeros(len(waiting), bool)
        for i, query in enumerate(waiting):
            parts = [rows[a:b] for rows, a, b in zip(order, new_low[:, i], low[:, i])]
            parts += [rows[a:b] for rows, a, b in zip(order, high[:, i], new_high[:, i])]
            counts[query] += np.bincount(np.concatenate(parts), minlength=n_rows).astype(np.int16)
            found[query] = np.flatnonzero(counts[query] >= THRESHOLD * PROJECTIONS)
            still[i] = len(found[query]) < min(enough, n_rows)
        waiting, low, high, width = waiting[still], new_low[:, still], new_high[:, still], width * WIDENING
    return found


def search_block(vectors: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best vectors of one block for each query of one block."""
    rows = []
    if len(vectors) and len(queries):
        vectors = vectors.sort_values("id")
        for size, group in vectors.groupby(vectors["vector"].map(len)):
            asked = queries[queries["vector"].map(len) == size]
            ids, index = group["id"].to_numpy(), np.stack(group["vector"]).astype(np.float64)
            lengths = np.sqrt((index * index).sum(axis=1))
            axes = directions(size)
            projected = (index / lengths[:, None] @ axes).T
            order = np.argsort(projected, axis=1, kind="stable")
            ranked = np.take_along_axis(projected, order, axis=1)
            enough = k + 1 + max(LEAST_VERIFIED, int(VERIFIED * len(ids)))
            for at in range(0, len(asked), 100):  # bounds the counters in memory
                wanted = np.stack(asked["vector"][at:at + 100]).astype(np.float64)
                sizes = np.sqrt((wanted * wanted).sum(axis=1))
                places = (wanted / sizes[:, None] @ axes).T
                for query_id, query, length, near in zip(
                        asked["id"][at:at + 100], wanted, sizes, candidates(places, order, ranked, enough)):
                    near = near[ids[near] != query_id]
                    scores = (index[near] * query).sum(axis=1) / (lengths[near] * length)
                    best = np.lexsort((ids[near], -scores))[:k]
                    rows.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][best],
                                              "score": scores[best]}))
    return pd.concat(rows) if rows else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` nearest vectors by cosine.

    A query never finds its own id.  Ties go to the smaller id.  Vectors that are
    null, zero or hold null or non-finite components are left out on both sides, as are
    vectors of another length than the query.  Blocks of vectors meet blocks of
    queries, so no task holds more than one block of each.
    """
    index, asked = (df.filter(usable(F.col(vector_col)))
                    .select(F.col(id_col).cast("long").alias("id"),
                            F.col(vector_col).cast("array<double>").alias("vector"))
                    for df in (vectors, queries))
    n_blocks, n_query_blocks = index.count() // BLOCK + 1, asked.count() // QUERY_BLOCK + 1
    hashed = F.xxhash64("id")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    keys = ["block", "query_block"]
    index = index.select("*", F.pmod(hashed, F.lit(n_blocks)).cast("int").alias("block"),
                         every(n_query_blocks).alias("query_block"))
    asked = asked.select("*", F.pmod(hashed, F.lit(n_query_blocks)).cast("int").alias("query_block"),
                         every(n_blocks).alias("block"))
    found = index.groupBy(keys).cogroup(asked.groupBy(keys)).applyInPandas(
        lambda block, wanted: search_block(block, wanted, k), FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
