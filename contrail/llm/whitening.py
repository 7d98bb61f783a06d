"""Whitening of embeddings with distributed block matrices.

Whitened vectors have uncorrelated components of equal variance, so that no
direction dominates a cosine.  The centred vectors form a block matrix.  Its transpose
times itself gives the scatter matrix, which has only as many rows as a vector has
components and is decomposed on the driver.  A second block product projects all vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, functions as F

from contrail.llm.running import numbered
from contrail.llm.vectors import usual_length

BLOCK_ENTRIES = 2 ** 18  # of one block, 2 MB as doubles
NO_VARIANCE = 1e-12      # share of all variance up to which a component only holds rounding errors


@dataclass
class Whitening:
    """What was learned: all figures are over the distinct vectors, covariances have their number as divisor."""

    count: int                # distinct vectors
    sums: list                # of each component
    explained: list[float]    # share of all variance, for each whitened component
    identity_error: float     # largest entry by which the whitened covariance differs from the identity


def multiply(left: BlockMatrix, right: BlockMatrix, tasks: int = 1) -> BlockMatrix:
    """``left`` times ``right``, where ``tasks`` share the sum over the inner dimension.

    The Python method always leaves that sum to one task for each block of the result.
    """
    product = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, tasks)
    return BlockMatrix(product, left.rowsPerBlock, right.colsPerBlock)


def centred_blocks(rows: DataFrame, mean: list[float], count: int) -> BlockMatrix:
    """The vectors of ``rows`` minus ``mean``, placed by ``number``."""
    centre = F.array(*[F.lit(m) for m in mean])
    centred = F.transform("vector", lambda x, i: x.cast("double") - F.get(centre, i))
    indexed = MLUtils.convertVectorColumnsFromML(
        rows.select("number", array_to_vector(centred).alias("vector")), "vector")
    width = len(mean)
    return IndexedRowMatrix(indexed, count, width).toBlockMatrix(max(1, BLOCK_ENTRIES // width), width)


def covariance(blocks: BlockMatrix, count: int) -> np.ndarray:
    """Covariance of centred rows."""
    n_blocks = -(-count // blocks.rowsPerBlock)
    return multiply(blocks.transpose(), blocks, n_blocks).toLocalMatrix().toArray() / count


def whiten(rows: DataFrame, components: int = 16, id_col: str = "vec_id",
           vector_col: str = "embedding") -> tuple[DataFrame, Whitening]:
    """``id_col, vector_col, whitened`` for every row, and what was learned.

    ``whitened`` holds up to ``components`` values, those of largest variance first; components
    without variance are left out, so fewer distinct vectors give fewer values.  Vectors
    may hold whole numbers or doubles, but neither nulls nor non-finite values (see
    ``vectors.complete``).  Repeated vectors count once in the fit.  Vectors of another
    length than most get a null.  An empty table gives an empty one.
    """
    width = usual_length(rows, vector_col)
    fits = F.size(vector_col) == width if width else F.lit(False)
    vectors = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), fits.alias("fits"))
    distinct = numbered(vectors.filter("fits").select("vector").distinct(), "number")
    sums = (distinct.select(F.posexplode("vector").alias("i", "x")).groupBy("i")
            .agg(F.sum("x").alias("total"), F.count("x").alias("n")).orderBy("i").collect())
    count, totals = (sums[0]["n"], [row["total"] for row in sums]) if sums else (0, [])
    mean = [total / count for total in totals]

    variances, axes = np.zeros(0), np.zeros((0, 0))
    if count:
        fit_blocks = centred_blocks(distinct, mean, count)
        variances, axes = np.linalg.eigh(covariance(fit_blocks, count))
    total = variances.sum()
    best = [i for i in np.argsort(-variances)[:components] if variances[i] > NO_VARIANCE * total]
    if not best:
        none = F.array().cast("array<double>").alias("whitened")
        return (vectors.select(F.col("id").alias(id_col), F.col("vector").alias(vector_col), none),
                Whitening(count, totals, [], 0.0))

    scaled = axes[:, best] / np.sqrt(variances[best])
    spark = rows.sparkSession
    projection = BlockMatrix(spark.sparkContext.parallelize(
        [((0, 0), Matrices.dense(width, len(best), scaled.ravel(order="F").tolist()))], 1), width, len(best))
    error = np.abs(covariance(multiply(fit_blocks, projection), count) - np.eye(len(best))).max()

    every = numbered(vectors, "number")
    fitting = every.filter("fits")
    blocks = centred_blocks(fitting, mean, every.count())
    whitened = callMLlibFunc("getIndexedRows", multiply(blocks, projection).toIndexedRowMatrix()
                             ._java_matrix_wrapper._java_model)
    projected = whitened.select(F.col("index").alias("number"), vector_to_array("vector").alias("whitened"))
    result = every.join(projected, "number", "left").select(
        F.col("id").alias(id_col), F.col("vector").alias(vector_col),
        F.when(F.col("fits"), F.col("whitened")).alias("whitened"))
    return result, Whitening(count, totals, (variances[best] / total).tolist(), float(error))
