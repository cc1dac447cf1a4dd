"""Whiten embeddings: directions of falling variance, each scaled to variance one.

Vectors are kept as whole numbers, so their sums and deviations are exact.  The centred
rows become a block matrix; its transpose times itself is the scatter matrix, which is as
small as the vectors are short and is decomposed on the driver.  A second block
multiplication projects all rows on the scaled eigenvectors.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import number_rows, stage

# An entry c becomes the whole number floor(STEPS * c) + SHIFT.
STEPS = 1024
SHIFT = 100_000
# Entries of this size or more count as not finite: far beyond any embedding, and sums stay exact below it.
LARGEST = 2.0**23
ROWS_PER_BLOCK = 4096
COLUMNS_PER_BLOCK = 1024
# Eigenvalues below this share of the largest are rounding noise, not variance.
NOISE = 1e-12

SCHEMA = (
    "vec_id {kind}, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
)


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """Rows with a usable vector, numbered from 0, as (vec_id, x, row).

    Null and empty vectors and those with null or non-finite entries are left out.  If
    lengths differ, the most common one counts (of several, the longest) and the others are left out.
    """
    usable = F.forall("embedding", lambda c: F.abs(c.cast("double")) < LARGEST) & (F.size("embedding") > 0)
    whole = F.transform("embedding", lambda c: F.floor(STEPS * c.cast("double")) + F.lit(SHIFT))
    numbered = number_rows(embeddings.where(usable).select("vec_id", whole.alias("x")), "row")
    lengths = numbered.groupBy(F.size("x").alias("d")).count().orderBy(F.col("count").desc(), F.col("d").desc()).head(2)
    if len(lengths) < 2:
        return numbered
    return number_rows(numbered.where(F.size("x") == lengths[0].d).drop("row"), "row")


def column_sums(rows: DataFrame) -> list[int]:
    """The sum of every dimension over all rows."""
    parts = rows.select(F.posexplode("x").alias("i", "v")).groupBy("i").agg(F.sum("v").alias("s"))
    return [r.s for r in parts.orderBy("i").collect()]  # one row per dimension


def block_matrix(centred: DataFrame) -> BlockMatrix:
    """Rows (row, vector) as a distributed matrix of dense blocks."""
    old = MLUtils.convertVectorColumnsFromML(centred.select("row", array_to_vector("vector").alias("vector")), "vector")
    blocks = IndexedRowMatrix(old).toBlockMatrix(ROWS_PER_BLOCK, COLUMNS_PER_BLOCK)
    return blocks.persist(StorageLevel.MEMORY_AND_DISK)  # used three times; lost blocks are made again


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transpose of a matrix times itself, on the driver.

    Every product of two blocks lands in the few blocks of the result.  The rows are
    therefore split into as many shares as the matrix has partitions, each summed by a task of its
    own; PySpark's `multiply` leaves out this setting.
    """
    wrapped = matrix.transpose()._java_matrix_wrapper
    shares = matrix.blocks.getNumPartitions()
    product = wrapped.call("multiply", matrix._java_matrix_wrapper._java_model, shares)
    return BlockMatrix(product, COLUMNS_PER_BLOCK, COLUMNS_PER_BLOCK).toLocalMatrix().toArray()


def projected(spark: SparkSession, matrix: BlockMatrix, directions: np.ndarray) -> DataFrame:
    """Every row times the columns of `directions`, as (row, w)."""
    height, width = directions.shape
    blocks = [
        ((k, 0), DenseMatrix(len(part), width, part.ravel(order="F")))
        for k, part in enumerate(np.split(directions, range(COLUMNS_PER_BLOCK, height, COLUMNS_PER_BLOCK)))
    ]
    right = BlockMatrix(spark.sparkContext.parallelize(blocks), COLUMNS_PER_BLOCK, width, height, width)
    rows = matrix.multiply(right).toIndexedRowMatrix()
    table = callMLlibFunc("getIndexedRows", rows._java_matrix_wrapper._java_model)  # a DataFrame: no row passes through Python
    return table.select(F.col("index").alias("row"), vector_to_array("vector").alias("w"))


def _identity_error(whitened: DataFrame, width: int) -> float:
    """How far the covariance of the whitened rows is from the identity, at most over its entries."""
    pairs = [(i, j) for i in range(width) for j in range(i + 1)]
    found = whitened.agg(*[F.covar_pop(F.col("w")[i], F.col("w")[j]) for i, j in pairs]).first()
    return max((abs(v - (i == j)) for v, (i, j) in zip(found, pairs, strict=True)), default=0.0)


def whiten(embeddings: DataFrame, components: int = 8) -> DataFrame:
    """Project every usable vector on the leading components, scaled to variance one.

    Returns one row per vector and component: vec_id, component (1 has the largest variance),
    n (usable vectors), deviation (the squared distance of n times the vector from the sum of
    all, exact), whitened, explained (the component's share of the whole variance) and
    identity_error (the largest absolute entry of the whitened rows' covariance less the identity).
    Vectors left out are those of :func:`whole_vectors`.  Where a component has no variance,
    as with equal vectors, whitened is null; explained is null if there is none at all.
    Rows that repeat count and appear as often as given.  An empty table gives no rows.
    """
    spark = embeddings.sparkSession
    schema = SCHEMA.format(kind=embeddings.schema["vec_id"].dataType.simpleString())
    rows = whole_vectors(embeddings)
    sums = column_sums(rows)
    if not sums:
        return spark.createDataFrame([], schema)
    n = rows.count()
    total = spark.createDataFrame([(sums,)], "s array<bigint>")
    moved = stage(  # n times each vector less the sum of all: exact
        rows.crossJoin(F.broadcast(total)).select("vec_id", "row", F.zip_with("x", "s", lambda x, s: n * x - s).alias("t")),
        "deviations",
    )
    matrix = block_matrix(moved.select("row", F.transform("t", lambda t: t / F.lit(float(n))).alias("vector")))
    values, vectors = np.linalg.eigh(scatter(matrix) / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    kept = min(components, len(values))
    real = int((values[:kept] > NOISE * max(values[0], 0.0)).sum())
    whole = float(values.clip(0).sum())
    if real:
        white = stage(projected(spark, matrix, vectors[:, :real] / np.sqrt(values[:real])), "whitened")
        error = _identity_error(white, real)
    else:
        white, error = moved.select("row", F.array().cast("array<double>").alias("w")), None
    exact = F.transform("t", lambda t: t.cast("decimal(19,0)"))
    square = F.aggregate(exact, F.lit(0).cast("decimal(38,0)"), lambda a, t: (a + t * t).cast("decimal(38,0)"))
    parts = [float(v / whole) if whole else None for v in values[:kept].clip(0)]
    shares = F.array(*[
        F.struct(F.lit(k).alias("component"), F.lit(v).cast("double").alias("explained")) for k, v in enumerate(parts, 1)
    ])
    return (
        moved.select("vec_id", "row", square.alias("deviation"))
        .join(white, "row")
        .select("vec_id", "deviation", "w", F.explode(shares).alias("c"))
        .select(
            "vec_id", "c.component", F.lit(n).cast("bigint").alias("n"), "deviation",
            F.get("w", F.col("c.component") - 1).alias("whitened"), "c.explained", F.lit(error).cast("double").alias("identity_error"),
        )
    )
