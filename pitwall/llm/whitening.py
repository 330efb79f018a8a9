"""Whiten embeddings: uncorrelated coordinates of equal spread along the main directions.

Vectors are rounded to whole numbers, so that counts, sums and squared distances are exact. The
distinct vectors are centred and reduced block by block with QR to one small triangle, whose
bidiagonal form gives the directions (``bidiagonal``). No covariance matrix is formed, which would
square the differences in size between directions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.bidiagonal import right_singular_vectors
from pitwall.llm.tables import written

MERGED_AT_ONCE = 32


@dataclass(frozen=True)
class Whitening:
    """What a fit gives: ``count`` distinct vectors with ``sums`` per dimension; of every component
    the direction (a column), the variance along it and its share of all variance."""

    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def whole_vectors(df: DataFrame, vector_col: str = "embedding", scale: int = 256, out_col: str = "x") -> DataFrame:
    """``df`` with floor(``scale`` * c) of every component c as ``out_col``.

    Rows whose vector is null, empty or holds null or non-finite components are left out. All
    results have the length of the longest vector: shorter ones end in zeros.
    """
    vector = F.col(vector_col).cast("array<double>")
    usable = df.where((F.size(vector) > 0) & F.forall(
        vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))))
    size = usable.agg(F.max(F.size(vector_col))).first()[0] or 0
    whole = F.transform(vector, lambda c: F.floor(c * scale))
    return usable.withColumn(out_col, F.concat(whole, F.array_repeat(F.lit(0).cast("long"), size - F.size(vector))))


def _rows(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _merged(vectors: DataFrame, of_rows: Callable[[np.ndarray], np.ndarray],
            merge: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """One small array for all rows of ``vectors`` (x): that of every batch, merged in each task,
    then in groups of tasks until few are left."""
    def in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = of_rows(_rows(batch.column(0)))
                total = part if total is None else merge(total, part)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()]), pa.array([str(total.dtype)]),
                                              pa.array([total.shape[1]])], ["part", "kind", "width"])

    def array(row) -> np.ndarray:
        return np.frombuffer(row["part"], row["kind"]).reshape(-1, row["width"])

    parts = vectors.select("x").mapInArrow(in_task, "part binary, kind string, width long").rdd.map(array)
    depth = 2 + int(np.log(max(parts.getNumPartitions(), 1)) / np.log(MERGED_AT_ONCE))
    return parts.treeReduce(merge, depth)


def centred(x: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """x - sums / count, with a single rounding at the end wherever 64 bits hold count * x."""
    if count * float(np.abs(x).max(initial=0)) + float(np.abs(sums).max(initial=0)) < 2.0 ** 62:
        return (count * x - sums) / count
    return x - sums / count


def fit_whitening(distinct: DataFrame, components: int) -> Whitening | None:
    """Directions of most variance of ``distinct``, a stored table of vectors x, each counted once.

    Directions without variance are left out. None if there is no vector.
    """
    if distinct.isEmpty():
        return None
    state = _merged(distinct, lambda x: np.concatenate([[len(x)], x.sum(axis=0)])[None, :], np.add)[0]
    count, sums = int(state[0]), state[1:]
    triangle = _merged(distinct, lambda x: np.linalg.qr(centred(x, count, sums), mode="r"),
                       lambda a, b: np.linalg.qr(np.vstack([a, b]), mode="r"))
    square = np.zeros((len(sums), len(sums)))
    square[:len(triangle)] = triangle
    squares, directions = right_singular_vectors(square, components)
    total = float((square ** 2).sum())
    return Whitening(count, sums, directions, squares / count, squares / (total or 1.0))


def whitened_rows(x: np.ndarray, model: Whitening) -> np.ndarray:
    return centred(x, model.count, model.sums) @ (model.directions / np.sqrt(model.variances))


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened fit vectors is from the identity, in its worst entry."""
    def moments(x: np.ndarray) -> np.ndarray:
        rows = whitened_rows(x, model)
        return np.vstack([rows.sum(axis=0), rows.T @ rows])

    found = _merged(distinct, moments, np.add) / model.count
    return float(np.abs(found[1:] - np.outer(found[0], found[0]) - np.eye(len(model.variances))).max(initial=0))


def squared_deviations(x: np.ndarray, model: Whitening) -> list[int | None]:
    """Sum over dimensions of (count * x - sums)**2, exactly; None where 64 bits don't hold it."""
    largest = model.count * float(np.abs(x).max(initial=0)) + float(np.abs(model.sums).max(initial=0))
    if largest ** 2 * x.shape[1] >= 2.0 ** 62:
        x = x.astype(object)
    return [int(s) if s < 2 ** 63 else None for s in ((model.count * x - model.sums) ** 2).sum(axis=1)]


def whiten(x: Column, model: Whitening) -> Column:
    """Struct of deviation (see ``squared_deviations``) and whitened, a list with a value per component."""
    @F.arrow_udf("struct<deviation:bigint,whitened:array<double>>")
    def apply(vectors: pa.Array) -> pa.Array:
        rows = _rows(vectors)
        return pa.StructArray.from_arrays([
            pa.array(squared_deviations(rows, model), pa.int64()),
            pa.array(list(whitened_rows(rows, model)), pa.list_(pa.float64()))], ["deviation", "whitened"])

    return apply(x)


def whitened_embeddings(spark: SparkSession, root: str, components: int = 4) -> DataFrame:
    """Every usable embedding in whitened coordinates: a row per component that has any variance."""
    embeddings = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")
    vectors = whole_vectors(embeddings).select("vec_id", "x")
    distinct = written(vectors.select("x").distinct(), "distinct-vectors")
    model = fit_whitening(distinct, components)
    columns = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
               "identity_error double")
    if model is None or not len(model.variances):
        return spark.createDataFrame([], columns)
    found = vectors.withColumn("found", whiten(F.col("x"), model)).select(
        "vec_id", "found.deviation", F.posexplode("found.whitened").alias("at", "whitened"))
    return found.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation",
        "whitened", F.get(F.lit(model.explained.tolist()), F.col("at")).alias("explained"),
        F.lit(identity_error(distinct, model)).alias("identity_error"))
