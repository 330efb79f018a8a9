"""What the operators on embeddings share: which vectors take part, and even chunks of them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """id and vector (of doubles) of the rows whose vector has only finite components.

    Null ids and null or empty vectors are left out. An id that occurs again counts once,
    with the smallest of its vectors.
    """
    vector = F.col(vector_col).cast("array<double>")
    return (df.select(F.col(id_col).alias("id"), vector.alias("vector"))
            .where(F.col("id").isNotNull() & (F.size("vector") > 0))
            .where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
            .groupBy("id").agg(F.min("vector").alias("vector")))


def chunk(id_: Column, chunks: Column | int) -> Column:
    """An even chunk number for an id."""
    return F.pmod(F.xxhash64(id_), F.lit(chunks) if isinstance(chunks, int) else chunks).cast("int")


def matrix(vectors: pd.Series) -> np.ndarray:
    """One row per vector; shorter ones end in zeros."""
    sizes = vectors.map(len).to_numpy()
    out = np.zeros((len(vectors), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.concatenate(vectors.to_list()) if len(vectors) else []
    return out
