"""Materialise an intermediate result that a plan reads several times.

Catalyst prunes columns per use, so two uses of one DataFrame usually compile to two
different subplans and the whole lineage (scans, joins, shuffles) runs twice. A
reliable checkpoint writes the rows once to the shared folder named by
``spark.checkpoint.dir`` and cuts the lineage: later uses read the written rows, and a
lost executor costs a re-read, not a recomputation of the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and return a frame reading it."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        # The folder may have been named on the session after the context started.
        folder = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if folder:
            context.setCheckpointDir(folder)
    return df.checkpoint(eager=True)
