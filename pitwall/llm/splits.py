"""A fixed split of labelled documents into learning and held-out ones, by their id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(id_col: str = "doc_id") -> Column:
    """A quarter of all ids: those whose CRC-32, as text, leaves 2 when divided by 4. Null ids never are."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def sampled(key: Column, share: Column | float) -> Column:
    """True for about ``share`` of all keys, always the same ones."""
    return F.pmod(F.xxhash64(key), F.lit(1_000_003)) < F.lit(1_000_003) * share
