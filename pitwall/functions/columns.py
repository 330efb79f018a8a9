"""Scalar column expressions.

Each function returns a Spark ``Column`` made only of built-in functions, so it stays
inside whole-stage code generation and never throws under ANSI mode: text that does
not match the expected shape yields NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Shapes of the time texts in the feeds.
CLOCK_TIME = r"^(\d{2}):(\d{2}):(\d{2})$"          # race start, HH:mm:ss
LAP_TIME = r"^(\d+):(\d{2})\.(\d{3})$"              # lap or qualifying time, m:ss.SSS
SHORT_DURATION = r"^(\d+)\.(\d{3})$"                # pit stop duration, s.SSS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(name: Column | str) -> Column:
    """Forename, one space, surname; NULL when either part is NULL (no trimming)."""
    n = _col(name)
    return F.concat(n.getField("forename"), F.lit(" "), n.getField("surname"))


def event_timestamp(date: Column | str, time: Column | str) -> Column:
    """A date plus an ``HH:mm:ss`` UTC start time as a TIMESTAMP.

    NULL when the time is missing, ``\\N``, not exactly ``HH:mm:ss`` or out of range.
    The zone is fixed to UTC, so the result does not depend on the session zone.
    """
    d, t = _col(date), _col(time)

    def part(i: int) -> Column:
        return F.regexp_extract(t, CLOCK_TIME, i).cast("int")

    return F.when(
        t.rlike(CLOCK_TIME) & d.isNotNull(),
        F.try_make_timestamp(F.year(d), F.month(d), F.dayofmonth(d), part(1), part(2), part(3),
                             F.lit("UTC")),
    )


def lap_ms(text: Column | str) -> Column:
    """Milliseconds of an ``m:ss.SSS`` time (seconds below 60); NULL for other text."""
    t = _col(text)
    minutes = F.regexp_extract(t, LAP_TIME, 1).try_cast("long")
    seconds = F.regexp_extract(t, LAP_TIME, 2).cast("long")
    millis = F.regexp_extract(t, LAP_TIME, 3).cast("long")
    value = minutes * 60000 + seconds * 1000 + millis
    return F.when(t.rlike(LAP_TIME) & (seconds < 60), value)


def duration_ms(text: Column | str) -> Column:
    """Milliseconds of a pit stop duration, ``s.SSS`` or ``m:ss.SSS``; NULL otherwise."""
    t = _col(text)
    short_s = F.regexp_extract(t, SHORT_DURATION, 1).try_cast("long")
    short_ms = F.regexp_extract(t, SHORT_DURATION, 2).cast("long")
    return F.when(t.rlike(SHORT_DURATION), short_s * 1000 + short_ms).otherwise(lap_ms(t))


def position_score(position: Column | str, cutoff: int = 10) -> Column:
    """Era-neutral score of a finishing place: ``cutoff + 1 - position`` (10 for a win)."""
    return (F.lit(cutoff + 1) - _col(position)).cast("int")


def audit_columns(df: DataFrame, data_source: str, file_date: str | Column,
                  loaded_at: Column | None = None) -> DataFrame:
    """Stamp rows with their source, delivery date and load time."""
    return df.withColumns({
        "data_source": F.lit(data_source).cast("string"),
        "file_date": F.lit(file_date).cast("string"),
        "ingestion_date": loaded_at if loaded_at is not None else F.current_timestamp(),
    })
