"""Column expressions shared by the jobs; all are built-in Spark functions (JVM-side)."""

from pitwall.functions.columns import (
    audit_columns,
    duration_ms,
    event_timestamp,
    full_name,
    lap_ms,
    position_score,
)

__all__ = ["audit_columns", "duration_ms", "event_timestamp", "full_name", "lap_ms", "position_score"]
