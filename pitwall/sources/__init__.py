"""Raw feed declarations and readers."""

from pitwall.sources.feeds import FACT_FEEDS, FEEDS, SNAPSHOT_FEEDS, Feed
from pitwall.sources.readers import (
    RawTables,
    read_all_deliveries,
    read_delivery,
    read_untyped_csv,
    register_raw_table,
    typed,
)

__all__ = ["FACT_FEEDS", "FEEDS", "SNAPSHOT_FEEDS", "Feed", "RawTables", "read_all_deliveries",
           "read_delivery", "read_untyped_csv", "register_raw_table", "typed"]
