"""Reusable DataFrame operators: keyed dedupe, ranking, keyed upserts and table writes."""

from pitwall.operators.dedupe import distinct_values, duplicate_keys, first_per_key, latest_per_key
from pitwall.operators.ranking import rank_by, top_k_with_ties

__all__ = ["distinct_values", "duplicate_keys", "first_per_key", "latest_per_key", "rank_by",
           "top_k_with_ties"]
