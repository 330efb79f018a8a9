"""pitwall: a Spark-native lakehouse for weekly motor-racing results deliveries.

Raw feeds (dated CSV/JSON deliveries, or Parquet tables holding every delivery) are
loaded into typed, audited processed tables, kept current with keyed upserts and
partition rewrites, and turned into denormalised results, season standings and
long-run dominance reports. Everything is expressed with the DataFrame and SQL APIs so
that Catalyst plans the work and it scales out with the cluster.
"""

from pitwall.session import build_session, scratch_root

__all__ = ["build_session", "scratch_root"]
