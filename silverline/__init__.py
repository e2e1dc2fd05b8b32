"""silverline: a Spark-native clickstream "silver" layer.

Raw JSON Lines events land in day folders as many small files. silverline
parses and validates them, enriches the accepted events with the product
catalog and the user register, quarantines everything it cannot accept with
the reasons why, and writes both sides as date-partitioned Parquet tables.
Around that job it offers profiling reports, skew diagnostics and a
skew-aware join, consumer tables (sessions, funnels, churn features,
cohorts), incremental and reload runs, compaction, JSON export and
Structured Streaming versions of the job.

Everything is expressed with the DataFrame API so that Catalyst can prune,
push down and plan the work; no per-row Python runs in the hot path.
"""

from silverline.operators.silver import SilverBuild, build_silver

__all__ = ["SilverBuild", "build_silver"]
