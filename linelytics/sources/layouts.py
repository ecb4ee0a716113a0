"""Partitioning schemes for stored tables, as SQL expressions for a row's partition value.

An update reads and rewrites whole partitions, so the scheme determines its cost. Mutable rows are
best partitioned by a timestamp that is null until they are final. They then share the small open
partition, and the date partitions are append-only.
"""

from pyspark.sql import SparkSession

# The partition for rows with a null partition value, and for all rows of an unpartitioned table.
OPEN = "open"
# Initial bucket count for a new table.
BUCKETS_SETTING = "spark.linelytics.storeBuckets"
DEFAULT_BUCKETS = 64


def daily_partition(time_expr: str) -> str:
    return f"date({time_expr})"


def weekly_partition(time_expr: str) -> str:
    """Partition by week. Multi-day partitions use their end date, so pruning earlier dates is safe."""
    return f"next_day({time_expr}, 'SUN')"


def monthly_partition(time_expr: str) -> str:
    return f"last_day({time_expr})"


def hash_partition(spark: SparkSession, *key_exprs: str) -> str:
    return f"pmod(xxhash64({', '.join(key_exprs)}), {initial_bucket_count(spark)})"


def initial_bucket_count(spark: SparkSession) -> int:
    return int(spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
