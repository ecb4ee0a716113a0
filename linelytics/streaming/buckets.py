"""Bucketed tables for streaming key lookups, with a bucket count that grows with the table.

A lookup reads whole buckets, so with a fixed bucket count it would scan a fixed fraction of the
history. Instead, the count doubles whenever the median bucket exceeds the size limit. Each doubling
rewrites the table, for a total write cost of about twice its final size.
"""

from statistics import median_low

from linelytics.sources.layouts import initial_bucket_count
from linelytics.sources.store import Store, Table
from linelytics.streaming.increments import INCREMENT_METADATA_KEY

# Size limit for the median bucket.
BUCKET_BYTES_SETTING = "spark.linelytics.storeBucketBytes"
DEFAULT_BUCKET_BYTES = 32 << 20
# The store keeps one pointer per bucket, so the count is capped. At the cap, buckets grow in size instead.
MAX_BUCKETS = 1 << 16
# Number of buckets to sample, and the sampling interval in micro-batches (starting after the first).
MEASURED_BUCKETS, MEASURE_EVERY = 16, 100
# Number of consecutive IDs that share a bucket. IDs mostly increase over time, so recent ones touch few buckets.
IDS_PER_BLOCK = 1024
BUCKETS_METADATA_KEY = "buckets"


def id_block(column: str) -> str:
    return f"{column} DIV {IDS_PER_BLOCK}"


def bucketed_table(store: Store, name: str, bucket_expr: str) -> Table:
    """Return the table bucketed by the integer `bucket_expr`, rebucketing if needed. Call again in each micro-batch."""

    def get_table(bucket_count: int) -> Table:
        return store.table(name, f"pmod({bucket_expr}, {bucket_count})")

    with store.transaction() as state:
        bucket_counts = state["notes"].setdefault(BUCKETS_METADATA_KEY, {})
        current_count = bucket_counts.setdefault(
            name, initial_bucket_count(store.spark)
        )
        table = get_table(current_count)
        if (
            table.exists()
            and state["notes"].get(INCREMENT_METADATA_KEY, 0) % MEASURE_EVERY == 0
        ):
            max_bucket_bytes = int(
                store.spark.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES))
            )
            required_count = min(
                _median_bucket_bytes(table, current_count)
                * current_count
                / max_bucket_bytes,
                MAX_BUCKETS,
            )
            while bucket_counts[name] < required_count:
                bucket_counts[name] *= 2
            if bucket_counts[name] > current_count:
                get_table(bucket_counts[name]).overwrite(table.read())
        return get_table(bucket_counts[name])


def _median_bucket_bytes(table: Table, bucket_count: int) -> int:
    """Return the median size of sampled buckets. The median ignores hot keys, whose buckets rebucketing cannot shrink."""
    sampled_buckets = range(0, bucket_count, max(bucket_count // MEASURED_BUCKETS, 1))
    return median_low(table.part_bytes(str(bucket)) for bucket in sampled_buckets)
