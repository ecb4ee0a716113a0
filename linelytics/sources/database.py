"""Read input tables directly from a database over JDBC."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from linelytics.sources.schemas import declared_columns

# Session settings under this prefix become JDBC options, such as `user`, `password` and `numPartitions`.
OPTION_PREFIX = "spark.linelytics.jdbc."
DEFAULT_OPTIONS = {"fetchsize": "5000", "numPartitions": "16"}

# The column used to range-partition each table for parallel JDBC reads.
PARTITION_COLUMNS = {
    "machine_state": "seq",
    "run_headers": "header_id",
    "batch_records": "batch_id",
    "tracker_records": "product_date",
    "segment_records": "segment_id",
    "batch_writes": "write_no",
    "wms_transactions": "posted_at",
    "wms_resends": "posted_at",
    "wms_receipts": "production_date",
    "basket_edits": "edit_no",
    "sensor_readings": "reading_id",
}


def connection_options(spark: SparkSession, url: str) -> dict[str, str]:
    """Build the JDBC options for `url`. Credentials come from the session config to keep them off the command line."""
    session_options = {
        name.removeprefix(OPTION_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(OPTION_PREFIX)
    }
    return DEFAULT_OPTIONS | session_options | {"url": url}


def read_table(load: Callable[..., DataFrame], table: str) -> DataFrame:
    """Read a table and cast it to its declared schema. `load` is a JDBC loader with the connection options set."""
    partition_options = {}
    if partition_column := PARTITION_COLUMNS.get(table):
        bounds_df = load(
            query=f"SELECT MIN({partition_column}) AS lowest, MAX({partition_column}) AS highest FROM {table}"
        )
        lower_bound, upper_bound = bounds_df.selectExpr(
            "string(lowest)", "string(highest)"
        ).first()
        if lower_bound is not None:
            partition_options = {
                "partitionColumn": partition_column,
                "lowerBound": lower_bound,
                "upperBound": upper_bound,
            }
    cast_exprs = (
        f"CAST({name} AS {data_type}) AS {name}"
        for name, data_type in declared_columns(table).items()
    )
    return load(dbtable=table, **partition_options).selectExpr(*cast_exprs)
