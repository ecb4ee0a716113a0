"""Helpers for writing small input tables and comparing results. Rows are dicts and timestamps are naive UTC."""

import math
from collections import Counter
from collections.abc import Collection
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from linelytics.sources.schemas import declared_columns

START = datetime(2026, 7, 15, 9)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us"),
}


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def get_arrow_schema(table: str) -> pa.Schema:
    return pa.schema(
        (name, ARROW_TYPES[dtype]) for name, dtype in declared_columns(table).items()
    )


def frame(spark: SparkSession, ddl: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema such as "id bigint, name string"."""
    schema = pa.schema(
        (name, ARROW_TYPES[dtype]) for name, dtype in map(str.split, ddl.split(","))
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        ddl,
    )


def write_source_files(source_dir: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each named source table. Missing columns are written as null."""
    for table, rows in tables.items():
        table_dir = source_dir / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_file = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
        # Write to a temporary file and rename it so a running stream never reads a partial file.
        pq.write_table(
            pa.Table.from_pylist(rows, get_arrow_schema(table)), table_dir / "_draft"
        )
        (table_dir / "_draft").rename(part_file)
    return str(source_dir)


def read_rows(source_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{source_dir}/{table}.parquet").to_pylist()


def rows_of(result: DataFrame | pa.Table) -> list[dict]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    naive_fields = [
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    return table.cast(pa.schema(naive_fields)).to_pylist()


def collect_sorted_values(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted by those columns."""
    return [
        tuple(row.values()) for row in rows_of(result.select(*columns).sort(*columns))
    ]


def assert_same_rows(
    result: DataFrame | pa.Table | list[dict],
    expected: list[dict],
    ignore: Collection[str] = (),
) -> None:
    """Assert that rows match in any order, including duplicate counts. Floats are compared with a tolerance."""
    rows = result if isinstance(result, list) else rows_of(result)
    actual = [
        {name: value for name, value in row.items() if name not in ignore}
        for row in rows
    ]
    if actual and expected:
        assert sorted(actual[0]) == sorted(expected[0])
    actual, expected = (
        Counter(tuple(sorted(row.items())) for row in rows)
        for rows in (actual, expected)
    )
    extra, missing = (
        sorted(counts.elements(), key=_non_float_sort_key)
        for counts in (actual - expected, expected - actual)
    )
    assert len(extra) == len(
        missing
    ), f"{len(extra)} extra: {extra[:2]}\n{len(missing)} missing: {missing[:2]}"
    for row, expected_row in zip(extra, missing):
        mismatches = [
            (name, value, other)
            for (name, value), (_, other) in zip(row, expected_row)
            if not _close(value, other)
        ]
        assert not mismatches, f"{mismatches} in {dict(expected_row)}"


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for _, value in row if not isinstance(value, float)])


def _close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
