"""Helpers for running the library's SQL statements in DuckDB."""

from pathlib import Path

import duckdb

from linelytics.plans import sql
from tests.support.tables import rows_of


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def run_reference_query(data_dir: str, query_name: str) -> list[dict]:
    with connect(data_dir) as connection:
        return rows_of(connection.sql(sql.statement(query_name)).to_arrow_table())
