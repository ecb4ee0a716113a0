"""Transactional storage for job output: Parquet tables with atomic multi-table commits.

Overwriting Parquet in place loses the old table if a job fails midway. Instead, every write goes to
a new directory under `<table>/`, and a versioned JSON commit under `_commits/` then updates the pointers
of the changed partitions (`parts`). Files are never deleted. A store supports one writing job at a time.
"""

import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from linelytics.operators.rows import diff_rows, filter_by_keys
from linelytics.session import (
    run_concurrently,
    materialize,
    configure_session,
    scratch_folder,
)
from linelytics.sources.files import HadoopFolder
from linelytics.sources.layouts import OPEN

# Every Nth commit is a full snapshot, which bounds how much of the commit log a reader must replay.
FULL_COMMIT_EVERY = 100
# Directory names start with a size tier. When a partition ends with this many of one tier, they are compacted into the next.
APPENDS_PER_COMPACTION = 32
_APPENDED, _WHOLE = 0, 9


class Store:
    """The tables and metadata in one directory. Defaults to a new scratch directory if no path is given."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = configure_session(spark)
        self.folder = HadoopFolder(spark, str(path) if path else scratch_folder(spark))
        self._committed = (0, {"tables": {}, "notes": {}})
        self._draft = None

    def table(self, name: str, split_by: str | None = None) -> "Table":
        return Table(self, name, split_by)

    def read(self, name: str) -> DataFrame:
        """Read a table or view, excluding internal columns (those with a leading underscore)."""
        if view := self.contents()["tables"].get(name, {}).get("view"):
            return self.spark.sql(
                view["sql"], **{table: self.read(table) for table in view["reads"]}
            )
        df = self.table(name).read()
        return df.drop(*(column for column in df.columns if column.startswith("_")))

    def publish_views(self) -> None:
        """Register the current snapshot of every table as a temporary view with the same name."""
        for name in self.contents()["tables"]:
            self.read(name).createOrReplaceTempView(name)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return the stored result."""
        self.table(name).overwrite(df)
        return self.read(name)

    def write_all(self, **tables: DataFrame) -> None:
        """Overwrite several tables in one commit."""
        with self.transaction():
            run_concurrently(
                self.spark,
                *(
                    partial(self.table(name).overwrite, df)
                    for name, df in tables.items()
                ),
            )

    def define_view(self, name: str, sql: str, reads: Sequence[str]) -> None:
        """Save a view definition. `sql` references the tables listed in `reads` as `{name}` placeholders."""
        with self.transaction() as state:
            state["tables"][name] = {"view": {"sql": sql, "reads": list(reads)}}

    @contextmanager
    def transaction(self) -> Iterator[dict]:
        """Commit the block's writes atomically on exit, unless it raises. The block can read its own writes.

        Yields the store's state, whose `notes` can hold small JSON metadata values to include in the commit.
        A nested transaction joins the outer one, so concurrent writer threads must share an outer transaction.
        """
        if self._draft is not None:
            yield self._draft
            return
        self._draft = deepcopy(self.contents())
        version, base_state = self._committed
        try:
            yield self._draft
            patch = _create_merge_patch(
                base_state if (version + 1) % FULL_COMMIT_EVERY else {}, self._draft
            )
            self.folder.publish_text(_commit_path(version + 1), json.dumps(patch))
        finally:
            self._draft = None

    def contents(self) -> dict:
        """Return the `tables` and `notes` of the open transaction, or else the latest commit. No commit is read twice."""
        if self._draft is not None:
            return self._draft
        # Commit versions are contiguous, so an exponential search finds the latest in a few probes.
        (cached_version, state), latest_version, step = (
            self._committed,
            self._committed[0],
            1,
        )
        while step:
            commit_exists = self.folder.exists(_commit_path(latest_version + step))
            latest_version, step = (
                (latest_version + step, step * 2)
                if commit_exists
                else (latest_version, step // 2)
            )
        for version in range(
            max(
                cached_version + 1, latest_version - latest_version % FULL_COMMIT_EVERY
            ),
            latest_version + 1,
        ):
            patch = json.loads(self.folder.read_text(_commit_path(version)))
            state = _apply_merge_patch(
                state if version % FULL_COMMIT_EVERY else {}, patch
            )
        self._committed = latest_version, state
        return state


class Table:
    """A table in a store, partitioned by an expression from `layouts`. All writers must use the same expression."""

    def __init__(self, store: Store, name: str, split_by: str | None = None):
        self.store = store
        self.name = name
        self.split_by = split_by
        self._part = f"coalesce(string({split_by or 'NULL'}), '{OPEN}') AS filed_under"

    def exists(self) -> bool:
        return self.name in self.store.contents()["tables"]

    def read(self, start_date: date | None = None) -> DataFrame:
        """Read the table, pruning partitions before `start_date`. The open partition sorts last, so it is always read."""
        return self.read_parts(
            part
            for part in self._entry()["parts"]
            if not start_date or part >= str(start_date)
        )

    def read_parts(self, parts: Iterable[str]) -> DataFrame:
        partition_dirs = self._entry()["parts"]
        return self._read(
            [directory for part in parts for directory in partition_dirs.get(part, [])]
        )

    def part_bytes(self, part: str) -> int:
        return sum(
            self.store.folder.size(f"{self.name}/{directory}")
            for directory in self._entry()["parts"].get(part, [])
        )

    def beside(self, df: DataFrame) -> DataFrame:
        """Read the partitions that the rows of `df` map to."""
        return self.read_parts(
            part for (part,) in df.selectExpr(self._part).distinct().collect()
        )

    def overwrite(self, df: DataFrame) -> None:
        with self.store.transaction() as state:
            parts = {
                part: [directory] for part, directory in self._write(df, _WHOLE).items()
            }
            state["tables"][self.name] = {
                "schema": df.schema.toDDL(),
                "split_by": self.split_by,
                "parts": parts,
            }

    def append(self, df: DataFrame, in_place_of: Sequence[str] = ()) -> None:
        """Append rows, replacing any partitions listed in `in_place_of`."""
        if not self.exists():
            self.overwrite(df)
            return
        with self.store.transaction():
            metadata = self._entry()
            if metadata.get("split_by") != self.split_by:
                raise ValueError(
                    f"Table {self.name} is split by {metadata.get('split_by')}, not by {self.split_by}"
                )
            parts = {
                part: dirs
                for part, dirs in metadata["parts"].items()
                if part not in in_place_of
            }
            for part, new_dir in self._write(df, _APPENDED).items():
                parts[part] = dirs = [*parts.get(part, []), new_dir]
                while (
                    len(recent_dirs := dirs[-APPENDS_PER_COMPACTION:])
                    == APPENDS_PER_COMPACTION
                ):
                    if recent_dirs[0][0] != recent_dirs[-1][0]:
                        break
                    dirs[-len(recent_dirs) :] = self._write(
                        self._read(recent_dirs), int(recent_dirs[0][0]) + 1
                    ).values()
            metadata["parts"] = parts

    def replace(
        self, old_df: DataFrame, new_df: DataFrame, keys: Sequence[str] | None = None
    ) -> DataFrame:
        """Replace the stored rows `old_df` with `new_df`, and return their diff from `diff_rows`.

        New rows are appended, and only partitions with deleted rows are rewritten. The table must
        be unique on `keys`, which defaults to all columns.
        """
        diff_df = materialize(diff_rows(new_df, old_df))
        if (
            partition_changes := diff_df.selectExpr(self._part, "surplus < 0")
            .distinct()
            .collect()
        ):
            output_df = diff_df.where("surplus > 0").drop("surplus")
            if stale_partitions := [
                part for part, has_deletes in partition_changes if has_deletes
            ]:
                deleted_keys_df = diff_df.where("surplus < 0").select(
                    *(keys or old_df.columns)
                )
                output_df = output_df.unionByName(
                    filter_by_keys(
                        self.read_parts(stale_partitions), deleted_keys_df, "left_anti"
                    )
                )
            self.append(output_df, in_place_of=stale_partitions)
        return diff_df

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert `df` by `keys`, matching across all partitions, and return the updated table."""
        if self.exists():
            df = materialize(df)
            self.replace(filter_by_keys(self.read(), df.select(*keys)), df, keys)
        else:
            self.overwrite(df)
        return self.read()

    def drop(self) -> None:
        """Remove the table from the store's metadata without deleting its files."""
        with self.store.transaction() as state:
            state["tables"].pop(self.name, None)

    def unused_folders(self) -> list[str]:
        """List directories the table no longer references, for cleanup under the site's retention policy."""
        parts = self._entry()["parts"] if self.exists() else {}
        referenced_dirs = {
            directory.split("/")[0] for dirs in parts.values() for directory in dirs
        }
        return [
            self._path(directory)
            for directory in self.store.folder.names(self.name)
            if directory not in referenced_dirs
        ]

    def _entry(self) -> dict:
        if not (metadata := self.store.contents()["tables"].get(self.name)):
            raise FileNotFoundError(f"No table {self.name} in {self.store.folder.path}")
        return metadata

    def _path(self, directory: str) -> str:
        return f"{self.store.folder.path}/{self.name}/{directory}"

    def _read(self, dirs: Iterable[str]) -> DataFrame:
        return self.store.spark.read.schema(self._entry()["schema"]).parquet(
            *map(self._path, dirs)
        )

    def _write(self, df: DataFrame, size_tier: int) -> dict[str, str]:
        """Write `df` to a new directory and return the relative path of each partition."""
        directory = f"{size_tier}-{uuid.uuid4().hex}"
        if not self.split_by:
            df.write.parquet(self._path(directory))
            return {OPEN: directory}
        # Rebalancing writes one file per small partition and splits large ones; sorting enables data skipping.
        partitioned_df = df.selectExpr("*", self._part).hint("rebalance", "filed_under")
        partitioned_df = partitioned_df.sortWithinPartitions(
            "filed_under", "machine" if "machine" in df.columns else df.columns[0]
        )
        partitioned_df.write.partitionBy("filed_under").parquet(self._path(directory))
        return {
            name.partition("=")[2]: f"{directory}/{name}"
            for name in self.store.folder.names(f"{self.name}/{directory}")
        }


def _commit_path(version: int) -> str:
    return f"_commits/{version:010d}.json"


def _create_merge_patch(old: object, new: object) -> object:
    """Return the JSON merge patch (RFC 7386) that transforms `old` into `new`."""
    if not (isinstance(old, dict) and isinstance(new, dict)):
        return new
    return {
        key: _create_merge_patch(old.get(key), new.get(key))
        for key in old | new
        if old.get(key) != new.get(key)
    }


def _apply_merge_patch(target: object, patch: object) -> object:
    if not (isinstance(target, dict) and isinstance(patch, dict)):
        return patch
    merged = target | {
        key: _apply_merge_patch(target.get(key), value) for key, value in patch.items()
    }
    return {key: value for key, value in merged.items() if value is not None}
