"""The plant's source tables with job corrections applied as an overlay. The source is never modified."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from linelytics.operators.rows import (
    Keys,
    diff_rows,
    filter_by_keys,
    merge,
    union_by_name,
)
from linelytics.session import run_concurrently, materialize
from linelytics.sources.layouts import hash_partition
from linelytics.sources.schemas import declared_columns
from linelytics.sources.source import FILE_VERSION_COLUMN, Source
from linelytics.sources.store import Store


@dataclass(frozen=True)
class CorrectionSpec:
    """A table's primary key, its correctable columns, and the table that stores its corrections."""

    key: str
    columns: tuple[str, ...]
    kept_in: str


REMOVALS_TABLE = "segment_removals"
# A removal applies only while the source segment still matches it on these columns.
REMOVED_SEGMENT_COLUMNS = (
    "segment_id",
    "batch_id",
    "in_feed_seg",
    "out_feed_seg",
    "reset_time",
)
_COUNTER_COLUMNS = ("in_feed_mc", "out_feed_mc")
_TRACKER_COLUMNS = (
    "start_time",
    "end_time",
    "end_time_cip",
    *_COUNTER_COLUMNS,
    "scanned_briks",
    "last_updated",
)
CORRECTION_SPECS = {
    "batch_records": CorrectionSpec(
        "batch_id",
        (*_COUNTER_COLUMNS, "in_feed_de_mc", "sampling_waste"),
        "batch_corrections",
    ),
    "tracker_records": CorrectionSpec(
        "run_key", _TRACKER_COLUMNS, "tracker_corrections"
    ),
    "segment_records": CorrectionSpec("segment_id", (), REMOVALS_TABLE),
}


class CorrectedSource(Source):
    """A source that applies the corrections stored in `output_dir` to the current source data.

    Only corrections carry over between runs, each with the source value it replaced. New source
    rows are therefore always visible, and a later change to a source value takes precedence over its
    correction. For downstream readers, each save also publishes the full corrected table under its
    original name, as a view over a snapshot of the source. The snapshot is synced incrementally by
    file, so a save reads the 200 batch columns only from new files.
    """

    def __init__(self, spark: SparkSession, source_dir: str, output_dir: str | None):
        super().__init__(spark, source_dir)
        self.store = Store(spark, output_dir)

    def uncorrected(self, table: str) -> DataFrame:
        return super().read(table)

    def read(self, table: str) -> DataFrame:
        df = self.uncorrected(table)
        if (
            table not in CORRECTION_SPECS
            or not self.store.table(
                corrections_name := CORRECTION_SPECS[table].kept_in
            ).exists()
        ):
            return df
        return self.spark.sql(
            _overlay_sql(table, "source"),
            source=df,
            **{corrections_name: self.store.read(corrections_name)},
        )

    def save_updates(self, table: str, updates_df: DataFrame) -> None:
        """Save `updates_df` as corrections. It must contain the table's key and a subset of the correctable columns."""
        spec = CORRECTION_SPECS[table]
        key = spec.key
        columns = spec.columns
        corrections_table = self.store.table(spec.kept_in)
        existing_dfs = [corrections_table.read()] if corrections_table.exists() else []
        affected_keys_df = union_by_name(
            *(changes_df.select(key) for changes_df in (updates_df, *existing_dfs))
        )
        df = self.uncorrected(table).selectExpr(
            key, *columns, *(f"{name} AS source_{name}" for name in columns)
        )
        df = df.join(affected_keys_df, key, "left_semi")
        for changes_df in existing_dfs:
            df = merge(
                df,
                changes_df,
                [key],
                {name: _corrected_value_expr(name, name) for name in columns},
            ).drop("merged")
        df = merge(
            df,
            updates_df,
            [key],
            {name: f"change.{name}" for name in columns if name in updates_df.columns},
        )
        corrections_df = df.drop("merged").where(
            " OR ".join(f"{name} IS DISTINCT FROM source_{name}" for name in columns)
        )
        with self.store.transaction():
            run_concurrently(
                self.spark,
                lambda: corrections_table.overwrite(corrections_df),
                lambda: self._publish(table),
            )

    def save_removals(self, removals_df: DataFrame) -> None:
        """Upsert segments into the removals table, including any additional audit columns."""
        with self.store.transaction():
            self.store.table(REMOVALS_TABLE).upsert(removals_df, ["segment_id"])
            self._publish("segment_records")

    def _publish(self, table: str) -> None:
        snapshot_name = f"{table}_uncorrected"
        if self.is_database:
            self.store.table(snapshot_name).overwrite(self.uncorrected(table))
        else:
            self._follow_files(table, snapshot_name)
        self.store.define_view(
            table,
            _overlay_sql(table, snapshot_name),
            [snapshot_name, CORRECTION_SPECS[table].kept_in],
        )

    def _follow_files(self, table: str, snapshot_name: str) -> None:
        """Sync the snapshot: add rows from new or modified source files and drop rows from stale file versions."""
        df = self.read_with_file_versions(table)
        partition_expr = hash_partition(self.spark, FILE_VERSION_COLUMN)
        versions_df = df.selectExpr(f"{FILE_VERSION_COLUMN} AS file").distinct()
        snapshot_table = self.store.table(snapshot_name, partition_expr)
        manifest_table = self.store.table(f"{table}_files")
        if not snapshot_table.exists():
            run_concurrently(
                self.spark,
                lambda: snapshot_table.overwrite(df),
                lambda: manifest_table.overwrite(versions_df),
            )
            return
        diff_df = materialize(
            diff_rows(versions_df, manifest_table.read()).withColumnRenamed(
                "file", FILE_VERSION_COLUMN
            )
        )
        if diff_df.isEmpty():
            return
        stale_files_df = diff_df.where("surplus < 0").select(FILE_VERSION_COLUMN)
        stale_partitions = [
            str(partition)
            for (partition,) in stale_files_df.selectExpr(partition_expr)
            .distinct()
            .collect()
        ]
        added_df = Keys.of(diff_df.where("surplus > 0"), FILE_VERSION_COLUMN).select(df)
        snapshot_table.append(
            added_df.unionByName(
                filter_by_keys(
                    snapshot_table.read_parts(stale_partitions),
                    stale_files_df,
                    "left_anti",
                )
            ),
            in_place_of=stale_partitions,
        )
        manifest_table.overwrite(versions_df)


def _corrected_value_expr(value_expr: str, column: str) -> str:
    return f"IF({value_expr} <=> change.source_{column}, change.{column}, {value_expr})"


def _overlay_sql(table: str, source_name: str) -> str:
    """Build the SQL for the corrected table, with `{name}` placeholders for the source and corrections tables."""
    spec = CORRECTION_SPECS[table]
    if spec.kept_in == REMOVALS_TABLE:
        join_condition = " AND ".join(
            f"stored.{name} <=> change.{name}" for name in REMOVED_SEGMENT_COLUMNS
        )
        return f"SELECT * FROM {{{source_name}}} stored LEFT ANTI JOIN {{{REMOVALS_TABLE}}} change ON {join_condition}"
    select_exprs = (
        (
            f"{_corrected_value_expr(f'stored.{name}', name)} AS {name}"
            if name in spec.columns
            else f"stored.{name}"
        )
        for name in declared_columns(table)
    )
    from_clause = f"{{{source_name}}} stored LEFT JOIN {{{spec.kept_in}}} change ON stored.{spec.key} = change.{spec.key}"
    return f"SELECT {', '.join(select_exprs)} FROM {from_clause}"


def open_source(
    spark: SparkSession, source_dir: str, corrections_dir: str | None
) -> Source:
    """Open the source tables, applying the corrections in the output directory `corrections_dir` if given."""
    return (
        CorrectedSource(spark, source_dir, corrections_dir)
        if corrections_dir
        else Source(spark, source_dir)
    )
