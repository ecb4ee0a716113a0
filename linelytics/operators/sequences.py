"""Cumulative window functions over ordered groups, with skew handling for hot groups.

A window sends each group to a single task, which becomes a straggler when one machine writes a
third of the log. A `Sequencer` first estimates group sizes. If no group is hot, `scan` is a plain
window. Otherwise, hot groups are split into slices at quantiles of the ordering columns, each slice
is aggregated to one row, and the running value over the preceding slices is prepended to each slice
as a seed row. The window then runs per slice and produces exactly the same values as an unsliced one.
"""

import logging
import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame

from linelytics.functions.sql import to_columns, is_in
from linelytics.operators.rows import union_by_name
from linelytics.session import materialize

log = logging.getLogger(__name__)

# A group is hot if it has at least MIN_HOT_ROWS rows and fills half of an average shuffle partition.
# This session setting overrides both conditions with an absolute row count threshold.
HOT_ROWS_SETTING = "spark.linelytics.hotGroupRows"
MIN_HOT_ROWS = 100_000
SLICE_COLUMN = "_slice"

# Group sizes are estimated from a sample in which the smallest hot group has this many rows.
SAMPLED_ROWS = 1000
# These limits per shuffle partition also cap how much data `fit` collects to the driver.
HOT_GROUPS_PER_PARTITION = 2
SLICES_PER_PARTITION = 4
# Minimum slice size, as a fraction of the hot group threshold.
MIN_SLICE_SHARE = 0.1
# Target number of rows per task in a `bounded` scan.
ROWS_PER_TASK = 500_000

_FRAME_TO_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_FRAME_TO_PREVIOUS_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class Running:
    """A cumulative window function applied to the SQL expression `value`."""

    function: str
    value: str
    frame: str = _FRAME_TO_CURRENT_ROW

    @property
    def before(self) -> "Running":
        """Return a copy whose window frame excludes the current row."""
        return replace(self, frame=_FRAME_TO_PREVIOUS_ROW)

    def over(self, window_spec: str) -> str:
        if self.function == "lag":
            return f"lag({self.value}) OVER ({window_spec})"
        ignore_nulls = " IGNORE NULLS" if self.function == "last" else ""
        return f"{self.function}({self.value}){ignore_nulls} OVER ({window_spec} {self.frame})"

    def summary(self, latest_by_func: str, position: str) -> str:
        """Return the aggregate expression that reduces a slice to a single value."""
        if self.function == "lag":
            return f"{latest_by_func}({self.value}, {position})"
        if self.function == "last":
            return f"{latest_by_func}({self.value}, {position}) FILTER (WHERE {self.value} IS NOT NULL)"
        return f"{self.function}({self.value})"


def lag_value(value: str) -> Running:
    """Return the previous row's value, even if it is null."""
    return Running("lag", value)


def last(value: str) -> Running:
    """Return the most recent non-null value."""
    return Running("last", value)


def running_sum(value: str) -> Running:
    return Running("sum", value)


def running_max(value: str) -> Running:
    return Running("max", value)


def lowest(value: str) -> Running:
    return Running("min", value)


@dataclass(frozen=True)
class Sequencer:
    """A window's partition keys and ordering, plus the split points for its hot groups.

    The ordering columns must be non-null, and the first two must be numeric or timestamps. Hot groups
    and split points only affect performance, so a sequencer can be reused on any DataFrame with these columns.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    hot: str | None = None
    cuts: tuple[float, ...] = ()
    # Split points with more tied rows than fit in one slice, and secondary splits on the second ordering column.
    crowded: tuple[float, ...] = ()
    tie_cuts: tuple[float, ...] = ()
    descending: bool = False
    # Estimated input row count, and the maximum average number of rows per task.
    measured_rows: int = 0
    rows_per_task: int | None = None

    @classmethod
    def fit(
        cls,
        keys: Sequence[str],
        order: Sequence[str],
        *tables: DataFrame,
        keep_sample: bool = False,
    ) -> "Sequencer":
        """Detect hot groups in the union of `tables` and compute split points that distribute their rows evenly.

        With `keep_sample`, the sample is materialized so that computing the split points does not rescan the tables.
        """
        conf = tables[0].sparkSession.conf
        num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
        hot_rows_override = conf.get(HOT_ROWS_SETTING, None)
        min_hot_rows = int(hot_rows_override or MIN_HOT_ROWS)
        sample_threshold = min(SAMPLED_ROWS, min_hot_rows)

        group_hash = f"xxhash64({', '.join(keys)})"
        projected_dfs = (
            df.selectExpr(
                f"{group_hash} AS grp",
                f"double({order[0]}) AS position",
                f"{_tie_breaker(order, df)} AS tie",
            )
            for df in tables
        )
        sample_df = union_by_name(
            *(
                df.sample(sample_threshold / min_hot_rows, seed=0)
                for df in projected_dfs
            )
        )
        if keep_sample:
            sample_df = materialize(sample_df)
        hot_sizes, sample_size = _find_hot_groups(
            sample_df,
            sample_threshold,
            HOT_GROUPS_PER_PARTITION * num_partitions,
            relative=not hot_rows_override,
        )
        unsliced = cls(
            tuple(keys),
            tuple(order),
            measured_rows=sample_size * min_hot_rows // sample_threshold,
        )
        if not hot_sizes:
            return unsliced

        num_slices = min(
            SLICES_PER_PARTITION * num_partitions,
            int(sum(hot_sizes.values()) / sample_threshold / MIN_SLICE_SHARE),
        )
        probabilities = [i / num_slices for i in range(1, num_slices)]
        hot_sample_df = sample_df.where(is_in("grp", hot_sizes))
        cut_counts = Counter(
            hot_sample_df.approxQuantile("position", probabilities, 0.25 / num_slices)
        )
        repeated_cuts = tuple(cut for cut, count in cut_counts.items() if count > 1)
        tied_df = hot_sample_df.where(is_in("position", repeated_cuts))
        tie_cuts = (
            sorted(set(tied_df.approxQuantile("tie", probabilities, 0.25 / num_slices)))
            if repeated_cuts
            else ()
        )
        log.info(
            "Cutting %d hot groups of %s into %d slices",
            len(hot_sizes),
            ", ".join(keys),
            len(cut_counts) + 1,
        )
        hot_predicate = is_in(group_hash, hot_sizes)
        return replace(
            unsliced,
            hot=hot_predicate,
            cuts=tuple(sorted(cut_counts)),
            crowded=repeated_cuts,
            tie_cuts=tuple(tie_cuts),
        )

    def within(self, *keys: str) -> "Sequencer":
        """Return a copy with additional partition keys."""
        return replace(self, keys=self.keys + keys)

    def then(self, *order: str) -> "Sequencer":
        """Return a copy with additional ordering columns as tie-breakers."""
        return replace(self, order=self.order + order)

    def backwards(self) -> "Sequencer":
        """Reverse the sort order, so that `last` returns the next non-null value."""
        return replace(self, descending=not self.descending)

    def bounded(self) -> "Sequencer":
        """Scale the task count with the estimated row count to keep each task's sort bounded.

        By default, Spark uses at most the session's shuffle partitions and coalesces them by
        compressed size, which greatly underestimates the memory needed by wide, sparse rows.
        """
        return replace(self, rows_per_task=ROWS_PER_TASK)

    def settle(self, df: DataFrame) -> tuple[DataFrame, "Sequencer"]:
        """Materialize a subset of the fitted rows and return it with a sequencer, refitted if there were hot groups."""
        df = materialize(df)
        return df, Sequencer.fit(self.keys, self.order, df) if self.cuts else self

    def narrow(self, df: DataFrame) -> tuple[DataFrame, "Sequencer"]:
        """Call `settle` only if there are hot groups, since each sliced scan reads its input twice."""
        return self.settle(df) if self.cuts else (df, self)

    def thin_copies(self, df: DataFrame) -> DataFrame:
        """Deduplicate rows before the window's shuffle if duplicates could overload a single slice.

        Use only where duplicates do not affect the result. Keeping a few is cheaper than an extra shuffle.
        """
        return df.distinct() if self.crowded else df

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add the slice number, which increases with the ordering in hot groups and is 0 in all others."""
        bucketed_df = _with_bucket(df, self.order[0], self.cuts, "_bucket")
        slice_expr = "_bucket"
        if self.tie_cuts:
            # Buckets include their lower bound, so rows tied at a split point must precede the rest of the bucket.
            num_tie_buckets = len(self.tie_cuts) + 1
            is_tied = is_in(f"double({self.order[0]})", self.crowded)
            bucketed_df = _with_bucket(
                bucketed_df, self.order[1], self.tie_cuts, "_tie_bucket"
            )
            slice_expr = f"_bucket * {num_tie_buckets + 1} + IF({is_tied}, _tie_bucket, {num_tie_buckets})"
        return bucketed_df.selectExpr(
            *df.columns, f"IF({self.hot}, bigint({slice_expr}), 0) AS {SLICE_COLUMN}"
        )

    def scan(self, df: DataFrame, **columns: Running) -> DataFrame:
        """Add each running value to `df` as a new column."""
        if not self.cuts:
            df, window_spec = self._dealt(df, self.keys), self._window(
                self.keys, self.order
            )
            return df.selectExpr(
                "*",
                *(
                    f"{running.over(window_spec)} AS {name}"
                    for name, running in columns.items()
                ),
            )

        sliced_df = self.sliced(df).selectExpr(
            "*", *(f"{running.value} AS {name}" for name, running in columns.items())
        )
        aliased_columns = {
            name: replace(running, value=name) for name, running in columns.items()
        }
        window_spec = self._window((*self.keys, SLICE_COLUMN), self.order)
        seeded_df = sliced_df.unionByName(
            self._seeds(sliced_df, aliased_columns), allowMissingColumns=True
        )
        return (
            self._dealt(seeded_df, (*self.keys, SLICE_COLUMN))
            .selectExpr(
                *df.columns,
                *(
                    f"{running.over(window_spec)} AS {name}"
                    for name, running in aliased_columns.items()
                ),
            )
            .where(f"{self.order[0]} IS NOT NULL")
        )

    def _dealt(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition by `keys` if `rows_per_task` requires more tasks than Spark would keep after coalescing."""
        if not self.rows_per_task:
            return df
        spark = df.sparkSession
        num_tasks = math.ceil(self.measured_rows / self.rows_per_task)
        min_partitions = min(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            spark.sparkContext.defaultParallelism,
        )
        return df.repartition(num_tasks, *keys) if num_tasks > min_partitions else df

    def _seeds(self, sliced_df: DataFrame, columns: dict[str, Running]) -> DataFrame:
        """Build one seed row per slice of a hot group, holding the running values over all preceding slices."""
        latest_by_func = "min_by" if self.descending else "max_by"
        position = f"struct({', '.join(self.order)})"
        agg_exprs = (
            f"{running.summary(latest_by_func, position)} AS {name}"
            for name, running in columns.items()
        )
        cross_slice_window = self._window(self.keys, (SLICE_COLUMN,))
        seed_exprs = (
            f"{running.before.over(cross_slice_window)} AS {name}"
            for name, running in columns.items()
        )
        slice_aggs_df = (
            sliced_df.where(self.hot)
            .groupBy(*self.keys, SLICE_COLUMN)
            .agg(*to_columns(*agg_exprs))
        )
        return materialize(
            slice_aggs_df.selectExpr(*self.keys, SLICE_COLUMN, *seed_exprs)
        )

    def _window(self, keys: Sequence[str], order: Sequence[str]) -> str:
        # Seed rows have null ordering columns and must sort first in both directions.
        direction = "DESC NULLS FIRST" if self.descending else "ASC NULLS FIRST"
        return f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(f'{column} {direction}' for column in order)}"


def hot_keys(counts_df: DataFrame, key: str) -> tuple[list, int]:
    """Return the hot values of a non-null key and the total row count, using a precomputed `row_count` column."""
    conf = counts_df.sparkSession.conf
    hot_rows_override = conf.get(HOT_ROWS_SETTING, None)
    limit = HOT_GROUPS_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions"))
    totals_df = counts_df.rollup(key).agg(*to_columns("sum(row_count) AS size"))
    candidates_df = totals_df.where(f"size >= {int(hot_rows_override or MIN_HOT_ROWS)}")
    sizes = dict(candidates_df.orderBy("size", ascending=False).take(limit + 1))
    total_rows = sizes.pop(None, 0)
    return [
        value
        for value, size in sizes.items()
        if hot_rows_override or size * limit >= total_rows
    ], total_rows


def _tie_breaker(order: Sequence[str], df: DataFrame) -> str:
    return (
        f"double({order[1]})"
        if len(order) > 1 and order[1] in df.columns
        else "double(NULL)"
    )


def _with_bucket(
    df: DataFrame, input_col: str, cuts: Sequence[float], output_col: str
) -> DataFrame:
    bucketizer = Bucketizer(
        splits=[-math.inf, *cuts, math.inf], inputCol="_position", outputCol=output_col
    )
    return bucketizer.transform(
        df.selectExpr("*", f"double({input_col}) AS _position")
    ).drop("_position")


def _find_hot_groups(
    sample_df: DataFrame, threshold: int, limit: int, relative: bool
) -> tuple[dict[int, int], int]:
    """Return the sizes of the `limit` largest groups with at least `threshold` rows, and the total sample size.

    With `relative`, a group must also hold at least 1/`limit` of all rows. The total is 0 if it is below `threshold`.
    """
    counts_df = sample_df.rollup("grp").count().where(f"count >= {threshold}")
    sizes = dict(counts_df.orderBy("count", ascending=False).take(limit + 1))
    total_rows = sizes.pop(None, 0)
    return {
        group: size
        for group, size in sizes.items()
        if not relative or size * limit >= total_rows
    }, total_rows
