"""Resample sources to target weights using entropy balancing, implemented entirely in Spark SQL.

Entropy balancing finds the per-document sampling rates that meet each source's token target while staying
closest to 1 in relative entropy (Hainmueller, "Entropy Balancing for Causal Effects", 2012). The rates are
`min(exp(tilt * size), max_repeats)`, with one Lagrange multiplier `tilt` per source. Newton's method solves
the convex dual for the multipliers, using one aggregation over the document size histogram per step.
The rates are then rounded to integer copy counts.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
)

from linelytics.functions.sql import to_columns, literal
from linelytics.llm.corpus import unique_column_name, with_struct_fields
from linelytics.llm.workspace import Workspace, broadcast_if_small
from linelytics.session import materialize

MAX_NEWTON_STEPS = 80
RELATIVE_TOLERANCE = 1e-5
# Target stratum size, raised to the square root of the source's document count if that is larger.
# Only one stratum per source is rounded document by document.
DOCUMENTS_PER_STRATUM = 256
BROADCAST_SOURCES = 2_000


@dataclass(frozen=True)
class MixConfig:
    """Mixing settings, including the token budget as a fraction of the corpus and the maximum copies per document.

    Rates are exponentially tilted by `size ** length_power`. At 1, entropy is measured over documents, so
    targets are met by changing as few as possible and long documents change most. At 0, it is measured
    over tokens and all documents in a source get the same rate.
    """

    budget_share: float = 1.0
    max_repeats: int = 3
    length_power: float = 1.0
    seed: int = 0


def mix_sources(
    docs: DataFrame, weights: DataFrame, size: Column, config: MixConfig = MixConfig()
) -> DataFrame:
    """Add per-document `size`, `rate` and `copies` columns and per-source `source_size` and `target` columns.

    `weights` has columns `(source, weight)` and `size` is a document's token count. The budget is
    allocated by weight, capped at `max_repeats` times each source's size, and any excess is redistributed
    to the other sources. A source's sampled token count differs from its target by at most half its
    largest document, and usually by only a few tokens. Results are deterministic regardless of partitioning.

    A null source is treated as a regular source. Sources without a positive weight get no copies, nor do
    documents with a zero or null size. Rows with a duplicate or null id are rounded independently, keyed
    by their position in a materialized copy of `docs`; results are then reproducible only with the same
    partitioning. Existing columns with the output names are overwritten. Empty input produces an empty result.
    """
    sized = docs.withColumn("size", coalesce(size.cast("bigint"), lit(0)))
    with Workspace(docs.sparkSession) as workspace:
        id_col = "doc_id"
        doc_sizes = workspace.store(
            sized.selectExpr("struct(source) AS key", "doc_id", "size")
        )
        if not doc_sizes.groupBy("doc_id").count().where("count > 1").isEmpty():
            id_col = unique_column_name(sized, "row_no")
            sized = materialize(sized.withColumn(id_col, monotonically_increasing_id()))
            doc_sizes = workspace.store(
                sized.selectExpr("struct(source) AS key", f"{id_col} AS doc_id", "size")
            )
        histogram = workspace.store(
            doc_sizes.groupBy("key", "size").agg(*to_columns("sum(size) AS tokens"))
        )
        tilts = _solve_dual(
            histogram,
            workspace.store(_allocate_budget(histogram, weights, config)),
            config,
            workspace,
        )
        plans = materialize(_plan_rounding(doc_sizes, tilts, config, workspace))

    plan_col = unique_column_name(sized, "plan")
    plan_structs = broadcast_if_small(
        plans.selectExpr(f"struct(*) AS {plan_col}"), BROADCAST_SOURCES
    )
    exprs = _SamplingExprs(config, f"{plan_col}.", id_col)
    result_expr = f"struct({plan_col}.source_size, {plan_col}.target, {exprs.rate} AS rate, {exprs.copies} AS copies)"
    return with_struct_fields(
        sized.join(plan_structs, expr(f"source <=> {plan_col}.key.source")),
        expr(result_expr),
    ).drop(plan_col)


def resample_sources(
    docs: DataFrame, weights: DataFrame, size: Column, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return each row of `docs` unchanged, repeated according to the `copies` computed by `mix_sources`."""
    packed = docs.select(
        "doc_id", "source", size.alias("size"), struct("*").alias("row")
    )
    mixed = mix_sources(packed, weights, col("size"), config)
    return mixed.selectExpr("row", "explode(array_repeat(0, copies))").select("row.*")


class _SamplingExprs:
    """SQL expressions for sampling a document, based on its `id_col`, its `size` and its source's plan fields."""

    def __init__(
        self, config: MixConfig, plan_prefix: str = "", id_col: str = "doc_id"
    ):
        self.lever = f"pow(size, {literal(float(config.length_power))})"
        self.rate = f"""CASE
            WHEN size <= 0 OR {plan_prefix}target <= 0 THEN 0D
            WHEN {plan_prefix}target >= {config.max_repeats} * {plan_prefix}source_size THEN {config.max_repeats}D
            ELSE least(exp({plan_prefix}tilt * {self.lever}), {config.max_repeats}D) END"""
        # Pareto order sampling: P(priority < 1/2) equals the fractional part of the document's rate.
        uniform_draw = f"((shiftrightunsigned(xxhash64({id_col}, size, {config.seed}), 12) + 0.5D) / {2**52})"
        self.priority = f"(1 / (1 + ({self.rate} % 1) / (1 - {self.rate} % 1) * (1 / {uniform_draw} - 1)))"
        self.stratum = f"floor({self.priority} * {plan_prefix}strata)"
        self.can_round_up = f"({self.rate} % 1 > 0)"
        is_selected = f"""CASE signum({self.stratum} - {plan_prefix}last_stratum)
            WHEN -1 THEN true WHEN 0 THEN array_contains({plan_prefix}picked, {self.priority}) ELSE false END"""
        self.copies = f"CAST(floor({self.rate}) + IF({self.can_round_up} AND {is_selected}, 1, 0) AS int)"


def _allocate_budget(
    histogram: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute source sizes and token targets by water-filling: scale weights until the capped targets fill the budget."""
    sizes = histogram.groupBy("key").agg(
        *to_columns(
            "sum(tokens) AS source_size",
            "coalesce(sum(try_divide(tokens, size)), 1) AS documents",
        )
    )
    positive_weights = weights.where("weight > 0").groupBy(
        struct("source").alias("key")
    )
    sources = sizes.join(
        positive_weights.agg(*to_columns("CAST(sum(weight) AS double) AS weight")),
        "key",
        "left",
    )
    cap = f"IF(weight IS NULL, 0, {config.max_repeats} * source_size)"
    preceding_window = f"(ORDER BY {cap} / weight, key ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    budget = f"{literal(float(config.budget_share))} * sum(source_size) OVER ()"
    remaining_budget = f"{budget} - coalesce(sum({cap}) OVER {preceding_window}, 0)"
    remaining_weight = f"sum(weight) OVER (ORDER BY {cap} / weight DESC, key DESC)"
    levels = sources.selectExpr(
        "*", f"({remaining_budget}) / {remaining_weight} AS level"
    )
    return levels.selectExpr(
        "key",
        "source_size",
        f"least({cap}, weight * max(level) OVER ()) AS target",
        f"ceil(least(documents / {DOCUMENTS_PER_STRATUM}, sqrt(documents))) AS strata",
    )


def _solve_dual(
    histogram: DataFrame, targets: DataFrame, config: MixConfig, workspace: Workspace
) -> DataFrame:
    """Solve for each source's `tilt` and add it to `targets`.

    The dual's gradient is the expected token count minus the target, and its Hessian is diagonal. Newton
    steps are taken on the log of the constraint, which is nearly linear in the tilt. A step that
    leaves the bracketing interval falls back to bisection.
    """
    exprs = _SamplingExprs(config)
    bounds = (
        "least(ln(try_divide(target, source_size)), 0D) AS low",
        f"{literal(math.log(config.max_repeats))} AS high",
    )
    state = targets.selectExpr("*", "0D AS tilt", *bounds)
    maybe_broadcast = (
        broadcast if targets.count() <= BROADCAST_SOURCES else lambda df: df
    )
    for _ in range(MAX_NEWTON_STEPS):
        with_rates = histogram.join(maybe_broadcast(state), "key").selectExpr(
            "*", f"{exprs.rate} AS rate"
        )
        moments = with_rates.groupBy(*state.columns).agg(
            *to_columns(
                "sum(tokens * rate) AS expected",
                f"sum(IF(rate < {config.max_repeats}, tokens * rate * {exprs.lever}, 0)) AS curvature",
            )
        )
        evaluated = workspace.store(
            moments.selectExpr(
                "*",
                f"abs(expected - target) <= {literal(RELATIVE_TOLERANCE)} * target AS solved",
            )
        )
        if evaluated.where("NOT solved").isEmpty():
            return evaluated.select(*targets.columns, "tilt")
        state = _newton_step(evaluated).select(*state.columns)
    raise ArithmeticError(
        f"The sources' rates did not converge in {MAX_NEWTON_STEPS} steps"
    )


def _newton_step(evaluated: DataFrame) -> DataFrame:
    bracketed = evaluated.withColumns(
        {
            "low": expr("IF(expected < target, tilt, low)"),
            "high": expr("IF(expected > target, tilt, high)"),
            "newton": expr(
                "tilt + ln(try_divide(target, expected)) * try_divide(expected, curvature)"
            ),
        }
    )
    next_tilt = "CASE WHEN solved THEN tilt WHEN newton BETWEEN low AND high THEN newton ELSE (low + high) / 2 END"
    return bracketed.withColumn("tilt", expr(next_tilt))


def _plan_rounding(
    doc_sizes: DataFrame, tilts: DataFrame, config: MixConfig, workspace: Workspace
) -> DataFrame:
    """Add the rounding plan to `tilts`: round up all documents before `last_stratum` and those `picked` within it.

    Documents are rounded up in priority order until the target is reached. Running totals are computed
    over priority strata to avoid skew from sending all of a large source's documents to one task.
    """
    exprs = _SamplingExprs(config)
    prioritized = doc_sizes.join(
        broadcast_if_small(tilts, BROADCAST_SOURCES), "key"
    ).selectExpr(
        "key",
        "target",
        f"{exprs.priority} AS priority",
        f"{exprs.stratum} AS stratum",
        f"size * floor({exprs.rate}) AS certain",
        f"IF({exprs.can_round_up}, size, 0) AS optional",
        f"bigint(ceil(size * ({exprs.rate} % 1))) AS likely",
    )
    strata = prioritized.groupBy("key", "target", "stratum").agg(
        *to_columns("sum(certain) AS certain", "sum(optional) AS optional")
    )
    rounded_up_before = (
        "sum(optional) OVER (PARTITION BY key ORDER BY stratum) - optional"
    )
    allocated_before = f"sum(certain) OVER (PARTITION BY key) + {rounded_up_before}"
    under_target = strata.selectExpr(
        "key", "stratum", f"target - ({allocated_before}) AS room"
    ).where("room > 0")
    last_strata = workspace.store(
        under_target.groupBy("key").agg(
            *to_columns("max(stratum) AS stratum", "min(room) AS room")
        )
    )

    boundary_docs = prioritized.where("optional > 0").join(
        broadcast_if_small(last_strata, BROADCAST_SOURCES), ["key", "stratum"]
    )
    cutoffs = last_strata.selectExpr("key", "stratum AS last_stratum")
    return tilts.join(cutoffs, "key", "left").join(
        _fill_remaining_budget(boundary_docs), "key", "left"
    )


def _fill_remaining_budget(boundary_docs: DataFrame) -> DataFrame:
    """Greedily select documents from each source's last stratum, largest first so that small ones close the gap.

    A document is selected if at least half of it fits after reserving the tokens expected from smaller ones.
    """
    candidates = boundary_docs.groupBy("key", "room", "priority").agg(
        *to_columns("sum(optional) AS tokens", "sum(likely) AS likely")
    )
    running_window = "OVER (PARTITION BY key ORDER BY tokens, priority)"
    reserved_share = f"room * (sum(likely) {running_window} - likely) / sum(likely) OVER (PARTITION BY key)"
    candidates = candidates.selectExpr(
        "*",
        f"least({reserved_share}, sum(tokens) {running_window} - tokens) AS reserved",
    )
    selection_expr = """aggregate(
        sort_array(collect_list(struct(tokens, priority, reserved)), false),
        named_struct('free', room, 'picked', CAST(array() AS array<double>)),
        (state, offer) -> IF(
            state.free - offer.reserved >= offer.tokens / 2,
            named_struct('free', state.free - offer.tokens, 'picked', array_append(state.picked, offer.priority)),
            state)
    ).picked AS picked"""
    return candidates.groupBy("key", "room").agg(expr(selection_expr)).drop("room")
