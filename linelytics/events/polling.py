"""Simplified event rules of the polling service, which samples each machine once per second.

Steps trigger only on entry, runs on CIP machines never end, and splices are counted at any step
with one shared cooldown per machine. Short pulses that fall between two polls are missed.
"""

from pyspark.sql import DataFrame

from linelytics.config import PLANT, Plant
from linelytics.events import lifecycle, ownership, strips
from linelytics.events.updates import (
    MIN_SEQ,
    build_machine_sequencer,
    filter_valid_rows,
    with_normalized_machine_names,
    deduplicate_with_lag,
)
from linelytics.functions.machines import (
    MOTOR_START,
    RUN_END,
    in_groups,
    is_polled,
    rises,
)
from linelytics.functions.sql import value_if, zero_fill_exprs
from linelytics.operators.cooldown import throttle
from linelytics.operators.rows import union_by_name
from linelytics.operators.sequences import Sequencer, running_max, lag_value
from linelytics.session import materialize


def sample_polls(updates: DataFrame, sequencer: Sequencer) -> DataFrame:
    """Downsample to the last update per machine and second."""
    with_next_second = (
        sequencer.backwards()
        .bounded()
        .scan(sequencer.thin_copies(updates), next_second=lag_value("unix_seconds(ts)"))
    )
    return with_next_second.where("unix_seconds(ts) IS DISTINCT FROM next_second").drop(
        "next_second"
    )


def detect_poll_events(
    updates: DataFrame, sequencer: Sequencer, plant: Plant
) -> DataFrame:
    """Return the polls with a run start, run end or splice pulse. A machine's first poll is only a baseline.

    `step` is null unless entering that step starts or ends a run.
    """
    lagged_polls = deduplicate_with_lag(
        sample_polls(updates, sequencer),
        sequencer,
        ("ts", "step", "end_roll", "strip_splice"),
    )
    is_lifecycle_step = (
        f"{MOTOR_START} OR ({RUN_END} AND NOT {in_groups(plant.cip_groups)})"
    )
    events = lagged_polls.where("prev_ts IS NOT NULL").selectExpr(
        "machine",
        "ts",
        "seq",
        f"IF(step IS DISTINCT FROM prev_step AND ({is_lifecycle_step}), step, NULL) AS step",
        "false AS final_cip",
        "infeed",
        "outfeed",
        "infeed_de",
        f"{rises('end_roll')} IS TRUE AS paper_pulse",
        f"{rises('strip_splice')} IS TRUE AS strip_pulse",
    )
    return events.where("step IS NOT NULL OR paper_pulse OR strip_pulse")


def assign_paper_pulses(
    events: DataFrame, batches: DataFrame, sequencer: Sequencer
) -> DataFrame:
    """Assign each end-roll pulse the highest unended batch id as its `run_id`."""
    pulses = ownership.with_batch_ids(events.where("paper_pulse"), batches, sequencer)
    return pulses.where("unended_id IS NOT NULL").selectExpr(
        "machine", "ts", "seq", "unended_id AS run_id"
    )


def assign_strip_pulses(
    events: DataFrame, runs: DataFrame, sequencer: Sequencer
) -> DataFrame:
    """Assign each strip pulse the highest unended strip run id as its `run_id`.

    Only the latest run can end, so a superseded run stays open indefinitely. Pulses fall back
    to it whenever the latest run has ended.
    """
    creation_events = runs.selectExpr(
        "machine",
        "created_at AS ts",
        f"{MIN_SEQ} AS seq",
        "struct(strip_id, end_time AS ts, end_seq AS seq) AS run",
    )
    timeline = union_by_name(
        events.where("strip_pulse").selectExpr("machine", "ts", "seq"), creation_events
    )
    timeline = sequencer.scan(
        timeline,
        newest=running_max("run"),
        never_ended=running_max(value_if("run.ts IS NULL", "run.strip_id")),
    )
    run_id_expr = (
        "IF((newest.ts, newest.seq) > (ts, seq), newest.strip_id, never_ended)"
    )
    pulses = timeline.where("run IS NULL").selectExpr(
        "machine", "ts", "seq", f"{run_id_expr} AS run_id"
    )
    return pulses.where("run_id IS NOT NULL")


def debounce_splices(
    pulses: DataFrame, sequencer: Sequencer, plant: Plant
) -> DataFrame:
    """Drop pulses within the splice cooldown. The cooldown is per machine, so it carries over into the next run."""
    return throttle(pulses, sequencer, plant.splice_cooldown_seconds)


def count_splices_per_run(splices: DataFrame) -> DataFrame:
    """Count the output of `debounce_splices` per run. Runs without splices are omitted."""
    return (
        splices.groupBy("run_id").count().withColumnRenamed("count", "splicing_count")
    )


def batch_table(batches: DataFrame, counts: DataFrame, *extras: str) -> DataFrame:
    """Join batch lifecycles with their splice counts. The poller does not track segments, so counters are uncorrected."""
    return batches.join(
        counts.withColumnRenamed("run_id", "batch_id"), "batch_id", "left"
    ).selectExpr(
        "batch_id",
        "machine",
        "start_time",
        "end_time",
        "raw_infeed AS in_feed_mc",
        "raw_outfeed AS out_feed_mc",
        *zero_fill_exprs("splicing_count"),
        *extras,
    )


def strip_table(runs: DataFrame, counts: DataFrame, *extras: str) -> DataFrame:
    """Join strip run lifecycles with their splice counts."""
    return runs.join(
        counts.withColumnRenamed("run_id", "strip_id"), "strip_id", "left"
    ).selectExpr(
        "strip_id",
        "machine",
        "start_time",
        "end_time",
        *zero_fill_exprs("splicing_count"),
        *extras,
    )


def _prepare_polling_inputs(
    state: DataFrame, headers: DataFrame, plant: Plant
) -> tuple[DataFrame, DataFrame, Sequencer]:
    """Return the events, headers and sequencer for the polled machines."""
    polled_filter = is_polled(plant)
    updates = filter_valid_rows(state).where(polled_filter)
    sequencer = build_machine_sequencer(updates, headers)
    events, sequencer = sequencer.settle(detect_poll_events(updates, sequencer, plant))
    return (
        events,
        with_normalized_machine_names(headers).where(polled_filter),
        sequencer,
    )


def polled_batches(
    state: DataFrame, headers: DataFrame, plant: Plant = PLANT
) -> DataFrame:
    """Build the poller's batch table from the full log."""
    events, headers, sequencer = _prepare_polling_inputs(state, headers, plant)
    batches = materialize(
        lifecycle.compute_batch_lifecycle(
            events, lifecycle.filter_batch_headers(headers), sequencer, plant
        )
    )
    return batch_table(
        batches,
        count_splices_per_run(
            debounce_splices(
                assign_paper_pulses(events, batches, sequencer), sequencer, plant
            )
        ),
    )


def build_polled_strips(
    state: DataFrame, headers: DataFrame, plant: Plant = PLANT
) -> DataFrame:
    """Build the poller's strip table from the full log."""
    events, headers, sequencer = _prepare_polling_inputs(state, headers, plant)
    runs = materialize(
        strips.compute_strip_lifecycle(events, strips.strip_headers(headers), sequencer)
    )
    return strip_table(
        runs,
        count_splices_per_run(
            debounce_splices(
                assign_strip_pulses(events, runs, sequencer), sequencer, plant
            )
        ),
    )
