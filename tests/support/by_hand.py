"""Pure-Python reference implementations that extend `sequential` with more order-dependent rules and reports."""

from collections import defaultdict
from datetime import datetime, timedelta
from itertools import pairwise, product
from operator import itemgetter

from tests.support.sequential import (
    EPOCH,
    PULSE_SIGNALS,
    SPLICE_COOLDOWN,
    normalize_name,
    clock_diff,
    deduplicate_and_sort_writes,
    pick_columns,
    add_nullable,
    replay,
    rises,
    group_runs_by_machine,
    find_latest_run,
    group_updates_by_machine,
)

GUARDED_COUNTERS = ("in_feed_mc", "out_feed_mc", "in_feed_de_mc", "sampling_waste")


def compute_expected_tables(
    state: list[dict], headers: list[dict], writes: list[dict]
) -> dict[str, list[dict]]:
    """Return the expected rows for each order-dependent job, keyed by job name."""
    tables = replay(state, headers, writes)
    runs = group_runs_by_machine(headers)
    for machine, updates in group_updates_by_machine(state).items():
        _compute_signal_edges(updates, tables)
        _compute_feed_health(updates, tables)
        _simulate_polling(machine, updates, runs[machine])
    _compute_polled_runs(runs, tables)
    _compute_counter_guard(writes, tables)
    _compute_feed_reports(state, tables)
    _compute_stop_classes(tables)
    _compute_counter_losses(state, tables)
    _compute_tracker_board(tables)
    _compute_phantom_breakdowns(state, tables)
    _compute_group_summary(tables)
    _compute_shadow_diff(headers, tables)
    return dict(tables)


def group_rows(rows: list[dict], key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def _compute_signal_edges(updates: list[dict], tables: dict) -> None:
    anchors = {}
    for prev, update in pairwise(updates):
        for signal in ("step", "final_cip", *PULSE_SIGNALS, "de_not_ready"):
            old = prev[signal]
            new = update[signal]
            accepted = None
            if old is None or new is None or old == new:
                continue
            row = pick_columns(update, "seq", "machine", "ts") | {"signal_name": signal}
            if signal in PULSE_SIGNALS and new:
                accepted = (
                    signal not in anchors
                    or update["ts"] - anchors[signal]["ts"] >= SPLICE_COOLDOWN
                )
                anchors[signal] = update if accepted else anchors[signal]
                tables["debounced_pulses"].append(
                    row | {"accepted": accepted, "anchor_seq": anchors[signal]["seq"]}
                )
            values = {
                "old_value": int(old),
                "new_value": int(new),
                "accepted": accepted,
            }
            tables["stream_signal_edges"].append(row | values)


def _compute_feed_health(updates: list[dict], tables: dict) -> None:
    null_updates = [
        update
        for update in updates
        if update["infeed"] is None and update["step"] in range(8, 14)
    ]
    for kind, candidates in (("NULLDATA", null_updates), ("HEARTBEAT", updates)):
        logged = []
        for update in candidates:
            if not logged or update["ts"] - logged[-1]["ts"] >= timedelta(seconds=60):
                logged.append(update)
                row = pick_columns(
                    update, "seq", "machine", "step", "infeed", "outfeed", "infeed_de"
                )
                tables["feed_health_audit"].append(
                    row | {"event_kind": kind, "log_time": update["ts"]}
                )
    for prev, curr in pairwise(logged):
        if (gap_seconds := clock_diff(prev["ts"], curr["ts"])) > 180:
            gap = {
                "silence_start": prev["ts"],
                "silence_end": curr["ts"],
                "gap_seconds": gap_seconds,
            }
            steps = {"step_before": prev["step"], "step_after": curr["step"]}
            tables["heartbeat_gaps"].append(pick_columns(curr, "machine") | gap | steps)


def _simulate_polling(machine: str, updates: list[dict], runs: list) -> None:
    polls = {update["ts"].replace(microsecond=0): update for update in updates}
    last_splice = defaultdict(lambda: datetime.min)
    for prev, poll in pairwise(polls.values()):
        now, entered_step = poll["ts"], (
            poll["step"] if poll["step"] != prev["step"] else None
        )
        for kind, signal in (("PAPER", "end_roll"), ("STRIP", "strip_splice")):
            existing_runs = [
                run for run in runs if run.kind == kind and run.created_at <= now
            ]
            for run in existing_runs if kind == "PAPER" else existing_runs[:1]:
                if entered_step == 10 and not run.start_time:
                    run.start_time = now
                if (
                    entered_step == 13
                    and machine[0] in "FGHK"
                    and run.start_time
                    and not run.end_time
                ):
                    run.end_time, run.ending = now, poll
            run = find_latest_run(existing_runs, lambda run: not run.end_time)
            if (
                run
                and rises(poll, prev, signal)
                and now - last_splice[kind] >= SPLICE_COOLDOWN
            ):
                run.splices.append(poll)
                last_splice[kind] = now


def _compute_polled_runs(runs: dict, tables: dict) -> None:
    for machine in (name for name in runs if name and name[0] in "ABDMFGHK"):
        for run in runs[machine]:
            row = pick_columns(vars(run), "machine", "start_time", "end_time") | {
                "splicing_count": len(run.splices)
            }
            counters = {
                "in_feed_mc": run.ending.get("infeed"),
                "out_feed_mc": run.ending.get("outfeed"),
            }
            if run.kind == "PAPER":
                tables["polled_batches"].append(
                    row | counters | {"batch_id": run.header_id}
                )
            elif run.kind == "STRIP":
                tables["polled_strip_runs"].append(row | {"strip_id": run.header_id})


def _compute_counter_guard(writes: list[dict], tables: dict) -> None:
    for batch_id, batch_writes in group_rows(
        deduplicate_and_sort_writes(writes), lambda row: row["batch_id"]
    ).items():
        stored, restored_count, audited_count = dict.fromkeys(GUARDED_COUNTERS), 0, 0
        for prev, write in pairwise([{}, *batch_writes]):
            cleared_cols = [
                c
                for c in GUARDED_COUNTERS
                if stored[c] is not None
                and (write[c] is None or (write[c] == 0 and stored[c] != 0))
            ]
            rejected_cols = [] if write["is_trusted"] else cleared_cols
            stored = pick_columns(write, *GUARDED_COUNTERS) | pick_columns(
                stored, *rejected_cols
            )
            restored_count += bool(rejected_cols)
            writer = pick_columns(
                write, "write_no", "batch_id", "app_name", "login_name", "host_name"
            )
            writer |= {
                "machine": normalize_name(write["machine"]),
                "log_time": write["ts"],
            }
            for column in rejected_cols:
                values = {
                    "column_name": column,
                    "refused_value": write[column],
                    "restored_value": stored[column],
                }
                tables["counter_restores"].append(writer | values)
            audited_count += any(
                write[column] != prev.get(column)
                for column in (*GUARDED_COUNTERS, "end_time")
            )
            guard_result = {"restored_columns": ",".join(rejected_cols)}
            tables["counter_guard"].append(
                pick_columns(write, "write_no", "batch_id", "ts")
                | stored
                | guard_result
            )
        counts = {
            "write_count": len(batch_writes),
            "restored_writes": restored_count,
            "audited_writes": audited_count,
        }
        last_write = {
            "batch_id": batch_id,
            "last_write_no": batch_writes[-1]["write_no"],
        }
        tables["stream_counter_guard"].append(last_write | stored | counts)


def _get_time_range(events: list[dict]) -> dict:
    times = [event["log_time"] for event in events]
    return {"first_event": min(times), "last_event": max(times)}


def _compute_feed_reports(state: list[dict], tables: dict) -> None:
    multirow_events = [
        {
            "event_kind": "MULTIROW",
            "machine": None,
            "log_time": min(row["ts"] for row in rows),
        }
        for rows in group_rows(state, lambda row: row["write_id"]).values()
        if len({row["seq"] for row in rows}) > 1
    ]
    recent_batches = [
        batch
        for batch in tables["batch_counters"]
        if batch["end_time"] >= datetime(2026, 7, 2)
    ]
    incidents = [
        batch
        for batch in recent_batches
        if None in (batch["in_feed_mc"], batch["out_feed_mc"])
    ]
    for kind, events in group_rows(
        tables["feed_health_audit"] + multirow_events, lambda row: row["event_kind"]
    ).items():
        tables["audit_volume"].append(
            {"event_kind": kind, "rows_logged": len(events)} | _get_time_range(events)
        )
        for batch in incidents:
            if nearby := [
                e
                for e in events
                if abs(e["log_time"] - batch["end_time"]) <= timedelta(minutes=10)
            ]:
                own_count = sum(
                    event["machine"] == batch["machine"] for event in nearby
                )
                counts = {
                    "event_kind": kind,
                    "event_count": len(nearby),
                    "own_event_count": own_count,
                } | _get_time_range(nearby)
                tables["incident_correlation"].append(
                    pick_columns(batch, "batch_id", "machine", "end_time") | counts
                )


def _compute_stop_classes(tables: dict) -> None:
    def group_key(stop: dict) -> tuple:
        return (
            stop["machine"],
            stop["start"].date(),
            "BREAKDOWN" if stop["seconds"] > 1800 else "MINOR",
        )

    for group, stops in group_rows(tables["completed_stops"], group_key).items():
        durations = [stop["seconds"] for stop in stops]
        totals = {
            "stop_count": len(durations),
            "total_seconds": sum(durations),
            "longest_seconds": max(durations),
        }
        tables["stop_classes"].append(
            dict(zip(("machine", "stop_date", "stop_class"), group)) | totals
        )


def _compute_counter_losses(state: list[dict], tables: dict) -> None:
    """Compute reel lengths and hard-cut outages, both of which compare consecutive updates."""
    batch_by_seq = {row["seq"]: row["running_id"] for row in tables["batch_ownership"]}
    updates = sorted(
        {row["seq"]: row for row in state if row["seq"] in batch_by_seq}.values(),
        key=itemgetter("ts", "seq"),
    )
    pairs = [
        pair
        for rows in group_rows(
            updates, lambda row: normalize_name(row["machine"])
        ).values()
        for pair in pairwise(rows)
    ]
    losses = [
        (row["batch_id"], (row["reset_time"], row["seq"]), row["out_feed_seg"])
        for row in tables["feed_segments"]
    ]
    losses += [
        (batch_by_seq[row["seq"]], (row["ts"], row["seq"]), prev["outfeed"])
        for prev, row in pairs
        if normalize_name(row["machine"])[0] not in "ABDM"
        and (prev["infeed"] or 0) > 0
        and row["infeed"] == 0
    ]
    _compute_hard_cuts(pairs, batch_by_seq, tables)
    cuts = {
        (cut["batch_id"], (cut["end_time"], cut["seq"]), cut["lost_outfeed"])
        for cut in tables["hard_cut_outages"]
    }
    _compute_reel_boundaries(
        group_rows([*losses, *cuts.difference(losses)], itemgetter(0)), tables
    )


def _compute_reel_boundaries(losses: dict[int, list[tuple]], tables: dict) -> None:
    for batch_id, splices in group_rows(
        tables["paper_splices"], lambda row: row["batch_id"]
    ).items():
        start, prev_null_count = 0, 0
        for splice in splices:
            lost_briks = [
                briks
                for _, sort_key, briks in losses.get(batch_id, [])
                if sort_key <= (splice["splice_time"], splice["seq"])
            ]
            end = (
                None
                if splice["counter_outfeed"] is None
                else splice["counter_outfeed"] + sum(filter(None, lost_briks))
            )
            is_measurable = (
                None not in (start, end)
                and end >= start
                and lost_briks.count(None) == prev_null_count
            )
            reel = {
                "reel_seq": splice["splice_no"],
                "start_outfeed": start,
                "end_outfeed": end,
            }
            reel |= {
                "measured_briks": end - start if is_measurable else None,
                "start_assumed": splice["splice_no"] == 1,
            }
            tables["reel_boundaries"].append(
                pick_columns(splice, "batch_id", "machine", "splice_time") | reel
            )
            start = end
            prev_null_count = lost_briks.count(None)


def _compute_hard_cuts(
    pairs: list[tuple[dict, dict]], batch_by_seq: dict[int, int | None], tables: dict
) -> None:
    logged_segments = {
        (row["batch_id"], row["in_feed_seg"]) for row in tables["feed_segments"]
    }
    for prev, row in pairs:
        gap_seconds = int(
            (
                row["ts"].replace(microsecond=0) - prev["ts"].replace(microsecond=0)
            ).total_seconds()
        )
        infeed_decreased = (
            None not in (prev["infeed"], row["infeed"])
            and row["infeed"] < prev["infeed"]
        )
        batch_id = batch_by_seq[prev["seq"]]
        is_new = (
            batch_id is not None and (batch_id, prev["infeed"]) not in logged_segments
        )
        if (
            gap_seconds > 180
            and prev["step"]
            and row["step"]
            and infeed_decreased
            and is_new
        ):
            cut = {
                "seq": row["seq"],
                "machine": normalize_name(row["machine"]),
                "batch_id": batch_id,
            }
            cut |= {
                "start_time": prev["ts"],
                "end_time": row["ts"],
                "duration_seconds": gap_seconds,
            }
            tables["hard_cut_outages"].append(
                cut | {"lost_infeed": prev["infeed"], "lost_outfeed": prev["outfeed"]}
            )
    counters = {row["batch_id"]: row for row in tables["batch_counters"]}
    for batch_id, cuts in group_rows(
        tables["hard_cut_outages"], itemgetter("batch_id")
    ).items():
        for side, cut in product(("in", "out"), cuts):
            recorded_count = counters.get(batch_id, {}).get(f"{side}_feed_mc")
            lost_counts = (c[f"lost_{side}feed"] or 0 for c in cuts)
            cut[f"corrected_{side}_feed"] = (
                None if recorded_count is None else recorded_count + sum(lost_counts)
            )


def _compute_tracker_board(tables: dict) -> None:
    for run, ratios in zip(tables["run_tracker"], tables["tracker_efficiency"]):
        seconds = run["total_downtime_seconds"]
        de_seconds = run["de_downtime_seconds"]
        derived = {
            "total_downtime_minutes": seconds / 60,
            "downtime_lost_briks": seconds * 400 / 60,
            "de_downtime_minutes": de_seconds / 60,
            "tba_actual_downtime_seconds": max(seconds - de_seconds, 0),
            "tba_actual_downtime_minutes": max(seconds - de_seconds, 0) / 60,
            "date_status": str(run["product_date"]).replace("2026-07-15", "Today"),
        }
        tables["tracker_board"].append(run | ratios | derived)


def _compute_phantom_breakdowns(state: list[dict], tables: dict) -> None:
    batches = {batch["batch_id"]: batch for batch in tables["batch_lifecycle"]}
    cutoff = max(row["ts"] for row in state) - timedelta(14)
    for breakdown in tables["breakdowns"]:
        batch = batches[breakdown["batch_id"]]
        if breakdown["log_time"] >= cutoff and breakdown["start_time"] < (
            batch["start_time"] or datetime.max
        ):
            batch_times = {
                "batch_start": batch["start_time"],
                "batch_end": batch["end_time"],
            }
            tables["phantom_breakdowns"].append(
                pick_columns(breakdown, *breakdown.keys() - {"log_time"}) | batch_times
            )


def _safe_divide(numerator: float | None, denominator: float | None) -> float | None:
    return numerator / denominator if numerator is not None and denominator else None


def _compute_group_summary(tables: dict) -> None:
    run_keys = {
        batch["batch_id"]: (batch["machine"], batch["product_date"])
        for batch in tables["batch_lifecycle"]
    }
    segments = group_rows(
        tables["feed_segments"], lambda row: run_keys[row["batch_id"]]
    )
    outages = group_rows(tables["breakdowns"], lambda row: run_keys[row["batch_id"]])
    passthrough_cols = (
        "run_duration_minutes",
        "scanned_briks",
        "waste_op",
        "downtime_count",
        "total_downtime_seconds",
    )
    groups = defaultdict(list)
    for run in (row for row in tables["run_tracker"] if row["machine"][0] in "ABDM"):
        machine, day = run["machine"], run["product_date"]
        lost_in, lost_out = (
            sum(s[c] or 0 for s in segments[machine, day])
            for c in ("in_feed_seg", "out_feed_seg")
        )
        groups[machine if machine[0] == "B" else f"Group {machine[0]}", day].append(
            pick_columns(
                run, *passthrough_cols, "de_downtime_count", "de_downtime_seconds"
            )
            | {
                "in_feed_mc": add_nullable(run["in_feed_mc"], lost_in),
                "out_feed_mc": add_nullable(run["out_feed_mc"], lost_out),
                "waste_tba": add_nullable(run["waste_tba"], lost_in - lost_out),
                "big_downtime_seconds": sum(
                    row["duration_seconds"] or 0 for row in outages[machine, day]
                ),
                "tba_actual_downtime_seconds": max(
                    run["total_downtime_seconds"] - run["de_downtime_seconds"], 0
                ),
            }
        )
    for (group, day), runs in groups.items():
        non_null_values = {
            name: [run[name] for run in runs if run[name] is not None]
            for name in runs[0]
        }
        row = {
            name: sum(values) if values else None
            for name, values in non_null_values.items()
        }
        outfeed = row["out_feed_mc"]
        capacity = (row["run_duration_minutes"] or 0) * 400
        row |= {
            "machine_group": group,
            "product_date": day,
            "waste_tba_pct": _safe_divide(row["waste_tba"], outfeed),
            "efficiency_outfeed": _safe_divide(outfeed, capacity),
            "efficiency_scanned": _safe_divide(row["scanned_briks"], capacity),
            "efficiency_lost_downtime": _safe_divide(
                row["total_downtime_seconds"] * 400 / 60, outfeed
            ),
            "efficiency_lost_big_downtime": _safe_divide(
                row["big_downtime_seconds"] * 400 / 60, outfeed
            ),
            "efficiency_lost_de": _safe_divide(
                row["de_downtime_seconds"] * 400 / 60, outfeed
            ),
            "date_status": (
                "Today"
                if day == max(d for g, d in groups if g == group)
                else day.isoformat()
            ),
        }
        tables["group_run_summary"].append(row)


def _compute_shadow_diff(headers: list[dict], tables: dict) -> None:
    def get_comparison_fields(batch: dict) -> tuple:
        times = (
            batch[name] and batch[name].replace(microsecond=0)
            for name in ("start_time", "end_time")
        )
        return (
            *times,
            (batch["in_feed_mc"], batch["out_feed_mc"]),
            batch["splicing_count"],
        )

    windows = {
        row["header_id"]: row["created_at"] - (row["created_at"] - EPOCH) % timedelta(2)
        for row in headers
    }
    replayed = {
        batch["batch_id"]: get_comparison_fields(batch)
        for batch in tables["line_event_replay"]
    }
    groups = group_rows(
        tables["polled_batches"],
        lambda batch: (batch["machine"][0], windows[batch["batch_id"]]),
    )
    for (group, window), batches in groups.items():
        diffs = [
            [
                a != b
                for a, b in zip(
                    get_comparison_fields(batch), replayed[batch["batch_id"]]
                )
            ]
            for batch in batches
        ]
        counts = dict(
            zip(
                ("start_diffs", "end_diffs", "counter_diffs", "splice_diffs"),
                map(sum, zip(*diffs)),
            )
        )
        match_count = sum(not any(diff) for diff in diffs)
        summary = {
            "batch_count": len(batches),
            "matching": match_count,
            "ready": match_count == len(batches),
        }
        tables["shadow_diff"].append(
            {"machine_group": group, "window_start": window} | summary | counts
        )
