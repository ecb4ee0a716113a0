"""Sequential reference implementation of the event and tracker rules, applied one update at a time.

It shares no code or algorithms with the library, which derives the same tables using windows,
joins and aggregates. `replay` returns the expected rows keyed by job name.
"""

from collections import defaultdict
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta

EPOCH = datetime(1970, 1, 1)
PULSE_SIGNALS = ("in_roll", "end_roll", "strip_splice")
SPLICE_COOLDOWN = timedelta(seconds=30)
METRIC_COLUMNS = (
    "scanned_briks",
    "downtime_count",
    "total_downtime_seconds",
    "de_downtime_count",
    "de_downtime_seconds",
)
RATIO_COLUMNS = (
    "waste_tba_pct",
    "efficiency_outfeed",
    "efficiency_scanned",
    "efficiency_lost_downtime",
)


def normalize_name(name: str | None) -> str | None:
    return (name or "").strip(" ").upper() or None


def clock_diff(start: datetime, end: datetime, unit_seconds: int = 1) -> int:
    return (end - EPOCH) // timedelta(seconds=unit_seconds) - (
        start - EPOCH
    ) // timedelta(seconds=unit_seconds)


def positive(value: int | None) -> bool:
    return value is not None and value > 0


def add_nullable(left: int | None, right: int | None, sign: int = 1) -> int | None:
    return None if left is None or right is None else left + sign * right


def pick_columns(row: dict, *columns: str) -> dict:
    return {name: row[name] for name in columns}


def rises(update: dict, previous: dict, signal: str) -> bool:
    return update[signal] is True and previous.get(signal) is False


def group_updates_by_machine(state_rows: list[dict]) -> dict[str, list[dict]]:
    updates_by_machine = defaultdict(list)
    for row in sorted(
        {row["seq"]: row for row in state_rows}.values(),
        key=lambda row: (row["ts"], row["seq"]),
    ):
        if name := normalize_name(row["machine"]):
            updates_by_machine[name].append(row | {"machine": name})
    return updates_by_machine


def deduplicate_and_sort_writes(writes: list[dict]) -> list[dict]:
    return sorted(
        {row["write_no"]: row for row in writes}.values(),
        key=lambda row: (row["ts"], row["write_no"]),
    )


@dataclass(eq=False)
class RunState:
    """Mutable state of a batch or strip run during a replay."""

    header_id: int
    kind: str
    machine: str | None
    product_date: date | None
    product_id: str | None
    created_at: datetime
    start_time: datetime | None = None
    first_end_time: datetime | None = None
    end_time: datetime | None = None
    end_time_cip: datetime | None = None
    ending: dict = field(default_factory=dict)
    splices: list = field(default_factory=list)
    last_roll_pulse: datetime | None = None
    stops: int = 0
    stop_total: int = 0
    timer: datetime | None = None
    stop_start: datetime | None = None
    stop_seconds: int = 0
    dwell_count: int = 0
    dwell_seconds: int = 0
    dwell_timer: datetime | None = None
    pending: datetime | None = None
    breakdown: dict | None = None
    stash: dict | None = None
    segments: list = field(default_factory=list)
    blamed: bool = False
    episode: dict | None = None
    episodes: list = field(default_factory=list)
    signal_episode: dict | None = None
    scanned: int = 0
    live: dict | None = None

    def stall_seconds(self) -> int:
        return sum(episode["duration_seconds"] or 0 for episode in self.episodes)


def group_runs_by_machine(headers: list[dict]) -> dict[str | None, list[RunState]]:
    """Group runs by machine, in descending header ID order."""
    runs = defaultdict(list)
    for header in sorted(headers, key=lambda row: -row["header_id"]):
        runs[normalize_name(header["machine"])].append(
            RunState(**header | {"machine": normalize_name(header["machine"])})
        )
    return runs


def find_latest_run(
    runs: list[RunState], predicate=lambda run: True
) -> RunState | None:
    return next(filter(predicate, runs), None)


def get_run_id(run: RunState | None) -> int | None:
    return run.header_id if run else None


class TrackerSimulator:
    """Maintains the expected tracker rows for one machine."""

    def __init__(self, is_cip: bool):
        self.is_cip, self.rows = is_cip, {}

    def run_end(self, end_time: datetime, now: datetime) -> None:
        for row in self.rows.values():
            if row["end_time_cip" if self.is_cip else "end_time"] is None:
                minutes = clock_diff(row["start_time"], end_time, 60)
                row.update(
                    end_time=end_time, run_duration_minutes=minutes, last_updated=now
                )
                output_count = next(
                    filter(positive, (row["out_feed_mc"], row["scanned_briks"])), None
                )
                if output_count:
                    row["efficiency_outfeed"] = (
                        output_count / (minutes * 400) if minutes else None
                    )
                if positive(row["scanned_briks"]):
                    row["efficiency_scanned"] = (
                        row["scanned_briks"] / (minutes * 400) if minutes else None
                    )

    def cleaning(self, cip_time: datetime, now: datetime) -> None:
        for row in self.rows.values():
            if row["end_time"] and not row["end_time_cip"]:
                row.update(end_time_cip=cip_time, last_updated=now)

    def scan(self, run_key: str, scanned: int, now: datetime) -> None:
        if row := self.rows.get(run_key):
            row.update(scanned_briks=scanned, last_updated=now)
            if positive(row["in_feed_mc"]):
                row["waste_op"] = scanned - row["in_feed_mc"]

    def sample(self, sample: dict) -> None:
        infeed = sample["in_feed_mc"]
        outfeed = sample["out_feed_mc"]
        scanned = sample["scanned_briks"]
        if sample["run_key"] not in self.rows:
            if not sample["start_time"]:
                return
            insert_columns = (
                "run_key",
                "machine",
                "product_date",
                "product_id",
                "start_time",
                "in_feed_mc",
                "out_feed_mc",
            )
            null_defaults = dict.fromkeys(
                ("end_time", "end_time_cip", "waste_tba", "waste_op", *RATIO_COLUMNS)
            )
            self.rows[sample["run_key"]] = (
                pick_columns(sample, *insert_columns) | null_defaults
            )
        row = self.rows[sample["run_key"]]
        if row["end_time"] is None:
            if positive(infeed):
                row.update(in_feed_mc=infeed, waste_op=scanned - infeed)
            if positive(outfeed):
                row["out_feed_mc"] = outfeed
            if positive(infeed) and positive(outfeed):
                row["waste_tba"] = infeed - outfeed
            self._ratios(row, sample)
        row.update(
            pick_columns(sample, "run_duration_minutes", *METRIC_COLUMNS),
            last_updated=sample["ts"],
        )
        row.update(
            {name: row[name] or sample[name] for name in ("end_time", "end_time_cip")}
        )

    @staticmethod
    def _ratios(row: dict, sample: dict) -> None:
        infeed = sample["in_feed_mc"]
        outfeed = sample["out_feed_mc"]
        scanned = sample["scanned_briks"]
        if output_count := next(filter(positive, (outfeed, scanned)), None):
            row["efficiency_lost_downtime"] = (
                sample["total_downtime_seconds"] / 60 * 400 / output_count
            )
            if positive(infeed):
                row["waste_tba_pct"] = (
                    None if outfeed is None else (infeed - outfeed) / output_count
                )
        if positive(minutes := sample["run_duration_minutes"]):
            if positive(outfeed) or (outfeed == 0 and positive(scanned)):
                row["efficiency_outfeed"] = (outfeed or scanned) / (minutes * 400)
            if positive(scanned):
                row["efficiency_scanned"] = scanned / (minutes * 400)


class MachineSimulator:
    """Applies every rule to one machine's updates, appending to the shared `out` tables."""

    def __init__(self, name: str, runs: list[RunState], out: dict[str, list]):
        self.name, self.runs, self.out = name, runs, out
        self.is_cip = name[0] in "ABDM"
        self.last_cleaning = None
        self.update = {}
        self.tracker, self.scanned_tracker = TrackerSimulator(
            self.is_cip
        ), TrackerSimulator(self.is_cip)

    def apply(self, update: dict) -> None:
        self.before, self.update = self.update, update
        self.ts, self.seq, self.step = update["ts"], update["seq"], update["step"]
        steps = (self.before.get("step"), self.step)
        self.move = (
            steps if None not in steps and steps[0] != steps[1] else (None, None)
        )
        existing_runs = [run for run in self.runs if run.created_at <= self.ts]
        self.batches = [run for run in existing_runs if run.kind == "PAPER"]
        self.strip = find_latest_run(existing_runs, lambda run: run.kind == "STRIP")
        self.is_cleaning = self.is_cip and self.step == 14 and update["final_cip"]

        self.stamp()
        self.choose_owners()
        self.splice()
        stop_event = self.time_stop()
        self.time_dwell()
        if self.is_cip:
            self.follow_outage(*stop_event)
        self.follow_signal()
        self.follow_stall(*stop_event[:2])
        self.track()

    def emit(self, table: str, **values) -> dict:
        self.out[table].append({"machine": self.name, **values})
        return self.out[table][-1]

    def log(self, code: str, run: RunState | None) -> None:
        self.emit(
            "event_log",
            seq=self.seq,
            code=code,
            subject_id=get_run_id(run),
            logged_at=self.ts,
        )

    def rises(self, signal: str) -> bool:
        return rises(self.update, self.before, signal)

    def falls(self, signal: str) -> bool:
        return self.update[signal] is False and self.before.get(signal) is True

    def stamp(self) -> None:
        for run in [*self.batches, *filter(None, [self.strip])]:
            can_overwrite_end = (
                self.is_cip and run.kind == "PAPER" and not run.end_time_cip
            )
            if self.step == 10 and not run.start_time:
                run.start_time = self.ts
            if (
                self.step == 13
                and run.start_time
                and (can_overwrite_end or not run.end_time)
            ):
                run.end_time, run.first_end_time, run.ending = (
                    self.ts,
                    run.first_end_time or self.ts,
                    self.update,
                )
        batch = find_latest_run(
            self.batches, lambda run: run.end_time and not run.end_time_cip
        )
        if self.is_cleaning and batch:
            remaining = (
                max(3600 - clock_diff(self.last_cleaning, self.ts), 0)
                if self.last_cleaning
                else 0
            )
            outcome = {
                "outcome": "COOLDOWN" if remaining else "LOGGED",
                "remaining_seconds": remaining or None,
            }
            timestamps = {"batch_end_time": batch.end_time, "log_time": self.ts}
            self.emit(
                "cip_log",
                seq=self.seq,
                batch_id=batch.header_id,
                **outcome,
                **timestamps,
            )
            self.log("S14", batch)
            if not remaining:
                batch.end_time_cip = self.last_cleaning = self.ts
            if batch.breakdown:
                batch.breakdown.update(status="VOID", log_time=self.ts)
                batch.breakdown = None
                self.log("BDL:VOID", batch)

    def choose_owners(self) -> None:
        self.latest = find_latest_run(self.batches)
        self.unended = find_latest_run(self.batches, lambda run: not run.end_time)
        self.running = find_latest_run(
            self.batches, lambda run: run.start_time and not run.end_time
        )
        self.uncleaned = find_latest_run(self.batches, lambda run: not run.end_time_cip)
        self.awaiting_cip = find_latest_run(
            self.batches, lambda run: run.end_time and not run.end_time_cip
        )
        rules = ("latest", "unended", "running", "uncleaned", "awaiting_cip")
        owner_ids = {f"{rule}_id": get_run_id(getattr(self, rule)) for rule in rules}
        self.emit("batch_ownership", seq=self.seq, ts=self.ts, **owner_ids)
        if self.unended and self.name[0] == "M":
            self.unended.live = self.update

    def splice(self) -> None:
        batch = self.uncleaned if self.is_cip else self.unended
        if self.step == 11 and self.rises("end_roll") and batch:
            extra_fields = {
                "batch_id": batch.header_id,
                "counter_outfeed": self.update["outfeed"],
            }
            self.count_splice("paper_splices", "EndRoll", batch, extra_fields)
        strip = self.strip
        if (
            self.step == 11
            and self.rises("strip_splice")
            and strip
            and strip.start_time
            and not strip.end_time
        ):
            self.count_splice(
                "strip_splices", "ST", strip, {"strip_id": strip.header_id}
            )
        for signal in filter(self.rises, ("in_roll", "end_roll")):
            batch = self.unended
            if (
                batch
                and self.ts - (batch.last_roll_pulse or datetime.min) >= SPLICE_COOLDOWN
            ):
                batch.last_roll_pulse = self.ts
                if signal == "in_roll":
                    counters = {
                        "in_feed_mc": self.update["infeed"],
                        "out_feed_mc": self.update["outfeed"],
                    }
                    self.emit(
                        "inroll_snapshots",
                        seq=self.seq,
                        batch_id=batch.header_id,
                        ts=self.ts,
                        **counters,
                    )

    def count_splice(
        self, table: str, code: str, run: RunState, extra_fields: dict
    ) -> None:
        if (
            not run.splices
            or self.ts - run.splices[-1]["splice_time"] >= SPLICE_COOLDOWN
        ):
            splice_no = len(run.splices) + 1
            run.splices.append(
                self.emit(
                    table,
                    splice_no=splice_no,
                    seq=self.seq,
                    splice_time=self.ts,
                    **extra_fields,
                )
            )
            self.log(code, run)
        run.splices[-1]["slot_time"] = self.ts

    def time_stop(self) -> tuple[str | None, RunState | None, datetime | None]:
        """Record this update's stop event, if any, and return its kind, batch and previous timer value."""
        event_kinds = {
            (11, 8): "START",
            (8, 9): "SEGMENT",
            (9, 10): "SEGMENT",
            (10, 11): "END",
        }
        kind = (event_kinds | dict.fromkeys([(8, 7), (9, 7), (10, 7)], "ABORT")).get(
            self.move
        )
        batch = self.unended
        if self.move[0] == 11 and self.step != 8:
            self.log("DT:EDGE", None)
        if self.is_cip and self.move[1] == 0:
            kind, batch = "ABORT", self.uncleaned
        if not kind or not batch or not (kind == "START" or batch.timer):
            return None, None, None
        timer_start = batch.timer
        duration = None
        logged_count = batch.stops + (kind == "START")
        if kind == "START":
            batch.stops, batch.stop_seconds, batch.stop_start = logged_count, 0, self.ts
        elif kind == "ABORT":
            batch.stops, batch.stop_total = (
                logged_count - 1,
                batch.stop_total - batch.stop_seconds,
            )
        else:
            duration = clock_diff(timer_start, self.ts)
            batch.stop_seconds, batch.stop_total = (
                batch.stop_seconds + duration,
                batch.stop_total + duration,
            )
        batch.timer = self.ts if kind in ("START", "SEGMENT") else None
        self.emit(
            "stop_log",
            seq=self.seq,
            batch_id=batch.header_id,
            ts=self.ts,
            event_kind=kind,
            step_from=self.move[0],
            step_to=self.step,
            downtime_count=logged_count,
            duration_seconds=duration,
            total_downtime_seconds=None if duration is None else batch.stop_total,
        )
        self.log("DT:" + kind.replace("SEGMENT", "SEG"), batch)
        if kind == "END":
            self.emit(
                "completed_stops", start=batch.stop_start, seconds=batch.stop_seconds
            )
        return kind, batch, timer_start

    def time_dwell(self) -> None:
        batch = self.unended
        if batch and self.move == (11, 8):
            batch.dwell_count, batch.dwell_timer = batch.dwell_count + 1, self.ts
        elif batch and batch.dwell_timer and self.move == (8, 9):
            batch.dwell_seconds, batch.dwell_timer = (
                batch.dwell_seconds + clock_diff(batch.dwell_timer, self.ts),
                None,
            )
        elif batch and batch.dwell_timer and self.move == (8, 7):
            batch.dwell_count, batch.dwell_timer = batch.dwell_count - 1, None

    def follow_outage(
        self,
        stop_kind: str | None,
        stopped_batch: RunState | None,
        timer_start: datetime | None,
    ) -> None:
        running = self.running
        batch = self.uncleaned
        prev_infeed = self.before.get("infeed")
        if self.update["infeed"] == 0 and positive(prev_infeed):
            if batch and batch is not running:
                owner_ids = {
                    "running_id": get_run_id(running),
                    "uncleaned_id": batch.header_id,
                }
                self.emit(
                    "wrong_batch_resets",
                    seq=self.seq,
                    reset_time=self.ts,
                    in_feed_seg=prev_infeed,
                    **owner_ids,
                )
            if running:
                self.save_segment("reset_segments", "BREAKDOWN", self.before)
                self.log("BD:RESET", running)
        if running and self.move in ((11, 7), (11, 8)) and positive(prev_infeed):
            running.stash = self.before
        if stop_kind == "ABORT" and self.step == 7:
            stopped_batch.pending = timer_start
        if not batch:
            return
        if self.move[1] not in (None, 0, 7, 8):
            batch.stash = None
        if self.move == (11, 7):
            batch.pending = batch.pending or self.ts
        if not batch.breakdown and (
            self.move[1] == 0 or (self.move == (7, 12) and batch.pending)
        ):
            batch.breakdown = self.open(
                "breakdowns",
                batch,
                timer_start or batch.pending or self.ts,
                log_time=self.ts,
            )
            batch.pending = None
            self.log("BDL:OPEN", batch)
            if self.step == 0 and running and running.stash:
                if self.save_segment("powercut_segments", "POWERCUT", running.stash):
                    self.log("BD:SEG0", running)
        if batch.breakdown and self.move[1] == 11:
            batch.breakdown = self.close(batch.breakdown, log_time=self.ts)
            self.log("BDL:CLOSE", batch)

    def save_segment(self, table: str, ended_by: str, snapshot: dict) -> bool:
        """Record lost counter values as a segment of the running batch. Return True if the segment is new."""
        batch = self.running
        counters = {
            "in_feed_seg": snapshot["infeed"],
            "out_feed_seg": snapshot["outfeed"],
        }
        row = self.emit(
            table,
            seq=self.seq,
            batch_id=batch.header_id,
            reset_time=self.ts,
            **counters,
        )
        batch.stash = None
        is_new = all(
            segment["in_feed_seg"] != snapshot["infeed"] for segment in batch.segments
        )
        if is_new:
            segment_no = len(batch.segments) + 1
            batch.segments.append(
                self.emit(
                    "feed_segments", **row, segment_no=segment_no, ended_by=ended_by
                )
            )
        return is_new

    def open(
        self, table: str, batch: RunState, start: datetime, **extra_fields
    ) -> dict:
        state = {"end_time": None, "duration_seconds": None, "status": "OPEN"}
        return self.emit(
            table,
            open_seq=self.seq,
            batch_id=batch.header_id,
            start_time=start,
            **state,
            **extra_fields,
        )

    def close(self, row: dict, **extra_fields) -> None:
        row.update(
            end_time=self.ts,
            duration_seconds=clock_diff(row["start_time"], self.ts),
            status="CLOSED",
            **extra_fields,
        )

    def follow_signal(self) -> None:
        if (
            self.rises("de_not_ready")
            and self.running
            and not self.running.signal_episode
        ):
            self.running.signal_episode = self.open(
                "de_signal_episodes", self.running, self.ts
            )
        batch = self.unended or find_latest_run(
            self.batches, lambda run: run.signal_episode
        )
        if self.falls("de_not_ready") and batch and batch.signal_episode:
            batch.signal_episode = self.close(batch.signal_episode)

    def open_episode(self, batch: RunState, origin: str, start: datetime) -> None:
        batch.episode = self.open("de_episodes", batch, start, origin=origin)
        batch.episodes.append(batch.episode)

    def close_episode(self, batch: RunState, code: str) -> None:
        if batch.episode:
            batch.episode = self.close(batch.episode)
            self.log(code, batch)

    def follow_stall(
        self, stop_kind: str | None, stopped_batch: RunState | None
    ) -> None:
        is_stalled = self.update["de_not_ready"] is True
        for batch in self.batches if self.step == 13 else ():
            self.close_episode(batch, "DE:S13CLOSE")
            batch.blamed = False
        if stop_kind == "END" and stopped_batch.blamed:
            if not stopped_batch.episode:
                self.open_episode(
                    stopped_batch,
                    "FILLING",
                    self.ts - timedelta(seconds=stopped_batch.stop_seconds),
                )
            if is_stalled:
                self.log("DE:FILLOPEN", stopped_batch)
            else:
                self.close_episode(stopped_batch, "DE:FILLCLOSE")
        if stop_kind in ("END", "ABORT") or (stop_kind == "START" and is_stalled):
            stopped_batch.blamed = stop_kind == "START"
        if self.rises("de_not_ready") and self.running:
            if self.running.timer:
                self.running.blamed = True
            elif not self.running.episode:
                self.open_episode(self.running, "SIGNAL", self.ts)
                self.log("DE:START", self.running)
        if self.falls("de_not_ready") and self.unended and not self.unended.timer:
            self.close_episode(self.unended, "DE:END")

    def run_key(self, batch: RunState) -> str | None:
        return f"{batch.product_date:%Y%m%d}{self.name}" if batch.product_date else None

    def save(self, write: dict) -> None:
        batch = find_latest_run(
            self.runs, lambda run: run.header_id == write["batch_id"]
        )
        scanned = write["scanned_briks"] or 0
        if batch.kind == "PAPER" and scanned not in (0, batch.scanned):
            self.scanned_tracker.scan(self.run_key(batch), scanned, write["ts"])
        batch.scanned = scanned

    def track(self) -> None:
        batch, sample = self.latest, None
        if batch and batch.product_date and any(map(self.rises, PULSE_SIGNALS)):
            metrics = (
                batch.scanned,
                batch.stops,
                batch.stop_total,
                len(batch.episodes),
                batch.stall_seconds(),
            )
            sample = self.emit(
                "tracker_samples",
                seq=self.seq,
                ts=self.ts,
                batch_id=batch.header_id,
                run_key=self.run_key(batch),
                **pick_columns(
                    vars(batch),
                    "product_date",
                    "product_id",
                    "start_time",
                    "end_time",
                    "end_time_cip",
                ),
                run_duration_minutes=batch.start_time
                and clock_diff(batch.start_time, batch.end_time or self.ts, 60),
                in_feed_mc=self.update["infeed"],
                out_feed_mc=self.update["outfeed"],
                **dict(zip(METRIC_COLUMNS, metrics)),
            )
        for tracker in (self.tracker, self.scanned_tracker):
            if self.step == 13:
                tracker.run_end((batch and batch.end_time) or self.ts, self.ts)
            if self.is_cleaning:
                tracker.cleaning((batch and batch.end_time_cip) or self.ts, self.ts)
            if sample:
                tracker.sample(sample)


def _emit_run_rows(run: RunState, out: dict[str, list]) -> None:
    if run.kind == "STRIP":
        out["strip_runs"].append(
            {"strip_id": run.header_id}
            | pick_columns(vars(run), "machine", "start_time", "end_time")
        )
    if run.kind != "PAPER":
        return
    key = {"batch_id": run.header_id, "machine": run.machine}
    lifecycle = pick_columns(
        vars(run),
        "product_date",
        "product_id",
        "start_time",
        "end_time",
        "end_time_cip",
    )
    infeed, outfeed, infeed_de = map(run.ending.get, ("infeed", "outfeed", "infeed_de"))
    counters = {
        "in_feed_mc": add_nullable(
            infeed, sum(segment["in_feed_seg"] for segment in run.segments)
        ),
        "out_feed_mc": add_nullable(
            outfeed, sum(segment["out_feed_seg"] or 0 for segment in run.segments)
        ),
        "in_feed_de_mc": infeed_de,
        "sampling_waste": add_nullable(outfeed, infeed_de, -1),
    }
    stop_metrics = {
        "downtime_count": run.stops,
        "total_downtime_seconds": run.stop_total,
    }
    de_metrics = {
        "de_downtime_count": len(run.episodes),
        "total_de_downtime_seconds": run.stall_seconds(),
    }
    end_fields = {
        "first_end_time": run.first_end_time,
        "end_seq": run.ending.get("seq"),
    }
    out["batch_lifecycle"].append(key | lifecycle | end_fields)
    out["stop_totals"].append(
        key | stop_metrics | {"downtime_lost_briks": run.stop_total / 60 * 400}
    )
    out["stop_dwell"].append(
        key | pick_columns(vars(run), "dwell_count", "dwell_seconds")
    )
    out["line_event_replay"].append(
        key
        | lifecycle
        | counters
        | {"splicing_count": len(run.splices)}
        | stop_metrics
        | de_metrics
    )
    if run.end_time:
        raw_fields = {
            "end_time": run.end_time,
            "raw_infeed": infeed,
            "raw_outfeed": outfeed,
        }
        out["batch_counters"].append(key | raw_fields | counters)
    if run.live:
        column_map = {
            "in_feed_mc": "infeed",
            "out_feed_mc": "outfeed",
            "last_seq": "seq",
            "last_updated": "ts",
        }
        out["stream_live_counters"].append(
            key | {target: run.live[source] for target, source in column_map.items()}
        )


def replay(
    state_rows: list[dict], headers: list[dict], writes: list[dict] = ()
) -> dict[str, list[dict]]:
    out, runs, writes = (
        defaultdict(list),
        group_runs_by_machine(headers),
        deduplicate_and_sort_writes(writes),
    )
    for name, updates in group_updates_by_machine(state_rows).items():
        machine, run_ids = MachineSimulator(name, runs[name], out), {
            run.header_id for run in runs[name]
        }
        machine_writes = [write for write in writes if write["batch_id"] in run_ids]
        # The sort is stable, so batch writes are applied before updates with the same timestamp.
        for row in sorted(machine_writes + updates, key=lambda row: row["ts"]):
            (machine.save if "write_no" in row else machine.apply)(row)
        for table, tracker in (
            ("run_tracker", machine.tracker),
            ("stream_run_tracker", machine.scanned_tracker),
        ):
            out[table] += [
                pick_columns(row, *row.keys() - set(RATIO_COLUMNS))
                for row in tracker.rows.values()
            ]
        out["tracker_efficiency"] += [
            pick_columns(row, "run_key", *RATIO_COLUMNS)
            for row in machine.tracker.rows.values()
        ]
    for machine_runs in runs.values():
        for run in machine_runs:
            _emit_run_rows(run, out)
    return out
