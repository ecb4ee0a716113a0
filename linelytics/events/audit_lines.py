"""Format derived events as human-readable log lines, such as `M1_DT:END:id=6526:stop=3:seconds=20`."""

from pyspark.sql import DataFrame

from linelytics.events.edges import detect_abnormal_exits
from linelytics.events.replay import Replay
from linelytics.functions.clock import clock_seconds
from linelytics.operators.rows import union_by_name


def event_log(replay: Replay) -> DataFrame:
    """Return one log line per event. `subject_id` identifies the event's batch or strip run."""
    replay.keep("owned", "stop_events", "breakdowns", "stall_events")
    stalls_df = replay.stall_events
    breakdowns_df = replay.breakdowns
    counter_fields = {"infeed": "in_feed_seg", "outfeed": "out_feed_seg"}
    reel_change_fields = {"splice": "splice_no", "outfeed": "counter_outfeed"}
    return union_by_name(
        _format_log_lines(
            replay.cip_log,
            "'S14'",
            {"outcome": "outcome", "wait": "remaining_seconds"},
            at="log_time",
        ),
        _format_log_lines(
            replay.reset_segments, "'BD:RESET'", counter_fields, at="reset_time"
        ),
        _format_log_lines(
            replay.feed_segments.where("ended_by = 'POWERCUT'"),
            "'BD:SEG0'",
            counter_fields,
            at="reset_time",
        ),
        _format_log_lines(
            replay.paper_splices, "'EndRoll'", reel_change_fields, at="splice_time"
        ),
        _format_log_lines(
            replay.strip_splices,
            "'ST'",
            {"splice": "splice_no"},
            at="splice_time",
            subject="strip_id",
        ),
        _format_log_lines(
            replay.stop_events,
            "concat('DT:', IF(event_kind = 'SEGMENT', 'SEG', event_kind))",
            {
                "from": "step_from",
                "to": "step_to",
                "stops": "stops_so_far",
                "seconds": "duration_seconds",
            },
        ),
        _format_log_lines(
            detect_abnormal_exits(replay.owned),
            "'DT:EDGE'",
            {"to": "step_to"},
            subject="bigint(NULL)",
        ),
        _format_log_lines(
            breakdowns_df,
            "'BDL:OPEN'",
            {"since": "start_time"},
            at="opened_at",
            seq="open_seq",
        ),
        _format_log_lines(
            breakdowns_df.where("status <> 'OPEN'"),
            "IF(status = 'VOID', 'BDL:VOID', 'BDL:CLOSE')",
            {"seconds": "duration_seconds"},
            at="log_time",
            seq="settled_seq",
        ),
        _format_log_lines(
            stalls_df.where("opens OR event_kind = 'END'"),
            "CASE WHEN event_kind = 'RISE' THEN 'DE:START' WHEN stalled THEN 'DE:FILLOPEN' ELSE 'DE:FILLCLOSE' END",
            {"since": "start_time"},
        ),
        _format_log_lines(
            stalls_df.where("closing.event_kind IN ('FALL', 'RUN_END')"),
            "IF(closing.event_kind = 'FALL', 'DE:END', 'DE:S13CLOSE')",
            {"seconds": clock_seconds("start_time", "closing.ts")},
            at="closing.ts",
            seq="closing.seq",
        ),
    )


def _format_log_lines(
    events_df: DataFrame,
    code_expr: str,
    fields: dict[str, str],
    at: str = "ts",
    seq: str = "seq",
    subject: str = "batch_id",
) -> DataFrame:
    """Format events as log lines, omitting null fields."""
    key_value_exprs = ", ".join(
        f"concat('{name}=', {value})"
        for name, value in {"id": subject, **fields}.items()
    )
    return events_df.selectExpr(
        f"{seq} AS seq",
        f"{code_expr} AS code",
        f"{subject} AS subject_id",
        "machine",
        f"{at} AS logged_at",
        f"concat_ws(':', concat(machine, '_', code), {key_value_exprs}) AS txt",
    )
