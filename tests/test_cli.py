import json
from datetime import UTC, datetime, timedelta

import pytest

from linelytics import cli
from linelytics.sources.store import Store
from tests.support.duck import run_reference_query
from tests.support.tables import (
    write_source_files,
    assert_same_rows,
    at,
    collect_sorted_values,
)


@pytest.fixture
def command(spark):
    return lambda *args: cli.run(spark, cli.build_parser().parse_args(map(str, args)))


def test_help_lists_every_job_with_description():
    help_text = " ".join(cli.build_parser().format_help().split())

    assert all(name in help_text for name in cli.JOBS)
    assert "step_transitions Every change of a machine's step." in help_text


def test_as_of_defaults_to_now_and_is_converted_to_utc():
    parse = cli.build_parser().parse_args

    assert datetime.now(UTC).replace(tzinfo=None) - parse(
        ["cip_lag", "in"]
    ).as_of < timedelta(minutes=1)
    assert parse(
        ["cip_lag", "in", "--as-of", "2026-07-15T16:30+07:00"]
    ).as_of == datetime(2026, 7, 15, 9, 30)


def test_day_is_required_and_pallets_are_parsed(capsys):
    parse = cli.build_parser().parse_args

    with pytest.raises(SystemExit):
        parse(["tracker_refresh", "in", "out"])
    assert "required: --day" in capsys.readouterr().err
    assert parse(["warehouse_incremental_load", "in", "out"]).steps == ()
    assert parse(["recall_hold_list", "in", "out", "--pallets", "7:S:1:2"]).pallets == [
        (7, "S:1", 2)
    ]


def test_report_is_written_to_table_when_output_is_given(
    spark, command, plant_dir, tmp_path
):
    command(
        "stale_open_batches",
        plant_dir,
        tmp_path,
        "--as-of",
        "2026-07-15 09:30",
        "--hours",
        8,
    )

    assert_same_rows(
        Store(spark, str(tmp_path)).read("stale_open_batches"),
        run_reference_query(plant_dir, "stale_open_batches"),
    )


def test_plant_config_file_overrides_rules(command, tmp_path):
    steps = [(0, 1), (10, 0), (20, 10), (30, 11), (40, 0)]
    state_rows = [
        {"seq": second, "ts": at(second), "machine": "X1", "step": step}
        for second, step in steps
    ]
    headers = [{"header_id": 1, "kind": "PAPER", "machine": "X1", "created_at": at(0)}]
    source = write_source_files(tmp_path, machine_state=state_rows, run_headers=headers)
    config_path = tmp_path / "plant.json"

    for owner_column, expected in (
        ("uncleaned_id", [(10,), (40,)]),
        ("running_id", [(40,)]),
    ):
        config_path.write_text(
            json.dumps({"cip_groups": ["X"], "outage_owner": owner_column})
        )
        assert (
            collect_sorted_values(
                command("breakdowns", source, "--plant", config_path), "open_seq"
            )
            == expected
        )


def test_stream_respects_max_files_option(spark, command, tmp_path):
    for edit_no in range(2):
        edit = {
            "edit_no": edit_no,
            "ts": at(0),
            "edit_kind": "INSERT",
            "basket_id": -edit_no,
            "product_id": "P",
        }
        source = write_source_files(tmp_path, basket_edits=[edit])

    baskets_df = command(
        "stream_basket_numbers", source, tmp_path / "out", "--max-files", 1
    )

    assert collect_sorted_values(baskets_df, "basket_id", "basket_no") == [
        (-1, 1),
        (0, 2),
    ]
    assert Store(spark, str(tmp_path / "out")).contents()["notes"]["increment"] == 1


def test_models_and_stored_tables_can_be_queried_in_sql(
    spark, command, plant_dir, tmp_path
):
    Store(spark, str(tmp_path)).write("rare_counts", spark.range(2, 4))
    query = (
        "SELECT * FROM product_volumes WHERE run_count IN (SELECT id FROM rare_counts)"
    )

    volumes_df = command("sql", plant_dir, query, "--tables", tmp_path)

    expected = [
        row
        for row in run_reference_query(plant_dir, "product_volumes")
        if row["run_count"] in (2, 3)
    ]
    assert expected
    assert_same_rows(volumes_df, expected)
