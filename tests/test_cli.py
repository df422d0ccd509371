import csv
from datetime import date, datetime, timedelta

import pytest

from simledger.cli import build_parser, main
from tests.compare import run_reference_query


def test_parses_job_parameters_as_typed_options():
    parse = build_parser().parse_args
    assert parse(["usage_sessions", "in", "--silence", "90"]).silence == timedelta(
        seconds=90
    )
    assert not parse(
        ["rated_usage_strict", "in", "--no-lowest-priority-wins"]
    ).lowest_priority_wins
    write_args = ["in", "--target", "out"]
    assert parse(
        ["monthly_sim_bills", *write_args, "--month", "2024-02-01"]
    ).month == date(2024, 2, 1)
    alert_options = parse(
        ["stream_usage_alerts", *write_args, "--thresholds-mb", "1", "2"]
    )
    assert alert_options.thresholds_mb == [1, 2]
    assert parse(["load_all_tables", *write_args]).load_time is None


def test_write_job_requires_target():
    with pytest.raises(SystemExit):
        build_parser().parse_args(["run_end_to_end", "in"])


def test_sql_command_queries_end_to_end_output(
    spark, tangled_stage, warehouse, tmp_path, capsys
):
    options = ["--target", warehouse.folder, "--load-time", "2025-01-02"]
    main(["run_end_to_end", tangled_stage, *options])
    assert "top_sid" in capsys.readouterr().out

    query = "select count(*) as events, max(crtd_dttm) as loaded from usage_events"
    main(
        [
            "sql",
            warehouse.folder,
            query,
            "--output",
            f"{tmp_path}/out",
            "--format",
            "csv",
        ]
    )
    (csv_path,) = (tmp_path / "out").glob("*.csv")
    (row,) = csv.DictReader(csv_path.read_text().splitlines())
    assert (
        int(row["events"]) == run_reference_query(tangled_stage, "FROM usage").num_rows
    )
    assert datetime.fromisoformat(row["loaded"]) == datetime(2025, 1, 2)
