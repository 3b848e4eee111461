import shlex

import pytest

from lakeprep import cli
from tests.helpers import assert_rows_equal, write_files
from tests.test_jobs import IP_RANGES, make_log_json, log_row


@pytest.fixture
def run(spark, datasets, tmp_path, capsys):
    """Provide a function that runs a CLI command, expanding {tmp} to tmp_path, and returns its stdout."""
    datasets(game_logs=[log_row(1, "0.0.0.5")], ip_ranges=IP_RANGES)
    write_files(
        tmp_path / "landing",
        {"logs/feed/1": make_log_json("ann"), "logs/feed/cut": "["},
    )

    def run_command(command):
        cli.main(shlex.split(command.format(tmp=tmp_path)), spark)
        return capsys.readouterr().out

    return run_command


def test_report_does_not_overwrite_existing_output(spark, run, tmp_path):
    command = "report parse_log_addresses --data {tmp}/data --output {tmp}/out"
    run(command)
    with pytest.raises(Exception, match="already exists"):
        run(command)
    assert_rows_equal(spark.read.parquet(str(tmp_path / "out")), [("0.0.0.5", 5, 0, 1)])


def test_enrich_compact_and_query(run):
    input_args = (
        "--logs {tmp}/data/game_logs.parquet --ranges {tmp}/data/ip_ranges.parquet"
    )
    run(f"enrich {input_args} --into {{tmp}}/tables/a/b")
    run("compact a.b --warehouse {tmp}/tables")
    query = "sql 'FROM a_b |> WHERE city = :city' --bind city Narrow --warehouse {tmp}/tables"
    assert "Kathmandu" in run(query) and "Denver" not in run(query)


def test_load_prints_rejected_files(run):
    output = run("load raw.all_logs --landing {tmp}/landing --warehouse {tmp}/tables")
    assert "logs/feed/cut" in output and "strict JSON array" in output


@pytest.mark.parametrize("command", ["load-and-merge", "ingest"])
def test_scheduled_commands_are_idempotent(run, command):
    input_args = "--landing {tmp}/landing --ranges {tmp}/data/ip_ranges.parquet"
    path_args = f"{input_args} --warehouse {{tmp}}/tables"
    run(f"{command} {path_args}")
    run(f"{command} {path_args}")
    assert (
        run("sql 'TABLE enhanced_logs_enhanced' --warehouse {tmp}/tables").count(
            "Denver"
        )
        == 1
    )


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        ("inventory", "logs/feed/cut"),
        ("backlog --warehouse {tmp}/tables", "waiting"),
        ("audit --lookups {tmp}/landing --warehouse {tmp}/tables", "249"),
        ("catalog --lookups {tmp}/landing --data {tmp}/data", "L | S"),
        ("trails --data {tmp}/data", "Ridge"),
    ],
)
def test_landing_area_commands_print_expected_output(
    run, datasets, tmp_path, command, shown
):
    datasets(
        sweatsuits=[("Red", "r.png", None)],
        trail_points=[(1, "Ridge", 0.0, 0.0, 1, 0.0)],
    )
    write_files(tmp_path / "landing", {"sizes.txt": "S;L", "images/r.png": ""})
    assert shown in run(command + " --landing {tmp}/landing")
