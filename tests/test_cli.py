"""Test the command-line interface."""

from datetime import date, timedelta

import pytest

from clickloom import cli
from clickloom.plans.insights import ROUTE_REQUESTS_SQL
from tests.compare import assert_matches_sql, collect_sorted_rows


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"usage: clickloom {command}" in capsys.readouterr().out


def test_parses_and_validates_option_types():
    arguments = "stream-insights --log l --output-dir o --checkpoint-dir c --today 2025-05-31 --window 2h --drain"
    options = cli.build_parser().parse_args(arguments.split())
    assert (options.today, options.window, options.drain) == (
        date(2025, 5, 31),
        timedelta(hours=2),
        True,
    )
    with pytest.raises(SystemExit, match="2"):
        cli.build_parser().parse_args([*arguments.split(), "--lateness", "soon"])


def test_query_command_saves_results(spark, awkward_dir, tmp_path):
    cli.main(
        [
            "query",
            "--name",
            "route_requests",
            "--data-dir",
            awkward_dir,
            "--save",
            f"{tmp_path}/routes",
        ]
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/routes"), awkward_dir, ROUTE_REQUESTS_SQL
    )


def test_end_to_end_from_ingest_to_answer(spark, awkward_dir, tmp_path):
    commands = [
        f"ingest --records {awkward_dir}/ad_log.parquet --log-dir {tmp_path}/log",
        f"stream-insights --log {tmp_path}/log --output-dir {tmp_path} --checkpoint-dir {tmp_path}/checkpoint"
        " --today 2025-05-31",
        f"compact --table-dir {tmp_path}/archive",
        f"answer --requests {awkward_dir}/insight_requests.parquet --metrics {tmp_path}/metrics"
        f" --events {tmp_path}/archive --today 2025-05-31 --rule span --save {tmp_path}/answers",
    ]
    for command in commands:
        cli.main(command.split())
    answers_df = spark.read.parquet(f"{tmp_path}/answers").filter("answer > 0")
    assert len(set(collect_sorted_rows(answers_df.select("route", "metric_type")))) == 6
