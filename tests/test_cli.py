"""Test the command-line interface and parameter validation."""

from pathlib import Path

import pytest

from poolsight import Period, Rules, TableFolder, cli
from tests.support import day, collect_sorted_rows, make_title, view, write_tables


def test_options_are_passed_to_job(spark, tmp_path):
    views = [
        view(1, 1, "2021-01-01"),
        view(2, 1, "2021-01-01"),
        view(3, 1, "2020-04-05"),
    ]
    data_dir = write_tables(tmp_path / "data", titles=[make_title(1, 1)], views_a=views)
    command = (
        f"trend_and_budget_report {data_dir} --start 2021-01-01 --end 2021-01-31 --held 8 "
        f"--quota 9 --namespace january --store {tmp_path / 'store'} --output {tmp_path / 'out'}"
    )
    cli.run(spark, cli.parse_args(command.split()))
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert collect_sorted_rows(
        output_df, "peak_day_ever", "total_quota", "peak_utilization_pct"
    ) == [(2, 9, 25)]
    assert spark.table("january.daily_key_demand").count() == 1


def test_prints_query_result(spark, awkward_dir, capsys):
    cli.run(spark, cli.parse_args(["flag_share", awkward_dir]))
    assert "content_count" in capsys.readouterr().out


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        cli.parse_args(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.discover_commands())


@pytest.mark.parametrize("document", ["README.md", "docs/results.md"])
def test_every_command_is_documented(document):
    text = (Path(__file__).parent.parent / document).read_text(encoding="utf-8")
    assert [name for name in cli.discover_commands() if f"`{name}`" not in text] == []


def test_rejects_invalid_parameters(spark, tmp_path):
    with pytest.raises(ValueError, match="before its start"):
        Period(day("2020-02-01"), day("2020-01-01"))
    with pytest.raises(ValueError, match="entitling service"):
        Rules(service_ids=())
    with pytest.raises(FileNotFoundError, match="no table titles"):
        TableFolder(spark, tmp_path)["titles"]
