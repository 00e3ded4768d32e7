"""Tests for running jobs from the command line with job-specific parameters."""

import pytest

from seriesflow import cli
from seriesflow.models.forest import Setting


def test_job_accepts_parameters_and_writes_result(spark, awkward_dir, output):
    cli.main(
        [
            "records_page",
            awkward_dir,
            "--limit",
            "3",
            "--offset",
            "2",
            "--result",
            output,
        ]
    )
    assert sorted(row.position for row in spark.read.parquet(output).collect()) == [
        1,
        2,
        3,
    ]


@pytest.mark.parametrize("option", ["--limit=201", "--limit=0", "--offset=-1"])
def test_rejects_invalid_pagination(awkward_dir, option):
    with pytest.raises(ValueError, match="a page needs"):
        cli.main(["docs_page", awkward_dir, option])


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert "end_to_end_refresh" in capsys.readouterr().out


def test_forest_setting_parses_tree_count_and_depth():
    assert cli.forest_setting("50x12") == Setting(max_depth=12, trees=50)
