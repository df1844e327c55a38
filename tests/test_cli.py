from datetime import date

import pytest

from payrisk import cli
from payrisk.plans import rollups_sql
from tests.support import assert_same_rows, run_sql


def test_options_are_parsed_by_parameter_type():
    options = cli.build_parser().parse_args(
        [
            "nightly_fact_load",
            "--data-dir",
            "in",
            "--output-dir",
            "out",
            "--day",
            "2024-02-01",
            "--resume",
        ]
    )
    assert (options.day, options.last_day, options.resume) == (
        date(2024, 2, 1),
        None,
        True,
    )
    options = cli.build_parser().parse_args(
        ["reply_text_descriptors", "--data-dir", "in", "--refusal", "no", "never"]
    )
    assert options.refusal == ["no", "never"]


def test_help_prints_usage_for_every_job(capsys):
    parser = cli.build_parser()
    for argv in (["--help"], *([name, "--help"] for name in cli.JOBS)):
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args(argv)
        assert "usage" in capsys.readouterr().out


def test_job_runs_and_saves_result(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        cli.main(
            [
                "daily_stats",
                "--data-dir",
                small_dir,
                "--day",
                "2024-02-01",
                "--save-to",
                output_path,
            ]
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(output_path),
        run_sql(small_dir, f"{rollups_sql.DAILY_STATS} HAVING date = '2024-02-01'"),
    )


@pytest.mark.parametrize(("job", "option"), [("nightly_rollups", "--output-dir")])
def test_output_location_is_required(capsys, job, option):
    with pytest.raises(SystemExit, match="2"):
        cli.main([job, "--data-dir", "in"])
    assert f"required: {option}" in capsys.readouterr().err
