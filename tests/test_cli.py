import pytest

from corvane import cli
from corvane.plans import routes_sql
from tests.support import assert_same_rows, run_sql


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    assert "search_by_term" in parser.format_help()
    for job_name in cli.find_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job_name, "--help"])
        assert "--save" in capsys.readouterr().out


def test_options_are_passed_to_job(spark, odd_dir, capsys):
    cli.main(["term_spot_lookup", odd_dir, "--terms", "Fish", "war", "--k", "1"])
    stdout = capsys.readouterr().out
    assert stdout.count("fish") == stdout.count("war") == 1


def test_streaming_job_retains_checkpoint_and_saves_result(spark, odd_dir, tmp_path):
    output, checkpoint, result = (
        str(tmp_path / name) for name in ("out", "checkpoint", "result")
    )
    cli.main(
        [
            "stream_airport_degrees",
            odd_dir,
            "--target",
            output,
            checkpoint,
            "--save",
            result,
        ]
    )
    assert_same_rows(
        spark.read.parquet(result), run_sql(routes_sql.AIRPORT_DEGREES, odd_dir)
    )
    assert (tmp_path / "checkpoint" / "commits" / "0").exists()
