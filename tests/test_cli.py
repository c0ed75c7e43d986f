"""The command-line runner lists jobs and writes a job's result to a new folder."""

from sparkwrangle.__main__ import available_jobs, main


def test_cli_lists_and_runs(spark, sf0001, tmp_path, capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "daily_trip_stats" in listed and "frame_gray" in listed and set(listed) == set(available_jobs())
    out = str(tmp_path / "daily")
    assert main(["daily_trip_stats", sf0001, out]) == 0
    assert spark.read.parquet(out).count() > 0
