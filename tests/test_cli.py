"""The command-line entry lists every job and runs one to Parquet."""

import tempfile

import pytest
from macropanel.__main__ import available_jobs, main


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert {"decade_averages", "full_refresh_run", "readings_stream_latest", "panel_vintage_diff"} <= listed
    assert listed == set(available_jobs())
    assert all(fn.__doc__ for fn in available_jobs().values())


def test_runs_a_job_to_parquet(spark, sf0001):
    out = tempfile.mkdtemp(prefix="cli-", dir="/tmp") + "/q2"
    assert main(["decade_averages", sf0001, out]) == 0
    assert spark.read.parquet(out).columns[:2] == ["entity", "decade"]


def test_run_parameters_reach_the_job(spark, sf0001):
    out = tempfile.mkdtemp(prefix="cli-", dir="/tmp") + "/fact"
    options = ["--run-time", "2026-07-01T06:00:00", "--source-label", "evening load"]
    assert main(["load_fact", sf0001, out, *options]) == 0
    stamps = spark.read.parquet(out).selectExpr("data_source", "cast(loaded_at as string) as at").distinct().collect()
    assert [tuple(r) for r in stamps] == [("evening load", "2026-07-01 06:00:00")]


def test_a_parameter_the_job_lacks_is_refused(sf0001):
    with pytest.raises(SystemExit):
        main(["decade_averages", sf0001, "/tmp/unused", "--as-of", "2023-01-01"])
