"""The command-line runner."""

import os

from ladenbuch.__main__ import job_names, main

from .conftest import data_dir


def test_list_shows_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "marketing_attribution" in out and "gold_refresh" in out
    assert len(out.strip().splitlines()) == len(job_names()) >= 75


def test_runs_a_job_into_a_new_folder(spark, scratch_dir):
    target = os.path.join(scratch_dir, "attribution")
    assert main(["marketing_attribution", data_dir("sf0.001"), "--output", target]) == 0
    assert spark.read.parquet(target).count() == 4
    assert not spark.sparkContext._jsc.sc().isStopped()
