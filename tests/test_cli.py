"""The command line lists and runs jobs."""

import os

from quarry import jobs
from quarry.__main__ import main


def test_list_names_every_job(capsys):
    main(["--list"])
    names = capsys.readouterr().out.split()
    assert names == jobs.names() and len(names) == len(set(names))
    assert all(callable(jobs.job(n)) for n in names)


def test_runs_a_job_with_an_output_folder(spark, capsys, tmp_path):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = str(tmp_path / "ranges")
    main(["temp_range", data, "--out", out, "--show", "3"])
    assert "station" in capsys.readouterr().out
    assert any(f.startswith("part-") for f in os.listdir(out))


def test_explain_prints_the_plan(spark, capsys):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    main(["subreddit_score_stats", data, "--explain"])
    out = capsys.readouterr().out
    assert "Physical Plan" in out and "HashAggregate" in out
