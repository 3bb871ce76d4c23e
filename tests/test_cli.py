"""The command-line runner: lists every job and writes a job's result to a new folder."""

import pytest

from crease.__main__ import job_names, main


def test_lists_every_job():
    names = job_names()
    for expected in ("team_profile", "player_profile", "train_all_models", "stream_match_requests",
                     "cascade_delete", "slice_rows"):
        assert expected in names
    assert "build_session" not in names


def test_runs_a_job_into_a_new_folder(spark, sf0001, tmp_path):
    out = str(tmp_path / "team_profile")
    assert main(["team_profile", sf0001, out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{sf0001}/teams.parquet").count()
    with pytest.raises(Exception):
        main(["team_profile", sf0001, out])
