"""The command line lists jobs and writes a job's result to a new folder."""

import os

import pytest

from stormline.__main__ import main

ROOT = os.environ["TEST_DATA_DIR"]


def test_list_names_every_job(capsys):
    main(["list"])
    out = capsys.readouterr().out
    assert "daily_summary:" in out and "streaming_ingest_payloads:" in out


def test_run_writes_new_folder_only(spark, tmp_path):
    out = str(tmp_path / "coverage")
    main(["daily_coverage", os.path.join(ROOT, "sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(Exception):
        main(["daily_coverage", os.path.join(ROOT, "sf0.001"), "--out", out])
    main(["daily_coverage", os.path.join(ROOT, "sf0.001"), "--out", out, "--replace"])
