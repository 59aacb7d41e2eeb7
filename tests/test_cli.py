"""The command-line runner lists every job and runs one."""

from aerolake import __main__ as cli


def test_lists_every_job():
    names = cli.job_names()
    for name in ("gold_wide", "readings_wide", "bronze_load", "full_rebuild", "late_redelivery"):
        assert name in names
    assert all(not n.startswith("_") for n in names)


def test_runs_a_job_and_writes_its_rows(spark, odd_root, tmp_path):
    out = str(tmp_path / "status")
    cli.main(["station_latest_status", odd_root, "--out", out])
    assert spark.read.parquet(out).count() > 0
