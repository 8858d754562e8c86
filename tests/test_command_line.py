"""The command line lists the jobs and writes a job's result."""

from tunedeck import jobs
from tunedeck.__main__ import job_names, main


def test_lists_every_job():
    names = job_names()
    assert "album_cards" in names and "daily_run" in names and "catalog" not in names
    assert all(callable(getattr(jobs, n)) for n in names)


def test_job_writes_parquet(spark, data_dir, tmp_path):
    out = str(tmp_path / "albums")
    main(["job", "catalog_albums", "--landed", f"{data_dir}/sf0.001", "--out", out])
    assert spark.read.parquet(out).count() == jobs.catalog_albums(spark, f"{data_dir}/sf0.001").count()
