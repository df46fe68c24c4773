"""The command line lists the jobs and runs one over a folder of tables."""

from tickbook.__main__ import available_jobs, main


def test_every_job_is_listed():
    jobs = available_jobs()
    assert {"minute_dashboard", "ten_second_dashboard", "classify_frames", "serve_minute_dashboard",
            "consumer_lag", "lake_to_mart_backfill"} <= set(jobs)


def test_runs_a_job_into_parquet(spark, data_dir, tmp_path):
    out = str(tmp_path / "counts")
    main(["last_hour_counts", f"{data_dir}/sf0.01", "--as-of", "2024-02-05T00:00:00Z", "--out", out])
    row = spark.read.parquet(out).first()
    assert set(row.asDict()) == {"btc_count", "eth_count", "xrp_count"}
