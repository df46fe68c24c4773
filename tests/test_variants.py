"""Frames to dashboards through the mart tables, month repair, archive upkeep and query periods."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from tickbook.plans import jobs, lake_jobs, stream_jobs
from tickbook.schemas import MINUTE_DASHBOARD, MissingColumnError, check_stored
from tickbook.session import run_dir
from tickbook.sources import storage


def key(rows):
    return Counter(str(tuple(r)) for r in rows)


def rounded(df):
    """The rows of a dashboard, with sums taken in any order."""
    return key(df.select("minute", *[F.round(c, 6) for c in df.columns[1:]]).collect())


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.01"


def test_rejects_are_appended(spark, tables):
    path = f"{run_dir(spark, 'test-rejects')}/rejects"
    counts = [stream_jobs.quarantine_rejected_frames(spark, tables, path).count() for _ in range(2)]
    assert counts[1] == 2 * counts[0] > 0


def test_snapshot_can_be_published_again_after_a_stop(spark):
    """A stop after publishing, before the batch is recorded, repeats the same version."""
    root = run_dir(spark, "test-publish")
    for value in (1, 2):
        storage.publish_snapshot(spark.range(value), root, "000000000007")
    assert storage.read_snapshot(spark, root, "id long").count() == 2


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_repeated_uploads(spark, data_dir, name):
    files = defaultdict(Counter)
    for r in spark.read.parquet(f"{data_dir}/{name}/lake_trades.parquet").collect():
        files[r.year, r.month, r.object_name][str((r.symbol, r.price, r.quantity, r.trade_time))] += 1
    stamped = []
    for (year, month, file), rows in files.items():
        try:
            stamped.append((datetime.strptime(file[-27:], "%Y_%m_%d_%H_%M_%S.parquet"), file, year, month, rows))
        except ValueError:
            pass
    want = set()
    for at, file, year, month, rows in stamped:
        first = min(((t, f) for t, f, y, m, r in stamped if (y, m) == (year, month) and r == rows
                     and timedelta(0) < at - t <= timedelta(seconds=90)), default=None)
        if first:
            want.add((file, first[1], rows.total()))
    assert {tuple(r) for r in lake_jobs.lake_repeated_uploads(spark, f"{data_dir}/{name}").collect()} == want


def test_query_texts_give_the_dashboards(spark, tables, tmp_path):
    periods = jobs.run_dashboard_periods(spark, tables)
    for page, want in (("minute", jobs.minute_dashboard(spark, tables)), ("ten_second", jobs.ten_second_dashboard(spark, tables))):
        got = periods.where((F.col("page") == page) & (F.col("hours") == 24)).select(*want.columns)
        assert rounded(got) == rounded(want)
    (tmp_path / "minute_dashboard.sql").write_text("SELECT broken FROM")
    with pytest.raises(Exception, match="PARSE|broken"):
        jobs.run_dashboard_periods(spark, tables, template_dir=str(tmp_path))


def test_stored_result_with_a_wrong_type_fails(spark):
    right = spark.createDataFrame([], MINUTE_DASHBOARD)
    assert len(check_stored(right, MINUTE_DASHBOARD)) == 9
    with pytest.raises(TypeError):
        check_stored(right.withColumn("btc_price", F.col("btc_price").cast("string")), MINUTE_DASHBOARD)
    with pytest.raises(MissingColumnError):
        check_stored(right.drop("eth_ma"), MINUTE_DASHBOARD)
