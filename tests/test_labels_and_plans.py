"""Price labels and the shape of the physical plans."""

import pytest
from pyspark.sql import functions as F

from tickbook.functions.labels import money_label, plain_label
from tickbook.plans import ingest_jobs, jobs


@pytest.mark.parametrize("x", [42150.125, 2.675, -3.5, 0.005, 1234567.891, 0.0, -0.001, 1e21, 0.125])
def test_labels_round_like_python(spark, x):
    r = spark.createDataFrame([(x,)], "v double").select(plain_label(F.col("v")), money_label(F.col("v"))).first()
    assert r[0] == f"{x:.2f}"
    assert r[1] == f"${x:,.2f}"


def test_label_specials(spark):
    df = spark.createDataFrame([(float("nan"),), (None,)], "v double")
    got = [tuple(r) for r in df.select(plain_label(F.col("v")), money_label(F.col("v"))).collect()]
    assert got == [("nan", "$nan"), (None, None)]


def _formatted(spark, df):
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("job", [jobs.minute_dashboard, jobs.moving_avg_shared_buckets, jobs.moving_avg_per_symbol, jobs.moving_avg_span])
def test_averages_read_the_trades_once(spark, data_dir, job):
    """Positions and averages both need the bars; they share one scan and one shuffle."""
    result = job(spark, f"{data_dir}/sf0.01")
    assert "ExistingRDD" not in _formatted(spark, result) and "PythonUDF" not in _formatted(spark, result)
    result.collect()
    ran = result._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert ran.count("FileScan parquet") == 1
    assert "PushedFilters: [IsNotNull(" in ran


def test_classification_stays_in_generated_code(spark, data_dir):
    df = ingest_jobs.classify_frames(spark, f"{data_dir}/sf0.01")
    formatted = _formatted(spark, df)
    assert "PythonUDF" not in formatted and "BatchEvalPython" not in formatted
    assert "BroadcastHashJoin" in formatted


def test_money_labels_job_matches_python_formatting(spark, data_dir):
    rows = jobs.money_labels(spark, f"{data_dir}/sf0.01").collect()
    assert {r.page for r in rows} == {"minute", "ten_second"}
    assert len(rows) == 16
    for r in rows:
        if r.value is None:
            assert r.label is None
        elif r.page == "minute":
            assert r.label == f"{r.value:.2f}"
        else:
            assert r.label == f"${r.value:,.2f}"


def test_result_schema_check_lists_fixed_columns(spark, data_dir):
    rows = jobs.result_schema_check(spark, f"{data_dir}/sf0.01").collect()
    minute = [(r.position, r.column_name, r.column_type) for r in rows if r.dashboard == "minute"]
    ten = [(r.position, r.column_name, r.column_type) for r in rows if r.dashboard == "ten_second"]
    assert minute[0] == (1, "minute", "TIMESTAMP") and len(minute) == 9
    assert all(t == "DOUBLE" for _, _, t in minute[1:])
    assert ten[:9] == minute and [t for _, _, t in ten[9:]] == ["BIGINT"] * 3


def test_conform_refuses_a_missing_column(spark):
    from tickbook.schemas import MINUTE_DASHBOARD, MissingColumnError, conform
    df = spark.createDataFrame([], "minute timestamp, btc_price double")
    with pytest.raises(MissingColumnError):
        conform(df, MINUTE_DASHBOARD)
