"""Jobs over a folder of stored trade tables.

Each job takes ``(spark, tables_dir)``, reads ``<tables_dir>/<table>.parquet``
and returns a DataFrame.  Dashboard jobs take an ``as_of`` instant that plays
the role of "now"; stored tables are replayed at ``REPLAY_AS_OF``, the end of
the week the sample tables record, unless another instant is passed.
"""

from __future__ import annotations

from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbook.functions.labels import money_label, plain_label
from tickbook.functions.timecols import display_zone
from tickbook.operators import bars as bar_ops
from tickbook.operators import counts as count_ops
from tickbook.operators import snapshots
from tickbook.operators.align import pair_spreads, spreads_long
from tickbook.plans import dashboards as dash
from tickbook.schemas import MINUTE_DASHBOARD, TEN_SECOND_DASHBOARD, check_stored
from tickbook.session import run_dir
from tickbook.sources.tables import read_table

# Instant at which stored tables are replayed: 2024-02-05 00:00:00 UTC.
REPLAY_AS_OF = "2024-02-05T00:00:00+00:00"


def _mart(spark, d):
    return read_table(spark, d, "mart_trades")


def _exact(spark, d):
    return read_table(spark, d, "exact_trades")


# --- one-minute dashboard family (double-price mart) -------------------------

def minute_dashboard(spark: SparkSession, tables_dir: str, as_of=REPLAY_AS_OF,
                     lookback_hours: float = 24) -> DataFrame:
    return dash.minute_dashboard(_mart(spark, tables_dir), as_of, lookback_hours)


def minute_dashboard_zero_fill(spark: SparkSession, tables_dir: str, as_of=REPLAY_AS_OF,
                               lookback_hours: float = 24) -> DataFrame:
    return dash.minute_dashboard(_mart(spark, tables_dir), as_of, lookback_hours, missing="zero")


def latest_snapshot(spark: SparkSession, tables_dir: str, as_of=REPLAY_AS_OF,
                    lookback_hours: float = 24) -> DataFrame:
    return snapshots.latest_row(minute_dashboard(spark, tables_dir, as_of, lookback_hours))


def minute_avg_price(spark: SparkSession, tables_dir: str, as_of=REPLAY_AS_OF,
                     lookback_hours: float = 24) -> DataFrame:
    return bar_ops.minute_bars(_mart(spark, tables_dir), as_of, lookback_hours) \
        .select("symbol", "minute", "price", F.col("trades").cast("bigint"))


def moving_avg_per_symbol(spark: SparkSession, tables_dir: str, as_of=REPLAY_AS_OF,
                          lookback_hours: float = 24) -> DataFrame:
    return dash.symbol_moving_averages(_mart(spark, tables_dir), as_of, lookback_hours) \
        .select("symbol", "minute", "price", "ma")


def moving_avg_span(spark: SparkSession, tables_dir: str, as_of=REPLAY_AS_OF,
                    lookback_hours: float = 24) -> DataFrame:
    return dash.moving_average_span(_mart(spark, tables_dir), as_of, lookback_hours)


def align_series_left(spark: SparkSession, tables_dir: str, as_of=REPLAY_AS_OF,
                      lookback_hours: float = 24) -> DataFrame:
    return dash.align_series_left(_mart(spark, tables_dir), as_of, lookback_hours)


def complete_rows_filter(spark: SparkSession, tables_dir: str, as_of=REPLAY_AS_OF,
                         lookback_hours: float = 24) -> DataFrame:
    return dash.complete_minutes(_mart(spark, tables_dir), as_of, lookback_hours)


def pair_spreads_job(spark: SparkSession, tables_dir: str, as_of=REPLAY_AS_OF,
                     lookback_hours: float = 24, base: str = dash.BASE,
                     others=dash.OTHERS) -> DataFrame:
    bars = bar_ops.minute_bars(_mart(spark, tables_dir), as_of, lookback_hours, [base, *others])
    return pair_spreads(bars, base, others)


def symbol_spreads_long(spark: SparkSession, tables_dir: str, as_of=REPLAY_AS_OF,
                        lookback_hours: float = 24, base: str = dash.BASE,
                        others=dash.OTHERS) -> DataFrame:
    ma = dash.symbol_moving_averages(_mart(spark, tables_dir), as_of, lookback_hours,
                                     symbols=[base, *others])
    return spreads_long(ma, base, others)


def symbol_series(spark: SparkSession, tables_dir: str, symbol: str = dash.BASE) -> DataFrame:
    return bar_ops.symbol_series(_mart(spark, tables_dir), symbol)


def trade_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bar_ops.trade_buckets(_mart(spark, tables_dir))


# --- ten-second dashboard family (exact mart) --------------------------------

def ten_second_dashboard(spark: SparkSession, tables_dir: str, as_of=REPLAY_AS_OF) -> DataFrame:
    return dash.ten_second_dashboard(_exact(spark, tables_dir), as_of)


def ten_second_dashboard_nan(spark: SparkSession, tables_dir: str, as_of=REPLAY_AS_OF) -> DataFrame:
    return dash.ten_second_dashboard(_exact(spark, tables_dir), as_of, missing="nan")


def ten_second_pivot_avg(spark: SparkSession, tables_dir: str, as_of=REPLAY_AS_OF) -> DataFrame:
    return dash.ten_second_bars(_exact(spark, tables_dir), as_of)


def moving_avg_shared_buckets(spark: SparkSession, tables_dir: str, as_of=REPLAY_AS_OF) -> DataFrame:
    return dash.shared_bucket_averages(_exact(spark, tables_dir), as_of)


def last_hour_counts(spark: SparkSession, tables_dir: str, as_of=REPLAY_AS_OF) -> DataFrame:
    return dash.last_hour_counts(_exact(spark, tables_dir), as_of)


def counts_by_asset(spark: SparkSession, tables_dir: str, as_of=REPLAY_AS_OF) -> DataFrame:
    return count_ops.counts_by_asset(last_hour_counts(spark, tables_dir, as_of))


def attach_counts(spark: SparkSession, tables_dir: str, as_of=REPLAY_AS_OF) -> DataFrame:
    exact = _exact(spark, tables_dir)
    return count_ops.attach_scalars(dash.shared_bucket_averages(exact, as_of),
                                    dash.last_hour_counts(exact, as_of))


def first_last_rows(spark: SparkSession, tables_dir: str, as_of=REPLAY_AS_OF) -> DataFrame:
    return snapshots.first_last_rows(ten_second_dashboard(spark, tables_dir, as_of))


def recent_rows(spark: SparkSession, tables_dir: str, as_of=REPLAY_AS_OF) -> DataFrame:
    return snapshots.recent_rows(ten_second_dashboard(spark, tables_dir, as_of), 100)


def series_summary(spark: SparkSession, tables_dir: str, as_of=REPLAY_AS_OF) -> DataFrame:
    return snapshots.series_summary(ten_second_dashboard(spark, tables_dir, as_of))


def display_zone_times(spark: SparkSession, tables_dir: str, as_of=REPLAY_AS_OF,
                       zone: str = "Europe/Moscow") -> DataFrame:
    d = ten_second_dashboard(spark, tables_dir, as_of)
    return d.select("minute", display_zone(F.col("minute"), zone).alias("local_minute"))


def lookback_filter(spark: SparkSession, tables_dir: str, as_of=REPLAY_AS_OF,
                    hours: float = 24) -> DataFrame:
    return bar_ops.lookback_filter(_exact(spark, tables_dir), as_of, hours)


_LABEL_COLUMNS = ["btc_price", "btc_ma", "eth_price", "eth_ma", "xrp_price", "xrp_ma",
                  "btc_eth_spread", "btc_xrp_spread"]


def money_labels(spark: SparkSession, tables_dir: str, as_of=REPLAY_AS_OF) -> DataFrame:
    """Two-decimal labels of the newest row of each dashboard."""
    def long_form(latest: DataFrame, page: str, label) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                          for c in _LABEL_COLUMNS])
        return (latest.select(F.explode(pairs).alias("p"))
                .select(F.lit(page).alias("page"), "p.column_name", "p.value",
                        label(F.col("p.value")).alias("label")))
    minute = long_form(snapshots.latest_row(minute_dashboard(spark, tables_dir, as_of)),
                       "minute", plain_label)
    ten = long_form(snapshots.latest_row(ten_second_dashboard(spark, tables_dir, as_of)),
                    "ten_second", money_label)
    return minute.unionByName(ten)


def table_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_ops.table_row_counts({n: read_table(spark, tables_dir, n)
                                       for n in ("mart_trades", "exact_trades", "lake_trades")})


def run_dashboard_template(spark: SparkSession, tables_dir: str, as_of=REPLAY_AS_OF,
                           lookback_hours: float = 24) -> DataFrame:
    """Run the editable minute-dashboard text against the double-price mart.

    The mart is exposed under a view name that is passed as the ``table``
    argument, as a user would pass the name of a catalog table.
    """
    import uuid

    from tickbook.plans.template import load_template, run_template
    view = f"mart_trades_{uuid.uuid4().hex[:12]}"
    _mart(spark, tables_dir).createOrReplaceTempView(view)
    return run_template(spark, load_template("minute_dashboard"), view, as_of, lookback_hours)


def run_dashboard_periods(spark: SparkSession, tables_dir: str, as_of=REPLAY_AS_OF,
                          template_dir: str | None = None) -> DataFrame:
    """Both pages' editable query texts for every period that their selectors offer."""
    import uuid

    from tickbook.plans.template import TEMPLATE_DIR, run_template
    parts = []
    for page, table, periods in (("minute", "mart_trades", (1, 24, 168)), ("ten_second", "exact_trades", (1, 6, 12, 24))):
        text = (Path(template_dir or TEMPLATE_DIR) / f"{page}_dashboard.sql").read_text()
        view = f"{table}_{uuid.uuid4().hex[:12]}"
        read_table(spark, tables_dir, table).createOrReplaceTempView(view)
        for hours in periods:
            parts.append(run_template(spark, text, view, as_of, hours)
                         .withColumns({"page": F.lit(page), "hours": F.lit(hours)}))
    columns = ["page", "hours", *[f.name for f in TEN_SECOND_DASHBOARD.fields]]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), reversed(parts)).select(*columns)


def result_schema_check(spark: SparkSession, tables_dir: str, as_of=REPLAY_AS_OF) -> DataFrame:
    """Columns of both dashboards as they come back from storage, by position, name and type.

    Results are written before any column is cast and read again; a missing
    column or a wrong type fails the job.
    """
    rows = []
    for name, result, schema in (("minute", minute_dashboard(spark, tables_dir, as_of), MINUTE_DASHBOARD),
                                 ("ten_second", ten_second_dashboard(spark, tables_dir, as_of), TEN_SECOND_DASHBOARD)):
        path = f"{run_dir(spark, 'schema-check')}/{name}"
        result.write.parquet(path)
        fields = check_stored(spark.read.parquet(path), schema)
        rows += [(name, i, f.name, f.dataType.simpleString().upper()) for i, f in enumerate(fields, start=1)]
    return spark.createDataFrame(rows, "dashboard string, position int, column_name string, column_type string")
