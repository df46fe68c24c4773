"""Editable dashboard query text run with a table name and a lookback as arguments.

Templates are Spark SQL with named parameters: ``IDENTIFIER(:table)`` for the
table, ``:cutoff`` for the lookback bound and ``:last_hour`` for the start of the last hour, so arguments are bound, never
pasted into the text.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tickbook.functions.timecols import as_of_instant

TEMPLATE_DIR = Path(__file__).parent / "templates"


def load_template(name: str) -> str:
    return (TEMPLATE_DIR / f"{name}.sql").read_text()


def run_template(spark: SparkSession, text: str, table: str, as_of, lookback_hours: float) -> DataFrame:
    """Run ``text`` with ``:table`` bound to a table or view name and ``:cutoff``
    to ``as_of - lookback_hours`` (None: now)."""
    now = as_of_instant(as_of) or datetime.now(timezone.utc)
    cutoff = now - timedelta(hours=lookback_hours)
    args = {"table": table, "cutoff": cutoff, "last_hour": now - timedelta(hours=1)}
    return spark.sql(text, args=args)
