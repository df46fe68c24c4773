"""Two-decimal price labels for dashboard headlines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _special(x: Column, prefix: str) -> Column:
    return (F.when(F.isnan(x), F.lit(prefix + "nan"))
            .when(x == float("inf"), F.lit(prefix + "inf"))
            .when(x == float("-inf"), F.lit(prefix + "-inf")))


def plain_label(x: Column) -> Column:
    """'42150.13', '-3.50': correctly rounded from the binary value; 'nan' for NaN."""
    return F.when(x.isNull(), F.lit(None)).otherwise(
        F.coalesce(_special(x, ""), F.regexp_replace(F.format_number(x, 2), ",", "")))


def money_label(x: Column) -> Column:
    """'$42,150.13', '$-3.50' with comma thousands separators; '$nan' for NaN."""
    return F.when(x.isNull(), F.lit(None)).otherwise(
        F.coalesce(_special(x, "$"), F.concat(F.lit("$"), F.format_number(x, 2))))
