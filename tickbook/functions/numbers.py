"""Number parsing for decimal text and finiteness checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_BLANKS = r"^\s+|\s+\z"


def trimmed(text: Column) -> Column:
    """The text without surrounding white space of any kind."""
    return F.regexp_replace(text, _BLANKS, "")


def is_finite(x: Column) -> Column:
    """True for a non-NULL double that is neither NaN nor infinite."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


def decimal_text_to_double(text: Column, allow_blanks: bool = False) -> Column:
    """Nearest double of decimal ``text``, or NULL.

    NULL when the text is not a finite decimal number ('abc', '', 'NaN', '-',
    '1.2.3', '12,5') or overflows ('1e999').  With ``allow_blanks`` surrounding
    white space is ignored.
    """
    t = trimmed(text) if allow_blanks else text
    v = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return F.when(is_finite(v), v)
