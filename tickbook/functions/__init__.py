"""Column expressions shared by the jobs.  All run JVM-side, inside codegen."""

from tickbook.functions.jsoncols import JsonField, json_members, with_json_fields, with_number_tokens
from tickbook.functions.numbers import decimal_text_to_double, is_finite
from tickbook.functions.timecols import (
    as_of_instant,
    display_zone,
    epoch_ms_to_timestamp,
    floor_to_minute,
    floor_to_seconds,
    lookback_cutoff,
    month_keys,
    utc_text,
    yyyymm_of,
)
from tickbook.functions.labels import money_label, plain_label

__all__ = [
    "JsonField", "json_members", "with_json_fields", "with_number_tokens",
    "as_of_instant", "decimal_text_to_double", "display_zone", "epoch_ms_to_timestamp",
    "floor_to_minute", "floor_to_seconds", "is_finite", "lookback_cutoff", "money_label",
    "month_keys", "plain_label", "utc_text", "yyyymm_of",
]
