"""JSON decoding of frame and message text, kept JVM-side.

Text is parsed once into a struct holding, as VARIANT, only the members the
job reads: keys match case-sensitively, a repeated key keeps its last value,
and each value keeps its JSON type (string, integer, decimal, double, NaN,
null, array, object).  Other members are skipped without being built.  Text
that is not exactly one JSON object (blank, truncated, an array, a scalar,
single-quoted pseudo-JSON, an object followed by anything else) does not count:
the text is parsed as the first of two list elements, and only a lone object is
followed by the second.

:func:`with_json_fields` materialises a few typed facts per key in staged
projections (value, JSON type, string, double, long), so rules written on top
of them reference plain columns: the generated code stays small and each fact
is computed once per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbook.functions.numbers import decimal_text_to_double, is_finite

_END = "_tickbook_end_of_text"
_JSON_OPTIONS = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}
_NUMBER_TOKEN = r"(-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|-?Infinity)"
_PAIR = "_json_pair"
OBJ = "_json_obj"
IS_OBJECT = "_json_is_object"
_FLAT = "_json_flat"
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_PLAIN = rf'(?:[^{{}}\[\]"]|{_STRING})*+'
_INNERMOST = rf'({_STRING})|\{{{_PLAIN}\}}|\[{_PLAIN}\]'


def json_members(text: Column, keys: Sequence[str]) -> Column:
    """List of two structs for a text that is one JSON object: the ``keys``
    members (VARIANT), then an end mark."""
    schema = ", ".join(f"`{k}`: VARIANT" for k in keys)
    pair = F.concat(F.lit("["), text, F.lit(f',{{"{_END}":1}}]'))
    return F.from_json(pair, f"array<struct<{schema}, `{_END}`: INT>>", _JSON_OPTIONS)


def _c(key: str, part: str) -> str:
    return f"_json_{key}_{part}"


def with_json_fields(df: DataFrame, text_col: str, keys: Sequence[str]) -> DataFrame:
    """Add the decoded members (``_json_obj``), ``_json_is_object`` and typed
    columns for each key.

    Per key ``k``: ``_json_k_v`` (the VARIANT value), ``_json_k_t`` (its JSON
    type: STRING, BIGINT, DECIMAL(p,s), DOUBLE, ...; NULL when absent or JSON
    null), ``_json_k_s`` (string value), ``_json_k_d`` (number as double, NaN
    and infinities kept) and ``_json_k_l`` (integer that fits a long).
    """
    out = df.withColumn(_PAIR, json_members(F.col(text_col), keys))
    first, second = F.get(_PAIR, 0), F.get(_PAIR, 1)
    whole = (F.size(_PAIR) == 2) & first.isNotNull() & first[_END].isNull() & (second[_END] == 1)
    out = out.select("*", first.alias(OBJ), F.coalesce(whole, F.lit(False)).alias(IS_OBJECT)).drop(_PAIR)
    # Malformed text can still carry members parsed before the error; they do not count.
    out = out.select("*", *[F.when(F.col(IS_OBJECT), F.col(OBJ)[k]).alias(_c(k, "v")) for k in keys])
    out = out.select("*", *[
        F.when(F.col(_c(k, "v")).isNotNull() & ~F.is_variant_null(F.col(_c(k, "v"))),
               F.schema_of_variant(F.col(_c(k, "v")))).alias(_c(k, "t")) for k in keys])
    cols = []
    for k in keys:
        v, t = F.col(_c(k, "v")), F.col(_c(k, "t"))
        is_num = t.isin("BIGINT", "DOUBLE") | t.startswith("DECIMAL")
        cols += [F.when(t == "STRING", F.variant_get(v, "$", "string")).alias(_c(k, "s")),
                 F.when(is_num, F.try_variant_get(v, "$", "double")).alias(_c(k, "d")),
                 F.when(t == "BIGINT", F.variant_get(v, "$", "bigint")).alias(_c(k, "l"))]
    return out.select("*", *cols)


def _depth(text: Column) -> Column:
    """How deep objects and lists are nested in the text, at least 1."""
    brackets = F.split(F.regexp_replace(text, rf'{_STRING}|[^{{}}\[\]]', ""), "")

    def step(at: Column, c: Column) -> Column:
        now = at["now"] + F.when(c.isin("{", "["), 1).when(c.isin("}", "]"), -1).otherwise(0)
        return F.struct(now.alias("now"), F.greatest(at["most"], now).alias("most"))

    return F.aggregate(brackets, F.struct(F.lit(0).alias("now"), F.lit(1).alias("most")), step, lambda at: at["most"])


def _without_nested(text: Column) -> Column:
    """A JSON object's text, its opening brace a comma, without nested objects and lists.

    Each pass cuts the innermost ones, so there are as many passes as levels; strings are kept as they are."""
    flat = F.regexp_replace(text, r"^\s*\{", ",")
    nested = flat.rlike(r"[{\[]")
    cut = F.aggregate(F.sequence(F.lit(1), _depth(flat)), flat, lambda rest, _: F.regexp_replace(rest, _INNERMOST, "$1"))
    return F.when(nested, cut).otherwise(flat)


def with_number_tokens(df: DataFrame, text_col: str, keys: Sequence[str]) -> DataFrame:
    """Add ``_json_k_tok``: the number token written under key ``k`` in the text.

    Nested objects and lists, which may repeat the key, are cut out first.
    Among the ``"k":`` members whose value is a bare number, the last whose
    value equals the parsed member is taken.  The text is searched only for members that parsed as
    numbers; strings need no token.  Needs :func:`with_json_fields` first.
    """
    def token(k):
        d = F.col(_c(k, "d"))
        found = F.regexp_extract_all(F.col(_FLAT), F.lit(r'[{,]\s*"' + k + r'"\s*:\s*' + _NUMBER_TOKEN), F.lit(1))
        same = F.filter(found, lambda t: t.try_cast("double").eqNullSafe(d) | ((t == "NaN") & F.isnan(d)))
        return F.when(d.isNotNull(), F.try_element_at(same, F.lit(-1)))

    # Text that is no object needs no token; the parser takes at most 1,000 levels, which bounds the passes.
    flat = df.withColumn(_FLAT, F.when(F.col(IS_OBJECT), _without_nested(F.col(text_col))))
    return flat.select("*", *[token(k).alias(_c(k, "tok")) for k in keys])


def with_parsed_numbers(df: DataFrame, keys: Sequence[str], exact: bool = False) -> DataFrame:
    """Add ``_json_k_num``: the member as a finite double, computed once per row.

    Without ``exact`` a JSON number or text holding a decimal number (blanks
    allowed) qualifies; with ``exact`` only a JSON string holding a decimal
    number does (see :meth:`JsonField.finite_number`).
    """
    cols = []
    for k in keys:
        f = JsonField(k)
        cols.append((decimal_text_to_double(f.string) if exact else f.finite_number()).alias(_c(k, "num")))
    return df.select("*", *cols)


def drop_json_fields(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_json_")])


class JsonField:
    """Typed views of one member, over the columns of :func:`with_json_fields`."""

    def __init__(self, key: str):
        self.key = key
        self.value = F.col(_c(key, "v"))
        self.kind = F.col(_c(key, "t"))

    @property
    def present(self) -> Column:
        """The key exists and its value is not JSON null."""
        return self.kind.isNotNull()

    @property
    def is_string(self) -> Column:
        return F.coalesce(self.kind == "STRING", F.lit(False))

    @property
    def is_number(self) -> Column:
        return self.double.isNotNull()

    @property
    def is_integer(self) -> Column:
        """A JSON integer token that fits a 64-bit long."""
        return self.long.isNotNull()

    @property
    def string(self) -> Column:
        """The string value, unquoted; NULL unless the member is a JSON string."""
        return F.col(_c(self.key, "s"))

    @property
    def double(self) -> Column:
        """The number as a double (NaN and infinities kept); NULL unless a JSON number."""
        return F.col(_c(self.key, "d"))

    @property
    def long(self) -> Column:
        return F.col(_c(self.key, "l"))

    @property
    def parsed(self) -> Column:
        """The finite double of :func:`with_parsed_numbers`."""
        return F.col(_c(self.key, "num"))

    @property
    def json_text(self) -> Column:
        """The member's JSON text: strings unquoted, numbers as written.

        Needs :func:`with_number_tokens`: number spelling is taken from the
        source text, so '128012.0' and '0.00026536' keep their form; the
        canonical text is the fallback.
        """
        d = self.double
        bare = (F.when(F.isnan(d), F.lit("NaN")).when(d == float("inf"), F.lit("Infinity"))
                .when(d == float("-inf"), F.lit("-Infinity")))
        canonical = F.coalesce(bare, F.to_json(self.value), self.value.cast("string"))
        number_text = F.coalesce(F.col(_c(self.key, "tok")), canonical)
        return (F.when(~self.present, F.lit(None))
                .when(self.is_string, self.string)
                .when(self.is_number, number_text)
                .otherwise(F.to_json(self.value)))

    def finite_number(self) -> Column:
        """A finite double from a JSON number or from text holding a decimal
        number (surrounding blanks allowed)."""
        from_number = F.when(is_finite(self.double), self.double)
        from_text = decimal_text_to_double(self.string, allow_blanks=True)
        return F.coalesce(from_number, from_text)

    def finite_decimal_string(self) -> Column:
        """The exact text of a JSON string that holds a finite decimal number, else NULL."""
        return F.when(decimal_text_to_double(self.string).isNotNull(), self.string)
