"""Quality rules for documents, with lines that a host repeats in many of them.

Menus, notices and other boilerplate stand on many pages of a host.  Lines are
normalised and hashed; for each host and line the different documents that hold it
are counted.  Lines in more than ``most_docs`` of them are taken away, and a document
that has hardly any text left is rejected.  Besides, a document fails for
itself if it has very few words or repeats long passages.

Only DataFrame functions are used.  Texts are read once, into a narrow table of
counts and line hashes; copies of a document count once, so that a page that was
captured a thousand times is not its own boilerplate.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbook.session import shared_dir

_SPACE = r"[\x20\x09-\x0D]+"
_WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used, also in lambdas."""
    return F.get(F.transform(F.array(value), use), 0)


def _window_hashes(words: Column) -> Column:
    """A hash of every ``_WINDOW`` words in a row."""
    each = lambda _, i: F.xxhash64(*[F.get(words, i + k) for k in range(_WINDOW)])
    return F.transform(F.slice(words, F.lit(1), F.greatest(F.size(words) - (_WINDOW - 1), F.lit(0))), each)


def _covered_words(windows: Column) -> Column:
    """How many words lie in windows that occur twice or more.

    Equal windows are neighbours when sorted; each repeated one adds the words that the one before it in the text lacks."""
    ordered = F.sort_array(F.transform(windows, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))
    same = lambda a, b: F.coalesce(a["x"] == b["x"], F.lit(False))
    repeated = _bound(ordered, lambda o: F.filter(o, lambda e, k: same(F.get(o, k - 1), e) | same(F.get(o, k + 1), e)))
    places = F.sort_array(F.transform(repeated, lambda e: e["i"]))
    start = F.struct(F.lit(0).alias("n"), F.lit(-_WINDOW).alias("last"))
    return F.aggregate(places, start, lambda s, i: F.struct(
        (s["n"] + F.least(i - s["last"], F.lit(_WINDOW))).alias("n"), i.alias("last")), lambda s: s["n"])


def _line_hash(line: Column) -> Column:
    """The same for lines that differ only in case and white space."""
    return F.xxhash64(F.trim(F.regexp_replace(F.lower(line), _SPACE, " ")))


def _measured(docs: DataFrame, host_col: str, id_col: str, text_col: str) -> DataFrame:
    """Counts and line hashes of every document, with a number for each row."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"), text.alias("text"))
    rows = rows.select("*", F.filter(F.split("text", _SPACE), lambda w: w != "").alias("words"),
                       F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    rows = rows.select("*", _window_hashes(F.col("words")).alias("windows"))
    long = lambda x: x.cast("long")
    return rows.select(
        "id", "host", F.monotonically_increasing_id().alias("row"), F.xxhash64("text").alias("copy"),
        long(F.size("words")).alias("n_words"),
        long(F.length(F.regexp_replace("text", _SPACE, ""))).alias("word_chars"),
        long(F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", ""))).alias("n_symbols"),
        long(F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        long(F.when(F.size(F.array_distinct("windows")) < F.size("windows"), _covered_words(F.col("windows")))
             .otherwise(0)).alias("n_repeat_words"),
        F.transform("lines", lambda x: F.struct(_line_hash(x).alias("line"), F.length(x).alias("chars"))).alias("lines"))


def judge_documents(docs: DataFrame, most_docs: int = 20, least_left: float = 0.2, host_col: str = "source",
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: the id, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed``, ``removed_chars`` (in lines that more than ``most_docs`` different documents of the host hold) and ``kept``.

    A document is kept if it doesn't fail for itself and at least ``least_left`` of the
    characters of its lines remain.  A null or empty text has no words and fails.  Documents without a host
    are one host.  Repeated rows give repeated results, an empty table none; other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    rows = _measured(docs, host_col, id_col, text_col).checkpoint()
    different = rows.select("host", "copy", F.array_distinct(F.transform("lines", lambda x: x["line"])).alias("lines")) \
        .dropDuplicates(["host", "copy"])
    frequent = (different.select("host", F.explode("lines").alias("line")).groupBy("host", "line").count()
                .where(F.col("count") > most_docs).select("host", "line"))
    removed = (rows.select("row", "host", F.inline("lines")).join(frequent, ["host", "line"])
               .groupBy("row").agg(F.sum("chars").alias("removed")))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    total = F.aggregate("lines", F.lit(0).cast("long"), lambda n, x: n + x["chars"])
    judged = rows.join(removed, "row", "left").withColumns({
        "base_failed": failed, "removed_chars": F.coalesce("removed", F.lit(0)).cast("long"), "total": total})
    return judged.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "removed_chars",
        (~F.col("base_failed") & (F.col("total") - F.col("removed_chars") >= least_left * F.col("total"))).alias("kept"))
