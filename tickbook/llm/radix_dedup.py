"""Exact duplicates by distributed most-significant-digit radix partitioning.

Texts are compared after their white space is deleted.  The documents are
split by their length and first bytes; groups of one are done.  The others are
split again by their next bytes, with a wider digit each round, until every
group holds a single document or its texts have ended.  Members of a group that
has ended agree in every byte, so equality rests on the texts themselves, not
on a digest.  Rounds grow with the logarithm of the longest repeated text.

Each round counts digits (partial counts first, so a group of any size reaches
one row per task) and joins the counts back; only texts that may still have an
equal are kept, in a checkpoint.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbook.llm.rows import with_row_key
from tickbook.session import shared_dir

FIRST_DIGIT = 64
WIDEN = 32


def without_space(text: Column) -> Column:
    """The text without its spaces, tabs and line breaks; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def _split(rows: DataFrame, digit: Column, round_no: int) -> DataFrame:
    """Give rows that share group and digit a new group; null where a row is alone."""
    keyed = rows.withColumn("_digit", digit)
    keys = [c for c in ("_size", "_round", "_group") if c in rows.columns]
    groups = (keyed.groupBy(*keys, "_digit").count().where("count > 1")
              .select(*keys, "_digit", F.monotonically_increasing_id().alias("_next")).checkpoint())
    return (keyed.join(groups, [*keys, "_digit"], "left")
            .drop("_digit", "_round", "_group")
            .withColumns({"_group": F.col("_next"), "_round": F.lit(round_no)}).drop("_next"))


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` (of the text without white space).

    Of equal texts the row with the most characters stays, then the smallest
    id.  Null and empty texts equal each other.  Among fully repeated rows (same
    id, same text) one is ``kept``.  A null id sorts after all others.  An empty
    table gives no rows; other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    plain = without_space(F.col(text_col))
    rows = docs.select(
        F.col(id_col).alias("_id"), F.length(F.coalesce(text_col, F.lit(""))).alias("_chars"),
        plain.cast("binary").alias("_rest"))
    rows = rows.withColumns({"_size": F.octet_length("_rest"), "_sha": F.sha2("_rest", 256)})
    state = _split(rows, F.substring("_rest", 1, FIRST_DIGIT), 0)
    state = state.withColumn("_rest", F.when(F.col("_group").isNotNull(), F.col("_rest"))).checkpoint()
    alone_or_ended, at, width = [], FIRST_DIGIT, FIRST_DIGIT * WIDEN
    longest = state.where("_group IS NOT NULL").agg(F.max("_size")).first()[0] or 0
    while at < longest:
        going = F.col("_group").isNotNull() & (F.col("_size") > at)
        alone_or_ended.append(state.where(~going).drop("_rest"))
        state = _split(state.where(going), F.substring("_rest", at + 1, width), len(alone_or_ended)).checkpoint()
        at, width = at + width, width * WIDEN
    done = reduce(DataFrame.unionByName, [*alone_or_ended, state.drop("_rest")])
    return _choose(done).withColumnRenamed("_id", id_col)


def _choose(done: DataFrame) -> DataFrame:
    """Per group the row that stays, joined back to the members."""
    rank = F.struct((-F.col("_chars")).alias("c"), F.col("_id").isNull().alias("n"), F.col("_id").alias("i"),
                    F.col("_row").alias("r"))
    done = done.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    best = (done.where("_group IS NOT NULL").groupBy("_round", "_group")
            .agg(F.min(rank).alias("_best"), F.count(F.lit(1)).alias("_members")))
    members = done.where("_group IS NOT NULL").join(best, ["_round", "_group"])
    shown = members.select("_id", F.col("_best.i").alias("keep_id"), F.col("_members").alias("group_size"),
                           (F.col("_row") == F.col("_best.r")).alias("kept"), F.col("_sha").alias("text_sha256"))
    single = done.where("_group IS NULL").select(
        "_id", F.col("_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), F.col("_sha").alias("text_sha256"))
    return single.unionByName(shown)


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document, with all its columns, of each group of equal texts.

    Null and empty texts equal each other; of repeated rows one stays; an empty table stays empty.
    """
    keyed, key = with_row_key(docs, id_col)
    kept = exact_groups(keyed, key, text_col).where("kept").select(key)
    return keyed.join(kept, key, "left_semi").drop(key)
