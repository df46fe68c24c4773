"""URL filtering against dated lists, as the lists stood when each page was fetched.

List changes (an entry was added or removed on a date) become validity
intervals.  Every capture is then held against the entries that were active at its fetch
time: an as-of join.  An entry is a domain, which covers its subdomains, with an
optional path prefix.

Lists meet pages, not captures: each distinct host and path is looked up once, under
the host and its parent domains and under those beginnings of the path that are as long as some entry.
Only the intervals of entries that cover a page travel back to its captures, so neither a page with very many
captures nor a domain with very many entries is a burden.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """The lower-case host of a URL, without user, port and trailing dot; null where there is none."""
    host = F.lower(F.regexp_extract(F.trim(url), r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//(?:[^/?#@]*@)?([^/:?#]+)", 1))
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


def path_of(url: Column) -> Column:
    """The path of a URL, from its first slash; ``/`` where there is none."""
    path = F.regexp_extract(F.trim(url), r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//[^/?#]*(/[^?#]*)", 1)
    return F.when(path == "", "/").otherwise(path)


def validity_intervals(changes: DataFrame) -> DataFrame:
    """``list_name, domain, path, valid_from, valid_to`` from the columns
    ``list_name, entry, added`` (true or false) and ``changed_at``.

    An entry holds from its addition until its next removal, or without end
    (null).  Where it is added and removed at the same instant, the removal counts.
    Repeated changes have no effect; changes with a null are ignored.
    """
    entry = F.lower(F.trim("entry"))
    once = (changes.where("list_name IS NOT NULL AND entry IS NOT NULL AND added IS NOT NULL AND changed_at IS NOT NULL")
            .groupBy("list_name", F.rtrim(F.substring_index(entry, "/", 1), F.lit(".")).alias("domain"),
                     F.regexp_extract(F.trim("entry"), "(/.*)?$", 0).alias("path"), "changed_at")
            .agg(F.min("added").alias("added")).where("domain <> ''"))
    history = Window.partitionBy("list_name", "domain", "path").orderBy("changed_at")
    turns = once.withColumn("before", F.lag("added").over(history)).where("NOT added <=> before")
    return (turns.withColumn("valid_to", F.lead("changed_at").over(history)).where("added")
            .select("list_name", "domain", "path", F.col("changed_at").alias("valid_from"), "valid_to"))


def _parents(host: Column) -> Column:
    """The host and all its parent domains."""
    parts = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(parts)),
                       lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))


def filter_captures(captures: DataFrame, changes: DataFrame, id_col: str = "page_id", url_col: str = "url",
                    time_col: str = "fetched_at") -> DataFrame:
    """One row per capture: the id, ``url``, ``host``, ``fetched_at``, ``blocked`` and
    ``matches`` (sorted ``list:entry`` texts of the entries active at that time).

    A capture without a host or time matches nothing.  Repeated captures each
    give a row, an empty table none; without lists nothing is blocked.  Other
    columns are ignored.
    """
    seen = captures.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(time_col).alias("fetched_at"),
                           host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("page"))
    intervals = validity_intervals(changes)
    entry = F.struct("valid_from", "valid_to", F.concat("list_name", F.lit(":"), "domain", "path").alias("name"))
    by_entry = intervals.groupBy("domain", "path").agg(F.collect_list(entry).alias("entries"))  # one row, however often it changed
    lengths = intervals.groupBy("domain").agg(F.collect_set(F.length("path")).alias("lengths"))
    begin = F.col("page").substr(F.lit(1), F.col("length"))
    covering = (seen.select("host", "page").where("host IS NOT NULL").distinct()
                .select("host", "page", F.explode(_parents(F.col("host"))).alias("domain")).join(lengths, "domain")
                .select("host", "page", "domain", F.explode("lengths").alias("length")).where(F.col("length") <= F.length("page"))
                .select("host", "page", "domain", begin.alias("path")).join(by_entry, ["domain", "path"])
                .groupBy("host", "page").agg(F.flatten(F.collect_list("entries")).alias("entries")))
    active = F.filter("entries", lambda e: (e["valid_from"] <= F.col("fetched_at"))
                      & (e["valid_to"].isNull() | (F.col("fetched_at") < e["valid_to"])))
    names = F.coalesce(F.array_sort(F.array_distinct(F.transform(active, lambda e: e["name"]))),
                       F.array().cast("array<string>"))
    return (seen.join(covering, ["host", "page"], "left").withColumn("matches", names)
            .select(F.col("id").alias(id_col), "url", "host", "fetched_at", (F.size("matches") > 0).alias("blocked"), "matches"))
