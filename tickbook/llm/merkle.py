"""Manifest of a dataset: a tree of hashes that proves every row.

Rows are the leaves, one tree for each group (such as a source) in the order of the
ids, and the groups' tops are the leaves of one more tree.  Every ``FAN`` nodes in a row
are hashed to their parent.  Whoever knows the root can check a single row with
the siblings on its way up.

A changed row gives a new version of the tree.  Versions share every
node with the original but the changed leaf's ancestors, which are copied.

Trees are built in blocks of up to 4,096 nodes, each a subtree of its own: the
blocks' tops are the nodes of the next stage, so many times fewer, until each group has
one.  On the way back, a block learns the siblings above it once and passes them on
to its nodes.  No task ever holds more than a block.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbook.session import shared_dir

FAN = 16
_SIBLINGS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def row_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of a row: every field's length in bytes, a colon and its text; a null is a dash."""
    parts = [F.coalesce(F.concat(F.octet_length(f.cast("string")).cast("string"), F.lit(":"), f.cast("string")), F.lit("-"))
             for f in fields]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """The rows with their ``place`` in their ``tree`` (from 0, by ``order``) and the tree's ``total``.

    Rows are sorted by range; a row's place is the number of rows of its tree in earlier parts and in its own."""
    laid = (rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
            .withColumn("_row", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_row", 33)).checkpoint())
    parts = laid.groupBy("tree", "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    tree = Window.partitionBy("tree")
    parts = parts.select("tree", "_part", "_first", F.sum("_n").over(tree).alias("total"),
                         (F.sum("_n").over(tree.orderBy("_part")) - F.col("_n")).alias("_before"))
    return (laid.join(parts, ["tree", "_part"])
            .withColumn("place", F.col("_row") - F.col("_first") + F.col("_before")).drop("_row", "_part", "_first", "_before"))


def _subtree(digests: list[str], total: int, height: int) -> list[list[str]]:
    """The nodes of a block, level by level; a tree of ``total`` nodes may end below the full height."""
    levels = [digests]
    while len(levels) <= height and FAN ** (len(levels) - 1) < total:
        below = levels[-1]
        levels.append([sha256("".join(below[i:i + FAN]).encode()).hexdigest() for i in range(0, len(below), FAN)])
    return levels


def _block(height: int) -> Column:
    return F.floor(F.col("place") / FAN ** height)


def _tops(nodes: DataFrame, height: int) -> DataFrame:
    """The top node of every block."""
    def run(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        tree, place, total = (block.column(c)[0].as_py() for c in ("tree", "place", "total"))
        top = _subtree(block.column("digest").to_pylist(), total, height)[-1][0]
        size = FAN ** height
        return pa.table({"tree": [tree], "place": [place // size], "total": [-(-total // size)], "digest": [top]})

    return nodes.select("tree", "place", "total", "digest").groupBy("tree", _block(height)).applyInArrow(
        run, "tree string, place long, total long, digest string")


def _stages(nodes: DataFrame, height: int) -> list[DataFrame]:
    """The nodes, their blocks' tops, and so on, until every tree has a single one."""
    stages = [nodes.checkpoint()]
    while (stages[-1].agg(F.max("total")).first()[0] or 0) > 1:
        stages.append(_tops(stages[-1], height).checkpoint())
    return stages


def _siblings(levels: list[list[str]], above: list[dict]) -> list[list[dict]]:
    """For every node of the lowest level, what stands before and after it and its ancestors, up to the root."""
    paths = [above]
    for level in reversed(levels[:-1]):
        runs = [level[i:i + FAN] for i in range(0, len(level), FAN)]
        paths = [[{"before": "".join(run[:i]), "after": "".join(run[i + 1:])}, *path]
                 for run, path in zip(runs, paths) for i in range(len(run))]
    return paths


def copied_path(leaf: str, siblings: Sequence[dict]) -> list[str]:
    """The nodes of the version in which ``leaf`` is the leaf: it and its ancestors; all others are shared."""
    nodes = [leaf]
    for level in siblings:
        nodes.append(sha256(f"{level['before']}{nodes[-1]}{level['after']}".encode()).hexdigest())
    return nodes


def _descend(nodes: DataFrame, above: DataFrame, height: int, keep: Sequence[str] = ()) -> DataFrame:
    """Nodes with their ``siblings`` up to the root, from those of the blocks' tops.

    With columns to ``keep``, nodes are leaves, and the copied nodes of their versions come with them."""
    def run(block: pa.Table, top: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        levels = _subtree(block.column("digest").to_pylist(), block.column("total")[0].as_py(), height)
        siblings = _siblings(levels, top.column("siblings")[0].as_py())
        out = block.select(["tree", "place", "digest", *keep])
        for name in ("subroot", "root"):
            out = out.append_column(name, pa.array([top.column(name)[0].as_py()] * len(block), pa.string()))
        out = out.append_column("siblings", pa.array(siblings, _SIBLINGS))
        if keep:
            out = out.append_column("version", pa.array(map(copied_path, block.column("now").to_pylist(), siblings),
                                                        pa.list_(pa.string())))
        return out

    kinds = "".join(f"`{c}` {nodes.schema[c].dataType.simpleString()}, " for c in keep)
    schema = (f"tree string, place long, digest string, {kinds}subroot string, root string, "
              "siblings array<struct<before: string, after: string>>" + (", version array<string>" if keep else ""))
    return nodes.groupBy("tree", _block(height)).cogroup(above.groupBy("tree", "place")).applyInArrow(run, schema)


def manifest(docs: DataFrame, fields: Sequence[str], group_col: str = "source", id_col: str = "doc_id",
             now: dict[str, str] | None = None, height: int = 3) -> DataFrame:
    """Per row: the id, ``leaf``, ``subroot`` (top of its group), ``root``, ``siblings`` and ``version``.

    ``siblings`` holds for each level, from the leaf up, the digests ``before`` and
    ``after`` the row's node among those hashed together.  ``now`` names, for some
    fields, the columns with their present values; ``version`` lists the leaf and its
    ancestors with these, so its last entry is the root only if the row is unchanged.
    A task holds up to ``FAN ** height`` nodes at once.

    Nulls are values of their own, in any field; a null group or id comes first.
    Rows of equal id are ordered by their digest.  An empty table gives no rows;
    columns that are not named are ignored.
    """
    shared_dir(docs.sparkSession)
    present = [F.col((now or {}).get(f, f)) for f in fields]
    changed = [~F.col(f).eqNullSafe(c) for f, c in zip(fields, present) if f in (now or {})]
    leaves = docs.select(
        F.coalesce(F.concat(F.lit(" "), F.col(group_col).cast("string")), F.lit("")).alias("tree"),  # no group comes first
        F.col(id_col).alias("id"), row_digest([F.col(f) for f in fields]).alias("digest"),
        F.when(reduce(Column.__or__, changed, F.lit(False)), row_digest(present)).alias("now"),
        F.monotonically_increasing_id().alias("copy"))
    leaves = leaves.withColumn("now", F.coalesce("now", "digest")).checkpoint()
    stages = _stages(_numbered(leaves, ["id", "digest", "copy"]).drop("copy"), height)
    groups = stages[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    upper = _stages(_numbered(groups, ["group"]), height)
    none = F.array().cast("array<struct<before: string, after: string>>")
    above = upper[-1].select("tree", "place", F.col("digest").alias("subroot"), F.col("digest").alias("root"), none.alias("siblings"))
    for nodes in reversed(upper[:-1]):
        above = _descend(nodes, above, height)
    named = upper[0].select("place", "group", F.col("digest").alias("subroot"))
    above = above.drop("subroot").join(named, "place").select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("place"),
                                                             "subroot", "root", "siblings")
    for nodes in reversed(stages[1:-1]):
        above = _descend(nodes, above, height)
    return _descend(stages[0], above, height, ["id", "now"]).select(
        F.col("id").alias(id_col), F.col("digest").alias("leaf"), "subroot", "root", "siblings", "version")


def audit(docs: DataFrame, fields: Sequence[str], group_col: str = "source", id_col: str = "doc_id",
          now: dict[str, str] | None = None, height: int = 3) -> DataFrame:
    """Check every row's present values against the manifest of the original ones.

    Returns the id, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (a checksum of all siblings,
    from the leaf up), ``folded_root`` (the root of the row's version) and ``verified``.
    """
    siblings = F.array_join(F.transform("siblings", lambda s: F.concat(s["before"], s["after"])), "")
    folded = F.element_at("version", -1)
    return manifest(docs, fields, group_col, id_col, now, height).select(
        id_col, "leaf", "subroot", "root", F.sha2(siblings.cast("binary"), 256).alias("proof_sha256"),
        folded.alias("folded_root"), (folded == F.col("root")).alias("verified"))
