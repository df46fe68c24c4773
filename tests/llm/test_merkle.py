"""The manifest against a tree built in one piece."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tickbook.llm.merkle import audit, manifest


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes):
    """The root, and for each leaf the siblings' digests from the leaf up."""
    ups, above = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, joined = [], []
        for at in range(0, len(nodes), 16):
            run = nodes[at:at + 16]
            for k in range(len(run)):
                for i in above[at + k]:
                    ups[i].append((run[:k], run[k + 1:]))
            parents.append(h(*run))
            joined.append([i for leaves in above[at:at + 16] for i in leaves])
        nodes, above = parents, joined
    return nodes[0], ups


def whole(rows):
    """``leaf, subroot, root, proof`` of every row (id, group, ...), by one tree for each group."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        groups[row[1]].append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([leaf(r) for r in groups[g]]) for g in names}
    root, upper = tree([trees[g][0] for g in names])
    out = []
    for g, above in zip(names, upper):
        for row, ups in zip(groups[g], trees[g][1]):
            proof = h(*("".join(a + b) for a, b in ups + above))
            out.append((row[0], leaf(row), trees[g][0], root, proof))
    return sorted(out, key=str)


@pytest.mark.parametrize("height", [3, 1])  # blocks of one level make many stages from few rows
def test_trees_equal_the_whole_one(spark, height):
    # Made up: a large group, small and single ones, none, an empty one, null ids and repeated rows.
    rows = [(i, "big", f"text {i}") for i in range(700)] + [(i, "sixteen", None) for i in range(16)]
    rows += [(i, f"one{i}é", "x") for i in range(20)] + [(5, None, "a"), (None, None, "b"), (9, "", "")] + [(3, "same", "t")] * 3
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    got = audit(docs.withColumns({"tree": F.lit(1), "digest": F.lit("x")}), ["doc_id", "source", "text"], height=height).collect()
    assert sorted([tuple(r)[:5] for r in got], key=str) == whole(rows)
    assert all(r.verified and r.folded_root == r.root for r in got)


def test_changed_rows_are_found(spark):
    rows = [(i, f"s{i % 3}", f"t{i}", f"t{i}" if i % 7 else None) for i in range(100)] + [(200, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, found string")
    got = audit(docs, ["doc_id", "source", "text"], now={"text": "found"})
    assert {r.doc_id for r in got.where("NOT verified").collect()} == set(range(0, 100, 7))
    row = manifest(docs, ["doc_id", "source", "text"], now={"text": "found"}).where("doc_id = 7").first()
    node = row.version[0]
    assert node == leaf((7, "s1", None)) != row.leaf
    for level, copied in zip(row.siblings, row.version[1:], strict=True):
        node = h(level.before, node, level.after)
        assert node == copied


def test_no_rows_and_one_row(spark, no_docs):
    assert audit(no_docs, ["doc_id", "text"]).count() == 0
    row = audit(spark.createDataFrame([(1, "s", "t")], "doc_id long, source string, text string"), ["doc_id", "source", "text"]).first()
    assert row.leaf == row.subroot == row.root == row.folded_root == leaf((1, "s", "t")) and row.proof_sha256 == h()
