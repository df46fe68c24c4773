"""Exact and near copies against brute force."""

import hashlib
import re
import time
from collections import defaultdict

import pytest

from tickbook.llm.ngram_join import one_of_similar, similar_documents
from tickbook.llm.radix_dedup import drop_exact_copies, exact_groups

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if len(words) < 5:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i:i + 5]) for i in range(len(words) - 4))


def near_components(texts, percent=75):
    """Smallest linked id of every document, by comparing all pairs that share a shingle."""
    sets = {i: shingles(t) for i, t in texts.items()}
    having, parent = defaultdict(set), {i: i for i in texts}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sorted(sets):
        for j in set().union(*(having[s] for s in sets[i])):
            if 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
        for s in sets[i]:
            having[s].add(i)
    return {i: (len(sets[i]), root(i)) for i in sets}


@pytest.fixture(params=["odd", "sample"])
def docs(request, odd_docs, sample_docs):
    return odd_docs.where("doc_id <> 12") if request.param == "odd" else sample_docs


def test_exact_groups(docs):
    texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[plain(text)].append((-len(text or ""), i))
    got = {r.doc_id: tuple(r)[1:] for r in exact_groups(docs).collect()}
    assert got == {i: (min(g := groups[plain(t)])[1], len(g), min(g)[1] == i, hashlib.sha256(plain(t).encode()).hexdigest())
                   for i, t in texts.items()}


def test_texts_that_differ_late_are_told_apart(spark):
    long = "a" * 5000
    rows = [(1, long + "b"), (2, long + "c"), (3, long + "b"), (4, "a" * 64), (5, "a" * 64), (6, "a" * 63 + "b")]
    got = {r.doc_id: r.keep_id for r in exact_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: 1, 2: 2, 3: 1, 4: 4, 5: 4, 6: 6}


def test_near_copies(docs):
    texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs).collect()}
    assert got == near_components(texts)


def test_chain_of_near_copies_is_one_component(spark):
    """Each text differs from the next by two words, the first from the last by all."""
    words = [f"v{i}" for i in range(100)]
    rows = []
    for step in range(50):
        rows.append((step, " ".join(words)))
        words[2 * step], words[2 * step + 1] = f"n{step}", f"m{step}"
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.component_id for r in similar_documents(docs).collect()} == {0}
    assert similar_documents(docs, percent=99).select("component_id").distinct().count() == 50


def test_repeated_rows_and_empty_tables(odd_docs, no_docs):
    repeated = exact_groups(odd_docs).where("doc_id = 12").collect()
    assert sorted(r.kept for r in repeated) == [False, True] and {r.group_size for r in repeated} == {2}
    assert exact_groups(no_docs).count() == similar_documents(no_docs).count() == 0


def test_filters_keep_one_row_with_all_columns(odd_docs):
    left = drop_exact_copies(odd_docs)
    assert left.columns == odd_docs.columns
    assert sorted((r.doc_id or 0) for r in left.collect()) == [0, 3, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15, 16, 17, 18, 19]
    near = one_of_similar(odd_docs)
    assert near.columns == odd_docs.columns
    assert sorted((r.doc_id or 0) for r in near.collect()) == [0, 1, 2, 3, 4, 9, 11, 12, 13, 14, 15, 16, 17, 18, 19]


def test_later_links_join_components(spark):
    """Found groups 1-2-3 and 7-8; later links add 3-7, and 20-21 of no group yet."""
    from tickbook.llm.components import components
    from tickbook.llm.ngram_join import _merge
    pairs = lambda rows: spark.createDataFrame(rows, "a long, b long")
    found = components(pairs([(1, 2), (3, 2), (8, 7), (30, 31)]), "a", "b").checkpoint()
    whole = {r.node: r.component for r in _merge(found, pairs([(3, 7), (20, 21)])).collect()}
    assert whole == {1: 1, 2: 1, 3: 1, 7: 1, 8: 1, 20: 20, 21: 20, 30: 30, 31: 30}
    assert _merge(found, pairs([(1, 1)])).count() == 7


def test_many_edited_copies_take_few_comparisons(spark):
    """Copies that differ from each other by about as much as links allow, and texts that share a long passage."""
    import random

    from tickbook.llm import ngram_join as join
    from tickbook.llm.components import components
    rnd = random.Random(5)
    base = [f"b{i}" for i in range(150)]
    texts = {i: " ".join(w if rnd.random() > 0.025 else f"e{rnd.randrange(10**6)}" for w in base) for i in range(500)}
    texts |= {1000 + i: " ".join([f"p{k}" for k in range(120)] + [f"u{i}x{k}" for k in range(25)]) for i in range(500)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs).collect()} == near_components(texts)
    table = docs.withColumnRenamed("doc_id", "id")
    ranks = join._frequency_ranks(table)
    lists = join._lists(join._prefixes(table, ranks, 75), 75).checkpoint()
    near = join._near_in_list(lists, 75).checkpoint()
    joined = components(join._verify(table, near, 75), "a", "b").checkpoint()
    classes = join._describe(table, ranks).select("class", *join._PARITY).distinct()
    left = join._still_apart(lists, joined, classes, 75).count()
    assert near.count() < 10 * len(texts) and left < 4 * len(texts)
