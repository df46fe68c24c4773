"""Periodic runs against a search of every period; all texts are made up for the tests."""

import random
import re

import numpy as np
import pytest

from tickbook.llm.periodic_runs import Extensions, periodic_runs, repetition_report

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def slow_runs(words):
    """Maximal stretches of every period; the smallest period counts."""
    found = {}
    for p in range(1, len(words) // 3 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j + p - i >= max(24, 3 * p):
                found.setdefault((i, j + p), p)
            i = j + 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


def collapsed(words, runs):
    gone = {i for a, n, p in runs for i in range(a + p, a + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def some_text(rnd):
    words = []
    while len(words) < rnd.choice([0, 10, 60, 400]):
        unit = [rnd.choice("abcd") for _ in range(rnd.choice([1, 2, 3, 7, 8, 9, 30]))]
        words += unit * rnd.choice([1, 1, 2, 3, 9]) + unit[:rnd.randrange(len(unit) + 1)]
    return " ".join(words)


@pytest.mark.parametrize("seed", [1, 2])
def test_runs_of_repetitive_texts(spark, seed):
    rnd = random.Random(seed)
    rows = [(i, some_text(rnd)) for i in range(300)]
    got = {r.doc_id: r for r in periodic_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        words = WORD.findall(text)
        want = slow_runs(words)
        assert [tuple(r) for r in got[i].runs] == want
        assert got[i].collapsed == collapsed(words, want) and got[i].n_words == len(words)


def test_odd_and_stored_texts(odd_docs, sample_docs):
    for docs in (odd_docs.where("doc_id <> 12"), sample_docs):
        texts = {r.doc_id: WORD.findall(r.text or "") for r in docs.select("doc_id", "text").collect()}
        for r in periodic_runs(docs).collect():
            if len(texts[r.doc_id]) < 700:
                assert [tuple(x) for x in r.runs] == slow_runs(texts[r.doc_id])


def test_report(spark, odd_docs, no_docs):
    rows = {r.doc_id: r for r in repetition_report(odd_docs).collect()}
    assert repetition_report(odd_docs).count() == odd_docs.count() and repetition_report(no_docs).count() == 0
    assert tuple(rows[14])[1:6] == (1, 0, 9000, 3, 3_000_000)
    assert rows[1].n_runs == 0 and rows[1].start is None and rows[1].runs_sha256 == rows[2].collapsed_sha256
    text = " ".join(["x y"] * 12 + ["z"] + ["u"] * 24 + ["z"] + ["v"] * 24)
    tie = repetition_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (tie.n_runs, tie.start, tie.period, tie.exponent_milli) == (3, 25, 1, 24000)


def test_long_run_of_one_word(spark):
    docs = spark.createDataFrame([(1, "ha " * 300_000)], "doc_id long, text string")
    row = periodic_runs(docs).first()
    assert row.collapsed == "ha" and [tuple(r) for r in row.runs] == [(0, 300_000, 1)]


def test_agreement_of_any_two_positions():
    rnd = np.random.default_rng(3)
    words = np.append(np.tile(rnd.integers(0, 2, 37), 12), -1)
    i, j = rnd.integers(0, len(words), (2, 4000))
    i, j = i[i != j], j[i != j]
    for a, b, n in zip(i.tolist(), j.tolist(), Extensions(words).agree(i, j).tolist()):
        assert (words[a:a + n] == words[b:b + n]).all() and words[a + n] != words[b + n]
