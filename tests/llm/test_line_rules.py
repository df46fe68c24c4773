"""Quality rules against plain Python; all texts are made up for the tests."""

import re
from collections import Counter, defaultdict

import pytest

from tickbook.llm.line_rules import judge_documents

SPACE = "[\x20\x09-\x0D]+"


def plain_rules(rows, most_docs=20, least_left=0.2):
    """The result for rows of id, host and text."""
    norm = lambda line: re.sub(SPACE, " ", line.lower()).strip(" ")
    lines_of = lambda text: [x for x in (text or "").split("\n") if re.sub(SPACE, "", x)]
    holders = defaultdict(set)
    for _, host, text in rows:
        for line in lines_of(text):
            holders[host or "", norm(line)].add(text)
    out = []
    for i, host, text in rows:
        words = [w for w in re.split(SPACE, text or "") if w]
        lines = lines_of(text)
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)}
        failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
        removed = sum(len(x) for x in lines if len(holders[host or "", norm(x)]) > most_docs)
        total = sum(map(len, lines))
        out.append((i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
                    len(covered), failed, removed, not failed and total - removed >= least_left * total))
    return sorted(out, key=str)


@pytest.mark.parametrize("most_docs", [20, 2])
def test_rules(odd_docs, sample_docs, most_docs):
    for docs in (odd_docs, sample_docs):
        rows = [tuple(r) for r in docs.select("doc_id", "source", "text").collect()]
        got = judge_documents(docs, most_docs)
        assert sorted(map(tuple, got.collect()), key=str) == plain_rules(rows, most_docs)


def test_boilerplate_is_no_text(spark):
    menu = "Home | News | Contact | About us | Terms of use | Privacy"
    unique = lambda i: " ".join(f"w{i}x{k}" for k in range(30))
    rows = [(i, "site", f"{menu}\n{unique(i)}") for i in range(30)]
    rows += [(100 + i, "site", f"{menu}\n{menu.upper()}  \nNo {i} here") for i in range(3)]  # hardly more than the menu
    rows += [(200, "other", f"{menu}\nNo {1} here")]
    rows += [(300 + i, "site", unique("copied")) for i in range(50)]  # copies are one document
    rows += [(400, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    kept = {r.doc_id for r in judge_documents(docs).where("kept").collect()}
    assert kept == {*range(30), 200, *range(300, 350)}


def test_only_dataframe_functions(odd_docs, no_docs):
    plan = judge_documents(odd_docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert judge_documents(no_docs).count() == 0


def test_long_text_with_many_repeats(spark):
    text = " ".join(f"w{i % 50_000}" for i in range(300_000))
    row = judge_documents(spark.createDataFrame([(1, "s", text)], "doc_id long, source string, text string")).first()
    assert row.n_repeat_words == row.n_words == 300_000
