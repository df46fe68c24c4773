"""Captures are held against the list entries of their own time; hosts are made up."""

import datetime as dt

from tickbook.llm.url_lists import filter_captures, validity_intervals


def day(n):
    return dt.datetime(2024, 1, n)


CHANGES = [
    ("spam", "bad.example", True, day(2)), ("spam", "bad.example", True, day(3)), ("spam", "bad.example", False, day(5)),
    ("spam", "bad.example", True, day(8)), ("adult", "Site.example/Section", True, day(1)), ("spam", "gone.example", False, day(1)),
    ("spam", "same.example", True, day(4)), ("spam", "same.example", False, day(4)), (None, "x", True, day(1)), ("spam", None, True, day(1)),
]
CAPTURES = [
    (1, "http://bad.example/a", day(1)), (2, "https://www.BAD.example:80/a?b#c", day(2)), (3, "http://bad.example", day(5)),
    (4, "http://user@a.b.bad.example/", day(9)), (5, "http://notbad.example/", day(9)), (6, "//site.example/Section/1", day(1)),
    (7, "http://site.example/other", day(1)), (8, None, day(9)), (9, "no url", day(9)), (10, "http://bad.example/", None),
    (11, "http://same.example/", day(6)), (2, "https://www.BAD.example:80/a?b#c", day(2)),
]


def test_entries_hold_from_addition_to_removal(spark):
    changes = spark.createDataFrame(CHANGES, "list_name string, entry string, added boolean, changed_at timestamp")
    spans = {(r.domain, r.path, r.valid_from, r.valid_to) for r in validity_intervals(changes).collect()}
    assert spans == {("bad.example", "", day(2), day(5)), ("bad.example", "", day(8), None),
                     ("site.example", "/Section", day(1), None)}
    captures = spark.createDataFrame(CAPTURES, "page_id long, url string, fetched_at timestamp").selectExpr("*", "url AS domain")
    found = filter_captures(captures, changes)
    assert sorted(r.page_id for r in found.where("blocked").collect()) == [2, 2, 4, 6]
    assert found.count() == len(CAPTURES)
    assert filter_captures(captures, changes.limit(0)).where("blocked").count() == 0
    assert filter_captures(captures.limit(0), changes).count() == 0
    plan = found._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_filter_equals_a_search_of_all_entries(spark):
    """One host with 100,000 listed paths, bare hosts, and entries that end within a folder's name."""
    paths = [("spam", f"big.example/p{i}", True, day(1 + i % 9)) for i in range(100_000)]
    more = [("adult", "big.example/p7", True, day(2)), ("adult", "big.example/p7", False, day(4)), ("spam", "sub.big.example", True, day(3)),
            ("spam", "example/", True, day(5)), ("malware", "bare.example", True, day(2))]
    urls = ["http://big.example", "http://big.example/p7", "http://big.example/p77/x?q", "http://a.sub.big.example", "http://bare.example",
            "https://bare.example?p7", "http://big.example/", "//x.example/p1", "http://big.example/q", "http:///p7", "big.example/p7"]
    captures = [(i, url, day(at)) for i, (url, at) in enumerate((u, d) for u in urls for d in (1, 3, 6))]
    changes = spark.createDataFrame(paths + more, "list_name string, entry string, added boolean, changed_at timestamp")
    got = {r.page_id: r.matches for r in
           filter_captures(spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"), changes).collect()}
    spans = [tuple(r) for r in validity_intervals(changes).collect()]
    for i, url, at in captures:
        rest = url.partition("//")[2] if "//" in url else ""
        host = rest.split("/")[0].split("?")[0]
        path = "/" + rest[len(host):].split("?")[0].lstrip("/") if host else "/"
        want = {f"{name}:{domain}{prefix}" for name, domain, prefix, since, until in spans
                if host and (host == domain or host.endswith("." + domain)) and path.startswith(prefix)
                and since <= at and (until is None or at < until)}
        assert got[i] == sorted(want), url
