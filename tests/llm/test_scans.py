"""Licenses, personal data and benchmark leaks against plain versions.

All names, addresses and numbers in the texts are made up for the tests."""

import random
import re

import pytest

from tickbook.llm.decontaminate import best_passage, find_leaks, without_leaks
from tickbook.llm.jobs import license_labels, personal_data
from tickbook.llm.license_scan import scan_licenses
from tickbook.llm.pii import find_personal_data
from tickbook.llm.pii_labelers import candidates

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def certain_spans(text):
    found = [(m.start(), 0, m.end(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end(), "ip") for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(x) <= 255 for x in m.group().split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[ -]", "", m.group())
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end(), "card"))
    found += [(m.start(), 3, m.end(), "phone") for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
              if 9 <= len(re.findall("[0-9]", m.group())) <= 15]
    return [(kind, a, b) for a, _, b, kind in sorted(found)]


def test_certain_spans_match_plain_patterns():
    draw = random.Random(3)
    for _ in range(20_000):
        text = draw.choice(["", "a" * 200]) + "".join(draw.choices("a.1@-+ 2(5é", k=draw.randint(0, 60)))
        assert [(c.kind, c.start, c.end) for c in candidates(text) if c.certain] == certain_spans(text)


def test_long_runs_take_no_long_time():
    for text in ("a" * 10 ** 6, "1" * 10 ** 6, "1." * 10 ** 6, "+1" + " " * 10 ** 6, "a" * 10 ** 6 + "@b.c"):
        candidates(text)


def test_personal_data_of_the_sample(spark, data_dir, odd_docs, no_docs):
    tables = f"{data_dir}/sf0.01"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    for row in personal_data(spark, tables).collect():
        want = certain_spans(texts[row.doc_id] or "")
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(k == x for x, _, _ in want) for k in
                                                                    ("email", "ip", "card", "phone")]
        assert {f"{k}:{a}:{b}" for k, a, b in want} <= set(row.spans.split(","))
    assert find_personal_data(odd_docs).count() == odd_docs.count()
    assert find_personal_data(no_docs).count() == 0


def test_classifier_adds_secrets_named_as_such(spark):
    rows = [(i, f'api token = "{random.Random(i).getrandbits(160):040x}" ok') for i in range(50)]
    rows += [(99 + i, f"size: {chr(97 + i % 26) * 24}") for i in range(40)]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.spans[0].kind == "secret" for r in found if r.doc_id < 99)
    assert not any(r.spans for r in found if r.doc_id >= 99)


def test_license_phrases_of_the_sample(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    for row in license_labels(spark, tables).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[row.doc_id] or "").translate(LOWER))
        at = [i for p in ("mit license", "apache license", "general public license")
              for i in range(len(words)) if words[i:i + len(p.split())] == p.split()]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(words), len(at), min(at, default=None),
                                                                            max(at, default=None))


@pytest.mark.parametrize("text, labels", [
    ("Licensed under the Apache License, Version 2.0.", ["apache-2.0"]),
    ("SPDX-License-Identifier: BSD-3-Clause", ["bsd-3-clause"]),
    ("under the GNU Lesser General Public License v3", ["lgpl-3.0"]),
    ("CC BY-NC-SA 4.0 and the MIT License", ["cc-by-nc-sa-4.0", "mit"]),
    ("a license to permit this", []), ("", []), (None, []),
])
def test_overlapping_rules_leave_one_detection(spark, text, labels):
    row = scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [d.label for d in row.detections] == labels


TAGS = """0BSD AFL-3.0 AGPL-1.0 AGPL-3.0 Apache-1.1 Apache-2.0 Artistic-1.0 Artistic-2.0 BSD-2-Clause BSD-3-Clause
BSD-4-Clause BSL-1.0 BUSL-1.1 CC0-1.0 CC-BY-3.0 CC-BY-4.0 CC-BY-SA-3.0 CC-BY-SA-4.0 CC-BY-NC-4.0 CC-BY-ND-4.0
CC-BY-NC-SA-4.0 CC-BY-NC-ND-4.0 CDDL-1.0 CECILL-2.1 CPL-1.0 ECL-2.0 EPL-1.0 EPL-2.0 EUPL-1.2 GFDL-1.3 GPL-1.0 GPL-2.0
GPL-3.0 ISC LGPL-2.0 LGPL-2.1 LGPL-3.0 LPPL-1.3c MIT MIT-0 MPL-1.1 MPL-2.0 MS-PL MS-RL NCSA ODbL-1.0 OFL-1.1 OSL-3.0
PHP-3.01 PostgreSQL PSF-2.0 QPL-1.0 SSPL-1.0 Unlicense UPL-1.0 Vim W3C WTFPL X11 Zlib ZPL-2.1""".split()


def test_tags_and_short_names_are_found(spark):
    cases = [(f"{before}{tag}\nimport os", [tag.lower()]) for tag in TAGS
             for before in ("# SPDX-License-Identifier: ", "License: ", "It is licensed under ")]
    cases += [("licensed under GPLv3", ["gpl-3.0"]), ("under the LGPL v2.1", ["lgpl-2.1"]), ("License: GPL", ["gpl"]),
              ("SPDX-License-Identifier: GPL-2.0-or-later", ["gpl-2.0"]), ("uses AGPLv3 code", ["agpl-3.0"]),
              ("SPDX-License-Identifier: (Apache-2.0 OR MIT) AND ISC", ["apache-2.0", "mit", "isc"]),
              ("a student of MIT uses zlib and vim", [])]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    found = {r.doc_id: [d.label for d in r.detections] for r in scan_licenses(docs).collect()}
    assert {text: found[i] for i, (text, _) in enumerate(cases)} == dict(cases)


def test_distance_agrees_with_dynamic_programming():
    draw = random.Random(1)
    for _ in range(500):
        item, text = (bytes(draw.choices(b"abc", k=draw.randint(1, n))) for n in (14, 40))
        before = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            now = [i]
            for j, b in enumerate(text, 1):
                now.append(min(before[j] + 1, now[-1] + 1, before[j - 1] + (a != b)))
            before = now
        assert best_passage(item, text) == (min(before), before.index(min(before)))


def test_leaks_with_edits_are_found(spark, odd_docs, no_docs):
    item = "the quick brown fox jumps over the lazy dog while seven wizards quietly brew strong coffee"
    edited = item.replace("brown", "brawn").replace("wizards", "wizard")
    other = item.replace("quick brown fox", "sleepy grey cat").replace("seven wizards", "three old friends")
    rows = [(1, f"Before. {item.upper()}! After."), (2, f"x {edited} y"), (3, other), (4, None), (5, ""), (6, item[:40])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(7, item), (8, None), (9, "tiny"), (None, "")], "item_id long, text string")
    assert {(r.doc_id, r.item, r.edits) for r in find_leaks(docs, bench).collect()} == {(1, 7, 0), (2, 7, 2)}
    assert [r.doc_id for r in without_leaks(docs, bench).orderBy("doc_id").collect()] == [3, 4, 5, 6]
    assert without_leaks(odd_docs, bench).columns == odd_docs.columns
    assert find_leaks(no_docs, bench).count() == find_leaks(docs, bench.limit(0)).count() == 0


def test_items_without_spaces_are_searched(spark):
    items = ["请问在标准大气压下纯水的沸点是多少摄氏度", "日本で一番高い山の名前は何ですか", "น้ำบริสุทธิ์เดือดที่อุณหภูมิเท่าใดที่ระดับน้ำทะเล",
             "水的化学式是什么", "is it so or no", "水", "two words"]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = spark.createDataFrame([(i, f"前文。{x}？后文 {i}") for i, x in enumerate(items)], "doc_id long, text string")
    assert {(r.doc_id, r.item) for r in find_leaks(docs, bench).collect()} == {(i, i) for i in range(5)}
    assert [r.doc_id for r in without_leaks(docs, bench).orderBy("doc_id").collect()] == [5, 6]


def test_long_text_full_of_licenses(spark):
    """5 MB; every mention is found, the bare name inside it is not."""
    import time
    text = "under the mit license and more words " * 140_000
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    started = time.monotonic()
    row = scan_licenses(docs).selectExpr("size(phrases) AS phrases", "size(detections) AS found",
                                         "element_at(detections, -1) AS last").first()
    assert (row.phrases, row.found, row.last.word, row.last.label) == (140_000, 140_000, 139_999 * 7, "mit")
    assert time.monotonic() - started < 60


def test_detections_inside_others_are_dropped():
    from tickbook.llm.license_scan import Rule, _resolve
    draw = random.Random(4)
    for _ in range(300):
        found = [(p := draw.randrange(3), -draw.randint(1, 12), draw.randrange(30), Rule(p, str(i), 1.0, None)) for i in range(25)]
        taken = []
        for _, size, start, rule in sorted(found, key=lambda x: (x[0], x[1], x[2], x[3].label)):
            if not any(a <= start and start - size <= b for a, b, _ in taken):
                taken.append((start, start - size, rule))
        assert _resolve(found) == sorted(taken, key=lambda x: x[:2])
