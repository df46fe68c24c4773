"""License scan: ordered signature rules, gated by keywords, with overlaps resolved.

A text is reduced to its lower-cased words.  A rule's expression runs only
where the text holds the rule's keyword.  Detections are then taken by
priority; one that lies wholly inside a detection already taken is dropped, so
"licensed under the Apache License, Version 2.0" is reported once, not also as a
bare mention.  ``PHRASES`` are reported wherever they stand, never dropped.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickbook.llm.license_rules import FORMS, IDENTIFIERS, LICENSES, SHORT_NAMES, TAG, TAG_PARTS, TEXTS
from tickbook.llm.textops import plain_words, small_batches

#: Phrases found at every place, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

SCHEMA = ("n_words long, "
          "phrases array<struct<label: string, word: long>>, "
          "detections array<struct<label: string, word: long, words: long, confidence: double>>")


class Rule(NamedTuple):
    priority: int
    label: str
    confidence: float
    pattern: re.Pattern[bytes]


def rules() -> dict[bytes, list[Rule]]:
    """All rules by keyword; a lower priority number wins."""
    by_keyword: dict[bytes, list[Rule]] = {}

    def add(priority: int, label: str, keyword: str, confidence: float, expression: str) -> None:
        pattern = re.compile(rf"(?<= )(?:{expression})(?= )".encode())
        by_keyword.setdefault(keyword.encode(), []).append(Rule(priority, label, confidence, pattern))

    for label, keyword, expression in TEXTS:
        add(0, label, keyword, 1.0, expression)
    for label, name in IDENTIFIERS.items():
        add(1, label, "spdx", 0.98, f"{TAG}{name}")
        add(1, label, "spdx", 0.98, f"{TAG}{TAG_PARTS}(?P<name>{name})")
    for rank, (confidence, before, after) in enumerate(FORMS, 2):
        for label, (keyword, name) in LICENSES.items():
            add(rank, label, keyword, confidence, f"{before}(?:{name}){after}")
        for label, name in IDENTIFIERS.items():
            if before:
                add(rank, label, name.split(" ")[0].split("(")[0], confidence, f"{before}{name}{after}")
        for label, keywords, name, clear in SHORT_NAMES:
            for keyword in keywords if before or clear else ():
                add(rank, label, keyword, confidence, f"{before}{name}{after}")
    return by_keyword


def _resolve(found: list[tuple[int, int, int, Rule]]) -> list[tuple[int, int, Rule]]:
    """Drop detections inside one of higher priority, or of the same and longer."""
    taken: list[tuple[int, int, Rule]] = []
    starts: list[int] = []  # of the taken detections that lie in no other; their ends are in order, too
    ends: list[int] = []
    for _, size, start, rule in sorted(found, key=lambda x: (x[0], x[1], x[2], x[3].label)):
        end = start - size
        at = bisect_right(starts, start)
        if at and end <= ends[at - 1]:
            continue
        taken.append((start, end, rule))
        first, last = bisect_left(starts, start), bisect_right(ends, end)
        starts[first:max(first, last)], ends[first:max(first, last)] = [start], [end]
    return sorted(taken, key=lambda x: x[:2])


def _scan(text: str | None, by_keyword: dict[bytes, list[Rule]], phrases: list[tuple[str, re.Pattern]]) -> tuple:
    words = plain_words(text)
    present = by_keyword.keys() & set(words)
    if not present:
        return len(words), [], []
    line = b" " + b" ".join(words) + b" "
    spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    word_at = lambda position: int(np.searchsorted(spaces, position)) - 1
    places = [{"label": label, "word": word_at(m.start())} for label, p in phrases for m in p.finditer(line)]
    found = []
    for rule in (rule for keyword in present for rule in by_keyword[keyword]):
        for m in rule.pattern.finditer(line):
            start, end = m.span("name" if rule.pattern.groups else 0)
            found.append((rule.priority, start - end, start, rule))
    detections = [{"label": rule.label, "word": word_at(a), "words": word_at(b) - word_at(a) + 1,
                   "confidence": rule.confidence} for a, b, rule in _resolve(found)]
    return len(words), sorted(places, key=lambda x: x["word"]), detections


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: the id, ``n_words``, ``phrases`` (label and first word of
    every place) and ``detections`` (label, first word, number of words, confidence).

    A null or empty text has no words and empty lists.  Repeated rows give
    repeated results, an empty table none; other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_keyword = rules()
        by_keyword.update({b"license": by_keyword.get(b"license", [])})  # the last word of every phrase
        phrases = [(label, re.compile(rf"(?<= ){phrase}(?= )".encode())) for phrase, label in PHRASES.items()]
        place = pa.struct([("label", pa.string()), ("word", pa.int64())])
        hit = pa.struct([*place, ("words", pa.int64()), ("confidence", pa.float64())])
        for batch in small_batches(batches, text_col):
            counts, places, hits = zip(*(_scan(x, by_keyword, phrases) for x in batch.column(1).to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(places, pa.list_(place)),
                 pa.array(hits, pa.list_(hit))], names=[id_col, "n_words", "phrases", "detections"])

    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {id_type}, {SCHEMA}")
