"""Candidates for personal data in a text, and the labelers that vote on them.

Patterns of known form give the certain spans.  Wider patterns add candidates.
Each labeler votes 1 (personal data), -1 (not) or 0 (no opinion), from the form,
from a gazetteer, or from the words before a candidate.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone", "secret")


class Candidate(NamedTuple):
    kind: str
    start: int
    end: int
    value: str
    certain: bool
    before: str  # the last characters before it, in lower case


_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*+\Z")
_SPELT_EMAIL = re.compile(r"[A-Za-z0-9._%+-]{1,64} ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,64}(?: ?[(\[]dot[)\]] ?[A-Za-z0-9-]{1,64})+")
_DOTTED = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++)+")
_DIGITS = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOCAL_PHONE = re.compile(r"(?<![0-9+.-])(?<![0-9+] )(?:\([0-9]{3}\) ?|[0-9]{3}-)[0-9]{3}-[0-9]{4}(?![0-9-])")
_SECRET = re.compile(r"[=:]\s{0,3}[\"']?([A-Za-z0-9+/_-]{16,})")


def _emails(text: str) -> Iterator[tuple[int, int, bool]]:
    """Leftmost addresses: for each ``@``, all of the local part before it that is still free."""
    free, at = 0, text.find("@")
    while at >= 0:
        first = max(free, at - 64)
        while True:  # the local part has no bound, so look further back while it goes on
            start = first + _LOCAL.search(text[first:at]).start()
            if start > first or first == free:
                break
            first = max(free, at - 4 * (at - first))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end(), True
            free = domain.end()
        at = text.find("@", max(at + 1, free))


def _addresses(text: str) -> Iterator[tuple[int, int, bool]]:
    """Four dotted numbers at a time; valid ones have parts up to 255."""
    for chain in _DOTTED.finditer(text):
        parts, start = chain.group().split("."), chain.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i:i + 4]
            end = start + sum(map(len, four)) + 3
            yield start, end, all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in four)
            start = end + 1


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _cards(text: str) -> Iterator[tuple[int, int, bool]]:
    for m in _DIGITS.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m.group().replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19:
                yield m.start(), m.end(), _luhn(digits)


def _phones(text: str) -> Iterator[tuple[int, int, bool]]:
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m.group()) <= 15:
            yield m.start(), m.end(), True
    for m in _LOCAL_PHONE.finditer(text):
        yield m.start(), m.end(), False


def candidates(text: str) -> list[Candidate]:
    """All candidates of a text, by start and kind."""
    found = [("email", *x) for x in _emails(text)] if "@" in text else []
    if "at)" in text or "at]" in text:
        found += [("email", m.start(), m.end(), False) for m in _SPELT_EMAIL.finditer(text)]
    found += [("ip", *x) for x in _addresses(text)]
    found += [("card", *x) for x in _cards(text)]
    found += [("phone", *x) for x in _phones(text)]
    found += [("secret", m.start(1), m.end(1), False) for m in _SECRET.finditer(text)]
    found.sort(key=lambda x: (x[1], KINDS.index(x[0])))
    return [Candidate(kind, a, b, text[a:b], sure, text[max(0, a - 40):a].lower()) for kind, a, b, sure in found]


#: Common top-level domains.
TOP_DOMAINS = {"com", "org", "net", "edu", "gov", "info", "biz", "io", "ai", "eu", "de", "fr", "es", "it", "uk", "nl",
               "pl", "se", "ch", "at", "be", "ru", "cn", "jp", "in", "br", "ca", "au", "us", "mx"}
#: Country calling codes of one and two digits.
CALLING_CODES = {"1", "7", "20", "27", "30", "31", "32", "33", "34", "36", "39", "40", "41", "43", "44", "45", "46",
                 "47", "48", "49", "51", "52", "54", "55", "56", "57", "60", "61", "62", "63", "64", "65", "66", "81",
                 "82", "84", "86", "90", "91", "92", "98"}
#: First digits of payment cards by issuer.
CARD_ISSUERS = ("34", "36", "37", "38", "4", "51", "52", "53", "54", "55", "60", "62", "65")
#: Networks that name no one's machine.
RESERVED_NETWORKS = ("0.", "10.", "127.", "169.254.", "192.168.", "224.", "255.")

_NAMED_BEFORE = {
    "email": ("mail", "contact", "write to", "address", "correo", "courriel"),
    "ip": ("ip", "server", "host", "address", "login from"),
    "card": ("card", "visa", "credit", "payment", "karte", "carte", "tarjeta"),
    "phone": ("phone", "tel", "call", "mobile", "fax", "contact", "whatsapp"),
    "secret": ("token", "secret", "password", "passwd", "key", "auth", "credential"),
}
_OTHER_BEFORE = ("version", "release", "isbn", "issn", "invoice", "order no", "article", "section", "sha", "commit",
                 "checksum", "http", "serial")


def _form(c: Candidate) -> int:
    """The certain form of its kind; for secrets, letters and digits mixed."""
    if c.kind == "secret":
        return 1 if any(x.isdigit() for x in c.value) and any(x.isalpha() for x in c.value) else -1
    return 1 if c.certain else -1 if c.kind in ("card", "ip") else 0


def _gazetteer(c: Candidate) -> int:
    if c.kind == "email":
        return 1 if re.split(r"\W+", c.value.lower().rstrip(")]"))[-1] in TOP_DOMAINS else -1
    if c.kind == "ip":
        return -1 if c.value.startswith(RESERVED_NETWORKS) else 1
    if c.kind == "card":
        return 1 if c.value.startswith(CARD_ISSUERS) else -1
    if c.kind == "phone" and c.certain:
        return 1 if {c.value[1:2], c.value[1:3]} & CALLING_CODES else -1
    return 0


def _named(c: Candidate) -> int:
    return 1 if any(word in c.before for word in _NAMED_BEFORE[c.kind]) else 0


def _named_otherwise(c: Candidate) -> int:
    return -1 if any(word in c.before for word in _OTHER_BEFORE) else 0


def _stands_alone(c: Candidate) -> int:
    """Text that goes on right before a candidate speaks against it."""
    return -1 if c.before[-1:].isalnum() or c.before[-1:] == "." else 1


def _varied(c: Candidate) -> int:
    """Values of few different characters are examples or fillers."""
    return -1 if len(set(c.value)) <= 4 else 0


LABELERS: tuple[Callable[[Candidate], int], ...] = (_form, _gazetteer, _named, _named_otherwise, _stands_alone, _varied)
