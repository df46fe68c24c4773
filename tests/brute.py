"""Brute-force, row-at-a-time versions of the frame and message rules.

They parse each text with Python's ``json`` module and apply the rules one
frame at a time; the Spark jobs must agree with them row for row.
"""

from __future__ import annotations

import json
import math
import re

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


class Num(str):
    """A JSON number, kept as written."""


def loads(text):
    """Parse ``text``; return a dict for a JSON object, else None."""
    if text is None:
        return None
    try:
        v = json.loads(text, parse_float=Num, parse_int=Num,
                       parse_constant=lambda c: Num(c))
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def is_num(v):
    return isinstance(v, Num)


def is_int(v):
    return is_num(v) and re.fullmatch(r"-?[0-9]+", v) is not None and -2**63 <= int(v) < 2**63


def num_value(v):
    return float(v)


def finite(x):
    return x is not None and not math.isnan(x) and not math.isinf(x)


def decimal_text(s, blanks=False):
    if not isinstance(s, str) or is_num(s):
        return None
    t = s.strip() if blanks else s
    if not DECIMAL.fullmatch(t):
        return None
    x = float(t)
    return x if finite(x) else None


def finite_number(v):
    if is_num(v):
        x = num_value(v)
        return x if finite(x) else None
    return decimal_text(v, blanks=True)


def raw_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return str(v)
    return json.dumps(v, separators=(",", ":"))


def subscription(symbols, variant, trim_all):
    trim = trim_all or variant == "topic"
    entries = [(e.strip() if trim else e).lower() for e in (symbols or "").split(",")]
    entries = {e for e in entries if e != ""}
    return entries or {"btcusdt"}


def classify(value, subs, exact=False):
    o = loads(value)
    if o is None:
        return "rejected", "bad_json", None
    e = o.get("e")
    if not (isinstance(e, str) and not is_num(e) and e == "trade"):
        return "ignored", None, None
    s = o.get("s")
    if s is not None:
        st = s if (isinstance(s, str) and not is_num(s)) else raw_text(s)
        if st.lower() not in subs:
            return "ignored", None, None
    if any(o.get(k) is None for k in ("s", "p", "q", "T")):
        return "rejected", "missing_field", None
    p, q, t = o["p"], o["q"], o["T"]
    if exact:
        ok = decimal_text(p) is not None and decimal_text(q) is not None and is_int(t)
        vals = (str(s), str(p), str(q), int(t)) if ok else None
    else:
        pv, qv = finite_number(p), finite_number(q)
        ok = pv is not None and qv is not None and is_int(t)
        vals = (s if isinstance(s, str) and not is_num(s) else None, pv, qv, int(t)) if ok else None
    if not ok:
        return "rejected", "bad_number", None
    return "accepted", None, vals


def decode_frame(value):
    o = loads(value)
    if o is None:
        return (False, None, None, None, None, None)
    return (True, *[raw_text(o.get(k)) for k in ("e", "s", "p", "q", "T")])


def decode_message(value):
    """``(decoded, symbol, price, quantity, trade_time_ms)`` of a topic message."""
    o = loads(value)
    if o is None:
        return (False, None, None, None, None)
    s = o.get("symbol")
    sym = s if isinstance(s, str) and not is_num(s) else None
    p, q, t = o.get("price"), o.get("quantity"), o.get("trade_time")
    return (True, sym, num_value(p) if is_num(p) else None, num_value(q) if is_num(q) else None,
            int(t) if is_int(t) else None)
