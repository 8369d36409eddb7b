"""A plain-Python model of line cleaning, parsing, key normalisation and the
row contracts, used as a brute-force check of the Spark expressions.

It relies on Python's own JSON parser (which follows RFC 8259 once NaN and
Infinity are refused) and walks each line one at a time: slow, simple and
independent of the Spark implementation.
"""

from __future__ import annotations

import json
import math
import re

_WS = " \t\n\r\x0b\x0c"
_INT_TEXT = re.compile(r"[+-]?[0-9]+")
_DEC_TEXT = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
_LO, _HI = -(2**63), 2**63 - 1


class _Obj(list):
    pass


def _refuse(name):
    raise ValueError(name)


def clean(line: str | None) -> str:
    s = (line or "").rstrip(_WS)
    if s.endswith(","):
        s = s[:-1]
    return s.rstrip(_WS)


def parse(line: str | None):
    """(status, pairs) where pairs is the list of top-level (key, value)."""
    s = clean(line)
    if s == "":
        return "blank", None
    try:
        value = json.loads(s, object_pairs_hook=_Obj, parse_constant=_refuse)
    except ValueError:
        return "malformed", None
    if not isinstance(value, _Obj) or not s.lstrip(_WS).startswith("{"):
        return "malformed", None
    return "object", list(value)


def normalize(key: str) -> str:
    s = re.sub(r"[ .()$%]", "_", key)
    parts = s.split("_")
    return parts[0] + "".join(p[:1].upper() + p[1:] for p in parts[1:])


def _is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool) and _LO <= v <= _HI


def typed(kind: str, v):
    """(ok, value) for a non-null JSON value under a field kind."""
    if kind == "integer":
        return (True, v) if _is_int(v) else (False, None)
    if kind == "string":
        return (True, v) if isinstance(v, str) else (False, None)
    if kind == "boolean":
        return (True, v) if isinstance(v, bool) else (False, None)
    if kind == "lax_integer":
        if _is_int(v):
            return True, v
        if isinstance(v, float) and math.isfinite(v) and v.is_integer() and _LO <= v < 2**63:
            return True, int(v)
        if isinstance(v, str) and _INT_TEXT.fullmatch(v) and _LO <= int(v) <= _HI:
            return True, int(v)
        return False, None
    if kind == "lax_float":
        if isinstance(v, bool):
            return True, 1.0 if v else 0.0
        if isinstance(v, (int, float)):
            return True, float(v)
        if isinstance(v, str) and _DEC_TEXT.fullmatch(v):
            return True, float(v)
        return False, None
    raise ValueError(kind)


def check(line: str | None, fields: list[tuple[str, str, bool]]):
    """(status, errors, record) of a line under a contract of (name, kind, nullable)."""
    status, pairs = parse(line)
    if status == "blank":
        return status, [], None
    if status == "malformed":
        return status, ["malformed"], None
    last = {}
    for k, v in pairs:
        last[normalize(k)] = v
    errors, record = [], {}
    for name, kind, nullable in fields:
        if name not in last:
            errors.append(f"{name}:missing")
            continue
        v = last[name]
        if v is None:
            if not nullable:
                errors.append(f"{name}:null")
            record[name] = None
            continue
        ok, value = typed(kind, v)
        if not ok:
            errors.append(f"{name}:type")
        record[name] = value
    return status, errors, (record if not errors else None)


def raw_keys(line: str | None) -> list[str]:
    status, pairs = parse(line)
    if status != "object":
        return []
    seen = []
    for k, _ in pairs:
        if k not in seen:
            seen.append(k)
    return seen
