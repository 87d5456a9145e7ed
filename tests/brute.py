"""Plain-Python versions of jobs, to check them on small tables."""

from __future__ import annotations

import math
import re
from datetime import datetime
from decimal import Decimal

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
INTEGER = re.compile(r"[+-]?[0-9]+")
TIME = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.([0-9]{1,6}))?")


def split_csv(line: str) -> list[str | None]:
    """Fields at commas outside double quotes; quotes removed, "" read as one quote.

    An empty unquoted field is None, a quoted empty field ''.
    """
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            i += 1
            buf = []
            while i < n:
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(line[i])
                i += 1
            while i < n and line[i] != ",":
                buf.append(line[i])
                i += 1
            fields.append("".join(buf))
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            value = line[i:j]
            fields.append(value if value != "" else None)
            i = j
        if i < n and line[i] == ",":
            i += 1
            if i == n:
                fields.append(None)
                break
            continue
        break
    return fields


def records(lines):
    """(line_id, fields) of every non-empty line, trailing CR removed."""
    for line_id, value in lines:
        text = value[:-1] if value.endswith("\r") else value
        if text != "":
            yield line_id, split_csv(text)


def first_three(fields):
    return tuple((fields + [None, None, None])[:3])


def decimal_below(text, limit=10_000) -> bool:
    if text is None:
        return False
    t = text.strip(" ")
    return bool(DECIMAL.fullmatch(t)) and Decimal(t) < limit


def strict_int(text):
    if text is None or not INTEGER.fullmatch(text):
        return None
    v = int(text)
    return v if -2 ** 31 <= v < 2 ** 31 else None


def exact_float(value):
    """A fraction rounded once; Infinity beyond the double range."""
    try:
        return float(value)
    except OverflowError:
        return math.inf if value > 0 else -math.inf


def parse_time(text):
    if text is None:
        return None
    m = TIME.fullmatch(text)
    if not m:
        return None
    frac = (m.group(8) or "").ljust(6, "0")
    try:
        return datetime(*(int(m.group(k)) for k in range(1, 7)), int(frac))
    except ValueError:
        return None
