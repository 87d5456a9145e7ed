"""Expressions over text: CSV fields, first fields of lines, number checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A value no real field holds, so that an unquoted empty field reads as NULL
# while a quoted empty field ("") stays an empty string.
NULL_MARK = "\u0000"

# Options for reading headerless CSV: doubled quotes escape a quote inside a
# quoted field, white space is kept, and nothing is inferred.
CSV_READ_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_MARK,
    "emptyValue": "",
    "mode": "PERMISSIVE",
}

# Options for writing CSV that reads back unchanged with CSV_READ_OPTIONS
# (plus multiLine, since values may hold line breaks).
CSV_WRITE_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

ASCII_INTEGER = r"^[+-]?[0-9]+\z"
ASCII_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_line_end(c) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(col_of(c), r"\r\z", "")


def first_field(c, sep: str = ",") -> Column:
    """Text before the first separator, or the whole text; CSV quoting ignored."""
    return F.substring_index(col_of(c), sep, 1)


def is_ascii_integer(c) -> Column:
    """True for an optionally signed run of ASCII digits, nothing else."""
    return col_of(c).rlike(ASCII_INTEGER)


def is_ascii_decimal(c) -> Column:
    """True for an optionally signed ASCII decimal number with optional fraction."""
    return col_of(c).rlike(ASCII_DECIMAL)


def number_text_below(c, limit: int) -> Column:
    """For text already known to be an ASCII decimal: is its value below ``limit``?

    Compared on the digits, so any length and any fraction is exact.
    """
    text, size = col_of(c), abs(limit)
    digits = F.regexp_extract(text, r"^[+-]?0*([0-9]*)", 1)
    small = F.length(digits) <= len(str(size))
    whole = F.when(digits == "", F.lit(0)).otherwise(digits.try_cast("long"))
    if limit > 0:
        return text.startswith("-") | (small & (whole < F.lit(size)))
    above = (whole > F.lit(size)) | ((whole == F.lit(size)) & text.rlike(r"\.[0-9]*[1-9]"))
    return text.startswith("-") & (~small | above)


def strict_int(c, bits: int = 32) -> Column:
    """An ASCII integer field (sign allowed, no spaces) as int or long, else NULL."""
    text = col_of(c)
    kind = "int" if bits == 32 else "long"
    return F.when(is_ascii_integer(text), text.try_cast(kind))


def parse_csv_fields(c, n: int = 3) -> Column:
    """Parse one CSV line into a struct of ``n`` string fields ``_c0 ..``.

    The struct also holds ``_bad``: the line when its field count is not ``n``.
    Missing fields and empty unquoted fields are NULL; extra fields are dropped.
    """
    fields = ", ".join(f"_c{i} string" for i in range(n))
    options = dict(CSV_READ_OPTIONS, columnNameOfCorruptRecord="_bad")
    options.pop("header")
    return F.from_csv(col_of(c), f"{fields}, _bad string", options)


def csv_quote(c) -> Column:
    """A text field in double quotes with inner quotes doubled; NULL stays NULL."""
    return F.concat(F.lit('"'), F.replace(col_of(c), F.lit('"'), F.lit('""')), F.lit('"'))
