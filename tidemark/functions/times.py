"""Expressions over zoneless times: parsing time text and formatting it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.text import col_of

TIME_TEXT = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.([0-9]{1,6}))?\z"


def parse_time_text(c) -> Column:
    """'YYYY-MM-DD HH:MM:SS' with an optional 1-6 digit fraction as timestamp_ntz.

    Any other form, padding or an impossible date or time gives NULL; no session
    time zone is involved. Once the pattern has matched, every field sits at a
    fixed position, so the parts are plain substrings.
    """
    text = col_of(c)

    def part(pos, length):
        return F.substring(text, pos, length).cast("int")

    seconds = F.concat(F.substring(text, 18, 2), F.lit("."),
                       F.rpad(F.substring(text, 21, 6), 6, "0")).cast("decimal(8,6)")
    made = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
                                    seconds)
    return F.when(text.rlike(TIME_TEXT) & (part(18, 2) < 60), made)


def format_time_text(c) -> Column:
    """'YYYY-MM-DD HH:MM:SS', plus '.ffffff' only when the fraction is not zero."""
    text = col_of(c).cast("timestamp_ntz").cast("string")
    return F.when(F.length(text) > 19, F.rpad(text, 26, "0")).otherwise(text)


def hour_slot(c) -> Column:
    """The start of the clock hour holding a zoneless time: [h, h + 1 hour)."""
    ts = col_of(c)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def minute_slot(c) -> Column:
    """The start of the minute holding a zoneless time."""
    ts = col_of(c)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.minute(ts), F.lit(0))


def add_micros(c, micros) -> Column:
    """A zoneless time moved forward by a number of microseconds."""
    return F.timestamp_add("MICROSECOND", col_of(micros), col_of(c))


def ntz_lit(value) -> Column:
    """A zoneless time literal for a Python datetime, the same in any session time zone.

    ``F.lit(datetime)`` would make a zoned timestamp from the Python process's
    zone; going through text keeps the wall-clock value.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
