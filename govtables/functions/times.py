"""Time stamps without a time zone.

Audit columns are ``timestamp_ntz``.  All arithmetic here goes through
``timestampdiff``/``timestampadd`` on microseconds since 1970, which does not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS = 1_000_000


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


# English three-letter month names, January first, as used in text stamps.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Text stamp: month, day right-aligned in two, four-digit year, hour 1-12
# right-aligned in two, two-digit minute and AM/PM, e.g. 'Jul  8 2022  3:17PM'.
STAMP_PATTERN = (
    r"^(" + "|".join(MONTHS) + r") ( [1-9]|[12][0-9]|3[01]) ([0-9]{4}) ( [1-9]|1[0-2]):([0-5][0-9])(AM|PM)$"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_to_seconds(ts: Column | str) -> Column:
    """Round half-up to whole seconds, as a ``datetime2(0)`` column stores it.

    500000 microseconds round up; before 1970 the rule is the same.
    """
    micros = F.timestamp_diff("MICROSECOND", _epoch(), _col(ts)) + F.lit(_MICROS // 2)
    seconds = (micros - F.pmod(micros, F.lit(_MICROS))) / F.lit(_MICROS)
    return F.timestamp_add("SECOND", seconds.cast("long"), _epoch())


def format_stamp(ts: Column | str) -> Column:
    """Text stamp such as ``'Jul  8 2022  3:17PM'`` (English month names)."""
    t = _col(ts)
    return F.concat(
        F.date_format(t, "MMM"), F.lit(" "),
        F.lpad(F.date_format(t, "d"), 2, " "), F.lit(" "),
        F.date_format(t, "yyyy"), F.lit(" "),
        F.lpad(F.date_format(t, "h"), 2, " "), F.lit(":"),
        F.date_format(t, "mm"), F.date_format(t, "a"),
    )


def parse_stamp(text: Column | str) -> Column:
    """Parse a text stamp back to ``timestamp_ntz`` with zero seconds.

    12AM is midnight and 12PM noon.  Text that does not match the form, or
    names a day the month does not have, gives NULL.
    """
    s = _col(text)
    matched = s.rlike(STAMP_PATTERN)

    def part(i: int) -> Column:
        return F.regexp_extract(s, STAMP_PATTERN, i)

    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), part(1)).cast("int")
    day = F.trim(part(2)).cast("int")
    year = part(3).cast("int")
    hour12 = F.trim(part(4)).cast("int")
    minute = part(5).cast("int")
    hour = F.pmod(hour12, F.lit(12)) + F.when(part(6) == "PM", F.lit(12)).otherwise(F.lit(0))
    made = F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0))
    return F.when(matched, made)


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end``, rounded down (towards minus infinity)."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return F.floor(micros / F.lit(86_400 * _MICROS)).cast("long")


def fractional_days_between(start: Column | str, end: Column | str) -> Column:
    """Days from ``start`` to ``end`` as a fraction (seconds / 86400)."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return (micros / F.lit(float(_MICROS))) / F.lit(86_400.0)
