"""Person names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def person_name(display: Column | str, last: Column | str, first: Column | str) -> Column:
    """The display name, or else last name, a space and first name.

    String concatenation follows SQL rules: a NULL part makes the fallback NULL.
    Values are kept exactly as stored, never trimmed or truncated.
    """
    d = F.col(display) if isinstance(display, str) else display
    ln = F.col(last) if isinstance(last, str) else last
    fn = F.col(first) if isinstance(first, str) else first
    return F.coalesce(d, F.concat(ln, F.lit(" "), fn))
