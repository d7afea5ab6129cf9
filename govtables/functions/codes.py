"""Status, type and flag codes.

The source application compares codes without regard to letter case or
trailing spaces, so ``'CUS RAI '`` and ``'cus rai'`` name the same type.
Leading spaces do matter: ``' 1'`` is not an active flag.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_key(c: Column | str) -> Column:
    """The comparable form of a code: trailing spaces removed, lower case."""
    return F.lower(F.rtrim(_col(c)))


def code_in(c: Column | str, values: Iterable[str]) -> Column:
    """True when the code equals one of ``values`` ignoring case and trailing
    spaces; NULL codes give False."""
    keys = [v.rstrip(" ").lower() for v in values]
    return F.coalesce(code_key(c).isin(keys), F.lit(False))


def is_active(c: Column | str) -> Column:
    """Active flag: ``1`` or ``Y`` in any case, trailing spaces ignored."""
    return code_in(c, ["1", "y"])


def yes_no(cond: Column) -> Column:
    """``'Y'`` when the condition holds; ``'N'`` when it is false or unknown."""
    return F.when(cond, F.lit("Y")).otherwise(F.lit("N"))


def strip_whitespace(c: Column | str) -> Column:
    """Remove every whitespace character (space, tab, CR, LF) anywhere."""
    return F.regexp_replace(_col(c), r"\s", "")


def remove_chars(c: Column | str, chars: str) -> Column:
    """Remove every occurrence of the given characters."""
    return F.translate(_col(c), chars, "")
