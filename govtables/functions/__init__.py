"""Column expressions shared by the jobs.  All are built-in Spark functions,
so they run inside whole-stage code generation."""

from govtables.functions.codes import (
    code_key,
    code_in,
    is_active,
    yes_no,
    strip_whitespace,
    remove_chars,
)
from govtables.functions.names import person_name
from govtables.functions.times import (
    round_to_seconds,
    format_stamp,
    parse_stamp,
    whole_days_between,
    fractional_days_between,
)

__all__ = [
    "code_key",
    "code_in",
    "is_active",
    "yes_no",
    "strip_whitespace",
    "remove_chars",
    "person_name",
    "round_to_seconds",
    "format_stamp",
    "parse_stamp",
    "whole_days_between",
    "fractional_days_between",
]
