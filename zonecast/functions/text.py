"""Strict text parsing for hand-typed or exported fields.

Every parser here returns null for text it does not accept, so a bad record is
quarantined or rejected downstream instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode White_Space plus the four
# ASCII information separators \x1c-\x1f.
_SPACE = r"[\s\x{1C}-\x{1F}]"
_OUTER_SPACE = rf"(?U)^{_SPACE}+|{_SPACE}+\z"

INT_TEXT = r"^[+-]?[0-9]+\z"
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DATE_TEXT = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
CLOCK_TEXT = r"^([01]?[0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9]))?\z"


def strip_outer_space(text: Column) -> Column:
    """Remove leading and trailing white space, tabs and carriage returns included."""
    return F.regexp_replace(text, _OUTER_SPACE, "")


def strip_outer_quotes(text: Column) -> Column:
    """Remove every leading and trailing double quote; inner quotes stay."""
    return F.regexp_replace(text, r'^"+|"+\z', "")


def repair_export_line(line: Column) -> Column:
    """Undo an export that wrapped each CSV line in quotes: outer white space off first,
    then all outer quotes, once, in that order."""
    return strip_outer_quotes(strip_outer_space(line))


def strict_int(text: Column) -> Column:
    """32-bit integer written as optional sign and digits, outer white space allowed.
    ``1.5``, ``7.0``, words, empty text and out-of-range values give null."""
    core = strip_outer_space(text)
    return F.when(core.rlike(INT_TEXT), core.try_cast("int"))


def strict_number(text: Column, allow_outer_space: bool = False) -> Column:
    """Finite decimal number with optional sign, point and exponent (``1e1``, ``-2``).
    ``NaN``, ``Infinity``, ``3,5``, ``0x10``, overflow to infinity and (unless
    ``allow_outer_space``) surrounding white space give null."""
    core = strip_outer_space(text) if allow_outer_space else text
    value = core.try_cast("double")
    finite = ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    return F.when(core.rlike(NUMBER_TEXT) & finite, value)


def strict_boolean(text: Column) -> Column:
    """Exactly ``True`` or ``False``."""
    return F.when(text == "True", F.lit(True)).when(text == "False", F.lit(False))


def date_and_clock(date_text: Column, clock_text: Column) -> Column:
    """Naive timestamp from a ``yyyy-MM-dd`` date (a real calendar day) and an
    ``H:mm`` / ``HH:mm`` clock with optional ``:ss`` (hour 0-23, minute and second
    0-59). Any other text, or a null or empty part, gives null, never midnight."""
    date_ok = date_text.rlike(DATE_TEXT)
    clock_ok = clock_text.rlike(CLOCK_TEXT)
    seconds = F.regexp_extract(clock_text, CLOCK_TEXT, 3)
    return F.when(
        date_ok & clock_ok,
        F.try_make_timestamp_ntz(
            F.regexp_extract(date_text, DATE_TEXT, 1).cast("int"),
            F.regexp_extract(date_text, DATE_TEXT, 2).cast("int"),
            F.regexp_extract(date_text, DATE_TEXT, 3).cast("int"),
            F.regexp_extract(clock_text, CLOCK_TEXT, 1).cast("int"),
            F.regexp_extract(clock_text, CLOCK_TEXT, 2).cast("int"),
            F.when(seconds == "", F.lit(0)).otherwise(seconds.cast("int")).cast("decimal(16,6)"),
        ),
    )
