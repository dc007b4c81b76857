"""Typing of landed bar text: trimmed decimal measures and bar times.

All expressions are built-in Spark functions, so they stay inside whole-stage
code generation; malformed text becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STORED_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
DECIMAL_CHARACTERS = r"^[+\-.eE]*[0-9][0-9+\-.eE]*\z"
SLASH_DATE_PATTERN = r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$"
SLASH_DATETIME_PATTERN = r"^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """Text with leading and trailing blanks removed."""
    return F.trim(_col(c))


def parse_measure(c: Column | str, float32: bool = False) -> Column:
    """Decimal text to double; NaN text (any case) to NaN; anything else to NULL.

    A decimal number is an optional sign, digits with an optional fraction and
    an optional exponent.  Text made of digits, sign, point and exponent letters
    that casts to a double is exactly such a number; one short pattern checks the characters.
    ``float32=True`` rounds through a 32-bit float, as a single-precision
    store would (16777217 becomes 16777216).
    """
    text = trimmed(c)
    number = F.when(text.rlike(DECIMAL_CHARACTERS), text.try_cast("double")).when(
        F.lower(text) == F.lit("nan"), F.lit(float("nan"))
    )
    if float32:
        number = number.cast("float").cast("double")
    return number


def _parse_layout(text: Column, pattern: str, layout: str) -> Column:
    return F.when(text.rlike(pattern), F.try_to_timestamp(text, F.lit(layout)))


def _parse_stored(text: Column) -> Column:
    """The two stored layouts, which a cast reads much faster than a layout does."""
    return F.when(text.rlike(STORED_PATTERN), text.try_cast("timestamp"))


def parse_bar_time(c: Column | str) -> Column:
    """Bar time text in the stored layouts (``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss``).

    Only real calendar times parse; other layouts and impossible dates give NULL.
    """
    text = trimmed(c)
    return _parse_stored(text)


def parse_any_bar_time(c: Column | str) -> Column:
    """Bar time text in the stored and the export layouts, slash dates included.

    Layouts are tried in order: ``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-dd``,
    ``yyyy/MM/dd HH:mm:ss``, ``yyyy/MM/dd``; the first that reads the whole
    text as a real calendar time wins.
    """
    text = trimmed(c)
    return F.coalesce(
        _parse_stored(text),
        _parse_layout(text, SLASH_DATETIME_PATTERN, "yyyy/MM/dd HH:mm:ss"),
        _parse_layout(text, SLASH_DATE_PATTERN, "yyyy/MM/dd"),
    )


def is_number(c: Column | str) -> Column:
    """True when a double column holds a number (neither NULL nor NaN)."""
    col = _col(c)
    return col.isNotNull() & ~F.isnan(col)


def format_bar_date(c: Column | str) -> Column:
    """Export layout of a bar time: ``yyyy/MM/dd`` text (time of day dropped)."""
    return F.date_format(_col(c), "yyyy/MM/dd")
