"""Planned seats as numbers.

``plan`` is collected as text. A row has seats when its plan, with leading
and trailing ASCII white space removed, is a finite decimal number such as
``'7'``, ``'3.0'`` or ``'1e2'``. Anything else - null, ``'None'``, ``''``,
``'-'``, ``'3人'``, full-width digits, ``'NaN'``, ``'inf'``, Java suffixes like
``'3d'`` - has no seats and yields null, so sums skip it.

A plain cast is not enough: Spark's string-to-double cast also accepts
``'3d'``, ``'NaN'`` and ``'Infinity'`` and strips control characters, so the
text is checked against a decimal pattern before it is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, carriage return, form feed, vertical tab.
ASCII_SPACE = " \t\n\r\f\u000b"

# Optional sign, digits with an optional fraction (or a bare fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

_MAX_DOUBLE = 1.7976931348623157e308


def ascii_trim(col: Column | str) -> Column:
    """Remove leading and trailing ASCII white space; inner spaces stay."""
    return F.trim(F.col(col) if isinstance(col, str) else col, F.lit(ASCII_SPACE))


def seats(col: Column | str = "plan") -> Column:
    """Seats of a plan value as a double, or null when it has none."""
    text = ascii_trim(col)
    number = text.try_cast("double")
    return F.when(
        text.rlike(DECIMAL_PATTERN) & (F.abs(number) <= F.lit(_MAX_DOUBLE)),
        number,
    )


def seats_sql(column: str = "plan") -> str:
    """The same rule as a DuckDB SQL expression, for comparison queries."""
    ws = "chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)"
    trimmed = f"trim({column}, {ws})"
    return (
        f"CASE WHEN regexp_full_match({trimmed}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        f"AND isfinite(TRY_CAST({trimmed} AS DOUBLE)) THEN TRY_CAST({trimmed} AS DOUBLE) END"
    )
