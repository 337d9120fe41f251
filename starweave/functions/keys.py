"""Column expressions for cleaning codes, keys and dates.

Every function takes and returns a ``Column`` so it stays inside Spark's
generated code; none of them triggers an action.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_key(c: str | Column) -> Column:
    """Upper-case a code and strip trailing spaces; leading spaces stay, NULL stays NULL.

    The source systems compare codes without regard to case or trailing
    spaces, while Spark compares bytes, so both sides of every join and
    grouping on a code go through this first.
    """
    return F.upper(F.rtrim(_col(c)))


def is_blank(c: str | Column) -> Column:
    """True when the value is NULL or empty after removing trailing spaces."""
    col = _col(c)
    return col.isNull() | (F.rtrim(col) == F.lit(""))


def blank_to_null(c: str | Column) -> Column:
    """The value itself, or NULL when it is empty after removing trailing spaces."""
    col = _col(c)
    return F.when(F.rtrim(col) != F.lit(""), col)


def non_blank_key(c: str | Column) -> Column:
    """``norm_key`` of a pointer, or NULL when the pointer is blank."""
    return blank_to_null(norm_key(c))


def compose_key(*parts: str | Column, sep: str = "") -> Column:
    """Concatenate parts into an id; any NULL part makes the id NULL.

    ``concat_ws`` would silently skip NULL parts, which would merge
    unrelated records under one id.
    """
    cols: list[Column] = []
    for i, p in enumerate(parts):
        if i and sep:
            cols.append(F.lit(sep))
        cols.append(_col(p).cast("string"))
    return F.concat(*cols)


def prefixed_id(prefix: str, c: str | Column) -> Column:
    """``prefix`` followed by the value as text; NULL when the value is NULL."""
    return F.concat(F.lit(prefix), _col(c).cast("string"))


def ts_literal(text: str) -> Column:
    """A timestamp literal without time zone, so it compares with raw extract columns
    and folds into a pushed-down parquet filter."""
    return F.lit(text).cast(TimestampNTZType())


def date_literal(text: str) -> Column:
    return F.lit(text).cast("date")


def plausible(c: str | Column, low: str, high: str) -> Column:
    """Keep a timestamp only when it lies in ``[low, high]``; otherwise NULL. The row stays."""
    col = _col(c)
    return F.when(col.between(ts_literal(low), ts_literal(high)), col)


def retention_start(as_of_year: int, years: int = 7) -> str:
    """1 January of the year ``years`` before ``as_of_year``, as ISO text.

    Loads keep rows strictly after this date: seven years plus the
    current one.
    """
    return f"{as_of_year - years:04d}-01-01"


def decode(c: str | Column, mapping: Mapping[str, str], default: str) -> Column:
    """Map codes to labels with a default for anything else, NULL included."""
    col = _col(c)
    expr = None
    for code, label in mapping.items():
        expr = F.when(col == F.lit(code), F.lit(label)) if expr is None else expr.when(col == F.lit(code), F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def parse_int(c: str | Column) -> Column:
    """Text with surrounding spaces removed, read as a base-10 integer.

    Blank text, text that is not an optionally signed run of digits, and
    values out of the integer range give NULL instead of failing the load.
    """
    trimmed = F.trim(_col(c))
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("int"))


def suffix(c: str | Column, n: int) -> Column:
    """The last ``n`` characters of a text (the whole text when shorter)."""
    return F.right(_col(c), F.lit(n))


def in_codes(c: str | Column, codes: Iterable[str]) -> Column:
    """Membership in a literal list; NULL gives NULL, so a filter drops it either way."""
    return _col(c).isin(list(codes))


def business_day_flag(holiday: str | Column, weekday: str | Column) -> Column:
    """'Y' for a non-holiday Monday to Friday (Sunday is day 1), else 'N'."""
    return F.when((_col(holiday) == F.lit("N")) & _col(weekday).between(2, 6), F.lit("Y")).otherwise(F.lit("N"))


def month_start(c: str | Column) -> Column:
    """First day of the month of a date or timestamp, as a DATE."""
    return F.trunc(F.to_date(_col(c)), "month")
