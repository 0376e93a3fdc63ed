"""Column expressions shared by the operators. All are JVM-side built-ins."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopflow.schema import ENUMS, FULFILLED_STATUSES

# Case- and accent-insensitive comparison, as a Unicode collation does it.
TEXT_COLLATION = "UNICODE_CI_AI"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_key(c: str | Column) -> Column:
    """The text under case- and accent-insensitive equality; spaces stay significant."""
    return F.collate(col(c), TEXT_COLLATION)


def is_one_of_ignoring_case(c: str | Column, values: tuple[str, ...]) -> Column:
    """True when the value equals a member of ``values`` ignoring letter case only."""
    return F.upper(col(c)).isin([v.upper() for v in values])


def fulfilled(status: str | Column = "status") -> Column:
    """Order status Processing, Shipped or Delivered, in any letter case. NULL is false."""
    return F.coalesce(is_one_of_ignoring_case(status, FULFILLED_STATUSES), F.lit(False))


def canonical_enum(c: str | Column, table: str, column: str) -> Column:
    """Declared spelling of an enum value matched ignoring case, or NULL if none matches."""
    values = ENUMS[(table, column)]
    expr = None
    upper = F.upper(col(c))
    for v in values:
        expr = (F.when(upper == v.upper(), F.lit(v))) if expr is None else expr.when(upper == v.upper(), F.lit(v))
    return expr


def timestamp(value: str | dt.datetime | dt.date) -> Column:
    """A timestamp_ntz literal, immune to the session and Python time zones.

    The value travels as text and is cast to ``timestamp_ntz``, which involves no zone; a
    Python datetime literal would be converted through the session time zone.
    """
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def days_before(as_of: str | dt.datetime, days: int) -> Column:
    """Inclusive lower bound ``as_of - days`` as a timestamp_ntz literal."""
    return timestamp(as_of) - F.make_dt_interval(F.lit(days))


def months_before_midnight(as_of: str | dt.datetime, months: int) -> Column:
    """Midnight of ``as_of``'s date moved back by calendar months, clamped to month end."""
    return F.add_months(F.to_date(timestamp(as_of)), -months).cast("timestamp_ntz")


def floor_zero(c: Column) -> Column:
    """``max(c, 0)`` that keeps NULL as NULL."""
    return F.when(c.isNotNull(), F.greatest(c, F.lit(0)))


def zero_if_null(c: Column, dtype: str) -> Column:
    return F.coalesce(c, F.lit(0).cast(dtype)).cast(dtype)
