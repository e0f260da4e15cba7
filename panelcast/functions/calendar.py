"""Calendar arithmetic for the monthly grain, kept in one place.

All functions build Column expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of a date or timestamp, as a DATE.

    ``trunc`` returns a date; ``date_trunc`` would return a timestamp.
    """
    return F.trunc(F.to_date(F.col(ts) if isinstance(ts, str) else ts), "month")


def decimal_date(d: Column | str) -> Column:
    """Fractional year: year + (day of year - 1) / days in that year.

    2020-03-01 is 2020 + 60/366, not 2020 + 2/12.
    """
    c = F.col(d) if isinstance(d, str) else d
    year = F.year(c)
    days_in_year = F.dayofyear(F.make_date(year, F.lit(12), F.lit(31)))
    return (year + (F.dayofyear(c) - 1) / days_in_year).cast("double")


def add_months(d: Column | str, n: Column | int) -> Column:
    """Calendar months after a month start."""
    c = F.col(d) if isinstance(d, str) else d
    return F.add_months(c, n if isinstance(n, Column) else F.lit(n))


def months_between_starts(later: Column | str, earlier: Column | str) -> Column:
    """Whole months between two month starts."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return ((F.year(a) - F.year(b)) * 12 + F.month(a) - F.month(b)).cast("int")


def to_midnight(d: Column | str) -> Column:
    """A date as a timestamp at midnight."""
    c = F.col(d) if isinstance(d, str) else d
    return F.to_timestamp(c)
