"""Calendar buckets used by the monthly and mixed-grain reports.

All buckets are ``DATE`` values, never session-zone timestamps, so results do not
depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(c: Column | str) -> Column:
    """A date or timestamp column as a ``DATE``."""
    return F.to_date(F.col(c) if isinstance(c, str) else c)


def month_start(c: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a ``DATE``."""
    return F.trunc(as_date(c), "month")


def week_start(c: Column | str) -> Column:
    """Monday of the ISO week of a date or timestamp, as a ``DATE``."""
    d = as_date(c)
    return F.date_sub(d, F.weekday(d))


def mixed_grain(c: Column | str, as_of: dt.date) -> Column:
    """ISO-week Monday inside the month of ``as_of``, first day of the month elsewhere."""
    reporting_month = as_of.replace(day=1)
    return F.when(month_start(c) == F.lit(reporting_month), week_start(c)).otherwise(month_start(c))


def midnight(d: Column | str) -> Column:
    """A date as a ``TIMESTAMP_NTZ`` at 00:00:00."""
    return (F.col(d) if isinstance(d, str) else d).cast("timestamp_ntz")


def created_after(day: Column, after_midnight: Column, d: Column) -> Column:
    """``created_at > d 00:00:00``, given only the creation day and whether it was after midnight.

    Pre-aggregated lease counts keep the creation instant at this resolution; it is
    exactly what the comparison with a date at midnight needs.
    """
    return (day > d) | ((day == d) & after_midnight)


def whole_seconds_between(start_day: Column, ts: Column) -> Column:
    """Whole seconds from ``start_day`` 00:00:00 to ``ts``, truncated toward zero."""
    return F.timestamp_diff("SECOND", midnight(start_day), ts)
