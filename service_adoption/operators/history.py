"""Latest-row and next-row operators for change feeds.

``latest_by_key`` is an aggregate (``max`` of a struct), so Spark combines it
map-side and a key with many changes never arrives as raw rows in one task.
``next_time_by_key`` finds each row's successor in time without a window over a
whole key: rows are cut into (key, day) buckets, a window inside each bucket
gives the successor within the day, and a window over the per-day minimums, at
most one row per calendar day per key, gives the successor across days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, key: str, order: list[str], values: list[str]) -> DataFrame:
    """One row per ``key``: the ``values`` of the row that is greatest by ``order``."""
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values])).alias("_best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in order + values])


def earliest_by_key(df: DataFrame, key: str, order: list[str], values: list[str]) -> DataFrame:
    """One row per ``key``: the ``values`` of the row that is least by ``order``."""
    best = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values])).alias("_best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in order + values])


def latest_where(cond: Column, *cols: str) -> Column:
    """Aggregate: the greatest struct of ``cols`` among rows where ``cond`` holds."""
    return F.max(F.when(cond, F.struct(*[F.col(c) for c in cols])))


def next_time_by_key(df: DataFrame, key: str, ts: str, out: str) -> DataFrame:
    """Adds ``out``: the smallest ``ts`` of the same key that is later than this row's.

    Expects at most one row per (key, ts).
    """
    day = "_day"
    rows = df.withColumn(day, F.to_date(ts))
    within = Window.partitionBy(key, day).orderBy(ts)
    rows = rows.withColumn("_next_same_day", F.lead(ts).over(within))
    days = rows.groupBy(key, day).agg(F.min(ts).alias("_first"))
    across = Window.partitionBy(key).orderBy(day)
    days = days.select(key, day, F.lead("_first").over(across).alias("_next_day_first"))
    return (rows.join(days, [key, day])
            .withColumn(out, F.coalesce("_next_same_day", "_next_day_first"))
            .drop(day, "_next_same_day", "_next_day_first"))


def previous_value_by_key(df: DataFrame, key: str, ts: str, tiebreak: str, value: str,
                          out: str) -> DataFrame:
    """Adds ``out``: ``value`` of the same key's row just before this one in
    (``ts``, ``tiebreak``) order, NULL for a key's first row.

    As in ``next_time_by_key``, windows run per (key, day) and over per-day last
    values, never over all rows of one key.
    """
    day = "_day"
    order = F.struct(F.col(ts), F.col(tiebreak))
    rows = df.withColumn(day, F.to_date(ts))
    within = Window.partitionBy(key, day).orderBy(ts, tiebreak)
    rows = (rows.withColumn("_prev_same_day", F.lag(value).over(within))
            .withColumn("_first_of_day", F.row_number().over(within) == 1))
    days = rows.groupBy(key, day).agg(F.max_by(F.col(value), order).alias("_last"))
    across = Window.partitionBy(key).orderBy(day)
    days = days.select(key, day, F.lag("_last").over(across).alias("_prev_day_last"))
    return (rows.join(days, [key, day])
            .withColumn(out, F.when(F.col("_first_of_day"), F.col("_prev_day_last"))
                        .otherwise(F.col("_prev_same_day")))
            .drop(day, "_prev_same_day", "_first_of_day", "_prev_day_last"))


def month_end_totals(steps: DataFrame, key: str, count: str, measures: list[str], last: Column) -> DataFrame:
    """Totals at every month's end up to ``last``, from what each month adds and takes away.

    ``steps`` has month, ``key``, ``count`` and ``measures``. A month and key has a row while its ``count`` isn't zero.
    """
    names = [count, *measures]
    so_far = Window.partitionBy(key).orderBy("month")
    summed = steps.groupBy("month", key).agg(*[F.sum(n).alias(n) for n in names])
    until = F.coalesce(F.lead("month").over(so_far), F.add_months(last, 1))
    totals = summed.select(key, "month", until.alias("_until"), *[F.sum(n).over(so_far).alias(n) for n in names])
    months = F.sequence("month", F.add_months("_until", -1), F.expr("INTERVAL 1 MONTH"))
    return totals.where(F.col(count) != 0).select(F.explode(months).alias("month"), key, *names)
