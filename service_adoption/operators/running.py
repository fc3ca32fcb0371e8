"""Running totals from the largest key down, without a single-partition window.

A window ordered over a whole table moves every row into one task. Here the table
is cut into blocks of consecutive key values: a partitioned window gives the
running total inside each block, and a window over the per-block totals, one row
per block, gives what all larger blocks add. The sum is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def totals_from_largest(df: DataFrame, key: str, measures: tuple[str, ...],
                        block_bits: int = 10) -> DataFrame:
    """For a table with one row per non-NULL integer ``key``, add ``cum_<m>`` (sum of
    ``m`` over rows whose key is at least this row's) and ``total_<m>`` (sum over
    all rows) for every measure. Rows with a NULL key are dropped.
    """
    block = "_block"
    rows = df.where(F.col(key).isNotNull()).withColumn(block, F.shiftright(F.col(key), block_bits))
    inside = Window.partitionBy(block).orderBy(F.desc(key)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    rows = rows.select("*", *[F.sum(m).over(inside).alias(f"_in_{m}") for m in measures])
    # One row per block of 2**block_bits key values: bounded by the key range.
    blocks = rows.groupBy(block).agg(*[F.sum(m).alias(f"_bt_{m}") for m in measures])
    above = Window.orderBy(F.desc(block)).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    blocks = blocks.select(
        block,
        *[F.coalesce(F.sum(f"_bt_{m}").over(above), F.lit(0)).alias(f"_above_{m}") for m in measures],
        *[F.sum(f"_bt_{m}").over(everything).alias(f"total_{m}") for m in measures])
    out = rows.join(blocks, block)
    return out.select(
        *df.columns,
        *[(F.col(f"_in_{m}") + F.col(f"_above_{m}")).alias(f"cum_{m}") for m in measures],
        *[F.col(f"total_{m}") for m in measures])


def running_in_order(df: DataFrame, order: list[Column], measures: tuple[str, ...]) -> DataFrame:
    """Adds ``position`` (from 1) and ``cum_<m>``, the sum of ``m`` over this row and all before it in ``order``.

    The order should leave no ties. Spark deals the rows into ranges of the order, and each range gets the
    totals of the ranges before it, so no task sees more than its own range. The ranges are kept with
    a checkpoint, since drawing them again could cut them elsewhere.
    """
    rows = df.repartitionByRange(*order).select("*", F.spark_partition_id().alias("_range")).checkpoint()
    named = {"position": F.lit(1).cast("long"), **{f"cum_{m}": F.col(m) for m in measures}}
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row per range.
    ranges = rows.groupBy("_range").agg(*[F.sum(value).alias(f"_{name}") for name, value in named.items()])
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("_range", *[F.coalesce(F.sum(f"_{name}").over(before), F.lit(0)).alias(f"_{name}") for name in named])
    return rows.join(F.broadcast(ranges), "_range").select(
        *df.columns, *[(F.sum(value).over(inside) + F.col(f"_{name}")).alias(name) for name, value in named.items()])
