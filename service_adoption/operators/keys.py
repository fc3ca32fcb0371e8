"""Key checks: repeated keys, missing references and quarantine splits.

Key counts are aggregates, which Spark combines map-side, so a key held by a large
share of the rows never lands in a single task as raw rows. The repeated keys are
then matched back with a semi join; adaptive execution broadcasts that key set
when it is small, which it is for any table that mostly honours its key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """key_value, occurrences for every key value (NULL is one group)."""
    return df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("occurrences"))


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    return key_counts(df, key).where(F.col("occurrences") >= 2)


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """key_value, occurrences, distinct_rows for key values held by two or more rows.

    Distinct rows compare every column, NULL equal to NULL.
    """
    reps = repeated_keys(df, key)
    rows = df.join(reps, df[key].eqNullSafe(reps["key_value"]), "left_semi")
    distinct = (rows.distinct().groupBy(F.col(key).alias("key_value"))
                .agg(F.count(F.lit(1)).alias("distinct_rows")))
    return (reps.join(distinct, reps["key_value"].eqNullSafe(distinct["key_value"]))
            .select(reps["key_value"], "occurrences", "distinct_rows"))


def rows_without_reference(df: DataFrame, fk: str, ref: DataFrame, ref_key: str) -> DataFrame:
    """Rows of ``df`` whose ``fk`` is NULL or matches no ``ref_key`` of ``ref``.

    The distinct references are checked first (a map-side combined aggregate of one
    column), and only the unknown ones are matched back to the rows; adaptive
    execution broadcasts that set when it is small, so rows of a heavily referenced
    key are never shuffled at all.
    """
    known = ref.select(F.col(ref_key).alias("_ref")).where(F.col("_ref").isNotNull())
    used = df.select(F.col(fk).alias("_fk")).where(F.col("_fk").isNotNull()).distinct()
    unknown = used.join(known, used["_fk"] == known["_ref"], "left_anti")
    unmatched = df.join(unknown, df[fk] == unknown["_fk"], "left_semi")
    return df.where(F.col(fk).isNull()).unionByName(unmatched)


def split_on_key(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(good, bad): bad rows have a NULL key or a key held by several rows, with a
    ``reason`` of ``null_key`` or ``repeated_key``; good and bad together are the
    input rows."""
    reps = repeated_keys(df, key).where(F.col("key_value").isNotNull()).select(
        F.col("key_value"), F.lit(True).alias("_repeated"))
    tagged = (df.join(reps, df[key] == reps["key_value"], "left")
              .withColumn("reason",
                          F.when(F.col(key).isNull(), F.lit("null_key"))
                          .when(F.col("_repeated"), F.lit("repeated_key")))
              .drop("key_value", "_repeated"))
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    return good, bad
