"""Sharding by jump consistent hash: a key's shard follows from the key and the shard count alone.

The hash draws a pseudo-random sequence from the key and jumps from shard to shard until the next
jump would leave the range; the last shard reached holds the key. Adding a shard moves only the
keys that jump into it. Everything here is column expressions, so the work stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from service_adoption.llm.common import read_table

#: The 64-bit linear congruential generator of the published jump hash.
MULTIPLIER = 2862933555777941757
WORD = 2 ** 64


def _unsigned(value: Column | int) -> Column:
    column = value if isinstance(value, Column) else F.lit(str(value))
    return column.cast("decimal(20,0)")


def jump_hash(key: Column, shards: int) -> Column:
    """Shard 0 to ``shards`` - 1 of a 64-bit key; a null key counts as 0.

    Each step moves at least one shard on, so ``shards`` steps always suffice. The generator's
    state is an exact decimal because 64-bit products would overflow a long.
    """
    key = F.coalesce(key.cast("long"), F.lit(0).cast("long"))
    state = _unsigned(key) + F.when(key < 0, _unsigned(WORD // 2) * 2).otherwise(_unsigned(0))
    start = F.struct(_unsigned(state).alias("draw"), F.lit(-1).cast("long").alias("at"),
                     F.lit(0).cast("long").alias("next"))

    def jump(s: Column, _: Column) -> Column:
        draw = _unsigned((s["draw"] * F.lit(str(MULTIPLIER)).cast("decimal(19,0)") + 1) % _unsigned(WORD))
        top = F.floor(draw / F.lit(2 ** 33).cast("decimal(10,0)")).cast("double")
        further = ((s["next"] + 1).cast("double") * (F.lit(2.0 ** 31) / (top + 1))).cast("long")
        return F.when(s["next"] < shards, F.struct(draw.alias("draw"), s["next"].alias("at"),
                                                   further.alias("next"))).otherwise(s)

    steps = F.sequence(F.lit(1), F.lit(shards))
    return F.aggregate(steps, start, jump, lambda s: s["at"]).cast("int")


def shard_documents(docs: DataFrame, shards: int = 8, blocks: int = 2048) -> DataFrame:
    """Every row's shard, its slot there, and its shard after one more shard is added.

    Returns doc_id, size (UTF-8 bytes plus 1), text_crc32, law ('key'), shard, slot, grown_shard.
    Slots count from 0 without gaps. They come from row counts per (shard, block of hashed keys),
    summed over the blocks, plus a rank inside the block, so no task ever sees a whole shard. The
    counts have at most ``shards * blocks`` rows, which bounds the broadcast.

    A null text has size 1 and checksum 0; a null doc_id hashes like 0; repeated rows each get a
    slot of their own; an empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    place = [jump_hash(F.col("doc_id"), shards).alias("shard"),
             F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block")]
    in_shard = (Window.partitionBy("shard").orderBy("block")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    starts = (docs.select(*place).groupBy("shard", "block").agg(F.count("*").alias("n"))
              .select("shard", "block", (F.sum("n").over(in_shard) - F.col("n")).alias("start")))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), *place)
    in_block = Window.partitionBy("shard", "block").orderBy("doc_id", "size", "text_crc32")
    return (rows.withColumn("rank", F.row_number().over(in_block))
            .join(F.broadcast(starts), ["shard", "block"])
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                    (F.col("start") + F.col("rank") - 1).alias("slot"),
                    jump_hash(F.col("doc_id"), shards + 1).alias("grown_shard")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt into eight shards by their id."""
    return shard_documents(read_table(spark, folder, "documents"))
