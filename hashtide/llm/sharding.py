"""Assignment of rows to shards by jump consistent hashing.

A row's shard depends only on its key and the number of shards, so any job on any day finds
the same shard without a table of ring positions. Appending a shard moves one row in
``n + 1`` into the new shard and no row between old ones.

The jump walks up the shard numbers: from shard ``b`` the next candidate is
``floor((b + 1) / r)`` with ``r`` a pseudo-random number in (0, 1] drawn from the key, and the
last candidate below the shard count is the answer (Lamping and Veach, 2014). The numbers come
from Spark's own 64-bit hash of the key and the shard last reached, so everything is built of
Spark functions.

Nulls, ties and repeats: a null key is a key like any other and gets one shard; rows with the
same key share a shard and get different slots; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of a shard are numbered within this many groups of a hash, then the groups are joined end
# to end, so that no task numbers a whole shard.
SLOT_GROUPS = 4096
_FRACTION_BITS = 1 << 53


def jump_shards(key: Column, shards: int) -> Column:
    """Struct of the key's ``shard`` among ``shards`` and its ``grown_shard`` with one more."""
    if shards < 1:
        raise ValueError("shards must be positive")

    def step(state: Column, _: Column) -> Column:
        reached = state["candidate"]
        draw = (F.pmod(F.xxhash64(key, reached), F.lit(_FRACTION_BITS)) + 1) / F.lit(float(_FRACTION_BITS))
        following = F.least(F.floor((reached + 1) / draw), F.lit(shards + 1)).cast("long")
        return F.when(
            reached < shards, F.struct(reached.alias("shard"), following.alias("candidate"))
        ).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("candidate"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(shards)),
        start,
        step,
        lambda end: F.struct(
            end["shard"].cast("int").alias("shard"),
            # The first candidate past the old shards is the new shard or lies beyond it.
            F.when(end["candidate"] == shards, F.lit(shards)).otherwise(end["shard"]).cast("int").alias("grown_shard"),
        ),
    )


def assign_shards(df: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard``, ``grown_shard`` and ``slot``: the row's place in its shard, gapless from 0.

    Slots follow the hash of the key. Columns of ``df`` with these names are replaced.
    """
    kept = [c for c in df.columns if c not in ("shard", "grown_shard", "slot")]
    row = F.struct(*[F.col(f"`{c}`") for c in kept])
    placed = df.select(row.alias("row"), F.col(f"`{key}`").alias("key")).select(
        "row",
        "key",
        jump_shards(F.col("key"), shards).alias("at"),
        F.pmod(F.xxhash64("key", F.lit("slot")), F.lit(SLOT_GROUPS)).alias("group"),
    ).select("row", "key", "at.shard", "at.grown_shard", "group")
    before = Window.partitionBy("shard").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "group").agg(F.count("*").alias("rows")).select(
        "shard", "group", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start")
    )
    within = Window.partitionBy("shard", "group").orderBy("key", F.xxhash64("row"))
    return (
        placed.withColumn("number", F.row_number().over(within) - 1)
        .join(starts, ["shard", "group"])
        .select("row.*", "shard", "grown_shard", (F.col("start") + F.col("number")).alias("slot"))
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write assigned rows as Parquet with one folder per shard, rows in slot order by file."""
    df.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
