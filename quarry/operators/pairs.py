"""Pairs of items that the same groups hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def part_of(key: str, parts: Column) -> Column:
    """The part, from 0 to ``parts`` - 1, that a key falls in."""
    return F.pmod(F.xxhash64(key), parts).cast("int")


def pair_counts(held: DataFrame, group: str, item: str, block: int = 500) -> DataFrame:
    """In how many groups two items meet: ``item_a, item_b, n``, with ``item_a`` < ``item_b``.

    ``held`` has one row per group and item. The items of a group are cut into blocks of about
    ``block``, and every pair of blocks is joined on its own, so one huge group is spread
    over many tasks.
    """
    held = held.select(F.col(group).alias("group"), F.col(item).alias("item"))
    sizes = held.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    held = held.join(sizes, "group").withColumn("own", part_of("item", F.col("blocks")))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = held.select("group", F.col("item").alias("item_a"), F.col("own").alias("i"), others.alias("j"))
    right = held.select("group", F.col("item").alias("item_b"), F.col("own").alias("j"), others.alias("i"))
    return (left.join(right, ["group", "i", "j"]).where(F.col("item_a") < F.col("item_b"))
                .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("n")))
