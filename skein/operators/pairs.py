"""Counting what two items have in common."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Items of one group that meet in one task at most.
BLOCK = 1000


def common_counts(df: DataFrame, group: str, item: str, block: int = BLOCK) -> DataFrame:
    """``(item, other, n_common)``: for any two different items that share a group, the
    number of groups that hold both; each pair is given in both directions.

    ``df`` holds each ``(group, item)`` once.  The items of a large group are dealt to
    blocks, and every two blocks meet on their own, so that the pairs of one group spread
    over many tasks; each task adds up its pairs before they are shuffled.
    """
    sizes = df.groupBy(group).count().where(F.col("count") > block)
    blocks = F.coalesce(F.ceil(F.col("count") / block), F.lit(1))
    dealt = (df.join(sizes, group, "left").withColumn("n", blocks)
             .select(F.col(group).alias("g"), F.col(item).alias("item"), "n",
                     F.pmod(F.xxhash64(item), "n").alias("own")))
    left = dealt.select("g", "item", F.col("own").alias("a"),
                        F.explode(F.sequence("own", F.col("n") - 1)).alias("b"))
    right = dealt.select("g", F.col("item").alias("other"), F.col("own").alias("b"),
                         F.explode(F.sequence(F.lit(0).cast("bigint"), "own")).alias("a"))
    pairs = left.join(right, ["g", "a", "b"]).where("a < b OR item < other")
    counts = pairs.groupBy(F.least("item", "other").alias("item"),
                           F.greatest("item", "other").alias("other")).count()
    return counts.select(F.inline(F.array(
        F.struct("item", "other", F.col("count").alias("n_common")),
        F.struct(F.col("other").alias("item"), F.col("item").alias("other"),
                 F.col("count").alias("n_common")))))
