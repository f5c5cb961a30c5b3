"""A keyed table kept as steps of changes, so that a small change costs little.

Each step writes only its own rows, spread over buckets by a hash of the key; a reader who
knows the keys it needs opens their buckets alone.  From time to time all steps are folded
into one, so that readers never open more than ``fold_every`` of them.  Repeating a step
replaces it, and a step or fold that did not finish is not seen.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.sources.folders import committed


class KeyedLog:
    """Steps of rows (``schema``) below ``root``; ``key`` names the column whose hash gives
    the bucket, and ``fold`` reduces rows to those that still count."""

    def __init__(self, spark: SparkSession, root: str, schema: str, key: str,
                 fold: Callable[[DataFrame], DataFrame], buckets: int = 16,
                 fold_every: int = 20):
        self.spark, self.root, self.schema, self.key = spark, root.rstrip("/"), schema, key
        self.fold, self.n_buckets, self.fold_every = fold, buckets, fold_every

    def bucket(self, key: str | None = None) -> Column:
        return F.pmod(F.xxhash64(key or self.key), F.lit(self.n_buckets)).cast("int")

    def buckets_of(self, rows: DataFrame, key: str | None = None) -> list[int]:
        """The buckets that hold the keys of ``rows``."""
        return [r[0] for r in rows.select(self.bucket(key)).distinct().collect()]

    def last_step(self) -> int | None:
        return max(committed(self.spark, f"{self.root}/steps", "step"), default=None)

    def _write(self, rows: DataFrame, kind: str, step: int) -> None:
        (rows.withColumn("bucket", self.bucket()).hint("rebalance", "bucket")
         .write.mode("overwrite").partitionBy("bucket").parquet(f"{self.root}/{kind}/step={step}"))

    def add(self, step: int, rows: DataFrame) -> None:
        """Write the rows of a step; steps are numbered from 0."""
        self._write(rows, "steps", step)
        if (step + 1) % self.fold_every == 0:
            self._write(self.rows(step + 1), "folded", step)

    def rows(self, before: int | None = None, buckets: list[int] | None = None,
             keys: DataFrame | None = None) -> DataFrame:
        """The current rows, or those before a step; of some buckets only, if given, and of
        the keys in ``keys``, whose rows alone are then shuffled and folded."""
        def numbers(kind: str) -> list[int]:
            return [s for s in committed(self.spark, f"{self.root}/{kind}", "step")
                    if before is None or s < before]

        folded = numbers("folded")[-1:]
        paths = [f"{self.root}/folded/step={s}" for s in folded] + [
            f"{self.root}/steps/step={s}" for s in numbers("steps") if not folded or s > folded[0]]
        found = self.spark.createDataFrame([], self.schema)
        for path in paths:
            part = self.spark.read.schema(f"{self.schema}, bucket INT").parquet(path)
            if buckets is not None:
                part = part.where(F.col("bucket").isin(buckets))
            found = part.drop("bucket") if path is paths[0] else found.unionByName(part.drop("bucket"))
        if keys is not None:
            found = found.join(keys, self.key, "left_semi")
        return self.fold(found)
