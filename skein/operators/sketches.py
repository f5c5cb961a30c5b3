"""Approximate aggregates and sampling with stated error bounds.

* distinct counts: HyperLogLog sketches (``hll_sketch_agg``), merged across tasks;
* heavy hitters: Misra-Gries summaries, built per task and merged (mergeable summaries);
* quantiles: ``percentile_approx`` with a rank error of ``1 / accuracy``;
* sampling: an independent, seeded per-row coin flip computed from the row's key,
  so the sample does not depend on partitioning or on how often a row is read.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.session import work_dir


def approx_distinct(col: Column | str, lg_k: int = 18) -> Column:
    """Estimated number of distinct values; relative standard error ~1.04 / 2**(lg_k/2)
    (0.2% for the default)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")


def approx_distinct_total(df: DataFrame, col: str, buckets: int = 64,
                          lg_k: int = 12) -> DataFrame:
    """One row: ``distinct`` (estimate) and ``rows`` (exact) of a column.

    Values are split into ``buckets`` disjoint hash buckets with one HLL sketch each,
    and the bucket estimates are summed.  The final merge is spread over ``buckets``
    tasks instead of one, and the relative standard error shrinks to about
    ``1.04 / 2**(lg_k/2) / sqrt(buckets)`` (0.2% for the defaults).
    """
    per_bucket = (df.groupBy(F.pmod(F.xxhash64(col), F.lit(buckets)).alias("__b"))
                  .agg(approx_distinct(col, lg_k).alias("__d"),
                       F.count(F.lit(1)).alias("__n")))
    return per_bucket.agg(F.coalesce(F.sum("__d"), F.lit(0.0)).alias("distinct"),
                          F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("rows"))


def _misra_gries(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """One task's summary: at most ``k`` (word, counter) rows plus its token count
    in a row with a NULL word.  Each Arrow batch is counted with pyarrow's C++
    ``value_counts`` and merged into the summary."""
    summary = pd.Series(dtype="int64")
    total = 0
    for batch in batches:
        counts = pc.value_counts(batch.column(0))
        words = counts.field("values").to_pandas()
        n = counts.field("counts").to_numpy().astype("int64")
        total += int(n.sum())
        summary = summary.add(pd.Series(n, index=words), fill_value=0).astype("int64")
        if len(summary) > k:
            cut = summary.nlargest(k + 1).iloc[-1]
            summary = summary[summary > cut] - cut
    yield pa.RecordBatch.from_arrays(
        [pa.array([None] + list(summary.index), pa.string()),
         pa.array([total] + [int(v) for v in summary.values], pa.int64())],
        names=["word", "c"])


def heavy_hitters(words: DataFrame, share: float, word: str = "word",
                  slack: int = 4) -> DataFrame:
    """Words holding at least ``share`` of all tokens, with estimated counts.

    Each task keeps a Misra-Gries summary of ``k = slack / share`` counters (memory
    bounded by ``k`` plus one Arrow batch), the summaries are summed per word, and the
    ``(k+1)``-th largest sum is subtracted (the merge rule of mergeable summaries).
    Every estimate is at most ``N / (k+1) <= share * N / slack`` below the true count
    and never above it.  With ``slack = 4`` a word is reported when its estimate
    reaches ``3/4 * share * N``: all words with at least ``share * N`` occurrences are
    reported, none with fewer than half of that, and estimates are within
    ``share * N / 4``.
    """
    k = int(slack / share)
    work_dir(words.sparkSession)
    per_task = words.select(F.col(word).alias("word")).mapInArrow(
        lambda it: _misra_gries(it, k), "word STRING, c BIGINT")
    merged = (per_task.groupBy("word").agg(F.sum("c").alias("c"))
              .checkpoint(eager=True))
    total = merged.where(F.col("word").isNull()).select(F.sum("c")).scalar()
    counters = merged.where(F.col("word").isNotNull())
    cut = F.coalesce(counters.orderBy(F.desc("c")).limit(k + 1)
                     .agg(F.when(F.count(F.lit(1)) > k, F.min("c"))).scalar(), F.lit(0))
    est = F.col("c") - cut
    return (counters.select("word", est.alias("est"))
            .where(F.col("est") >= F.lit(share * (1 - 1 / slack)) * total)
            .select("word", F.col("est").cast("double").alias("est_cnt")))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, key: list[str]) -> DataFrame:
    """Rows whose seeded hash of ``key`` falls below ``fraction``: each distinct key is
    taken independently with probability ``fraction``, copies of a row together."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key])
    u = (h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double")) / float(1 << 53)
    return df.where(u < fraction)
