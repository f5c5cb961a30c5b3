"""Small relational building blocks: swapping key and value, chaining steps, merging
counts from differently parsed inputs, and counters gathered beside a result."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def swap(df: DataFrame, key: str, value: str) -> DataFrame:
    """``(value, key)`` from ``(key, value)``: count-first output."""
    return df.select(value, key)


def pipeline(df: DataFrame, *steps: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply row transforms and aggregations in order (``df.transform`` chained); Spark
    fuses the narrow steps into one stage around each shuffle."""
    return reduce(lambda acc, step: acc.transform(step), steps, df)


def merge_counts(*counts: DataFrame, key: str = "word", value: str = "cnt") -> DataFrame:
    """UNION ALL of ``(key, value)`` inputs, summed per key in 64 bits."""
    parts = [c.select(key, F.col(value).cast("bigint").alias(value)) for c in counts]
    return reduce(DataFrame.unionByName, parts).groupBy(key).agg(F.sum(value).alias(value))


def observe_counts(df: DataFrame, conditions: dict[str, Column],
                   name: str = "counters") -> tuple[DataFrame, Observation]:
    """Count rows matching each condition while ``df`` is computed for another purpose.

    Returns the observed DataFrame and an ``Observation`` whose ``get`` holds the
    counters once an action on that DataFrame has finished.  Put the observation
    after a shuffle: directly under a sort it may count rows twice.  Observed metrics
    are accumulators, so a stage re-executed after an executor loss may be counted
    again: use them for monitoring, and an aggregate for counters that are results.
    """
    obs = Observation(name)
    metrics = [F.count_if(cond).alias(label) for label, cond in conditions.items()]
    return df.observe(obs, *metrics), obs
