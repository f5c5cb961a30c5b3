"""Keyed tables kept current by merging newly arrived files, each exactly once.

A table is a :class:`~skein.operators.keyed_log.KeyedLog`: every merge adds one step with
what its files change and rewrites nothing else.  Beside the steps, ``consumed/step=N``
names the files that step N took in.  A step counts once its job has committed, so a
stopped or retried merge goes on with the files that no committed step has consumed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.operators.keyed_log import KeyedLog
from skein.session import new_work_path


def new_files(lines: DataFrame, table: KeyedLog) -> DataFrame:
    """The files that no step of the table has taken in, with their first and last time."""
    files = lines.groupBy("file_path").agg(F.min("file_mtime").alias("first"),
                                           F.max("file_mtime").alias("last"))
    done = table.last_step()
    if done is None:
        return files
    taken = (lines.sparkSession.read.schema("file_path STRING, step INT")
             .parquet(f"{table.root}/consumed").where(F.col("step") <= done))
    return files.join(taken.select("file_path"), "file_path", "left_anti")


def merge_new_files(lines: DataFrame, table: KeyedLog, changes: Callable[[DataFrame], DataFrame],
                    unit: str = "quarter") -> DataFrame:
    """Bring a table up to date with ``lines`` and return its current rows.

    Files not yet taken in are merged in batches, one for each ``unit`` of file time, in
    time order, however old they are.  ``changes(batch)`` turns the lines of a batch into
    rows of the table.  New files are looked for once, from two columns; a batch then
    reads only lines of its own time.
    """
    spark = lines.sparkSession
    found = new_work_path(spark, "new-files")
    new_files(lines, table).withColumn("period", F.date_trunc(unit, "last")).write.parquet(found)
    files = spark.read.schema(
        "file_path STRING, first TIMESTAMP, last TIMESTAMP, period TIMESTAMP").parquet(found)
    periods = files.groupBy("period").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    last = table.last_step()
    for step, p in enumerate(periods.orderBy("period").collect(), 0 if last is None else last + 1):
        own = files.where(F.col("period").eqNullSafe(F.lit(p.period))).select("file_path")
        own.write.mode("overwrite").parquet(f"{table.root}/consumed/step={step}")
        batch = lines.where(F.col("file_mtime").between(p.first, p.last))
        table.add(step, changes(batch.join(own, "file_path", "left_semi")))
    return table.rows()
