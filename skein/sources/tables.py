"""Line tables and the file catalog.

A line table holds the lines of many headerless text files exactly as a text reader
yields them: ``file_path``, ``file_mtime`` (arrival time), ``line_offset`` (byte offset
of the line in its file) and ``line``.  Files ingested twice leave exact copies of
their rows; a line is identified by ``(file_path, line_offset)`` and counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.session import work_dir

LINE_TABLES = ("corpus_lines", "count_lines", "roster_lines", "member_lines", "loan_lines")
LINE_KEY = ["file_path", "line_offset"]

LINE_SCHEMA = "file_path STRING, file_mtime TIMESTAMP, line_offset BIGINT, line STRING"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(table_path(tables_dir, name))


# Parts of a file that are kept together hold lines from so many bytes, as a power of two.
FILE_PART_BITS = 20
# Bytes of text whose words one task counts.
TASK_BYTES = 1 << 23
# Longest list of files with copies that is sent to every task.
MAX_LISTED_FILES = 1_000_000


def tasks_for(spark: SparkSession, tables_dir: str, name: str) -> int:
    """Tasks among which to divide a line table, so that the text of one does not grow with it.

    The text is measured, as the stored size says little: lines that recur take no room there.
    """
    size = read_table(spark, tables_dir, name).agg(F.sum(F.octet_length("line"))).first()[0]
    return max(spark.sparkContext.defaultParallelism, (size or 0) // TASK_BYTES + 1)


def files_with_copies(df: DataFrame) -> DataFrame:
    """Paths that hold some ``(file_path, line_offset)`` more than once.

    Only the two key columns are read and shuffled, never the line text.
    """
    return (df.groupBy("file_path", "line_offset").agg(F.count(F.lit(1)).alias("__n"))
            .where(F.col("__n") > 1).select("file_path").distinct())


def distinct_file_parts(df: DataFrame, tasks: int) -> DataFrame:
    """One row per ``(file_path, line_offset)``, with the number ``__part`` of the 1 MiB of
    the file that holds it.

    The lines of a part stay together in one of ``tasks`` tasks.  For jobs that count per
    file: a task sees a word of a file once, not once per line.
    """
    parts = df.withColumn("__part", F.shiftright("line_offset", FILE_PART_BITS))
    return parts.repartition(tasks, "file_path", "__part").distinct()


def distinct_lines(df: DataFrame, strategy: str = "shuffle") -> DataFrame:
    """One row per ``(file_path, line_offset)``.

    Rows sharing that key are exact copies (a file ingested again), so a distinct over
    the selected columns (which include the key) keeps exactly one of them.

    * ``shuffle``: one distinct, hash-partitioned by the line, so one huge file still
      spreads over all tasks.  The input is read once.
    * ``split``: only rows of files that have copies are shuffled.  A first job finds
      those files from the two key columns; for jobs that need no shuffle otherwise.
    """
    if strategy == "shuffle":
        return df.distinct()
    work_dir(df.sparkSession)
    dirty = files_with_copies(df).checkpoint(eager=True)
    listed = dirty.count()
    if not listed:
        return df
    if listed <= MAX_LISTED_FILES:  # otherwise the joins are shuffled
        dirty = F.broadcast(dirty)
    clean = df.join(dirty, "file_path", "left_anti")
    return clean.unionByName(df.join(dirty, "file_path", "left_semi").distinct())


def read_lines(spark: SparkSession, tables_dir: str, name: str = "corpus_lines",
               columns: list[str] | None = None, strategy: str = "shuffle") -> DataFrame:
    """The distinct lines of a line table, limited to ``columns`` (key columns kept)."""
    df = read_table(spark, tables_dir, name)
    if columns is not None:
        keep = list(dict.fromkeys(LINE_KEY + list(columns)))
        df = df.select(*keep)
    return distinct_lines(df, strategy)


def read_stop_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop-list entries: ``list_path`` and ``entry`` (whole line, untrimmed)."""
    return read_table(spark, tables_dir, "stop_lines").select("list_path", "entry")


def read_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recursive file listing: one row per file."""
    return read_table(spark, tables_dir, "file_catalog")
