"""Folders of plain text files as the tables that every job reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.sources.tables import LINE_TABLES, read_table, table_path
from skein.sources.text_lines import read_text_table
from skein.sources.textfiles import ensure_absent


def ingest_text_folder(spark: SparkSession, paths: str | list[str], out_dir: str,
                       table: str = "corpus_lines") -> DataFrame:
    """Write the lines of all text files under ``paths`` as a table of ``out_dir`` and
    return it: each line with its file, the file's time and the byte offset.

    ``table`` is one of the line tables or ``stop_lines``, whose columns are called
    ``list_path`` and ``entry``.  The table must not exist yet.
    """
    if table not in (*LINE_TABLES, "stop_lines"):
        raise ValueError(f"{table} does not hold lines of text files")
    ensure_absent(spark, table_path(out_dir, table))
    lines = read_text_table(spark, paths).select("file_path", "file_mtime", "line_offset", "line")
    if table == "stop_lines":
        lines = lines.select(F.col("file_path").alias("list_path"), "file_mtime", "line_offset",
                             F.col("line").alias("entry"))
    lines.write.parquet(table_path(out_dir, table))
    return read_table(spark, out_dir, table)
