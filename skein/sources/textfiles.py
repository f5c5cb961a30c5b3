"""Plain text files: line scans, whole-file scans, tab-separated key/value sinks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.sources.folders import path_exists
from skein.sources.text_lines import read_text_table


def read_text_lines(spark: SparkSession, paths: str | list[str],
                    recursive: bool = True) -> DataFrame:
    """One row per line of every text file under ``paths``: ``file_path`` and ``line``.

    ``scan_order`` is taken at the scan; together with ``file_path`` and ``block_start``
    it restores the order of lines within a file.
    """
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower())
    df = reader.text(paths)
    return df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("scan_order"),
        F.col("value").alias("line"),
    )


def profile_text_files(spark: SparkSession, root: str) -> DataFrame:
    """Per text file under ``root`` (recursively): size, modification time, lines and
    empty lines, from the file source's metadata and one line scan."""
    df = spark.read.option("recursiveFileLookup", "true").text(root)
    return (df.groupBy(F.col("_metadata.file_path").alias("file_path"))
            .agg(F.max("_metadata.file_size").alias("size_bytes"),
                 F.max("_metadata.file_modification_time").alias("modified_at"),
                 F.count(F.lit(1)).alias("n_lines"),
                 F.count_if(F.col("value") == "").alias("n_empty")))


def read_documents(spark: SparkSession, paths: str | list[str],
                   recursive: bool = True) -> DataFrame:
    """One row per file: ``file_path``, ``text`` (whole content) and its size and time."""
    df = (spark.read.option("recursiveFileLookup", str(recursive).lower())
          .text(paths, wholetext=True))
    return df.select(F.col("_metadata.file_path").alias("file_path"),
                     F.col("value").alias("text"),
                     F.col("_metadata.file_size").alias("file_size"),
                     F.col("_metadata.file_modification_time").alias("file_mtime"))


def write_lines(df: DataFrame, path: str, col: str = "line", mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> None:
    """Write one text line per row (no quoting or escaping is added)."""
    writer = df.select(*(partition_by or []), F.col(col).alias("value")).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.text(path)


def ensure_absent(spark: SparkSession, path: str) -> None:
    """Refuse to start a job whose output folder already exists."""
    if path_exists(spark, path):
        raise FileExistsError(f"output folder exists: {path}")


def kv_line(key: Column, value: Column, sep: str = "\t") -> Column:
    """``key<sep>value`` with NULL rendered as the empty string."""
    return F.concat_ws(sep, F.coalesce(key.cast("string"), F.lit("")),
                       F.coalesce(value.cast("string"), F.lit("")))


def write_kv(df: DataFrame, path: str, key: str, value: str,
             mode: str = "errorifexists") -> None:
    """Write ``key<TAB>value`` lines into a new folder of part files.

    The default mode refuses to start when the folder exists; pass ``"overwrite"``
    to replace it.
    """
    df.select(kv_line(F.col(key), F.col(value)).alias("value")).write.mode(mode).text(path)


def split_first_tab(line: Column) -> tuple[Column, Column]:
    """``(key, value)`` of a line split at its first tab; value NULL without a tab."""
    pos = F.instr(line, "\t")
    key = F.when(pos > 0, F.substring_index(line, "\t", 1)).otherwise(line)
    value = F.when(pos > 0, F.substr(line, pos + 1))
    return key, value


def read_kv(spark: SparkSession, path: str, key: str = "word", value: str = "cnt",
            value_type: str = "bigint", on_error: str = "fail") -> DataFrame:
    """Read ``key<TAB>value`` lines back into typed columns.

    ``on_error="fail"`` stops the job at a line without a tab or with a value that
    does not parse; ``"drop"`` skips such lines.
    """
    raw = read_text_table(spark, path, as_written=True).select(F.col("line").alias("value"))
    k, v = split_first_tab(F.col("value"))
    typed = raw.select(k.alias(key), v.alias("__raw"), v.try_cast(value_type).alias(value))
    bad = F.col("__raw").isNull() | F.col(value).isNull()
    if on_error == "fail":
        typed = typed.where(F.when(bad, F.raise_error(
            F.concat(F.lit("malformed key/value line for key: "), F.col(key))))
            .otherwise(F.lit(True)))
    else:
        typed = typed.where(~bad)
    return typed.select(key, value)
