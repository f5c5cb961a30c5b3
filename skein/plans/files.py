"""File jobs: profiles, whole-file documents, duplicate files, small-file compaction,
per-day text export and key/value and SequenceFile round trips.

Jobs that write data put it under ``out`` when given, else in a fresh folder under the
session's shared work folder, and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skein.functions.paths import folder_of, production_day, utc_midnight_micros
from skein.functions.text import utf8_bytes
from skein.operators import files as FO
from skein.operators import words as W
from skein.session import new_work_path
from skein.sources.sequence import read_sequence, write_sequence
from skein.sources.tables import read_lines, read_table
from skein.sources.text_lines import read_text_table
from skein.sources.textfiles import (
    ensure_absent,
    profile_text_files,
    read_kv,
    write_kv,
    write_lines,
)

FILE_PROFILE_SQL = """
WITH lines AS (SELECT DISTINCT ON (file_path, line_offset) * FROM corpus_lines)
SELECT file_path, max(file_mtime) AS file_mtime, count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE line = '')::BIGINT AS n_blank,
       sum(strlen(line))::BIGINT AS text_bytes, max(strlen(line))::BIGINT AS max_line_bytes
FROM lines GROUP BY file_path
"""


def file_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: modification time, lines, empty lines, text bytes and longest line."""
    lines = read_lines(spark, tables_dir, "corpus_lines", ["file_mtime", "line"])
    b = utf8_bytes("line")
    return lines.groupBy("file_path").agg(
        F.max("file_mtime").alias("file_mtime"), F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("line") == "").alias("n_blank"),
        F.sum(b).alias("text_bytes"), F.max(b).alias("max_line_bytes"))


WHOLE_FILE_DOCUMENTS_SQL = r"""
WITH lines AS (SELECT DISTINCT ON (file_path, line_offset) * FROM corpus_lines)
SELECT file_path, string_agg(line, chr(10) ORDER BY line_offset) AS text,
       count(*)::BIGINT AS n_lines,
       sum(len(regexp_extract_all(line, '[^ \t\n\r\f]+')))::BIGINT AS n_tokens
FROM lines GROUP BY file_path
"""


def whole_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file as one document: path, text (lines joined by LF), lines and tokens."""
    lines = read_lines(spark, tables_dir, "corpus_lines", ["line"])
    return FO.assemble_files(lines).select("file_path", "text", "n_lines", "n_tokens")


DUPLICATE_FILES_SQL = """
WITH lines AS (SELECT DISTINCT ON (file_path, line_offset) * FROM corpus_lines),
c AS (SELECT file_path, list(struct_pack(o := line_offset, l := line) ORDER BY line_offset)
             AS content, count(*) AS n_lines FROM lines GROUP BY file_path),
g AS (SELECT file_path, n_lines, min(file_path) OVER (PARTITION BY content) AS same_as,
             count(*) OVER (PARTITION BY content) AS group_size FROM c)
SELECT file_path, same_as, n_lines::BIGINT AS n_lines, group_size::BIGINT AS group_size
FROM g WHERE group_size >= 2
"""


def duplicate_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files with the same lines at the same offsets as another file."""
    raw = read_table(spark, tables_dir, "corpus_lines")
    return FO.duplicate_files(raw).select("file_path", "same_as", "n_lines", "group_size")


COMPACT_SMALL_FILES_SQL = """
WITH lines AS (SELECT DISTINCT ON (file_path, line_offset) * FROM corpus_lines)
SELECT regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS folder,
       (row_number() OVER (PARTITION BY regexp_extract(file_path, '^(.*)/[^/]*$', 1)
                           ORDER BY file_path, line_offset) - 1)::BIGINT AS seq, line
FROM lines
"""


def compact_small_files(spark: SparkSession, tables_dir: str, max_files: int = 1,
                        out: str | None = None) -> DataFrame:
    """Rewrite every folder's lines into at most ``max_files`` text files, in order.

    The part files of a folder sort in line order.  The job commit makes a folder's files
    visible only once all are written.  Returns the folders read back:
    ``folder``, ``seq`` (position in the folder) and ``line``.
    """
    root = out or new_work_path(spark, "compacted")
    lines = (read_lines(spark, tables_dir, "corpus_lines", ["line"])
             .select(folder_of("file_path").alias("folder"), "file_path", "line_offset", "line"))
    _in_few_files(lines, ["folder"], max_files).write.mode("errorifexists").partitionBy(
        "folder").text(root)
    return read_merged(spark, root, "folder STRING")


def _in_few_files(lines: DataFrame, groups: list[str], max_files: int) -> DataFrame:
    """Lines (``value``) of each group in the order of files and offsets, dealt to at most
    ``max_files`` tasks a group, by a single shuffle.

    The byte at which a line stands in its group, files in order, tells its task; so only
    the size of every file has to be known.
    """
    files = lines.groupBy(*groups, "file_path").agg(
        F.max(F.col("line_offset") + F.octet_length("line") + 2).alias("__bytes"))
    group = Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(0))
    before = group.orderBy("file_path").rowsBetween(Window.unboundedPreceding, -1)
    places = files.select(
        *groups, "file_path", F.coalesce(F.sum("__bytes").over(before), F.lit(0)).alias("__start"),
        F.sum("__bytes").over(group).alias("__total"))
    place = F.col("__start") + F.col("line_offset")
    placed = lines.join(places, [*groups, "file_path"]).withColumn(
        "__part", F.floor(place * max_files / F.col("__total")))
    n_parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")) if groups else max_files
    return (placed.repartitionByRange(n_parts, *groups, "__part")
            .sortWithinPartitions(*groups, "__part", "file_path", "line_offset")
            .select(*groups, F.col("line").alias("value")))


def read_merged(spark: SparkSession, root: str, partition_schema: str = "") -> DataFrame:
    """Merged files read back: the group columns, ``seq`` and ``line``.

    A line's ``seq`` is its number in its file plus the lines of the group's earlier
    files (few per group, so that prefix sum is small).
    """
    lines = read_text_table(spark, root, as_written=True, partition_schema=partition_schema)
    groups = [c.split()[0] for c in partition_schema.split(",") if c.strip()]
    sizes = lines.groupBy(*groups, "file_path").agg(F.count(F.lit(1)).alias("__n"))
    before = (Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(0))).orderBy(
        "file_path").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*groups, "file_path",
                          F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    return (lines.join(starts, [*groups, "file_path"])
            .select(*groups, (F.col("__start") + F.col("line_index")).alias("seq"), "line"))


DAILY_TEXT_EXPORT_SQL = r"""
WITH lines AS (SELECT DISTINCT ON (file_path, line_offset) * FROM corpus_lines)
SELECT TRY_CAST(nullif(regexp_extract(file_path,
         '(?:^|/)dt=([0-9]{4}-[0-9]{2}-[0-9]{2})(?:/|$)', 1), '') AS DATE) AS day, line
FROM lines
"""


def daily_text_export(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Export lines as text with one folder per production day, then re-export the days
    that received late files.

    Writes use dynamic partition overwrite: a rerun replaces exactly the day folders it
    writes and leaves all others untouched, and the job commit publishes a day only
    when it is complete.  A rebalance by day before each write gives every day few
    files, while adaptive execution splits a day that holds a large share of the rows
    over several tasks.  Returns the dataset read back: ``day`` and ``line``.
    """
    root = out or new_work_path(spark, "daily-export")
    lines = (read_lines(spark, tables_dir, "corpus_lines", ["file_mtime", "line"])
             .select(production_day("file_path").alias("day"), "file_mtime", "line"))
    write_lines(lines.hint("rebalance", "day"), root, "line", mode="overwrite",
                partition_by=["day"])
    late = lines.where(F.unix_micros("file_mtime") > utc_midnight_micros(F.date_add("day", 1))
                       ).select("day").distinct()
    redo = lines.join(late, "day", "left_semi")
    write_lines(redo.hint("rebalance", "day"), root, "line", mode="overwrite",
                partition_by=["day"])
    return read_text_table(spark, root, as_written=True, partition_schema="day DATE").select("day", "line")


def kv_roundtrip(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Word counts written as ``word<TAB>count`` files and read back typed."""
    path = out or new_work_path(spark, "kv-word-counts")
    write_kv(W.word_count(read_lines(spark, tables_dir, "corpus_lines", ["line"])),
             path, "word", "cnt")
    return read_kv(spark, path, "word", "cnt", "bigint")


def sequence_file_roundtrip(spark: SparkSession, tables_dir: str,
                            out: str | None = None) -> DataFrame:
    """Word counts written as (Text, LongWritable) SequenceFiles and read back."""
    path = out or new_work_path(spark, "seq-word-counts")
    write_sequence(W.word_count(read_lines(spark, tables_dir, "corpus_lines", ["line"])),
                   path)
    return read_sequence(spark, path)


def merge_text_files(spark: SparkSession, paths: str | list[str], out: str,
                     num_files: int = 1) -> DataFrame:
    """Merge the text files under ``paths`` (folders or globs) into at most ``num_files``
    files in the new folder ``out``, keeping file order and line order; returns the merged
    lines read back with their position.  A byte order mark that opens a file is dropped."""
    ensure_absent(spark, out)
    _in_few_files(read_text_table(spark, paths), [], max(1, num_files)).write.text(out)
    return read_merged(spark, out)


def text_files_profile(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Per text file: size, modification time, lines and empty lines."""
    return profile_text_files(spark, paths)
