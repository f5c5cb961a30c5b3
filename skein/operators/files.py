"""File-level operators over line tables: ordered indexing, whole-file assembly and
content fingerprints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skein.functions.text import tokens
from skein.session import work_dir

# Lines whose offsets fall in one range of this many bytes are joined in one task
# before whole files are assembled.
CHUNK_BYTES = 1 << 22
_ROW_BITS = 33


def with_row_index(df: DataFrame, order: list[str | Column], name: str = "row_index") -> DataFrame:
    """Add a 0-based, gap-free index in ``order`` over the whole DataFrame.

    A range-partitioned sort spreads the rows over all tasks; each row then gets
    ``monotonically_increasing_id`` (partition id and position inside it), the sorted
    result is checkpointed to the shared folder so every use sees the same layout,
    and the start of each partition comes from the per-partition row counts (one
    row per partition).  Nothing is gathered on one task or on the driver.
    """
    work_dir(df.sparkSession)
    ordered = (df.orderBy(*order).withColumn("__mono", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    ordered = ordered.withColumn("__pid", F.shiftright("__mono", _ROW_BITS))
    counts = ordered.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("__pid", F.coalesce(F.sum("__n").over(before), F.lit(0))
                           .alias("__start"))
    local = F.col("__mono").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (ordered.join(F.broadcast(starts), "__pid")
            .withColumn(name, F.col("__start") + local)
            .drop("__pid", "__mono", "__start"))


def _join_sorted(items: Column, field: str) -> Column:
    return F.concat_ws("\n", F.transform(F.array_sort(items), lambda s: s[field]))


def assemble_files(lines: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """One row per file: ``text`` (lines in offset order joined by LF), ``n_lines`` and
    ``n_tokens``.

    Lines are first joined per offset range of ``chunk_bytes`` (many tasks even for one
    huge file), then the few chunk strings of a file are joined in order.
    """
    chunks = (lines.withColumn("__chunk", F.floor(F.col("line_offset") / chunk_bytes))
              .groupBy("file_path", "__chunk")
              .agg(_join_sorted(F.collect_list(F.struct("line_offset", "line")), "line")
                   .alias("__text"),
                   F.count(F.lit(1)).alias("__n"),
                   F.sum(F.size(tokens("line"))).alias("__tok")))
    return (chunks.groupBy("file_path")
            .agg(_join_sorted(F.collect_list(F.struct("__chunk", "__text")), "__text")
                 .alias("text"),
                 F.sum("__n").alias("n_lines"),
                 F.sum("__tok").cast("bigint").alias("n_tokens")))


def content_fingerprints(lines: DataFrame) -> DataFrame:
    """Per file: ``n_lines`` and a 128-bit order-independent fingerprint of its
    ``(line_offset, line)`` set (two XOR-combined 64-bit hashes).  Equal content gives
    equal fingerprints; the converse is then checked line by line."""
    h1 = F.xxhash64("line_offset", "line")
    h2 = F.xxhash64(F.lit("second-seed"), "line_offset", "line")
    return lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.bit_xor(h1).alias("fp1"), F.bit_xor(h2).alias("fp2"))


def duplicate_files(raw_lines: DataFrame) -> DataFrame:
    """Files whose content equals another file's: ``file_path``, ``same_as`` (smallest
    path of the group), ``n_lines`` and ``group_size``.

    ``raw_lines`` may hold copies of rows.  Files are grouped by fingerprint over the
    distinct lines; then only the candidate files' lines are read again and every
    member is compared line by line with its group's first path (one join keyed by
    that path and the offset, never all pairs).  Only confirmed members are kept.
    """
    fp = content_fingerprints(raw_lines.select("file_path", "line_offset", "line").distinct())
    groups = (fp.groupBy("n_lines", "fp1", "fp2")
              .agg(F.min("file_path").alias("same_as"), F.count(F.lit(1)).alias("__size"))
              .where(F.col("__size") >= 2))
    cand = fp.join(groups, ["n_lines", "fp1", "fp2"]).select("file_path", "same_as", "n_lines")
    lines = (raw_lines.join(cand.select("file_path"), "file_path", "left_semi")
             .select("file_path", "line_offset", "line").distinct())
    members = cand.where(F.col("file_path") != F.col("same_as"))
    mine = lines.join(members.select("file_path", "same_as"), "file_path")
    theirs = lines.select(F.col("file_path").alias("same_as"), "line_offset",
                          F.col("line").alias("__rep_line"))
    agree = (mine.join(theirs, ["same_as", "line_offset"])
             .where(F.col("line") == F.col("__rep_line"))
             .groupBy("file_path").agg(F.count(F.lit(1)).alias("__same")))
    confirmed = (members.join(agree, "file_path")
                 .where(F.col("__same") == F.col("n_lines"))
                 .select("file_path", "same_as", "n_lines"))
    reps = (confirmed.groupBy("same_as").agg(F.first("n_lines").alias("n_lines"))
            .select(F.col("same_as").alias("file_path"), "same_as", "n_lines"))
    sizes = confirmed.groupBy("same_as").agg((F.count(F.lit(1)) + 1).alias("group_size"))
    return confirmed.unionByName(reps).join(sizes, "same_as").select(
        "file_path", "same_as", "n_lines", "group_size")
