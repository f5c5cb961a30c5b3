"""Plain text files as line tables: every line with its file, time and byte offset.

Spark reads large files in splits, and a reader knows neither how many bytes the splits
before its own hold nor where its first line begins.  So the scan numbers the bytes of each
split from 0 while the lines stream by, the result is stored, and a running sum over the
splits of each file (one row each) then moves every line to its place.  The text itself is
never shuffled, and no file has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skein.session import new_work_path

# Splits that are sent to every task at most; more are joined by a shuffle.
MAX_BROADCAST_SPLITS = 500_000
# Files whose size says nothing about the length of their text.
COMPRESSED = r"\.(gz|bz2|zst|lz4|snappy|deflate|xz)$"
BYTE_ORDER_MARK = "﻿"
SPLIT = ["file_path", "split_start"]


def _single_lines(values: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Records cut at each CR that ends a line of its own: the record of every line, the
    line (a CR before the LF stays) and its bytes with the line end."""
    sizes = pc.binary_length(values).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    rows = np.arange(len(values))
    crs = pc.count_substring(values, "\r").to_numpy(zero_copy_only=False)
    last = pc.ends_with(values, "\r").to_numpy(zero_copy_only=False)
    several = np.flatnonzero(crs > last)
    if not len(several):
        return rows, values, sizes
    lines, counts = [], np.ones(len(values), np.int64)
    done = 0
    for row in several.tolist():
        parts = values[row].as_py().split(b"\r")
        if last[row]:  # CR and LF end the last line together
            parts[-2:] = [parts[-2] + b"\r"]
        counts[row] = len(parts)
        lines += [values.slice(done, row - done), pa.array(parts, values.type)]
        done = row + 1
    lines = pa.concat_arrays([*lines, values.slice(done)])
    sizes = pc.binary_length(lines).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    return np.repeat(rows, counts), lines, sizes


def _number_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers lines that end in LF, CRLF or CR."""
    return _number(batches, _single_lines)


def _number_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers lines that end in LF."""
    return _number(batches, lambda values: (
        np.arange(len(values)), values,
        pc.binary_length(values).to_numpy(zero_copy_only=False).astype(np.int64) + 1))


def _number(batches: Iterator[pa.RecordBatch], cut: Callable) -> Iterator[pa.RecordBatch]:
    """Adds to each line its number and first byte within its split, and the next line's."""
    previous, number, offset = None, 0, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        rows, lines, sizes = cut(batch.column("value"))
        paths = batch.column("file_path").dictionary_encode().indices.to_numpy()[rows]
        starts = batch.column("split_start").to_numpy()[rows]
        new = np.ones(len(rows), bool)
        new[1:] = (paths[1:] != paths[:-1]) | (starts[1:] != starts[:-1])
        first = (batch.column("file_path")[0].as_py(), int(starts[0]))
        new[0] = first != previous
        before = np.concatenate([[0], np.cumsum(sizes)])
        origin = np.maximum.accumulate(np.where(new, np.arange(len(rows)), -1))
        carried = origin < 0  # goes on from the batch before
        origin[carried] = 0
        at = before[:-1] - before[origin] + np.where(carried, offset, 0)
        place = np.arange(len(rows)) - origin + np.where(carried, number, 0)
        kept = batch.drop_columns("value").take(pa.array(rows))
        yield pa.RecordBatch.from_arrays(
            [*kept.columns, pa.array(place), pa.array(at), pa.array(at + sizes), lines],
            [*kept.schema.names, "line_index", "line_offset", "next_offset", "value"])
        previous = (batch.column("file_path")[-1].as_py(), int(starts[-1]))
        number, offset = int(place[-1]) + 1, int(at[-1] + sizes[-1])


def read_text_table(spark: SparkSession, paths: str | list[str],
                    as_written: bool = False, partition_schema: str = "") -> DataFrame:
    """Every line of the text files under ``paths``, however deep their folders:
    ``file_path``, ``file_mtime``, ``line_offset``, ``line_index`` and ``line``.

    Lines end in LF, CRLF or CR, which are not part of ``line``; nothing follows the last
    line end.  ``line_offset`` counts the bytes of the file before the line,
    ``line_index`` its lines.  A byte order mark that opens a file is no part of its first
    line, but its three bytes count for the lines after it.  In compressed files offsets
    are those of the text, and a mark is not noticed.  Lines that end in CR alone are read
    together up to the next LF.

    ``as_written`` reads back what a writer of lines wrote: only LF ends a line, and a mark
    that opens a file belongs to its first line.  ``partition_schema`` (like ``"day DATE"``)
    adds the columns that folder names like ``day=2025-01-31`` hold.
    """
    reader = spark.read.option("lineSep", "\n")
    extra = [c.split()[0] for c in partition_schema.split(",") if c.strip()]
    if partition_schema:
        reader = reader.schema(f"value STRING, {partition_schema}")
    else:
        reader = reader.option("recursiveFileLookup", "true")
    scanned = (reader.text(paths).select(
                   *extra,
                   "_metadata.file_path", "_metadata.file_size",
                   F.col("_metadata.file_modification_time").alias("file_mtime"),
                   F.col("_metadata.file_block_start").alias("split_start"),
                   F.col("value").cast("binary").alias("value")))
    staged = new_work_path(spark, "text-lines")
    scanned.mapInArrow(_number_records if as_written else _number_lines, (
        "".join(f"{c.strip()}, " for c in partition_schema.split(",") if c.strip())
        + "file_path string, file_size bigint, file_mtime timestamp, split_start bigint, "
        "line_index bigint, line_offset bigint, next_offset bigint, value binary"
    )).write.parquet(staged)
    lines = spark.read.parquet(staged)

    splits = lines.groupBy(*SPLIT).agg(
        F.max("next_offset").alias("n_bytes"), (F.max("line_index") + 1).alias("n_lines"),
        F.max("file_size").alias("file_size"))
    file = Window.partitionBy("file_path")
    before = file.orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    # The readers drop a mark of three bytes; a missing last line end counted one too many.
    missing = F.col("file_size") - F.sum("n_bytes").over(file)
    marked = missing.isin(2, 3) & ~F.col("file_path").rlike(COMPRESSED)
    moved = splits.select(
        *SPLIT, marked.alias("marked"),
        F.coalesce(F.sum("n_bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("n_lines").over(before), F.lit(0)).alias("lines_before"),
    ).where("marked OR bytes_before > 0")
    path = new_work_path(spark, "text-splits")
    moved.write.parquet(path)
    moved = spark.read.schema(moved.schema).parquet(path)
    if moved.count() <= MAX_BROADCAST_SPLITS:
        moved = F.broadcast(moved)

    first = (F.col("line_index") == 0) & (F.col("split_start") == 0)
    marked = F.coalesce("marked", F.lit(False))
    text = F.col("value").cast("string")
    if as_written:
        text = F.when(marked & first, F.concat(F.lit(BYTE_ORDER_MARK), text)).otherwise(text)
    else:
        text = F.when(F.endswith(text, F.lit("\r")), F.substr(
            text, F.lit(1), F.length(text) - 1)).otherwise(text)
    return lines.join(moved, SPLIT, "left").select(
        *extra, F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B"))).alias("file_path"),
        "file_mtime",
        (F.col("line_offset") + F.coalesce("bytes_before", F.lit(0))
         + F.when(marked & ~first, 3).otherwise(0)).alias("line_offset"),
        (F.col("line_index") + F.coalesce("lines_before", F.lit(0))).alias("line_index"),
        text.alias("line"))
