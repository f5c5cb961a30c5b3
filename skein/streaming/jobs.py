"""Streaming word counts, loan counts, exactly-once ingestion and arrival counts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from skein.functions.paths import utc_date, utc_midnight
from skein.functions.text import tokens
from skein.operators.keyed_log import KeyedLog
from skein.operators.records import ARRIVAL, loan_parse
from skein.sources.folders import committed
from skein.sources.tables import LINE_SCHEMA

# A file counts as new however old it is; only files already read are left out.
MAX_FILE_AGE = "36500d"


def line_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 1000,
                text: bool = False) -> DataFrame:
    """New files of ``landing`` as a stream of lines, oldest files first.

    The files hold parsed lines as Parquet or, with ``text``, are plain text files, whose
    lines have no ``line_offset``.
    """
    if text:
        return text_stream(spark, landing, max_files_per_trigger)
    return (_file_stream(spark, max_files_per_trigger).schema(LINE_SCHEMA).parquet(landing)
            .select("file_path", "file_mtime", "line_offset", "line"))


def _file_stream(spark: SparkSession, max_files_per_trigger: int) -> DataStreamReader:
    return (spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
            .option("maxFileAge", MAX_FILE_AGE))


def text_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Lines of new text files anywhere below ``landing``, with the first byte of the split
    of the file that they were read from."""
    path = F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    return (_file_stream(spark, max_files_per_trigger).option("recursiveFileLookup", "true")
            .text(landing).select(
                F.url_decode(path).alias("file_path"),
                F.col("_metadata.file_modification_time").alias("file_mtime"),
                F.col("_metadata.file_block_start").alias("split_start"),
                F.col("value").alias("line")))


def new_lines_to(use: Callable[[DataFrame, int], None], ledger: str) -> Callable:
    """A sink that hands ``use`` the distinct lines of each micro-batch that no earlier one
    has brought.

    The ledger holds the file and offset of every line taken, so a line delivered again is
    recognised at any time, whatever its age, and the lines of a file may arrive in any
    order and in any parts.  It is spread over buckets by file, and a micro-batch reads only
    those of its own files.  A retried micro-batch writes its entry anew.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        taken = KeyedLog(batch.sparkSession, ledger, "file_path STRING, line_offset BIGINT",
                         "file_path", lambda rows: rows)
        # Dealt by what the ledger is joined on, so that the text is shuffled once.
        lines = batch.repartition("file_path", "line_offset").distinct()
        if batch_id:
            seen = taken.rows(batch_id, taken.buckets_of(batch))
            lines = lines.join(seen, ["file_path", "line_offset"], "left_anti")
        lines = lines.select(batch.columns).persist()
        taken.add(batch_id, lines.select("file_path", "line_offset"))
        use(lines, batch_id)
        lines.unpersist()
    return write


def _drain(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Micro-batches between two compactions of an update log.
COMPACT_EVERY = 20


def _current(spark: SparkSession, out: str, key: list[str], upto: int | None = None,
             total: str | None = None) -> DataFrame | None:
    """Latest row per key, or the sum of column ``total``: the newest snapshot plus the log
    batches written after it."""
    snaps = [b for b in committed(spark, f"{out}/snapshot", "upto")
             if upto is None or b <= upto]
    logged = [b for b in committed(spark, f"{out}/log", "batch")
              if (not snaps or b > snaps[-1]) and (upto is None or b <= upto)]
    parts = []
    if snaps:
        parts.append(spark.read.parquet(f"{out}/snapshot/upto={snaps[-1]}")
                     .withColumn("batch", F.lit(snaps[-1]).cast("bigint")))
    for b in logged:
        parts.append(spark.read.parquet(f"{out}/log/batch={b}")
                     .withColumn("batch", F.lit(b).cast("bigint")))
    if not parts:
        return None
    log = parts[0]
    for p in parts[1:]:
        log = log.unionByName(p)
    if total:
        return log.groupBy(*key).agg(F.sum(total).alias(total))
    values = [c for c in log.columns if c not in key and c != "batch"]
    best = F.max_by(F.struct(*values), F.col("batch")).alias("__v")
    return log.groupBy(*key).agg(best).select(*key, "__v.*")


def _update_log(out: str, key: list[str], compact_every: int = COMPACT_EVERY,
                total: str | None = None):
    """foreachBatch sink keeping the current rows of an update-mode aggregation, or with
    ``total`` the running sums of that column.

    Each micro-batch's changed rows go to ``out/log/batch=<id>``; a retried batch
    rewrites its own folder, so the log is exactly-once.  Every ``compact_every``
    batches the latest row per key up to that batch is written as a snapshot
    (``out/snapshot/upto=<id>``), so readers never scan more than ``compact_every``
    log folders after the newest snapshot.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/log/batch={batch_id}")
        if (batch_id + 1) % compact_every == 0:
            spark = batch.sparkSession
            _current(spark, out, key, batch_id, total).write.mode("overwrite").parquet(
                f"{out}/snapshot/upto={batch_id}")
    return write


def latest_from_log(spark: SparkSession, out: str, key: list[str], schema: str,
                    total: str | None = None) -> DataFrame:
    """The current table behind an update log written by :func:`_update_log`; empty
    (with ``schema``) when no batch has been committed yet."""
    current = _current(spark, out, key, total=total)
    if current is None:
        return spark.createDataFrame([], schema)
    return current


def each_batch(lines: DataFrame, checkpoint: str, write) -> None:
    """Run ``write(batch, batch_id)`` for every micro-batch until the input is drained."""
    _drain(lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
           .trigger(availableNow=True).start())


def word_count_stream(spark: SparkSession, landing: str, checkpoint: str, out: str,
                      max_files_per_trigger: int = 1000, compact_every: int = COMPACT_EVERY,
                      text: bool = False) -> DataFrame:
    """Running word counts over arriving files; returns the table after draining.

    Every micro-batch writes the counts of its new lines to a log keyed by batch id.
    ``text`` reads plain text files; a text file counts once.
    """
    save = _update_log(out, ["word"], compact_every, total="cnt")

    def write(lines: DataFrame, batch_id: int) -> None:
        save(lines.select(F.explode(tokens("line")).alias("word"))
             .groupBy("word").agg(F.count(F.lit(1)).alias("cnt")), batch_id)

    each_batch(line_stream(spark, landing, max_files_per_trigger, text), checkpoint,
               write if text else new_lines_to(write, f"{out}/ledger"))
    return latest_from_log(spark, out, ["word"], "word STRING, cnt BIGINT", total="cnt")


def loans_per_day_stream(spark: SparkSession, landing: str, checkpoint: str, out: str,
                         max_files_per_trigger: int = 1000,
                         compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Loans per loan day, late loans included, from arriving loan files.

    The state keeps, per loan_id, the day of its last-arrived dated record; a later
    record moves the loan to its new day.  The per-day totals are read from the update
    log of loans after draining.
    """
    lines = line_stream(spark, landing, max_files_per_trigger)
    recs = loan_parse(lines).where(F.col("reason").isNull() & F.col("loan_date").isNotNull())
    latest = (recs.groupBy("loan_id")
              .agg(F.max_by(F.col("loan_date"), F.struct(*ARRIVAL)).alias("day")))
    q = (latest.writeStream.outputMode("update")
         .foreachBatch(_update_log(out, ["loan_id"], compact_every))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _drain(q)
    return (latest_from_log(spark, out, ["loan_id"], "loan_id STRING, day DATE").groupBy("day")
            .agg(F.count(F.lit(1)).alias("n_loans")))


def loans_watermarked_stream(spark: SparkSession, landing: str, checkpoint: str, out: str,
                             delay: str = "3 days", max_files_per_trigger: int = 1000) -> DataFrame:
    """Loans per loan day, counting each loan_id once, in append mode: a day is
    written once the event-time watermark (newest loan day minus ``delay``) has passed
    it, and loans arriving for a day already behind the watermark are dropped.  Loans
    dated after the arrival of their file are left out, since one such date would move
    the watermark past all others.

    The file sink's commit log makes the output exactly-once.  Returns the days
    written so far.
    """
    lines = line_stream(spark, landing, max_files_per_trigger)
    recs = (loan_parse(lines)
            .select("reason", "loan_id", "file_mtime",
                    utc_midnight("loan_date").alias("event_time"))
            .where(F.col("reason").isNull() & (F.col("event_time") <= F.col("file_mtime")))
            .select("loan_id", "event_time"))
    once = recs.withWatermark("event_time", delay).dropDuplicatesWithinWatermark(["loan_id"])
    per_day = (once.groupBy(F.window("event_time", "1 day"))
               .agg(F.count(F.lit(1)).alias("n_loans"))
               .select(utc_date("window.start").alias("day"), "n_loans"))
    q = (per_day.writeStream.outputMode("append").format("parquet").option("path", out)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _drain(q)
    return spark.read.schema("day DATE, n_loans BIGINT").parquet(out)


def exactly_once_ingest(spark: SparkSession, landing: str, checkpoint: str, table: str,
                        max_files_per_trigger: int = 1000) -> DataFrame:
    """Append arriving lines to a Parquet table exactly once.

    Each micro-batch writes the lines that no earlier one brought to a folder of its own,
    which a retry replaces, so a restart neither skips nor repeats a line.
    """
    def write(lines: DataFrame, batch_id: int) -> None:
        lines.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    each_batch(line_stream(spark, landing, max_files_per_trigger), checkpoint,
               new_lines_to(write, f"{table}/_ledger"))
    columns = ["file_path", "line_offset", "file_mtime", "line"]
    if not committed(spark, table, "batch"):
        return spark.createDataFrame([], LINE_SCHEMA).select(*columns)
    return spark.read.schema(f"{LINE_SCHEMA}, batch BIGINT").parquet(table).select(*columns)


def arrivals_per_hour_stream(spark: SparkSession, landing: str, checkpoint: str, out: str,
                             max_files_per_trigger: int = 1000) -> DataFrame:
    """Files and lines per hour of arrival, hours that are still open included."""
    # Hours aligned on the epoch, in any session time zone.
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("file_mtime") / 3600) * 3600)
    save = _update_log(out, ["hour", "file_path"], total="n_lines")

    def write(lines: DataFrame, batch_id: int) -> None:
        save(lines.groupBy(hour.alias("hour"), "file_path")
             .agg(F.count(F.lit(1)).alias("n_lines")), batch_id)

    each_batch(line_stream(spark, landing, max_files_per_trigger), checkpoint,
               new_lines_to(write, f"{out}/ledger"))
    files = latest_from_log(spark, out, ["hour", "file_path"],
                            "hour TIMESTAMP, file_path STRING, n_lines BIGINT", total="n_lines")
    return files.groupBy("hour").agg(F.count(F.lit(1)).alias("n_files"),
                                     F.sum("n_lines").alias("n_lines"))
