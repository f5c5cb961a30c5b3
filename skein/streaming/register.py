"""A register of loans with their borrowers, fed by two streams of text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators.keyed_log import KeyedLog
from skein.operators.records import loan_parse, member_parse, valid
from skein.streaming.jobs import each_batch, text_stream

_ARRIVAL = ("struct<file_mtime: timestamp, file_path: string, split_start: bigint, "
            "line_offset: bigint, position: int>")
MEMBER_SCHEMA = ("person_id STRING, first_name STRING, last_name STRING, major STRING, "
                 f"member_at {_ARRIVAL}")
LOAN_SCHEMA = f"loan_id STRING, loan_date STRING, person_id STRING, title STRING, loan_at {_ARRIVAL}"
REGISTER_SCHEMA = (f"{LOAN_SCHEMA}, first_name STRING, last_name STRING, major STRING, "
                   f"member_at {_ARRIVAL}")
COLUMNS = ["loan_id", "loan_date", "person_id", "title", "first_name", "last_name", "major"]


def _last(rows: DataFrame, key: str, *order: str) -> DataFrame:
    """The row of each key with the greatest order."""
    best = F.max_by(F.struct(*[c for c in rows.columns if c != key]), F.struct(*order))
    return rows.groupBy(key).agg(best.alias("last")).select(key, "last.*").select(rows.columns)


def _records(batch: DataFrame, kind: str, parse, at: str) -> DataFrame:
    lines = batch.where(F.col("kind") == kind)
    # The parser keeps one path column; a file's splits follow each other in its order.
    records = valid(parse(lines.withColumn("file_path", F.struct("file_path", "split_start"))))
    return records.withColumn(at, F.struct(
        "file_mtime", "file_path.file_path", "file_path.split_start", "line_offset", "position"))


def loan_register_stream(spark: SparkSession, loans: str, members: str, checkpoint: str,
                         out: str, max_files_per_trigger: int = 1000,
                         fold_every: int = 20) -> DataFrame:
    """Take in the text files that arrived in two folders and return the register: each
    loan with its borrower's names and major, NULL while no such member is known.

    The last-arrived record of a loan and of a member counts, by file time, path, place in
    the file and in the line.  A loan that arrives looks up its borrower; a member that
    arrives or changes updates the loans that are already there.  Each micro-batch reads
    only the buckets of the persons it names, shuffles only the rows of those persons and
    writes only the loans it changed; without members, it does not read the register.  Files
    may arrive in any order, and after a stop the next run goes on with the batch that did
    not finish.
    """
    known = KeyedLog(spark, f"{out}/members", MEMBER_SCHEMA, "person_id",
                     lambda rows: _last(rows, "person_id", "member_at"), fold_every=fold_every)
    register = KeyedLog(spark, f"{out}/register", REGISTER_SCHEMA, "person_id",
                        lambda rows: _last(rows, "loan_id", "loan_at", "member_at"),
                        fold_every=fold_every)

    def write(batch: DataFrame, batch_id: int) -> None:
        # Numbers grow along a split; the rows are kept so that every use sees the same.
        batch = batch.withColumn("line_offset", F.monotonically_increasing_id()).persist()
        new_members = _last(_records(batch, "member", member_parse, "member_at").select(
            "person_id", "first_name", "last_name", "major", "member_at"), "person_id", "member_at")
        new_loans = _last(_records(batch, "loan", loan_parse, "loan_at").select(
            "loan_id", F.col("loan_date_text").alias("loan_date"), "person_id", "title", "loan_at"),
            "loan_id", "loan_at")
        named = new_members.select("person_id").union(new_loans.select("person_id")).distinct()
        changed = new_loans
        if persons := known.buckets_of(new_members):
            # Only a member that arrives changes loans that are already there.
            changed = new_loans.unionByName(register.rows(
                batch_id, persons, new_members.select("person_id")).select(new_loans.columns))
        buckets = sorted({*persons, *known.buckets_of(new_loans)})
        known.add(batch_id, new_members)
        people = known.rows(batch_id + 1, buckets, named)
        register.add(batch_id, changed.join(people, "person_id", "left")
                     .select(register.rows(0).columns))
        batch.unpersist()

    arriving = [text_stream(spark, folder, max_files_per_trigger).withColumn("kind", F.lit(kind))
                for folder, kind in ((loans, "loan"), (members, "member"))]
    each_batch(arriving[0].unionByName(arriving[1]), checkpoint, write)
    return register.rows().select(COLUMNS)
