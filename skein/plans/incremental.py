"""Tables kept current by merging newly arrived files.

Every run takes in the files that the table has not consumed yet, whatever their age, in
batches of file time.  The result depends neither on the batch boundaries nor on how often
a batch was retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skein.operators import words as W
from skein.operators.keyed_log import KeyedLog
from skein.operators.records import latest_by, member_parse, roster_parse, valid
from skein.operators.upsert import merge_new_files
from skein.session import new_work_path
from skein.sources.tables import distinct_lines, read_table

COLUMNS = ["file_path", "file_mtime", "line_offset", "line"]


def incremental_word_count_upsert(spark: SparkSession, tables_dir: str,
                                  table: str | None = None,
                                  unit: str = "quarter") -> DataFrame:
    """A running ``(word, cnt)`` table: the counts of each batch of new files are added to
    it by word."""
    counts = KeyedLog(spark, table or new_work_path(spark, "word-count-table"),
                      "word STRING, cnt BIGINT", "word",
                      lambda rows: rows.groupBy("word").agg(F.sum("cnt").alias("cnt")))
    lines = read_table(spark, tables_dir, "corpus_lines").select(*COLUMNS)
    return merge_new_files(lines, counts, lambda batch: W.word_count(
        distinct_lines(batch.select("file_path", "line_offset", "line"))), unit)


MEMBER_LATEST_UPSERT_SQL = r"""
WITH ml AS (SELECT DISTINCT ON (file_path, line_offset) * FROM member_lines),
mp AS (SELECT file_path, line_offset, file_mtime,
              (generate_subscripts(p, 1) - 1)::INT AS position, unnest(p) AS record
       FROM (SELECT *, regexp_extract_all(line, '[^ \t\n\r\f]+') AS p FROM ml)),
mf AS (SELECT *, string_split(regexp_replace(record, ',+$', ''), ',') AS f FROM mp),
m AS (SELECT person_id, arg_max(struct_pack(first_name := f[2], last_name := f[3],
                                             age := f[4], major := f[5], updated_at := file_mtime),
                                 (file_mtime, file_path, line_offset, position)) AS r
      FROM (SELECT *, f[1] AS person_id FROM mf WHERE len(f) >= 5) GROUP BY person_id)
SELECT person_id, r.first_name, r.last_name, r.age, r.major, r.updated_at FROM m
"""


def member_latest_upsert(spark: SparkSession, tables_dir: str, table: str | None = None,
                         unit: str = "quarter") -> DataFrame:
    """Current members keyed by person_id; each batch of new member files is merged so the
    last-arrived record wins.  Merging a batch again changes nothing."""
    columns = ["person_id", "first_name", "last_name", "age", "major", "updated_at"]
    order = ["updated_at", "src_path", "src_offset", "src_position"]

    def latest(rows: DataFrame) -> DataFrame:
        return latest_by(rows, "person_id", columns[1:5] + order, order)

    def changes(batch: DataFrame) -> DataFrame:
        return latest(valid(member_parse(batch.distinct())).select(
            "person_id", "first_name", "last_name", F.col("age_text").alias("age"), "major",
            F.col("file_mtime").alias("updated_at"), F.col("file_path").alias("src_path"),
            F.col("line_offset").alias("src_offset"), F.col("position").alias("src_position")))

    members = KeyedLog(
        spark, table or new_work_path(spark, "member-table"),
        "person_id STRING, first_name STRING, last_name STRING, age STRING, major STRING, "
        "updated_at TIMESTAMP, src_path STRING, src_offset BIGINT, src_position INT",
        "person_id", latest)
    lines = read_table(spark, tables_dir, "member_lines").select(*COLUMNS)
    return merge_new_files(lines, members, changes, unit).select(columns)


STUDENT_NAME_HISTORY_SQL = r"""
WITH lines AS (SELECT DISTINCT ON (file_path, line_offset) * FROM roster_lines),
pieces AS (SELECT *, regexp_extract_all(line, '[^ \t\n\r\f]+') AS p FROM lines),
records AS (SELECT file_mtime, (file_path, line_offset, n) AS place,
                   string_split(regexp_replace(p[n], ',+$', ''), ',') AS f
            FROM (SELECT *, unnest(range(1, len(p) + 1)) AS n FROM pieces)),
valid AS (SELECT TRY_CAST(f[1] AS INT) AS id, file_mtime, place, (f[2], f[3]) AS name FROM records
          WHERE len(f) >= 3 AND regexp_full_match(f[1], '[+-]?[0-9]+')
            AND TRY_CAST(f[1] AS INT) IS NOT NULL),
counting AS (SELECT id, file_mtime, arg_max(name, place) AS name FROM valid GROUP BY ALL),
begun AS (SELECT *, lag(name) OVER (PARTITION BY id ORDER BY file_mtime) AS before FROM counting)
SELECT id, name[1] AS first_name, name[2] AS last_name, file_mtime AS valid_from,
       lead(file_mtime) OVER (PARTITION BY id ORDER BY file_mtime) AS valid_to
FROM begun WHERE before IS DISTINCT FROM name
"""


def student_name_history(spark: SparkSession, tables_dir: str, table: str | None = None,
                         unit: str = "quarter") -> DataFrame:
    """Every name that a student has had, and when: ``valid_to`` is the time of the next
    name, NULL for the present one.

    The table keeps the last record of each student and file time.  New roster files add
    to the buckets of their students only, however old they are; a period ends where the
    next record has another name.
    """
    order = ["file_path", "line_offset", "position"]

    def counting(rows: DataFrame) -> DataFrame:
        return latest_by(rows, ["id", "file_mtime"], ["first_name", "last_name", *order], order)

    names = KeyedLog(
        spark, table or new_work_path(spark, "student-names"),
        "id INT, file_mtime TIMESTAMP, first_name STRING, last_name STRING, file_path STRING, "
        "line_offset BIGINT, position INT", "id", counting)
    lines = read_table(spark, tables_dir, "roster_lines").select(*COLUMNS)
    current = merge_new_files(lines, names, lambda batch: counting(
        valid(roster_parse(batch.distinct()))), unit)
    in_time = Window.partitionBy("id").orderBy("file_mtime")
    name = F.struct("first_name", "last_name")
    return (current.withColumn("before", F.lag(name).over(in_time))
            .where(~F.col("before").eqNullSafe(name))
            .select("id", "first_name", "last_name", F.col("file_mtime").alias("valid_from"),
                    F.lead("file_mtime").over(in_time).alias("valid_to")))
