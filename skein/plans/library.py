"""Jobs over library members (``member_lines``) and book loans (``loan_lines``).

Members are ``person_id,first_name,last_name,age,major`` and loans
``loan_id,loan_date,person_id,title``; every field stays text except the parsed age and
date.  Ids compare as exact text ('01' is not '1').  When several records share a key,
the last to arrive describes it: greatest file time, then path, offset and position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skein.functions.paths import utc_midnight_micros
from skein.functions.records import dmy_date_class, field
from skein.operators.joins import lookup_join
from skein.operators.pairs import common_counts
from skein.operators.records import (
    explode_records,
    latest_by,
    loan_parse,
    member_parse,
    quarantine,
    valid,
)
from skein.session import new_work_path
from skein.sources.tables import read_lines
from skein.sources.textfiles import kv_line

_RECORDS = r"""
ml AS (SELECT DISTINCT ON (file_path, line_offset) * FROM member_lines),
mp AS (SELECT file_path, line_offset, file_mtime,
              (generate_subscripts(p, 1) - 1)::INT AS position, unnest(p) AS record
       FROM (SELECT *, regexp_extract_all(line, '[^ \t\n\r\f]+') AS p FROM ml)),
mf AS (SELECT *, string_split(regexp_replace(record, ',+$', ''), ',') AS f FROM mp),
members AS (SELECT file_path, line_offset, file_mtime, position, f[1] AS person_id,
                   f[2] AS first_name, f[3] AS last_name, f[4] AS age_text,
                   CASE WHEN regexp_full_match(f[4], '[0-9]{1,3}')
                        THEN TRY_CAST(f[4] AS INT) END AS age,
                   f[5] AS major
            FROM mf WHERE len(f) >= 5),
latest_members AS (SELECT person_id, arg_max(struct_pack(first_name, last_name, age_text, major,
                                                          file_mtime),
                                              (file_mtime, file_path, line_offset, position)) AS m
                   FROM members GROUP BY person_id),
ll AS (SELECT DISTINCT ON (file_path, line_offset) * FROM loan_lines),
lp AS (SELECT file_path, line_offset, file_mtime,
              (generate_subscripts(p, 1) - 1)::INT AS position, unnest(p) AS record
       FROM (SELECT *, regexp_extract_all(line, '[^ \t\n\r\f]+') AS p FROM ll)),
lf AS (SELECT *, string_split(regexp_replace(record, ',+$', ''), ',') AS f FROM lp),
loan_records AS (SELECT file_path, line_offset, file_mtime, position, f[1] AS loan_id,
                        f[3] AS person_id, f[4] AS title, f[2] AS loan_date_text,
                        CASE WHEN regexp_full_match(f[2], '[0-9]{2}\.[0-9]{2}\.[0-9]{4}')
                             THEN TRY_STRPTIME(f[2], '%d.%m.%Y')::DATE END AS loan_date
                 FROM lf WHERE len(f) >= 4),
loans AS (SELECT loan_id, l.person_id, l.title, l.loan_date_text, l.loan_date FROM (
            SELECT loan_id, arg_max(struct_pack(person_id, title, loan_date_text, loan_date),
                                    (file_mtime, file_path, line_offset, position)) AS l
            FROM loan_records GROUP BY loan_id))
"""


def members_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every member piece of the distinct member lines, typed, with its ``reason``."""
    return member_parse(read_lines(spark, tables_dir, "member_lines", ["file_mtime", "line"]))


def loans_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every loan piece of the distinct loan lines, typed, with its ``reason``."""
    return loan_parse(read_lines(spark, tables_dir, "loan_lines", ["file_mtime", "line"]))


def latest_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per person_id from its last-arrived valid record (age as written)."""
    m = valid(members_parsed(spark, tables_dir)).withColumn("updated_at", F.col("file_mtime"))
    return latest_by(m, "person_id",
                     ["first_name", "last_name", "age_text", "age", "major", "updated_at"])


def latest_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per loan_id from its last-arrived valid record."""
    return latest_by(valid(loans_parsed(spark, tables_dir)), "loan_id",
                     ["person_id", "title", "loan_date_text", "loan_date"])


MEMBER_RECORDS_SQL = "WITH " + _RECORDS + """
SELECT file_path, line_offset, position, person_id, first_name, last_name, age, major
FROM members
"""


def member_records(spark: SparkSession, tables_dir: str,
                   quarantine_out: str | None = None) -> DataFrame:
    """Typed member records; records with fewer than 5 fields go to ``quarantine_out``."""
    parsed = members_parsed(spark, tables_dir)
    if quarantine_out:
        quarantine(parsed).write.mode("errorifexists").parquet(quarantine_out)
    return valid(parsed).select("file_path", "line_offset", "position", "person_id",
                                "first_name", "last_name", "age", "major")


LOAN_RECORDS_SQL = "WITH " + _RECORDS + """
SELECT file_path, line_offset, position, loan_id, person_id, title, loan_date_text, loan_date
FROM loan_records
"""


def loan_records(spark: SparkSession, tables_dir: str,
                 quarantine_out: str | None = None) -> DataFrame:
    """Typed loan records with a real DATE where the text names one."""
    parsed = loans_parsed(spark, tables_dir)
    if quarantine_out:
        quarantine(parsed).write.mode("errorifexists").parquet(quarantine_out)
    return valid(parsed).select("file_path", "line_offset", "position", "loan_id",
                                "person_id", "title", "loan_date_text", "loan_date")


LOAN_BORROWER_JOIN_SQL = "WITH " + _RECORDS + """
SELECT l.loan_id, l.loan_date_text AS loan_date, l.person_id, l.title,
       m.m.first_name AS first_name, m.m.last_name AS last_name, m.m.age_text AS age,
       m.m.major AS major
FROM loan_records l LEFT JOIN latest_members m ON l.person_id = m.person_id
"""


def loan_borrower_join(spark: SparkSession, tables_dir: str, out: str | None = None,
                       quarantine_out: str | None = None) -> DataFrame:
    """Every valid loan record with its borrower's latest member record (NULL if none).

    The member side is reduced to one row per person_id before the join, so duplicate
    members never multiply loans; a heavy borrower's many loans are split across tasks
    by adaptive skew handling.  ``out`` gets ``first,last,age,major<TAB>loan_id,date,title``
    lines with an empty person part when unmatched; ``quarantine_out`` gets the
    malformed member and loan records with origin and reason.
    """
    parsed = loans_parsed(spark, tables_dir)
    if quarantine_out:
        bad_members = quarantine(members_parsed(spark, tables_dir))
        bad_loans = quarantine(parsed)
        (bad_members.withColumn("table_name", F.lit("member_lines"))
         .unionByName(bad_loans.withColumn("table_name", F.lit("loan_lines")))
         .write.mode("errorifexists").parquet(quarantine_out))
    loans = valid(parsed)
    members = latest_members(spark, tables_dir).select(
        F.col("person_id").alias("m_person_id"), "first_name", "last_name",
        F.col("age_text").alias("age"), "major")
    joined = lookup_join(loans, members, "person_id", "m_person_id").select(
        "loan_id", F.col("loan_date_text").alias("loan_date"), "person_id", "title",
        "first_name", "last_name", "age", "major")
    if out:
        person = F.when(F.col("first_name").isNotNull(), F.concat_ws(
            ",", "first_name", "last_name", "age", "major"))
        loan = F.concat_ws(",", "loan_id", "loan_date", "title")
        joined.select(kv_line(person, loan).alias("value")).write.mode("errorifexists").text(out)
    return joined


LOANS_PER_BORROWER_SQL = "WITH " + _RECORDS + """
SELECT person_id, count(*)::BIGINT AS n_loans, count(DISTINCT title)::BIGINT AS n_titles,
       min(loan_date) AS first_date, max(loan_date) AS last_date,
       person_id IN (SELECT person_id FROM members) AS is_member
FROM loans GROUP BY person_id
"""


def loans_per_borrower(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per borrower: loans, distinct titles, first and last valid date, membership."""
    per = (latest_loans(spark, tables_dir).groupBy("person_id")
           .agg(F.count(F.lit(1)).alias("n_loans"),
                F.count_distinct("title").alias("n_titles"),
                F.min("loan_date").alias("first_date"), F.max("loan_date").alias("last_date")))
    ids = (valid(members_parsed(spark, tables_dir)).select(F.col("person_id").alias("m_id"))
           .distinct())
    return (per.join(ids, per["person_id"] == ids["m_id"], "left")
            .select("person_id", "n_loans", "n_titles", "first_date", "last_date",
                    F.col("m_id").isNotNull().alias("is_member")))


def top_titles(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most borrowed titles with loans and distinct borrowers."""
    per = (latest_loans(spark, tables_dir).groupBy("title")
           .agg(F.count(F.lit(1)).alias("n_loans"),
                F.count_distinct("person_id").alias("n_borrowers")))
    return per.orderBy(F.desc("n_loans"), F.asc("title")).limit(k)


LOANS_PER_MAJOR_SQL = "WITH " + _RECORDS + """
SELECT m.m.major AS major, count(*)::BIGINT AS n_loans,
       count(DISTINCT l.person_id)::BIGINT AS n_borrowers
FROM loans l LEFT JOIN latest_members m ON l.person_id = m.person_id GROUP BY 1
"""


def loans_per_major(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans and distinct borrowers per major of the borrower (NULL without one)."""
    majors = latest_members(spark, tables_dir).select(
        F.col("person_id").alias("m_person_id"), "major")
    joined = lookup_join(latest_loans(spark, tables_dir), majors, "person_id", "m_person_id")
    return joined.groupBy("major").agg(F.count(F.lit(1)).alias("n_loans"),
                                       F.count_distinct("person_id").alias("n_borrowers"))


MONTHLY_LOANS_SQL = "WITH " + _RECORDS + """
SELECT date_trunc('month', loan_date)::DATE AS month, count(*)::BIGINT AS n_loans,
       count(DISTINCT person_id)::BIGINT AS n_borrowers
FROM loans GROUP BY 1
"""


def monthly_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans and distinct borrowers per calendar month of the loan date."""
    return (latest_loans(spark, tables_dir)
            .groupBy(F.trunc("loan_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_loans"),
                 F.count_distinct("person_id").alias("n_borrowers")))


BORROWER_RETENTION_SQL = "WITH " + _RECORDS + """,
active AS (SELECT DISTINCT person_id, date_trunc('month', loan_date)::DATE AS month
           FROM loans WHERE loan_date IS NOT NULL),
firsts AS (SELECT person_id, min(month) AS cohort FROM active GROUP BY person_id)
SELECT cohort, date_diff('month', cohort, month)::INT AS months_later,
       count(*)::BIGINT AS n_borrowers
FROM active JOIN firsts USING (person_id) GROUP BY 1, 2
"""


def borrower_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Borrowers by the month of their first loan, and how many of them borrow again in
    each later month."""
    active = (latest_loans(spark, tables_dir).where(F.col("loan_date").isNotNull())
              .select("person_id", F.trunc("loan_date", "month").alias("month")).distinct())
    firsts = active.groupBy("person_id").agg(F.min("month").alias("cohort"))
    return (active.join(firsts, "person_id")
            .groupBy("cohort", F.months_between("month", "cohort").cast("int")
                     .alias("months_later"))
            .agg(F.count(F.lit(1)).alias("n_borrowers")))


MEMBERS_WITHOUT_LOANS_SQL = "WITH " + _RECORDS + """
SELECT person_id, m.first_name AS first_name, m.last_name AS last_name FROM latest_members
WHERE person_id NOT IN (SELECT person_id FROM loan_records)
"""


def members_without_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members whose person_id is the borrower of no valid loan record."""
    borrowers = valid(loans_parsed(spark, tables_dir)).select(
        F.col("person_id").alias("b_id")).distinct()
    members = latest_members(spark, tables_dir)
    return (members.join(borrowers, members["person_id"] == borrowers["b_id"], "left_anti")
            .select("person_id", "first_name", "last_name"))


UNMATCHED_LOANS_SQL = "WITH " + _RECORDS + """
SELECT loan_id, person_id, loan_date_text, title FROM loans
WHERE person_id NOT IN (SELECT person_id FROM members)
"""


def unmatched_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans whose borrower has no member record."""
    ids = valid(members_parsed(spark, tables_dir)).select(
        F.col("person_id").alias("m_id")).distinct()
    loans = latest_loans(spark, tables_dir)
    return (loans.join(ids, loans["person_id"] == ids["m_id"], "left_anti")
            .select("loan_id", "person_id", "loan_date_text", "title"))


CONFLICTING_MEMBER_IDS_SQL = "WITH " + _RECORDS + """
SELECT person_id, count(*)::BIGINT AS n_records,
       count(DISTINCT (first_name, last_name, age_text, major))::BIGINT AS n_versions
FROM members GROUP BY person_id
HAVING count(DISTINCT (first_name, last_name, age_text, major)) >= 2
"""


def conflicting_member_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person ids whose records disagree in name, age or major (as written)."""
    versions = (valid(members_parsed(spark, tables_dir))
                .groupBy("person_id", "first_name", "last_name", "age_text", "major")
                .agg(F.count(F.lit(1)).alias("n")))
    return (versions.groupBy("person_id")
            .agg(F.sum("n").alias("n_records"), F.count(F.lit(1)).alias("n_versions"))
            .where(F.col("n_versions") >= 2))


MEMBERS_PER_MAJOR_SQL = "WITH " + _RECORDS + """,
cur AS (SELECT person_id, m.major AS major,
               CASE WHEN regexp_full_match(m.age_text, '[0-9]{1,3}')
                    THEN TRY_CAST(m.age_text AS INT) END AS age
        FROM latest_members)
SELECT major, count(*)::BIGINT AS n_members, count(age)::BIGINT AS n_with_age,
       avg(age)::DOUBLE AS avg_age FROM cur GROUP BY major
"""


def members_per_major(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current members per major: how many, how many with a usable age, mean age."""
    return (latest_members(spark, tables_dir).groupBy("major")
            .agg(F.count(F.lit(1)).alias("n_members"), F.count("age").alias("n_with_age"),
                 F.avg("age").alias("avg_age")))


def top_borrowers(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` borrowers with most loans, named from their latest member record.

    The top-k is taken first, so the name lookup joins only ``k`` rows.
    """
    top = (latest_loans(spark, tables_dir).groupBy("person_id")
           .agg(F.count(F.lit(1)).alias("n_loans"))
           .orderBy(F.desc("n_loans"), F.asc("person_id")).limit(k))
    names = latest_members(spark, tables_dir).select(
        F.col("person_id").alias("m_person_id"), "first_name", "last_name")
    return (lookup_join(top, names, "person_id", "m_person_id")
            .select("person_id", "n_loans", "first_name", "last_name"))


LOAN_DATE_QUALITY_SQL = "WITH " + _RECORDS + """
SELECT CASE WHEN loan_date_text = '' THEN 'empty'
            WHEN NOT regexp_full_match(loan_date_text, '[0-9]{2}\\.[0-9]{2}\\.[0-9]{4}')
                 THEN 'other'
            WHEN loan_date IS NULL THEN 'impossible' ELSE 'valid' END AS date_class,
       count(*)::BIGINT AS n_records
FROM loan_records GROUP BY 1
"""


def loan_date_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan records by date class: valid, impossible, empty or other."""
    rec = explode_records(read_lines(spark, tables_dir, "loan_lines", ["file_mtime", "line"]))
    return (rec.where(F.size("fields") >= 4)
            .groupBy(dmy_date_class(field(F.col("fields"), 1)).alias("date_class"))
            .agg(F.count(F.lit(1)).alias("n_records")))


MEMBER_AGE_QUALITY_SQL = "WITH " + _RECORDS + """
SELECT CASE WHEN age_text = '' THEN 'empty'
            WHEN regexp_full_match(age_text, '[0-9]{1,3}') THEN 'valid'
            WHEN regexp_full_match(age_text, '[0-9]+') THEN 'too_many_digits'
            WHEN regexp_full_match(age_text, '[+-][0-9]+') THEN 'signed'
            WHEN regexp_full_match(age_text, '[0-9]+[.,][0-9]+') THEN 'fraction'
            ELSE 'other' END AS age_class,
       count(*)::BIGINT AS n_records
FROM members GROUP BY 1
"""


def member_age_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member records by the shape of their age field: 'valid' (1 to 3 digits),
    'empty', 'too_many_digits', 'signed', 'fraction' or 'other'."""
    age = F.col("age_text")
    cls = (F.when(age == "", F.lit("empty"))
           .when(age.rlike(r"^[0-9]{1,3}\z"), F.lit("valid"))
           .when(age.rlike(r"^[0-9]+\z"), F.lit("too_many_digits"))
           .when(age.rlike(r"^[+-][0-9]+\z"), F.lit("signed"))
           .when(age.rlike(r"^[0-9]+[.,][0-9]+\z"), F.lit("fraction"))
           .otherwise(F.lit("other")))
    return (valid(members_parsed(spark, tables_dir)).groupBy(cls.alias("age_class"))
            .agg(F.count(F.lit(1)).alias("n_records")))


LATE_LOAN_ARRIVALS_SQL = "WITH " + _RECORDS + """,
latest AS (SELECT loan_id, arg_max(struct_pack(person_id, loan_date, arrived_at := file_mtime),
                                   (file_mtime, file_path, line_offset, position)) AS l
           FROM loan_records GROUP BY loan_id)
SELECT loan_id, l.person_id AS person_id, l.loan_date AS loan_date, l.arrived_at AS arrived_at,
       (epoch_us(l.arrived_at) - epoch_us(l.loan_date::TIMESTAMP)) / 86400e6 AS delay_days
FROM latest
WHERE l.loan_date IS NOT NULL
  AND l.arrived_at > l.loan_date::TIMESTAMP + INTERVAL 2 DAYS
"""


def late_loan_arrivals(spark: SparkSession, tables_dir: str, days: int = 2) -> DataFrame:
    """Loans whose record arrived more than ``days`` days after midnight of the loan
    date: the rows a streaming count has to wait for (or drop) by its watermark."""
    loans = valid(loans_parsed(spark, tables_dir)).withColumn("arrived_at", F.col("file_mtime"))
    latest = latest_by(loans, "loan_id", ["person_id", "loan_date", "arrived_at"])
    micros = F.unix_micros("arrived_at") - utc_midnight_micros("loan_date")
    return (latest.where(F.col("loan_date").isNotNull())
            .select("loan_id", "person_id", "loan_date", "arrived_at",
                    (micros / 8.64e10).alias("delay_days"))
            .where(F.col("delay_days") > days))


READERS_ALSO_BORROWED_SQL = "WITH " + _RECORDS + """,
taken AS (SELECT DISTINCT person_id, title FROM loans)
SELECT a.title, b.title AS other_title, count(*)::BIGINT AS n_common
FROM taken a JOIN taken b ON a.person_id = b.person_id AND a.title <> b.title
GROUP BY a.title, b.title
QUALIFY row_number() OVER (PARTITION BY a.title ORDER BY count(*) DESC, b.title) <= 10
"""


def readers_also_borrowed(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For every title the ``k`` other titles that most of its borrowers also borrowed;
    equally common ones in alphabetical order."""
    taken = latest_loans(spark, tables_dir).select("person_id", "title").distinct()
    path = new_work_path(spark, "titles-taken")  # read three times
    taken.write.parquet(path)
    common = common_counts(spark.read.parquet(path), "person_id", "title")
    order = Window.partitionBy("item").orderBy(F.desc("n_common"), "other")
    return (common.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
            .select(F.col("item").alias("title"), F.col("other").alias("other_title"), "n_common"))
