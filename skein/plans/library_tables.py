"""Clean tables of members and loans, published together.

Each load writes its tables to folders of their own and its report last.  The committed
report is what publishes a load: readers take the tables of the newest one that has it, so
they never see the members of one load beside the loans of another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators.records import latest_by, quarantine, valid
from skein.plans.library import loans_parsed, members_parsed
from skein.session import new_work_path
from skein.sources.folders import committed

LIBRARY_TABLES_LOAD_SQL = r"""
WITH lines AS (SELECT DISTINCT ON (source, file_path, line_offset) * FROM (
  SELECT 'members' AS source, 5 AS n_fields, * FROM member_lines
  UNION ALL SELECT 'loans', 4, * FROM loan_lines)),
pieces AS (SELECT source, n_fields, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS p
           FROM lines),
records AS (SELECT source, n_fields, string_split(regexp_replace(p, ',+$', ''), ',') AS f
            FROM pieces),
counts AS (SELECT source, count(*) FILTER (WHERE len(f) < n_fields) AS rejected,
                  count(*) FILTER (WHERE len(f) >= n_fields) AS valid,
                  count(DISTINCT f[1]) FILTER (WHERE len(f) >= n_fields) AS current
           FROM records GROUP BY source)
SELECT source, outcome, coalesce(CASE outcome WHEN 'rejected' THEN rejected
         WHEN 'current' THEN current ELSE valid - current END, 0)::BIGINT AS n_records
FROM (VALUES ('members'), ('loans')) s(source)
CROSS JOIN (VALUES ('current'), ('superseded'), ('rejected')) o(outcome)
LEFT JOIN counts USING (source)
"""

OUTCOMES = ("current", "superseded", "rejected")


def published(spark: SparkSession, out: str, table: str) -> DataFrame | None:
    """A table of the newest complete load: ``members``, ``loans``, ``rejected_members``,
    ``rejected_loans`` or ``report``.  None before the first load."""
    loads = committed(spark, f"{out}/report", "load")
    return spark.read.parquet(f"{out}/{table}/load={loads[-1]}") if loads else None


def library_tables_load(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Load the raw member and loan files into tables of current members and loans, and
    return the load report: how many records of each source became current, were
    superseded by a later one or were rejected.

    ``members`` has one row for each person_id and ``loans`` one for each loan_id, with
    loan_date as a date (NULL unless it names a real day); rejected records keep their
    place and text.  All become visible at once, with the report.
    """
    out = out or new_work_path(spark, "library-tables")
    load = max(committed(spark, f"{out}/report", "load"), default=-1) + 1
    sources = {"members": (members_parsed(spark, tables_dir), "person_id",
                           ["first_name", "last_name", "age_text", "age", "major"]),
               "loans": (loans_parsed(spark, tables_dir), "loan_id",
                         ["loan_date", "loan_date_text", "person_id", "title"])}
    counts = None
    for source, (parsed, key, values) in sources.items():
        records = valid(parsed)
        tables = {
            source: latest_by(records, key, values),
            f"rejected_{source}": quarantine(parsed),
        }
        n = {}
        for name, table in tables.items():
            path = f"{out}/{name}/load={load}"
            table.write.mode("overwrite").parquet(path)
            n[name] = spark.read.parquet(path).agg(F.count("*").alias("n"))
        of_source = (n[source].withColumnRenamed("n", "current")
                     .join(n[f"rejected_{source}"].withColumnRenamed("n", "rejected"))
                     .join(records.agg(F.count("*").alias("valid")))
                     .withColumn("superseded", F.col("valid") - F.col("current"))
                     .select(F.lit(source).alias("source"), F.explode(F.array(*[
                         F.struct(F.lit(o).alias("outcome"), F.col(o).alias("n_records"))
                         for o in OUTCOMES])).alias("row")).select("source", "row.*"))
        counts = of_source if counts is None else counts.unionByName(of_source)
    counts.write.mode("overwrite").parquet(f"{out}/report/load={load}")
    return published(spark, out, "report")
