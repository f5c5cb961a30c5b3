"""Jobs over the recursive file listing (``file_catalog``) and its reconciliation with
the line tables that were actually read."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.paths import folder_of, production_day, utc_midnight_micros
from skein.functions.text import utf8_bytes
from skein.sources.tables import LINE_TABLES, read_catalog, read_table

RECURSIVE_LISTING_SQL = """
SELECT path, size_bytes, modified_at, replication FROM file_catalog
WHERE starts_with(path, '/data/loans/') ORDER BY path
"""


def recursive_listing(spark: SparkSession, tables_dir: str,
                      prefix: str = "/data/loans/") -> DataFrame:
    """Every listed file under ``prefix`` (hidden and temporary ones too), by path."""
    return (read_catalog(spark, tables_dir).where(F.col("path").startswith(prefix))
            .select("path", "size_bytes", "modified_at", "replication").orderBy("path"))


STORAGE_BY_FOLDER_SQL = """
SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, count(*)::BIGINT AS n_files,
       coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
       count(*) FILTER (WHERE size_bytes IS NULL)::BIGINT AS n_unknown,
       count(*) FILTER (WHERE size_bytes = 0)::BIGINT AS n_empty,
       count(*) FILTER (WHERE size_bytes BETWEEN 1 AND 1048575)::BIGINT AS n_small,
       max(modified_at) AS last_modified
FROM file_catalog GROUP BY 1
"""


def storage_by_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per folder (direct children only): files, bytes, unknown, empty and small files."""
    size = F.col("size_bytes")
    return (read_catalog(spark, tables_dir).groupBy(folder_of("path").alias("folder"))
            .agg(F.count(F.lit(1)).alias("n_files"),
                 F.coalesce(F.sum(size), F.lit(0)).cast("bigint").alias("total_bytes"),
                 F.count_if(size.isNull()).alias("n_unknown"),
                 F.count_if(size == 0).alias("n_empty"),
                 F.count_if(size.between(1, 1048575)).alias("n_small"),
                 F.max("modified_at").alias("last_modified")))


STORAGE_BY_OWNER_SQL = """
SELECT owner, count(*)::BIGINT AS n_files, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
       coalesce(sum(size_bytes * replication), 0)::BIGINT AS stored_bytes
FROM file_catalog GROUP BY owner
"""


def storage_by_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per owner: files, bytes and bytes times replication."""
    size = F.col("size_bytes")
    return (read_catalog(spark, tables_dir).groupBy("owner")
            .agg(F.count(F.lit(1)).alias("n_files"),
                 F.coalesce(F.sum(size), F.lit(0)).cast("bigint").alias("total_bytes"),
                 F.coalesce(F.sum(size * F.col("replication")), F.lit(0))
                 .cast("bigint").alias("stored_bytes")))


LATE_FILE_REPORT_SQL = r"""
WITH d AS (SELECT path, modified_at, TRY_CAST(nullif(regexp_extract(path,
             '(?:^|/)dt=([0-9]{4}-[0-9]{2}-[0-9]{2})(?:/|$)', 1), '') AS DATE) AS day
           FROM file_catalog)
SELECT path, day, modified_at,
       (epoch_us(modified_at) - epoch_us(day::TIMESTAMP)) / 3600e6 AS delay_hours
FROM d WHERE day IS NOT NULL AND modified_at > day::TIMESTAMP + INTERVAL 24 HOURS
"""


def late_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files modified more than 24 hours after midnight (UTC) of their folder's day."""
    cat = read_catalog(spark, tables_dir).select(
        "path", "modified_at", production_day("path").alias("day"))
    micros = F.unix_micros("modified_at") - utc_midnight_micros("day")
    return (cat.where(F.col("day").isNotNull())
            .select("path", "day", "modified_at", (micros / 3.6e9).alias("delay_hours"))
            .where(F.col("delay_hours") > 24))


def _line_ends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per path of every line table: the byte offset where its last line ends."""
    parts = [read_table(spark, tables_dir, t).select(
        "file_path", (F.col("line_offset") + utf8_bytes("line")).alias("end"))
        for t in LINE_TABLES]
    parts.append(read_table(spark, tables_dir, "stop_lines").select(
        F.col("list_path").alias("file_path"),
        (F.col("line_offset") + utf8_bytes("entry")).alias("end")))
    union = reduce(DataFrame.unionByName, parts)
    return union.groupBy("file_path").agg(F.max("end").alias("end"))


CATALOG_SCAN_RECONCILE_SQL = """
WITH l AS (SELECT file_path, line_offset, strlen(line) AS b FROM corpus_lines
           UNION ALL SELECT file_path, line_offset, strlen(line) FROM count_lines
           UNION ALL SELECT file_path, line_offset, strlen(line) FROM roster_lines
           UNION ALL SELECT file_path, line_offset, strlen(line) FROM member_lines
           UNION ALL SELECT file_path, line_offset, strlen(line) FROM loan_lines
           UNION ALL SELECT list_path, line_offset, strlen(entry) FROM stop_lines),
e AS (SELECT file_path AS path, max(line_offset + b) AS "end" FROM l GROUP BY 1)
SELECT coalesce(c.path, e.path) AS path,
       CASE WHEN c.path IS NULL THEN 'not_listed'
            WHEN e.path IS NULL THEN 'no_lines' ELSE 'size_mismatch' END AS issue
FROM file_catalog c FULL OUTER JOIN e ON c.path = e.path
WHERE c.path IS NULL
   OR (e.path IS NULL AND (c.size_bytes IS NULL OR c.size_bytes > 0))
   OR (c.path IS NOT NULL AND e.path IS NOT NULL AND c.size_bytes IS NOT NULL
       AND c.size_bytes NOT IN (e."end", e."end" + 1, e."end" + 2))
"""


def catalog_scan_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths where the listing and the lines disagree: 'not_listed', 'no_lines' or
    'size_mismatch' (size is neither the end of the last line nor one or two bytes
    more for its line break).  Both sides are one row per path before the join."""
    ends = _line_ends(spark, tables_dir)
    cat = read_catalog(spark, tables_dir).select(F.col("path").alias("c_path"), "size_bytes")
    j = cat.join(ends, cat["c_path"] == ends["file_path"], "full_outer")
    size, end = F.col("size_bytes"), F.col("end")
    issue = (F.when(F.col("c_path").isNull(), F.lit("not_listed"))
             .when(F.col("file_path").isNull() & (size.isNull() | (size > 0)), F.lit("no_lines"))
             .when(F.col("file_path").isNotNull() & size.isNotNull()
                   & ~size.isin(end, end + 1, end + 2), F.lit("size_mismatch")))
    return (j.select(F.coalesce("c_path", "file_path").alias("path"), issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


REPEATED_INGESTION_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, file_path, count(*)::BIGINT AS n_rows,
       count(DISTINCT line_offset)::BIGINT AS n_lines FROM {t} GROUP BY file_path
       HAVING count(*) > count(DISTINCT line_offset)""" for t in LINE_TABLES)


def repeated_ingestion_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files of any line table with more rows than distinct line offsets.

    Only the key columns are read and shuffled; rows are first counted per
    ``(file_path, line_offset)`` so copies collapse before the per-file aggregate.
    """
    parts = []
    for t in LINE_TABLES:
        per_line = (read_table(spark, tables_dir, t).groupBy("file_path", "line_offset")
                    .agg(F.count(F.lit(1)).alias("n")))
        parts.append(per_line.groupBy("file_path")
                     .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_lines"))
                     .where(F.col("n_rows") > F.col("n_lines"))
                     .select(F.lit(t).alias("table_name"), "file_path", "n_rows", "n_lines"))
    return reduce(DataFrame.unionByName, parts)
