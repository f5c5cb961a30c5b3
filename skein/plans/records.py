"""Jobs that parse records: class rosters (``id,first,last``) and pre-counted word files.

Parsing sets every invalid piece aside with its origin and a reason instead of failing,
unless strict parsing is asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.text import tokens
from skein.operators.records import (
    count_pair_parse,
    fail_on,
    quarantine,
    roster_parse,
    tab_split,
    valid,
)
from skein.sources.tables import read_lines
from skein.sources.textfiles import kv_line

_ROSTER = r"""
rl AS (SELECT DISTINCT ON (file_path, line_offset) * FROM roster_lines),
pieces AS (SELECT file_path, line_offset, file_mtime,
                  (generate_subscripts(p, 1) - 1)::INT AS position, unnest(p) AS record
           FROM (SELECT *, regexp_extract_all(line, '[^ \t\n\r\f]+') AS p FROM rl)),
parsed AS (SELECT *, string_split(regexp_replace(record, ',+$', ''), ',') AS f FROM pieces),
typed AS (SELECT *, CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+')
                         THEN TRY_CAST(f[1] AS INTEGER) END AS id FROM parsed),
roster AS (SELECT file_path, line_offset, position, id, f[2] AS first_name,
                  f[3] AS last_name, record,
                  CASE WHEN len(f) < 3 OR (len(f) = 1 AND f[1] = '') THEN 'too_few_fields'
                       WHEN id IS NULL THEN 'bad_id' END AS reason
           FROM typed)
"""


def roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every roster piece of the distinct roster lines, typed, with its ``reason``."""
    return roster_parse(read_lines(spark, tables_dir, "roster_lines", ["file_mtime", "line"]))


PARSE_ROSTER_RECORDS_SQL = "WITH " + _ROSTER + """
SELECT file_path, line_offset, position, id, first_name, last_name
FROM roster WHERE reason IS NULL
"""


def parse_roster_records(spark: SparkSession, tables_dir: str,
                         quarantine_out: str | None = None, strict: bool = False) -> DataFrame:
    """Typed ``(id, first_name, last_name)`` roster records with their origin.

    The schema is declared by the parser (never inferred).  ``quarantine_out`` receives
    the invalid pieces as Parquet; ``strict`` fails the job at the first invalid one.
    """
    parsed = roster(spark, tables_dir)
    if strict:
        parsed = fail_on(parsed)
    elif quarantine_out:
        quarantine(parsed).write.mode("errorifexists").parquet(quarantine_out)
    return valid(parsed).select("file_path", "line_offset", "position", "id",
                                "first_name", "last_name")


ROSTER_INVALID_RECORDS_SQL = "WITH " + _ROSTER + """
SELECT file_path, line_offset, position, record, reason FROM roster WHERE reason IS NOT NULL
"""


def roster_invalid_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine of roster parsing: origin, raw piece and reason."""
    return quarantine(roster(spark, tables_dir))


def roster_count_by_id(spark: SparkSession, tables_dir: str, out: str | None = None,
                       quarantine_out: str | None = None) -> DataFrame:
    """Per id (so '007' is 7): one representative name and the number of records.

    ``max(struct(...))`` picks the representative inside the partial aggregation, so a
    very common id is reduced map-side.  ``out`` gets ``id,first,last<TAB>count`` lines
    ordered by id; ``quarantine_out`` the invalid records with origin and reason.
    """
    parsed = roster(spark, tables_dir)
    if quarantine_out:
        quarantine(parsed).write.mode("errorifexists").parquet(quarantine_out)
    counted = (valid(parsed).groupBy("id")
               .agg(F.max(F.struct("first_name", "last_name")).alias("name"),
                    F.count(F.lit(1)).alias("cnt"))
               .select("id", "name.first_name", "name.last_name", "cnt"))
    if out:
        record = F.concat_ws(",", F.col("id").cast("string"), "first_name", "last_name")
        (counted.orderBy("id").select(kv_line(record, F.col("cnt")).alias("value"))
         .write.mode("errorifexists").text(out))
    return counted


ROSTER_NAME_CONFLICTS_SQL = "WITH " + _ROSTER + """
SELECT id, count(*)::BIGINT AS n_records,
       count(DISTINCT (first_name, last_name))::BIGINT AS n_names
FROM roster WHERE reason IS NULL GROUP BY id HAVING count(DISTINCT (first_name, last_name)) >= 2
"""


def roster_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids recorded with two or more distinct (first_name, last_name) pairs."""
    per_name = (valid(roster(spark, tables_dir))
                .groupBy("id", "first_name", "last_name").agg(F.count(F.lit(1)).alias("n")))
    return (per_name.groupBy("id")
            .agg(F.sum("n").alias("n_records"), F.count(F.lit(1)).alias("n_names"))
            .where(F.col("n_names") >= 2))


# --- pre-counted word files -------------------------------------------------------------

PARSE_COUNT_PAIRS_SQL = r"""
WITH cl AS (SELECT DISTINCT ON (file_path, line_offset) * FROM count_lines),
ct AS (SELECT file_path, line_offset, regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM cl),
cp AS (SELECT file_path, line_offset, i AS pair_index, t[2 * i + 1] AS word,
              t[2 * i + 2] AS count_text
       FROM (SELECT *, unnest(generate_series(0, (len(t) - 1) // 2)) AS i
             FROM ct WHERE len(t) > 0))
SELECT file_path, line_offset, pair_index::INT AS pair_index, word,
       TRY_CAST(count_text AS INTEGER) AS cnt
FROM cp WHERE regexp_full_match(count_text, '[+-]?[0-9]+')
  AND TRY_CAST(count_text AS INTEGER) IS NOT NULL
"""


def parse_count_pairs(spark: SparkSession, tables_dir: str,
                      quarantine_out: str | None = None) -> DataFrame:
    """Typed ``(word, cnt)`` pairs, several per line possible; invalid pairs set aside."""
    parsed = count_pair_parse(read_lines(spark, tables_dir, "count_lines", ["line"]))
    if quarantine_out:
        (parsed.where(F.col("reason").isNotNull())
         .select("file_path", "line_offset", "pair_index", "word", "count_text", "reason")
         .write.mode("errorifexists").parquet(quarantine_out))
    return valid(parsed).select("file_path", "line_offset", "pair_index", "word", "cnt")


LENIENT_COUNT_SUM_SQL = r"""
WITH cl AS (SELECT DISTINCT ON (file_path, line_offset) * FROM count_lines),
tr AS (SELECT trim(line, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS l
       FROM cl),
sp AS (SELECT split_part(l, chr(9), 1) AS word,
              trim(substr(l, strpos(l, chr(9)) + 1),
                   chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS c
       FROM tr WHERE strpos(l, chr(9)) > 0)
SELECT word, sum(c::HUGEINT)::BIGINT AS cnt FROM sp
WHERE regexp_full_match(c, '[+-]?[0-9]+') GROUP BY word
"""


def lenient_count_sum(spark: SparkSession, tables_dir: str,
                      rejects_out: str | None = None) -> DataFrame:
    """Sum ``word<TAB>count`` lines per word, skipping counts that are not integers.

    Lines without a tab are set aside (``rejects_out``) with their origin.
    """
    split = tab_split(read_lines(spark, tables_dir, "count_lines", ["line"]))
    if rejects_out:
        (split.where(F.col("word").isNull()).select("file_path", "line_offset")
         .write.mode("errorifexists").parquet(rejects_out))
    return (split.where(F.col("count").isNotNull()).groupBy("word")
            .agg(F.sum("count").cast("bigint").alias("cnt")))


COUNT_FILE_QUALITY_SQL = r"""
WITH cl AS (SELECT DISTINCT ON (file_path, line_offset) * FROM count_lines),
ct AS (SELECT file_path, line_offset, regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM cl),
cp AS (SELECT file_path, t[2 * i + 2] AS count_text
       FROM (SELECT *, unnest(generate_series(0, (len(t) - 1) // 2)) AS i
             FROM ct WHERE len(t) > 0)),
per_pair AS (SELECT file_path,
                    count(*) FILTER (WHERE regexp_full_match(count_text, '[+-]?[0-9]+')
                                       AND TRY_CAST(count_text AS INTEGER) IS NOT NULL) AS ok,
                    count(*) FILTER (WHERE count_text IS NULL) AS dangling,
                    count(*) AS pairs
             FROM cp GROUP BY file_path),
per_line AS (SELECT file_path, count(*) AS n_lines, count(*) FILTER (WHERE len(t) = 0) AS n_blank
             FROM ct GROUP BY file_path)
SELECT l.file_path, l.n_lines::BIGINT AS n_lines, l.n_blank::BIGINT AS n_blank,
       coalesce(p.ok, 0)::BIGINT AS n_valid_pairs,
       coalesce(p.pairs - p.ok - p.dangling, 0)::BIGINT AS n_bad_counts,
       coalesce(p.dangling, 0)::BIGINT AS n_dangling
FROM per_line l LEFT JOIN per_pair p USING (file_path)
"""


def count_file_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pre-counted file: lines, blank lines, valid pairs, pairs with a bad count and
    dangling words, to find the sources that need fixing."""
    lines = read_lines(spark, tables_dir, "count_lines", ["line"])
    per_line = lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.size(tokens("line")) == 0).alias("n_blank"))
    pairs = count_pair_parse(lines).groupBy("file_path").agg(
        F.count_if(F.col("reason").isNull()).alias("n_valid_pairs"),
        F.count_if(F.col("reason") == "bad_count").alias("n_bad_counts"),
        F.count_if(F.col("reason") == "missing_count").alias("n_dangling"))
    zero = F.lit(0).cast("bigint")
    return (per_line.join(pairs, "file_path", "left")
            .select("file_path", "n_lines", "n_blank",
                    *[F.coalesce(c, zero).alias(c)
                      for c in ("n_valid_pairs", "n_bad_counts", "n_dangling")]))
