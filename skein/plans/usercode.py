"""Jobs that run user-supplied Python functions and external programs over the tables.

Each has a native counterpart elsewhere in the package (token pairs, lenient sums,
stop-word filtering, word count); the tests check that both give the same rows.
"""

from __future__ import annotations

import datetime as dt
import re
import sys
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.udtf import AnalyzeArgument, AnalyzeResult

from skein.operators.custom import broadcast_side, flat_map, pipe_rows, reduce_groups
from skein.plans.library import latest_loans
from skein.scripts import script_path
from skein.sources.tables import read_lines, read_stop_entries

# Token delimiters of the word jobs (space, tab, LF, CR, form feed).
_TOKEN_SPLIT = re.compile(r"[ \t\n\r\f]+")
_ASCII_WS = " \t\n\r\f\v"
_SIGNED_DIGITS = re.compile(r"[+-]?[0-9]+")


def split_tokens(row: dict, side) -> list[tuple]:
    """User row function: one ``(file_path, line_offset, position, word)`` per token."""
    words = [w for w in _TOKEN_SPLIT.split(row["line"]) if w]
    return [(row["file_path"], row["line_offset"], i, w) for i, w in enumerate(words)]


CUSTOM_FLAT_MAP_SQL = r"""
WITH lines AS (SELECT DISTINCT ON (file_path, line_offset) * FROM corpus_lines),
toks AS (SELECT file_path, line_offset, regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM lines)
SELECT file_path, line_offset, (generate_subscripts(t, 1) - 1)::INT AS position,
       unnest(t) AS word FROM toks
"""


def custom_flat_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A Python row function run over every corpus line, zero or more rows per line."""
    lines = read_lines(spark, tables_dir, "corpus_lines", ["line"])
    return flat_map(lines, split_tokens,
                    "file_path STRING, line_offset BIGINT, position INT, word STRING")


def tab_pair(row: dict, side) -> list[tuple]:
    """User row function: ``word<TAB>count`` lines (trimmed) as ``(word, count text)``."""
    line = row["line"].strip(_ASCII_WS)
    if "\t" not in line:
        return []
    word, count = line.split("\t", 1)
    return [(word, count)]


def sum_valid_counts(key: tuple, rows) -> list[tuple]:
    """User group reducer: total of the integer counts of one word; none, no row.

    Rows are partial totals from the combiner (``total``) or raw counts (``count``).
    """
    total, seen = 0, False
    for r in rows:
        text = r["count"].strip(_ASCII_WS)
        if _SIGNED_DIGITS.fullmatch(text):
            total += int(text)
            seen = True
    return [(key[0], total)] if seen else []


def combine_counts(key: tuple, rows) -> list[tuple]:
    """Combiner for :func:`sum_valid_counts`: one partial total per word and task."""
    out = sum_valid_counts(key, rows)
    return [(w, str(n)) for w, n in out]


def custom_group_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A Python reducer per word over the pre-counted files: the integer counts of each
    word summed, non-integer counts skipped.  A combiner pre-sums each task's part of
    every word, so a very common word is never gathered row by row in one task."""
    lines = read_lines(spark, tables_dir, "count_lines", ["line"])
    pairs = flat_map(lines, tab_pair, "word STRING, count STRING")
    return reduce_groups(pairs, "word", sum_valid_counts, "word STRING, cnt BIGINT",
                         combine=combine_counts, combine_schema="word STRING, count STRING")


def side_data_flat_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A Python row function with side data: every task loads the stop set once (from a
    size-checked broadcast), then emits ``(word, 1)`` for each token not in it; the
    pairs are summed natively."""
    stop = broadcast_side(spark, read_stop_entries(spark, tables_dir), "entry")

    def load_stop_set():
        return stop.value

    def keep_tokens(row: dict, stop_set) -> list[tuple]:
        return [(w, 1) for w in _TOKEN_SPLIT.split(row["line"]) if w and w not in stop_set]

    lines = read_lines(spark, tables_dir, "corpus_lines", ["line"])
    pairs = flat_map(lines, keep_tokens, "word STRING, one BIGINT", setup=load_stop_set)
    return pairs.groupBy("word").agg(F.sum("one").alias("cnt"))


SCRIPT_WORD_COUNT_SQL = r"""
WITH lines AS (SELECT DISTINCT ON (file_path, line_offset) * FROM corpus_lines)
SELECT word, count(*)::BIGINT AS cnt FROM (
  SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f\v]+')) AS word FROM lines)
GROUP BY word
"""


def script_word_count(spark: SparkSession, tables_dir: str, mapper: str | None = None,
                      reducer: str | None = None, files: list[str] | None = None) -> DataFrame:
    """Word count through external mapper and reducer programs over tab-separated lines.

    ``mapper`` and ``reducer`` are the commands to run; ``files`` (programs, word lists)
    are shipped to the workers, where the commands find them under their bare names.
    Without them the package's own Python programs run.

    The reducer also runs as a combiner on each task's sorted mapper output; the final
    reducer then gets every word's lines together and sorted.
    """
    own = ["wc_mapper.py", "wc_reducer.py"]
    files = [script_path(name) for name in own] + (files or [])
    mapper, reducer = (command or f"{sys.executable} {name}"
                       for command, name in zip((mapper, reducer), own))
    lines = read_lines(spark, tables_dir, "corpus_lines", ["line"]).select("line")
    pair = "word STRING, cnt STRING"
    # No word holds a vertical tab, so it can stand for NULL.
    mapped = pipe_rows(lines, mapper, pair, files=files, null="\v")
    combined = pipe_rows(mapped, reducer, pair, key="word", distribute=False, null="\v")
    reduced = pipe_rows(combined, reducer, pair, key="word", null="\v")
    return reduced.select("word", F.col("cnt").cast("bigint").alias("cnt"))


def script_anagram_groups(spark: SparkSession, tables_dir: str, mapper: str | None = None,
                          reducer: str | None = None,
                          files: list[str] | None = None) -> DataFrame:
    """Words with the same letters, grouped by external programs over tab-separated lines.

    The mapper writes ``letters<TAB>word`` and the reducer, fed with lines sorted by
    letters, ``letters<TAB>words`` separated by spaces.  Repeated pairs are removed in
    between, so a frequent word reaches the reducer once.  ``mapper``, ``reducer`` and
    ``files`` replace the package's own programs as in :func:`script_word_count`.
    """
    own = ["anagram_mapper.py", "anagram_reducer.py"]
    files = [script_path(name) for name in own] + (files or [])
    mapper, reducer = (command or f"{sys.executable} {name}"
                       for command, name in zip((mapper, reducer), own))
    lines = read_lines(spark, tables_dir, "corpus_lines", ["line"]).select("line")
    pairs = pipe_rows(lines, mapper, "letters STRING, word STRING", files=files,
                      null="\v").distinct()
    groups = pipe_rows(pairs, reducer, "letters STRING, words STRING", key="letters",
                       null="\v")
    words = F.split("words", " ")
    return groups.select("letters", words.alias("words"),
                         F.size(words).cast("bigint").alias("n_words"))


BORROWER_LOAN_STREAKS_SQL = r"""
WITH lines AS (SELECT DISTINCT ON (file_path, line_offset) * FROM loan_lines),
pieces AS (SELECT *, regexp_extract_all(line, '[^ \t\n\r\f]+') AS p FROM lines),
records AS (SELECT (file_mtime, file_path, line_offset, n) AS arrival,
                   string_split(regexp_replace(p[n], ',+$', ''), ',') AS f
            FROM (SELECT *, unnest(range(1, len(p) + 1)) AS n FROM pieces)),
loans AS (SELECT f[1], arg_max(f, arrival) AS f FROM records WHERE len(f) >= 4 GROUP BY f[1]),
dated AS (SELECT f[3] AS person_id, date_trunc('month', TRY_STRPTIME(f[2], '%d.%m.%Y'))::DATE AS m
          FROM loans WHERE regexp_full_match(f[2], '[0-9]{2}\.[0-9]{2}\.[0-9]{4}')),
months AS (SELECT person_id, m, count(*) AS n FROM dated WHERE m IS NOT NULL GROUP BY ALL),
runs AS (SELECT *, m - to_months(row_number() OVER (PARTITION BY person_id ORDER BY m)::INT) AS run
         FROM months),
streaks AS (SELECT person_id, min(m) AS first_month, count(*)::INT AS n_months,
                   sum(n)::BIGINT AS n_loans FROM runs GROUP BY person_id, run)
SELECT * FROM streaks
QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY n_months DESC, first_month) = 1
"""


def longest_streak(key: tuple, loans: Iterator[dict]) -> list[tuple]:
    """User group reducer over a borrower's loans in date order: first month, months and
    loans of the longest run of months with loans, the earliest of equal ones."""
    best = (0, 0, 0)  # months, first month, loans
    last, n_months, n_loans = None, 0, 0
    for loan in loans:
        month = loan["loan_date"].year * 12 + loan["loan_date"].month - 1
        if month != last:
            n_months, n_loans = (n_months + 1, n_loans) if last == month - 1 else (1, 0)
            last = month
        n_loans += 1
        if n_months > best[0] or month - n_months + 1 == best[1]:
            best = (n_months, month - n_months + 1, n_loans)
    return [(key[0], dt.date(best[1] // 12, best[1] % 12 + 1, 1), best[0], best[2])]


def borrower_loan_streaks(spark: SparkSession, tables_dir: str,
                          reducer: Callable = longest_streak) -> DataFrame:
    """Each borrower's longest run of months with loans, by a Python reducer that gets the
    borrower's dated loans in ascending date order, however many there are."""
    loans = (latest_loans(spark, tables_dir).where(F.col("loan_date").isNotNull())
             .select("person_id", "loan_date"))
    return reduce_groups(loans, "person_id", reducer, (
        "person_id STRING, first_month DATE, n_months INT, n_loans BIGINT"), order=["loan_date"])


class RecordParser:
    """SQL table function ``parse_fields(line, 'name,name,...')``: one row for each record
    of a line, with the named fields as text; NULL where a record is too short."""

    @staticmethod
    def analyze(line: AnalyzeArgument, names: AnalyzeArgument) -> AnalyzeResult:
        if not names.value:
            raise ValueError("name the fields in a constant, like 'id,name'")
        return AnalyzeResult(StructType([
            StructField(name.strip(), StringType()) for name in names.value.split(",")]))

    def eval(self, line: str, names: str) -> Iterator[tuple]:
        n = names.count(",") + 1
        for record in _TOKEN_SPLIT.split(line or ""):
            if record:
                stripped = record.rstrip(",")
                fields = stripped.split(",")[:n] if stripped else [""]
                yield (*fields, *[None] * (n - len(fields)))


RECORD_SOURCES = {
    "roster": ("roster_lines", "id,first_name,last_name"),
    "members": ("member_lines", "person_id,first_name,last_name,age,major"),
    "loans": ("loan_lines", "loan_id,loan_date,person_id,title"),
}

RECORD_FIELD_PROFILE_SQL = r"""
WITH fields AS (SELECT source, unnest(names) AS field, unnest(range(1, len(names) + 1)) AS i FROM (VALUES
    ('roster', ['id', 'first_name', 'last_name']),
    ('members', ['person_id', 'first_name', 'last_name', 'age', 'major']),
    ('loans', ['loan_id', 'loan_date', 'person_id', 'title'])) t(source, names)),
lines AS (SELECT DISTINCT ON (source, file_path, line_offset) * FROM (
    SELECT 'roster' AS source, * FROM roster_lines UNION ALL SELECT 'members', * FROM member_lines
    UNION ALL SELECT 'loans', * FROM loan_lines)),
records AS (SELECT source, string_split(regexp_replace(p, ',+$', ''), ',') AS f
            FROM (SELECT source, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS p FROM lines)),
cells AS (SELECT source, field, i, f[i] AS value, len(f) < i AS missing
          FROM fields JOIN records USING (source)),
counts AS (SELECT source, field, value, count(*) AS n FROM cells WHERE value <> ''
           GROUP BY ALL),
tops AS (SELECT source, field, value AS top_value, n AS n_top FROM counts
         QUALIFY row_number() OVER (PARTITION BY source, field ORDER BY n DESC, value) = 1)
SELECT f.source, f.field, count(c.source)::BIGINT AS n_records,
       count(*) FILTER (WHERE missing)::BIGINT AS n_missing,
       count(*) FILTER (WHERE value = '')::BIGINT AS n_empty,
       count(DISTINCT nullif(value, ''))::BIGINT AS n_distinct,
       any_value(top_value) AS top_value, coalesce(any_value(n_top), 0)::BIGINT AS n_top
FROM fields f LEFT JOIN cells c USING (source, field) LEFT JOIN tops USING (source, field)
GROUP BY f.source, f.field
"""


def record_field_profile(spark: SparkSession, tables_dir: str,
                         parser: type = RecordParser) -> DataFrame:
    """Profile every field of the raw record files with SQL that calls a Python parser on
    each line: missing, empty and distinct values and the most frequent one.

    ``parser`` is a table function class like :class:`RecordParser`, which derives its
    output columns from the field names that the query passes.
    """
    spark.udtf.register("parse_fields", udtf(parser))
    cells, fields = None, []
    for source, (table, names) in RECORD_SOURCES.items():
        lines = read_lines(spark, tables_dir, table, ["line"]).select("line")
        listed = ", ".join(f"struct('{n}' AS field, r.{n} AS value)" for n in names.split(","))
        found = spark.sql(
            f"SELECT '{source}' AS source, inline(array({listed})) "
            f"FROM {{lines}} AS l, LATERAL parse_fields(l.line, '{names}') AS r", lines=lines)
        cells = found if cells is None else cells.unionByName(found)
        fields += [(source, n) for n in names.split(",")]
    counts = cells.groupBy("source", "field", "value").count()
    text = F.when(F.col("value") != "", F.col("value"))
    profile = counts.groupBy("source", "field").agg(
        F.sum("count").alias("n_records"),
        F.sum(F.when(F.col("value").isNull(), F.col("count"))).alias("n_missing"),
        F.sum(F.when(F.col("value") == "", F.col("count"))).alias("n_empty"),
        F.count(text).alias("n_distinct"),
        F.min(F.when(text.isNotNull(), F.struct((-F.col("count")).alias("n"), text.alias("v"))))
        .alias("top"))
    zero = F.lit(0).cast("bigint")
    return spark.createDataFrame(fields, "source STRING, field STRING").join(
        profile, ["source", "field"], "left").select(
            "source", "field", *[F.coalesce(c, zero).alias(c) for c in (
                "n_records", "n_missing", "n_empty", "n_distinct")],
            F.col("top.v").alias("top_value"), F.coalesce(-F.col("top.n"), zero).alias("n_top"))
