"""Jobs over the prose corpus (``corpus_lines``), optionally with stop lists and counts.

Each job reads the distinct lines of the corpus, so a file ingested twice counts once.
The ``*_SQL`` constants state the same result in plain SQL over the raw tables
(registered under their table names); the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.paths import folder_of, production_day
from skein.functions.text import code_points, normalize_word, tokens
from skein.functions.unicode import fold_words
from skein.operators import words as W
from skein.operators.records import count_pair_parse, valid
from skein.session import new_work_path
from skein.sources.sequence import read_sequence, write_sequence
from skein.sources.tables import (
    LINE_KEY,
    distinct_file_parts,
    distinct_lines,
    read_lines,
    read_stop_entries,
    read_table,
    tasks_for,
)
from skein.sources.textfiles import ensure_absent, read_text_lines, write_kv

LOG = logging.getLogger(__name__)

# Distinct corpus lines and their tokens, shared by the SQL statements below.
_LINES = r"""
lines AS (SELECT DISTINCT ON (file_path, line_offset) * FROM corpus_lines),
toks AS (SELECT file_path, line_offset, line,
                regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM lines),
words AS (SELECT file_path, line_offset, unnest(t) AS word FROM toks)
"""


def corpus(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The distinct corpus lines with the key columns and ``columns`` (default: line)."""
    return read_lines(spark, tables_dir, "corpus_lines", columns or ["line"])


def file_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(file_path, word, cnt)`` of the distinct corpus lines, counted in more tasks the
    larger the corpus is, so that the words which one task holds do not grow with it."""
    tasks = tasks_for(spark, tables_dir, "corpus_lines")
    lines = read_table(spark, tables_dir, "corpus_lines").select(*LINE_KEY, "line")
    parts = W.per_file_word_count(distinct_file_parts(lines, tasks), keep=["__part"])
    return W.sum_by_key(parts.repartition(tasks, "file_path", "word"), ["file_path", "word"], "cnt")


def stop_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every entry of every stop list, once."""
    return read_stop_entries(spark, tables_dir).select("entry").distinct()


# --- classic word counts -------------------------------------------------------------

WORD_COUNT_SQL = "WITH " + _LINES + """
SELECT word, count(*)::BIGINT AS cnt FROM words GROUP BY word
"""


def word_count(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Occurrences of every distinct token; ``out`` gets ``word<TAB>count`` files (the
    job refuses to start when ``out`` exists)."""
    if out:
        ensure_absent(spark, out)
    counts = W.word_count(corpus(spark, tables_dir))
    if out:
        write_kv(counts, out, "word", "cnt")
    return counts


def text_files_word_count(spark: SparkSession, paths: str | list[str],
                          out: str | None = None) -> DataFrame:
    """Word count straight from folders of plain text files, one row per line, as the
    classic job reads its input; ``out`` gets ``word<TAB>count`` files."""
    if out:
        ensure_absent(spark, out)
    counts = W.word_count(read_text_lines(spark, paths))
    if out:
        write_kv(counts, out, "word", "cnt")
    return counts


FREQUENCY_SORTED_WORDS_SQL = "WITH " + _LINES + """
SELECT count(*)::BIGINT AS cnt, word FROM words GROUP BY word ORDER BY cnt DESC, word
"""


def frequency_sorted_words(spark: SparkSession, tables_dir: str, out: str | None = None,
                           intermediate: str | None = None) -> DataFrame:
    """Two chained jobs: counts are kept as a SequenceFile, then re-read and sorted by
    descending count over the whole output (a range-partitioned sort)."""
    inter = intermediate or new_work_path(spark, "word-counts")
    write_sequence(W.word_count(corpus(spark, tables_dir)), inter)
    ordered = W.by_frequency(read_sequence(spark, inter))
    if out:
        write_kv(ordered, out, "cnt", "word")
    return ordered


# DuckDB's upper() maps single code points only; the replacements give the full
# mappings Spark applies to the letters that occur in the tables.
NORMALIZED_WORD_COUNT_SQL = "WITH " + _LINES + """
SELECT count(*)::BIGINT AS cnt, w AS word FROM (
  SELECT replace(replace(upper(replace(replace(replace(replace(word,
      'ß', 'SS'), 'ﬁ', 'FI'), 'ﬂ', 'FL'), 'ﬀ', 'FF')), '.', ''), ',', '') AS w FROM words)
GROUP BY w ORDER BY w
"""


def normalized_word_count(spark: SparkSession, tables_dir: str,
                          out: str | None = None) -> DataFrame:
    """``(cnt, word)`` of upper-cased tokens without dots and commas, ordered by word."""
    result = W.normalized_word_count(corpus(spark, tables_dir))
    if out:
        write_kv(result, out, "cnt", "word")
    return result


TOKEN_PAIRS_SQL = "WITH " + _LINES + """
SELECT file_path, line_offset, (generate_subscripts(t, 1) - 1)::INT AS position,
       unnest(t) AS word, 1::BIGINT AS one FROM toks
"""


def token_pairs(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Map-only: one ``(word, 1)`` row per token with its line and position.  Only lines of
    files that were ingested twice are shuffled, to count them once."""
    lines = read_table(spark, tables_dir, "corpus_lines").select(*LINE_KEY, "line")
    pairs = W.token_pairs(distinct_lines(lines, "split"))
    if out:
        write_kv(pairs, out, "word", "one")
    return pairs


SORTED_WORD_COUNTS_SQL = "WITH " + _LINES + """
SELECT word, count(*)::BIGINT AS cnt FROM words GROUP BY word ORDER BY word
"""


def sorted_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts ordered by word (code point order) across the whole output."""
    return W.sort_by_key(W.word_count(corpus(spark, tables_dir)), "word")


def top_words(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words."""
    return W.top_words(W.word_count(corpus(spark, tables_dir)), k)


# --- stop words -----------------------------------------------------------------------

STOPWORD_FILTERED_WORD_COUNT_SQL = "WITH " + _LINES + """
SELECT word, count(*)::BIGINT AS cnt FROM words
WHERE word NOT IN (SELECT entry FROM stop_lines) GROUP BY word
"""


def stopword_filtered_word_count(spark: SparkSession, tables_dir: str,
                                 out: str | None = None) -> DataFrame:
    """Word counts without tokens equal to any stop entry.  The stop set is broadcast
    (its size is checked first), i.e. loaded once per executor as side data."""
    counts = W.remove_words(W.word_count(corpus(spark, tables_dir)),
                            stop_set(spark, tables_dir))
    if out:
        write_kv(counts, out, "word", "cnt")
    return counts


CHAINED_NORMALIZE_FILTER_COUNT_SQL = "WITH " + _LINES + """,
norm AS (SELECT replace(replace(upper(replace(replace(replace(replace(word,
      'ß', 'SS'), 'ﬁ', 'FI'), 'ﬂ', 'FL'), 'ﬀ', 'FF')), '.', ''), ',', '') AS w FROM words),
stop AS (SELECT DISTINCT replace(replace(upper(replace(replace(replace(replace(entry,
      'ß', 'SS'), 'ﬁ', 'FI'), 'ﬂ', 'FL'), 'ﬀ', 'FF')), '.', ''), ',', '') AS s
         FROM stop_lines)
SELECT count(*)::BIGINT AS cnt, w AS word FROM norm
WHERE w NOT IN (SELECT s FROM stop) GROUP BY w ORDER BY w
"""


def chained_normalize_filter_count(spark: SparkSession, tables_dir: str,
                                   out: str | None = None) -> DataFrame:
    """Tokenize, normalise, drop normalised stop entries, count, then swap to
    ``(cnt, word)`` ordered by word: several map steps around one reduce."""
    stop = (read_stop_entries(spark, tables_dir)
            .select(normalize_word("entry").alias("entry")).distinct())
    steps = W.normalized_tokens(corpus(spark, tables_dir))
    kept = W.remove_words(steps, stop)
    result = (kept.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
              .select("cnt", "word").orderBy("word"))
    if out:
        write_kv(result, out, "cnt", "word")
    return result


STOPWORD_HITS_SQL = "WITH " + _LINES + """,
entries AS (SELECT entry, count(DISTINCT list_path)::BIGINT AS n_lists
            FROM stop_lines GROUP BY entry),
hits AS (SELECT word, count(*)::BIGINT AS hits FROM words
         WHERE word IN (SELECT entry FROM entries) GROUP BY word)
SELECT e.entry, e.n_lists, coalesce(h.hits, 0)::BIGINT AS hits
FROM entries e LEFT JOIN hits h ON e.entry = h.word
"""


def stopword_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct stop entry: lists holding it and corpus tokens equal to it.

    Tokens are matched against the broadcast entry set before any shuffle, so only
    hits travel; the final join is between two entry-sized tables.
    """
    entries = (read_stop_entries(spark, tables_dir).groupBy("entry")
               .agg(F.count_distinct("list_path").alias("n_lists")))
    small = entries.select(F.col("entry").alias("word"))
    hits = (W.explode_tokens(corpus(spark, tables_dir)).join(small, "word")
            .groupBy("word").agg(F.count(F.lit(1)).alias("hits")))
    return (entries.join(hits, entries["entry"] == hits["word"], "left")
            .select("entry", "n_lists", F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits")))


# --- counters -------------------------------------------------------------------------

PUNCTUATION_COUNTERS_SQL = "WITH " + _LINES + """,
c AS (SELECT count(*) FILTER (WHERE suffix(word, ','))::BIGINT AS comma,
             count(*) FILTER (WHERE suffix(word, '.'))::BIGINT AS dot FROM words)
SELECT 'COMMA' AS counter, comma AS value FROM c
UNION ALL SELECT 'DOT', dot FROM c
UNION ALL SELECT 'ANY', comma + dot FROM c
"""


def punctuation_counters(spark: SparkSession, tables_dir: str,
                         out: str | None = None) -> DataFrame:
    """Counters COMMA, DOT and ANY of tokens ending in ',' or '.'.

    With ``out`` the word counts are written there first and the counters are logged
    with the job's result.  The counters are an ordinary aggregate, not observed
    metrics: accumulator-based metrics may count a re-executed stage twice after an
    executor loss, an aggregate never does.
    """
    lines = corpus(spark, tables_dir)
    counters = W.punctuation_counters(lines)
    if out:
        ensure_absent(spark, out)
        write_kv(W.word_count(lines), out, "word", "cnt")
        LOG.info("word count written to %s; counters %s", out,
                 {r.counter: r.value for r in counters.collect()})
    return counters


CORPUS_COUNTERS_SQL = "WITH " + _LINES + """,
a AS (SELECT count(DISTINCT file_path)::BIGINT AS files, count(*)::BIGINT AS lines,
             count(*) FILTER (WHERE len(t) = 0)::BIGINT AS blank_lines,
             coalesce(sum(len(t)), 0)::BIGINT AS tokens,
             coalesce(sum(strlen(line)), 0)::BIGINT AS text_bytes FROM toks),
d AS (SELECT count(DISTINCT word)::BIGINT AS distinct_words FROM words)
SELECT 'files' AS counter, files AS value FROM a
UNION ALL SELECT 'lines', lines FROM a
UNION ALL SELECT 'blank_lines', blank_lines FROM a
UNION ALL SELECT 'tokens', tokens FROM a
UNION ALL SELECT 'distinct_words', distinct_words FROM d
UNION ALL SELECT 'text_bytes', text_bytes FROM a
"""


def corpus_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, lines, blank lines, tokens, distinct words and bytes of the corpus."""
    return W.corpus_counters(read_lines(spark, tables_dir, "corpus_lines", ["line"]))


# --- per-file and per-day analytics ---------------------------------------------------

PER_FILE_WORD_COUNT_SQL = "WITH " + _LINES + """
SELECT file_path, word, count(*)::BIGINT AS cnt FROM words GROUP BY file_path, word
"""


def per_file_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of every file separately (copies under other paths are other files)."""
    return file_word_counts(spark, tables_dir)


WORD_DOCUMENT_FREQUENCY_SQL = "WITH " + _LINES + """
SELECT word, count(DISTINCT file_path)::BIGINT AS n_files, count(*)::BIGINT AS cnt
FROM words GROUP BY word
"""


def word_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word: the number of files containing it and its total occurrences."""
    return W.word_document_frequency(file_word_counts(spark, tables_dir))


INVERTED_INDEX_SQL = "WITH " + _LINES + """
SELECT word, list_sort(list(DISTINCT file_path)) AS files,
       count(DISTINCT file_path)::BIGINT AS n_files
FROM words GROUP BY word
"""


def inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word: the sorted list of files containing it, complete, and its length."""
    return W.inverted_index(file_word_counts(spark, tables_dir))


TF_IDF_SCORES_SQL = "WITH " + _LINES + """,
c AS (SELECT file_path, word, count(*) AS c FROM words GROUP BY file_path, word),
nf AS (SELECT file_path, sum(c) AS n FROM c GROUP BY file_path),
dfw AS (SELECT word, count(*) AS d FROM c GROUP BY word),
n AS (SELECT count(*) AS n_docs FROM nf)
SELECT c.file_path, c.word, c.c / nf.n AS tf, ln(n.n_docs / dfw.d) AS idf,
       (c.c / nf.n) * ln(n.n_docs / dfw.d) AS tf_idf
FROM c JOIN nf USING (file_path) JOIN dfw USING (word), n
"""


def tf_idf_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF of every word in every file.  The per-file counts feed three aggregates
    and joins, so they are written once to the shared folder instead of being
    recomputed from the raw lines for each use."""
    path = new_work_path(spark, "file-words")
    file_word_counts(spark, tables_dir).write.parquet(path)
    return W.tf_idf(spark.read.parquet(path))


BIGRAM_COUNT_SQL = "WITH " + _LINES + """,
pairs AS (SELECT t[i] AS first, t[i + 1] AS second
          FROM (SELECT t, unnest(generate_series(1, len(t) - 1)) AS i FROM toks WHERE len(t) > 1))
SELECT first, second, count(*)::BIGINT AS cnt FROM pairs GROUP BY first, second
"""


def bigram_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each ordered pair of adjacent tokens within a line."""
    return W.bigram_count(corpus(spark, tables_dir))


WORD_LENGTH_HISTOGRAM_SQL = "WITH " + _LINES + """
SELECT length(word)::INT AS length, count(*)::BIGINT AS occurrences,
       count(DISTINCT word)::BIGINT AS distinct_words FROM words GROUP BY 1
"""


def word_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per token length in code points: occurrences and distinct words."""
    return W.word_length_histogram(W.word_count(corpus(spark, tables_dir)))


DUPLICATE_LINES_ACROSS_FILES_SQL = "WITH " + _LINES + """
SELECT line, count(DISTINCT file_path)::BIGINT AS n_files, count(*)::BIGINT AS n_occurrences
FROM toks WHERE len(t) > 0 GROUP BY line HAVING count(DISTINCT file_path) >= 2
"""


def duplicate_lines_across_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blank line texts found in two or more files.

    Counting per (line, file) first keeps the exchange keyed by the pair, so a line
    repeated millions of times is pre-aggregated before it is shuffled by text.
    """
    lines = corpus(spark, tables_dir, ["file_path", "line"])
    per_file = (lines.where(F.size(tokens("line")) > 0)
                .groupBy("line", "file_path").agg(F.count(F.lit(1)).alias("n")))
    return (per_file.groupBy("line")
            .agg(F.count(F.lit(1)).alias("n_files"), F.sum("n").alias("n_occurrences"))
            .where(F.col("n_files") >= 2))


_DAY = (r"TRY_CAST(nullif(regexp_extract(file_path, "
        r"'(?:^|/)dt=([0-9]{4}-[0-9]{2}-[0-9]{2})(?:/|$)', 1), '') AS DATE)")

DAILY_WORD_COUNT_SQL = "WITH " + _LINES + f"""
SELECT {_DAY} AS day, word, count(*)::BIGINT AS cnt FROM words GROUP BY 1, 2
"""


def dated_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token with the production day of its file (NULL without one)."""
    lines = corpus(spark, tables_dir, ["line"])
    return W.explode_tokens(lines.withColumn("day", production_day("file_path")), keep=["day"])


def daily_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(day, word, cnt)`` with the day of the file's folder (NULL without one)."""
    return dated_tokens(spark, tables_dir).groupBy("day", "word").agg(
        F.count(F.lit(1)).alias("cnt"))


NEW_WORDS_PER_DAY_SQL = "WITH " + _LINES + f""",
dw AS (SELECT DISTINCT {_DAY} AS day, word FROM words),
d AS (SELECT * FROM dw WHERE day IS NOT NULL),
firsts AS (SELECT word, min(day) AS day FROM d GROUP BY word)
SELECT day, count(*)::BIGINT AS distinct_words,
       (SELECT count(*) FROM firsts f WHERE f.day = d.day)::BIGINT AS new_words
FROM d GROUP BY day
"""


def new_words_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: distinct words and words seen for the first time that day."""
    day_words = (dated_tokens(spark, tables_dir).where(F.col("day").isNotNull())
                 .select("day", "word").distinct())
    distinct = day_words.groupBy("day").agg(F.count(F.lit(1)).alias("distinct_words"))
    firsts = (day_words.groupBy("word").agg(F.min("day").alias("day"))
              .groupBy("day").agg(F.count(F.lit(1)).alias("new_words")))
    return (distinct.join(firsts, "day", "left")
            .select("day", "distinct_words",
                    F.coalesce("new_words", F.lit(0)).cast("bigint").alias("new_words")))


def top_words_per_day(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of every production day."""
    daily = daily_word_count(spark, tables_dir).where(F.col("day").isNotNull())
    return W.top_per_group(daily, "day", k).select("day", "word", "cnt")


LINE_LENGTH_PROFILE_SQL = """
WITH lines AS (SELECT DISTINCT ON (file_path, line_offset) * FROM corpus_lines)
SELECT regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS folder, count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE line = '')::BIGINT AS n_blank,
       avg(length(line))::DOUBLE AS avg_len, max(length(line))::BIGINT AS max_len,
       count(*) FILTER (WHERE length(line) > 10000)::BIGINT AS n_long
FROM lines GROUP BY 1
"""


def line_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per folder: lines, empty lines, mean and longest length, lines over 10,000."""
    lines = corpus(spark, tables_dir, ["line"])
    n = code_points("line")
    return (lines.groupBy(folder_of("file_path").alias("folder"))
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_if(F.col("line") == "").alias("n_blank"),
                 F.avg(n).alias("avg_len"), F.max(n).alias("max_len"),
                 F.count_if(n > 10000).alias("n_long")))


def folded_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of NFC, case-folded words without surrounding punctuation.

    Exact tokens are counted first (partial aggregation in the JVM); only the distinct
    words then pass through the Python fold, and the folded counts are summed again.
    """
    exact = W.word_count(corpus(spark, tables_dir))
    folded = exact.select(fold_words("word").alias("word"), "cnt").where(F.col("word") != "")
    return folded.groupBy("word").agg(F.sum("cnt").alias("cnt"))


# --- corpus and pre-counted files -----------------------------------------------------

_PAIRS = r"""
cl AS (SELECT DISTINCT ON (file_path, line_offset) * FROM count_lines),
ct AS (SELECT file_path, line_offset, regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM cl),
cp AS (SELECT file_path, line_offset, i AS pair_index, t[2 * i + 1] AS word,
              t[2 * i + 2] AS count_text
       FROM (SELECT *, unnest(generate_series(0, (len(t) - 1) // 2)) AS i
             FROM ct WHERE len(t) > 0)),
vp AS (SELECT *, TRY_CAST(count_text AS INTEGER) AS cnt FROM cp
       WHERE regexp_full_match(count_text, '[+-]?[0-9]+')
         AND TRY_CAST(count_text AS INTEGER) IS NOT NULL)
"""

MERGED_WORD_COUNTS_SQL = "WITH " + _LINES + "," + _PAIRS + """
SELECT word, sum(c)::BIGINT AS cnt FROM (
  SELECT word, 1 AS c FROM words UNION ALL SELECT word, cnt AS c FROM vp)
GROUP BY word
"""


def merged_word_counts(spark: SparkSession, tables_dir: str, out: str | None = None,
                       quarantine_out: str | None = None) -> DataFrame:
    """Corpus tokens plus valid pre-counted pairs, summed per word in one job.

    Each input has its own parser; both feed one partial/final aggregation.
    """
    tok = W.explode_tokens(corpus(spark, tables_dir)).select(
        "word", F.lit(1).cast("bigint").alias("cnt"))
    parsed = count_pair_parse(read_lines(spark, tables_dir, "count_lines", ["line"]))
    pairs = valid(parsed).select("word", F.col("cnt").cast("bigint").alias("cnt"))
    merged = tok.unionByName(pairs).groupBy("word").agg(F.sum("cnt").alias("cnt"))
    if quarantine_out:
        (parsed.where(F.col("reason").isNotNull())
         .select("file_path", "line_offset", "pair_index", "word", "count_text", "reason")
         .write.mode("errorifexists").parquet(quarantine_out))
    if out:
        write_kv(merged, out, "word", "cnt")
    return merged


COUNT_VOCABULARY_DIFF_SQL = "WITH " + _LINES + "," + _PAIRS + """,
a AS (SELECT DISTINCT word FROM words),
b AS (SELECT DISTINCT word FROM vp)
SELECT word, 'corpus_only' AS side FROM a WHERE word NOT IN (SELECT word FROM b)
UNION ALL
SELECT word, 'counts_only' AS side FROM b WHERE word NOT IN (SELECT word FROM a)
"""


def count_vocabulary_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words found only in the corpus or only among valid pre-counted words.

    Both vocabularies are tagged with a bit and OR-ed per word in one aggregation.
    """
    a = W.explode_tokens(corpus(spark, tables_dir)).select("word", F.lit(1).alias("side_bit"))
    parsed = count_pair_parse(read_lines(spark, tables_dir, "count_lines", ["line"]))
    b = valid(parsed).select("word", F.lit(2).alias("side_bit"))
    sides = a.unionByName(b).groupBy("word").agg(F.bit_or("side_bit").alias("bits"))
    return (sides.where(F.col("bits") != 3)
            .select("word", F.when(F.col("bits") == 1, F.lit("corpus_only"))
                    .otherwise(F.lit("counts_only")).alias("side")))

