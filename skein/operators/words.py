"""Word-level operators over a DataFrame of text lines.

Every function is lazy and keeps work inside the JVM.  Counting always aggregates
partially before the shuffle (a combiner), so a very frequent word never moves more
than one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skein.functions.text import (
    code_points,
    ends_with_comma,
    ends_with_dot,
    normalize_word,
    tokens,
    utf8_bytes,
)


def explode_tokens(lines: DataFrame, col: str = "line", keep: list[str] | None = None,
                   word: str = "word") -> DataFrame:
    """One row per token occurrence: the ``keep`` columns and the token."""
    keep = keep or []
    return lines.select(*keep, F.explode(tokens(col)).alias(word))


def token_pairs(lines: DataFrame, col: str = "line") -> DataFrame:
    """Map-only job: ``(file_path, line_offset, position, word, one)`` per token.

    It has no grouping and no exchange of its own.
    """
    return lines.select(
        "file_path", "line_offset",
        F.posexplode(tokens(col)).alias("position", "word"),
    ).select("file_path", "line_offset", F.col("position").cast("int").alias("position"),
             "word", F.lit(1).cast("bigint").alias("one"))


def word_count(lines: DataFrame, col: str = "line") -> DataFrame:
    """``(word, cnt)`` for every distinct token."""
    return (explode_tokens(lines, col)
            .groupBy("word").agg(F.count(F.lit(1)).alias("cnt")))


def sum_by_key(df: DataFrame, key: str | list[str], value: str, out: str = "cnt") -> DataFrame:
    """Sum a numeric column per key in 64 bits (partial then final aggregation)."""
    keys = [key] if isinstance(key, str) else key
    return df.groupBy(*keys).agg(F.sum(F.col(value).cast("bigint")).alias(out))


def normalized_tokens(lines: DataFrame, col: str = "line") -> DataFrame:
    """One row per token, upper-cased and without '.' and ','."""
    return (lines.select(F.explode(tokens(col)).alias("word"))
            .select(normalize_word("word").alias("word")))


def normalized_word_count(lines: DataFrame, col: str = "line") -> DataFrame:
    """``(cnt, word)`` over upper-cased tokens without '.' and ',', ordered by word."""
    return (normalized_tokens(lines, col)
            .groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
            .select("cnt", "word").orderBy("word"))


def by_frequency(counts: DataFrame) -> DataFrame:
    """``(cnt, word)`` ordered by descending count over the whole output; ties by word."""
    return counts.select("cnt", "word").orderBy(F.desc("cnt"), F.asc("word"))


def sort_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Order rows by key; strings order by code point (UTF-8 byte order)."""
    return df.orderBy(*keys)


def top_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words (plans as a per-task top-k, then a final merge)."""
    return counts.orderBy(F.desc("cnt"), F.asc("word")).limit(k).select("word", "cnt")


def remove_words(words: DataFrame, stop: DataFrame, word: str = "word",
                 entry: str = "entry") -> DataFrame:
    """Rows of ``words`` whose ``word`` equals no ``entry`` of ``stop`` (exact text).

    Spark broadcasts ``stop`` when it is small and shuffles both sides otherwise.
    """
    return words.join(stop.select(F.col(entry).alias("__stop")),
                      F.col(word) == F.col("__stop"), "left_anti")


def punctuation_counters(lines: DataFrame, col: str = "line") -> DataFrame:
    """Counters COMMA, DOT and ANY = COMMA + DOT over tokens ending in ',' or '.'."""
    toks = explode_tokens(lines, col)
    agg = toks.agg(F.count_if(ends_with_comma("word")).alias("comma"),
                   F.count_if(ends_with_dot("word")).alias("dot"))
    return agg.select(F.inline(F.array(
        F.struct(F.lit("COMMA").alias("counter"), F.col("comma").alias("value")),
        F.struct(F.lit("DOT").alias("counter"), F.col("dot").alias("value")),
        F.struct(F.lit("ANY").alias("counter"), (F.col("comma") + F.col("dot")).alias("value")),
    )))


def corpus_counters(lines: DataFrame, col: str = "line") -> DataFrame:
    """Six counters: files, lines, blank_lines, tokens, distinct_words and text_bytes.

    The line counters are one aggregate; the distinct word count is a scalar subquery
    over the tokens, so no row of either side is ever joined or collected.
    """
    n_tok = F.size(tokens(col))
    distinct_words = (explode_tokens(lines, col).select("word").distinct()
                      .select(F.count(F.lit(1))).scalar())
    agg = lines.agg(
        F.count_distinct("file_path").alias("files"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(n_tok == 0).alias("blank_lines"),
        F.coalesce(F.sum(n_tok.cast("bigint")), F.lit(0)).alias("tokens"),
        F.coalesce(F.sum(utf8_bytes(col)), F.lit(0)).alias("text_bytes"),
    )
    names = ["files", "lines", "blank_lines", "tokens", "distinct_words", "text_bytes"]
    values = {n: F.col(n) for n in names if n != "distinct_words"}
    values["distinct_words"] = distinct_words
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("counter"), values[n].cast("bigint").alias("value"))
        for n in names])))


def adjacent_pairs(c: Column) -> Column:
    """Array of ``struct(first, second)`` for each token and the next one in the array.

    ``c`` should be a plain column reference: it is read once per element.
    """
    n = F.greatest(F.size(c) - 1, F.lit(0))
    return F.arrays_zip(F.slice(c, 1, n).alias("first"), F.slice(c, 2, n).alias("second"))


def bigram_count(lines: DataFrame, col: str = "line") -> DataFrame:
    """``(first, second, cnt)`` for adjacent tokens within a line."""
    return (lines.select(tokens(col).alias("__t"))
            .select(F.inline(adjacent_pairs(F.col("__t"))))
            .groupBy("first", "second").agg(F.count(F.lit(1)).alias("cnt")))


def word_length_histogram(counts: DataFrame) -> DataFrame:
    """From word counts: per length in code points, occurrences and distinct words."""
    return (counts.groupBy(code_points("word").cast("int").alias("length"))
            .agg(F.sum("cnt").alias("occurrences"),
                 F.count(F.lit(1)).alias("distinct_words")))


def per_file_word_count(lines: DataFrame, col: str = "line",
                        keep: list[str] | None = None) -> DataFrame:
    """``(file_path, word, cnt)``: word counts of every file separately, or of every part of
    a file that the columns ``keep`` tell apart."""
    file = ["file_path", *(keep or [])]
    return (explode_tokens(lines, col, keep=file)
            .groupBy(*file, "word").agg(F.count(F.lit(1)).alias("cnt")))


def word_document_frequency(file_counts: DataFrame) -> DataFrame:
    """From per-file counts: ``(word, n_files, cnt)``."""
    return file_counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"),
                                           F.sum("cnt").alias("cnt"))


def inverted_index(file_counts: DataFrame) -> DataFrame:
    """From per-file counts: ``(word, files, n_files)``, files sorted by code point."""
    return (file_counts.groupBy("word")
            .agg(F.array_sort(F.collect_list("file_path")).alias("files"))
            .select("word", "files", F.size("files").cast("bigint").alias("n_files")))


# Files whose numbers of words are sent to every task at most; more are joined by a shuffle.
MAX_BROADCAST_FILES = 500_000


def tf_idf(file_counts: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``(file_path, word, tf, idf, tf_idf)`` from per-file counts, which are read several
    times, and their columns ``keep``.

    Tokens per file and files per word are aggregates joined back by key; the number
    of files is a scalar subquery.  Neither side is broadcast blindly: the files are
    counted first, adaptive execution turns the join by word into a broadcast only when
    that side is measured small, and splits skewed keys (a word in every file) otherwise.
    """
    per_file = file_counts.groupBy("file_path").agg(F.sum("cnt").alias("n_f"))
    per_word = file_counts.groupBy("word").agg(F.count(F.lit(1)).alias("df_w"))
    n_docs = per_file.select(F.count(F.lit(1))).scalar()
    tf = F.col("cnt") / F.col("n_f")
    idf = F.ln(n_docs / F.col("df_w"))
    if per_file.count() <= MAX_BROADCAST_FILES:
        per_file = F.broadcast(per_file)
    return (file_counts.join(per_file, "file_path").join(per_word, "word")
            .select("file_path", "word", *(keep or []), tf.alias("tf"), idf.alias("idf"),
                    (tf * idf).alias("tf_idf")))


def top_per_group(counts: DataFrame, group: str, k: int) -> DataFrame:
    """Top ``k`` rows by ``cnt`` per ``group`` (ties by word).

    ``row_number() <= k`` lets Spark insert a partial per-task limit before the
    exchange, so a group never ships more than ``k`` rows per task.
    """
    w = Window.partitionBy(group).orderBy(F.desc("cnt"), F.asc("word"))
    return (counts.withColumn("__rn", F.row_number().over(w))
            .where(F.col("__rn") <= k).drop("__rn"))
