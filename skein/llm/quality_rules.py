"""Rules that reject poor documents, within a text and across the texts of a host.

Within a text: too few words, or too many words in repeated runs.  Across texts: a line
that a large share of a host's documents carries is boilerplate; it is removed, and a
document of which little else is left is rejected.  Only column expressions and joins
are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.llm.columns import let, total
from skein.session import new_work_path

BLANK = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED = 0.5
RUN = 3

# A line is boilerplate of its host above both limits.
MIN_LINE_DOCUMENTS = 20
MAX_LINE_SHARE = 0.1
# A document keeps at least this share of its characters.
MIN_LEFT = 0.3


def repeated_words(words: Column, run: int = RUN) -> Column:
    """Words inside a window of ``run`` words that the text has at least twice.

    Each window is one long: a hash in the high bits, its position in the low ones.
    Sorting those brings equal windows together.
    """
    def covered(ws: Column) -> Column:
        n = F.size(ws)
        high = F.call_function("shiftleft", F.lit(-1).cast("bigint"),
                               F.ceil(F.log2(n + F.lit(1.0))).cast("int"))

        def count(mask: Column) -> Column:
            windows = F.transform(F.slice(ws, 1, n - run + 1), lambda w, i: (
                F.xxhash64(w, *[F.get(ws, i + k) for k in range(1, run)])
                .bitwiseAND(mask).bitwiseOR(i.cast("bigint"))))

            def positions(sorted_: Column) -> Column:
                def same(x: Column, i: Column) -> Column:
                    return F.coalesce(x.bitwiseAND(mask) == F.get(sorted_, i).bitwiseAND(mask),
                                      F.lit(False))

                twice = F.filter(sorted_, lambda x, i: same(x, i - 1) | same(x, i + 1))
                return F.sort_array(F.transform(
                    twice, lambda x: x.bitwiseAND(F.bitwise_not(mask))))

            def width(at: Column) -> Column:
                return total(F.transform(at, lambda p, i: F.least(
                    F.lit(run).cast("bigint"),
                    F.coalesce(F.get(at, i + 1) - p, F.lit(run).cast("bigint")))))

            return let(let(F.sort_array(windows), positions), width)

        return F.when(n >= run, let(high, count)).otherwise(F.lit(0).cast("bigint"))

    return let(words, covered)


def text_measures(text: Column) -> dict[str, Column]:
    """Counts that the rules use: words, their characters, symbols, repeated lines and
    words in repeated windows.  NULL counts as an empty text."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, BLANK), "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(
        F.translate(x, " \t\x0b\x0c\r", "")) > 0)
    return {
        "n_words": F.size(words).cast("bigint"),
        "word_chars": F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("bigint"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
        .cast("bigint"),
        "n_repeat_words": repeated_words(words),
    }


def _line_keys(text: Column) -> Column:
    """Hash and length of every line, without case and surrounding blanks."""
    return F.transform(F.split(F.lower(text), "\n"), lambda x: let(
        F.btrim(x, F.lit(" \t\x0b\x0c\r")), lambda y: F.struct(
            F.xxhash64(y).alias("line"), F.length(y).cast("bigint").alias("chars"))))


def boilerplate(docs: DataFrame, host: str, text: str,
                min_documents: int = MIN_LINE_DOCUMENTS,
                max_share: float = MAX_LINE_SHARE) -> DataFrame:
    """``(host, common)``: the hashes of the boilerplate lines of each host that has some.

    Lines are compared without case and surrounding blanks; identical texts of a host
    count as one document, so copies do not make a text boilerplate.  As each line is in a
    share of the documents, a host has few of them.
    """
    lines = (docs.select(docs[host].alias("host"), F.xxhash64(docs[text]).alias("text_key"),
                         F.explode(_line_keys(docs[text])).alias("part"))
             .where("part.chars > 0")
             .select("host", "text_key", F.col("part.line").alias("line")).distinct())
    hosts = (lines.select("host", "text_key").distinct()
             .groupBy("host").agg(F.count(F.lit(1)).alias("documents")))
    return (lines.groupBy("host", "line").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > min_documents).alias("c")
            .join(hosts.alias("h"), F.expr("c.host <=> h.host"))
            .where(F.col("n") > max_share * F.col("documents"))
            .groupBy("c.host").agg(F.collect_list("line").alias("common")))


def _without_lines(text: Column, common: Column, min_left: float = MIN_LEFT) -> Column:
    """``text`` without the lines whose hashes are in ``common``, and whether those are the
    most part of it.  A NULL ``common`` leaves the text as it is."""
    def chars(keys: Column) -> Column:
        return total(F.transform(keys, lambda k: k["chars"]))

    def split(keys: Column) -> Column:
        gone = chars(F.filter(keys, lambda k: F.array_contains(common, k["line"])))
        left = F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(
            common, F.get(keys, i)["line"]))
        return F.struct(F.array_join(left, "\n").alias("text"),
                        (gone > (1 - min_left) * chars(keys)).alias("depleted"))

    return F.when(common.isNull() | text.isNull(), F.struct(
        text.alias("text"), F.lit(False).alias("depleted"))).otherwise(
        let(_line_keys(text), split))


def failed(min_words: int = MIN_WORDS, max_repeated: float = MAX_REPEATED) -> Column:
    """True for texts that are too short or repeat themselves too much."""
    return ((F.col("n_words") < min_words)
            | (F.col("n_repeat_words") > max_repeated * F.col("n_words")))


def _judged(docs: DataFrame, host: str, text: str) -> DataFrame:
    """Each row of ``docs`` as a struct ``row``, beside its measures and verdicts.

    The boilerplate lines are written first.  Spark then knows their size: below its
    broadcast threshold every task gets them and no text is shuffled; beyond it, both sides
    are shuffled by host.
    """
    rows = docs.select(F.struct("*").alias("row"), docs[host].alias("host"),
                       *[c.alias(name) for name, c in text_measures(docs[text]).items()])
    common = boilerplate(docs, host, text)
    path = new_work_path(docs.sparkSession, "boilerplate")
    common.write.parquet(path)
    lines = docs.sparkSession.read.schema(common.schema).parquet(path).alias("b")
    return (rows.withColumn("base_failed", failed()).alias("r")
            .join(lines, F.expr("r.host <=> b.host"), "left")
            .withColumn("rest", _without_lines(F.col(f"row.`{text}`"), F.col("common")))
            .withColumn("kept", ~F.col("base_failed") & ~F.col("rest.depleted"))
            .withColumn("clean_text", F.col("rest.text")))


def apply_quality_rules(docs: DataFrame, host: str = "source", text: str = "text") -> DataFrame:
    """``docs`` with the measures of each text, ``base_failed``, ``kept`` and
    ``clean_text``, the text without the boilerplate lines of its host.

    Every row and column stays (a column of ``docs`` that has the name of an added one is
    replaced).  NULL and empty texts fail; documents without a host form one host;
    repeated rows get the same verdict.
    """
    added = [*text_measures(docs[text]), "base_failed", "kept", "clean_text"]
    own = [F.col(f"row.`{c}`") for c in docs.columns if c.lower() not in added]
    return _judged(docs, host, text).select(*own, *added)


def keep_good(docs: DataFrame, host: str = "source", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass every rule, with their own columns; the text is
    without the boilerplate lines of its host."""
    return _judged(docs, host, text).where("kept").select(*[
        F.col("clean_text" if c == text else f"row.`{c}`").alias(c) for c in docs.columns])
