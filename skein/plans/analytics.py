"""Approximate and sampled views of the corpus, and borrower communities.

Each job states its error bound; the tests check them against exact answers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.paths import production_day
from skein.functions.text import code_points, tokens
from skein.operators import sketches as S
from skein.operators import words as W
from skein.operators.graph import connected_components
from skein.operators.records import loan_parse, valid
from skein.sources.tables import read_lines


def approx_distinct_words(spark: SparkSession, tables_dir: str, buckets: int = 64,
                          lg_k: int = 12) -> DataFrame:
    """Estimated distinct tokens (HLL sketches over 64 hash buckets, ~0.2% standard
    error) and the exact token count, in one pass without a distinct aggregation."""
    toks = W.explode_tokens(read_lines(spark, tables_dir, "corpus_lines", ["line"]))
    est = S.approx_distinct_total(toks, "word", buckets, lg_k)
    return est.select(F.col("distinct").alias("distinct_words"), F.col("rows").alias("tokens"))


def approx_daily_distinct_words(spark: SparkSession, tables_dir: str,
                                lg_k: int = 14) -> DataFrame:
    """Estimated distinct tokens per production day (HLL, ~0.8% standard error)."""
    lines = read_lines(spark, tables_dir, "corpus_lines", ["line"])
    toks = W.explode_tokens(lines.withColumn("day", production_day("file_path"))
                            .where(F.col("day").isNotNull()), keep=["day"])
    return toks.groupBy("day").agg(S.approx_distinct("word", lg_k).alias("distinct_words"))


def approx_top_words(spark: SparkSession, tables_dir: str, share: float = 0.001) -> DataFrame:
    """Words with at least ``share`` of all tokens, counted with Misra-Gries summaries."""
    toks = W.explode_tokens(read_lines(spark, tables_dir, "corpus_lines", ["line"]))
    return S.heavy_hitters(toks, share)


APPROX_LINE_LENGTH_QUANTILES_QS = (0.5, 0.9, 0.99)


def approx_line_length_quantiles(spark: SparkSession, tables_dir: str,
                                 accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of non-blank line lengths in code points, each
    an actual length whose rank is within ``1/accuracy`` of the requested one."""
    lines = read_lines(spark, tables_dir, "corpus_lines", ["line"])
    lengths = lines.where(F.size(tokens("line")) > 0).select(code_points("line").alias("n"))
    qs = list(APPROX_LINE_LENGTH_QUANTILES_QS)
    est = lengths.agg(F.percentile_approx("n", qs, accuracy).alias("v"))
    return est.select(F.inline(F.arrays_zip(
        F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("length"))))


def sampled_lines(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                  seed: int = 42) -> DataFrame:
    """About ``fraction`` of the distinct lines, each taken independently.

    The coin flip is a seeded hash of the line's key, so the sample is filtered before
    any shuffle and only the sampled rows are de-duplicated; the same seed gives the
    same rows on any cluster layout.
    """
    raw = spark.read.parquet(f"{tables_dir.rstrip('/')}/corpus_lines.parquet")
    picked = S.bernoulli_sample(raw.select("file_path", "line_offset", "line"),
                                fraction, seed, ["file_path", "line_offset"])
    return picked.distinct()


def reader_title_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Borrowers linked through shared titles: person_id, component (smallest person_id
    of the component) and component_size (its borrowers).

    Persons and titles become nodes of one graph; a node prefix makes every person sort
    before every title, so a component's smallest node is its smallest person.
    """
    loans = valid(loan_parse(read_lines(spark, tables_dir, "loan_lines",
                                        ["file_mtime", "line"])))
    edges = loans.select(F.concat(F.lit("0"), "person_id").alias("src"),
                         F.concat(F.lit("1"), "title").alias("dst")).distinct()
    comp = connected_components(edges)
    persons = (comp.where(F.col("node").startswith("0"))
               .select(F.expr("substr(node, 2)").alias("person_id"),
                       F.expr("substr(component, 2)").alias("component")))
    sizes = persons.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return persons.join(sizes, "component").select("person_id", "component", "component_size")
