"""The corpus operators applied to the tables of a folder.

Each function takes ``(spark, tables_dir)`` and covers its whole tables.  Models of
tokenizers are read from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm import (
    decontamination,
    jaccard_join,
    licenses,
    manifest,
    packing,
    passage_chains,
    periodic_runs,
    quality_ranking,
    quality_rules,
    repeated_bytes,
    secrets,
    token_counts,
    toxicity,
)
from skein.sources.tables import read_table

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ngram_jaccard_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with its class of near-duplicates and its number of links."""
    found = jaccard_join.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "class_id", "n_links")


def unigram_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and unigram tokens of each document."""
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"),
                                     _tokenizer("piece_bpe_32k.model"))


def _joined(labels: Column) -> Column:
    """Distinct labels in order, comma-joined."""
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and detected notices of each document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the plain
    phrases; ``labels`` adds those of the signature rules, and ``score`` is the
    confidence of the surest rule.
    """
    found = licenses.scan_licenses(read_table(spark, tables_dir, "documents"), PHRASES)
    base, rules = F.col("places.label"), F.col("detections.label")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("bigint").alias("n_base"),
        F.array_min("places.start").cast("bigint").alias("first_word"),
        F.array_max("places.start").cast("bigint").alias("last_word"),
        _joined(base).alias("base_labels"), _joined(F.concat(base, rules)).alias("labels"),
        F.coalesce(F.array_max("detections.confidence"), F.lit(0.0)).alias("score"))


def quality_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of each document, whether it passes the quality rules, and its text
    without boilerplate lines."""
    judged = quality_rules.apply_quality_rules(read_table(spark, tables_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "clean_text")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A learned quality score for each document, and the class it gives."""
    scored = quality_ranking.score_quality(read_table(spark, tables_dir, "documents"),
                                           read_table(spark, tables_dir, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= quality_ranking.CUT).cast("int"))


def repeated_string_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document without its repeated strings of 200 bytes."""
    found = repeated_bytes.find_repeats(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("repeats", F.lit(0).cast("bigint"),
                          lambda n, r: n + r["end"] - r["start"])
    return found.select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_bytes"),
        removed.alias("n_removed"), F.size("repeats").cast("bigint").alias("n_spans"),
        F.sha2(repeated_bytes.without_ranges(F.col("text"), F.col("repeats")), 256)
        .alias("kept_sha256"))


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _of_kind(kind: str):
    return lambda span: span["kind"] == kind


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of each document: counts and digest of those in plain sight, and all spans."""
    docs = read_table(spark, tables_dir, "documents")
    found = docs.select("doc_id", secrets.secret_spans(F.col("text")).alias("found"))
    plain = F.filter("found", lambda s: s["depth"] == 0)
    counts = [F.size(F.filter(plain, _of_kind(kind))).cast("bigint").alias(f"n_{kind}")
              for kind in secrets.KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(plain), 256).alias("base_sha256"),
                        _listed(F.col("found")).alias("spans"))


def fuzzy_shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with another one."""
    return passage_chains.shared_passages(read_table(spark, tables_dir, "documents"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with its place and edits."""
    found = decontamination.find_items(read_table(spark, tables_dir, "documents"),
                                       read_table(spark, tables_dir, "benchmark"))
    return found.drop("text_key")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of all documents, packed into training sequences."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"),
                                  _tokenizer("word_bpe_49k.json"))


def manifest_check(docs: DataFrame) -> DataFrame:
    """The Merkle manifest of documents, and whether the text that was received (column
    ``received_text``) leads to the same root."""
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    received = manifest.leaf_digest(
        [docs["received_text"] if c == "text" else docs[c] for c in columns])
    rows = manifest.build_manifest(docs.withColumn("received", received), columns,
                                   keep=["doc_id", "received"])
    folded = manifest.fold(F.col("row.received"), F.col("proof"))
    return rows.select(
        "row.doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("proof"))
        .alias("proof_sha256"), folded.alias("folded_root")).withColumn(
            "verified", F.col("folded_root") == F.col("root"))


def periodic_run_summary(docs: DataFrame) -> DataFrame:
    """Periodic runs of each document: their number, the one with most periods (the first
    of equals), and digests of all runs and of the text without their repeats."""
    found = periodic_runs.find_periodic_runs(docs)
    # Quotients of different pairs of whole numbers below 2**26 differ as doubles too.
    most = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"] / r["period"]).alias("exponent"), r["start"].alias("start"),
        r["period"].alias("period"), r["length"].alias("length"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(
        ",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n"))), "")
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "most.start", "most.length",
        "most.period", F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A learned toxicity score for each document, the class it gives and its offending
    places."""
    scored = toxicity.score_toxicity(read_table(spark, tables_dir, "documents"),
                                     read_table(spark, tables_dir, "labels"))
    return scored.select("doc_id", "held_out", "score",
                         (F.col("score") >= toxicity.CUT).cast("int").alias("predicted"), "spans")
