"""Every operator gives its defined result on odd rows and on an empty table."""

import os

import pytest

from skein.llm import (
    decontamination,
    jaccard_join,
    licenses,
    packing,
    passage_chains,
    quality_ranking,
    quality_rules,
    repeated_bytes,
    secrets,
    token_counts,
)


def _operators(spark, folder):
    items = spark.createDataFrame([(1, None), (None, ""), (3, "too short")],
                                  "item_id BIGINT, text STRING")
    labels = spark.createDataFrame([(5, 1), (6, 0), (None, 1), (7, None)],
                                   "doc_id BIGINT, quality INT")
    return {
        "links": jaccard_join.near_duplicates,
        "tokens": lambda d: token_counts.count_tokens(
            d, os.path.join(folder, "piece_bpe_32k.model")),
        "licenses": lambda d: licenses.scan_licenses(d, {"mit license": "mit"}),
        "rules": quality_rules.apply_quality_rules,
        "scores": lambda d: quality_ranking.score_quality(d, labels),
        "repeats": repeated_bytes.find_repeats,
        "redacted": secrets.redact_secrets,
        "passages": passage_chains.shared_passages,
        "items": lambda d: decontamination.find_items(d, items),
        "pieces": lambda d: packing.pack_documents(
            d, os.path.join(folder, "word_bpe_49k.json")),
    }


ONE_ROW_EACH = ["links", "tokens", "licenses", "rules", "scores", "repeats", "redacted"]
NAMES = [*ONE_ROW_EACH, "passages", "items", "pieces"]


@pytest.mark.parametrize("name", NAMES)
def test_odd_rows(spark, make_docs, odd_pairs, tokenizers, name):
    rows = _operators(spark, tokenizers)[name](make_docs(odd_pairs)).collect()
    if name in ONE_ROW_EACH:
        assert sorted(str(r.doc_id) for r in rows) == sorted(str(i) for i, _ in odd_pairs)


@pytest.mark.parametrize("name", NAMES)
def test_an_empty_table_gives_an_empty_result(spark, make_docs, tokenizers, name):
    assert _operators(spark, tokenizers)[name](make_docs([])).collect() == []


def test_filters_keep_rows_and_columns_as_they_are(spark, make_docs, odd_pairs):
    docs = make_docs(odd_pairs)
    items = spark.createDataFrame([(1, "so many words that no document here ever has them")],
                                  "item_id BIGINT, text STRING")
    before = {tuple(r) for r in docs.collect()}
    good = quality_rules.keep_good(docs)
    first = jaccard_join.keep_one_of_each(docs)
    clean = decontamination.drop_contaminated(docs, items)
    for kept in (good, first, clean):
        assert kept.columns == docs.columns
        assert {tuple(r) for r in kept.collect()} <= before
    assert clean.count() == len(odd_pairs)
    assert sorted(str(r.doc_id) for r in good.collect()) == ["5", "6", "7", "8", "8", "None"]
    # Copies (5 and NULL, 6 and 7) and repeated rows (4, 8) stay once; texts without words all do.
    assert sorted(str(r.doc_id) for r in first.collect()) == sorted(
        ["None", "1", "2", "3", "4", "5", "6", "8", "9", "10"])
