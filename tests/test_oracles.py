"""Every job that plain SQL can state is compared row for row with DuckDB running that
SQL over the same tables, at two scales and on the copy with odd rows."""

import pytest

from skein.plans import (
    catalog,
    corpus,
    files,
    incremental,
    library,
    library_tables,
    records,
    usercode,
)
from tests.conftest import duck
from tests.helpers import rows_of_pandas, rows_of_spark, same_rows

# (job, equivalent SQL, whether the row order is part of the result)
CASES = {
    "word_count": (corpus.word_count, corpus.WORD_COUNT_SQL, False),
    "frequency_sorted_words": (corpus.frequency_sorted_words,
                               corpus.FREQUENCY_SORTED_WORDS_SQL, True),
    "normalized_word_count": (corpus.normalized_word_count,
                              corpus.NORMALIZED_WORD_COUNT_SQL, True),
    "token_pairs": (corpus.token_pairs, corpus.TOKEN_PAIRS_SQL, False),
    "sorted_word_counts": (corpus.sorted_word_counts, corpus.SORTED_WORD_COUNTS_SQL, True),
    "stopword_filtered_word_count": (corpus.stopword_filtered_word_count,
                                     corpus.STOPWORD_FILTERED_WORD_COUNT_SQL, False),
    "chained_normalize_filter_count": (corpus.chained_normalize_filter_count,
                                       corpus.CHAINED_NORMALIZE_FILTER_COUNT_SQL, True),
    "stopword_hits": (corpus.stopword_hits, corpus.STOPWORD_HITS_SQL, False),
    "punctuation_counters": (corpus.punctuation_counters,
                             corpus.PUNCTUATION_COUNTERS_SQL, False),
    "corpus_counters": (corpus.corpus_counters, corpus.CORPUS_COUNTERS_SQL, False),
    "per_file_word_count": (corpus.per_file_word_count, corpus.PER_FILE_WORD_COUNT_SQL, False),
    "word_document_frequency": (corpus.word_document_frequency,
                                corpus.WORD_DOCUMENT_FREQUENCY_SQL, False),
    "inverted_index": (corpus.inverted_index, corpus.INVERTED_INDEX_SQL, False),
    "tf_idf_scores": (corpus.tf_idf_scores, corpus.TF_IDF_SCORES_SQL, False),
    "bigram_count": (corpus.bigram_count, corpus.BIGRAM_COUNT_SQL, False),
    "word_length_histogram": (corpus.word_length_histogram,
                              corpus.WORD_LENGTH_HISTOGRAM_SQL, False),
    "duplicate_lines_across_files": (corpus.duplicate_lines_across_files,
                                     corpus.DUPLICATE_LINES_ACROSS_FILES_SQL, False),
    "daily_word_count": (corpus.daily_word_count, corpus.DAILY_WORD_COUNT_SQL, False),
    "new_words_per_day": (corpus.new_words_per_day, corpus.NEW_WORDS_PER_DAY_SQL, False),
    "line_length_profile": (corpus.line_length_profile, corpus.LINE_LENGTH_PROFILE_SQL, False),
    "merged_word_counts": (corpus.merged_word_counts, corpus.MERGED_WORD_COUNTS_SQL, False),
    "count_vocabulary_diff": (corpus.count_vocabulary_diff,
                              corpus.COUNT_VOCABULARY_DIFF_SQL, False),
    "parse_roster_records": (records.parse_roster_records,
                             records.PARSE_ROSTER_RECORDS_SQL, False),
    "roster_invalid_records": (records.roster_invalid_records,
                               records.ROSTER_INVALID_RECORDS_SQL, False),
    "roster_name_conflicts": (records.roster_name_conflicts,
                              records.ROSTER_NAME_CONFLICTS_SQL, False),
    "parse_count_pairs": (records.parse_count_pairs, records.PARSE_COUNT_PAIRS_SQL, False),
    "lenient_count_sum": (records.lenient_count_sum, records.LENIENT_COUNT_SUM_SQL, False),
    "member_records": (library.member_records, library.MEMBER_RECORDS_SQL, False),
    "loan_records": (library.loan_records, library.LOAN_RECORDS_SQL, False),
    "loan_borrower_join": (library.loan_borrower_join, library.LOAN_BORROWER_JOIN_SQL, False),
    "loans_per_borrower": (library.loans_per_borrower, library.LOANS_PER_BORROWER_SQL, False),
    "loans_per_major": (library.loans_per_major, library.LOANS_PER_MAJOR_SQL, False),
    "monthly_loans": (library.monthly_loans, library.MONTHLY_LOANS_SQL, False),
    "borrower_retention": (library.borrower_retention, library.BORROWER_RETENTION_SQL, False),
    "members_without_loans": (library.members_without_loans,
                              library.MEMBERS_WITHOUT_LOANS_SQL, False),
    "unmatched_loans": (library.unmatched_loans, library.UNMATCHED_LOANS_SQL, False),
    "conflicting_member_ids": (library.conflicting_member_ids,
                               library.CONFLICTING_MEMBER_IDS_SQL, False),
    "members_per_major": (library.members_per_major, library.MEMBERS_PER_MAJOR_SQL, False),
    "loan_date_quality": (library.loan_date_quality, library.LOAN_DATE_QUALITY_SQL, False),
    "member_age_quality": (library.member_age_quality, library.MEMBER_AGE_QUALITY_SQL, False),
    "late_loan_arrivals": (library.late_loan_arrivals, library.LATE_LOAN_ARRIVALS_SQL, False),
    "readers_also_borrowed": (library.readers_also_borrowed,
                              library.READERS_ALSO_BORROWED_SQL, False),
    "library_tables_load": (library_tables.library_tables_load,
                            library_tables.LIBRARY_TABLES_LOAD_SQL, False),
    "borrower_loan_streaks": (usercode.borrower_loan_streaks,
                              usercode.BORROWER_LOAN_STREAKS_SQL, False),
    "record_field_profile": (usercode.record_field_profile,
                             usercode.RECORD_FIELD_PROFILE_SQL, False),
    "count_file_quality": (records.count_file_quality, records.COUNT_FILE_QUALITY_SQL, False),
    "recursive_listing": (catalog.recursive_listing, catalog.RECURSIVE_LISTING_SQL, True),
    "storage_by_folder": (catalog.storage_by_folder, catalog.STORAGE_BY_FOLDER_SQL, False),
    "storage_by_owner": (catalog.storage_by_owner, catalog.STORAGE_BY_OWNER_SQL, False),
    "late_file_report": (catalog.late_file_report, catalog.LATE_FILE_REPORT_SQL, False),
    "catalog_scan_reconcile": (catalog.catalog_scan_reconcile,
                               catalog.CATALOG_SCAN_RECONCILE_SQL, False),
    "repeated_ingestion_report": (catalog.repeated_ingestion_report,
                                  catalog.REPEATED_INGESTION_REPORT_SQL, False),
    "file_profile": (files.file_profile, files.FILE_PROFILE_SQL, False),
    "whole_file_documents": (files.whole_file_documents, files.WHOLE_FILE_DOCUMENTS_SQL, False),
    "duplicate_files": (files.duplicate_files, files.DUPLICATE_FILES_SQL, False),
    "compact_small_files": (files.compact_small_files, files.COMPACT_SMALL_FILES_SQL, False),
    "daily_text_export": (files.daily_text_export, files.DAILY_TEXT_EXPORT_SQL, False),
    "kv_roundtrip": (files.kv_roundtrip, corpus.WORD_COUNT_SQL, False),
    "sequence_file_roundtrip": (files.sequence_file_roundtrip, corpus.WORD_COUNT_SQL, False),
    "custom_flat_map": (usercode.custom_flat_map, usercode.CUSTOM_FLAT_MAP_SQL, False),
    "custom_group_reduce": (usercode.custom_group_reduce, records.LENIENT_COUNT_SUM_SQL, False),
    "side_data_flat_map": (usercode.side_data_flat_map,
                           corpus.STOPWORD_FILTERED_WORD_COUNT_SQL, False),
    "script_word_count": (usercode.script_word_count, usercode.SCRIPT_WORD_COUNT_SQL, False),
    "incremental_word_count_upsert": (incremental.incremental_word_count_upsert,
                                      corpus.WORD_COUNT_SQL, False),
    "student_name_history": (incremental.student_name_history,
                             incremental.STUDENT_NAME_HISTORY_SQL, False),
    "member_latest_upsert": (incremental.member_latest_upsert,
                             incremental.MEMBER_LATEST_UPSERT_SQL, False),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, tables, scale, name):
    job, sql, ordered = CASES[name]
    folder = tables[scale]
    df = job(spark, folder)
    got = rows_of_spark(df)
    expected = duck(folder).execute(sql).df()
    assert list(df.columns) == list(expected.columns)
    same_rows(got, rows_of_pandas(expected), ordered=ordered)
