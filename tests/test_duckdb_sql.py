"""Each job against the DuckDB SQL that states its result, on the sf0.01 tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from termselect.plans import duckdb_sql as Q
from termselect.plans import jobs

from .compare import same_rows

TABLES = ("reviews", "review_lines", "stopword_lines", "documents", "labels")

CASES = [
    ("corpus_size", jobs.corpus_size, Q.CORPUS_SIZE_SQL),
    ("category_sizes", jobs.category_sizes, Q.CATEGORY_SIZES_SQL),
    ("corpus_totals", jobs.corpus_totals, Q.CORPUS_TOTALS_SQL),
    ("labeled_reviews", jobs.labeled_reviews, Q.LABELED_REVIEWS_SQL),
    ("category_label_audit", jobs.category_label_audit, Q.CATEGORY_LABEL_AUDIT_SQL),
    ("repeated_reviews", jobs.repeated_reviews, Q.REPEATED_REVIEWS_SQL),
    ("stopword_list", jobs.stopword_list, Q.STOPWORD_LIST_SQL),
    ("case_fold_text", jobs.case_fold_text, Q.CASE_FOLD_TEXT_SQL),
    ("tokenize_reviews", jobs.tokenize_reviews, Q.TOKENIZE_REVIEWS_SQL),
    ("drop_short_tokens", jobs.drop_short_tokens, Q.DROP_SHORT_TOKENS_SQL),
    ("remove_stopwords", jobs.remove_stopwords, Q.REMOVE_STOPWORDS_SQL),
    ("distinct_tokens", jobs.distinct_tokens, Q.DISTINCT_TOKENS_SQL),
    ("preprocess_reviews", jobs.preprocess_reviews, Q.PREPROCESS_REVIEWS_SQL),
    ("review_postings", jobs.review_postings, Q.REVIEW_POSTINGS_SQL),
    ("document_frequency", jobs.document_frequency, Q.DOCUMENT_FREQUENCY_SQL),
    ("category_document_frequency", jobs.category_document_frequency, Q.CATEGORY_DOCUMENT_FREQUENCY_SQL),
    ("count_families", jobs.count_families, Q.COUNT_FAMILIES_SQL),
    ("term_count_join", jobs.term_count_join, Q.TERM_COUNT_JOIN_SQL),
    ("corpus_totals_join", jobs.corpus_totals_join, Q.CORPUS_TOTALS_JOIN_SQL),
    ("degenerate_pair_filter", jobs.degenerate_pair_filter, Q.DEGENERATE_PAIR_FILTER_SQL),
    ("contingency_tables", jobs.contingency_tables, Q.CONTINGENCY_TABLES_SQL),
    ("chi_square_scores", jobs.chi_square_scores, Q.CHI_SQUARE_SCORES_SQL),
    ("top_terms_per_category", jobs.top_terms_per_category, Q.TOP_TERMS_PER_CATEGORY_SQL),
    ("merged_dictionary", jobs.merged_dictionary, Q.MERGED_DICTIONARY_SQL),
    ("shared_dictionary_terms", jobs.shared_dictionary_terms, Q.SHARED_DICTIONARY_TERMS_SQL),
    ("category_lines", jobs.category_lines, Q.CATEGORY_LINES_SQL),
    ("full_report", jobs.full_report, Q.FULL_REPORT_SQL),
    ("positive_top_terms", jobs.positive_top_terms, Q.POSITIVE_TOP_TERMS_SQL),
    ("vocabulary_size", jobs.vocabulary_size, Q.VOCABULARY_SIZE_SQL),
    ("dictionary_category_profile", jobs.dictionary_category_profile, Q.DICTIONARY_CATEGORY_PROFILE_SQL),
    ("category_pair_overlap", jobs.category_pair_overlap, Q.CATEGORY_PAIR_OVERLAP_SQL),
    ("frequent_terms", jobs.frequent_terms, Q.FREQUENT_TERMS_SQL),
    ("summary_term_selection", jobs.summary_term_selection, Q.SUMMARY_TERM_SELECTION_SQL),
    ("deduplicated_term_selection", jobs.deduplicated_term_selection, Q.DEDUPLICATED_TERM_SELECTION_SQL),
    ("yearly_term_selection", jobs.yearly_term_selection, Q.YEARLY_TERM_SELECTION_SQL),
    ("dictionary_drift", jobs.dictionary_drift, Q.DICTIONARY_DRIFT_SQL),
    ("rating_term_selection", jobs.rating_term_selection, Q.RATING_TERM_SELECTION_SQL),
    ("language_term_selection", jobs.language_term_selection, Q.LANGUAGE_TERM_SELECTION_SQL),
    ("source_term_selection", jobs.source_term_selection, Q.SOURCE_TERM_SELECTION_SQL),
    ("quality_term_selection", jobs.quality_term_selection, Q.QUALITY_TERM_SELECTION_SQL),
    ("count_merge", jobs.count_merge, Q.COUNT_MERGE_SQL),
    ("incremental_term_selection", jobs.incremental_term_selection, Q.INCREMENTAL_TERM_SELECTION_SQL),
    ("term_selection_from_reviews", jobs.term_selection_from_reviews, Q.TERM_SELECTION_FROM_REVIEWS_SQL),
    ("helpfulness_term_selection", jobs.helpfulness_term_selection, Q.HELPFULNESS_TERM_SELECTION_SQL),
    ("product_term_selection", jobs.product_term_selection, Q.PRODUCT_TERM_SELECTION_SQL),
]


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def con(folder):
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return c


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, con, name, job, sql):
    df = job(spark, folder)
    got = [tuple(r) for r in df.collect()]
    want = con.sql(sql).fetchall()
    ok, why = same_rows(got, want)
    assert ok, f"{name}: {why}"
