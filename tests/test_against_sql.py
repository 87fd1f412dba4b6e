"""Every query with a SQL statement of its result, compared with DuckDB.

Each query runs on the stored tables of the sf0.01 folder through its
function of (session, folder); the statement runs in DuckDB over the
same Parquet files.  Rows are compared as multisets, and ordered
results are also compared in order.
"""

import pytest

from shelfwise.operators import activity, catalog, history, lookups, quality, readers, similar, versions, words
from shelfwise.plans import catalog_history, checks, line_reports, reports, tables
from shelfwise.sources import lines
from tests.helpers import duck, norm_rows, norm_value

CASES = [
    ("missing_value_profile", tables.missing_value_profile, quality.MISSING_VALUE_PROFILE_SQL),
    ("duplicate_book_ids", tables.duplicate_book_ids, quality.DUPLICATE_BOOK_IDS_SQL),
    ("orphan_review_books", tables.orphan_review_books, quality.ORPHAN_REVIEW_BOOKS_SQL),
    ("histogram_cross_check", tables.histogram_cross_check, checks.HISTOGRAM_CROSS_CHECK_SQL),
    ("join_cross_check", tables.join_cross_check, checks.JOIN_CROSS_CHECK_SQL),
    ("year_decade_rollup_check", tables.year_decade_rollup_check,
     checks.YEAR_DECADE_ROLLUP_CHECK_SQL),
    ("rejected_line_counts", tables.rejected_line_counts, line_reports.REJECTED_LINE_COUNTS_SQL),
    ("load_books_csv", tables.load_books_csv, lines.LOAD_BOOKS_CSV_SQL),
    ("load_reviews_csv", tables.load_reviews_csv, lines.LOAD_REVIEWS_CSV_SQL),
    ("split_book_lines", tables.split_book_lines, line_reports.SPLIT_BOOK_LINES_SQL),
    ("split_review_lines", tables.split_review_lines, line_reports.SPLIT_REVIEW_LINES_SQL),
    ("drop_header_lines", tables.drop_header_lines, line_reports.DROP_HEADER_LINES_SQL),
    ("filter_min_fields", tables.filter_min_fields, line_reports.FILTER_MIN_FIELDS_SQL),
    ("tag_book_and_review_lines", tables.tag_book_and_review_lines,
     line_reports.TAG_BOOK_AND_REVIEW_LINES_SQL),
    ("books_with_language", tables.books_with_language, catalog.BOOKS_WITH_LANGUAGE_SQL),
    ("books_with_four_digit_year", tables.books_with_four_digit_year,
     catalog.BOOKS_WITH_FOUR_DIGIT_YEAR_SQL),
    ("books_above_thresholds", tables.books_above_thresholds, catalog.BOOKS_ABOVE_THRESHOLDS_SQL),
    ("parse_catalog_ratings", tables.parse_catalog_ratings, line_reports.PARSE_CATALOG_RATINGS_SQL),
    ("decade_of_year", tables.decade_of_year, catalog.DECADE_OF_YEAR_SQL),
    ("mean_review_rating_by_book", tables.mean_review_rating_by_book,
     lookups.MEAN_REVIEW_RATING_BY_BOOK_SQL),
    ("join_books_reviews", tables.join_books_reviews, lookups.JOIN_BOOKS_REVIEWS_SQL),
    ("review_titles_with_default", tables.review_titles_with_default,
     lookups.REVIEW_TITLES_WITH_DEFAULT_SQL),
    ("books_with_min_reviews", tables.books_with_min_reviews, lookups.BOOKS_WITH_MIN_REVIEWS_SQL),
    ("one_title_per_book", tables.one_title_per_book, catalog.ONE_TITLE_PER_BOOK_SQL),
    ("rating_label_histogram", tables.rating_label_histogram, reports.RATING_LABEL_HISTOGRAM_SQL),
    ("avg_rating_by_year", tables.avg_rating_by_year, reports.AVG_RATING_BY_YEAR_SQL),
    ("book_review_stats", tables.book_review_stats, reports.BOOK_REVIEW_STATS_SQL),
    ("books_by_language", tables.books_by_language, reports.BOOKS_BY_LANGUAGE_SQL),
    ("popular_highly_rated_books", tables.popular_highly_rated_books,
     reports.POPULAR_HIGHLY_RATED_BOOKS_SQL),
    ("rating_histogram", tables.rating_histogram, reports.RATING_HISTOGRAM_SQL),
    ("top_reviewed_books", tables.top_reviewed_books, reports.TOP_REVIEWED_BOOKS_SQL),
    ("avg_rating_by_decade", tables.avg_rating_by_decade, reports.AVG_RATING_BY_DECADE_SQL),
    ("latest_review_versions", tables.latest_review_versions,
     versions.LATEST_REVIEW_VERSIONS_SQL),
    ("user_review_activity", tables.user_review_activity, activity.USER_REVIEW_ACTIVITY_SQL),
    ("similar_books", tables.similar_books, similar.SIMILAR_BOOKS_SQL),
    ("book_recommendations", tables.book_recommendations, similar.BOOK_RECOMMENDATIONS_SQL),
    ("author_readership", tables.author_readership, readers.AUTHOR_READERSHIP_SQL),
    ("reader_retention", tables.reader_retention, readers.READER_RETENTION_SQL),
    ("reader_year_in_books", tables.reader_year_in_books, readers.READER_YEAR_IN_BOOKS_SQL),
    ("series_read_through", tables.series_read_through, readers.SERIES_READ_THROUGH_SQL),
    ("praise_and_complaint_words", tables.praise_and_complaint_words, words.PRAISE_AND_COMPLAINT_WORDS_SQL),
    ("reviews_as_of", tables.reviews_as_of, history.REVIEWS_AS_OF_SQL),
    ("rating_bursts", tables.rating_bursts, history.RATING_BURSTS_SQL),
    ("catalog_entry_history", tables.catalog_entry_history, catalog_history.CATALOG_HISTORY_SQL),
    ("review_date_anomalies", tables.review_date_anomalies, versions.REVIEW_DATE_ANOMALIES_SQL),
]

ORDERED = {"user_review_activity", "review_date_anomalies", "rating_label_histogram", "avg_rating_by_year", "book_review_stats",
           "books_by_language", "popular_highly_rated_books", "rating_histogram",
           "top_reviewed_books", "avg_rating_by_decade", "year_decade_rollup_check"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    import os
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, folder, name, query, sql):
    df = query(spark, folder)
    got = [tuple(r) for r in df.collect()]
    want = duck(folder).execute(sql).fetchall()
    assert norm_rows(got) == norm_rows(want)
    if name in ORDERED:
        assert [tuple(norm_value(v) for v in r) for r in got] == \
               [tuple(norm_value(v) for v in r) for r in want]
    assert len(df.columns) == len(duck(folder).execute(sql).description)
