"""Reusable relational steps over the catalog and review tables."""

from shelfwise.operators.catalog import (
    one_title_per_book, books_with_language, books_above_thresholds,
    books_with_four_digit_year, decade_of_year,
)
from shelfwise.operators.lookups import (
    join_books_reviews, review_titles_with_default, books_with_min_reviews,
    mean_review_rating_by_book,
)
from shelfwise.operators.topk import top_k
from shelfwise.operators.quality import (
    missing_value_profile, duplicate_book_ids, orphan_review_books,
)
from shelfwise.operators.sampling import sample_exact_fraction, estimate_rating_histogram
from shelfwise.operators.versions import latest_review_versions, late_review_arrivals
from shelfwise.operators.activity import user_review_activity

__all__ = [
    "one_title_per_book", "books_with_language", "books_above_thresholds",
    "books_with_four_digit_year", "decade_of_year", "join_books_reviews",
    "review_titles_with_default", "books_with_min_reviews",
    "mean_review_rating_by_book", "top_k", "missing_value_profile",
    "duplicate_book_ids", "orphan_review_books", "sample_exact_fraction",
    "estimate_rating_histogram", "latest_review_versions", "late_review_arrivals",
    "user_review_activity",
]
