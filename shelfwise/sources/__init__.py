"""Reading export files and writing result files."""

from shelfwise.sources.lines import (
    read_export_lines, read_export_text, drop_header_lines, split_lines,
    count_fields, typed_load, load_books_lines, load_reviews_lines,
)
from shelfwise.sources.files import (
    write_delimited, write_quoted_csv, read_csv_typed, require_new_folder,
    delimited_line,
)

__all__ = [
    "read_export_lines", "read_export_text", "drop_header_lines",
    "split_lines", "count_fields", "typed_load", "load_books_lines",
    "load_reviews_lines", "write_delimited", "write_quoted_csv",
    "read_csv_typed", "require_new_folder", "delimited_line",
]
