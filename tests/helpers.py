"""Shared helpers of the tests: DuckDB over the stored tables, row normalising."""

import math
import os

import duckdb

TABLES = ["books", "reviews", "book_lines", "review_lines"]


def duck(sf_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm_value(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    return v


def norm_rows(rows):
    return sorted((tuple(norm_value(v) for v in r) for r in rows), key=repr)


def lines_frame(spark, text: str, source_file: str = "export.csv"):
    """Line table ``(source_file, line_no, line)`` from a block of text."""
    rows = [(source_file, i + 1, line) for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, line string")
