"""Writing result folders and reading quoted CSV.

Writers never overwrite: a folder that already exists makes the write
fail before anything is written, so a finished result is never replaced
by accident.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _as_text(c: Column) -> Column:
    # Doubles print in Java's round-trip form with at least one decimal
    # ('4.0', '3.25', 'NaN'); NULL prints as an empty field.
    return F.coalesce(c.cast("string"), F.lit(""))


def delimited_line(df: DataFrame, sep: str) -> Column:
    """All columns of ``df`` as one unquoted line joined by ``sep``."""
    return F.concat_ws(sep, *[_as_text(F.col(name)) for name in df.columns])


def require_new_folder(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` when ``path`` already exists."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path):
        raise FileExistsError(f"output folder already exists: {path}")


def write_delimited(df: DataFrame, path: str, sep: str = "\t") -> None:
    """Write headerless, unquoted delimited text into a new folder.

    A separator inside a value is written as is, the layout of the
    original report files.  Row order is kept: a sorted DataFrame is
    written as sorted part files.
    """
    (df.select(delimited_line(df, sep).alias("value"))
       .write.mode("errorifexists").text(path))


def quoted_value(c: Column) -> Column:
    """A value as a CSV field, quoted when it holds a comma, a quote or a line
    break, or begins or ends with white space; inner quotes are doubled."""
    text = _as_text(c)
    doubled = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(r'[,"\r\n]|\A\s|\s\z'), doubled).otherwise(text)


def write_quoted_csv(df: DataFrame, path: str) -> None:
    """Write headerless comma-separated text that reads back to the same values.

    Only values that need it are quoted (:func:`quoted_value`).  Empty
    strings are written as empty fields, so they read back as NULL.
    """
    (df.select(F.concat_ws(",", *[quoted_value(F.col(name)) for name in df.columns]).alias("value"))
       .write.mode("errorifexists").text(path))


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType,
                   header: bool = True, multi_line: bool = False) -> DataFrame:
    """Read quoted CSV into a declared schema.

    Quotes inside values are doubled (not backslash-escaped).  A value
    that does not fit its type becomes NULL and the row is kept.  By
    default one record is one line, which keeps files splittable;
    ``multi_line`` accepts line breaks inside quoted values, reading each
    file in one task.
    """
    return (spark.read.schema(schema)
            .option("header", header)
            .option("quote", '"').option("escape", '"')
            .option("multiLine", multi_line)
            .option("mode", "PERMISSIVE")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def read_delimited(spark: SparkSession, path: str, schema: T.StructType,
                   sep: str = "\t", text_column: str | None = None,
                   empty_text_is_null: bool = True) -> DataFrame:
    """Read headerless, unquoted delimited lines back into typed columns.

    Such files cannot be split naively when one text column may hold the
    separator; ``text_column`` names that column, which then takes every
    field between the fixed fields before and after it.  Empty fields
    read as NULL (text ones stay empty unless ``empty_text_is_null``);
    numbers that do not parse read as NULL.
    """
    names = [f.name for f in schema.fields]
    parts = F.split(F.col("value"), _regex_quote(sep), -1)
    n = F.size(parts)
    if text_column is None:
        cols = [F.get(parts, i) for i in range(len(names))]
    else:
        k = names.index(text_column)
        after = len(names) - k - 1
        cols = ([F.get(parts, i) for i in range(k)]
                + [F.array_join(F.slice(parts, k + 1, n - k - after), sep)]
                + [F.get(parts, n - after + i) for i in range(after)])
    typed = []
    for c, f in zip(cols, schema.fields):
        present = F.when(c != F.lit(""), c)
        if isinstance(f.dataType, T.StringType):
            typed.append((present if empty_text_is_null else c).alias(f.name))
        else:
            typed.append(present.try_cast(f.dataType).alias(f.name))
    return spark.read.option("lineSep", "\n").text(path).select(*typed)


def _regex_quote(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
