"""Comma-separated exports: writing and reading text that survives a round trip.

Values may hold commas, quotes, tabs and line breaks, so fields are quoted where needed
with doubled quotes, records may span lines (`multiLine`), white space is never trimmed,
NULL is written as an unquoted empty field and empty text as a quoted one.  Multi-line
files cannot be split by the reader, so exports are written as many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
}


#: Rows in one file, which a single task reads.
FILE_ROWS = 200_000


def write_csv(df: DataFrame, path: str, file_rows: int = FILE_ROWS) -> None:
    """Write to `path`, which must not exist yet, in files of at most `file_rows` rows."""
    df.write.options(**_OPTIONS, quoteAll="false", maxRecordsPerFile=file_rows).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str, multi_line: bool = True) -> DataFrame:
    """Read comma-separated text with a header under a declared schema (no inference pass)."""
    # An unquoted empty field reads as NULL whatever nullValue is; a NUL marker keeps quoted
    # empty text from matching it, so only a field holding exactly one NUL character could
    # be misread.
    opts = dict(_OPTIONS, nullValue="\u0000", emptyValue="", multiLine=str(multi_line).lower(), mode="FAILFAST")
    return spark.read.schema(schema).options(**opts).csv(path)
