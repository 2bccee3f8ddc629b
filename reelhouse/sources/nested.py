"""Nested documents (catalogue exports) read under a declared schema.

Vendors deliver documents as JSON lines or Parquet; either way the declared schema is
applied at the scan, so no inference pass runs over large inputs and nested column
pruning reaches the reader.  Malformed JSON records become NULL fields instead of failing
the job, and are caught by the typed loaders' quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.schemas import schema_of


def read_documents(spark: SparkSession, path: str, feed: str = "vendor_documents", fmt: str = "json") -> DataFrame:
    reader = spark.read.schema(schema_of(feed))
    if fmt == "json":
        return reader.option("mode", "PERMISSIVE").json(path)
    return reader.format(fmt).load(path)


def write_documents(df: DataFrame, path: str) -> None:
    """Write documents as JSON lines (NULL fields omitted, as vendors export them)."""
    df.write.json(path)
