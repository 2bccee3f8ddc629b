"""Scans of raw feeds.

A feed lives at `<folder>/<name>.<format>` (a file or a directory of part files) and is read
under its declared schema.  Parquet, comma-separated text and JSON lines are understood; in a
folder of comma-separated exports the nested feeds are JSON.  A tenant filter on the bare
`brandid` column reaches the Parquet scan as a pushed filter, and as a partition filter when
the feed is partitioned by brandid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.schemas import schema_of
from reelhouse.sources.csv import read_csv

NESTED_FEEDS = ("catalogue_assets", "vendor_documents")


def feed_path(folder: str, name: str, export_format: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{name}.{export_format}"


def read_feed(spark: SparkSession, folder: str, name: str, tenant: str | None = None,
              export_format: str = "parquet", multi_line: bool = False) -> DataFrame:
    """One raw feed under its declared schema, optionally restricted to a tenant.

    `multi_line` allows line breaks inside comma-separated values; such files cannot be split
    among tasks.  JSON always has one document on each line.
    """
    if export_format == "csv" and name in NESTED_FEEDS:
        export_format = "json"
    path, schema = feed_path(folder, name, export_format), schema_of(name)
    if export_format == "csv":
        df = read_csv(spark, path, schema, multi_line)
    elif export_format == "json":
        df = spark.read.schema(schema).json(path, mode="FAILFAST")
    elif export_format == "parquet":
        df = spark.read.schema(schema).parquet(path)
    else:
        raise ValueError(f"unknown export format {export_format!r}")
    return for_tenant(df, tenant)


def for_tenant(df: DataFrame, tenant: str | None) -> DataFrame:
    """Rows of one tenant (exact brandid match); all rows when tenant is None."""
    return df if tenant is None else df.where(F.col("brandid") == F.lit(tenant))


class Feeds:
    """Lazy access to the raw feeds of one export folder for one run."""

    def __init__(self, spark: SparkSession, folder: str, tenant: str | None = None,
                 export_format: str = "parquet", multi_line: bool = False):
        self.spark = spark
        self.folder = folder
        self.tenant = tenant
        self.export_format = export_format
        self.multi_line = multi_line

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_feed(self.spark, self.folder, name, self.tenant, self.export_format, self.multi_line)
