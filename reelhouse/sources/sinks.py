"""Warehouse tables as plain Parquet folders, partitioned by tenant and day.

Any reader of partitioned Parquet understands them.  A run overwrites the partitions it has
rows for, as Spark does it: they are written aside and swapped in at the end.  Partitions that
it should replace but has no rows for are emptied afterwards.  A run that stops midway and
starts again with the same parameters ends with the same table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PARTITION_COLUMNS = ("brandid", "daydate")


def read_table(spark: SparkSession, table: str, schema: StructType | str) -> DataFrame:
    """The rows stored at `table`; none where nothing has been stored yet."""
    try:
        return spark.read.schema(schema).parquet(table)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def overwrite_partitions(rows: DataFrame, table: str, *partition_columns: str, grouped: bool = False) -> None:
    """Replace exactly the partitions that `rows` has rows for.

    A `rebalance` before the write keeps file sizes even when one partition holds most rows.
    Rows that come as the partitions' own files hold them are `grouped` and need none.
    """
    rows = rows if grouped else rows.hint("rebalance", *partition_columns)
    rows.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy(*partition_columns).parquet(table)


def empty_partitions(spark: SparkSession, table: str, partitions: Sequence[tuple[str | None, int | None]]) -> None:
    """Overwrite partitions of tenant and day with no rows."""
    if not partitions:
        return
    name = f"emptied_{uuid.uuid4().hex}"
    nothing = spark.createDataFrame([], "none int")
    # Days are text here, as Spark cannot name a missing one of another type.
    spark.sql(f"CREATE TABLE {name} (none int, brandid string, daydate string) USING parquet "
              f"PARTITIONED BY (brandid, daydate) LOCATION {{place}}", place=table)
    for partition in partitions:
        named = {c: str(v) for c, v in zip(PARTITION_COLUMNS, partition) if v is not None}
        spec = ", ".join(f"{c} = {{{c}}}" if c in named else f"{c} = NULL" for c in PARTITION_COLUMNS)
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({spec}) SELECT * FROM {{nothing}}", nothing=nothing, **named)
    spark.sql(f"DROP TABLE {name}")  # the definition only; the folder is no property of it


def _files(rows: DataFrame) -> set[tuple[str | None, int | None, str]]:
    """Partition and name of every file that holds rows; reads no column."""
    return set(map(tuple, rows.select(*PARTITION_COLUMNS, "_metadata.file_name").distinct().collect()))


def _covered(tenant: str | None, first_day: int | None, last_day: int | None) -> Column:
    covered = F.lit(True) if tenant is None else F.col("brandid") == F.lit(tenant)
    if first_day is not None:
        covered &= F.col("daydate") >= first_day
    return covered if last_day is None else covered & (F.col("daydate") <= last_day)


def replace_rows(rows: DataFrame, table: str, tenant: str | None = None,
                 first_day: int | None = None, last_day: int | None = None) -> DataFrame:
    """Store `rows` in place of the table's rows of `tenant` (None: all) from first_day to last_day (None: all days).

    Rows outside that range are left out, and all other partitions keep their files.  Returns
    the stored table.  Runs on one table must follow one another.
    """
    spark, covered = rows.sparkSession, _covered(tenant, first_day, last_day)
    stored = lambda: read_table(spark, table, rows.schema)
    old = stored()
    before = _files(old.where(covered)) if old.inputFiles() else set()
    overwrite_partitions(rows.where(covered), table, *PARTITION_COLUMNS)
    if before:
        left = before & _files(stored().where(covered))
        empty_partitions(spark, table, sorted({(brand, day) for brand, day, _ in left}, key=repr))
    return stored()


def partition_manifest(table: DataFrame) -> DataFrame:
    """Row counts per (brandid, daydate) partition of a stored table, NULL partitions included."""
    return table.groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("rows"))
