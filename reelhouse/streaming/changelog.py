"""A keyed change log: the sink of update-mode streams, and its current view.

Every micro-batch writes the new values of the keys it changed into its own `batch_id`
partition (replacing that partition, so a retried batch is written once).  The current
table takes, per key, the rows of the greatest batch id.  Keys may hold NULLs; they are
grouped as equal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from reelhouse.sources.sinks import read_table


class ChangeLog:
    def __init__(self, path: str, keys: Sequence[str], schema: StructType):
        """`schema` is that of the rows written; a log without any files is an empty table."""
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = StructType([StructField(f.name, f.dataType) for f in schema])

    def read(self, spark: SparkSession) -> DataFrame:
        """Every row written, with its batch_id."""
        return read_table(spark, self.path, StructType([*self.schema, StructField("batch_id", LongType())]))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.path)
        )

    def current(self, spark: SparkSession) -> DataFrame:
        """For each key the rows of the latest batch that wrote it."""
        w = Window.partitionBy(*self.keys).orderBy(F.col("batch_id").desc())
        return self.read(spark).withColumn("__rn", F.rank().over(w)).where(F.col("__rn") == 1).drop("__rn", "batch_id")


class AppendLog:
    """Append-only rows per micro-batch, each batch replacing only its own partition."""

    def __init__(self, path: str, schema: StructType):
        self._log = ChangeLog(path, [], schema)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._log.write_batch(batch, batch_id)

    def rows(self, spark: SparkSession) -> DataFrame:
        return self._log.read(spark).drop("batch_id")
