"""Starting file streams over export folders and running them until they have caught up."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.schemas import schema_of


def feed_stream(spark: SparkSession, path: str, feed: str, tenant: str | None = None,
                max_files_per_trigger: int = 1000) -> DataFrame:
    """A stream of one feed's export files under its declared schema.

    `path` is a folder that receives export files (or a glob of them); a backlog is taken in
    micro-batches of `max_files_per_trigger` files.  With `tenant`, other tenants' rows are left out.
    """
    rows = spark.readStream.schema(schema_of(feed)).option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)
    return rows if tenant is None else rows.where(F.col("brandid") == F.lit(tenant))


def feed_path_glob(folder: str, feed: str) -> str:
    """Glob matching a feed stored as `<folder>/<feed>.parquet`, as a file or a folder of files."""
    return f"{folder.rstrip('/')}/{feed}.parquet*"


def run_until_caught_up(stream: DataFrame, output_mode: str, sink: Callable[[DataFrame, int], None],
                        checkpoint: str, name: str | None = None) -> None:
    """Process everything available now in micro-batches, then stop (restartable from `checkpoint`)."""
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    writer.start().awaitTermination()
