"""Helpers shared by the training-data jobs: tables, stored intermediates and batches of texts."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.session import scratch_path


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` below the shared checkpoint folder and read it back.

    Cuts lineage: work after this point restarts from files that every executor can read.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(text: Column) -> Column:
    """Lower-case A-Z only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def remainder(doc_id: Column, modulus: int) -> Column:
    """crc32 of the id's text modulo `modulus`: a fixed, evenly spread split of documents."""
    return F.crc32(doc_id.cast("string")) % modulus


def with_row_key(df: DataFrame) -> DataFrame:
    """Add `row`, a number that keeps rows with repeated ids apart.

    Another scan of the same table may number it differently: use it within one scan only.
    """
    return df.withColumn("row", F.monotonically_increasing_id())


def document_key() -> Column:
    """16 bytes from doc_id and text that name a document in every scan; equal rows share it."""
    parts = (F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)), F.xxhash64("text"))
    return F.unhex(F.concat(*(F.lpad(F.hex(part), 16, "0") for part in parts)))


class Numbering(dict):
    """Numbers distinct words in the order in which they first come."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))


def text_batches(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches where the texts of `column` pass `limit` bytes; the column comes as binary, nulls as empty.

    A text longer than that stands in a batch of its own.
    """
    for batch in batches:
        at = batch.schema.get_field_index(column)
        texts = pc.fill_null(batch.column(at).cast(pa.binary()), b"")
        batch = batch.set_column(at, column, texts)
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(batch):
            passed = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, passed + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
