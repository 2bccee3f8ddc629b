"""Token counts of texts, kept in a cache so that no text is encoded twice.

The cache is a Parquet table of content digest, tokenizer digest and token count.  Texts are
looked up by both digests; only distinct texts that are missing get encoded, and their counts
are appended.  A run that stops midway appends nothing, and one that starts again encodes only
what is still missing.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from importlib.metadata import version

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.common import stored, text_batches

CACHE = "content binary, n_tokens long, tokenizer string"
#: Bytes of text encoded at a time.
BATCH_BYTES = 1 << 20
#: Byte-level vocabularies never join the letters on both sides of a blank.
_BREAK = re.compile(r"(?<=[A-Za-z]) (?=[A-Za-z])")


def _library(path: str) -> str:
    return "sentencepiece" if path.endswith(".model") else "tokenizers"


def tokenizer_digest(path: str) -> str:
    """Names a tokenizer: changes with its file and with the version of the library that reads it."""
    library = _library(path)
    with open(path, "rb") as file:
        return hashlib.sha256(f"{library} {version(library)}\n".encode() + file.read()).hexdigest()


def _parts(text: str) -> list[str]:
    """Cut a long text where no token can reach across."""
    parts, start = [], 0
    while len(text) - start > BATCH_BYTES and (found := _BREAK.search(text, start + BATCH_BYTES)):
        parts.append(text[start : found.start()])
        start = found.start()
    return [*parts, text[start:]]


def _counter(library: str, content: bytes) -> Callable[[list[str]], list[int]]:
    """A function from texts to token counts, without tokens for begin and end."""
    if library == "sentencepiece":
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=content)
        return lambda texts: [len(ids) for ids in processor.encode(texts, num_threads=1)]

    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
    tokenizer = Tokenizer.from_str(content.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    settings = json.loads(content)
    separable = (settings["pre_tokenizer"] or {}).get("type") == "ByteLevel" and settings["normalizer"] is None and not any(
        " " in token["content"] for token in settings["added_tokens"])

    def count(texts: list[str]) -> list[int]:
        parts = [_parts(text) if separable else [text] for text in texts]
        if all(len(p) == 1 for p in parts):
            return [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return [sum(len(tokenizer.encode(part, add_special_tokens=False)) for part in p) for p in parts]

    return count


def _content(text: Column) -> Column:
    """What is encoded: null counts as empty, and bytes that are no UTF-8 as U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def _digest() -> Column:
    return F.unhex(F.sha2(_content(F.col("text")), 256))


def cached_counts(spark: SparkSession, cache: str, tokenizer: str) -> DataFrame:
    """content and n_tokens of every text that the cache holds for a tokenizer digest."""
    try:
        rows = spark.read.schema(CACHE).parquet(cache)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], CACHE)
    # Two runs at a time may both have added a text.
    return rows.where(F.col("tokenizer") == tokenizer).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def add_missing(documents: DataFrame, path: str, cache: str) -> None:
    """Encode each distinct text that `cache` lacks once, and append the counts."""
    spark, tokenizer, library = documents.sparkSession, tokenizer_digest(path), _library(path)
    digests = documents.select(_digest().alias("content")).distinct()
    missing = stored(digests.join(cached_counts(spark, cache, tokenizer), "content", "left_anti"), "uncounted-texts")
    with open(path, "rb") as file:
        shared = spark.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(library, shared.value)
        for batch in text_batches(batches, limit=BATCH_BYTES):
            counts = count(batch.column("text").cast(pa.string()).to_pylist())
            yield pa.record_batch([batch.column("content"), pa.array(counts, pa.int64())], ["content", "n_tokens"])

    # Copies meet before the shuffle.  Where few texts are missing, Spark drops all others before it too.
    texts = documents.select(_digest().alias("content"), _content(F.col("text")).alias("text"))
    texts = texts.groupBy("content").agg(F.min("text").alias("text")).join(missing, "content", "left_semi")
    counted = texts.mapInArrow(run, "content binary, n_tokens long").withColumn("tokenizer", F.lit(tokenizer))
    counted.write.mode("append").partitionBy("tokenizer").parquet(cache)


def count_tokens(documents: DataFrame, path: str, cache: str) -> DataFrame:
    """Tokens of every text under the tokenizer file `path`, through the table of counts at `cache`.

    A .model file is read by sentencepiece, any other by tokenizers.  Nothing is cut or padded,
    no token is added, and special strings inside a text are handled as the library does by
    default.  Returns for every row of `documents` doc_id, n_bytes (UTF-8) and n_tokens.  A null
    text counts as empty; repeated rows are returned each.
    """
    add_missing(documents, path, cache)
    counts = cached_counts(documents.sparkSession, cache, tokenizer_digest(path))
    rows = documents.select("doc_id", F.octet_length(_content(F.col("text"))).cast("long").alias("n_bytes"), _digest().alias("content"))
    return rows.join(counts, "content").select("doc_id", "n_bytes", "n_tokens")
