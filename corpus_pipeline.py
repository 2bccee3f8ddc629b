"""From raw documents to training tokens: filter, de-duplicate, decontaminate and encode.

Each stage takes (spark, docs, folder), where docs is what the stage before kept, and returns a
DataFrame.  All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import decontamination, pieces, quality, repeated_bytes, simhash
from reelhouse.llm.common import document_key, read, stored
from reelhouse.llm.jobs import QUALITY_BAR, quality_model

#: Bytes of the shortest passage that counts as repeated, well below what fifty words take up.
PASSAGE = 200


def drop_poor_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the quality classifier accepts."""
    return quality.passing(docs, quality_model(spark, folder), QUALITY_BAR)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near copies, the one with the smallest id; missing ids come last."""
    return simhash.without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of PASSAGE bytes or more that an earlier document holds too.

    The first copy stays, and texts without such a passage stay as they are; null texts become empty.
    """
    found = repeated_bytes.remove_repeats(docs, PASSAGE, keep_first=True)
    text = F.col("kept").cast("string")
    columns = {"text": text, "n_chars": F.length(text).cast("long")}
    return found.select(*(columns.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark.

    Rows are told apart by id and text, so a clean text stays where its id is missing or used twice.
    """
    found = decontamination.find_contamination(
        docs.select(document_key().alias("doc_id"), "text"), read(spark, folder, "benchmark"))
    return docs.join(found.where("n_hit > 0").select(F.col("doc_id").alias("hit_key")), document_key() == F.col("hit_key"), "left_anti")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Vocabulary pieces of every document, and the text that they decode to."""
    return pieces.tokenize(docs)


STAGES = [
    ("quality classifier", drop_poor_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table, each written and read again."""
    docs = read(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus")
    return docs
