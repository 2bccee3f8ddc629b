"""Jobs over a folder of tables: each takes (spark, folder) and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import (
    class_model, collocations, decontamination, language, lexical_search, pieces, quality, repeated_bytes, repeated_words, simhash,
    token_counts, url_rules, vectors)
from reelhouse.llm.common import read, remainder
from reelhouse.session import scratch_path

#: action, host, path
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
#: Least probability of good quality for a text to pass.
QUALITY_BAR = 0.3
#: Tokens that fit into one training sequence.
SEQUENCE = 1024


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the address rules let in: allow or block, with the rule that decided."""
    rules = spark.createDataFrame(URL_RULES, "action string, host string, path string")
    return url_rules.judge_urls(read(spark, folder, "pages"), rules)


def text_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """How predictable each document is to a class-based model of six sevenths of all documents."""
    documents = read(spark, folder, "documents").withColumn("held_out", remainder(F.col("doc_id"), 7) == 2)
    return class_model.perplexity(documents)


def text_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document; a fifth of the documents is kept out of training."""
    documents = read(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = remainder(F.col("doc_id"), 5) == 0
    found = language.identify(documents, language.train(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "entropy", "accepted")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items concerned."""
    found = decontamination.find_contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-identical documents by SimHash."""
    found = simhash.near_duplicates(read(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the byte strings that occur more than once."""
    found = repeated_bytes.remove_repeats(read(spark, folder, "documents"))
    return found.select("document.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def quality_model(spark: SparkSession, folder: str) -> quality.QualityModel:
    """Trained on the labelled documents, a fifth of them kept out."""
    labels = read(spark, folder, "labels").where(remainder(F.col("doc_id"), 5) != 0).select("doc_id", "quality")
    return quality.train(read(spark, folder, "documents").select("doc_id", "text").join(labels, "doc_id"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that a document is of good quality."""
    scored = quality.score(read(spark, folder, "documents"), quality_model(spark, folder))
    return scored.select(
        "doc_id", (remainder(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= QUALITY_BAR).cast("int").alias("predicted"))


def text_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Each document as vocabulary pieces, and whether these decode to the same text."""
    return pieces.tokenize(read(spark, folder, "documents"))


def repeated_word_windows(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without long passages that an earlier document holds."""
    found = repeated_words.remove_repeats(read(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept", "utf-8"), 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest neighbours of every twentieth vector."""
    embeddings = read(spark, folder, "embeddings")
    return vectors.nearest(embeddings, embeddings.where("vec_id % 20 = 0"), 20)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """For each language the phrases whose words occur together far more often than apart."""
    return collocations.collocations(read(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str, cache: str | None = None, vocabulary: str = "byte_bpe_50k.json") -> DataFrame:
    """Tokens of each document, and whether they exceed one training sequence.

    `cache` names a table of counts that later runs reuse; without one, this run starts its own.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    counted = token_counts.count_tokens(read(spark, folder, "documents"), path, cache or scratch_path(spark, "token-counts"))
    return counted.withColumn("over_limit", F.col("n_tokens") > SEQUENCE)


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that match each benchmark item best by its words."""
    documents = read(spark, folder, "documents")
    return lexical_search.search(documents, lexical_search.build_index(documents), read(spark, folder, "benchmark"), 20)
