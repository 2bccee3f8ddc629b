"""Ranked search for the words of a text, over bit-sliced signatures of the documents.

Every document has a Bloom signature of its terms, once more for each power of two that a
term's frequency reaches.  Documents of similar size stand together in a block, which stores
one bitmap for each signature bit, a bit for each document.  The bitmaps of a term's bits,
intersected, mark every document that holds it and a few others.  The weights of an item's
terms, summed over such marks, bound each document's score from above.  The documents with
the highest bounds are scored first; after that only those whose bound reaches the worst of
these scores are looked up and scored exactly.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from reelhouse.llm.common import Numbering, document_key, stored, text_batches
from reelhouse.llm.rolling import mixed

#: Signature bits for each entry, and how many of them an entry sets.
BITS = 12
PROBES = 4
#: Bytes of items that are searched for at a time.
ITEM_BYTES = 4 << 20
_SCALE = 1_000_000_000

_OTHER = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
_TABLE = bytes.maketrans(string.ascii_uppercase.encode() + _OTHER, string.ascii_lowercase.encode() + b" " * len(_OTHER))


def terms(text: bytes) -> list[bytes]:
    """Runs of digits, letters and anything beyond ASCII, A-Z lower-cased."""
    return text.translate(_TABLE).split()


@dataclass
class Index:
    """Signature blocks and document frequencies in one stored table, with the size of the collection."""

    table: DataFrame | None
    documents: int
    words: int

    def length_factor(self, n: np.ndarray) -> np.ndarray:
        return 75 + 25 * n * self.documents // self.words

    def weight(self, frequency: int) -> int:
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * frequency + 1)))


def gain(tf: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """What a term adds to a score for each unit of its weight; grows with its frequency `tf`."""
    return _SCALE * tf // (1000 * tf + 12 * factor)


def _cells(hashes: np.ndarray, level: int, width: int) -> np.ndarray:
    """The signature bits of each entry, one row for each probe."""
    salted = hashes + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)
    return np.stack([(mixed(salted, i + 1) % np.uint64(width)).astype(np.int64) for i in range(PROBES)])


def _blocks(keys: pa.Array, doc: np.ndarray, hashes: np.ndarray, tf: np.ndarray) -> Iterator[tuple]:
    """Width, keys, lengths and bitmaps of each block: documents whose signatures have the same width.

    Entries are a document's number, a term's hash and its frequency, sorted by document.
    """
    held, first = np.unique(doc, return_index=True)
    lengths = np.add.reduceat(tf, first)
    sizes = np.ceil(np.log2(BITS * np.add.reduceat(np.frexp(tf)[1], first))).astype(np.int64)  # a term has an entry for each level
    for size in np.unique(sizes):
        inside = held[sizes == size]
        bits = np.zeros((1 << size, len(inside)), bool)
        chosen = np.isin(doc, inside)
        column, entry, left = np.searchsorted(inside, doc[chosen]), hashes[chosen], tf[chosen]
        level = 0
        while len(entry):
            for cells in _cells(entry, level, 1 << size):
                bits[cells, column] = True
            level += 1
            more = left >= 1 << level
            column, entry, left = column[more], entry[more], left[more]
        yield 1 << size, keys.take(pa.array(inside)).to_pylist(), lengths[sizes == size], np.packbits(bits, axis=1, bitorder="little").tobytes()


def build_index(documents: DataFrame) -> Index:
    """Index doc_id and text of every row; documents without a term are never found and left out."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            numbering = Numbering()
            found = [numbering.of(terms(text.as_py())) for text in batch.column("text")]
            if not numbering:
                continue
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, numbering), np.uint64, len(numbering))
            doc = np.repeat(np.arange(len(found)), [len(x) for x in found])
            entry, tf = np.unique(doc << 32 | np.concatenate(found), return_counts=True)
            term = entry & 0xFFFFFFFF
            yield pa.record_batch([pa.array(list(numbering), pa.binary()), pa.array(np.bincount(term)), *(pa.nulls(len(numbering), t) for t in types)], names)
            for width, keys, lengths, bits in _blocks(batch.column("key"), entry >> 32, hashes[term], tf):
                yield pa.record_batch([
                    pa.nulls(1, pa.binary()), pa.nulls(1, pa.int64()), pa.array([width], pa.int32()),
                    pa.array([keys], types[1]), pa.array([lengths], types[2]), pa.array([bits], types[3])], names)

    names = ["term", "df", "width", "keys", "lengths", "bits"]
    types = [pa.int32(), pa.list_(pa.binary()), pa.list_(pa.int64()), pa.binary()]
    rows = documents.select(document_key().alias("key"), "text")
    table = stored(rows.mapInArrow(sign, "term binary, df long, width int, keys array<binary>, lengths array<long>, bits binary"), "search-index")
    size = table.where("width is not null").agg(
        F.sum(F.size("keys").cast("long")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    return Index(table, size[0] or 0, size[1] or 0)


class Asked:
    """Items with the weights of their terms; a term that comes twice weighs twice."""

    def __init__(self, items: list[Counter], weights: dict[bytes, int]):
        self.vocabulary = {term: i for i, term in enumerate(weights)}
        self.hashes = np.fromiter(map(xxhash.xxh64_intdigest, weights), np.uint64, len(weights))
        self.terms = [np.array([self.vocabulary[t] for t in item if t in weights], np.int64) for item in items]
        self.weights = [np.array([n * weights[t] for t, n in item.items() if t in weights], np.int64) for item in items]

    def bounds(self, index: Index, width: int, lengths: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """An upper bound on the score of each item in each document of a block."""
        out = np.zeros((len(self.terms), len(lengths)), np.int64)
        factor, level, held = index.length_factor(lengths), 0, np.arange(len(self.hashes))
        marked = np.full((len(held), bits.shape[1]), 0xFF, np.uint8)
        while len(held) and 1 << level <= lengths.max():
            # What reaches one level reaches all below.
            marked &= np.bitwise_and.reduce([bits[cells] for cells in _cells(self.hashes[held], level, width)])
            some = marked.any(axis=1)
            held, marked = held[some], marked[some]
            # A term marked here, but not on the next level, occurs fewer than 2^(level + 1) times.
            more = gain((2 << level) - 1, factor) - gain((1 << level) - 1, factor)
            place = np.full(len(self.hashes), -1)
            place[held] = np.arange(len(held))
            marks = np.unpackbits(marked, axis=1, count=len(lengths), bitorder="little")
            for i, (term, weight) in enumerate(zip(self.terms, self.weights)):
                at = place[term]
                if (at >= 0).any():
                    out[i] += (weight[at >= 0].astype(float) @ marks[at[at >= 0]]).astype(np.int64) * more
            level += 1
        return out

    def score(self, index: Index, text: bytes, items: list[int]) -> list[int]:
        """The exact score of one document for some items."""
        found = terms(text)
        factor = index.length_factor(np.int64(max(1, len(found))))
        tf = np.zeros(len(self.vocabulary), np.int64)
        held = Counter(map(self.vocabulary.get, found))
        held.pop(None, None)
        tf[list(held)] = list(held.values())
        gains = gain(tf, factor)
        return [int(self.weights[i] @ gains[self.terms[i]]) for i in items]


def _bounded(index: Index, shared: Broadcast, k: int | None, least: np.ndarray | None = None) -> DataFrame:
    """item, key and bound: the k highest of each task, or all that reach the item's score in `least`."""
    size = (index.documents, index.words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, sized = shared.value, Index(None, *size)
        best = [(np.empty(0, np.int64), []) for _ in asked.terms]
        for batch in batches:
            for width, keys, lengths, bits in zip(*batch.columns):
                width, keys, lengths = width.as_py(), keys.values, lengths.values.to_numpy()
                found = asked.bounds(sized, width, lengths, np.frombuffer(bits.as_py(), np.uint8).reshape(width, -1))
                if least is not None:
                    item, doc = np.nonzero(found >= np.maximum(1, least)[:, None])
                    yield pa.record_batch([pa.array(item, pa.int32()), keys.take(pa.array(doc)), pa.array(found[item, doc])], ["item", "key", "bound"])
                    continue
                for i, row in enumerate(found):
                    top = np.argpartition(-row, k)[:k] if len(row) > k else np.arange(len(row))
                    top = top[row[top] > 0]
                    bounds, held = np.concatenate([best[i][0], row[top]]), best[i][1] + keys.take(pa.array(top)).to_pylist()
                    order = np.argsort(-bounds)[:k]
                    best[i] = bounds[order], [held[j] for j in order]
        if least is None:
            items = [i for i, (_, held) in enumerate(best) for _ in held]
            yield pa.record_batch(
                [pa.array(items, pa.int32()), pa.array([key for _, held in best for key in held], pa.binary()),
                 pa.array([bound for bounds, _ in best for bound in bounds.tolist()], pa.int64())], ["item", "key", "bound"])

    blocks = index.table.where("width is not null").select("width", "keys", "lengths", "bits")
    return blocks.mapInArrow(run, "item int, key binary, bound long")


def _first(found: DataFrame, k: int, *order: Column) -> DataFrame:
    """Rows of each item with their rank, up to k."""
    rank = F.row_number().over(Window.partitionBy("item").orderBy(*order))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def _scored(documents: DataFrame, index: Index, shared: Broadcast, chosen: DataFrame) -> DataFrame:
    """item, doc_id and score of the chosen pairs of item and document key."""
    size = (index.documents, index.words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, sized = shared.value, Index(None, *size)
        for batch in text_batches(batches):
            items = batch.column("items")
            scores = [asked.score(sized, text.as_py(), item) for text, item in zip(batch.column("text"), items.to_pylist())]
            yield pa.record_batch(
                [items.flatten(), batch.column("doc_id").take(pc.list_parent_indices(items)), pa.array(sum(scores, []), pa.int64())],
                ["item", "doc_id", "score"])

    wanted = stored(chosen.groupBy("key").agg(F.collect_list("item").alias("items")), "search-candidates")
    texts = documents.select(document_key().alias("key"), F.col("doc_id").cast("long"), "text")
    return texts.join(wanted, "key").select("doc_id", "text", "items").mapInArrow(run, "item int, doc_id long, score long")


def search(documents: DataFrame, index: Index, items: DataFrame, k: int = 20) -> DataFrame:
    """The k documents that score highest for the terms of each item.

    `items` has item_id and text; `index` was built from `documents`, which has doc_id and text.
    Returns item_id, rank (from 1), doc_id and score.  Only scores above 0 count; equal ones go
    by doc_id, missing ids last.  Repeated documents are found each, a repeated item is answered
    once, and one whose terms nobody uses, or without text, not at all.
    """
    items = items.select("item_id", "text").where("text is not null").distinct()
    parts = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES
    results = [_search_part(documents, index, items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part), k) for part in range(parts)]
    return reduce(DataFrame.unionByName, results)


def _search_part(documents: DataFrame, index: Index, items: DataFrame, k: int) -> DataFrame:
    """Search for items of about ITEM_BYTES of text, whose terms every task gets."""
    spark = documents.sparkSession
    rows = items.collect()
    counts = [Counter(terms(row["text"].encode())) for row in rows]
    vocabulary = spark.createDataFrame([(bytearray(t),) for t in set().union(*counts)], "term binary")
    held = index.table.where("term is not null").join(vocabulary, "term").groupBy("term").agg(F.sum("df").alias("df")).collect()
    shared = spark.sparkContext.broadcast(Asked(counts, {bytes(r["term"]): index.weight(r["df"]) for r in held}))

    likely = _first(_bounded(index, shared, k), k, F.desc("bound"), F.col("key"))
    seen = _first(_scored(documents, index, shared, likely), k, F.desc("score")).where(F.col("rank") == k)
    least = np.zeros(len(rows), np.int64)
    for row in seen.collect():
        least[row["item"]] = row["score"]

    found = _scored(documents, index, shared, _bounded(index, shared, None, least)).where("score > 0")
    best = _first(found, k, F.desc("score"), F.asc_nulls_last("doc_id"))
    ids = spark.createDataFrame(
        [(i, row["item_id"]) for i, row in enumerate(rows)], StructType([StructField("item", IntegerType()), items.schema["item_id"]]))
    return best.join(ids, "item").select("item_id", "rank", "doc_id", "score")
