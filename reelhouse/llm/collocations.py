"""Frequent phrases and how strongly their words belong together, mined from a sample first.

Phrases that are frequent in a sample of the documents are proposed.  A full pass then counts
them and their negative border: phrases that were not proposed but whose parts, without the
last and without the first word, all were.  A phrase cannot be frequent unless its parts are,
so where no phrase of the border turns out frequent, all frequent phrases are counted.
Otherwise an expansion pass counts every phrase around those found, which closes the set: any
frequent phrase not counted yet contains one of them.

Tasks look proposals up in a bit set, which may let some more phrases through but misses none.
Counts go by the words themselves, never by a hash.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.common import Numbering, stored, text_batches
from reelhouse.llm.rolling import RunHashes, mixed

#: Words in the longest phrase.
LONGEST = 4
#: One document in SAMPLE is looked at first; there a phrase needs SHARE of its expected count.
SAMPLE = 6
SHARE = 0.6
#: Bits for each proposed phrase.  A set that reaches MOST_BITS fills up and lets more phrases through.
BITS = 16
MOST_BITS = 1 << 32
_SLICE = 1 << 20
#: Bytes of text for each group of phrases that one task adds up.
PART_BYTES = 4 << 20
#: Bytes of text whose phrases a task holds at a time.
BATCH_BYTES = 4 << 20
#: Phrase starts that a task counts at a time.
_STARTS = 1 << 20

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + b"\t" + _BREAKS, string.ascii_lowercase.encode() + b" " + b"\n" * len(_BREAKS))


def _cells(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    return mixed(hashes, 1) % np.uint64(bits), mixed(hashes, 2) % np.uint64(bits)


def _holds(proposed: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bit set has both bits of each hash."""
    one, two = ((proposed[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 for at in _cells(hashes, len(proposed) * 8))
    return (one & two).astype(bool)


def _word_hashes(lang: str, words: list[bytes]) -> np.ndarray:
    """Languages keep their phrases apart by their share in every word's hash."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)) + np.uint64(xxhash.xxh64_intdigest(lang))


def _words(lang: str, texts: list[bytes]) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """The words of all texts in one row, as numbers, with the words and the hashes these stand for.

    0 stands between pieces, which no phrase crosses.
    """
    numbering = Numbering({b"\n": 0, b"": 1})
    found = []
    text, start = b"\n".join(texts).translate(_TABLE), 0
    while start < len(text):  # cut at blanks, so that a very long text never becomes one list of words
        end = text.find(b" ", start + BATCH_BYTES)
        end = len(text) if end < 0 else end
        ids = numbering.of(text[start:end].replace(b"\n", b" \n ").split(b" "))
        found.append(ids[ids != 1])
        start = end
    return np.concatenate([*found, np.zeros(LONGEST, np.int32)]), pa.array(list(numbering), pa.binary()), _word_hashes(lang, list(numbering))


def _distinct(words: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct phrase of `length` words starts first, and how often each comes."""
    key = words[starts].astype(np.int64)
    for k in range(1, length):
        if k > 1:
            key = np.unique(key, return_inverse=True)[1]
        key = key << 32 | words[starts + k]
    order = np.argsort(key)
    first = np.flatnonzero(np.diff(key[order], prepend=-1))
    return starts[order[first]], np.diff(first, append=len(order))


def _counted(words: np.ndarray, runs: RunHashes, proposed: np.ndarray | None, missed: np.ndarray | None, longest: int) -> Iterator[np.ndarray]:
    """For each length from 1 on, at which words the phrases start that this pass counts."""
    breaks = np.concatenate([[0], np.cumsum(words == 0)])
    fits = around = None
    for length in range(1, longest + 1):
        counted = breaks[length:] == breaks[:-length]
        if fits is not None:
            counted &= fits[:-1] & fits[1:]
        around = np.zeros(len(counted), bool) if around is None else around[:-1] | around[1:]
        yield counted if missed is None else counted & around
        if length == longest or proposed is None:
            fits = counted
            continue
        at = np.flatnonzero(counted)
        hashes = runs.of(length)[at]
        known = _holds(proposed, hashes)
        if missed is not None:
            around[at] |= ~known & _holds(missed, hashes)
        fits = counted & around
        fits[at] |= known


def count_phrases(documents: DataFrame, least: int, proposed: np.ndarray | None = None, missed: np.ndarray | None = None,
                  longest: int = LONGEST) -> DataFrame:
    """lang, phrase and a, its count, of phrases with `least` or more, among those whose parts are in `proposed`.

    Without `proposed` all phrases count.  With `missed`, frequent phrases that `proposed` lacks,
    only what contains one of them counts, which leaves out all that a pass without it counted.
    Otherwise the empty phrase of each language holds the number of its words.
    """
    shared = documents.sparkSession.sparkContext.broadcast((proposed, missed))
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // PART_BYTES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        proposed, missed = shared.value
        for batch in text_batches(batches, limit=BATCH_BYTES):
            langs = batch.column("lang").dictionary_encode()
            for i, lang in enumerate(langs.dictionary.to_pylist()):
                words, pool, hashes = _words(lang, batch.column("text").filter(pc.equal(langs.indices, i)).to_pylist())
                total = int(np.count_nonzero(words)) if missed is None else 0
                found = [(pa.array([b""]), np.array([total]), np.zeros(1, np.int64))] if total else []
                for start in range(0, len(words) - LONGEST, _STARTS):
                    near = words[start : start + _STARTS + LONGEST - 1]
                    runs = RunHashes(hashes[near])
                    for length, wanted in enumerate(_counted(near, runs, proposed, missed, longest), 1):
                        first, n = _distinct(near, np.flatnonzero(wanted[:_STARTS]), length)
                        phrases = pc.binary_join_element_wise(*(pool.take(pa.array(near[first + k])) for k in range(length)), b" ")
                        found.append((phrases, n, (runs.between(first, first + length) % np.uint64(parts)).astype(np.int64)))
                if found:
                    yield _packed(lang, *zip(*found))

    def add(rows: pa.Table) -> pa.Table:
        phrases = pc.split_pattern(rows["phrases"].combine_chunks(), b"\n")
        lang = rows["lang"].combine_chunks().take(pc.list_parent_indices(phrases))
        counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), np.int64)
        table = pa.table({"lang": lang, "phrase": phrases.flatten(), "a": counts}).group_by(["lang", "phrase"]).aggregate([("a", "sum")])
        table = table.filter(pc.or_(pc.greater_equal(table["a_sum"], least), pc.equal(table["phrase"], b"")))
        return pa.table({"lang": table["lang"], "phrase": table["phrase"].cast(pa.string()), "a": table["a_sum"]})

    packed = documents.mapInArrow(count, "part long, lang string, phrases binary, counts binary")
    return packed.groupBy("part").applyInArrow(add, "lang string, phrase string, a long")


def _packed(lang: str, phrases: tuple[pa.Array, ...], counts: tuple[np.ndarray, ...], parts: tuple[np.ndarray, ...]) -> pa.RecordBatch:
    """One row for each part: its phrases, one a line, and their counts."""
    part = np.concatenate(parts)
    order = np.argsort(part)
    first = np.flatnonzero(np.diff(part[order], prepend=-1))
    bounds = np.append(first, len(order)).astype(np.int32)
    lines = pa.ListArray.from_arrays(pa.array(bounds), pa.concat_arrays(phrases).take(pa.array(order)))
    numbers = pa.Array.from_buffers(
        pa.binary(), len(first), [None, pa.py_buffer(bounds * np.int32(8)), pa.py_buffer(np.concatenate(counts).astype(np.int64)[order])])
    return pa.record_batch(
        [pa.array(part[order[first]]), pa.repeat(lang, len(first)), pc.binary_join(lines, b"\n"), numbers], ["part", "lang", "phrases", "counts"])


def _parts() -> Column:
    return F.split("phrase", " ")


def _phrase_hashes(phrases: DataFrame, without: np.ndarray | None = None) -> DataFrame:
    """Hashes of phrases short enough to be part of another, except those in the set `without`."""
    shared = phrases.sparkSession.sparkContext.broadcast(without)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        without = shared.value
        for batch in batches:
            words = pc.split_pattern(batch.column("phrase").cast(pa.binary()), b" ")
            langs = np.fromiter(map(xxhash.xxh64_intdigest, batch.column("lang").to_pylist()), np.uint64, len(batch))
            sizes = pc.list_value_length(words).to_numpy()
            flat = np.fromiter(map(xxhash.xxh64_intdigest, words.flatten().to_pylist()), np.uint64, sizes.sum())
            runs, starts = RunHashes(flat + np.repeat(langs, sizes)), np.cumsum(sizes) - sizes
            hashes = np.empty(len(batch), np.uint64)
            for length in range(1, LONGEST):
                hashes[sizes == length] = runs.of(length)[starts[sizes == length]]
            if without is not None:
                hashes = hashes[~_holds(without, hashes)]
            yield pa.record_batch([pa.array(hashes.view(np.int64))], ["hash"])

    short = phrases.where((F.col("phrase") != "") & (F.size(_parts()) < LONGEST))
    return short.select("lang", "phrase").mapInArrow(run, "hash long")


def _bit_set(hashes: DataFrame, bits: int) -> np.ndarray:
    """A bit set of phrase hashes, put together slice by slice; `bits` bounds what reaches the driver."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.concatenate(_cells(batch.column("hash").to_numpy().view(np.uint64), bits))
            yield pa.record_batch([pa.array((cells // _SLICE).astype(np.int32)), pa.array((cells % _SLICE).astype(np.int32))], ["part", "cell"])

    def pack(rows: pa.Table) -> pa.Table:
        cells = np.zeros(_SLICE, np.uint8)
        cells[rows["cell"].to_numpy()] = 1
        return pa.table({"part": rows["part"][:1], "cells": pa.array([np.packbits(cells, bitorder="little").tobytes()], pa.binary())})

    out = np.zeros((bits // _SLICE, _SLICE // 8), np.uint8)
    cells = hashes.mapInArrow(place, "part int, cell int").distinct()
    for row in cells.groupBy("part").applyInArrow(pack, "part int, cells binary").toLocalIterator():
        out[row["part"]] = np.frombuffer(row["cells"], np.uint8)
    return out.reshape(-1)


def frequent_phrases(documents: DataFrame, least: int) -> DataFrame:
    """lang, phrase and a, its count, of all phrases of up to LONGEST words that occur `least` times or more.

    The empty phrase of a language holds the number of its words, whatever that is.
    """
    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    documents = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), text.alias("text"))
    sample = documents.where(F.pmod(F.xxhash64("text"), F.lit(SAMPLE)) == 0)
    # Stored first: in one stage, counting and hashing would each hold a Python worker for every core.
    likely = stored(count_phrases(sample, max(2, round(least / SAMPLE * SHARE)), longest=LONGEST - 1), "likely-phrases")
    hashes = stored(_phrase_hashes(likely), "proposed-phrases")
    bits = min(MOST_BITS, max(_SLICE, 1 << (BITS * hashes.count()).bit_length()))
    proposed = _bit_set(hashes, bits)
    found = stored(count_phrases(documents, least, proposed), "frequent-phrases")
    missed = stored(_phrase_hashes(found, proposed), "missed-phrases")
    if missed.isEmpty():
        return found
    around = count_phrases(documents, least, proposed, _bit_set(missed, bits))
    return found.unionByName(stored(around, "frequent-phrases"))


def _exact(number: str) -> Column:
    return F.col(number).cast("decimal(20,0)")


def collocations(documents: DataFrame, least: int = 30, covered: int = 80, most: int = 2000) -> DataFrame:
    """The phrases of 2 to 4 words whose words belong together most, of those that occur `least` times, for each language.

    `documents` has text and lang (null: "und").  Phrases lie within pieces between punctuation
    or line ends, and A-Z count as lower-case.  A phrase scores its count against the counts of
    two parts, 2,000,000 a / (l + r) rounded down, at the cut where that is lowest.  Phrases
    drop out where a longer frequent one makes up `covered` percent of their occurrences or more.
    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score, for the first
    `most` of each language.  Repeated rows count each time; null and empty texts add nothing.
    """
    counts = frequent_phrases(documents, least)
    phrases = counts.where(F.col("phrase").contains(" ")).withColumn("parts", _parts())
    size = F.size("parts")
    part = lambda start, length: F.array_join(F.slice("parts", start, length), " ")

    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda k: F.transform(
        F.sequence(F.lit(1), size - k + 1), lambda i: part(i, k))))
    longer = phrases.where(size > 2).select("lang", F.explode(inner).alias("phrase"), "a")
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longest"))
    own = phrases.join(longer, ["lang", "phrase"], "left").where(
        F.col("longest").isNull() | (_exact("longest") * 100 < _exact("a") * covered))

    cut = own.select("lang", "phrase", "a", F.explode(F.transform(
        F.sequence(F.lit(1), size - 1), lambda k: F.struct(k.alias("k"), part(F.lit(1), k).alias("left"), part(k + 1, size - k).alias("right")))).alias("cut"))
    cut = cut.select("lang", "phrase", "a", "cut.*")
    for side, name in (("left", "l"), ("right", "r")):
        cut = cut.join(counts.select("lang", F.col("phrase").alias(side), F.col("a").alias(name)), ["lang", side])
    score = F.expr("cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r)")
    lowest = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = lowest.select("lang", "phrase", "a", "cut.*").withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most)
    words = counts.where("phrase = ''").select("lang", F.col("a").alias("n"))
    return ranked.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
