"""Remove long word passages that an earlier document already holds.

A first pass counts word runs in count-min sketches, one for each task, merged by addition.
Every 50-word window has one run that represents it (its smallest hash), and that run is at
least as frequent as the window; so windows whose run is estimated to occur once are unique.
Only the others are grouped exactly in the second pass: first as stretches, rows of windows
with one run, and window by window where different stretches share a run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.common import Numbering, document_key, stored, text_batches
from reelhouse.llm.rolling import RunHashes, mixed, smallest

WINDOW = 50
#: Words in the runs that the sketch counts.
RUN = 25
#: Rows of the sketch and cells in each.  A fuller sketch lets more windows into the exact pass.
DEPTH = 3
CELLS = 1 << 25
_SLICE = 1 << 19


def _documents(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """A 64-bit hash of every word, document by document."""
    numbering = Numbering()
    found = [numbering.of(text.as_py().split()) for text in batch.column("text")]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, numbering), np.uint64, len(numbering))
    return (hashes[numbers] for numbers in found)


class Sketch:
    """Count-min sketch that stops counting at 2: all that matters is whether a run may occur again."""

    def __init__(self):
        self.cells = np.zeros((DEPTH, CELLS), np.uint8)

    def add(self, hashes: np.ndarray) -> None:
        for i, row in enumerate(self.cells):
            at, n = np.unique(mixed(hashes, i + 1) % np.uint64(CELLS), return_counts=True)
            row[at] = np.minimum(2, row[at] + np.minimum(n, 2))


def may_repeat(full: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether all cells of a hash reached 2.  `full` has a bit for each cell that did."""
    out = np.ones(len(hashes), bool)
    for i, row in enumerate(full):
        at = mixed(hashes, i + 1) % np.uint64(CELLS)
        out &= (row[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
    return out


def _representatives(runs: RunHashes) -> np.ndarray:
    """For each window the hash of the run that represents it."""
    return smallest(runs.of(RUN), WINDOW - RUN + 1)


def sketch_runs(documents: DataFrame) -> np.ndarray:
    """Which cells the representative runs of all documents fill: a bit for each, a fixed size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = Sketch()
        for batch in text_batches(batches):
            kept = [np.unique(_representatives(RunHashes(words))) for words in _documents(batch)]
            sketch.add(np.concatenate(kept))
        flat = sketch.cells.reshape(-1, _SLICE)
        for i, part in enumerate(flat):
            if part.any():
                yield pa.record_batch([pa.array([i], pa.int32()), pa.array([part.tobytes()], pa.binary())], ["part", "cells"])

    def add(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in parts:
            for i, cells in zip(batch.column("part").to_pylist(), batch.column("cells")):
                cells = np.frombuffer(cells.as_py(), np.uint8)
                total[i] = np.minimum(2, total[i] + cells) if i in total else cells
        for i, cells in total.items():
            yield pa.record_batch([pa.array([i], pa.int32()), pa.array([np.packbits(cells > 1, bitorder="little").tobytes()], pa.binary())], ["part", "cells"])

    full = np.zeros((DEPTH * CELLS // _SLICE, _SLICE // 8), np.uint8)
    schema = "part int, cells binary"
    for row in documents.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).toLocalIterator():
        full[row["part"]] = np.frombuffer(row["cells"], np.uint8)
    return full.reshape(DEPTH, CELLS // 8)


def _suspects(documents: DataFrame, full: np.ndarray) -> DataFrame:
    """Stretches of windows whose run may be repeated.

    row and doc_id, the run, where the first window starts and the one after the last would, a
    hash of all words covered (`whole`), and the hash of every window.
    """
    shared = documents.sparkSession.sparkContext.broadcast(full)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        full = shared.value
        for batch in text_batches(batches, limit=8 << 20):
            found = []
            for i, words in enumerate(_documents(batch)):
                hashes = RunHashes(words)
                runs = _representatives(hashes)
                if not len(runs):
                    continue
                first = np.flatnonzero(np.concatenate([[True], runs[1:] != runs[:-1]]))
                last = np.append(first[1:], len(runs))
                again = may_repeat(full, runs[first])
                windows = hashes.of(WINDOW)[np.repeat(again, last - first)]
                first, last = first[again], last[again]
                found.append((np.full(len(first), i), runs[first], first, last, hashes.between(first, last + WINDOW - 1), windows))
            if not found:
                continue
            rows, runs, first, last, whole, windows = (np.concatenate(column) for column in zip(*found))
            offsets = pa.array(np.concatenate([[0], np.cumsum(last - first)]), pa.int32())
            yield pa.record_batch([
                batch.column("row").take(pa.array(rows)), batch.column("doc_id").take(pa.array(rows)), pa.array(runs.view(np.int64)),
                pa.array(first, pa.int32()), pa.array(last, pa.int32()), pa.array(whole.view(np.int64)),
                pa.ListArray.from_arrays(offsets, pa.array(windows.view(np.int64)))],
                ["row", "doc_id", "run", "first", "last", "whole", "windows"])

    return documents.mapInArrow(
        find, "row binary, doc_id long, run long, first int, last int, whole long, windows array<long>")


def _repeats(suspects: DataFrame) -> DataFrame:
    """row, first and last: ranges of window starts that a document with a smaller id has too."""
    stretches = suspects.drop("windows")
    earliest = stretches.groupBy("whole").agg(F.min("doc_id").alias("earliest"))
    placed = stretches.join(earliest, "whole")
    equal = placed.where(F.col("doc_id") > F.col("earliest")).select("row", "first", "last")
    # Stretches that share a run but differ somewhere may still have windows in common; the
    # earliest document of each speaks for all with the same stretch.
    differing = stretches.groupBy("run").agg(F.min("whole").alias("a"), F.max("whole").alias("b")).where("a != b").select("run")
    unsure = placed.where(F.col("doc_id") == F.col("earliest")).join(differing, "run", "left_semi").select("row", "first")
    windows = suspects.join(unsure, ["row", "first"], "left_semi").select(
        "row", "doc_id", "first", F.posexplode("windows").alias("at", "window")
    ).select("row", "doc_id", "window", (F.col("first") + F.col("at")).alias("start"))
    shared = windows.groupBy("window").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    single = windows.join(shared.select("window", "a"), "window").where(F.col("doc_id") > F.col("a"))
    return equal.unionByName(single.select("row", F.col("start").alias("first"), (F.col("start") + 1).alias("last")))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Cut the words that lie in a 50-word window which a document with a smaller id holds too.

    Words are what white space separates.  Returns for every row of `documents` doc_id, n_words,
    n_removed and kept, the words left, joined by blanks.  Windows are judged on the input.
    Repeats within one document, and rows that share an id, keep their words.  Null, empty and
    short texts lose nothing; a null text gives an empty one.
    """
    documents = documents.select(document_key().alias("row"), F.col("doc_id").cast("long"), "text")
    suspects = stored(_suspects(documents, sketch_runs(documents)), "repeated-words")
    cuts = _repeats(suspects).groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("cuts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            out = []
            for text, spans in zip(batch.column("text"), batch.column("cuts")):
                words = text.as_py().split()
                if not spans.is_valid:
                    out.append((len(words), 0, b" ".join(words)))
                    continue
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, spans.values.field("first").to_numpy(), 1)
                np.add.at(change, spans.values.field("last").to_numpy() + WINDOW - 1, -1)
                kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
                out.append((len(words), len(words) - len(kept), b" ".join([words[i] for i in kept.tolist()])))
            n, removed, kept = zip(*out)
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"])

    return documents.join(cuts, "row", "left").select("doc_id", "text", "cuts").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept string")
