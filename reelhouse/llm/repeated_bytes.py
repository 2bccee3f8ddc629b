"""Remove long byte strings that occur more than once anywhere, found with suffix arrays.

Equal windows hold the same runs of a quarter their length, and the smallest hash of these is
the window's key.  Stretches of text whose key occurs once are unique; the others are brought
together by key, and a suffix array over each bundle of keys shows which windows repeat.
Keys that too many stretches share for one array have their windows grouped by Spark instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.llm.common import document_key, stored, text_batches
from reelhouse.llm.rolling import RunHashes, mixed, smallest
from reelhouse.llm.suffix_array import common_prefixes, suffix_array

WINDOW = 400
#: Longest row of windows in one stretch.
STRETCH = 512
#: Keys with more stretches than this are grouped by window.
CROWDED = 4000
#: Text sorted in one suffix array, unless a single key holds more.
BUNDLE = 2 << 20
_VALUES = mixed(np.arange(256, dtype=np.uint64), 5)


def _hashes(text: bytes) -> RunHashes:
    return RunHashes(_VALUES[np.frombuffer(text, np.uint8)])


def stretches(text: bytes, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows of windows with one key: the keys, where each row starts, its windows, and its weight.

    The weight is 2 where windows of the row may equal each other, as in a word said over and
    over: the key's run leaves the window on the left, yet the next window holds it again.
    """
    runs = _hashes(text).of(window // 4)
    keys = smallest(runs, window - window // 4 + 1)
    if not len(keys):
        nothing = np.empty(0, np.int32)
        return keys, nothing, nothing, nothing
    change = np.concatenate([[True], keys[1:] != keys[:-1]])
    starts = np.flatnonzero(change)
    again = np.append((runs[: len(keys) - 1] == keys[:-1]) & ~change[1:], False)
    weights = 1 + np.maximum.reduceat(again, starts)
    counts = np.diff(np.append(starts, len(keys)))
    pieces = -(-counts // STRETCH)
    within = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    counts = np.minimum(np.repeat(counts, pieces) - within * STRETCH, STRETCH)
    starts = np.repeat(starts, pieces) + within * STRETCH
    return keys[starts], starts.astype(np.int32), counts.astype(np.int32), np.repeat(weights, pieces).astype(np.int32)


def _keyed(documents: DataFrame, window: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            found = [stretches(text.as_py(), window) for text in batch.column("text")]
            offsets = pa.array(np.concatenate([[0], np.cumsum([len(x[0]) for x in found])]), pa.int32())
            keys, *others = (np.concatenate(column) for column in zip(*found))
            yield pa.record_batch(
                [batch.column("row"), batch.column("digest"), *(pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (keys.view(np.int64), *others))],
                ["row", "digest", "keys", "starts", "counts", "weights"])

    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return documents.select("row", "text", F.unhex(digest).alias("digest")).mapInArrow(
        find, "row binary, digest binary, keys array<long>, starts array<int>, counts array<int>, weights array<int>")


def repeated_windows(stretch_texts: list[bytes], counts: np.ndarray, window: int = WINDOW,
                     owners: np.ndarray | None = None) -> list[np.ndarray]:
    """For each text, which of its first `counts` windows occur as such windows elsewhere in the list.

    With `owners`, a number for each text, only those that a text with a smaller number holds.
    """
    sizes = np.fromiter(map(len, stretch_texts), np.int64)
    ends = np.cumsum(sizes + 1)
    starts = ends - sizes - 1
    text = np.zeros(ends[-1], np.int64)
    for at, part in zip(starts, stretch_texts):
        text[at : at + len(part)] = np.frombuffer(part, np.uint8)
        text[at : at + len(part)] += 1
    judged = np.zeros(len(text) + 1, np.int64)
    np.add.at(judged, starts, 1)
    np.add.at(judged, starts + counts, -1)
    judged = np.cumsum(judged[:-1]) > 0
    order = suffix_array(text, window)
    group = np.cumsum(common_prefixes(text, order, window + STRETCH) < window)
    group, order = group[judged[order]], order[judged[order]]
    found = np.zeros(len(text), bool)
    if owners is None:
        found[order[np.bincount(group)[group] > 1]] = True
    else:
        owner = np.repeat(owners, sizes + 1)[order]
        first = np.full(group.max(initial=-1) + 1, len(owners))
        np.minimum.at(first, group, owner)
        found[order[first[group] < owner]] = True
    return [found[at : at + n] for at, n in zip(starts, counts)]


class _Bundle:
    """Stretches of some keys, equal ones once, until they are sorted together."""

    def __init__(self, window: int, keep_first: bool):
        self.window, self.keep_first = window, keep_first
        self.texts: dict[tuple[int, bytes], list[tuple[bytes, int]]] = {}
        self.size = 0

    def add(self, key: int, members: list[tuple[bytes, int, bytes]]) -> None:
        for row, start, text in members:
            places = self.texts.setdefault((key, text), [])
            self.size += 0 if places else len(text)
            places.append((row, start))

    def spans(self) -> Iterator[tuple[bytes, int, int]]:
        """row, start and end of the starts of windows to cut."""
        if self.keep_first:
            yield from self._later_spans()
            return
        by_key: dict[int, int] = {}
        for key, _ in self.texts:
            by_key[key] = by_key.get(key, 0) + 1
        unsure = [k for k, places in self.texts.items() if by_key[k[0]] > 1 or len(places) == 1]
        if any(len(self.texts[k]) == 1 for k in unsure):
            counts = np.array([len(text) - self.window + 1 for _, text in unsure])
            for k, found in zip(unsure, repeated_windows([text for _, text in unsure], counts, self.window)):
                if len(places := self.texts[k]) == 1:
                    yield from _runs(found, *places[0])
        for (_, text), places in self.texts.items():
            if len(places) > 1:
                yield from ((row, start, start + len(text) - self.window + 1) for row, start in places)

    def _later_spans(self) -> Iterator[tuple[bytes, int, int]]:
        """The same where each window stays in the first row that holds it."""
        if not self.texts:
            return
        first = [min(places)[0] for places in self.texts.values()]
        numbers = {row: i for i, row in enumerate(sorted(set(first)))}
        texts = [text for _, text in self.texts]
        counts = np.array([len(text) - self.window + 1 for text in texts])
        found = repeated_windows(texts, counts, self.window, np.array([numbers[row] for row in first]))
        for places, owner, count, windows in zip(self.texts.values(), first, counts.tolist(), found):
            for row, start in places:
                yield from _runs(windows, row, start) if row == owner else [(row, start, start + count)]


def _runs(found: np.ndarray, row: bytes, start: int) -> Iterator[tuple[bytes, int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], found.view(np.int8), [0]])))
    return ((row, start + int(a), start + int(b)) for a, b in edges.reshape(-1, 2))


def _spans_by_suffixes(texts: DataFrame, window: int, keep_first: bool) -> DataFrame:
    """row, first and last: ranges of starts of windows to cut among stretches (row, key, start, text)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, members, current = _Bundle(window, keep_first), [], None

        def out(bundle: _Bundle) -> pa.RecordBatch:
            spans = list(bundle.spans())
            return pa.record_batch([pa.array([s[i] for s in spans], kind) for i, kind in enumerate((pa.binary(), pa.int32(), pa.int32()))], ["row", "first", "last"])

        for batch in batches:
            for row, key, start, text in zip(*(column.to_pylist() for column in batch.columns)):
                if key != current:
                    bundle.add(current, members)
                    members, current = [], key
                    if bundle.size > BUNDLE:
                        yield out(bundle)
                        bundle = _Bundle(window, keep_first)
                members.append((row, start, text))
        bundle.add(current, members)
        yield out(bundle)

    sorted_texts = texts.select("row", "key", "start", "text").repartition("key").sortWithinPartitions("key")
    return sorted_texts.mapInArrow(find, "row binary, first int, last int")


def _spans_by_window(texts: DataFrame, window: int, keep_first: bool) -> DataFrame:
    """The same for crowded keys, by grouping the hash of every window."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, start, text in zip(*(column.to_pylist() for column in batch.columns)):
                hashes = _hashes(text).of(window).view(np.int64)
                yield pa.record_batch([pa.array([row] * len(hashes), pa.binary()), pa.array(np.arange(start, start + len(hashes), dtype=np.int32)), pa.array(hashes)], ["row", "first", "window"])

    every = texts.select("row", "start", "text").mapInArrow(windows, "row binary, first int, window long")
    often = every.groupBy("window").agg(F.count(F.lit(1)).alias("times"), F.min("row").alias("keeper")).where("times > 1")
    found = every.join(often, "window").where(F.col("row") > F.col("keeper") if keep_first else F.lit(True))
    return found.select("row", "first", (F.col("first") + 1).alias("last"))


def _whole_characters(text: bytes, gone: np.ndarray) -> np.ndarray:
    """Widen what is cut to whole UTF-8 characters."""
    if not len(text):
        return gone
    inside = np.frombuffer(text, np.uint8) & 0xC0 == 0x80
    inside[0] = False
    character = np.cumsum(~inside) - 1
    return np.logical_or.reduceat(gone, np.flatnonzero(~inside))[character]


def remove_repeats(documents: DataFrame, window: int = WINDOW, keep_first: bool = False) -> DataFrame:
    """Cut every byte that a string of `window` bytes covers which also starts anywhere else.

    Texts are taken as UTF-8 bytes; strings never cross documents, overlapping ones count, and
    all are judged on the input.  Returns for every row of `documents`: document (its columns
    other than text), n_bytes, n_removed, n_spans (rows of removed bytes) and kept, the bytes
    left.  Null and empty texts are empty; texts shorter than a window lose nothing; of repeated
    long texts every copy is cut whole.

    With `keep_first`, strings stay in the document with the smallest id that holds them (missing
    ids come last, ties go by a hash of the text), repeats within it included, and cuts never
    split a character.
    """
    others = F.struct(*(F.col(f"`{c}`") for c in documents.columns if c != "text"))
    documents = documents.select(document_key().alias("row"), "text", others.alias("document"))
    keyed = stored(_keyed(documents, window), "repeated-bytes")
    # Equal texts are cut whole; one of them stands for all when others are compared with it.
    copies = keyed.where(F.size("keys") > 0).groupBy("digest").agg(F.min("row").alias("keeper"), F.count(F.lit(1)).alias("copies"))
    long = keyed.where(F.size("keys") > 0).join(copies, "digest").select("row", "keys", "starts", "counts", "weights", "keeper", "copies")
    whole = long.where(F.col("row") != F.col("keeper") if keep_first else F.col("copies") > 1).select("row", F.lit(0).alias("first"), F.lit(-1).alias("last"))
    each = long.where("row = keeper").dropDuplicates(["row"]).select(
        "row", F.explode(F.arrays_zip(F.col("keys").alias("key"), F.col("starts").alias("start"), F.col("counts").alias("n"), "weights")).alias("s")
    ).select("row", "s.*")
    shared = each.groupBy("key").agg(F.sum("weights").alias("times")).where("times > 1")
    wanted = each.join(shared, "key").groupBy("row").agg(F.collect_list(F.struct("key", "start", "n", "times")).alias("wanted"))

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, limit=4 << 20):
            rows = [
                (row, w["key"], w["start"], text[w["start"] : w["start"] + w["n"] + window - 1], w["times"] > CROWDED)
                for row, text, found in zip(*(batch.column(c).to_pylist() for c in ("row", "text", "wanted"))) for w in found]
            kinds = (pa.binary(), pa.int64(), pa.int32(), pa.binary(), pa.bool_())
            yield pa.record_batch([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], ["row", "key", "start", "text", "crowded"])

    texts = stored(
        documents.select("row", "text").join(wanted, "row").select("row", "text", "wanted")
        .mapInArrow(take, "row binary, key long, start int, text binary, crowded boolean"),
        "repeated-stretches")
    spans = _spans_by_suffixes(texts.where("not crowded"), window, keep_first)
    if not texts.where("crowded").isEmpty():
        spans = spans.unionByName(_spans_by_window(texts.where("crowded"), window, keep_first))
    cuts = spans.unionByName(whole).groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("cuts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            out = []
            for text, spans in zip(batch.column("text"), batch.column("cuts")):
                text = text.as_py()
                if not spans.is_valid:
                    out.append((len(text), 0, 0, text))
                    continue
                first, last = (spans.values.field(i).to_numpy().astype(np.int64) for i in (0, 1))
                last = np.where(last < 0, len(text) - window + 1, last)
                change = np.zeros(len(text) + 1, np.int64)
                np.add.at(change, first, 1)
                np.add.at(change, last + window - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                gone = _whole_characters(text, gone) if keep_first else gone
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                out.append((len(text), int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()), kept))
            n, removed, rows, kept = zip(*out)
            yield pa.record_batch(
                [batch.column("document"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(rows, pa.int64()), pa.array(kept, pa.binary())],
                ["document", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = documents.join(cuts, "row", "left").select("document", "text", "cuts")
    schema = T.StructType([joined.schema["document"]])
    for name, kind in (("n_bytes", T.LongType()), ("n_removed", T.LongType()), ("n_spans", T.LongType()), ("kept", T.BinaryType())):
        schema.add(name, kind)
    return joined.mapInArrow(cut, schema)
