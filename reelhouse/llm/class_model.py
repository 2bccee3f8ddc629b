"""Perplexity of texts under a Brown class-based bigram model.

Exchange clustering assigns words to classes: each in turn moves to the class that raises the
likelihood of the class sequence most.  A word's probability is that of its class after the
class before, times that of the word within its class.

Frequent words are moved one by one on the driver, the others along in groups that share their
last letters.  Then Spark counts the neighbours of each less frequent word, and each of these
moves alone to the class that suits it best.  Only the rarest words, and those never met in
training, keep the class of their group.  So what the driver holds is bounded while every word
has a class.  Counts cover every training document and every word.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.common import stored, text_batches, with_row_key

CLASSES = 64
ROUNDS = 5
#: Words at or above this share of the corpus are clustered one by one: 50,000 at most.
OWN_SHARE = 2e-5
#: Words at or above this share have their counts sent along with the texts: a million at most.
LISTED_SHARE = 1e-6
#: Longer words are never listed, so the list's size is bounded.
LISTED_BYTES = 64
#: Groups of the other words, by their last three bytes.
ENDINGS = 2048
#: What ends each text.  No word can be a line break.
END = b"\n"
_BLOCK = 512
_PRIOR = 10.0


def count_words(documents: DataFrame) -> DataFrame:
    """word and n over all texts, each followed by one end."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            words = Counter({END: len(batch)})
            for text in batch.column("text"):
                words.update(text.as_py().lower().split())
            yield pa.record_batch([pa.array(list(words), pa.binary()), pa.array(list(words.values()), pa.int64())], ["word", "n"])

    return documents.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """The listed words: their numbers, counts and the items that they are clustered as."""

    numbers: dict[bytes, int]
    counts: np.ndarray
    items: np.ndarray
    own: int
    discount: float

    @classmethod
    def of(cls, counts: DataFrame, total: int) -> Vocabulary:
        often = counts.where((F.col("n") >= LISTED_SHARE * total) & (F.octet_length("word") <= LISTED_BYTES) & (F.col("word") != F.lit(END)))
        words = often.toArrow().sort_by([("n", "descending"), ("word", "ascending")])
        rare = {r["n"]: r["count"] for r in counts.where("n <= 2").groupBy("n").count().collect()}
        once, twice = rare.get(1, 0), rare.get(2, 0)
        ends = counts.where(F.col("word") == F.lit(END)).first()
        listed = [END, *words["word"].to_pylist()]
        n = np.concatenate([[ends["n"] if ends else 0], words["n"].to_numpy()]).astype(np.int64)
        own = 1 + int((n[1:] >= OWN_SHARE * total).sum())
        items = np.arange(len(listed))
        items[own:] = [own + ending(word) for word in listed[own:]]
        discount = min(0.9, max(0.1, once / (once + 2 * twice))) if once else 0.5
        return cls({word: i for i, word in enumerate(listed)}, n, items, own, discount)

    @property
    def size(self) -> int:
        return self.own + ENDINGS

    @property
    def item_of(self) -> np.ndarray:
        """The item of each word number; those after the listed words stand for groups by ending."""
        return np.concatenate([self.items, np.arange(self.own, self.size)])


def ending(word: bytes) -> int:
    return zlib.crc32(word[-3:]) % ENDINGS


def _encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Texts as word numbers, with what the listed words add to the scores and the other words in full."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    schema = pa.schema([
        ("row", pa.int64()), ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("listed", pa.int64()), ("base", pa.float64()), ("emitted", pa.float64()),
        ("words", pa.binary()), ("others", pa.list_(pa.binary())), ("times", pa.list_(pa.int32()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = shared.value
        find = v.numbers.get
        plus_one = np.log10(v.counts + 1.0)
        within = np.log10(np.where(v.counts > 0, v.counts - v.discount, v.discount))
        for batch in text_batches(batches, limit=8 << 20):
            rows = []
            for text in batch.column("text"):
                words = text.as_py().lower().split()
                words.append(END)
                at = np.array([find(word, -1) for word in words], np.int64)
                rest = np.flatnonzero(at < 0)
                others = [words[i] for i in rest.tolist()]
                line = at.copy()
                line[rest] = [len(v.items) + ending(word) for word in others]
                others = Counter(others)
                at = at[at >= 0]
                rows.append((
                    len(words), int((v.counts[at] > 0).sum()), plus_one[at].sum(), within[at].sum(),
                    line.astype(np.int32).tobytes(), list(others), list(others.values())))
            yield pa.record_batch([
                batch.column("row"), batch.column("doc_id"), batch.column("held_out"),
                *(pa.array(column, kind.type) for column, kind in zip(zip(*rows), list(schema)[3:]))], schema=schema)

    return documents.select("row", "doc_id", "held_out", "text").mapInArrow(
        encode, "row long, doc_id long, held_out boolean, n_tokens long, listed long, base double, emitted double, words binary, others array<binary>, times array<int>")


def _line(batch: pa.RecordBatch) -> np.ndarray:
    """The words of all texts one after the other, after an end."""
    return np.concatenate([[0], np.frombuffer(b"".join(batch.column("words").to_pylist()), np.int32)])


def _neighbours(encoded: DataFrame, item_of: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """counts[item, 0 or 1, class]: how often a word of the class stands before or after the item."""
    size = len(classes)
    shared = encoded.sparkSession.sparkContext.broadcast((item_of, classes))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (item_of, of), totals = shared.value, np.zeros((2, size * CLASSES), np.int64)
        for batch in batches:
            line = item_of[_line(batch)]
            before, after = line[:-1], line[1:]
            totals[0] += np.bincount(after * CLASSES + of[before], minlength=size * CLASSES)
            totals[1] += np.bincount(before * CLASSES + of[after], minlength=size * CLASSES)
        table = totals.reshape(2, size, CLASSES).transpose(1, 0, 2)
        for at in range(0, size, _BLOCK):
            if (part := table[at : at + _BLOCK]).any():
                yield pa.record_batch([pa.array([at], pa.int64()), pa.array([part.tobytes()], pa.binary())], ["first", "counts"])

    def add(block: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(part.as_py(), np.int64) for part in block["counts"])
        return pa.table({"first": block["first"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "first long, counts binary"
    out = np.zeros((size, 2, CLASSES), np.int64)
    for part in encoded.select("words").mapInArrow(count, schema).groupBy("first").applyInArrow(add, schema).collect():
        block = np.frombuffer(part["counts"], np.int64).reshape(-1, 2, CLASSES)
        out[part["first"] : part["first"] + len(block)] = block
    return out


def _xlogx(x: np.ndarray) -> np.ndarray:
    x = np.maximum(x, 0)
    return x * np.log(np.maximum(x, 1))


def _gains(pairs: np.ndarray, size: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """By how much the likelihood rises if an item with these neighbours joins each class."""
    left, right, weight = np.flatnonzero(before), np.flatnonzero(after), after.sum()
    gain = (_xlogx(pairs[:, right] + after[right]) - _xlogx(pairs[:, right])).sum(axis=1)
    gain += (_xlogx(pairs[left] + before[left, None]) - _xlogx(pairs[left])).sum(axis=0)
    return gain - 2 * (_xlogx(size + weight) - _xlogx(size))


def exchange(counts: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Move each item, frequent ones first, to the class that raises the likelihood most."""
    classes = classes.copy()
    pairs = np.zeros((CLASSES, CLASSES))
    np.add.at(pairs, classes, counts[:, 1])
    weight = counts[:, 1].sum(axis=1)
    size = np.bincount(classes, weight, CLASSES)
    for item in np.argsort(-weight, kind="stable"):
        if not weight[item]:
            break
        before, after, own = counts[item, 0], counts[item, 1], classes[item]
        pairs[own] -= after
        pairs[:, own] -= before
        size[own] -= weight[item]
        gain = _gains(pairs, size, before, after)
        best = int(gain.argmax())
        classes[item] = best = best if gain[best] > gain[own] + 1e-9 else own
        pairs[best] += after
        pairs[:, best] += before
        size[best] += weight[item]
    return classes


def class_pairs(encoded: DataFrame, class_of: np.ndarray) -> np.ndarray:
    """How often a word of one class (row) stands before one of another (column)."""
    shared = encoded.sparkSession.sparkContext.broadcast(class_of)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            line = shared.value[_line(batch)]
            total += np.bincount(line[:-1] * CLASSES + line[1:], minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found), pa.array(total[found])], ["pair", "n"])

    pairs = np.zeros(CLASSES * CLASSES)
    for r in encoded.select("words").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        pairs[r["pair"]] = r["n"]
    return pairs.reshape(CLASSES, CLASSES)


def _likelihood(pairs: np.ndarray) -> float:
    return _xlogx(pairs).sum() - 2 * _xlogx(pairs.sum(axis=0)).sum()


def move_listed(encoded: DataFrame, class_of: np.ndarray, pairs: np.ndarray, first: int, last: int) -> np.ndarray:
    """Move each word numbered from `first` to before `last` to the class that suits its neighbours best.

    All are judged by the same classes of their neighbours.  Each word's counts are summed by
    Spark, at most two for each class; only the class chosen comes back.
    """
    shared = encoded.sparkSession.sparkContext.broadcast((class_of, pairs, pairs.sum(axis=0)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = shared.value[0]
        for batch in batches:
            line = _line(batch).astype(np.int64)
            here = np.flatnonzero((line[1:] >= first) & (line[1:] < last)) + 1
            slots = np.concatenate([line[here] * 2 * CLASSES + of[line[here - 1]], (line[here] * 2 + 1) * CLASSES + of[line[here + 1]]])
            slots, n = np.unique(slots, return_counts=True)
            yield pa.record_batch([pa.array(slots // (2 * CLASSES)), pa.array(slots % (2 * CLASSES)), pa.array(n)], ["word", "slot", "n"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, pairs, size = shared.value
        for batch in batches:
            chosen = []
            for word, found in zip(batch.column("word").to_pylist(), batch.column("found")):
                counts = np.zeros(2 * CLASSES)
                counts[found.values.field("slot").to_numpy()] = found.values.field("n").to_numpy()
                before, after, own = counts[:CLASSES], counts[CLASSES:], of[word]
                rest, left = pairs.copy(), size.copy()
                rest[own] -= after
                rest[:, own] -= before
                left[own] -= after.sum()
                chosen.append(int(_gains(rest, left, before, after).argmax()))
            yield pa.record_batch([batch.column("word"), pa.array(chosen, pa.int64())], ["word", "class"])

    counts = encoded.select("words").mapInArrow(count, "word long, slot long, n long").groupBy("word", "slot").agg(F.sum("n").alias("n"))
    words = counts.groupBy("word").agg(F.collect_list(F.struct("slot", "n")).alias("found"))
    moved = words.mapInArrow(choose, "word long, class long").toArrow()
    class_of = class_of.copy()
    class_of[moved["word"].to_numpy()] = moved["class"].to_numpy()
    return class_of


def perplexity(documents: DataFrame, held_out: str = "held_out") -> DataFrame:
    """Score every text by a model of the documents whose boolean column `held_out` is false.

    Words are what white space separates, with A-Z lower-cased; each text ends with one end.
    Returns for every row of `documents`: doc_id, held_out, n_tokens, n_known (tokens met in
    training), train_tokens, base_score (add-one word frequencies), score (the class model) and
    perplexity; scores are base-10 logarithms.  A word never met in training gets the discount
    of one word of its class.  Null and empty texts consist of the end alone.
    """
    documents = with_row_key(documents.select(F.col("doc_id").cast("long"), "text", F.col(held_out).alias("held_out")))
    counts = stored(count_words(documents.where("not held_out")), "class-counts")
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("words")).first()
    vocabulary = Vocabulary.of(counts, totals["n"])
    encoded = stored(_encode(documents, vocabulary), "class-texts")

    learned, item_of = encoded.where("not held_out"), vocabulary.item_of
    classes = np.arange(vocabulary.size) % CLASSES
    for _ in range(ROUNDS):
        classes = exchange(_neighbours(learned, item_of, classes), classes)
    class_of = classes[item_of]
    pairs = class_pairs(learned, class_of)
    moved = move_listed(learned, class_of, pairs, vocabulary.own, len(vocabulary.items))
    moved_pairs = class_pairs(learned, moved)
    if _likelihood(moved_pairs) > _likelihood(pairs):  # words that move at once can get in each other's way
        class_of, pairs = moved, moved_pairs

    # Words that were not listed meet their counts in a join.
    others = encoded.select("row", F.explode(F.arrays_zip("others", "times")).alias("o")).select("row", "o.others", "o.times")
    discount = F.lit(vocabulary.discount)
    others = others.join(counts, others["others"] == counts["word"], "left").groupBy("row").agg(
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("met"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("other_base"),
        F.sum(F.col("times") * F.log10(F.coalesce(F.col("n") - discount, discount))).alias("other_emitted"),
    )
    scored = _follow(encoded, pairs, class_of).join(others, "row", "left")
    score = F.col("followed") + F.col("emitted") + F.coalesce("other_emitted", F.lit(0.0))
    return scored.select(
        "doc_id", "held_out", "n_tokens",
        (F.col("listed") + F.coalesce("met", F.lit(0))).alias("n_known"),
        F.lit(totals["n"]).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("other_base", F.lit(0.0))
         - F.col("n_tokens") * float(np.log10(totals["n"] + totals["words"] + 1))).alias("base_score"),
        score.alias("score"),
        F.pow(F.lit(10.0), -score / F.col("n_tokens")).alias("perplexity"),
    )


def _follow(encoded: DataFrame, pairs: np.ndarray, class_of: np.ndarray) -> DataFrame:
    """Add `followed`: what the classes of a text add to its score, transitions and class sizes."""
    size = pairs.sum(axis=0)
    alone = (size + 0.5) / (size.sum() + 0.5 * CLASSES)
    moves = (pairs + _PRIOR * alone) / (pairs.sum(axis=1, keepdims=True) + _PRIOR)
    table = np.log10(moves) - np.log10(np.maximum(size, 1))
    shared = encoded.sparkSession.sparkContext.broadcast((table, class_of))

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moves, of = shared.value
        for batch in batches:
            found = []
            for words in batch.column("words"):
                line = of[np.concatenate([[0], np.frombuffer(words.as_py(), np.int32)])]
                found.append(float(moves[line[:-1], line[1:]].sum()))
            yield batch.drop_columns(["words"]).append_column("followed", pa.array(found, pa.float64()))

    columns = "row long, doc_id long, held_out boolean, n_tokens long, listed long, base double, emitted double"
    return encoded.select("row", "doc_id", "held_out", "n_tokens", "listed", "base", "emitted", "words").mapInArrow(
        follow, f"{columns}, followed double")
