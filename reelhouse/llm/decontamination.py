"""Find benchmark passages in documents by winnowed word fingerprints.

Of every ten-word window both sides keep the smallest hash of its five-word runs, so equal
windows always keep an equal fingerprint.  Fingerprints are joined, each hit is extended to
the windows it stands for, and their words are compared in full.  Everything is DataFrame
operators; only windows next to a hit are ever shuffled.  A benchmark that is too large to be
sent to every executor meets fingerprints without words; the texts of documents with a hit are
fetched afterwards.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.common import fold, with_row_key

#: Words are runs of digits, letters and anything beyond ASCII.
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 10
RUN = 5
#: Benchmark windows up to this many bytes are sent to every executor; more are joined by a shuffle.
BROADCAST_BYTES = 64 << 20


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and use it in `body`, however often that refers to it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text with A-Z lower-cased; none for null."""
    return F.filter(F.split(fold(F.coalesce(text, F.lit(""))), NO_WORD), lambda w: w != "")


def _window_prints(ws: Column, length: int) -> Column:
    """For each window of `length` words the smallest hash of its runs; empty for shorter texts."""
    run = min(RUN, length)
    per_window = length - run + 1

    def prints(w: Column) -> Column:
        hashes = F.transform(F.sequence(F.lit(1), F.size(w) - run + 1), lambda i: F.xxhash64(F.slice(w, i, run)))
        if per_window == 1:
            return hashes
        return _let(hashes, lambda h: F.transform(
            F.sequence(F.lit(1), F.size(h) - per_window + 1), lambda i: F.array_min(F.slice(h, i, per_window))))

    return F.when(F.size(ws) >= length, _let(ws, prints)).otherwise(F.array().cast("array<bigint>"))


def _changes(prints: Column) -> Column:
    """Positions (from 0) where a window's fingerprint differs from the one before."""
    return F.when(F.size(prints) > 0, F.filter(
        F.sequence(F.lit(0), F.size(prints) - 1),
        lambda i: (i == 0) | (F.get(prints, i) != F.get(prints, i - 1)),
    )).otherwise(F.array().cast("array<int>"))


def _item_windows(benchmark: DataFrame) -> DataFrame:
    """item_id, length, fingerprint and words of every window of every item."""
    items = benchmark.select("item_id", words(F.col("text")).alias("ws")).where(F.size("ws") > 0)
    whole = items.where(F.size("ws") < WINDOW).select("item_id", "ws")
    cut = items.where(F.size("ws") >= WINDOW).select(
        "item_id",
        F.explode(F.transform(F.sequence(F.lit(1), F.size("ws") - WINDOW + 1), lambda i: F.slice("ws", i, WINDOW))).alias("ws"),
    )
    every = whole.unionByName(cut).select(
        F.col("item_id").cast("string").alias("item_id"), F.size("ws").alias("length"), F.col("ws").alias("window_words"))
    by_length = F.lit(None).cast("bigint")
    for n in range(1, WINDOW + 1):
        by_length = F.when(F.col("length") == n, F.get(_window_prints(F.col("window_words"), n), F.lit(0))).otherwise(by_length)
    return every.withColumn("window_print", by_length).distinct()


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Mark the words of each document that lie in a window of a benchmark item.

    `documents` has doc_id and text, `benchmark` item_id and text.  A window is ten consecutive
    words of an item, or the whole item if that is shorter.  Returns for every row of
    `documents`: row (its number in the input), doc_id, n_words, n_hit, item_ids (sorted).
    Null and empty texts have no words; items without words never match; repeated items
    count once for each distinct id.
    """
    windows = _item_windows(benchmark)
    found = windows.groupBy("length").agg(
        F.sum(F.octet_length(F.array_join("window_words", " ")) + 64).alias("bytes")).collect()
    lengths = sorted({r["length"] for r in found} | {WINDOW})

    # One array of fingerprints for each window length that the benchmark has.
    texts = with_row_key(documents.select("doc_id", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("key"), words(F.col("text")).alias("ws")))
    spread = texts.select("row", "doc_id", "key", "ws", *(_window_prints(F.col("ws"), n).alias(f"p{n}") for n in lengths))
    spread = spread.select("*", *(_changes(F.col(f"p{n}")).alias(f"c{n}") for n in lengths))

    def marks_of(n: int) -> Column:
        """Stretches of windows with one fingerprint: their first window, the next stretch's, and the hash."""
        starts, prints = F.col(f"c{n}"), F.col(f"p{n}")
        return F.transform(starts, lambda start, i: F.struct(
            F.lit(n).alias("length"), start.alias("start"),
            F.coalesce(F.get(starts, i + 1), F.size(prints)).alias("stop"), F.get(prints, start).alias("mark")))

    prints = windows.select(F.col("length").alias("print_length"), "window_print").distinct()
    items = windows.groupBy("window_words").agg(F.collect_set("item_id").alias("ids"))
    same = (F.col("mark") == F.col("window_print")) & (F.col("length") == F.col("print_length"))
    if sum(r["bytes"] for r in found) > BROADCAST_BYTES:
        marks = spread.select("key", F.explode(F.concat(*map(marks_of, lengths))).alias("m")).select("key", "m.*")
        return _by_shuffle(texts, marks.join(prints, same), items)

    header = F.struct(F.lit(0).alias("length"), F.lit(0).alias("start"), F.lit(0).alias("stop"), F.lit(None).cast("bigint").alias("mark"))
    marks = F.concat(F.array(header), *map(marks_of, lengths))
    marked = spread.select("row", "doc_id", "ws", F.size("ws").cast("long").alias("n_words"), F.explode(marks).alias("m"))
    marked = marked.select("row", "doc_id", "ws", "n_words", "m.length", "m.start", "m.stop", "m.mark")

    hits = marked.join(F.broadcast(prints.withColumn("shared", F.lit(True))), same, "left").where(F.col("shared") | (F.col("length") == 0))
    # Row 0 of each document carries its word count; a hit carries the words of its windows only.
    hits = hits.select(
        "row", "doc_id", "n_words", "length", "start",
        F.when(F.col("length") > 0, F.slice("ws", F.col("start") + 1, F.col("stop") - F.col("start") + F.col("length") - 1)).alias("context"),
        (F.col("stop") - F.col("start")).alias("n"),
    )
    candidates = hits.select(
        "row", "doc_id", "n_words", "length", "start", "context",
        F.explode(F.sequence(F.lit(0), F.greatest(F.col("n") - 1, F.lit(0)))).alias("offset"),
    ).select(
        "row", "doc_id", "n_words", F.col("length").alias("at_length"), (F.col("start") + F.col("offset")).alias("at"),
        F.when(F.col("length") > 0, F.slice("context", F.col("offset") + 1, F.col("length"))).alias("at_words"),
    )
    exact = candidates.join(F.broadcast(items), F.col("at_words") == F.col("window_words"), "left").where(
        F.col("ids").isNotNull() | (F.col("at_length") == 0))
    return exact.groupBy("row", "doc_id", "n_words").agg(
        F.collect_list(F.when(F.col("at_length") > 0, F.struct("at", "at_length"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("ids")))).alias("item_ids"),
    ).select("row", "doc_id", "n_words", _hit_words(F.col("spans")).alias("n_hit"), "item_ids")


def _hit_words(spans: Column) -> Column:
    """How many words lie in any of the windows."""
    covered = F.transform(spans, lambda s: F.sequence(s["at"], s["at"] + s["at_length"] - 1))
    return F.size(F.array_distinct(F.flatten(covered))).cast("long")


def _by_shuffle(texts: DataFrame, hits: DataFrame, items: DataFrame) -> DataFrame:
    """The result where fingerprints, texts and item windows meet by shuffles; each text moves twice at most.

    `hits` are places with a fingerprint of the benchmark.  Equal texts share a key and are compared once.
    """
    places = hits.groupBy("key").agg(F.collect_set(F.struct("length", "start", "stop")).alias("places"))
    windows = F.flatten(F.transform("places", lambda p: F.transform(F.sequence(p["start"], p["stop"] - 1), lambda at: F.struct(
        at.alias("at"), p["length"].alias("at_length"), F.slice("ws", at + 1, p["length"]).alias("window_words")))))
    near = texts.groupBy("key").agg(F.any_value("ws").alias("ws")).join(places, "key").select("key", F.explode(windows).alias("w")).select("key", "w.*")
    exact = near.join(items, "window_words").groupBy("key").agg(
        F.collect_set(F.struct("at", "at_length")).alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("ids")))).alias("item_ids"))
    none = F.array().cast("array<string>")
    return texts.select("row", "doc_id", "key", F.size("ws").cast("long").alias("n_words")).join(exact, "key", "left").select(
        "row", "doc_id", "n_words", F.coalesce(_hit_words(F.col("spans")), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", none).alias("item_ids"))
