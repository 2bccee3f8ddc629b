"""Near-duplicate documents by SimHash, linked through tiled exact comparison of fingerprints.

Distinct fingerprints are cut into tiles that share the bit counts of their four 16-bit parts.
Two fingerprints within `radius` bits have counts that differ by at most `radius` in sum, so
only such pairs of tiles meet; these are compared in full with exclusive-or and bit counts.
Of the links found, each pair of tiles returns only enough to keep its groups connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.llm.common import stored, with_row_key
from reelhouse.operators.components import connected_components

SHINGLE_WORDS = 4
RADIUS = 4
#: Most fingerprints in a tile, on average.
TILE = 2048
_PARTS = 4
_SEED = 42


def fingerprint(text: bytes | None, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles with A-Z lower-cased; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = [end + i for i, end in enumerate(accumulate(map(len, words)))]
    starts = [0, *(end + 1 for end in ends[:-1])]
    digest, seed = xxhash.xxh64_intdigest, _SEED
    hashes = np.fromiter(
        (digest(line[a:b], seed) for a, b in zip(starts, ends[shingle - 1 :] or ends[-1:])), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(ones * 2 > len(hashes), bitorder="little")
    return int(bits.view(np.int64)[0])


def fingerprints(documents: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Every row of `documents` with the 64-bit `print` of its text in place of the text."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), shingle) for text in batch.column("text").cast(pa.binary())]
            yield batch.drop_columns(["text"]).append_column("print", pa.array(prints, pa.int64()))

    schema = T.StructType([*documents.drop("text").schema.fields, T.StructField("print", T.LongType())])
    return documents.mapInArrow(compute, schema)


def _counts(value: Column) -> Column:
    """Bit counts of the four 16-bit parts, as one number with a byte for each."""
    parts = [F.bit_count(F.shiftrightunsigned(value, 16 * i).bitwiseAND(F.lit(0xFFFF))).cast("int") for i in range(_PARTS)]
    total = parts[0]
    for i, part in enumerate(parts[1:], 1):
        total = total + part * (1 << (8 * i))
    return total.cast("long")


def _steps(radius: int) -> list[int]:
    """What separates the bit counts of two tiles that may hold a link, each pair of tiles once."""
    near = (d for d in product(range(-radius, radius + 1), repeat=_PARTS) if sum(map(abs, d)) <= radius)
    return sorted(step for d in near if (step := sum(x * (1 << (8 * i)) for i, x in enumerate(d))) >= 0)


def _forest(left: np.ndarray, right: np.ndarray, radius: int) -> set[tuple[int, int]]:
    """Pairs that connect whatever links within `radius` bits connect, at most one less than there are values."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    out = set()
    for at in range(0, len(left), 256):
        differing = (left[at : at + 256, None] ^ right[None, :]).view(np.uint64)
        rows, columns = np.nonzero(np.bitwise_count(differing) <= radius)
        if not len(rows):
            continue
        # All partners of a row are connected through its first partner.
        _, first, group = np.unique(rows, return_index=True, return_inverse=True)
        hub = columns[first][group]
        joined = np.concatenate([
            np.stack([left[at + rows[first]], right[columns[first]]], 1),
            (lambda pairs: np.stack([right[pairs // len(right)], right[pairs % len(right)]], 1))(np.unique(hub * len(right) + columns)),
        ])
        for a, b in joined.tolist():
            if a != b and (x := root(a)) != (y := root(b)):
                parent[max(x, y)] = min(x, y)
                out.add((a, b))
    return out


def links(prints: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """Pairs u, v that connect the distinct values of `print` exactly as all links within `radius` bits would."""
    counted = prints.select("print").distinct().withColumn("counts", _counts(F.col("print")))
    sizes = counted.groupBy("counts").agg(F.ceil(F.count(F.lit(1)) / tile).alias("tiles"))
    tiles = stored(
        counted.join(sizes, "counts")
        .groupBy("counts", F.pmod(F.xxhash64("print"), F.col("tiles")).alias("part"))
        .agg(F.collect_list("print").alias("values")),
        "simhash-tiles",
    )
    steps = F.array(*(F.lit(s).cast("long") for s in _steps(radius)))
    left = tiles.select(
        F.col("counts").alias("left_counts"), F.col("part").alias("left_part"), F.col("values").alias("left_values"),
        F.explode(F.transform(steps, lambda s: s + F.col("counts"))).alias("counts"))
    pairs = left.join(tiles, "counts").where(
        (F.col("counts") != F.col("left_counts")) | (F.col("part") >= F.col("left_part")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for a, b in zip(batch.column(0), batch.column(1)):
                found.extend(_forest(a.values.to_numpy(), b.values.to_numpy(), radius))
            yield pa.record_batch(
                [pa.array([p[0] for p in found], pa.int64()), pa.array([p[1] for p in found], pa.int64())], ["u", "v"])

    return pairs.select("left_values", "values").mapInArrow(compare, "u long, v long")


def _placed(prints: DataFrame, value: str, radius: int) -> DataFrame:
    """Every distinct `print` with its group (`component`) and the smallest `value` of its rows (`first`)."""
    groups = connected_components(links(prints, radius)).withColumnRenamed("node", "print")
    first = prints.groupBy("print").agg(F.min(value).alias("first"))
    return first.join(groups, "print", "left").withColumn("component", F.coalesce("component", "print"))


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Group documents whose fingerprints are connected by steps of at most `radius` bits.

    Returns for every row of `documents` doc_id, print and component_id, the smallest doc_id
    of its group (its own if it has no near copy).  Null, empty and blank texts share the
    fingerprint 0 and so form one group with whatever lies near it.
    """
    prints = stored(fingerprints(documents.select(F.col("doc_id").cast("long"), "text"), shingle), "simhash-prints")
    placed = _placed(prints, "doc_id", radius)
    smallest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    by_print = stored(placed.join(smallest, "component").select("print", "component_id"), "simhash-groups")
    return prints.join(by_print, "print").select("doc_id", "print", "component_id")


def without_near_duplicates(documents: DataFrame, shingle: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Exactly one row of each group of `near_duplicates`: the one with the smallest doc_id.

    A row without an id is kept only where no row of its group has one.  Among rows that share
    the id a hash of all their columns decides, so equal tables keep equal rows.
    """
    # Ids may be missing or repeated, so rows are told apart by a number stored with them.
    numbered = stored(with_row_key(documents), "simhash-rows")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64(*documents.columns).alias("hash"), "row")
    prints = stored(fingerprints(numbered.select(place.alias("place"), "text"), shingle), "simhash-prints")
    kept = _placed(prints, "place", radius).groupBy("component").agg(F.min("first").alias("first")).select("first.row")
    return numbered.join(kept, "row", "left_semi").select(*documents.columns)
