"""Text quality by logistic regression on hashed word n-grams, trained with follow-the-regularised-leader.

Single words and word pairs are hashed into a fixed number of weights.  Shards of the labelled
documents are trained side by side and their weights averaged after every pass.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.common import stored

#: Runs of letters and digits, or of other visible characters: decoration counts as words of its own.
TOKEN = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^\s0-9A-Za-z\x80-\xff]+")
BITS = 18
#: About so many labelled documents are learnt from, chosen by a hash of their id.
TRAIN_DOCUMENTS = 20_000
SHARDS = 8
PASSES = 3
_SAME = np.uint32(0x9E3779B9)


@dataclass
class QualityModel:
    """Weight of each hashed n-gram; the last one is the intercept."""

    weights: np.ndarray

    def score(self, features: np.ndarray) -> float:
        """Probability of good quality from a sparse dot product."""
        total = self.weights[-1] + self.weights[features].sum() / np.sqrt(max(1, len(features)))
        return float(1 / (1 + np.exp(-np.clip(total, -35, 35))))


def features(text: bytes | None) -> np.ndarray:
    """Hashed words and word pairs of a text, repeats included.

    A word equal to the one before counts as a repetition, whatever the word.
    """
    tokens = TOKEN.findall(text or b"")
    one = np.fromiter(map(zlib.crc32, tokens), np.uint32, len(tokens))
    if len(one) > 1:
        one[1:][one[1:] == one[:-1]] = _SAME
    two = one[:-1] * np.uint32(0x85EBCA6B) ^ one[1:] * np.uint32(0xC2B2AE35)
    return np.concatenate([one, two ^ (two >> np.uint32(15))]) >> np.uint32(32 - BITS)


class FollowTheLeader:
    """FTRL-proximal updates with a learning rate for each weight."""

    def __init__(self, start: np.ndarray, rate: float = 0.3, l1: float = 0.02, l2: float = 0.5):
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.squares = np.zeros(len(start))
        # The state whose weights are the starting ones.
        self.state = -start * (1 / rate + l2) - np.sign(start) * l1

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z = self.state[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((1 + np.sqrt(self.squares[at])) / self.rate + self.l2)

    def learn(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        w = self.weights(at)
        error = 1 / (1 + np.exp(-np.clip(w @ values, -35, 35))) - label
        gradient = error * values
        squares = self.squares[at]
        after = squares + gradient**2
        self.state[at] += gradient - (np.sqrt(after) - np.sqrt(squares)) / self.rate * w
        self.squares[at] = after


def train(labelled: DataFrame, most: int = TRAIN_DOCUMENTS, passes: int = PASSES) -> QualityModel:
    """Fit on `labelled` (doc_id, text, quality 0 or 1), of which about `most` rows are used.

    Rows without a label are left out; without any labelled row every text scores one half.
    """
    labelled = labelled.where(F.col("quality").isin(0, 1))
    n = labelled.count()
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, most / max(1, n)))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(text.as_py()).astype(np.int32).tobytes() for text in batch.column(1).cast(pa.binary())]
            yield pa.record_batch([batch.column(0), pa.array(rows, pa.binary()), batch.column(2)], ["doc_id", "hashed", "quality"])

    rows = stored(
        labelled.where(share).select(F.col("doc_id").cast("long"), "text", F.col("quality").cast("int"))
        .mapInArrow(hashed, "doc_id long, hashed binary, quality int"),
        "quality-features",
    ).withColumn("shard", F.pmod(F.xxhash64("doc_id", F.lit("shard")), F.lit(SHARDS)))
    weights = np.zeros((1 << BITS) + 1, np.float32)
    for _ in range(passes):
        start = weights

        def learn(shard: pd.DataFrame) -> pd.DataFrame:
            leader = FollowTheLeader(start.astype(np.float64))
            for row in shard.sort_values(["doc_id", "quality"]).itertuples():
                found = np.frombuffer(row.hashed, np.int32)
                at, counts = np.unique(found, return_counts=True)
                leader.learn(np.append(at, len(start) - 1), np.append(counts / np.sqrt(max(1, len(found))), 1.0), row.quality)
            return pd.DataFrame({"weights": [leader.weights().astype(np.float32).tobytes()], "n": [len(shard)]})

        fitted = rows.groupBy("shard").applyInPandas(learn, "weights binary, n long").collect()
        total = sum(r["n"] for r in fitted)
        if not total:
            break
        weights = sum(np.frombuffer(r["weights"], np.float32) * (r["n"] / total) for r in fitted).astype(np.float32)
    return QualityModel(weights)


def score(documents: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score (0 to 1) of every row; null and empty texts get the model's base rate."""
    shared = documents.sparkSession.sparkContext.broadcast(model.weights)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = QualityModel(shared.value)
        for batch in batches:
            scores = [fitted.score(features(text.as_py())) for text in batch.column(1).cast(pa.binary())]
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, "doc_id long, score double")


def passing(documents: DataFrame, model: QualityModel, least: float) -> DataFrame:
    """The rows of `documents`, all columns, whose text scores at least `least`."""
    shared = documents.sparkSession.sparkContext.broadcast(model.weights)
    at = documents.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = QualityModel(shared.value)
        for batch in batches:
            good = [fitted.score(features(text.as_py())) >= least for text in batch.column(at).cast(pa.binary())]
            yield batch.filter(pa.array(good, pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)
