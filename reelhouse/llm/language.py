"""Language identification with interpolated Kneser-Ney character models.

Every language has a model of the next character after up to three others.  The models of all
languages share sorted hash arrays: the longest known character run is looked up first, shorter
ones only where it is missing.  The language with the lowest cross-entropy per character wins;
its share against the others is calibrated on documents kept out of the counts, as is the
cross-entropy beyond which a text is rejected as unlike any language.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.common import Numbering, stored, text_batches

ORDER = 4
DISCOUNT = 0.75
#: About so many documents of each language are learnt from, chosen by a hash of their id.
TRAIN_DOCUMENTS = 20_000
#: Character runs below this share of their language's runs are left to the shorter runs.
LEAST_SHARE = 1e-6
#: Share of the calibration texts that the rejection bound lets pass.
ACCEPTED = 0.995
UNKNOWN = "und"


def letters_only(words: list[bytes]) -> np.ndarray:
    """Code points of all words, lower-cased, other characters as blanks, ORDER - 1 blanks before each word."""
    gap = " " * (ORDER - 1)
    text = gap + gap.join(word.decode("utf-8", "replace") for word in words)
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    points, at = np.unique(codes, return_inverse=True)
    plain = [ord(low) if (c := chr(p)).isalpha() and len(low := c.lower()) == 1 else p if c.isalpha() else 32 for p in points.tolist()]
    return np.array(plain, np.uint64)[at]


def _runs(codes: np.ndarray, length: int, ends: np.ndarray) -> np.ndarray:
    """Hash of the `length` characters up to and including each of `ends`."""
    out = np.full(len(ends), length, np.uint64)
    for back in range(length - 1, -1, -1):
        out = (out ^ codes[ends - back]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


@dataclass
class LanguageModels:
    """Log probabilities by run length (index 0: one character) with a column for each language."""

    languages: list[str]
    runs: list[np.ndarray] = field(default_factory=list)
    chances: list[np.ndarray] = field(default_factory=list)
    contexts: list[np.ndarray] = field(default_factory=list)
    backoffs: list[np.ndarray] = field(default_factory=list)
    floor: float = np.log(1e-5)
    sharpness: float = 20.0
    most: float = np.inf

    @classmethod
    def fit(cls, counts: pd.DataFrame) -> LanguageModels:
        """From the columns lang, run (ORDER characters) and n."""
        model = cls(sorted(counts["lang"].unique()))
        tables = []
        for lang in model.languages:
            own = counts[counts["lang"] == lang]
            level, levels = Counter(dict(zip(own["run"], own["n"]))), []
            for length in range(ORDER, 0, -1):
                levels.append(level)
                level = Counter(run[1:] for run in level) if length > 1 else level  # by how many characters it follows
            tables.append(levels[::-1])
        lower: list[dict[str, float]] = [{} for _ in tables]
        for length in range(1, ORDER + 1):
            chances, backoffs = [], []
            for levels, below in zip(tables, lower):
                level = levels[length - 1]
                totals, kinds = Counter(), Counter()
                for run, n in level.items():
                    totals[run[:-1]] += n
                    kinds[run[:-1]] += 1
                left = {context: DISCOUNT * kinds[context] / total for context, total in totals.items()}
                backoffs.append(left)
                chances.append({
                    run: max(n - DISCOUNT, 0) / totals[run[:-1]] + left[run[:-1]] * (below.get(run[1:], 0) if length > 1 else np.exp(model.floor))
                    for run, n in level.items()})
            model._add(length, chances, backoffs, lower)
            lower = chances
        return model

    def _add(self, length: int, chances: list[dict], backoffs: list[dict], lower: list[dict]) -> None:
        runs, contexts = sorted(set().union(*chances)), sorted(set().union(*backoffs))
        table = np.empty((len(runs), len(self.languages)), np.float32)
        for j, (known, left) in enumerate(zip(chances, backoffs)):
            table[:, j] = [known.get(run, 0) for run in runs]
            for i in np.flatnonzero(table[:, j] == 0):  # known to another language only
                below = lower[j].get(runs[i][1:], 0) if length > 1 else 0
                table[i, j] = left.get(runs[i][:-1], 1.0) * (below or np.exp(self.floor))
        weights = np.array([[np.log(left.get(context, 1.0)) for left in backoffs] for context in contexts], np.float32)
        for texts, values, keys, rows in ((runs, np.log(table), self.runs, self.chances), (contexts, weights, self.contexts, self.backoffs)):
            size = len(texts[0]) if texts else 0
            codes = np.array([[ord(c) for c in text] for text in texts], np.uint64).reshape(len(texts), size).ravel()
            hashed = _runs(codes, size, np.arange(len(texts)) * size + size - 1) if size else np.zeros(len(texts), np.uint64)
            order = np.argsort(hashed)
            keys.append(hashed[order])
            rows.append(values[order])

    def _chance(self, codes: np.ndarray, ends: np.ndarray, length: int = ORDER) -> np.ndarray:
        """Log probability in each language of the characters at `ends` after those before them."""
        if not length:
            return np.full((len(ends), len(self.languages)), self.floor, np.float32)
        at, known = _find(self.runs[length - 1], _runs(codes, length, ends))
        out = self.chances[length - 1][at]
        if not known.all():
            missing = ends[~known]
            below = self._chance(codes, missing, length - 1)
            if length > 1:
                at, seen = _find(self.contexts[length - 1], _runs(codes, length - 1, missing - 1))
                below += self.backoffs[length - 1][at] * seen[:, None]
            out[~known] = below
        return out

    def score_words(self, words: list[bytes]) -> np.ndarray:
        """For each word the summed log probability in every language, and its letters."""
        codes = np.append(letters_only(words), np.uint64(32))
        gap = ORDER - 1
        sizes = np.fromiter((len(word.decode("utf-8", "replace")) for word in words), np.int64, len(words))
        starts = np.cumsum(sizes + gap) - sizes
        letter = codes != 32
        # Letters and the blank after each run of them.
        ends = np.flatnonzero(letter | np.concatenate([[False], letter[:-1]]))
        owner = np.searchsorted(starts, ends, side="right") - 1
        out = np.zeros((len(words), len(self.languages) + 2))
        if len(ends):
            values = np.column_stack([self._chance(codes, ends), np.ones(len(ends)), letter[ends]])
            first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            out[owner[first]] = np.add.reduceat(values, first)
        return out

    def entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character of each text in every language, and whether it has letters."""
        numbering = Numbering()
        found = [numbering.of(text.as_py().split()) for text in texts]
        by_word = self.score_words(list(numbering)) if numbering else np.zeros((0, len(self.languages) + 2))
        totals = np.array([by_word[numbers].sum(axis=0) for numbers in found]).reshape(len(found), -1)
        return -totals[:, :-2] / np.maximum(totals[:, -2:-1], 1), totals[:, -1] > 0

    def shares(self, entropies: np.ndarray) -> np.ndarray:
        """Calibrated probability of each language."""
        weight = np.exp(-self.sharpness * (entropies - entropies.min(axis=1, keepdims=True)))
        return weight / weight.sum(axis=1, keepdims=True)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def train(labelled: DataFrame, most: int = TRAIN_DOCUMENTS) -> LanguageModels | None:
    """Fit on `labelled` (doc_id, text, lang), of which about `most` rows a language are used; None without any.

    A tenth of these is kept out of the counts for calibration.  Every language with a text that
    has letters is learnt, however rare it is.
    """
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    labelled = labelled.where("lang is not null").where(F.col("text").rlike(r"\p{L}")).select("doc_id", "text", "lang", part.alias("part"))
    used = F.least(F.lit(1.0), most / F.count(F.lit(1))) * 1_000_000
    sizes = stored(labelled.groupBy("lang").agg(used.alias("used"), F.min("part").alias("least")), "language-sizes")
    labelled = labelled.join(F.broadcast(sizes), "lang")
    # The first row of a language is always counted, as it may be the only one.
    counted = (F.col("part") < F.col("used") * 0.9) | (F.col("part") == F.col("least"))
    sample, kept_out = labelled.where(counted), labelled.where(~counted & (F.col("part") < F.col("used")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            words: dict[str, Counter] = {}
            for text, lang in zip(batch.column("text"), batch.column("lang")):
                words.setdefault(lang.as_py(), Counter()).update(text.as_py().split())
            for lang, own in words.items():
                codes, n = letters_only(list(own)), np.fromiter(own.values(), np.int64)
                text = "".join(map(chr, codes.tolist())) + " "
                runs, at = Counter(), 0
                for word, times in zip(own, n.tolist()):
                    end = at + len(word.decode("utf-8", "replace")) + ORDER - 1
                    for i in range(at, end - ORDER + 2):
                        if text[i + ORDER - 2] != " " or text[i + ORDER - 1] != " ":
                            runs[text[i : i + ORDER]] += times
                    at = end
                yield pa.record_batch([pa.array([lang] * len(runs), pa.string()), pa.array(list(runs), pa.string()), pa.array(list(runs.values()), pa.int64())], ["lang", "run", "n"])

    runs = sample.mapInArrow(count, "lang string, run string, n long").groupBy("lang", "run").agg(F.sum("n").alias("n"))
    totals = runs.groupBy("lang").agg(F.sum("n").alias("total"))
    counts = runs.join(F.broadcast(totals), "lang").where(F.col("n") >= LEAST_SHARE * F.col("total")).select("lang", "run", "n")
    counts = counts.toArrow().to_pandas()
    if counts.empty:
        return None
    model = LanguageModels.fit(counts)
    tested = kept_out.mapInArrow(_entropies(kept_out, model), "lang string, entropies array<double>").toArrow().to_pandas()
    if len(tested):
        entropies = np.stack(tested["entropies"])
        right = np.array([model.languages.index(x) if x in model.languages else -1 for x in tested["lang"]])
        rows = np.flatnonzero(right >= 0)

        def surprise(sharpness: float) -> float:
            model.sharpness = sharpness
            return -np.log(np.maximum(model.shares(entropies)[rows, right[rows]], 1e-6)).mean() if len(rows) else 0.0

        model.sharpness = min((0.5 * 2**i for i in range(10)), key=surprise)
        model.most = float(np.quantile(entropies.min(axis=1), ACCEPTED))
    return model


def _entropies(df: DataFrame, model: LanguageModels):
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            entropies, lettered = shared.value.entropies(batch.column("text"))
            keep = np.flatnonzero(lettered)
            yield pa.record_batch([batch.column("lang").take(pa.array(keep)), pa.array(list(entropies[keep]), pa.list_(pa.float64()))], ["lang", "entropies"])

    return run


def identify(documents: DataFrame, model: LanguageModels | None) -> DataFrame:
    """The language of every text.

    Returns for every row of `documents` doc_id, lang_pred, score (calibrated probability of
    that language), entropy (per character) and accepted (false where the text is unlike all
    learnt languages).  Texts that are null or have no letter give `und` with score 0, as do
    all texts when nothing was learnt.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64()), ("entropy", pa.float64()), ("accepted", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in text_batches(batches):
            if fitted is None:
                n = len(batch)
                yield pa.record_batch([batch.column("doc_id"), [UNKNOWN] * n, [0.0] * n, pa.nulls(n, pa.float64()), [False] * n], schema=schema)
                continue
            entropies, lettered = fitted.entropies(batch.column("text"))
            best, shares = entropies.argmin(axis=1), fitted.shares(entropies).max(axis=1)
            lowest = entropies.min(axis=1)
            yield pa.record_batch([
                batch.column("doc_id"),
                pa.array([fitted.languages[i] if ok else UNKNOWN for i, ok in zip(best, lettered)]),
                pa.array(np.where(lettered, shares, 0.0)),
                pa.array(lowest, mask=~lettered),
                pa.array(lettered & (lowest <= fitted.most)),
            ], schema=schema)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double, entropy double, accepted boolean")
