"""Quality scores learned from pairs of a good and a bad document.

For each pair the model raises the chance that the good one wins, a logistic function of the
difference of their features (Bradley-Terry).  Every labelled document takes part in pairs,
and each step of the fit sums over all of them where they lie.  The resulting order is cut
where the share of bad documents among the labelled ones lies, and scores are scaled so that
this cut is at ``threshold``.  Features describe the shape of a text - lengths, symbols, capitals,
repetition - and never its language, source or id.

Results by case: null and empty texts are scored like any other; without labels of both
kinds every score is 0.5; a table without rows gives no rows; repeated rows get equal scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.llm.quality_bands import block_counts
from campaignlens.llm.texts import blocks
from campaignlens.tables import read_table, stored

# Documents of the more frequent label in one part, the least of the other label there, and the partners of each.
PART_ROWS, PARTNERS, TURNS = 1000, 300, 40


def _class(codes: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(codes)] = True
    return table


CLASSES = {
    "capitals": _class(bytes(range(65, 91))),
    "digits": _class(b"0123456789"),
    "stops": _class(b".,;:"),
    "marks": _class(b"!?"),
    "symbols": _class(b"#*$%&|<>@^~_=+\\/{}[]"),
    "breaks": _class(b"\n"),
}


def text_features(column: pa.Array) -> np.ndarray:
    """A row of numbers for each text, each with its square so that both ends of a range can count."""
    parts = []
    for _, _, data, offsets in blocks(column):
        found, n = block_counts(data, offsets, 8), len(offsets) - 1
        words = np.maximum(found["n_words"], 1)
        shares = [np.bincount(np.searchsorted(offsets, np.flatnonzero(c[data]), "right") - 1, minlength=n) for c in CLASSES.values()]
        columns = [np.log1p(found["n_words"]), found["word_chars"] / words, found["n_dup_lines"] / words, found["n_repeat_words"] / words]
        parts.append(np.column_stack([*columns, *(np.minimum(s / words, 3) for s in shares)]))
    features = np.concatenate(parts) if parts else np.zeros((0, len(CLASSES) + 4))
    features[:, 1] = np.minimum(features[:, 1], 30) / 10
    return np.column_stack([features, features**2])


@dataclass(frozen=True)
class PreferenceModel:
    """Weights of standardised features, and the cut and spread that scale their sum to a score."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    cut: float
    width: float
    threshold: float

    def score(self, features: np.ndarray) -> np.ndarray:
        raw = ((features - self.mean) / self.spread) @ self.weights
        odds = (raw - self.cut) / self.width + np.log(self.threshold / (1 - self.threshold))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def summed(rows: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The sum of ``measure`` over all rows; each task returns only its own sum."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [measure(batch) for batch in batches if batch.num_rows]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array([np.sum(found, axis=0).tolist()], pa.list_(pa.float64()))], ["total"])

    return np.sum([r.total for r in rows.mapInArrow(add, "total array<double>").collect()], axis=0)


def dealt_pairs(good: DataFrame, bad: DataFrame, n_good: int, n_bad: int) -> DataFrame:
    """Parts (good, bad) of bounded size that hold all rows, each part with rows of both labels.

    Rows of the rarer label go to as many parts as it takes for every other row to find partners.
    """
    parts = -(-max(n_good, n_bad) // PART_ROWS)
    copies = min(parts, -(-parts * PARTNERS // min(n_good, n_bad)))

    def dealt(rows: DataFrame, times: int, name: str) -> DataFrame:
        part = F.explode(F.transform(F.sequence(F.lit(0), F.lit(times - 1)), lambda i: F.pmod(F.col("mark") + i, F.lit(parts))))
        return rows.select(part.alias("part"), F.lit(name).alias("label"), "features")

    rows = dealt(good, copies if n_good < n_bad else 1, "good").union(dealt(bad, copies if n_bad <= n_good else 1, "bad"))
    lists = [F.sort_array(F.collect_list(F.when(F.col("label") == name, F.col("features")))).alias(name) for name in ("good", "bad")]
    return stored(rows.groupBy("part").agg(*lists).select("good", "bad"), "preference-pairs")


def learn_preferences(good: DataFrame, bad: DataFrame, threshold: float = 0.3, penalty: float = 1e-4) -> PreferenceModel:
    """Fit the weights to pairs of good and bad rows (mark, features) by Newton steps on the logistic loss."""
    n_good, n_bad = good.count(), bad.count()
    size = 2 * (len(CLASSES) + 4)
    if not (n_good and n_bad):
        return PreferenceModel(np.zeros(size), np.ones(size), np.zeros(size), 0.0, 1.0, 0.5)

    def matrix(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        rows = matrix(batch.column(0))
        return np.concatenate((rows.sum(axis=0), (rows**2).sum(axis=0)))

    every = good.union(bad)
    first, second = summed(every.select("features"), moments).reshape(2, size) / (n_good + n_bad)
    mean, spread = first, np.sqrt(np.maximum(second - first**2, 0)) + 1e-6
    pairs, weights = dealt_pairs(good, bad, n_good, n_bad), np.zeros(size)

    def derivatives(batch: pa.RecordBatch) -> np.ndarray:
        total = np.zeros(1 + size + size * size)
        for i in range(batch.num_rows):
            rng = np.random.default_rng(11)
            a, b = (rng.permutation(matrix(c.slice(i, 1).flatten())) / spread for c in batch.columns)
            at = np.arange(max(len(a), len(b)))
            for turn in range(TURNS if len(a) and len(b) else 0):
                gap = a[at % len(a)] - b[(at + turn) % len(b)]
                lost = 1 / (1 + np.exp(np.clip(gap @ weights, -30, 30)))
                bend = (gap * (lost * (1 - lost))[:, None]).T @ gap
                total += np.concatenate(([len(at)], gap.T @ lost, bend.ravel()))
        return total

    for _ in range(25):
        total = summed(pairs, derivatives)
        slope = total[1 : size + 1] / total[0] - penalty * weights
        bend = total[size + 1 :].reshape(size, size) / total[0] + penalty * np.eye(size)
        step = np.linalg.solve(bend, slope)
        weights = weights + step * min(1.0, 2.0 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    raw = sum((F.col("features")[i] - float(mean[i])) * float(weights[i] / spread[i]) for i in range(size))
    ranks = F.percentile_approx("raw", n_bad / (n_good + n_bad), 100_000).alias("cut"), F.stddev_pop("raw").alias("width")
    found = every.select(raw.alias("raw")).agg(*ranks).first()
    return PreferenceModel(mean, spread, weights, found.cut, found.width / 4 + 1e-9, threshold)


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and the features of every document."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = text_features(batch.column(1))
            ends = pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, pa.array(rows.ravel()))], [id_col, "features"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(measure, f"`{id_col}` {kind}, features array<double>")


def by_label(features: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(mark, features) of all good and of all bad labelled documents; the mark deals them into parts."""
    known = labels.where("quality in (0, 1)").select("doc_id", "quality")
    rows = stored(features.join(known, "doc_id").select(F.xxhash64("doc_id").alias("mark"), "quality", "features"), "labelled-features")
    return tuple(rows.where(F.col("quality") == label).select("mark", "features") for label in (1, 0))


def labelled_features(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Features of all good and of all bad labelled documents."""
    return by_label(measured(docs), labels)


def score_features(features: DataFrame, model: PreferenceModel, id_col: str = "doc_id") -> DataFrame:
    """One row per measured document: its id and its score from 0 to 1."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, len(model.weights))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(rows), pa.float64())], [id_col, "score"])

    return features.select(id_col, "features").mapInArrow(score, f"`{id_col}` {features.schema[id_col].dataType.simpleString()}, score double")


def score_quality(docs: DataFrame, model: PreferenceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and its score from 0 to 1."""
    return score_features(measured(docs, id_col, text_col), model, id_col)


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed fifth of the documents, which no model learns from."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def run_preference_quality(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Quality of every document of a folder, learned from the labels outside the held-out fifth."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    features = stored(measured(docs), "text-features")
    model = learn_preferences(*by_label(features, labels.where(~held_out())), threshold)
    scored = score_features(features, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
