"""Mine hard negatives for contrastive training: rows of another label that score almost like a true match.

Every anchor has positives, its best-scoring rows of the same label.  The hard negatives of
an anchor and a positive are the best rows of other labels whose score lies in a window
below the positive's score: high enough to be hard, not so high that the label is in doubt.

Both searches follow Fagin's threshold algorithm.  A block of candidates keeps one list for
each dimension, sorted by that component.  An anchor reads each list from the end that its
own component's sign favours, scores the rows that it meets, and stops once no unread row
can score as high as the last one it would return.  Components are scaled and floored to
whole numbers, so scores and bounds are exact.

Results by case: rows with a null label, a null or empty vector, or a component that is null,
NaN or infinite take no part; only vectors of equal length are compared; ties go to the
smaller id; an anchor without other rows of its label, or a window without rows, gives no
rows; repeated ids are rows of their own, but an anchor is never matched with its own id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaignlens.llm.vectors import as_rows, block_count, finite_vectors, in_cells
from campaignlens.tables import read_table, stored

LOWEST, HIGHEST = -(2**63), 2**63 - 1


@dataclass(frozen=True)
class NegativeRules:
    """How many positives and negatives to return, and the window of a negative's score in percent of the positive's."""

    positives: int = 5
    negatives: int = 5
    least_percent: int = 80
    most_percent: int = 100
    scale: int = 256


class SortedLists:
    """Candidates with one list of row numbers for each dimension, in rising order of that component."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray) -> None:
        self.ids, self.rows = ids, rows
        self.order = np.argsort(rows, axis=0, kind="stable")
        self.doubles = rows.astype(np.float64)
        self.largest = float(np.abs(self.doubles).max(initial=0)) * rows.shape[1]

    def scores(self, rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        """Exact inner products; doubles hold them as long as no sum can reach 2**52."""
        if self.largest * float(np.abs(anchor).max(initial=0)) < 2**52:
            return (self.doubles[rows] @ anchor.astype(np.float64)).astype(np.int64)
        return self.rows[rows] @ anchor

    def read(self, anchor: np.ndarray, first: int = 32) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Yield (rows, scores, bound) of newly met rows; no row met later scores above the bound.

        The lists are read side by side to the same depth, which doubles with every step.
        """
        count, met, depth = len(self.ids), np.zeros(len(self.ids), dtype=bool), 0
        used = np.flatnonzero(anchor)
        rising = anchor[used] < 0
        while depth < count:
            end = min(count, max(first, 2 * depth)) if len(used) else count
            if end < count:
                places = np.arange(depth, end)[:, None]
                at = self.order[np.where(rising, places, count - 1 - places), used]
                seen = np.zeros(count, dtype=bool)
                seen[at] = True
                new = np.flatnonzero(seen & ~met)
                bound = int(anchor[used] @ self.rows[at[-1], used])
            else:
                new, bound = np.flatnonzero(~met), LOWEST
            met[new] = True
            yield new, self.scores(new, anchor), bound
            depth = end


def best_in_windows(
    lists: SortedLists, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[int, int]], k: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window (lowest, highest score): ids and scores of its best ``k`` allowed rows."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in windows]
    unfinished = set(range(len(windows)))
    for rows, scores, bound in lists.read(anchor):
        fits = allowed[rows]
        ids, scores = lists.ids[rows[fits]], scores[fits]
        for w in list(unfinished):
            low, high = windows[w]
            inside = (scores >= low) & (scores <= high)
            all_ids = np.concatenate((found[w][0], ids[inside]))
            reached = np.concatenate((found[w][1], scores[inside]))
            top = np.lexsort((all_ids, -reached))[:k]
            found[w] = all_ids[top], reached[top]
            if bound < low or (len(top) == k and bound < reached[top[-1]]):
                unfinished.remove(w)
        if not unfinished:
            break
    return found


def _search_cells(anchors: DataFrame, rows: DataFrame, names: list[str], search: Callable[[dict, SortedLists, np.ndarray], Iterator[tuple]]) -> DataFrame:
    """The columns that ``search`` yields for every anchor of a cell over the sorted lists of the cell's candidates."""

    def cell(asked: pa.Table, candidates: pa.Table) -> pa.Table:
        found: list[tuple] = [(np.zeros(0, np.int64),) * len(names)]
        if asked.num_rows and candidates.num_rows:
            lists = SortedLists(candidates["id"].to_numpy(), as_rows(candidates["vector"], asked["dim"][0].as_py()))
            labels = candidates["label"].to_numpy()
            for anchor in asked.to_pylist():
                found.extend(search(anchor, lists, labels))
        return pa.table({name: np.concatenate(parts) for name, parts in zip(names, zip(*found, strict=True), strict=True)})

    keys = ["dim", "row", "column"]
    schema = ", ".join(f"{name} long" for name in names)
    return anchors.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(cell, schema)


def _best(rows: DataFrame, keys: list[str], score: str, id_col: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), id_col)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    rules: NegativeRules = NegativeRules(),
    block_rows: int = 8192,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for every row that satisfies ``is_anchor``.

    Anchors and candidates are dealt into blocks of about ``block_rows`` rows, and every two
    blocks meet in one task, so a label that holds most of the table is no group of its own.
    """
    rows = finite_vectors(vectors.where(F.col(label_col).isNotNull()), vector_col).select(
        F.col(id_col).cast("long").alias("id"),
        F.size(vector_col).alias("dim"),
        F.transform(vector_col, lambda x: F.floor(x * rules.scale)).alias("vector"),
        F.col(label_col).cast("long").alias("label"),
        is_anchor.alias("asked"),
    )
    rows = stored(rows, "labelled-vectors")
    anchors, candidates = rows.where("asked").drop("asked"), rows.drop("asked")
    across, down = (block_count(n, block_rows) for n in rows.agg(F.count("*"), F.count_if("asked")).first())

    def positives(anchor: dict, lists: SortedLists, labels: np.ndarray) -> Iterator[tuple]:
        allowed = (labels == anchor["label"]) & (lists.ids != anchor["id"])
        every_score = [(LOWEST, HIGHEST)]
        for ids, scores in best_in_windows(lists, np.array(anchor["vector"]), allowed, every_score, rules.positives):
            yield np.full(len(ids), anchor["id"]), ids, scores

    def negatives(anchor: dict, lists: SortedLists, labels: np.ndarray) -> Iterator[tuple]:
        allowed = (labels != anchor["label"]) & (lists.ids != anchor["id"])
        targets = anchor["positive_scores"]
        windows = [(-(-rules.least_percent * s // 100), rules.most_percent * s // 100) for s in targets]
        best = best_in_windows(lists, np.array(anchor["vector"]), allowed, windows, rules.negatives)
        for target, (ids, scores) in zip(targets, best, strict=True):
            yield np.full(len(ids), anchor["id"]), np.full(len(ids), target), ids, scores

    left, right = in_cells(anchors, candidates, down, across)
    matches = _search_cells(left, right, ["anchor_id", "positive_id", "positive_score"], positives)
    matches = stored(_best(matches, ["anchor_id"], "positive_score", "positive_id", rules.positives).drop("rank"), "positives")
    targets = matches.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("positive_scores"))
    left, right = in_cells(anchors.join(targets, "id"), candidates, down, across)
    near = _search_cells(left, right, ["anchor_id", "positive_score", "negative_id", "negative_score"], negatives)
    keys = ["anchor_id", "positive_score"]
    near = _best(near, keys, "negative_score", "negative_id", rules.negatives)
    return matches.join(near, keys).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def run_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth embedding of a folder.

    Every seventh row takes the next of the ten labels first, so that labels also differ within a cluster.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, folder, "embeddings").withColumn("label", label)
    return hard_negatives(vectors, F.col("vec_id") % 100 == 0)
