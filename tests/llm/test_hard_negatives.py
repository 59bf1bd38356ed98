"""Hard negatives against every pair scored one by one."""

import math
import random

from pyspark.sql import functions as F

from campaignlens.llm.hard_negatives import hard_negatives, run_hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, dim int"


def brute_force(rows, every):
    whole = {
        i: ([math.floor(256 * x) for x in v], label)
        for i, v, label in rows
        if v and label is not None and all(x is not None and math.isfinite(x) for x in v)
    }
    out = set()
    for anchor in (i for i in whole if i % every == 0):
        vector, label = whole[anchor]
        scored = sorted(
            (-sum(a * b for a, b in zip(vector, v)), i, other == label)
            for i, (v, other) in whole.items()
            if i != anchor and len(v) == len(vector)
        )
        for p, positive in [(-s, i) for s, i, same in scored if same][:5]:
            fits = [(-s, i) for s, i, same in scored if not same and 80 * p <= -100 * s <= 100 * p]
            out |= {(anchor, positive, n + 1, i, p, s) for n, (s, i) in enumerate(fits[:5])}
    return out


def mined(rows, spark, every, **options):
    table = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA)
    return {tuple(r) for r in hard_negatives(table, F.col("vec_id") % every == 0, **options).collect()}


def test_made_up_vectors(spark):
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0, 1) for _ in range(6)], min(i % 9, 3)) for i in range(500)]
    rows += [(i, rows[0][1], i % 2) for i in range(500, 530)]
    rows += [(600, None, 1), (610, [], 1), (620, [1.0] * 6, None), (630, [1.0] * 5 + [None], 1), (640, [math.nan] * 6, 1)]
    rows += [(650, [0.0] * 6, 2), (660, [2.0, 1.0], 1), (661, [2.0, 1.0], 1), (662, [1.9, 1.0], 2), (670, [1e6] * 6, 3), (671, [9e5] * 6, 3)]
    expected = brute_force(rows, 10)
    assert len(expected) > 500
    assert mined(rows, spark, 10) == expected
    assert mined(rows, spark, 10, block_rows=60) == expected


def test_without_rows_or_matches(spark):
    assert mined([], spark, 1) == set()
    assert mined([(1, [1.0, 0.0], 1), (2, [1.0, 0.0], 2)], spark, 1) == set()


def test_stored_vectors(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    stored_rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    rows = [(r.vec_id, r.embedding, (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label) for r in stored_rows]
    assert {tuple(r) for r in run_hard_negatives(spark, folder).collect()} == brute_force(rows, 100)
