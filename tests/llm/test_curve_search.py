"""Neighbours found along the curves against every pair scored one by one."""

import math

import numpy as np
from pyspark.sql import functions as F

from campaignlens.llm.curve_search import CurveRules, hilbert_keys, near_products, run_curve_search

SCHEMA = "vec_id long, embedding array<double>, id int, score int"


def brute_force(vectors, k, every):
    usable = {i: np.array(v) for i, v in vectors.items() if v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    out = {}
    for q in (i for i in usable if i % every == 0):
        scored = [(-float((usable[q] * v).sum()), i) for i, v in usable.items() if i != q and len(v) == len(usable[q])]
        out[q] = [(i, -s) for s, i in sorted(scored)[:k]]
    return out


def recall(rows, truth):
    found = {}
    for r in rows:
        found.setdefault(r.query_id, []).append(r)
    share = []
    for q, expected in truth.items():
        mine = sorted(found.get(q, []), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, len(expected) + 1))
        assert [(-r.score, r.vec_id) for r in mine] == sorted((-r.score, r.vec_id) for r in mine)
        assert q not in {r.vec_id for r in mine}
        share.append(len({r.vec_id for r in mine} & {i for i, _ in expected}) / max(len(expected), 1))
    assert set(found) <= set(truth)
    return sum(share) / len(share)


def test_the_curve_visits_every_cell_by_single_steps():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_made_up_vectors(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 12))
    vectors = {i: (centres[i % 40] + rng.normal(size=12) / 4).tolist() for i in range(3000)}
    common = vectors[7]
    vectors |= {i: common for i in range(3000, 4000)}
    vectors |= {5000: None, 5010: [], 5020: [1.0, None], 5030: [math.nan] * 12, 5040: [math.inf] * 12, 5050: [0.0] * 12}
    vectors |= {5060: [1.0, 2.0], 5061: [1.0, 2.0], 5062: [-3.0, 1.0]}
    table = spark.createDataFrame([(i, v, 1, 2) for i, v in vectors.items()], SCHEMA)
    truth = brute_force(vectors, 5, 20)
    assert [i for i, _ in truth[5060]] == [5061, 5062]
    rows = near_products(table, F.col("vec_id") % 20 == 0, 5, CurveRules(block_rows=300)).collect()
    assert recall(rows, truth) >= 0.95
    exact = {(q, i): s for q, found in brute_force(vectors, 5000, 20).items() for i, s in found}
    assert all(math.isclose(r.score, exact[r.query_id, r.vec_id], rel_tol=1e-12, abs_tol=1e-12) for r in rows)
    assert near_products(table.where("false"), F.col("vec_id") % 20 == 0).count() == 0


def test_stored_vectors(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    vectors = {r.vec_id: list(r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    assert recall(run_curve_search(spark, folder).collect(), brute_force(vectors, 20, 20)) >= 0.93
