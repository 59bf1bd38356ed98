"""Exact search against every pair scored one by one."""

import math
import random

from pyspark.sql import functions as F

from campaignlens.llm.vector_search import run_vector_search, top_products


def brute_force(vectors, k=5, every=50):
    whole = {}
    for i, v in vectors.items():
        if v and all(x is not None and math.isfinite(x) for x in v):
            whole[i] = [math.floor(256 * x) for x in v]
    out = set()
    for q in (i for i in whole if i % every == 0):
        scored = [(-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q])]
        out |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(sorted(scored)[:k])}
    return out


def test_made_up_vectors(spark):
    rng = random.Random(1)
    vectors = {i: [rng.gauss(0, 1) for _ in range(8)] for i in range(400)}
    vectors |= {i: vectors[0] for i in range(400, 420)}
    vectors |= {500: None, 501: [], 550: [1.0, None], 600: [float("nan")] * 8, 650: [float("inf")] * 8, 700: [0.0] * 8}
    vectors |= {750: [1.0, 2.0], 751: [3.0, 1.0], 800: [1e6] * 8}
    rows = spark.createDataFrame([(i, v, i) for i, v in vectors.items()], "vec_id long, embedding array<double>, score int")
    for block_rows in (8192, 50):
        out = top_products(rows, F.col("vec_id") % 50 == 0, block_rows=block_rows)
        assert {tuple(r) for r in out.collect()} == brute_force(vectors)
    assert top_products(rows.where("false"), F.col("vec_id") % 50 == 0).count() == 0


def test_stored_vectors(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    vectors = {r.vec_id: r.embedding for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    assert {tuple(r) for r in run_vector_search(spark, folder).collect()} == brute_force(vectors)
