"""Quality scores: accuracy on labelled documents that the model did not learn from."""

from zlib import crc32

import numpy as np
from pyspark.sql import functions as F

from campaignlens.llm.preference_quality import dealt_pairs, labelled_features, learn_preferences, run_preference_quality, score_quality


def test_held_out_accuracy(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    rows = run_preference_quality(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").collect()
    good = np.array([r.quality == 1 for r in rows])
    score = np.array([r.score for r in rows])
    predicted = np.array([r.predicted == 1 for r in rows])
    wins = (score[good][:, None] > score[~good]).mean()
    print("pairs won", wins, "found good", predicted[good].mean(), "found bad", (~predicted[~good]).mean())
    assert wins > 0.95
    assert predicted[good].mean() > 0.95 and (~predicted[~good]).mean() > 0.85


def test_every_fifth_checksum_is_held_out(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = run_preference_quality(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    for r in rows:
        assert r.held_out == (crc32(str(r.doc_id).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3)


def test_odd_rows_and_missing_labels(spark):
    # Texts invented for the test.
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, "x " * 50000, "c")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, 1, 0), (9, 0, 0), (2, None, 1)], "doc_id long, quality int, toxic int")
    model = learn_preferences(*labelled_features(docs, labels))
    assert {r.doc_id: r.score for r in score_quality(docs, model).collect()} == {1: 0.5, 2: 0.5, 3: 0.5}
    assert score_quality(docs.where("false"), model).count() == 0


def test_every_labelled_document_counts(spark):
    # Features made up for the test: 30,000 bad rows, and 40 good ones that differ in the first feature only.
    size = 20
    row = [F.rand(i + 1) for i in range(1, size)]
    bad = spark.range(30_000).select(F.xxhash64("id").alias("mark"), F.array(F.rand(1), *row).alias("features"))
    good = spark.range(40).select(F.xxhash64("id").alias("mark"), F.array(F.rand(1) + 2, *row).alias("features"))
    parts = dealt_pairs(good, bad, 40, 30_000).select(F.size("good").alias("g"), F.size("bad").alias("b")).collect()
    assert sum(r.b for r in parts) == 30_000 and all(r.g == 40 for r in parts) and max(r.b for r in parts) < 1300
    model = learn_preferences(good, bad)
    assert np.abs(model.weights[1:size]).max() < model.weights[0] / 3
    assert abs(model.mean[0] - (30_000 * 0.5 + 40 * 2.5) / 30_040) < 0.01
