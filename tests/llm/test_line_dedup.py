"""Line removal against a plain version, and an index that deletions bring back to its earlier state."""

import hashlib
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from campaignlens.llm.line_dedup import CuckooFilter, LineIndex, drop_repeated_lines, run_line_dedup, without_repeated_lines


def plain(docs):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate({i: i + 32 for i in range(65, 91)})

    held = defaultdict(set)
    for i, text in docs.items():
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10:
                held[key(line)].add(i)
    out = {}
    for i, text in docs.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(held.get(key(x), ())) < 2 or min(held[key(x)]) == i]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


# Texts invented for the test.
DOCS = {
    1: "Shared line here\nown words of one\n\nshort",
    2: None,
    3: "  SHARED line HERE \t\nshort\nshared line here\nown words of three\r",
    4: "",
    5: "éééééééééé\nxéééé éééé\n" + "y" * 70000,
    6: "éééééééééé\nÉÉÉÉÉÉÉÉÉÉ\n\n" + "y" * 70000 + "\n",
    7: "own words of three\nown words of one",
    8: "shared line here",
}


def frame(spark, docs):
    return spark.createDataFrame([(t, i, 9) for i, t in docs.items()], "text string, doc_id long, keys int")


def test_made_up_lines(spark):
    docs = frame(spark, DOCS)
    out = drop_repeated_lines(docs)
    assert out.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in out.collect()} == plain(DOCS)
    assert drop_repeated_lines(docs.where("false")).count() == 0


def test_increments_and_deletions(spark):
    parts = [{k: v for k, v in DOCS.items() if k % 3 == m} for m in range(3)]
    index = LineIndex.empty(spark, shards=3)
    for part in parts:
        index = index.insert(frame(spark, part))
    counts = sorted(map(tuple, index.counts.collect()))
    assert counts == sorted(map(tuple, LineIndex.empty(spark).insert(frame(spark, DOCS)).counts.collect()))
    left = {k: v for k, v in DOCS.items() if k not in parts[1]}
    index = index.delete(frame(spark, parts[1]).select("doc_id"))
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in without_repeated_lines(frame(spark, left), index).collect()} == plain(left)
    index = index.insert(frame(spark, parts[1]))
    assert sorted(map(tuple, index.counts.collect())) == counts


def test_stored_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    expected = {i: (n, d, hashlib.sha256(t.encode()).hexdigest()) for i, (n, d, t) in plain(docs).items()}
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in run_line_dedup(spark, folder).collect()} == expected


def test_filter_holds_and_forgets():
    hashes = np.random.default_rng(2).integers(1, 2**63, 50_000, dtype=np.uint64)
    made = CuckooFilter.load(CuckooFilter.of(hashes[:25_000]).dump())
    assert made.has(hashes[:25_000]).all() and made.has(hashes[25_000:]).mean() < 0.001
    made.remove(hashes[:20_000])
    assert made.has(hashes[20_000:25_000]).all() and made.has(hashes[:20_000]).mean() < 0.001
    made.remove(hashes[20_000:25_000])
    assert not made.table.any()


@pytest.mark.parametrize("newest_first", [False, True])
def test_deletions_keep_every_other_key(spark, newest_first):
    def numbered(begin, end):
        line = F.concat(F.lit("made-up line "), "id")
        lines = spark.range(begin, end).groupBy(F.expr("id div 1000").alias("doc_id"))
        return lines.agg(F.concat_ws("\n", F.collect_list(line)).alias("text"))

    index = LineIndex.empty(spark, shards=1).insert(numbered(0, 150_000)).insert(numbered(150_000, 250_000))
    order = F.col("number").desc() if newest_first else F.col("number")
    index = replace(index, filters=index.filters.coalesce(1).sortWithinPartitions(order))
    index = index.delete(spark.range(0, 140))
    held = np.array([r.key_a for r in index.counts.select("key_a").collect()], np.int64).view(np.uint64)
    filters = [CuckooFilter.load(r.filter) for r in index.filters.collect()]
    assert len(held) == 110_000 and np.any([f.has(held) for f in filters], axis=0).all()
    assert sum(int((f.table > 0).sum()) for f in filters) == len(held)
