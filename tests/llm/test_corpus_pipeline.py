"""The whole pipeline over stored documents: columns, decisions and places."""

import zlib

import numpy as np

import corpus_pipeline


def test_stages_and_result(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids, columns = {r.doc_id for r in docs.select("doc_id").collect()}, docs.columns
    placed = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in placed}
    assert kept < ids and len(kept) > len(ids) / 2
    assert len({(r.sequence_id, r.offset) for r in placed}) == len(placed)
    assert all(len(r.ids) == r.length and zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in placed)
    empty = docs.where("false")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        empty = stage(spark, empty, folder)
        assert empty.columns == columns and empty.count() == 0


def test_mixing_decides_the_order_of_sequences(spark, data_dir, monkeypatch):
    folder = f"{data_dir}/sf0.001"
    places = []
    for stages in (corpus_pipeline.STAGES, [s for s in corpus_pipeline.STAGES if s[0] != "source_mixing"]):
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        rows = corpus_pipeline.run(spark, folder).collect()
        places.append({(r.doc_id, r.piece): (r.sequence_id, r.offset) for r in rows})
    assert places[0].keys() == places[1].keys() and places[0] != places[1]
