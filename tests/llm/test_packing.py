"""Packing: ids against the tokenizer itself, gapless sequences, and few of them."""

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from campaignlens.llm.packing import pack_documents, pack_in_order, plan_packing, read_ranks, sequences

# Invented for the test: unusual white space, special-token text and empty texts.
ODD = [
    None, "", " ", "\n\n", "a", " a", "a ", "a  b\n\n c\t\td \r\n", "it's  they'll \n\nso", "x  y　\n z", " ",
    "“quoted” — text…", "<|endoftext|> <|endoftext|>", "one<|endoftext|>\n two <|endoftext", "<|endoftext|>", "mañana\x0b\x0cüber\x85 x", "12 345,6  7", "a\n", "日本語 テキスト", "z" * 5000,
]


def check(docs, placed, capacity):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in placed:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    assert set(by_doc) == set(docs)
    for doc, text in docs.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        at = 0
        for k, r in enumerate(sorted(by_doc[doc], key=lambda r: r.piece)):
            assert (r.piece, r.start) == (k, at)
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at : at + r.length], "<u4").tobytes()), (doc, k)
            assert r.length == capacity or k == 0
            at += r.length
        assert at == len(ids)
    for rows in by_sequence.values():
        at = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= capacity
    return len(by_sequence), sum(r.length for r in placed)


def test_odd_texts_and_ids(spark):
    docs = dict(enumerate(ODD * 3))
    rows = spark.createDataFrame([(i, t, 1) for i, t in docs.items()], "doc_id long, text string, length int")
    placed = pack_documents(rows, read_ranks(), capacity=64, with_ids=True)
    count, _ = check(docs, placed.collect(), 64)
    packed = sequences(placed).collect()
    assert len(packed) == count and all(len(r.ids) <= 64 for r in packed)
    assert pack_documents(rows.where("false"), read_ranks()).count() == 0


def test_stored_documents_pack_tightly(spark, data_dir):
    from campaignlens.llm.packing import run_packing

    folder = f"{data_dir}/sf0.01"
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    count, tokens = check(docs, run_packing(spark, folder).collect(), 1024)
    assert count <= tokens / 1024 * 1.005 + 1


def test_sequences_follow_the_stored_order(spark, tmp_out):
    texts = {i: "a b c d e f g" if i % 3 else "x " * 40 for i in range(600)}
    for name, key in (("up", 1), ("down", -1)):
        rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
        rows.orderBy(rows["doc_id"] * key).write.option("maxRecordsPerFile", 70).parquet(f"{tmp_out}/{name}")
        placed = pack_in_order(spark.read.parquet(f"{tmp_out}/{name}"), read_ranks(), capacity=64, with_ids=True).collect()
        count, _ = check(texts, placed, 64)
        assert {r.sequence_id for r in placed} == set(range(count))
        first = [r.doc_id * key for r in sorted(placed, key=lambda r: r.sequence_id) if r.offset == 0]
        assert first == sorted(first)


def test_plan_uses_every_piece_once():
    rng = np.random.default_rng(3)
    for size in (8, 60, 1024):
        for high in (1, 3, 200):
            counts = rng.integers(0, high, size + 1)
            counts[0] = 0
            used = np.zeros(size + 1, int)
            plan = plan_packing(counts, size)
            for pattern, often in plan:
                assert sum(pattern) <= size and often > 0
                np.add.at(used, list(pattern), often)
            assert (used == counts).all() and len(plan) <= 2 * size + 2
