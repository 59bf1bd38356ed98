"""Backoff scores against a plain version that counts n-grams in dictionaries."""

import math
import random
import re
from collections import Counter

import pytest

from campaignlens.llm.language_model import run_language_model, score_documents


def plain(docs, order=3):
    grams = {}
    for i, text in docs.items():
        words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        grams[i] = words, Counter(tuple(words[k : k + n]) for n in range(1, order + 1) for k in range(len(words) - n + 1))
    total = sum((c for _, c in grams.values()), Counter())
    corpus = sum(len(w) for w, _ in grams.values())
    out = {}
    for i, (words, own) in grams.items():
        score = 0.0
        for k in range(len(words)):
            for n in range(min(order, k + 1), 0, -1):
                gram = tuple(words[k - n + 1 : k + 1])
                seen = total[gram] - own[gram]
                if n == 1:
                    score += math.log(max(seen, 1) / max(corpus - len(words), 1)) + (order - 1) * math.log(0.4)
                elif seen:
                    score += math.log(seen / max(total[gram[:-1]] - own[gram[:-1]], seen)) + (order - n) * math.log(0.4)
                    break
        out[i] = (len(words), score / len(words) if words else None)
    return out


def check(rows, docs):
    expected = plain(docs)
    assert len(rows) == len(expected)
    for r in rows:
        assert r.n_words == expected[r.doc_id][0]
        assert r.score == (expected[r.doc_id][1] if r.score is None else pytest.approx(expected[r.doc_id][1])), r


def test_made_up_texts(spark):
    rng = random.Random(8)
    docs = {i: " ".join(rng.choices(["The", "the", "cat", "sat", "on", "a", "mat", "é"], k=rng.randint(1, 40))) for i in range(60)}
    docs |= {100: None, 101: "", 102: " \n", 103: "unheard", 104: "word " * 20000, 105: docs[3], 106: docs[3]}
    rows = spark.createDataFrame([(i, t, "x") for i, t in docs.items()], "doc_id long, text string, score string")
    check(score_documents(rows).collect(), docs)
    assert score_documents(rows.where("false")).count() == 0


def test_stored_documents(spark, data_dir):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()}
    check(run_language_model(spark, f"{data_dir}/sf0.001").collect(), docs)
