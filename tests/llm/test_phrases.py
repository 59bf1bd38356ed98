"""Mined phrases against plain counters, and what a Misra-Gries summary must keep."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from campaignlens.llm.phrases import PhraseRules, Summary, mine_phrases, run_phrases


def brute_force(docs, least, top, longest=5):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = set()
    for lang, found in counts.items():
        frequent = {p: f for p, f in found.items() if len(p) > 1 and f >= least}
        covered = set()
        for p, f in frequent.items():
            parts = {p[i : i + n] for n in range(2, len(p)) for i in range(len(p) - n + 1)}
            covered |= {q for q in parts if 100 * f >= 100 * found[q]}
        rows = []
        for p, a in frequent.items():
            if p not in covered:
                cuts = [(1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                rows.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return out


def test_made_up_texts(spark):
    rng = random.Random(9)
    words = ["the", "Of", "new", "york", "city", "é", "日本", "a-b", "x", "en", "de"]
    docs = []
    for i in range(900):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\n", " "]) for _ in range(rng.randrange(40)))
        docs.append((rng.choice(["en", "en", "de", None, "und", ""]), text + " San Francisco bay area now" * (i % 3)))
    docs += [("en", None), ("en", ""), ("fr", " ., "), ("xx", "one two"), *docs[:50]]
    table = spark.createDataFrame([(*d, 1, "k") for d in docs], "lang string, text string, n int, phrase string")
    for least, top, size in ((20, 2000, 4_000_000), (5, 30, 500)):
        rules = PhraseRules(least=least, top=top, words_at_once=size)
        expected = brute_force(docs, least, top)
        assert len(expected) > 60
        assert {tuple(r) for r in mine_phrases(table, rules).collect()} == expected
    assert mine_phrases(table.where("false")).count() == 0


def test_stored_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = [(r.lang, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").select("lang", "text").collect()]
    assert {tuple(r) for r in run_phrases(spark, folder).collect()} == brute_force(docs, 100, 2000)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.tuples(st.integers(0, 60), st.integers(1, 9)), max_size=40), max_size=12), st.integers(2, 40), st.integers(1, 20))
def test_no_frequent_key_is_lost(parts, least, counters):
    summary, true = Summary(least, counters), Counter()
    for part in parts:
        for key, count in part:
            true[key] += count
        summary.add(np.array([k for k, _ in part], np.int64), np.array([c for _, c in part], np.int64))
    kept = set(summary.survivors().tolist())
    assert {k for k, c in true.items() if c >= least} <= kept
    if counters * least > sum(true.values()):
        assert summary.counters == counters
