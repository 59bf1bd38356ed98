"""Quality counts against a plain per-text version, and verdicts on made-up good and bad texts."""

import random
import re

import pytest

from campaignlens.llm.quality_bands import keep_good, quality_stats, run_quality_bands

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    text = text or ""
    words = WORD.findall(text)
    seen, dup = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            dup += line in seen
            seen.add(line)
    at = {}
    for i in range(len(words) - 7):
        at.setdefault(tuple(words[i : i + 8]), []).append(i)
    cover = {j for v in at.values() if len(v) > 1 for i in v for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(cover)


def prose(rng, n):
    parts = ["the", "on", "ti", "er", "re", "an", "ha", "st", "ou", "ing", "é", "ß", "wh", "ly"]
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n))


def made_up():
    """Texts invented for the test, odd ones included."""
    rng = random.Random(5)
    good = [prose(rng, n) for n in (25, 120, 700, 5000)]
    noise = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/ ", k=6000))
    half = prose(rng, 1500) + " " + " ".join(f"{'na' * 30}{i}" for i in range(400))
    odd = [None, "", " \n\t", "one", "a\n a\na\n\na", "x" * 70000, "é é ü\x0b\x0cü", "| # | $ <b>", "\n\n\n"]
    return good, [noise, "spam " * 300, half, *odd]


def test_counts_match_plain_version(spark):
    good, bad = made_up()
    texts = good + bad + good[:1]
    docs = spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    rows = {r.doc_id: r for r in quality_stats(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain(text), i
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert r.kept == (i < len(good) or i == len(texts) - 1), i


def test_every_part_of_a_text_is_tested(spark):
    # Prose and noise invented for the test.
    rng = random.Random(7)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/ "
    good, noise = prose(rng, 4000), "".join(rng.choices(letters, k=5000))
    texts = [good[:3500] + noise[:3500], noise[:3500] + good[:3500], good[:8140] + noise[:4060]]
    texts += [good[:n] for n in (4096, 4097, 7000, 8191, 12200)] + [good[:8100] + noise[:500]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sorted(quality_stats(docs).collect())
    assert [r.kept for r in rows] == [False] * 3 + [True] * 6
    assert all(0 <= r.bad_chunks <= 1 for r in rows)


def test_filter_keeps_columns_and_agrees(spark):
    good, bad = made_up()
    docs = spark.createDataFrame([(i, "k", t) for i, t in enumerate(good + bad)], "doc_id long, kept string, text string")
    out = keep_good(docs)
    assert out.schema == docs.schema
    assert {r.doc_id for r in out.collect()} == set(range(len(good)))
    assert keep_good(docs.where("false")).count() == 0
    assert quality_stats(docs.where("false")).count() == 0


@pytest.mark.parametrize("name", ["sf0.001"])
def test_stored_documents(spark, data_dir, name):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/{name}/documents.parquet").collect()}
    rows = run_quality_bands(spark, f"{data_dir}/{name}").collect()
    assert len(rows) == len(docs)
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain(docs[r.doc_id])
