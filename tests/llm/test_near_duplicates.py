"""Near-duplicates against all pairs compared one by one."""

import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from campaignlens.llm import near_duplicates as search
from campaignlens.llm.components import components
from campaignlens.llm.near_duplicates import NearRules, drop_near_duplicates, linked_classes, near_duplicates, run_near_duplicates, signatures


def shingles(text):
    words = [w.translate({i: i + 32 for i in range(65, 91)}) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def brute_force(docs):
    sets = {i: shingles(t) for i, t in docs.items()}
    where = defaultdict(set)
    for i, s in sets.items():
        for x in s:
            where[x].add(i)
    root = {i: i for i in docs}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, s in sets.items():
        shared = defaultdict(int)
        for x in s:
            for j in where[x]:
                shared[j] += j < i
        for j, n in shared.items():
            if n and 100 * n >= 75 * (len(s) + len(sets[j]) - n):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in docs}


def check(rows, docs):
    expected = brute_force(docs)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def made_up(seed, groups, copies, length):
    """Invented texts: copies of some base texts with a few words changed, so that chains of links occur."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(3000)]
    texts = [None, "", " \n", "one", "ONE", "one two", "Two one"]
    for _ in range(groups):
        base = rng.choices(words, k=length)
        for _ in range(rng.choice(copies)):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, length // 25))):
                copy[rng.randrange(length)] = rng.choice(words)
            texts.append(" ".join(copy) if rng.random() < 0.7 else " ".join(copy).upper() + "\n")
    rng.shuffle(texts)
    return dict(enumerate(texts))


def test_made_up_groups(spark):
    docs = made_up(4, 40, (1, 2, 5, 30), 90)
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs.items()], "doc_id long, text string, component string")
    check(near_duplicates(frame).collect(), docs)
    check(near_duplicates(frame, rules=NearRules(small_bucket=4)).collect(), docs)
    check(near_duplicates(frame, rules=NearRules(small_bucket=1, block=3)).collect(), docs)
    kept = drop_near_duplicates(frame)
    assert kept.columns == frame.columns
    assert {r.doc_id for r in kept.collect()} == {c for _, c in brute_force(docs).values()}
    assert near_duplicates(frame.where("false")).count() == 0


def test_a_group_just_below_the_limit_makes_no_pairs(spark):
    rng, rules = random.Random(8), NearRules()
    words = [f"w{i}" for i in range(3000)]
    base, made = rng.choices(words, k=170), {}
    for size in (100, 250):
        docs = {}
        for i in range(size):
            copy = list(base)
            for place in rng.sample(range(170), 5):
                copy[place] = rng.choice(words)
            docs[i] = " ".join(copy)
        frame = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
        classes = signatures(frame, rules, "doc_id", "text").select("id", "signature")
        made[size] = linked_classes(classes, frame.withColumnRenamed("doc_id", "id"), rules).count()
        check(near_duplicates(frame).collect(), docs)
    assert made[250] < 4 * 250 and made[100] < 4 * 100, made


def test_a_large_group_with_few_others_in_its_buckets_is_joined_by_stars_once(spark, monkeypatch):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    base, docs, passes = rng.choices(words, k=170), {}, []
    for i in range(180):
        copy = list(base)
        for place in rng.sample(range(170), 1 if i < 160 else 6):
            copy[place] = rng.choice(words)
        docs[i] = " ".join(copy)
    confirmed = search.confirmed
    monkeypatch.setattr(search, "confirmed", lambda *given: passes.append(1) or confirmed(*given))
    frame = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    check(near_duplicates(frame).collect(), docs)
    assert len(passes) == 1


def test_stored_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    check(run_near_duplicates(spark, folder).collect(), docs)


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b")).union(spark.sql("select 900L, 950L"))
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {**dict.fromkeys(range(300), 0), 900: 900, 950: 900}
