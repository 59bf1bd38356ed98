"""Mixing: every prefix of the stream stays within a block of each source's share."""

from collections import Counter
from fractions import Fraction
from math import ceil, floor

from campaignlens.llm.mixing import mix_sources, plan_blocks, run_mixing, schedule


def test_every_prefix_is_within_one_block():
    many = {str(i): i**2 + 1 for i in range(30)}
    for weights in ({"a": 1, "b": 1, "c": 1}, {"a": 0.7, "b": 0.05, "c": 0.25}, {"a": 1, "rare": 0.0003, "b": 2**0.5}, many):
        total, seen = sum(weights.values()), Counter()
        for n, (s, block, phase, release, deadline, slot) in enumerate(plan_blocks(dict.fromkeys(weights, 10**9), weights)):
            assert (slot, block, phase) == (n, seen[s], 0) and release <= slot < deadline
            seen[s] += 1
            assert all(abs(seen[s] - (n + 1) * w / total) < 1 for s, w in weights.items())
            if n == 30_000:
                break


def plain_plan(weights, slots):
    """Earliest deadline first, looking at every source anew for each slot."""
    share = {s: Fraction(w) / sum(map(Fraction, weights.values())) for s, w in weights.items()}
    done, out = dict.fromkeys(weights, 0), []
    for slot in range(slots):
        ready = [(ceil((k + 1) / share[s]), s) for s, k in done.items() if floor(k / share[s]) <= slot]
        deadline, s = min(ready)
        out.append((s, done[s], floor(done[s] / share[s]), deadline, slot))
        done[s] += 1
    return out


def test_plan_equals_a_plain_one():
    for weights in ({"a": 1, "b": 1, "c": 1}, {"a": 0.7, "b": 0.05, "c": 0.25}, {"a": 5, "b": 2**0.5, "c": 0.01, "d": 3}):
        plan = plan_blocks(dict.fromkeys(weights, 10**6), weights)
        expected = plain_plan(weights, 2000)
        assert [(s, k, release, deadline, slot) for (s, k, _, release, deadline, slot), _ in zip(plan, expected)] == expected


def test_phases_use_every_block_once():
    blocks = {"a": 5000, "b": 3, None: 700, "late": 40}
    plan = list(plan_blocks(blocks, {"a": 1, "b": 1, None: 2}))
    assert [p[5] for p in plan] == list(range(sum(blocks.values())))
    assert {(s, k) for s, k, *_ in plan} == {(s, k) for s, n in blocks.items() for k in range(n)}
    assert min(p[5] for p in plan if p[0] == "late") >= 5703


def test_documents_keep_their_share(spark):
    rows = [(i, "hot" if i % 3 else f"s{i % 4}", "x" * (i % 50), 1) for i in range(4000)]
    rows += [(5000, None, None, 1), (5001, "s1", "", 1), (5001, "s1", "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, block int")
    out = schedule(docs, {"hot": 1, "s0": 1, "s1": 1}, block_chars=500).collect()
    assert Counter(r.doc_id for r in out) == Counter(r[0] for r in rows)
    assert all(r.release <= r.slot < r.deadline for r in out)
    assert len({(r.slot, r.source, r.block) for r in out}) == len({r.slot for r in out})
    mixed = mix_sources(docs, block_chars=500)
    assert mixed.columns == docs.columns
    assert Counter(map(tuple, mixed.collect())) == Counter(map(tuple, docs.collect()))
    assert schedule(docs.where("false")).count() == 0
    assert mix_sources(docs.where("false")).count() == 0


def test_stored_documents(spark, data_dir):
    rows = run_mixing(spark, f"{data_dir}/sf0.001").collect()
    assert len({r.doc_id for r in rows}) == len(rows) == spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").count()
