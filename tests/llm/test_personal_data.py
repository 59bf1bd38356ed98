"""Personal data: strict spans against the patterns as written, proposals on unseen examples."""

import re
from hashlib import sha256

from campaignlens.llm.personal_data import (
    find_spans,
    generated_examples,
    in_order,
    passes_luhn,
    personal_spans,
    proposals,
    redacted,
    run_personal_data,
    span_model,
    strict_spans,
    written,
)


def plain(text):
    text = text or ""
    out = []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        out.append((m.start(), 0, "email", m.end()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m.group().split(".")):
            out.append((m.start(), 1, "ip", m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = re.sub(r"\D", "", m.group())
        if 14 <= len(d) <= 19 and passes_luhn(d):
            out.append((m.start(), 2, "card", m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 10 <= len(re.sub(r"\D", "", m.group())) <= 15:
            out.append((m.start(), 3, "phone", m.end()))
    return ",".join(f"{k}:{s}:{e}" for s, _, k, e in sorted(out))


# Invented for the test; none of it belongs to a person.
TEXTS = [
    None, "", "no data at all. Version 1.2.3 of 2020-01-02, 12 345 pages", "é a.b+c@mail.example.com@x.yz, x@y",
    "1.2.3.4.5.6.7.8 and 999.1.1.1 and 0001.002.03.4", "4111 1111 1111 1111 or 4111-1111-1111-1112 4111111111111111",
    "+1 (443) 555-5793 +12 34 +1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6 7", "a" * 70000 + "@" + "b" * 300 + ".c" + "1" * 3000, "@" * 500, "x@-.- ._%@a.b.",
]


def test_strict_spans_follow_the_patterns():
    for text in TEXTS[:7] + TEXTS[8:]:
        assert written(in_order(strict_spans(text or ""))) == plain(text)
    assert strict_spans(TEXTS[7])[0] == (0, 70000 + 1 + 300 + 2 + 3000, "email")


def test_unseen_examples():
    hits = {True: [], False: []}
    for text, begin, end, kind, good in generated_examples(3000, seed=99):
        _, spans = find_spans(text, span_model())
        hits[good].append(any(s[0] < end and s[1] > begin for s in spans) if good else (begin, end, kind) in spans)
    assert sum(hits[True]) / len(hits[True]) > 0.7
    assert sum(hits[False]) / len(hits[False]) < 0.02


def test_common_short_forms():
    # Invented for the test; none of it belongs to a person.
    forms = {
        "phone": ["5551234567", "(555)123-4567", "0171 2345678", "555-123-4567"],
        "ip": ["fe80::1", "2001:db8::1", "::1", "2001:db8:1:2::ab"],
        "email": ["jo.doe at example.com", "jo.doe at example dot com"],
    }
    lead = {"phone": "please call ", "ip": "login from ", "email": "mail "}
    for kind, texts in forms.items():
        for inside in texts:
            text = f"{lead[kind]}{inside} today"
            span = (len(lead[kind]), len(lead[kind]) + len(inside), kind)
            assert span in proposals(text), text
            assert span in find_spans(text, span_model())[1], text
    assert find_spans("we met at example.com, order 5551234567 of 20141201, std::add, 12::30", span_model())[1] == []


def test_texts_in_spark(spark, data_dir):
    rows = spark.createDataFrame([(i, t, 3) for i, t in enumerate(TEXTS)], "doc_id long, text string, spans int")
    assert personal_spans(rows).count() == len(TEXTS) and personal_spans(rows.where("false")).count() == 0
    folder = f"{data_dir}/sf0.01"
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = run_personal_data(spark, folder).collect()
    added = 0
    for r in found:
        base = plain(docs[r.doc_id])
        assert r.base_sha256 == sha256(base.encode()).hexdigest()
        assert set(filter(None, base.split(","))) <= set(r.spans.split(","))
        added += len(list(filter(None, r.spans.split(",")))) - r.n_email - r.n_ip - r.n_card - r.n_phone
    assert added < 0.01 * len(docs)


def test_redaction():
    text = "write to jo.doe (at) example (dot) org or call (020) 555-0100 now"
    assert redacted(text, find_spans(text, span_model())[1]) == "write to [email] or call [phone] now"
