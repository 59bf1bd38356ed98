"""Find personal data: e-mail addresses, IP addresses, card numbers and phone numbers.

Well-formed data is found by strict patterns.  Looser patterns then propose further spans,
which may overlap: addresses spelled out or in brackets, numbers without a country code,
numbers with unusual separators, IPv6 addresses.  Boosted trees judge each proposal by its
format and by the words around it, and a threshold for each kind, set on examples that the
trees did not see, decides.  The examples are generated from common ways of writing
personal data and of writing dates, versions, prices, measures and other numbers.

Results by case: null and empty texts have no spans; whole texts are searched, however long;
a table without rows gives no rows; repeated rows are searched one by one; columns other
than the id and the text are ignored.  Positions count code points, ends are exclusive.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from campaignlens.llm.boosting import BoostedTrees, fit_trees
from campaignlens.tables import read_table

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, str]

LOCAL = re.compile(r"[A-Za-z0-9._%+-]*\Z")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def passes_luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def strict_spans(text: str) -> list[Span]:
    """Well-formed personal data: the leftmost matches of each kind that do not overlap and pass its test."""
    found: list[Span] = []
    after = 0
    at = text.find("@")
    while at >= 0:
        begin = at
        while begin > after:
            step = max(after, begin - 256)
            local = LOCAL.search(text, step, begin).start()
            begin, more = local, local == step and local > after
            if not more:
                break
        domain = DOMAIN.match(text, at + 1) if begin < at else None
        if domain:
            after = domain.end()
            found.append((begin, after, "email"))
        at = text.find("@", max(at + 1, after))
    for m in IP.finditer(text):
        parts = m.group().split(".")
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in parts):
            found.append((m.start(), m.end(), "ip"))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(d := _digits(m.group())) <= 19 and passes_luhn(d):
            found.append((m.start(), m.end(), "card"))
    for m in PHONE.finditer(text):
        if 10 <= len(_digits(m.group())) <= 15:
            found.append((m.start(), m.end(), "phone"))
    return found


_AT = r"\s?[\[({<]\s?(?:at|@)\s?[\])}>]\s?|\sat\s"
_DOT = r"\s?[\[({<]\s?(?:dot|\.)\s?[\])}>]\s?|\sdot\s|\."
PROPOSALS = [
    ("email", re.compile(rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{{1,64}}(?:{_AT})[A-Za-z0-9-]{{1,63}}(?:(?:{_DOT})[A-Za-z0-9-]{{2,63}}){{1,4}}", re.I)),
    ("ip", re.compile(r"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{1,4}::?){3,7}[0-9A-Fa-f]{1,4}(?![0-9A-Za-z:])")),
    # Compressed addresses of any length, but not the two colons alone.
    ("ip", re.compile(r"(?<![0-9A-Za-z:])(?=:{0,2}[0-9A-Fa-f])(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,6})?::(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,6})?(?![0-9A-Za-z:])")),
    ("card", re.compile(r"(?<![0-9A-Za-z.])[0-9]{4}(?:[./_ -]{1,2}[0-9]{3,6}){2,4}(?![0-9A-Za-z])")),
    ("phone", re.compile(r"(?<![0-9A-Za-z.+-])\(?[0-9]{2,5}\)?(?:[ ./-]{1,2}\(?[0-9]{2,5}\)?){1,5}(?![0-9A-Za-z])")),
    # Groups that follow each other without a separator; seven digits or more.
    ("phone", re.compile(r"(?<![0-9A-Za-z.+-])(?=(?:[ ./()-]{0,3}[0-9]){7})\(?[0-9]{2,5}\)?(?:[ ./-]{0,2}\(?[0-9]{2,5}\)?){1,5}(?![0-9A-Za-z])")),
]
#: Something that every proposal of the kind holds, to pass over many texts at once.
HINTS = {"email": re.compile(_AT, re.I)}
# Words that stand before personal data of each kind, and before other numbers.
CUES = {
    "email": "mail contact write reach address",
    "ip": "ip host server address from login client",
    "card": "card visa mastercard credit debit payment pay charge",
    "phone": "phone tel call mobile cell fax number ring contact whatsapp",
    "other": "version isbn order invoice page pages date on since between about price total id ref section figure code",
}


def proposals(text: str) -> list[Span]:
    """Loose candidates of every kind; they may overlap."""
    found = {}
    for kind, pattern in PROPOSALS:
        if kind not in HINTS or HINTS[kind].search(text):
            found |= dict.fromkeys((m.start(), m.end(), kind) for m in pattern.finditer(text))
    return list(found)


def span_features(text: str, span: Span) -> list[float]:
    """Format of a proposed span and cues near it."""
    begin, end, kind = span
    inside, digits = text[begin:end], _digits(text[begin:end])
    groups = re.findall(r"[0-9]+", inside)
    before = re.findall(r"[a-z]+", text[max(0, begin - 40) : begin].lower())[-4:]
    near = text[max(0, begin - 2) : begin], text[end : end + 2]
    return [
        KINDS.index(kind),
        len(inside),
        len(digits),
        len(groups),
        len(groups[0]) if groups else 0,
        len(groups[-1]) if groups else 0,
        max(map(len, groups), default=0),
        float(bool(digits) and passes_luhn(digits)),
        *(inside.count(c) for c in "(-./: "),
        float(bool(re.search(r"[\[({<]\s?(at|@)", inside, re.I))),
        float(bool(re.search(r"\bdot\b", inside, re.I))),
        float(bool(re.search(r"(com|org|net|edu|gov|de|fr|es|uk|io)\Z", inside, re.I))),
        float(bool(re.match(r"[A-Za-z0-9]+[._+-][A-Za-z0-9]", inside))),
        float(inside.count("::") > 0 or bool(re.search("[a-f]", inside, re.I))),
        float(digits.startswith("0")),
        float(digits[:4].isdigit() and 1900 <= int(digits[:4] or 0) <= 2100),
        *(float(any(w in words.split() for w in before)) for words in CUES.values()),
        float(any(c in near[0] for c in "$€£#=")),
        float(any(c in near[1] for c in "%°€$=")),
    ]


def generated_examples(count: int, seed: int) -> Iterator[tuple[str, int, int, str, bool]]:
    """(text, start, end, kind, whether it is personal) made from common formats with random digits and words."""
    rng = random.Random(seed)

    def fill(form: str) -> str:
        return "".join(str(rng.randint(0, 9)) if c == "#" else rng.choice("0123456789abcdef") if c == "~" else c for c in form)

    def word() -> str:
        return "".join(rng.choices("aeioulnrstdm", k=rng.randint(2, 8)))

    def card(form: str, valid: bool) -> str:
        while passes_luhn(_digits(made := fill(form))) != valid:
            pass
        return made

    phones = ["(###) ###-####", "###-###-####", "###.###.####", "### ### ####", "0## #### ####", "0#### ######", "00 ## ### ### ####", "(0##) ### ## ##", "0# ## ## ## ##"]
    phones += ["##########", "(###)###-####", "0##########", "0### #######", "(0##)#######", "###-#######"]
    numbers = [
        "20##-0#-1#", "1#/0#/20##", "0#.1#.19##", "#.##.#", "## ###", "# ### ###", "19##-20##", "##-##", "###-###", "#.###.###", "##.##", "978-#-##-######-#",
        "####-####", "## ## ##", "1#.0#.20## 1#", "###/####", "#### ####", "##:##", "20## 20## 20##", "### ###", "## 20##", "#####-###", "###.###",
        "##########", "########", "20##0#1#", "1#########", "#######", "###########",
    ]
    short_ips = ["fe80::#", "fe80::~~~~:~~ff:fe~~:~~~~", "2001:db8::#", "2001:db8::~~~~", "::1", "2a0#:~~~~:~~~~::#", "fd~~:~~~~::~~"]
    ends = ["com", "org", "net", "de", "fr", "es", "io", "co.uk"]
    for _ in range(count):
        kind, good = rng.choice(KINDS), rng.random() < 0.5
        if kind == "email":
            at = rng.choice([" (at) ", "(at)", " [at] ", "[at]", " at ", " {at} ", "(@)"]) if good else rng.choice([" at ", " at ", " (at) "])
            dot = rng.choice([" dot ", " (dot) ", "[dot]", "."]) if at != " at " else " dot "
            host = f"{word()}{dot}{rng.choice(ends)}" if good else f"{word()}.{word()}"
            if at == " at " and rng.random() < 0.4:
                host = f"{word()}.{rng.choice(ends)}"
            inside = f"{word()}{rng.choice(['', '.', '_']) if good else ''}{word()}{at}{host}"
        elif kind == "ip":
            whole = [":".join(["~~~~"] * 8), "2001:db8:~~~~::~~~~"]
            inside = fill(rng.choice(whole * 3 + short_ips if good else ["##:##:##:##", "1#:##:##:##", "#:#:#:#", "##::##", "#::#", "add::bad"]))
        elif kind == "card":
            form = rng.choice(["####.####.####.####", "#### - #### - #### - ####".replace(" - ", "- "), "####/####/####/####", "####_####_####_####", "####  ####  ####  ####"])
            inside = card(form, good) if good or rng.random() < 0.7 else fill(rng.choice(["#### #### ####", "####.###.###", "20## 20## 20## 20##"]))
        else:
            inside = fill(rng.choice(phones if good else numbers))
        # Digits without any separator are told apart by the words before them alone.
        misleading = 0.0 if inside.isdigit() else 0.1
        own = rng.choice(CUES[kind].split()) if rng.random() < (0.6 if good else misleading) else rng.choice(CUES["other"].split()) if rng.random() < (0.1 if good else 0.5) else word()
        lead = f"{word()} {own}{rng.choice([' ', ': ', ' is '])}"
        yield f"{lead}{inside}{rng.choice(['. ', ' ', ', '])}{word()}", len(lead), len(lead) + len(inside), kind, good


@dataclass(frozen=True)
class SpanModel:
    """Trees and, for each kind, the log odds from which a proposal counts."""

    trees: BoostedTrees
    limits: tuple[float, ...]

    def accepted(self, text: str, spans: list[Span]) -> list[Span]:
        odds = self.trees.log_odds(np.array([span_features(text, s) for s in spans]))
        return [s for s, x in zip(spans, odds, strict=True) if x >= self.limits[KINDS.index(s[2])]]


@cache
def span_model(examples: int = 12_000, false_share: float = 0.002) -> SpanModel:
    """Fit the trees on generated examples; of others, at most ``false_share`` of each kind may pass falsely."""
    made = list(generated_examples(examples, seed=1))
    rows = np.array([span_features(t, (a, b, k)) for t, a, b, k, _ in made])
    kinds, good = np.array([KINDS.index(k) for *_, k, _ in made]), np.array([g for *_, g in made], dtype=float)
    half = len(made) * 2 // 3
    trees = fit_trees(rows[:half], good[:half])
    odds, limits = trees.log_odds(rows[half:]), []
    for kind in range(len(KINDS)):
        wrong = odds[(kinds[half:] == kind) & (good[half:] == 0)]
        limits.append(max(float(np.quantile(wrong, 1 - false_share)) if len(wrong) else 0.0, 1.5))
    return SpanModel(trees, tuple(limits))


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def find_spans(text: str, model: SpanModel) -> tuple[list[Span], list[Span]]:
    """The strict spans, and all spans: accepted proposals are added where they overlap no other span."""
    base = in_order(strict_spans(text))
    loose = sorted(proposals(text), key=lambda s: (s[0], -s[1]))
    if not loose:
        return base, base
    starts = np.array([-1, *(s[0] for s in base)])
    reach = np.maximum.accumulate([-1, *(s[1] for s in base)])
    before = np.searchsorted(starts, [s[1] for s in loose], "left") - 1
    clear = [s for s, i in zip(loose, before, strict=True) if reach[i] <= s[0]]
    extra: list[Span] = []
    for span in model.accepted(text, clear) if clear else ():
        if not extra or span[0] >= extra[-1][1]:
            extra.append(span)
    return base, in_order(base + extra)


def written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{begin}:{end}" for begin, end, kind in spans)


def personal_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model: SpanModel | None = None) -> DataFrame:
    """One row per document: strict matches of each kind, a digest of them, and all spans found."""
    model = model or span_model()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, spans = [], [], []
            for text in batch.column(1):
                base, every = find_spans(text.as_py() or "", model)
                counts.append([sum(s[2] == kind for s in base) for kind in KINDS])
                digests.append(sha256(written(base).encode()).hexdigest())
                spans.append(written(every))
            columns = [pa.array([c[i] for c in counts], pa.int64()) for i in range(len(KINDS))]
            columns += [pa.array(digests, pa.string()), pa.array(spans, pa.string())]
            names = [id_col, *(f"n_{k}" for k in KINDS), "base_sha256", "spans"]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    return docs.select(id_col, text_col).mapInArrow(find, schema)


def redacted(text: str, spans: list[Span]) -> str:
    """A text with each span replaced by its kind in brackets; of overlapping spans the first counts."""
    parts, at = [], 0
    for begin, end, kind in spans:
        if begin >= at:
            parts += [text[at:begin], f"[{kind}]"]
            at = end
    return "".join(parts) + text[at:]


def run_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document of a folder."""
    return personal_spans(read_table(spark, folder, "documents"))
