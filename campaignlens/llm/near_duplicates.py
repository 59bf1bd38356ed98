"""Near-duplicate documents: MinHash candidates, links confirmed on the full shingle sets.

Each text gives one set of word shingles.  Texts with equal sets form a class, and only one
text of a class is compared.  One-permutation hashing with optimal densification signs a
set in one pass; bands of the signature deal the classes into buckets.  A bucket is first
joined as a star around its smallest id, so a large group of copies costs one pair for each
member.  Once the confirmed links are merged into components, only pairs between different
components are left to test.  Mostly one component then fills a large bucket.  Buckets with very
many members outside it are joined by further stars, around changing members, until these find
nothing.  Then all buckets that are still open are searched in full, large ones block by block,
so every pair of a bucket is tested.

Results by case: null, empty and blank texts have an empty set and link with nothing; a
table without rows gives no rows; rows with a repeated id share their result; columns other
than the id and the text are ignored by ``near_duplicates``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.llm.components import centres
from campaignlens.llm.texts import blocks, keyed, lower_ascii, mix, span_hashes, window_hashes, word_spans
from campaignlens.tables import read_table, stored

BINS = 128
_FOLD = np.uint64(0xFF51AFD7ED558CCD)


@dataclass(frozen=True)
class NearRules:
    """Shingle size, least similarity, and the bands (number, rows) that deal the classes into buckets.

    A pair at similarity 0.75 misses all 32 bands of 4 rows in about 9 of a million cases.
    A bucket with more than ``small_bucket`` members outside its largest component gets further
    stars before it is searched in full; this saves work and changes no result.
    """

    words: int = 5
    percent: int = 75
    bands: tuple[int, int] = (32, 4)
    small_bucket: int = 1000
    block: int = 1000
    sure_below: float = 0.55


def shingle_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, shingle hash) of the distinct shingles of every text, by row and hash."""
    rows, hashes = [], []
    for begin, _, data, offsets in blocks(column):
        starts, ends, first = word_spans(data, offsets)
        count = np.diff(first)
        word = span_hashes(lower_ascii(data), starts, ends)
        row = np.repeat(np.arange(len(count)), count)
        window = window_hashes(word, words)
        at = np.arange(len(window))
        whole = at + words <= first[1:][row[: len(window)]]
        h, r = window[whole], row[: len(window)][whole]
        short = np.flatnonzero((count > 0) & (count < words))
        if len(short):
            value = np.zeros(len(short), np.uint64)
            for i in range(words - 1):
                on = count[short] > i
                value[on] = mix(value[on] * _FOLD + word[first[short[on]] + i])
            h, r = np.concatenate((h, value)), np.concatenate((r, short))
        order = np.argsort(h)
        order = order[np.argsort(r[order].astype(np.uint16 if len(count) < 65536 else np.int64), kind="stable")]
        h, r = h[order], r[order]
        new = np.ones(len(h), dtype=bool)
        new[1:] = (h[1:] != h[:-1]) | (r[1:] != r[:-1])
        rows.append(r[new] + begin)
        hashes.append(h[new])
    return np.concatenate(rows or [np.zeros(0, np.int64)]), np.concatenate(hashes or [np.zeros(0, np.uint64)])


def sign(rows: np.ndarray, hashes: np.ndarray, count: int) -> np.ndarray:
    """Signatures of ``BINS`` 16-bit values; an empty bin borrows from the first filled bin in an order of its own."""
    bins = (hashes >> np.uint64(57)).astype(np.int64)
    place = rows * BINS + bins
    least = np.ones(len(place), dtype=bool)
    least[1:] = place[1:] != place[:-1]
    values = np.zeros(count * BINS, np.uint16)
    filled = np.zeros(count * BINS, dtype=bool)
    values[place[least]] = (mix(hashes[least]) & np.uint64(0xFFFF)).astype(np.uint16)
    filled[place[least]] = True
    rng = np.random.default_rng(77)
    orders = np.stack([rng.permutation(BINS) for _ in range(BINS)])
    some = np.zeros(count, dtype=bool)
    some[rows] = True
    empty = np.flatnonzero(~filled & np.repeat(some, BINS))
    for step in range(BINS):
        if not len(empty):
            break
        lender = empty // BINS * BINS + orders[empty % BINS, step]
        found = filled[lender]
        values[empty[found]] = values[lender[found]]
        empty = empty[~found]
    return values.reshape(count, BINS)


def signatures(docs: DataFrame, rules: NearRules, id_col: str, text_col: str) -> DataFrame:
    """(id, n_shingles, two hashes that name the set, signature) of every document."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 2000):
                part = batch.slice(begin, 2000)
                n = part.num_rows
                rows, hashes = shingle_sets(part.column(1), rules.words)
                size = np.bincount(rows, minlength=n)
                names = np.zeros((2, n), np.uint64)
                first = np.searchsorted(rows, np.flatnonzero(size))
                if len(first):
                    names[0, size > 0] = np.add.reduceat(mix(hashes), first)
                    names[1, size > 0] = np.add.reduceat(mix(hashes ^ _FOLD), first)
                sign_bytes = [x.tobytes() for x in sign(rows, hashes, n)]
                columns = [part.column(0), size, *names.view(np.int64), pa.array(sign_bytes, pa.binary())]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["id", "n_shingles", "set_a", "set_b", "signature"])

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, n_shingles long, set_a long, set_b long, signature binary"
    return docs.select(id_col, text_col).mapInArrow(signed, schema)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, BINS)


def buckets(classes: DataFrame, bands: int, rows: int) -> DataFrame:
    """(bucket, id, component) for each band of each signature."""
    picks = np.random.default_rng(rows).permuted(np.tile(np.arange(BINS), (-(-bands * rows // BINS), 1)), axis=1)
    picks = picks.ravel()[: bands * rows].reshape(bands, rows)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch.column(2)).astype(np.uint64)
            for begin in range(0, len(values), 1000):
                part = values[begin : begin + 1000]
                keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(part), 1))
                for j in range(rows):
                    keys = mix(keys * _FOLD + part[:, picks[:, j]])
                row = pa.array(np.repeat(np.arange(len(part)), bands) + begin)
                columns = [pa.array(keys.ravel().view(np.int64)), batch.column(0).take(row), batch.column(1).take(row)]
                yield pa.RecordBatch.from_arrays(columns, ["bucket", "id", "component"])

    kind = classes.schema["id"].dataType.simpleString()
    return classes.select("id", "component", "signature").mapInArrow(deal, f"bucket long, id {kind}, component {kind}")


def likely(pairs: DataFrame, classes: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) whose signatures do not rule out a link: ``least`` lies five deviations below the limit."""

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                same = (_matrix(batch.column(2)) == _matrix(batch.column(3))).mean(axis=1)
                yield batch.select([0, 1]).filter(pa.array(same >= least))

    a = classes.select(F.col("id").alias("a"), F.col("signature").alias("sign_a"))
    b = classes.select(F.col("id").alias("b"), F.col("signature").alias("sign_b"))
    joined = pairs.join(a, "a").join(b, "b").select("a", "b", "sign_a", "sign_b")
    return joined.mapInArrow(close, pairs.select("a", "b").schema)


def by_bucket(rows: DataFrame, work: Callable[[pa.Table], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Run ``work`` on the rows of one or more whole buckets at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            buckets_here = batch.column(0).to_numpy()
            last = int(np.searchsorted(buckets_here, buckets_here[-1]))
            if last:
                yield from work(pa.Table.from_batches([*rest, batch.slice(0, last)]))
                rest = []
            elif rest and rest[-1].column(0)[-1].as_py() != buckets_here[0]:
                yield from work(pa.Table.from_batches(rest))
                rest = []
            rest.append(batch.slice(last))
        if rest:
            yield from work(pa.Table.from_batches(rest))

    return rows.repartition("bucket").sortWithinPartitions("bucket", "id").mapInArrow(run, schema)


def spanning_links(near: np.ndarray, component: np.ndarray) -> list[tuple[int, int]]:
    """Pairs that join the rows as all true entries of ``near`` would; rows of one component count as joined."""
    links, group = [], component.copy()
    for a in range(len(near)):
        for b in np.flatnonzero(near[a]):
            if group[a] != group[b]:
                links.append((a, int(b)))
                group[group == group[b]] = group[a]
    return links


def links_of_bucket(component: np.ndarray, texts: pa.Array, rules: NearRules) -> list[tuple[int, int]]:
    """Links that join the similar texts of a bucket, from the shingles that any two of its texts share."""
    rows, hashes = shingle_sets(texts, rules.words)
    size = np.bincount(rows, minlength=len(texts)).astype(np.float64)
    _, place, times = np.unique(hashes, return_inverse=True, return_counts=True)
    rows, place = rows[times[place] > 1], (np.cumsum(times > 1) - 1)[place[times[place] > 1]]
    order = np.argsort(place, kind="stable")
    rows, place = rows[order], place[order]
    both = np.zeros((len(texts), len(texts)))
    for begin in range(0, int(place[-1]) + 1 if len(place) else 0, 4096):
        part = slice(*np.searchsorted(place, (begin, begin + 4096)))
        holds = np.zeros((len(texts), 4096), np.float32)
        holds[rows[part], place[part] - begin] = 1
        both += holds @ holds.T
    near = 100 * both >= rules.percent * (size[:, None] + size - both)
    return spanning_links(near & (size > 0), component)


def links_across(members: DataFrame, classes: DataFrame, texts: DataFrame, rules: NearRules) -> DataFrame:
    """Links (a, b) that join the different components of buckets (bucket, id, component) of bounded size.

    Signatures first show which members have a likely partner.  The texts of those meet in the
    bucket's task, which compares every two of them and returns no more links than it takes to
    join them, so a large group of texts just below the limit makes no pairs.
    """
    kind = classes.schema["id"].dataType.simpleString()

    def with_partner(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        bucket, component = rows["bucket"].to_numpy(), rows["component"].combine_chunks().dictionary_encode().indices.to_numpy()
        signature, likely_one = _matrix(rows["signature"]), np.zeros(len(bucket), dtype=bool)
        for step in range(1, len(bucket)):
            same = bucket[step:] == bucket[:-step]
            if not same.any():
                break
            first = np.flatnonzero(same & (component[step:] != component[:-step]))
            for begin in range(0, len(first), 20_000):
                a = first[begin : begin + 20_000]
                a = a[(signature[a] == signature[a + step]).mean(axis=1) >= rules.sure_below]
                likely_one[a] = likely_one[a + step] = True
        yield from rows.select(["bucket", "id", "component"]).filter(pa.array(likely_one)).to_batches()

    def compare(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        bucket, ids, texts_here = rows["bucket"].to_numpy(), rows["id"].combine_chunks(), rows["text"].combine_chunks()
        component = rows["component"].combine_chunks().dictionary_encode().indices.to_numpy()
        cuts = np.concatenate(([0], np.flatnonzero(np.diff(bucket)) + 1, [len(bucket)]))
        links = [
            (begin + a, begin + b)
            for begin, end in zip(cuts[:-1], cuts[1:], strict=True)
            for a, b in links_of_bucket(component[begin:end], texts_here.slice(begin, end - begin), rules)
        ]
        pairs = np.array(links, np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(pairs[:, 0])), ids.take(pa.array(pairs[:, 1]))], ["a", "b"])

    signed = members.join(classes, "id").select("bucket", "id", "component", "signature")
    likely_ones = by_bucket(signed, with_partner, f"bucket long, id {kind}, component {kind}")
    with_texts = likely_ones.join(texts, "id").select("bucket", "id", "component", "text")
    return by_bucket(with_texts, compare, f"a {kind}, b {kind}").distinct()


def confirmed(pairs: DataFrame, texts: DataFrame, rules: NearRules) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                n = part.num_rows
                rows_a, a = shingle_sets(part.column(2), rules.words)
                rows_b, b = shingle_sets(part.column(3), rules.words)
                rows = np.concatenate((rows_a, rows_b))
                keys = keyed(np.concatenate((a, b)), rows)
                order = np.argsort(keys)
                twice = order[1:][keys[order[1:]] == keys[order[:-1]]]
                both = np.bincount(rows[twice], minlength=n)
                union = np.bincount(rows, minlength=n) - both
                yield part.select([0, 1]).filter(pa.array((100 * both >= rules.percent * union) & (union > 0)))

    a = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    joined = pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b")
    return joined.mapInArrow(compare, pairs.select("a", "b").schema)


def _shared(members: DataFrame) -> DataFrame:
    """The members of the buckets that hold more than one text, with the bucket's centre."""
    sizes = members.groupBy("bucket").agg(F.max("id").alias("last"), F.min(F.struct("id", "component")).alias("centre"))
    return members.join(sizes.where("centre.id < last").select("bucket", "centre"), "bucket")


def _open(members: DataFrame, found: DataFrame) -> DataFrame:
    """Members with the component ``found`` for them, in the buckets that hold several: with the bucket's size and its largest."""
    members = members.select("bucket", "id").join(found.withColumnRenamed("node", "id"), "id", "left")
    members = members.withColumn("component", F.coalesce("component", "id"))
    held = members.groupBy("bucket", "component").agg(F.count("*").alias("held"))
    split = held.groupBy("bucket").agg(
        F.sum("held").alias("n"), F.max(F.struct("held", "component")).alias("main"), F.count("*").alias("parts")
    )
    return members.join(split.where("parts > 1").drop("parts"), "bucket")


def _star_pairs(members: DataFrame) -> DataFrame:
    """Pairs (a, b) of each bucket's centre and its members of other components."""
    pairs = members.where("component <> centre.component")
    return pairs.select(F.least("id", "centre.id").alias("a"), F.greatest("id", "centre.id").alias("b")).distinct()


def _blocks(members: DataFrame, size: int) -> DataFrame:
    """Buckets as blocks of at most about twice ``size`` members, such that any two of different components still meet.

    Mostly one component fills a bucket but for a few members.  Its own members need not meet,
    so each goes to one block only, and the few others go to all of them.
    """
    parts = F.ceil(F.col("n") / size)
    own, every = F.pmod(F.xxhash64("id"), parts), F.sequence(F.lit(0), parts - 1)
    few = F.col("n") - F.col("main.held") <= size
    in_main = F.col("component") == F.col("main.component")
    dealt = members.select(
        "id", "component", "bucket", few.alias("few"), own.alias("own"), F.explode(F.when(few & in_main, F.array(own)).otherwise(every)).alias("other")
    )
    pair = F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))
    block = F.when(F.col("few"), F.xxhash64("bucket", "other")).otherwise(pair)
    return dealt.select(block.alias("bucket"), "id", "component")


def linked_classes(classes: DataFrame, texts_of: DataFrame, rules: NearRules) -> DataFrame:
    """Links (a, b) that join the classes into their components."""
    members = stored(_shared(buckets(classes.withColumn("component", F.col("id")), *rules.bands)), "near-buckets")
    texts = stored(texts_of.join(members.select("id"), "id", "left_semi").dropDuplicates(["id"]), "near-texts")

    def star_links(members: DataFrame) -> DataFrame:
        return stored(confirmed(likely(_star_pairs(members), classes, rules.sure_below), texts, rules), "near-links")

    found = centres(star_links(members))
    members = stored(_open(members, found), "near-open")
    turn = 0
    while not (large := members.where(F.col("n") - F.col("main.held") > rules.small_bucket)).isEmpty():
        turn += 1
        mark = F.xxhash64("id", F.lit(turn))
        centre = large.groupBy("bucket").agg(F.min_by(F.struct("id", "component"), mark).alias("centre"))
        new = star_links(large.join(centre, "bucket"))
        if new.isEmpty():
            break
        found = centres(found.toDF("a", "b").union(new))
        members = stored(_open(members, found), "near-open")
    across = stored(links_across(_blocks(members, rules.block), classes, texts, rules), "near-links")
    return found.toDF("a", "b").union(across)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: NearRules = NearRules()) -> DataFrame:
    """One row per document: shingle count, the smallest id it is linked with, and whether it is that one."""
    signed = stored(signatures(docs, rules, id_col, text_col), "near-signatures")
    full = signed.where("n_shingles > 0")
    names = ["set_a", "set_b", "n_shingles"]
    first = full.groupBy(*names).agg(F.min(F.struct("id", "signature")).alias("first"))
    first = stored(first.select(*names, F.col("first.id").alias("class_id"), "first.signature"), "near-classes")
    classes = first.select(F.col("class_id").alias("id"), "signature")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = centres(linked_classes(classes, texts, rules))
    groups = first.join(found, first["class_id"] == found["node"], "left")
    groups = groups.select(*names, F.coalesce("component", "class_id").alias("component_id"))
    out = signed.join(groups, names, "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )
    return out.withColumn("kept", F.col(id_col) == F.col("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: NearRules = NearRules()) -> DataFrame:
    """The documents with all their columns, one of each group of near-duplicates."""
    gone = near_duplicates(docs, id_col, text_col, rules).where("not kept").select(id_col).distinct()
    return docs.join(gone, id_col, "left_anti").select(docs.columns)


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicates among all documents of a folder."""
    return near_duplicates(read_table(spark, folder, "documents"))
