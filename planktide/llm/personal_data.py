"""Personal data: identifiers of fixed form, and others found by the words they stand among.

Emails, IP addresses, card numbers and phone numbers are found by their form. They then serve as
seeds: the words around them are patterns, and a pattern is trusted for a kind as far as the
identifiers in it are of that kind. Identifiers of no known form take the trust of their best
pattern, count as seeds of lower weight in the next round, and are reported once it is high enough.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planktide.llm.staging import small_side, staged

KINDS = ("email", "ip", "card", "phone")
LOCAL_SIGNS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")
#: An identifier of unknown form: a word of at least six signs with a digit or an @ in it. It is looked
#: for only from the beginning of a word and never steps back, so long words cost no more than others.
UNKNOWN = re.compile(r"(?<![^\s,;:\"'()<>\[\]=])[^\s,;:\"'()<>\[\]=0-9@]*+[0-9@][^\s,;:\"'()<>\[\]=]*+")
LEAST_SIGNS = 6
#: Numbers written in groups, such as phone and bank account numbers, are one identifier of so many digits.
GROUPS = re.compile(r"(?:\(|(?<![A-Za-z0-9@.+-]))(?:[A-Z]{2}[0-9]{2}(?:\x20[A-Z]{4})?|[0-9]++)(?:[\x20().-]{1,3}[0-9]++(?![A-Za-z0-9@]|:[0-9]))++")
GROUPED_DIGITS = range(6, 35)
ROUNDS = 3
#: A pattern needs so many different identifiers, and a found identifier so much trust.
LEAST_SEEDS = 5
LEAST_TRUST = 0.8
#: Texts that are held as Python objects at once.
ROWS_AT_ONCE = 256
SPAN = "struct<kind: string, start: int, end: int>"


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, looked for at each @, so that long runs of letters cost no more than others."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = last + len(text[last:at].rstrip(LOCAL_SIGNS))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        last = domain.end() if domain else at + 1
        at = text.find("@", last)


def known_spans(text: str) -> list[tuple[str, int, int]]:
    """Identifiers of fixed form as (kind, start, end) in code points, by start and then kind."""
    found = [("email", a, b) for a, b in emails(text)]
    if DIGIT.search(text):
        found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
        for m in CARD.finditer(text):
            if 12 <= m.end() - m.start():
                digits = m[0].replace(" ", "").replace("-", "")
                if 12 <= len(digits) <= 19 and luhn(digits):
                    found.append(("card", *m.span()))
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(DIGIT.findall(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def outside(found: Iterable[tuple[int, int]], taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The ranges of ``found`` that overlap none of ``taken``, both by start."""
    last, edges = 0, iter([*taken, (sys.maxsize, sys.maxsize)])
    edge = next(edges)
    for start, end in found:
        while edge[1] <= start:
            last, edge = max(last, edge[1]), next(edges)
        if start >= last and end <= edge[0]:
            yield start, end


def possible_spans(text: str, known: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Where identifiers of unknown form may lie outside the known ones: grouped numbers, then single words."""
    runs = [(m.start() + (m[0][0] == "(" and ")" not in m[0]), m.end()) for m in GROUPS.finditer(text) if len(DIGIT.findall(m[0])) in GROUPED_DIGITS]
    grouped = list(outside(runs, known))
    words = ((m.start(), m.start() + len(m[0].rstrip(".!?"))) for m in UNKNOWN.finditer(text))
    return grouped + [(a, b) for a, b in outside(words, sorted(known + grouped)) if b - a >= LEAST_SIGNS]


def patterns(text: str, start: int, end: int) -> list[str]:
    """The word before a span, the two words before it, and the words on both sides."""
    before = text[max(0, start - 80):start].lower().split()[-2:]
    after = text[end:end + 40].lower().split()[:1]
    found = [f"{before[-1]} _"] if before else []
    if len(before) == 2:
        found.append(f"{before[0]} {before[1]} _")
    if before and after:
        found.append(f"{before[-1]} _ {after[0]}")
    return found


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that neither their objects nor their results pile up."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(at, ROWS_AT_ONCE)


def scan_documents(docs: DataFrame) -> DataFrame:
    """Per document its known spans, and every known or possible identifier with its patterns."""
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    place = pa.struct([*span, pa.field("name", pa.string()), pa.field("patterns", pa.list_(pa.string()))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            spans, places = [], []
            for value in batch["text"]:
                text = value.as_py() or ""
                known = known_spans(text)
                spans.append([dict(zip(("kind", "start", "end"), s)) for s in known])
                own = [(k, a, b) for k, a, b in known]
                if known or DIGIT.search(text) or "@" in text:
                    own += [(None, a, b) for a, b in possible_spans(text, [(a, b) for _, a, b in known])]
                places.append([{"kind": k, "start": a, "end": b, "name": text[a:b], "patterns": patterns(text, a, b)} for k, a, b in own])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, pa.list_(span)), pa.array(places, pa.list_(place))],
                                             ["doc_id", "known", "places"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scan, f"doc_id long, known array<{SPAN}>, places array<struct<kind: string, start: int, end: int, name: string, patterns: array<string>>>")


def trusted_names(places: DataFrame, rounds: int = ROUNDS, least_seeds: int = LEAST_SEEDS, least_trust: float = LEAST_TRUST) -> DataFrame:
    """Identifiers of unknown form that trusted patterns lead to: name and kind.

    ``places`` has name, kind (null if unknown) and pattern. A pattern's trust in a kind is the sum
    of its identifiers' weights of that kind over one more than their number.
    """
    graph = staged(places.groupBy("pattern", "name").agg(F.max("kind").alias("kind")))
    sizes = graph.groupBy("pattern").agg(F.count("*").alias("names")).filter(F.col("names") >= least_seeds)
    seeds = graph.filter("kind is not null").select("name", "kind", F.lit(1.0).alias("weight")).distinct()
    unknown = graph.filter("kind is null").select("pattern", "name")
    weighed, found = seeds, None
    for _ in range(rounds):
        trust = graph.select("pattern", "name").join(weighed, "name").groupBy("pattern", "kind").agg(F.sum("weight").alias("sum")).join(
            sizes, "pattern").select("pattern", "kind", (F.col("sum") / (F.col("names") + 1)).alias("trust")).filter(F.col("trust") >= 0.5)
        best = unknown.join(trust, "pattern").groupBy("name").agg(F.max(F.struct("trust", "kind")).alias("best"))
        found = staged(best.select("name", "best.kind", F.col("best.trust").alias("weight")))
        weighed = seeds.unionByName(found)
    return found.filter(F.col("weight") >= least_trust).select("name", F.col("kind").alias("found"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id, ``known`` spans of fixed form and ``spans``, those and the discovered ones, by start and kind.

    Takes doc_id and text and gives one row per row; null and empty texts have no spans. Spans count
    code points, ends excluded. A discovered span never overlaps a known one.
    """
    scanned = staged(scan_documents(docs).withColumn("row", F.monotonically_increasing_id()))
    places = scanned.select("row", F.explode("places").alias("p")).select("row", "p.*")
    names = trusted_names(places.select("name", "kind", F.explode("patterns").alias("pattern")))
    more = places.filter("kind is null").join(names, "name").groupBy("row").agg(
        F.collect_list(F.struct(F.col("found").alias("kind"), "start", "end")).alias("more"))
    joined = scanned.drop("places").join(more, "row", "left")
    spans = F.array_sort(F.transform(F.concat("known", F.coalesce("more", F.array().cast(f"array<{SPAN}>"))), lambda s: F.struct(
        s["start"].alias("start"), F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("place"), s["kind"].alias("kind"), s["end"].alias("end"))))
    return joined.select("doc_id", "known", F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))


def without_spans(text: str, spans: Iterable[tuple[str, int, int]]) -> str:
    """``text`` with every span (kind, start, end) replaced by its kind in brackets; of overlapping ones the first counts."""
    parts, last = [], 0
    for kind, start, end in spans:
        if start >= last:
            parts += [text[last:start], f"[{kind}]"]
        last = max(last, end)
    return "".join([*parts, text[last:]])


def masked(docs: DataFrame, spans: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` with the personal data in its texts replaced by its kind in brackets.

    ``spans`` is the result of ``find_personal_data``. Its doc_id is looked up in the column ``key`` of
    ``docs``, which must differ in every row. Spans of fixed form are found again in each text, so only
    the few documents with discovered ones take part in a join, and texts stay where they are. Documents
    that are not in ``spans`` lose the spans of fixed form alone.
    """
    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            texts = []
            for value, own in zip(batch["text"], batch["masked_spans"]):
                text = value.as_py()
                found = [tuple(s.values()) for s in own.as_py()] if own.is_valid else known_spans(text or "")
                texts.append(without_spans(text, found) if found else text)
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if c == "text" else batch[c] for c in columns], columns)

    columns = docs.columns
    some = staged(spans.filter(F.size("spans") > F.size("known")).select(F.col("doc_id").alias("masked_id"), F.col("spans").alias("masked_spans")))
    joined = docs.join(small_side(some.dropDuplicates(["masked_id"])), F.col(key) == F.col("masked_id"), "left").select(*docs.columns, "masked_spans")
    return joined.mapInArrow(mask, docs.schema)


def _written(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_corpus_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all documents: numbers of each kind, a checksum of the known spans, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{root}/documents.parquet"))
    counts = [F.expr(f"cast(size(filter(known, s -> s.kind = '{k}')) as long) as n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(_written("known"), 256).alias("base_sha256"), _written("spans").alias("spans"))
