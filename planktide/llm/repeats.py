"""Exact removal of long repeats: every byte inside a 100-byte string that starts earlier elsewhere.

1. Windows of 100 bytes are grouped by the smallest hash of the 32-byte strings in them. Equal
   windows have equal smallest hashes, and neighbouring windows mostly share theirs, so a text
   becomes a few runs of windows, each kept as two hashes. Copies of a whole run are settled here.
2. Where a smallest hash occurs in runs that differ, the texts of these runs are compared with an
   enhanced suffix array. Its common-prefix intervals of 100 bytes or more are the repeats; an
   interval counts if its occurrences continue differently to the left, as all others lie within
   one that does. Every occurrence but the earliest is removed. A smallest hash with very many such
   runs, from a phrase in many surroundings, would fill one task; there the windows themselves are
   grouped by their hashes, over all tasks.
3. The removed ranges meet their documents again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planktide.llm.staging import small_side, staged
from planktide.llm.words import BYTE_VALUE, TextBlock, mix, prefix_hash, range_hash, text_blocks

LENGTH = 100
GRAM = 32
RUNS_PER_TASK = 200_000
RUNS_PER_FLUSH = 200_000
#: Differing runs with one smallest hash that are compared in one task.
MOST_COMPARED = 20_000
#: Every byte takes part in a dozen arrays of 64-bit numbers, so texts are read in small blocks.
BLOCK_BYTES = 1 << 17
TEXTS_PER_BATCH = 1000
RUN = np.dtype([("least", "<u8"), ("text", "<u8"), ("doc", "<i8"), ("start", "<u4"), ("windows", "u1")])
FOUND = "doc_id long, start long, windows long, least long"


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:]) if width > span else values


def window_runs(block: TextBlock, ids: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Runs of neighbouring windows whose smallest hash is the same one, for all texts of a block."""
    if len(block.data) < length:
        return np.empty(0, RUN)
    prefix = prefix_hash(BYTE_VALUE[block.data])
    at = np.arange(len(block.data) - GRAM + 1)
    grams = range_hash(prefix, at, at + GRAM)
    least = sliding_least(grams, length - GRAM + 1)
    fits = np.zeros(len(least) + 1, np.int8)
    long = block.end - block.start >= length
    np.add.at(fits, block.start[long], 1)
    np.add.at(fits, block.end[long] - length + 1, -1)
    inside = np.cumsum(fits[:-1]) > 0
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (grams[:len(least) - 1] == least[:-1]) | ~inside[:-1]
    new[block.start[long]] = True
    first = np.flatnonzero(new & inside)
    stop = np.append(np.flatnonzero(new | ~inside), len(least))
    last = stop[np.searchsorted(stop, first, "right")]
    text = np.searchsorted(block.start, first, "right") - 1
    runs = np.empty(len(first), RUN)
    runs["least"], runs["text"] = least[first], range_hash(prefix, first, last - 1 + length)
    runs["doc"], runs["start"], runs["windows"] = ids[text], first - block.start[text], last - first
    return runs


def first_copies(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The earliest of each group of equal runs, in order of their hashes, and all later ones."""
    runs = runs[np.lexsort((runs["start"], runs["doc"], runs["text"], runs["least"]))]
    if not len(runs):
        return runs, runs
    new = np.ones(len(runs), bool)
    new[1:] = (runs["least"][1:] != runs["least"][:-1]) | (runs["text"][1:] != runs["text"][:-1])
    head = runs[np.maximum.accumulate(np.where(new, np.arange(len(runs)), 0))]
    later = (runs["doc"] != head["doc"]) | (runs["start"] != head["start"])
    return runs[new], runs[later]


def sort_runs(docs: DataFrame, tasks: int) -> DataFrame:
    """All runs of the corpus, dealt by smallest hash: copies of an earlier run, and runs left to compare.

    The latter keep their smallest hash in ``least``; it is null for settled copies. Copies within
    one task's input are settled before the shuffle, so a text repeated very often is sent once a task.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            ids = batch["doc_id"].fill_null(2**63 - 1).to_numpy()
            for block in text_blocks(batch["text"], BLOCK_BYTES):
                held.append(window_runs(block, ids[block.first:]))
                size += len(held[-1])
                if size >= RUNS_PER_FLUSH:
                    yield flushed(held)
                    held, size = [], 0
        if held:
            yield flushed(held)

    def flushed(held: list[np.ndarray]) -> pa.RecordBatch:
        runs, later = first_copies(np.concatenate(held))
        # A smallest hash is itself a small number, so it is mixed before tasks are dealt by it.
        task = (mix(runs["least"]) >> np.uint64(32)) * np.uint64(tasks) >> np.uint64(32)
        order = np.argsort(task, kind="stable")
        runs, cuts = runs[order], np.searchsorted(task[order], np.arange(tasks + 1))
        spread = np.linspace(0, len(later), tasks + 1).astype(int)
        return pa.RecordBatch.from_arrays(
            [pa.array(range(tasks), pa.int32()), pa.array([runs[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
             pa.array([later[a:b].tobytes() for a, b in zip(spread, spread[1:])], pa.binary())], ["task", "runs", "later"])

    def settle(table: pa.Table) -> pa.Table:
        runs, later = first_copies(np.concatenate([np.frombuffer(x.as_buffer(), RUN) for x in table["runs"]]))
        same = runs["least"][1:] == runs["least"][:-1]
        compare = runs[np.append(same, False) | np.insert(same, 0, False)] if len(runs) else runs
        done = np.concatenate([later, *(np.frombuffer(x.as_buffer(), RUN) for x in table["later"])])
        both = np.concatenate([done, compare])
        return pa.table({
            "doc_id": both["doc"], "start": both["start"].astype(np.int64), "windows": both["windows"].astype(np.int64),
            "least": pa.array(both["least"].view(np.int64) if both["least"].flags.c_contiguous else both["least"].copy().view(np.int64), mask=np.arange(len(both)) < len(done))})

    dealt = docs.mapInArrow(deal, "task int, runs binary, later binary")
    return dealt.groupBy("task").applyInArrow(settle, FOUND)


def prefix_ranks(data: np.ndarray, most: int) -> list[np.ndarray]:
    """Ranks of all substrings of 1, 2, 4 ... up to ``most`` signs, by prefix doubling."""
    ranks, span = [np.unique(data, return_inverse=True)[1].astype(np.int64)], 1
    while 2 * span <= most:
        now = ranks[-1]
        after = np.full(len(now), -1)
        after[:-span] = now[span:]
        ranks.append(np.unique(now * (len(now) + 1) + after + 1, return_inverse=True)[1].astype(np.int64))
        span *= 2
    return ranks


def suffix_array(texts: list[bytes], most: int = 256) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signs of all texts, each closed by a sign of its own, their suffixes in order and neighbours' common prefixes.

    Suffixes are told apart by their first ``most`` signs, which texts must not exceed.
    """
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int64)
    data[np.cumsum(sizes + 1) - 1] = 256 + np.arange(len(texts))
    ranks = prefix_ranks(data, most)
    order = np.argsort(ranks[-1], kind="stable")
    one, two = order[:-1].copy(), order[1:].copy()
    common = np.zeros(len(one), np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        inside = (one < len(data)) & (two < len(data))
        equal = inside & (ranks[k][np.minimum(one, len(data) - 1)] == ranks[k][np.minimum(two, len(data) - 1)])
        common += equal * (1 << k)
        one, two = one + equal * (1 << k), two + equal * (1 << k)
    return data, order, common


def maximal_repeats(data: np.ndarray, order: np.ndarray, common: np.ndarray, length: int = LENGTH) -> Iterator[tuple[int, np.ndarray]]:
    """Length and all occurrences of every repeat of at least ``length`` signs that extends to neither side.

    The suffix array is scanned with a stack of open common-prefix intervals. An interval closes where
    the common prefix gets shorter; it is a maximal repeat if the signs before its occurrences differ.
    """
    before = np.where(order > 0, data[order - 1], -1)
    before = np.where(before > 255, -1 - order, before)
    change = np.concatenate([[0], np.cumsum(before[1:] != before[:-1])])
    long = common >= length
    edges = np.flatnonzero(np.diff(np.concatenate([[0], long.astype(np.int8), [0]])))
    for first, last in zip(edges[::2].tolist(), edges[1::2].tolist()):
        stack: list[tuple[int, int]] = []
        for i, depth in enumerate([*common[first:last].tolist(), 0], first):
            left = i
            while stack and stack[-1][0] > depth:
                size, left = stack.pop()
                if change[i] > change[left]:
                    yield size, order[left:i + 1]
            if depth and (not stack or stack[-1][0] < depth):
                stack.append((depth, left))


def sharing_windows(texts: pa.Array, length: int = LENGTH) -> np.ndarray:
    """Which texts hold a window of ``length`` bytes that occurs more than once among all texts, by its hash.

    Most runs only share the smallest hash by chance; they need no suffix array.
    """
    hashes, owner = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for block in text_blocks(texts, BLOCK_BYTES):
        prefix = prefix_hash(BYTE_VALUE[block.data])
        windows = np.maximum(block.end - block.start - length + 1, 0)
        at = np.arange(windows.sum()) + np.repeat(block.start - np.cumsum(windows) + windows, windows)
        hashes.append(range_hash(prefix, at, at + length))
        owner.append(block.first + np.repeat(np.arange(len(windows)), windows))
    found, texts_of = np.concatenate(hashes), np.concatenate(owner)
    order = np.argsort(found)
    same = found[order][1:] == found[order][:-1]
    shared = np.zeros(len(texts), bool)
    shared[texts_of[order[1:][same]]] = shared[texts_of[order[:-1][same]]] = True
    return shared


def merged_ranges(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ranges start:end of each document with overlapping and touching ones made one."""
    if not len(doc):
        return doc, start, end
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    apart = np.cumsum(np.append(0, doc[1:] != doc[:-1])) << 40
    reached = np.maximum.accumulate(end + apart)
    first = np.flatnonzero(np.append(True, start[1:] + apart[1:] > reached[:-1]))
    return doc[first], start[first], np.maximum.reduceat(end, first)


def compare_runs(contexts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Removed ranges found by comparing the texts of runs (task, doc_id, start, text) within each task."""
    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        table = table.filter(pa.array(sharing_windows(table["text"].combine_chunks(), length)))
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        texts = table["text"].to_pylist()
        if not texts:
            return pa.table({"doc_id": [], "start": [], "windows": [], "least": []}, kind)
        ids, starts = table["doc_id"].to_numpy(), table["start"].to_numpy()
        data, order, common = suffix_array(texts)
        owner = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
        place = np.arange(len(data)) - (np.cumsum([0] + [len(t) + 1 for t in texts])[:-1])[owner] + starts[owner]
        found: list[tuple[np.ndarray, np.ndarray, int]] = []
        for size, at in maximal_repeats(data, order, common, length):
            docs, where = ids[owner[at]], place[at]
            first = np.lexsort((where, docs))[0]
            later = (docs != docs[first]) | (where != where[first])
            found.append((docs[later], where[later], size))
        doc = np.concatenate([f[0] for f in found]) if found else np.empty(0, np.int64)
        start = np.concatenate([f[1] for f in found]) if found else np.empty(0, np.int64)
        sizes = np.repeat([f[2] for f in found], [len(f[0]) for f in found]).astype(np.int64)
        doc, start, end = merged_ranges(doc, start, start + sizes)
        return pa.table({"doc_id": doc, "start": start, "windows": end - start - length + 1, "least": pa.nulls(len(doc), pa.int64())})

    kind = pa.schema([(c, pa.int64()) for c in ("doc_id", "start", "windows", "least")])
    return contexts.groupBy("task").applyInArrow(compare, FOUND)


def shared_windows(contexts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Windows of the texts of runs (doc_id, start, text) that occur earlier in another place, found by their hashes."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, starts = batch["doc_id"].to_numpy(), batch["start"].to_numpy()
            for block in text_blocks(batch["text"], BLOCK_BYTES):
                n = np.maximum(block.end - block.start - length + 1, 0)
                inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                own = np.repeat(np.arange(len(n)), n)
                at = block.start[own] + inside
                hashes = range_hash(prefix_hash(BYTE_VALUE[block.data]), at, at + length)
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(ids[block.first + own]), pa.array(starts[block.first + own] + inside)],
                                                 ["hash", "doc_id", "start"])

    found = staged(contexts.mapInArrow(windows, "hash long, doc_id long, start long"))
    place = F.struct("doc_id", "start")
    first = found.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter("first < last").select("hash", "first")
    return found.join(first, "hash").filter(place > F.col("first")).select(
        "doc_id", "start", F.lit(1).cast("long").alias("windows"), F.lit(None).cast("long").alias("least"))


def packed_texts(docs: DataFrame) -> DataFrame:
    """doc_id and the compressed UTF-8 bytes of each text, to be sent between executors."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            texts = [press.compress(t.as_buffer()) if t.is_valid else press.compress(b"") for t in batch["text"].cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.binary())], ["doc_id", "packed"])

    return docs.mapInArrow(pack, "doc_id long, packed binary")


def cut_contexts(docs: DataFrame, runs: DataFrame, tasks: int, length: int = LENGTH) -> DataFrame:
    """The text under each run of ``runs``, with the task that compares its smallest hash."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdDecompressor()
        for batch in batches:
            rows: list[tuple] = []
            for doc, packed, runs in zip(batch["doc_id"].to_pylist(), batch["packed"], batch["runs"].to_pylist()):
                text = press.decompress(packed.as_buffer())
                rows += [(r["task"], doc, r["start"], text[r["start"]:r["start"] + r["windows"] - 1 + length]) for r in runs]
            task, doc, start, text = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(task, pa.int64()), pa.array(doc, pa.int64()), pa.array(start, pa.int64()), pa.array(text, pa.binary())],
                                             ["task", "doc_id", "start", "text"])

    wanted = runs.groupBy("doc_id").agg(F.collect_list(F.struct(F.pmod("least", F.lit(tasks)).alias("task"), "start", "windows")).alias("runs"))
    return packed_texts(docs).join(wanted, "doc_id").mapInArrow(cut, "task long, doc_id long, start long, text binary")


def remove_repeats(docs: DataFrame, length: int = LENGTH, most_compared: int = MOST_COMPARED) -> DataFrame:
    """doc_id, text_bytes, kept (the remaining bytes) and ``spans``, the removed ranges, of every document.

    Texts are read as UTF-8 bytes, null as empty; texts under ``length`` bytes stay whole. Earlier means a
    smaller doc_id (null last) or the same text further left. Rows that share a doc_id are taken as one
    document, so copies of a row neither remove each other nor differ in their result. What is kept may
    start or end inside a character.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc_id"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(16, math.ceil(size / 35 / RUNS_PER_TASK))
    found = staged(sort_runs(docs, tasks), TEXTS_PER_BATCH)
    open_runs = found.filter("least is not null")
    often = staged(open_runs.groupBy("least").count().filter(F.col("count") > most_compared).select("least"))
    settled = found.filter("least is null")
    if not often.isEmpty():
        crowded = open_runs.join(small_side(often), "least", "left_semi")
        settled = settled.unionByName(staged(shared_windows(cut_contexts(docs, crowded, tasks, length), length), TEXTS_PER_BATCH))
        open_runs = open_runs.join(small_side(often), "least", "left_anti")
    compared = staged(compare_runs(cut_contexts(docs, open_runs, tasks, length), length), TEXTS_PER_BATCH)
    ranges = settled.unionByName(compared).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", (F.col("start") + F.col("windows") - 1 + length).alias("end"))).alias("ranges"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdDecompressor()
        for batch in batches:
            for doc, packed, ranges in zip(batch["doc_id"].to_pylist(), batch["packed"], batch["ranges"]):
                text = press.decompress(packed.as_buffer())
                spans: list[list[int]] = []
                if ranges.is_valid:
                    own = ranges.values
                    starts, ends = own.field("start").to_numpy(), own.field("end").to_numpy()
                    order = np.argsort(starts, kind="stable")
                    starts, ends = starts[order], np.minimum(np.maximum.accumulate(ends[order]), len(text))
                    new = np.append(True, starts[1:] > ends[:-1])
                    spans = np.column_stack([starts[new], np.append(ends[:-1][new[1:]], ends[-1])]).tolist()
                kept = b"".join([text[a:b] for a, b in zip([0, *(s[1] for s in spans)], [*(s[0] for s in spans), len(text)])])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array([None if doc == 2**63 - 1 else doc], pa.int64()), "text_bytes": pa.array([len(text)], pa.int64()),
                    "kept": pa.array([kept], pa.binary()), "spans": pa.array([[{"start": a, "end": b} for a, b in spans]], span)})

    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return packed_texts(docs).join(ranges, "doc_id", "left").mapInArrow(
        remove, "doc_id long, text_bytes long, kept binary, spans array<struct<start: long, end: long>>")


def remove_corpus_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occur earlier, as counts and a checksum."""
    found = remove_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select("doc_id", F.col("text_bytes").alias("n_bytes"), (F.col("text_bytes") - F.length("kept")).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
