"""N-gram Jaccard join: texts that share at least 0.8 of their five-word shingles.

MinHash banding proposes pairs. Every set of shingles has twenty signatures, and texts meet
if they agree in any of them. Signatures are as long as the wanted recall at the threshold allows:
one length for all texts, not a forest of prefixes shortened for each of them. Texts that meet are
partners if short sketches of their sets also agree well enough, so a passage that many otherwise
different texts share does not bring them together. Texts reached from one another through partners
form a neighbourhood, whose shingle sets are then compared exactly.

Texts with equal shingle sets are one class from the start, so copies cost one row each, and
pairs are only ever counted inside tasks, never written as rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planktide.llm.components import connected_components
from planktide.llm.staging import small_side, staged
from planktide.llm.words import BASE, mix, split_words, text_blocks

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES = 20
LONGEST_PREFIX = 8
RECALL = 0.999
#: A sketch keeps one byte of the smallest hash in each of 2**SKETCH_BITS ranges of hashes; 0 if the range is empty.
SKETCH_BITS = 7
#: How far the agreement of two sketches may fall below the wanted similarity: four standard deviations at 0.8.
SKETCH_SLACK = 0.14
#: Sketches of one node compared in one task; larger nodes are compared block by block.
BLOCK_SKETCHES = 1000
#: Texts of a neighbourhood compared in one task; larger ones are compared block by block.
BLOCK_TEXTS = 500
#: Texts sent to a worker at once.
BATCH_TEXTS = 2000


def prefix_length(similarity: float = SIMILARITY, trees: int = TREES, recall: float = RECALL) -> int:
    """The longest signature prefix on which some tree still matches a pair at the threshold often enough."""
    length = LONGEST_PREFIX
    while length > 1 and 1 - (1 - similarity**length) ** trees < recall:
        length -= 1
    return length


def shingle_sets(texts: pa.Array, words: int = SHINGLE_WORDS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per block of texts: its first row, how many distinct shingles each text has, and their hashes in order.

    A text with fewer words than a shingle has one shingle of all its words; without words it has none.
    """
    for block in text_blocks(texts):
        found = split_words(block)
        n = np.bincount(found.text, minlength=len(block.start))
        first = np.cumsum(n) - n
        hashes = np.zeros(max(0, len(found.hash) - words + 1), np.uint64)
        for k in range(words):
            hashes = hashes * BASE + found.hash[k:len(hashes) + k]
        owner = found.text[:len(hashes)]
        inside = owner == found.text[words - 1:]
        hashes, owner = mix(hashes[inside]), owner[inside]
        short = np.flatnonzero((n > 0) & (n < words))
        if len(short):
            whole = [int(sum(int(h) * pow(3, k + 1) for k, h in enumerate(found.hash[first[i]:first[i] + n[i]])) % 2**64) for i in short]
            hashes, owner = np.concatenate([hashes, mix(np.array(whole, np.uint64))]), np.concatenate([owner, short])
        order = np.lexsort((hashes, owner))
        hashes, owner = hashes[order], owner[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        yield block.first, np.bincount(owner[new], minlength=len(block.start)), hashes[new]


def sketches(sizes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """One row of bytes for each shingle set, given the sets' sizes and their hashes in order."""
    found = np.zeros((len(sizes), 1 << SKETCH_BITS), np.uint8)
    place = np.repeat(np.arange(len(sizes)) << SKETCH_BITS, sizes) + (hashes >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1])[:len(place)])
    found.ravel()[place[first]] = 1 + hashes[first] % np.uint64(255)
    return found


def signatures(docs: DataFrame, length: int, trees: int = TREES) -> DataFrame:
    """doc_id, a hash of the text, a hash ``set_key`` of its shingle set (null if empty), the node it takes in each tree, and its sketch."""
    factors = np.random.default_rng(11).integers(1, 2**63, (trees, length), dtype=np.uint64) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sizes, hashes in shingle_sets(batch["text"]):
                some = np.flatnonzero(sizes)
                at = (np.cumsum(sizes) - sizes)[some]
                nodes = np.zeros((len(some), trees), np.uint64)
                keys = np.zeros(len(sizes), np.uint64)
                if len(some):
                    keys[some] = mix(np.add.reduceat(mix(hashes + np.uint64(1)), at))
                    for t in range(trees):
                        for factor in factors[t]:
                            seen = hashes * factor
                            nodes[:, t] = mix(nodes[:, t] * BASE + np.minimum.reduceat(seen ^ (seen >> np.uint64(32)), at))
                ends = np.cumsum(np.concatenate([[0], np.where(sizes > 0, trees, 0)]))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][first:first + len(sizes)], batch["text_key"][first:first + len(sizes)], pa.array(keys.view(np.int64), mask=sizes == 0),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(nodes.view(np.int64).ravel())),
                     pa.array([row.tobytes() for row in sketches(sizes, hashes)], pa.binary())],
                    ["doc_id", "text_key", "set_key", "nodes", "sketch"])

    return _keyed(docs).mapInArrow(
        sign, "doc_id long, text_key long, set_key long, nodes array<long>, sketch binary")


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")


def alike_in_groups(group: np.ndarray, sketch: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that join all rows of a group whose sketches agree by ``least`` or more, directly or over others.

    ``group`` is in order. Rows already joined are not compared again, so groups of near copies take linear time.
    """
    fresh = np.append(True, group[1:] != group[:-1])[:len(group)]
    rank = np.arange(len(group)) - np.maximum.accumulate(np.where(fresh, np.arange(len(group)), 0))
    label, found = np.arange(len(group)), []
    for apart in range(1, int(rank.max(initial=0)) + 1):
        right = np.flatnonzero(rank >= apart)
        right = right[label[right] != label[right - apart]]
        a, b = sketch[right - apart], sketch[right]
        right = right[((a == b) & (a > 0)).sum(axis=1) >= least * ((a | b) > 0).sum(axis=1)]
        if len(right):
            found.append((right - apart, right))
            one, other = label[right - apart], label[right]
            leader = np.arange(len(group))
            np.minimum.at(leader, np.maximum(one, other), np.minimum(one, other))
            while (leader[leader] != leader).any():
                leader = leader[leader]
            label = leader[label]
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int))


def partners(sets: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Pairs a, b of set keys that join all sets which meet in a node of some tree and have sketches that agree."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            group = rows["place"].to_numpy()
            whole = int(np.searchsorted(group, group[-1])) if len(group) else 0
            held = rows.slice(whole)
            yield pairs(rows.slice(0, whole))
        if held is not None:
            yield pairs(held)

    def pairs(rows: pa.Table) -> pa.RecordBatch:
        keys = rows["set_key"].to_numpy()
        sketch = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint8).reshape(len(keys), 1 << SKETCH_BITS)
        one, other = alike_in_groups(rows["place"].to_numpy(), sketch, similarity - SKETCH_SLACK)
        return pa.RecordBatch.from_arrays([pa.array(keys[one]), pa.array(keys[other])], ["a", "b"])

    places = sets.select("set_key", F.posexplode("nodes").alias("tree", "node"))
    met = places.groupBy("tree", "node").agg(F.count("*").alias("n")).filter("n > 1")
    met = places.join(met, ["tree", "node"]).withColumn("blocks", F.ceil(F.col("n") / BLOCK_SKETCHES))
    own = F.pmod(F.xxhash64("set_key"), F.col("blocks"))
    met = met.select("set_key", "tree", "node", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    place = F.xxhash64("tree", "node", F.least("own", "other"), F.greatest("own", "other")).alias("place")
    met = met.select("set_key", place).join(sets.select("set_key", "sketch"), "set_key")
    return met.repartition("place").sortWithinPartitions("place").mapInArrow(scan, "a long, b long")


def compare_sets(keys: np.ndarray, copies: np.ndarray, side: np.ndarray, sets: list[np.ndarray],
                 similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of every set to the others, counting copies, and the smallest key it is joined with.

    Sets of side 0 are compared among themselves unless side 1 exists; then only across sides.
    """
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    _, column, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = often[column] > 1
    owner, column = owner[shared], column[shared]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], np.unique(column[order], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = max(64, (1 << 22) // len(sets))
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        lo, hi = np.searchsorted(column, [at, at + width])
        held = np.zeros((len(sets), width), np.float32)
        held[owner[lo:hi], column[lo:hi] - at] = 1
        common += held @ held.T
    linked = (side[:, None] != side[None, :]) if side.any() else ~np.eye(len(sets), dtype=bool)
    for row, own, n in zip(linked, common, size):
        row &= own >= similarity * (n + size - own) - 1e-3
    links = linked @ copies
    root = np.arange(len(sets))
    order = np.argsort(keys)
    rank = np.empty_like(root)
    rank[order] = root
    root = rank
    while True:
        least = np.array([root[row].min(initial=own) for row, own in zip(linked, root)])
        if (least == root).all():
            return links, keys[order][root]
        root = least


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: doc_id, class_id and n_links.

    n_links counts the other documents with a Jaccard similarity of at least ``similarity``, exact
    copies included; class_id is the smallest doc_id among all documents reached over such links.
    Documents without a word, null texts among them, stand alone. Rows that share a doc_id count
    as documents of their own; other columns are ignored.
    """
    signed = staged(signatures(docs, prefix_length(similarity)), BATCH_TEXTS)
    sets = signed.filter("set_key is not null").groupBy("set_key").agg(
        F.count("*").alias("copies"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("one"), F.min("nodes").alias("nodes"), F.min("sketch").alias("sketch"))
    near = connected_components(partners(sets, similarity))
    hoods = near.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_TEXTS).alias("blocks"))
    held = staged(sets.select("set_key", "copies", "one.doc_id", "one.text_key").join(near.withColumnRenamed("node", "set_key"), "set_key").join(hoods, "root"))
    compared = staged(_compared(_with_sets(docs, held), similarity), BATCH_TEXTS)
    links = compared.groupBy("set_key").agg(F.sum("links").alias("links"))
    classes = connected_components(compared.select(F.col("set_key").alias("a"), F.col("joined").alias("b")))
    found = signed.select("doc_id", "set_key").join(
        sets.select("set_key", "copies"), "set_key", "left").join(links, "set_key", "left").join(
        classes.withColumnRenamed("node", "set_key"), "set_key", "left")
    found = found.withColumn("root", F.coalesce("root", "set_key"))
    first = found.filter("root is not null").groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return found.join(first, "root", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"))


def _with_sets(docs: DataFrame, held: DataFrame) -> DataFrame:
    """The shingle set of one document of each candidate class, sent to every pair of blocks it is compared in."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sizes, hashes in shingle_sets(batch["text"]):
                ends = np.cumsum(np.concatenate([[0], sizes]))
                rows = batch.slice(first, len(sizes))
                sets = [hashes[a:b].tobytes() for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays([*(rows[c] for c in kept), pa.array(sets, pa.binary())], [*kept, "shingles"])

    kept = ["set_key", "copies", "root", "blocks"]
    texts, held = _keyed(docs).alias("texts"), small_side(held).alias("held")
    texts = texts.join(held, F.expr("texts.text_key = held.text_key and texts.doc_id <=> held.doc_id"))
    sets = texts.select(*kept, "text").mapInArrow(read, "set_key long, copies long, root long, blocks long, shingles binary")
    own = F.pmod(F.xxhash64("set_key"), F.col("blocks"))
    sets = sets.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return sets.select("root", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                       (F.col("own") > F.col("other")).cast("int").alias("side"), "set_key", "copies", "shingles")


def _compared(sets: DataFrame, similarity: float) -> DataFrame:
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("set_key")
        keys = rows["set_key"].to_numpy()
        links, joined = compare_sets(keys, rows["copies"].to_numpy(), rows["side"].to_numpy(),
                                     [np.frombuffer(s, np.uint64) for s in rows["shingles"]], similarity)
        return pd.DataFrame({"set_key": keys, "links": links, "joined": joined})

    return sets.groupBy("root", "low", "high").applyInPandas(compare, "set_key long, links long, joined long")


def find_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class and number of near duplicates of every document."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
