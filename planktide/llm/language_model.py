"""Scoring texts with a log-bilinear neural language model.

A token is a word, lower-cased in A-Z, or the end of a text. Every frequent word has a vector for
each of the two places before the next word and one for being that next word; the others share
theirs, by their last letters, and have the probability of their corpus count among those. A word's
score in a context is the product of its vector with the sum of the context's.

The vectors are trained by noise-contrastive estimation: first on a sample in one task, which
settles what their directions mean, then on all texts, where tasks start from the sample's vectors
and their changes are averaged.

Probabilities add up to 1 in every context: symbols with similar vectors form groups, and a symbol's
probability is that of its group among all groups times its own among all members of the group.

Counts of every word come from the whole corpus. A word is frequent if it makes up more than one in
``common`` tokens. No more than ``common`` words can, which bounds the model on every worker however
large the corpus is. Frequent words are looked up where the text is; the rest are joined with the counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planktide.llm.staging import staged
from planktide.llm.words import TextBlock, Words, split_words, text_blocks

#: Words that are not common, or seen less often in training, share the vectors of one of ENDINGS classes.
LEAST_SEEN = 5
ENDINGS = 1024
#: A word that makes up more than one in COMMON tokens is common; there can be no more than COMMON such words.
COMMON = 1_000_000
#: Symbol 0 is the end of a text, 1 to ENDINGS are the classes of endings, and the words follow.
END = 0
WIDTH = 16
#: Noise words drawn for each batch of tokens.
NOISE = 64
#: The most frequent symbols, each a group of its own.
ALONE = 128
BATCH_TOKENS = 1024
#: Tokens trained on at a time in one task, and in the sample; smaller corpora are gone through up to MOST_PASSES times.
TASK_TOKENS = 4_000_000
SAMPLE_TOKENS = 2_000_000
MOST_PASSES = 20
#: Symbols whose changes are averaged in one row.
BLOCK_SYMBOLS = 4096


class Vocabulary(NamedTuple):
    """Common words by hash with their counts, those with vectors of their own, and totals of all training tokens."""

    hashes: np.ndarray
    counts: np.ndarray
    own: np.ndarray
    own_counts: np.ndarray
    tokens: int
    distinct: int
    ends: int


class Model(NamedTuple):
    """Per symbol its share of the training tokens and its vectors: one place before, two places before, and next with a bias.

    Between tasks the vectors are sent in half precision.
    """

    share: np.ndarray
    vectors: np.ndarray


def ending_classes(block: TextBlock, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The class of each word by its last two bytes, upper and lower case alike."""
    last, before = block.data[end - 1].astype(np.int64) | 32, block.data[np.maximum(end - 2, start)].astype(np.int64) | 32
    return 1 + (last * 31 + before * 17) % ENDINGS


def count_words(texts: DataFrame) -> DataFrame:
    """word (a hash), its ending class and the number of times it occurs in ``texts``."""
    def merge(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words, kinds, counts = (np.concatenate(x) for x in zip(*parts))
        found, first, inverse = np.unique(words, return_index=True, return_inverse=True)
        return found, kinds[first], np.bincount(inverse, counts, len(found)).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for block in text_blocks(batch["text"]):
                words = split_words(block, lower=True)
                parts.append(merge([(words.hash, ending_classes(block, words.start, words.end), np.ones(len(words.hash), np.int64))]))
                size += len(parts[-1][0])
                if size > 3_000_000:
                    parts = [merge(parts)]
                    size = len(parts[0][0])
                    if size > 1_500_000:
                        yield rows(parts.pop())
                        size = 0
        if parts:
            yield rows(merge(parts))

    def rows(found: tuple[np.ndarray, np.ndarray, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(found[0].view(np.int64)), pa.array(found[1].astype(np.int32)), pa.array(found[2])], ["word", "kind", "n"])

    return texts.select("text").mapInArrow(count, "word long, kind int, n long").groupBy("word").agg(F.min("kind").alias("kind"), F.sum("n").alias("n"))


def vocabulary(counts: DataFrame, texts: int, common: int = COMMON) -> Vocabulary:
    """Totals over all words and ends of texts, and the common words."""
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    often = counts.filter(F.col("n") * common > total).select("word", "n").toArrow()
    hashes, n = often["word"].to_numpy().view(np.uint64), often["n"].to_numpy()
    order = np.argsort(hashes)
    hashes, n = hashes[order], n[order]
    return Vocabulary(hashes, n, hashes[n >= LEAST_SEEN], n[n >= LEAST_SEEN], total + texts, distinct + (texts > 0), texts)


def look_up(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The place of each key in ``sorted_keys``, or -1."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[at] == keys, at, -1)


def symbol_sequence(words: Words, texts: int, kinds: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of a block, at least two ends before each text, and the places of its words and then of its texts' ends."""
    found = look_up(own, words.hash)
    after = np.cumsum(np.bincount(words.text, minlength=texts)) + 2 * np.arange(texts) + 2
    places = np.concatenate([np.arange(len(words.hash)) + 2 * words.text + 2, after])
    symbols = np.full(len(words.hash) + 2 * texts + 1, END, np.int32)
    symbols[places[:len(found)]] = np.where(found >= 0, found + ENDINGS + 1, kinds)
    return symbols, places


def first_model(known: Vocabulary, rare: np.ndarray) -> Model:
    """A model that gives every symbol its frequency whatever the context; ``rare`` counts the words of each class."""
    share = np.concatenate([[known.ends], rare, known.own_counts]) + 1.0
    share /= share.sum()
    vectors, random = np.zeros((len(share), 3 * WIDTH + 1), np.float16), np.random.default_rng(3)
    for at in range(0, len(share), BLOCK_SYMBOLS):
        rows = vectors[at:at + BLOCK_SYMBOLS, :2 * WIDTH]
        rows[:] = random.normal(0, 0.3, rows.shape)
    vectors[:, -1] = np.log(share)
    return Model(share, vectors)


def context_vectors(vectors: np.ndarray, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
    """What the two symbols before each place say about the next one, with a 1 for its bias."""
    context = np.ones((len(places), WIDTH + 1), np.float32)
    np.add(vectors[:, :WIDTH][symbols[places - 1]], vectors[:, WIDTH:2 * WIDTH][symbols[places - 2]], out=context[:, :-1], dtype=np.float32)
    return context


def fit(model: Model, squares: np.ndarray, symbols: np.ndarray, places: np.ndarray, passes: int, rate: float = 0.1) -> None:
    """Train the vectors in place on the tokens at ``places`` by noise-contrastive estimation.

    The noise is the symbols' own frequency; a batch shares its draws. ``squares`` sums the mean squared
    slopes of each of a symbol's three vectors, by which steps get shorter.
    """
    def step(rows: np.ndarray, slopes: np.ndarray, kind: int) -> None:
        order = np.argsort(rows)
        rows = rows[order]
        first = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
        rows, slope = rows[first], np.add.reduceat(slopes[order], first, axis=0)
        total = squares[rows, kind] + np.einsum("ij,ij->i", slope, slope) / slope.shape[1]
        squares[rows, kind] = total
        parts[kind][rows] -= (rate / np.sqrt(total + 1))[:, None] * slope

    vectors = model.vectors
    parts = [vectors[:, :WIDTH], vectors[:, WIDTH:2 * WIDTH], vectors[:, 2 * WIDTH:]]
    random, drawn = np.random.default_rng(5), np.cumsum(model.share)
    expected = np.log(NOISE * model.share).astype(np.float32)
    for _ in range(passes):
        mixed = random.permutation(places)
        for at in range(0, len(mixed), BATCH_TOKENS):
            own = mixed[at:at + BATCH_TOKENS]
            word, noise = symbols[own], np.minimum(np.searchsorted(drawn, random.random(NOISE)), len(drawn) - 1)
            context, real, false = context_vectors(vectors, symbols, own), parts[2][word], parts[2][noise]
            missed = -1 / (1 + np.exp(np.clip(np.einsum("ij,ij->i", context, real) - expected[word], -30, 30)))[:, None]
            taken = 1 / (1 + np.exp(np.clip(expected[noise] - context @ false.T, -30, 30)))
            back = (missed * real + taken @ false)[:, :-1]
            step(np.concatenate([word, noise]), np.concatenate([missed * context, taken.T @ context]), 2)
            step(symbols[own - 1], back, 0)
            step(symbols[own - 2], back, 1)


def train(texts: DataFrame, own: np.ndarray, model: Model, passes: int) -> Model:
    """Train ``model`` on all of ``texts``, each task on its own part, and average what the tasks changed.

    A task's change of a vector weighs as much as the squared slopes it saw for it.
    """
    shared = texts.sparkSession.sparkContext.broadcast((own, model))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, before = shared.value
        now = before._replace(vectors=before.vectors.astype(np.float32))
        squares = np.zeros((len(now.vectors), 3), np.float32)
        held, size = [], 0
        for batch in batches:
            for block in text_blocks(batch["text"]):
                words = split_words(block, lower=True)
                symbols, places = symbol_sequence(words, len(block.start), ending_classes(block, words.start, words.end), own)
                held.append((symbols, places.astype(np.int32)))
                size += len(symbols)
                if size >= TASK_TOKENS:
                    fit(now, squares, *joined(held), passes)
                    held, size = [], 0
        if held:
            fit(now, squares, *joined(held), passes)
        changed = np.flatnonzero(squares.any(axis=1))
        for rows in np.split(changed, np.flatnonzero(np.diff(changed // BLOCK_SYMBOLS)) + 1) if len(changed) else ():
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([rows[0] // BLOCK_SYMBOLS], pa.int64()), "part": pa.array([TaskContext.get().partitionId()], pa.int64()),
                "symbols": [rows.tobytes()], "changes": [(now.vectors[rows] - before.vectors[rows]).astype(np.float16).tobytes()], "squares": [squares[rows].tobytes()]})

    def joined(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        starts = np.cumsum([0] + [len(s) for s, _ in held[:-1]]).astype(np.int32)
        return np.concatenate([s for s, _ in held]), np.concatenate([p + a for (_, p), a in zip(held, starts)])

    def average(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        sums, weights = np.zeros((2, BLOCK_SYMBOLS, 3 * WIDTH + 1))
        kinds = np.minimum(np.arange(3 * WIDTH + 1) // WIDTH, 2)
        for rows, changes, squares in zip(*(table[c] for c in ("symbols", "changes", "squares"))):
            at = np.frombuffer(rows.as_buffer(), np.int64) % BLOCK_SYMBOLS
            weight = np.frombuffer(squares.as_buffer(), np.float32).reshape(len(at), 3)[:, kinds]
            sums[at] += weight * np.frombuffer(changes.as_buffer(), np.float16).reshape(len(at), -1)
            weights[at] += weight
        mean = sums / np.where(weights > 0, weights, 1)
        return pa.table({"block": table["block"][:1], "mean": pa.array([mean.astype(np.float16).tobytes()], pa.binary())})

    changes = texts.select("text").mapInArrow(learn, "block long, part long, symbols binary, changes binary, squares binary")
    vectors = model.vectors.copy()
    found = changes.groupBy("block").applyInArrow(average, "block long, mean binary").toArrow()
    for block, mean in zip(found["block"].to_pylist(), found["mean"]):
        rows = vectors[block * BLOCK_SYMBOLS:(block + 1) * BLOCK_SYMBOLS]
        rows += np.frombuffer(mean.as_buffer(), np.float16).reshape(BLOCK_SYMBOLS, -1)[:len(rows)]
    shared.destroy()
    return model._replace(vectors=vectors)


def learn_model(texts: DataFrame, known: Vocabulary, rare: np.ndarray) -> Model:
    """Train on a sample in one task, and then, if there is more, on all texts."""
    model = first_model(known, rare)
    if not known.tokens:
        return model
    order, parts = F.xxhash64("place"), math.ceil(known.tokens / SAMPLE_TOKENS)
    placed = texts.select("text", F.monotonically_increasing_id().alias("place"))
    sample = placed.filter(F.pmod(order, F.lit(parts)) == 0).repartition(1).sortWithinPartitions(order)
    model = train(sample, known.own, model, max(1, min(MOST_PASSES, SAMPLE_TOKENS // known.tokens)) if parts == 1 else 2)
    return train(texts.coalesce(math.ceil(known.tokens / TASK_TOKENS)), known.own, model, 1) if parts > 1 else model


class Groups(NamedTuple):
    """The group of each symbol, its place there, and the members of each group.

    A group's vector holds the mean of its members' vectors, their summed bias, and how far they spread.
    """

    group: np.ndarray
    place: np.ndarray
    members: list[np.ndarray]
    vectors: np.ndarray


def group_symbols(model: Model) -> Groups:
    """Put symbols with similar vectors together, in about as many groups as each has members."""
    following = model.vectors[:, 2 * WIDTH:].astype(np.float32)
    order = np.argsort(-model.share, kind="stable")
    members = [order[i:i + 1] for i in range(min(ALONE, len(order)))]
    rest = order[ALONE:]
    if len(rest):
        count = math.ceil(math.sqrt(len(rest)))
        centred = following[rest, :-1] - following[rest, :-1].mean(axis=0)
        along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -2:]
        slices = np.empty(len(rest), np.int64)
        slices[np.argsort(along[:, 1], kind="stable")] = np.arange(len(rest)) * math.ceil(math.sqrt(count)) // len(rest)
        members += np.array_split(rest[np.lexsort((along[:, 0], slices))], count)
    group, place = np.empty((2, len(order)), np.int32)
    grouped = np.zeros((2 * WIDTH + 1, len(members)), np.float32)
    for g, own in enumerate(members):
        group[own], place[own] = g, np.arange(len(own))
        vectors, bias = following[own, :-1], following[own, -1]
        weights = np.exp(bias - bias.max())
        mean = weights @ vectors / weights.sum()
        grouped[:WIDTH, g], grouped[WIDTH, g] = mean, bias.max() + np.log(weights.sum())
        grouped[WIDTH + 1:, g] = weights @ (vectors - mean) ** 2 / weights.sum() / 2
    return Groups(group, place, members, grouped)


def log_shares(scores: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The logarithm of the chosen column's share in each row of exponentials of ``scores``."""
    with np.errstate(over="ignore", divide="ignore"):
        sums = np.log(np.exp(scores) @ np.ones(scores.shape[1], np.float32))
    far = ~np.isfinite(sums)
    if far.any():
        top = scores[far].max(axis=1)
        sums[far] = top + np.log(np.exp(scores[far] - top[:, None]).sum(axis=1))
    return scores[np.arange(len(scores)), chosen] - sums


def log_probabilities(model: Model, groups: Groups, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The log10 probability of the symbol at each place after the two before it."""
    context, word = context_vectors(model.vectors, symbols, places), symbols[places]
    group, found = groups.group[word], np.empty(len(places))
    for at in range(0, len(places), 4096):
        part = context[at:at + 4096]
        found[at:at + 4096] = log_shares(np.hstack([part, part[:, :-1] ** 2]) @ groups.vectors, group[at:at + 4096])
    shared = np.flatnonzero(group >= ALONE)
    shared = shared[np.argsort(group[shared], kind="stable")]
    for rows in np.split(shared, np.flatnonzero(np.diff(group[shared])) + 1) if len(shared) else ():
        members = model.vectors[groups.members[group[rows[0]]], 2 * WIDTH:].astype(np.float32)
        for at in range(0, len(rows), 4096):
            part = rows[at:at + 4096]
            found[part] += log_shares(context[part] @ members.T, groups.place[word[part]])
    return found / np.log(10)


def score_texts(docs: DataFrame, training: DataFrame, common: int = COMMON) -> DataFrame:
    """Score every text of ``docs`` with counts and a model learned from all of ``training``.

    Returns all columns of ``docs`` but its text, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (log10 probability under add-one word frequencies) and score (log10
    probability under the model). A null text counts as empty: it is one token, its end. Rows that
    share an id are scored on their own; without training texts every token is unknown.
    """
    counts = staged(count_words(training))
    known = vocabulary(counts, training.count(), common)
    rare, sums = np.zeros((2, ENDINGS))
    shares = (F.col("n") < LEAST_SEEN) | (F.col("n") * common <= known.tokens - known.ends)
    for r in counts.filter(shares).groupBy("kind").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        rare[r["kind"] - 1], sums[r["kind"] - 1] = r["n"], r["n"] + r["words"]
    model = learn_model(training, known, rare)
    inside = np.log10(np.append(0, sums) + 1)
    log_counts = np.log10(known.counts + 1.0)
    kept = [c for c in docs.columns if c != "text"]
    shared = docs.sparkSession.sparkContext.broadcast((known.hashes, log_counts, known.own, model, group_symbols(model), inside))
    end_count = np.log10(known.ends + 1.0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, logs, own, model, groups, inside = shared.value
        for batch in batches:
            for block in text_blocks(batch["text"]):
                words = split_words(block, lower=True)
                texts = len(block.start)
                kinds = ending_classes(block, words.start, words.end)
                symbols, places = symbol_sequence(words, texts, kinds, own)
                scores = np.bincount(np.concatenate([words.text, np.arange(texts)]), log_probabilities(model, groups, symbols, places), texts)
                at = look_up(hashes, words.hash)
                log = np.where(at >= 0, logs[at] if len(logs) else 0.0, 0.0)
                other = symbols[places[:len(at)]] <= ENDINGS
                scores += np.bincount(words.text[other], log[other] - inside[kinds[other]], texts)
                rare = at < 0
                size = np.bincount(words.text[rare], minlength=texts)
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c][block.first:block.first + texts] for c in kept), pa.array(np.bincount(words.text, minlength=texts) + 1),
                     pa.array(np.bincount(words.text[~rare], minlength=texts) + int(known_ends > 0)),
                     pa.array(np.bincount(words.text, log, texts) + end_count), pa.array(scores),
                     pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(size)]), pa.int32()), pa.array(words.hash[rare].view(np.int64)))],
                    [*kept, "n_tokens", "common", "logs", "model", "rare"])

    known_ends = known.ends
    schema = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in kept)
    scored = staged(docs.select(*kept, "text").mapInArrow(
        score, f"{schema}n_tokens long, common long, logs double, model double, rare array<long>").withColumn("row", F.monotonically_increasing_id()))
    rest = scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word").groupBy("row").agg(
        F.count("*").alias("found"), F.sum(F.log10(F.col("n") + 1)).alias("more"))
    joined = scored.drop("rare").join(rest, "row", "left")
    more = F.coalesce("more", F.lit(0.0))
    return joined.select(
        *kept, "n_tokens", (F.col("common") + F.coalesce("found", F.lit(0))).alias("n_known"), F.lit(known.tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + more - F.col("n_tokens") * F.lit(float(np.log10(known.tokens + known.distinct + 1)))).alias("base_score"),
        (F.col("model") + more).alias("score"))


def score_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents, learning from six sevenths of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2).alias("held_out"), "text")
    return score_texts(docs, docs.filter("not held_out"))
