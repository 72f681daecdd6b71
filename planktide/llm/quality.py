"""Quality rules: what a text consists of, and how much it reads like trusted texts.

Words and pairs of neighbouring words are counted by hash, once over trusted texts and once over
the whole corpus. A text's score is the mean log-likelihood ratio of its own n-grams between the
two. The threshold is the one that best separates labelled good and bad texts not used for the
counts, so the same tables always give the same verdicts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planktide.llm.staging import staged
from planktide.llm.words import BASE, BYTE_VALUE, TextBlock, Words, mix, prefix_hash, range_hash, split_words, text_blocks

BUCKETS = 1 << 18
#: Occurrences added to both sides of a ratio, so that rare n-grams say little.
PRIOR = 5.0
#: Trusted texts that the ratios are learned from; the raw corpus is counted whole.
TRUSTED_TEXTS = 500_000
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def ngram_buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all words and neighbouring pairs of a block, and the text each belongs to."""
    pair = words.text[1:] == words.text[:-1]
    pairs = mix(words.hash[:-1][pair] * BASE + words.hash[1:][pair])
    shift = np.uint64(64 - BUCKETS.bit_length() + 1)
    return np.concatenate([words.hash, pairs]) >> shift, np.concatenate([words.text, words.text[1:][pair]])


def ngram_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in ``texts``: in row 0 over all, in row 1 where ``trusted`` is true."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            trusted = batch["trusted"].fill_null(False).to_numpy(zero_copy_only=False)
            for block in text_blocks(batch["text"]):
                bucket, text = ngram_buckets(split_words(block, lower=True))
                total[0] += np.bincount(bucket, minlength=BUCKETS)
                total[1] += np.bincount(bucket[trusted[block.first + text]], minlength=BUCKETS)
        at = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[0, at]), pa.array(total[1, at])], ["bucket", "n", "t"])

    rows = texts.select("text", "trusted").mapInArrow(count, "bucket long, n long, t long").groupBy("bucket").agg(
        F.sum("n").alias("n"), F.sum("t").alias("t")).toPandas()
    total = np.zeros((2, BUCKETS), np.int64)
    total[:, rows["bucket"]] = rows["n"], rows["t"]
    return total


def likelihood_ratios(counts: np.ndarray) -> np.ndarray:
    """Per bucket the log ratio of its frequency in trusted texts to that in the corpus; 0 without trusted texts."""
    expected = counts[0] * (counts[1].sum() / max(1, counts[0].sum()))
    return np.log((counts[1] + PRIOR) / (expected + PRIOR)).astype(np.float32)


def repeated(keys: np.ndarray) -> np.ndarray:
    """For each key, whether it occurs more than once, and whether it occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros((2, len(keys)), bool)
    out[0, order[1:]] = out[1, order[1:]] = same
    out[0, order[:-1]] |= same
    return out


def block_statistics(block: TextBlock, words: Words) -> list[np.ndarray]:
    """The STATISTICS of every text of a block."""
    texts = len(block.start)
    per_text = np.bincount(words.text, minlength=texts)
    signs = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
    chars = np.bincount(words.text, signs[words.end] - signs[words.start], texts).astype(np.int64)
    marks = np.concatenate([[0], np.cumsum(SYMBOLS[block.data])])
    line_start = np.union1d(block.start, np.flatnonzero(block.data == 10) + 1)
    line_start = line_start[line_start < len(block.data)]
    line_end = np.append(line_start[1:], len(block.data))
    owner = np.searchsorted(block.start, line_start, "right") - 1
    filled = np.searchsorted(words.start, line_end) > np.searchsorted(words.start, line_start)
    line_end = line_end - (block.data[line_end - 1] == 10)
    lines = range_hash(prefix_hash(BYTE_VALUE[block.data]), line_start[filled], line_end[filled])
    salt = mix(np.arange(1, texts + 1, dtype=np.uint64))
    again = repeated(lines + salt[owner[filled]])[1]
    inside = words.text[2:] == words.text[:-2]
    threes = (words.hash[:-2] * BASE + words.hash[1:-1]) * BASE + words.hash[2:]
    twice = np.zeros(len(words.hash), bool)
    first = np.flatnonzero(inside)[repeated(mix(threes[inside]) + salt[words.text[:-2][inside]])[0]]
    for k in range(3):
        twice[first + k] = True
    return [per_text, chars, marks[block.end] - marks[block.start], np.bincount(owner[filled][again], minlength=texts),
            np.bincount(words.text[twice], minlength=texts)]


def score_texts(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """doc_id, the STATISTICS and the mean log-likelihood ratio ``score`` of every text (0 without words)."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                words = split_words(block)
                bucket, text = ngram_buckets(split_words(block, lower=True))
                n = np.bincount(text, minlength=len(block.start))
                mean = np.bincount(text, ratios[bucket], len(block.start)) / np.maximum(n, 1)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][block.first:block.first + len(n)], *(pa.array(s.astype(np.int64)) for s in block_statistics(block, words)), pa.array(mean)],
                    ["doc_id", *STATISTICS, "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        score, "doc_id long, " + "".join(f"{s} long, " for s in STATISTICS) + "score double")


def best_threshold(scored: DataFrame) -> float:
    """The score from which on texts count as good: it maximises the share of good texts kept plus that of bad ones dropped.

    ``scored`` has score and good. Scores are compared in steps of 1/1000; without labels nothing is dropped.
    """
    steps = scored.groupBy(F.floor(F.col("score") * 1000).alias("step")).agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")).orderBy("step").toPandas()
    if not steps["good"].sum() or not steps["bad"].sum():
        return float("-inf")
    kept = 1 - np.concatenate([[0], np.cumsum(steps["good"])]) / steps["good"].sum()
    dropped = np.concatenate([[0], np.cumsum(steps["bad"])]) / steps["bad"].sum()
    best = int(np.argmax(kept + dropped))
    return float(steps["step"].iloc[best] / 1000) if best < len(steps) else float("inf")


def judge_quality(docs: DataFrame, labels: DataFrame, trusted_texts: int = TRUSTED_TEXTS) -> DataFrame:
    """Statistics, score and verdict for every document.

    ``labels`` has doc_id and good (true, false or null). Half of the good ones, picked by a hash of
    doc_id, are the trusted texts, about ``trusted_texts`` of them if there are more, so that their ids fit
    in every task and no text is moved; the other labels set the threshold. ``base_failed`` marks texts of
    under 50 words and those where over half the words lie in repeated three-word windows; ``kept``
    is false for them and otherwise says whether the score reaches the threshold. Null and empty
    texts have no words and fail.
    """
    labels = labels.filter("doc_id is not null and good is not null").groupBy("doc_id").agg(F.min("good").alias("good"))
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    trusted = staged(labels.filter("good").filter(half).select("doc_id", F.lit(True).alias("trusted")))
    share = min(1.0, trusted_texts / max(1, trusted.count()))
    trusted = trusted.filter(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1_000_000)) < share * 1_000_000)
    counts = ngram_counts(docs.select("doc_id", "text").join(F.broadcast(trusted), "doc_id", "left"))
    scored = staged(score_texts(docs, likelihood_ratios(counts)))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    scored = scored.withColumn("base_failed", failed)
    threshold = best_threshold(scored.filter("not base_failed").join(labels, "doc_id").filter(~(half & F.col("good"))))
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= F.lit(threshold)))


def judge_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Judge all documents; labelled documents of good quality that are not toxic are the good ones."""
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", F.expr("quality = 1 and toxic = 0").alias("good"))
    return judge_quality(spark.read.parquet(f"{root}/documents.parquet"), labels)
