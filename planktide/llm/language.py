"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Texts are read as lower-case letters, with every run between words as one kind of sign, and
counted as hashed n-grams of one to three characters. Document frequencies come from all
training documents. The weights are trained by follow-the-regularised-leader with an elastic
net on a bounded sample of labelled rows, and a temperature fitted on rows held back from it
turns their scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planktide.llm.words import text_blocks

FEATURES = 1 << 15
ORDERS = 3
#: Labelled rows of each language that the weights are trained on, about; all other statistics use every row.
SAMPLE_ROWS = 800
UNDETERMINED = "und"
SCALE = 20.0


class Model(NamedTuple):
    """Languages, and per n-gram and language the weight times the n-gram's inverse document frequency."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


@cache
def letter_codes() -> np.ndarray:
    """For every code point, its lower-case letter, or 0 if it is no letter."""
    codes = np.zeros(0x110000, np.uint32)
    for c in range(0x110000):
        sign = chr(c)
        if sign.isalpha():
            lower = sign.lower()
            codes[c] = ord(lower) if len(lower) == 1 else c
    return codes


def ngrams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per block of texts: its first row, hashed n-grams, where each text's begin, and its letters.

    Each character gives one n-gram of every order, so text i has ORDERS * length n-grams.
    """
    codes = letter_codes()
    for block in text_blocks(texts):
        signs = np.frombuffer(block.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        starts_sign = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
        ends = starts_sign[block.end]
        letters = codes[signs].astype(np.uint64)
        count = np.diff(np.concatenate([[0], np.cumsum(letters > 0)])[np.concatenate([[0], ends])])
        fresh = np.zeros(len(letters) + ORDERS, bool)
        fresh[np.concatenate([[0], ends])] = True
        found = np.empty((len(letters), ORDERS), np.uint16)
        gram = np.zeros(len(letters), np.uint64)
        inside = np.ones(len(letters), bool)
        for order in range(ORDERS):
            if order:
                inside[:-order or None] &= ~fresh[order:len(letters)]
                inside[-order:] = False
                shifted = np.zeros_like(letters)
                shifted[:-order] = letters[order:]
                gram = np.where(inside, gram * np.uint64(0x9E3779B97F4A7C15) + shifted + np.uint64(order), gram)
            else:
                gram = letters + np.uint64(1)
            found[:, order] = (gram * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(49)
        yield block.first, found, np.concatenate([[0], ends]), count


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many of all texts each n-gram occurs, and the number of texts. Tasks send one array each."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            rows += len(batch)
            for _, found, ends, _ in ngrams(batch["text"]):
                for a, b in zip(ends[:-1], ends[1:]):
                    if b > a:
                        seen += np.bincount(found[a:b].ravel(), minlength=FEATURES) > 0
        at = np.concatenate([np.flatnonzero(seen), [FEATURES]])
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(np.append(seen, rows)[at])], ["feature", "n"])

    rows = texts.select("text").mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(FEATURES + 1, np.int64)
    total[rows["feature"]] = rows["n"]
    return total[:-1], int(total[-1])


def labelled_sample(labelled: DataFrame, rows: int) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """Label, n-grams and their counts for about ``rows`` texts of each label.

    Rows are picked by a hash of their place in the table, so a text with many copies is not taken with all of them.
    """
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return []
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, rows / n))])
    placed = labelled.withColumn("place", F.monotonically_increasing_id())
    picked = placed.filter(F.pmod(F.xxhash64("place"), F.lit(1 << 30)) < F.element_at(share, F.col("lang")) * float(1 << 30))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, found, ends, letters in ngrams(batch["text"]):
                for i, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
                    if letters[i]:
                        at, n = np.unique(found[a:b], return_counts=True)
                        yield pa.RecordBatch.from_arrays(
                            [batch["lang"][first + i:first + i + 1], pa.array([at.astype("<u2").tobytes()]), pa.array([n.astype("<u4").tobytes()])],
                            ["lang", "features", "counts"])

    got = picked.select("text", "lang").mapInArrow(count, "lang string, features binary, counts binary").toArrow()
    rows_ = [(lang, np.frombuffer(f, "<u2"), np.frombuffer(n, "<u4")) for lang, f, n in zip(*(got[c].to_pylist() for c in got.column_names))]
    return sorted(rows_, key=lambda r: (hash_order(r[1], r[2]), r[0]))


def hash_order(features: np.ndarray, counts: np.ndarray) -> int:
    """A fixed shuffled order of sample rows, whatever order the tasks delivered them in."""
    return int((features.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) * (counts.astype(np.uint64) + np.uint64(1))).sum() >> np.uint64(8))


def train(sample: list[tuple[str, np.ndarray, np.ndarray]], idf: np.ndarray, epochs: int = 3, rate: float = 0.5,
          l1: float = 0.02, l2: float = 0.01) -> Model:
    """Fit the weights by FTRL on four fifths of the sample and the temperature on the rest."""
    languages = sorted({lang for lang, _, _ in sample})
    kinds = len(languages)
    z, n = np.zeros((FEATURES + 1, kinds)), np.zeros((FEATURES + 1, kinds))
    sets = [(languages.index(lang), np.append(f.astype(np.int64), FEATURES), np.append(SCALE * idf[f] * c / c.sum(), 1.0)) for lang, f, c in sample]

    def weights(at: np.ndarray | slice) -> np.ndarray:
        return np.where(np.abs(z[at]) > l1, -(z[at] - np.sign(z[at]) * l1) / ((1 + np.sqrt(n[at])) / rate + l2), 0.0)

    kept, held = [s for i, s in enumerate(sets) if i % 5], sets[::5]
    for _ in range(epochs):
        for label, at, x in kept:
            w = weights(at)
            score = x @ w
            p = np.exp(score - score.max())
            p /= p.sum()
            p[label] -= 1
            g = x[:, None] * p
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / rate * w
            n[at] += g * g
    w = weights(slice(None))
    scores = np.array([x @ w[at] for _, at, x in held])
    truth = np.array([label for label, _, _ in held])

    def loss(t: float) -> float:
        s = scores / t
        s = s - s.max(axis=1, keepdims=True)
        return float(np.mean(np.log(np.exp(s).sum(axis=1)) - s[np.arange(len(s)), truth]))

    return Model(languages, (SCALE * idf[:, None] * w[:-1] / ORDERS).astype(np.float32), w[-1], min(np.geomspace(0.05, 20, 61), key=loss))


def fit_languages(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model | None:
    """Train on texts with a non-null ``lang``; None if no such text has a letter."""
    labelled = labelled.select("text", "lang").filter("text is not null and lang is not null")
    seen, rows = document_frequencies(labelled)
    sample = labelled_sample(labelled, sample_rows)
    return train(sample, np.log((1 + rows) / (1 + seen)) + 1) if sample else None


def predict_languages(docs: DataFrame, model: Model | None, with_text: bool = False) -> DataFrame:
    """All columns of ``docs``, its text only if asked for, with lang_pred and score, the probability of that language.

    Texts that are null or hold no letter get ``und`` and score 0, as does every text if there is no model.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = np.full(len(batch), UNDETERMINED, object), np.zeros(len(batch))
            for first, found, ends, letters in ngrams(batch["text"]) if model else ():
                some = np.flatnonzero(letters)
                size = np.diff(ends)[some]
                total = np.empty((len(some), len(model.languages)))
                for k in range(len(model.languages)):
                    one = np.ascontiguousarray(model.weights[:, k])
                    sums = one[found[:, 0]] + one[found[:, 1]] + one[found[:, 2]]
                    running = np.concatenate([[0], np.cumsum(sums, dtype=np.float64)])
                    total[:, k] = (running[ends[some + 1]] - running[ends[some]]) / size + model.bias[k]
                total /= model.temperature
                p = np.exp(total - total.max(axis=1, keepdims=True))
                best = p.argmax(axis=1)
                names[first + some] = np.array(model.languages, object)[best]
                scores[first + some] = p.max(axis=1) / p.sum(axis=1)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(names, pa.string()), pa.array(scores)], [*kept, "lang_pred", "score"])

    kept = [c for c in docs.columns if c not in ("lang_pred", "score") and (with_text or c != "text")]
    schema = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in kept)
    return docs.select(*dict.fromkeys([*kept, "text"])).mapInArrow(predict, f"{schema}lang_pred string, score double")


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of all documents, learning from three quarters of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet").withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    return predict_languages(docs.select("doc_id", "held_out", "text"), fit_languages(docs.filter("not held_out")))
