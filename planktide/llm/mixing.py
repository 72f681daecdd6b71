"""Mixing sources to target weights by balanced sampling (the cube method).

Every document of a source has the same expected number of copies. Its whole part is taken at
once; the fraction is an inclusion probability. Within blocks of each source, three fractional
probabilities at a time are moved along the direction that changes neither the number of
documents nor the number of words, until one of them is 0 or 1. Two per block stay fractional;
these meet in new blocks, and so on until one block per source is left. Its last two are
rounded, and single documents are switched to settle what the rounding changed.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planktide.llm.staging import staged

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_COPIES = 2.0
BLOCK_ROWS = 5000


def source_targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most: float = MOST_COPIES) -> DataFrame:
    """source, source_size, source_rows and target for every source of ``sized`` (source, size).

    Sources in code-point order, null last, take the weights in turn and share ``share`` times
    all words by weight. No target exceeds ``most`` times its source; what is over goes to the
    others by weight. Sorted by the share at which they fill up, the full sources come first.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (number % len(weights) + 1).cast("int"))
    full = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    before, rest = full.rowsBetween(Window.unboundedPreceding, -1), full.rowsBetween(0, Window.unboundedFollowing)
    level = (share * F.sum("source_size").over(every) - F.coalesce(F.sum(most * F.col("source_size")).over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    leveled = sources.withColumn("weight", weight).withColumn("full_at", most * F.col("source_size") / F.col("weight")).withColumn(
        "level", level).withColumn("place", F.row_number().over(full))
    shared = F.min_by("level", "place").over(every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    leveled = leveled.withColumn("level", F.when(F.col("full_at") > F.col("level"), F.col("level"))).withColumn(
        "place", F.when(F.col("level").isNotNull(), F.col("place"))).withColumn("shared", shared)
    return leveled.select("source", "source_size", "source_rows", F.least(
        most * F.col("source_size"), F.coalesce(F.col("shared") * F.col("weight"), most * F.col("source_size"))).alias("target"))


def settle(taken: list[float], sizes: list[int], wanted: float) -> None:
    """Switch single documents, the best one first, as long as that brings the total nearer to ``wanted``."""
    change = np.where(np.array(taken) > 0, -1, 1) * np.array(sizes)
    gap = wanted - float(np.dot(taken, sizes))
    while len(change):
        i = int(np.argmin(np.abs(gap - change)))
        if abs(gap - change[i]) >= abs(gap):
            break
        gap -= change[i]
        taken[i], change[i] = 1 - taken[i], -change[i]


def flight(chance: list[float], sizes: list[int], draws: list[float], land: bool) -> list[float]:
    """Move probabilities to 0 or 1, keeping their sum and the expected total of ``sizes``.

    At most two stay fractional; ``land`` rounds those and settles the difference this makes.
    """
    chance, wanted = list(chance), sum(p * n for p, n in zip(chance, sizes))
    waiting = [i for i, p in enumerate(chance) if 0 < p < 1][::-1]
    active: list[int] = []
    for draw in draws:
        while waiting and len(active) < 3:
            active.append(waiting.pop())
        if len(active) < 3:
            break
        a, b, c = (sizes[i] for i in active)
        move = (c - b, a - c, b - a) if a != b or b != c else (1, -1, 0)
        up = min(((1 - chance[i]) / m if m > 0 else chance[i] / -m) for i, m in zip(active, move) if m)
        down = min((chance[i] / m if m > 0 else (1 - chance[i]) / -m) for i, m in zip(active, move) if m)
        step = up if draw * (up + down) < down else -down
        for i, m in zip(active, move):
            p = chance[i] + step * m
            chance[i] = 0.0 if p < 1e-9 else 1.0 if p > 1 - 1e-9 else p
        active = [i for i in active if 0 < chance[i] < 1]
    if land:
        for i in active:
            chance[i] = float(chance[i] >= 0.5)
        settle(chance, sizes, wanted)
    return chance


def _fly(rows: pd.DataFrame) -> pd.DataFrame:
    # Large documents first: those left fractional are then small ones, whose rounding moves the total least.
    rows = rows.sort_values(["size", "mix", "doc_id"], ascending=[False, True, True], kind="stable")
    draws = np.random.default_rng([int(rows["mix"].iloc[0]) % 2**63, len(rows)]).random(2 * len(rows))
    moved = flight(rows["chance"].tolist(), rows["size"].tolist(), draws.tolist(), bool(rows["blocks"].iloc[0] == 1))
    return rows.assign(chance=moved)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES,
                key: str | None = None) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size, source_size, target and copies.

    ``docs`` has doc_id, source and text; other columns are ignored. Size is the number of words,
    0 for null and empty texts. Null is a source of its own. Rows that share a doc_id are
    documents of their own; a column of ``docs`` named by ``key`` is returned too, to tell them apart.
    The same rows always give the same mix.
    """
    kept = [key] if key else []
    sized = staged(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                               F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), *kept))
    targets = staged(source_targets(sized, weights, share, most)).withColumnRenamed("source", "of")
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    now = sized.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn("whole", F.floor(each + 1e-12)).withColumn(
        "chance", F.greatest(each - F.col("whole"), F.lit(0.0))).withColumn("mix", F.xxhash64("doc_id", "size", "source")).withColumn(
        "blocks", F.ceil(F.col("source_rows") / BLOCK_ROWS))
    done: list[DataFrame] = []
    while True:
        now = now.withColumn("block", F.pmod("mix", "blocks"))
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in now.schema)
        now = staged(now.groupBy("source", "block").applyInPandas(_fly, schema))
        rest = now.filter("chance > 0 and chance < 1")
        if rest.isEmpty():
            break
        done.append(now.filter("chance = 0 or chance = 1"))
        now = rest.withColumn("blocks", F.ceil(2 * F.col("blocks") / BLOCK_ROWS)).withColumn("mix", F.xxhash64("mix"))
    for other in done:
        now = now.unionByName(other)
    return now.select("doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.col("chance")).cast("int").alias("copies"), *kept)


def mix_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents to their sources' target weights; ``taken`` counts the words taken, repeats included."""
    mixed = mix_sources(spark.read.parquet(f"{root}/documents.parquet"))
    return mixed.select("doc_id", "source", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
