"""Bound-certified packing of token sequences into training sequences of fixed length.

Pieces are dealt by hash into partitions of a few thousand, and each partition packs its own
by best fit, largest first. Dual-feasible functions give each partition a lower bound on the
sequences any packing of it needs. A partition that meets its bound is done; those with a gap
exchange the pieces of their unfilled sequences and pack these again, as long as that saves
sequences. Only one small row per partition is ever looked at as a whole.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planktide.llm.staging import staged
from planktide.llm.tokens import encoder, tokenizer_file

SEQUENCE_TOKENS = 4096
END_ID = 1
#: Pieces dealt to one partition: enough for nearly full sequences, little enough for one small task.
PARTITION_PIECES = 4000
#: Texts sent to a worker at once.
BATCH_TEXTS = 1000
ROUNDS = 4
PLACES = "packed_in long, packed_bin int, packed_offset long, packed_open boolean, packed_gap int, packed_first boolean"


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = END_ID, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token ids of every document, ``end_id`` last, cut into pieces of ``most`` ids if longer.

    Takes ``doc_id`` and ``text`` (null text counts as empty) and ignores other columns. Returns
    doc_id, piece, start, length and ids (little-endian unsigned 32-bit). Rows that share a
    doc_id, or have none, each give their own pieces; an empty text is one piece of one id.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, np.uint32(end_id).tobytes()
        for batch in batches:
            rows: list[tuple] = []
            size = 0
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py()) + end
                rows += [(doc, n, at // 4, ids[at:at + 4 * most]) for n, at in enumerate(range(0, len(ids), 4 * most))]
                size += len(ids)
                if size > 1 << 24:
                    yield pieces(rows)
                    rows, size = [], 0
            yield pieces(rows)

    def pieces(rows: list[tuple]) -> pa.RecordBatch:
        doc, piece, start, ids = zip(*rows) if rows else ([], [], [], [])
        return pa.RecordBatch.from_arrays(
            [pa.array(doc, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
             pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
            ["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def best_fit(lengths: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length, taken in the given order: each goes where least room stays.

    Bit r of ``rooms`` says that a bin with r free places exists, so the tightest one that
    still fits is found by one shift.
    """
    bins, offsets = np.empty(len(lengths), np.int32), np.empty(len(lengths), np.int64)
    free: list[list[int]] = [[] for _ in range(most + 1)]
    rooms = used = 0
    for i, n in enumerate(lengths.tolist()):
        fits = rooms >> n
        if fits:
            room = n + (fits & -fits).bit_length() - 1
            b = free[room].pop()
            if not free[room]:
                rooms ^= 1 << room
        else:
            room, b = most, used
            used += 1
        bins[i], offsets[i] = b, most - room
        free[room - n].append(b)
        rooms |= 1 << (room - n)
    return bins, offsets


def fewest_bins(lengths: np.ndarray, most: int) -> int:
    """Lower bound on the bins for ``lengths``: the best of two families of dual-feasible functions.

    The first rounds lengths above ``most - e`` up to a whole bin and drops those below e, for
    every e up to half a bin; the second rounds lengths down to multiples of 1/k of a bin.
    """
    if not len(lengths):
        return 0
    x = np.sort(lengths.astype(np.int64))
    total = np.concatenate([[0], np.cumsum(x)])
    e = np.unique(np.concatenate([[0], x[x <= most // 2]]))
    low, high = np.searchsorted(x, e, "left"), np.searchsorted(x, most - e, "right")
    bound = int(np.max((len(x) - high) * most + total[high] - total[low]))
    best = -(-bound // most)
    for k in range(1, 21):
        share, left = (k + 1) * x // most, (k + 1) * x % most
        best = max(best, math.ceil(float(np.where(left == 0, x / most, share / k).sum()) - 1e-6))
    return best


def _packed(pieces: DataFrame, most: int, order: list[str]) -> DataFrame:
    """Pack each partition named by packed_in and report its gap to the lower bound on one row."""
    own = [c for c in pieces.columns if not c.startswith("packed_")]

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", *order], ascending=[False] + [True] * len(order), kind="stable")
        lengths = rows["length"].to_numpy()
        bins, offsets = best_fit(lengths, most)
        filled = np.bincount(bins, lengths)
        return rows[own].assign(
            packed_in=rows["packed_in"], packed_bin=bins, packed_offset=offsets, packed_open=filled[bins] < most,
            packed_gap=len(filled) - fewest_bins(lengths, most), packed_first=offsets == 0)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema if f.name in own)
    return pieces.groupBy("packed_in").applyInPandas(pack, f"{schema}, {PLACES}")


def pack_pieces(pieces: DataFrame, most: int = SEQUENCE_TOKENS, partition_pieces: int = PARTITION_PIECES,
                rounds: int = ROUNDS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``most``.

    All columns come back, so keep the rows narrow and join wide ones later. Repeated rows are
    packed each on its own; an empty table gives an empty result. The same rows always get the
    same places.
    """
    pieces = pieces.select("*") if "length" in pieces.columns else pieces
    order = [f.name for f in pieces.schema if f.dataType.simpleString() in ("bigint", "int", "string") and f.name != "length"]
    key = F.xxhash64(*order, "length")
    parts = max(1, math.ceil(pieces.count() / partition_pieces))
    done: list[DataFrame] = []
    now = staged(_packed(pieces.withColumn("packed_in", F.pmod(key, F.lit(parts))), most, order))
    for n in range(1, rounds + 1):
        gaps = now.filter("packed_gap > 0 and packed_open")
        loose, bins = gaps.agg(F.count("*"), F.count_if("packed_first")).first()
        if not loose:
            break
        groups = max(1, math.ceil(loose / (2 * partition_pieces)))
        dealt = F.pmod(F.xxhash64(*order, "length", F.lit(n)), F.lit(groups)) + F.lit(n * 2**40)
        again = staged(_packed(gaps.withColumn("packed_in", dealt), most, order))
        if again.filter("packed_first").count() >= bins:
            break
        done.append(now.filter("packed_gap <= 0 or not packed_open"))
        now = again
    for other in done:
        now = now.unionByName(other)
    sequence = F.col("packed_in") * F.lit(2**20) + F.col("packed_bin")
    return now.select(*pieces.columns, sequence.alias("sequence_id"), F.col("packed_offset").alias("offset"))


def packed_documents(docs: DataFrame, tokenizer: str, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    pieces = token_pieces(docs, tokenizer, most=most).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(staged(pieces, BATCH_TEXTS), most)


def pack_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into training sequences of at most 4096 tokens."""
    return packed_documents(spark.read.parquet(f"{root}/documents.parquet"), tokenizer_file())
