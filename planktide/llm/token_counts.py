"""Tokens per document of flat token files, found by scanning for end-of-document ids.

A flat token file holds nothing but ids of fixed width, each document followed by one
separator id, and no index. Every file is cut into blocks; each block is searched for
separators in one vectorised comparison, without regard to where documents begin. A running
scan over the blocks' tails then gives the first separator of each block the tokens that its
document left in earlier blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_TOKENS = 1 << 20


def scan_blocks(files: DataFrame, separator: int, width: int, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per block of ``files`` (path, content): its first id's place, ends of documents and tail.

    ``ends`` holds the places of separators counted from the block's start; ``tail`` the ids
    after the last one, or all ids if the block has none. Null content counts as empty.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                data = content.as_buffer() if content.is_valid else b""
                if len(data) % width:
                    raise ValueError(f"{path} does not hold whole ids of {width} bytes")
                ids = np.frombuffer(data, f"<u{width}")
                for at in range(0, len(ids), block_tokens):
                    block = ids[at:at + block_tokens]
                    ends = np.flatnonzero(block == separator)
                    tail = len(block) - 1 - int(ends[-1]) if len(ends) else len(block)
                    yield pa.RecordBatch.from_pydict({
                        "path": pa.array([path.as_py()]), "start": pa.array([at], pa.int64()),
                        "ends": pa.array([ends], pa.list_(pa.int64())), "tail": pa.array([tail], pa.int64())})

    return files.select("path", "content").mapInArrow(scan, "path string, start long, ends array<long>, tail long")


def count_tokens(files: DataFrame, separator: int, width: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Documents of flat token files, with their place in the file and their number of tokens.

    ``files`` has path and content, as Spark's ``binaryFile`` source gives them; files of over
    2 GB must be written in parts. Returns path, document (from 0), start and n_tokens, the
    separator not counted. Ids after a file's last separator are a last document; empty
    documents count, empty files have none.
    """
    blocks = scan_blocks(files, separator, width, block_tokens)
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    last_end = F.max(F.when(F.size("ends") > 0, F.col("start") + F.element_at("ends", -1))).over(before)
    blocks = blocks.select(
        "path", "start", "ends", "tail",
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("earlier"),
        (F.coalesce(last_end, F.lit(-1)) + 1).alias("open"),
        F.lead("start").over(Window.partitionBy("path").orderBy("start")).isNull().alias("last"))
    ends = F.transform("ends", lambda e: e + F.col("start"))
    rest = F.when(F.col("last") & (F.col("tail") > 0), F.array(F.col("tail") + F.when(
        F.size("ends") > 0, F.col("start") + F.element_at("ends", -1) + 1).otherwise(F.col("start"))))
    ends = F.concat(ends, F.coalesce(rest, F.array().cast("array<long>")))
    starts = F.concat(F.array("open"), F.transform(ends, lambda e: e + 1))
    found = blocks.select("path", "earlier", F.posexplode(F.arrays_zip(
        F.slice(starts, F.lit(1), F.size(ends)).alias("start"), ends.alias("end"))).alias("n", "doc"))
    return found.select("path", (F.col("earlier") + F.col("n")).alias("document"), F.col("doc.start").alias("start"),
                        (F.col("doc.end") - F.col("doc.start")).alias("n_tokens"))


def count_file_tokens(spark: SparkSession, path: str, separator: int, width: int = 2) -> DataFrame:
    """Count the tokens of each document in the flat token files of a folder."""
    return count_tokens(spark.read.format("binaryFile").load(path), separator, width)
