"""Exact top-k search by inner product: a Voronoi kNN join.

Vectors are grouped by their nearest pivot. From each group's pivot, radius and size a query gets
bounds on its score with any vector of the group: enough vectors are certain to reach some score,
so groups that cannot reach it are not searched. A query is sent only to the remaining groups,
which are searched block by block, and the best of all blocks are the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planktide.llm.staging import staged

PIVOTS = 64
#: Vectors and queries compared in one task.
BLOCK_VECTORS = 1 << 14
BLOCK_QUERIES = 1 << 14


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and components floor(256 * x); vectors that are null, empty or hold null or non-finite components go."""
    wide = F.transform("embedding", lambda x: x.cast("double"))
    bad = F.exists("wide", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.filter("vec_id is not null").select(F.col("vec_id").cast("long").alias("vec_id"), wide.alias("wide")).filter("size(wide) > 0").filter(~bad)
    return rows.select("vec_id", F.transform("wide", lambda x: F.floor(x * 256)).alias("vector"))


def _matrix(column: pa.Array | pd.Series, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.float64).reshape(-1, width)


def top_matches(vectors: DataFrame, is_query: str, k: int = 5, pivots: int = PIVOTS) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and vector (longs); ``is_query`` is the SQL condition on vec_id that marks
    queries. A query's own row is no candidate. Equal scores go to the smaller vec_id. Vectors of
    another length than most take no part; of equally frequent lengths the longer one counts. An empty
    table gives an empty result.
    """
    vectors = staged(vectors)
    usual = vectors.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if not usual:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width = usual["width"]
    vectors = vectors.filter(F.size("vector") == width)
    chosen = [r["vector"] for r in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()]
    centres = np.unique(np.array(chosen, float), axis=0)

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = np.asarray(batch["vector"].flatten(), float).reshape(-1, width)
            away = (flat**2).sum(1)[:, None] - 2 * flat @ centres.T + (centres**2).sum(1)
            cell = away.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array(cell), pa.array(np.sqrt(np.maximum(0, away[np.arange(len(cell)), cell]))), pa.array([v.tobytes() for v in flat], pa.binary())],
                ["vec_id", "cell", "away", "packed"])

    grouped = staged(vectors.mapInArrow(group, "vec_id long, cell long, away double, packed binary"))
    cells = grouped.groupBy("cell").agg(F.count("*").alias("n"), F.max("away").alias("radius")).orderBy("cell").toPandas()
    centre, radius, size = centres[cells["cell"]], cells["radius"].to_numpy() + 1e-3, cells["n"].to_numpy()
    queries = grouped.filter(is_query)
    query_blocks = max(1, math.ceil(queries.count() / BLOCK_QUERIES))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = _matrix(batch["packed"].to_pylist(), width)
            middle, spread = flat @ centre.T, np.sqrt((flat**2).sum(1))[:, None] * radius
            order = np.argsort(-(middle - spread), axis=1)
            enough = np.minimum((np.cumsum(size[order], axis=1) < k + 1).sum(axis=1), len(size) - 1)
            certain = np.take_along_axis(middle - spread, order, 1)[np.arange(len(flat)), enough]
            if size.sum() < k + 1:
                certain[:] = -np.inf
            row, cell = np.nonzero(middle + spread >= certain[:, None] - 1e-3)
            yield pa.RecordBatch.from_arrays([batch["vec_id"].take(pa.array(row)), pa.array(cells["cell"].to_numpy()[cell]), batch["packed"].take(pa.array(row))],
                                             ["query_id", "cell", "packed"])

    def search(key: tuple, data: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(data) or not len(asked):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        data = data.sort_values("vec_id")
        ids, held, found = data["vec_id"].to_numpy(), _matrix(data["packed"], width), []
        for at in range(0, len(asked), 512):
            part = asked.iloc[at:at + 512]
            own = part["query_id"].to_numpy()
            scores = _matrix(part["packed"], width) @ held.T
            scores[own[:, None] == ids[None, :]] = -np.inf
            for q, row in zip(own, scores):
                least = np.partition(row, -k)[-k] if len(row) > k else -np.inf
                best = np.flatnonzero((row >= least) & (row > -np.inf))
                best = best[np.argsort(-row[best], kind="stable")[:k]]
                found.append(pd.DataFrame({"query_id": q, "vec_id": ids[best], "score": row[best].astype(np.int64)}))
        return pd.concat(found)

    blocks = F.create_map(*[F.lit(int(x)) for c, n in zip(cells["cell"], size) for x in (c, math.ceil(n / BLOCK_VECTORS))])
    spread_out = F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))
    data = grouped.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.element_at(blocks, F.col("cell").cast("int"))).cast("int")).withColumn("part", spread_out)
    asked = queries.select("vec_id", "packed").mapInArrow(route, "query_id long, cell long, packed binary").withColumn(
        "part", F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)).cast("int")).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.element_at(blocks, F.col("cell").cast("int")) - 1)))
    keys = ["cell", "block", "part"]
    found = data.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches for every embedding whose vec_id is divisible by 50."""
    return top_matches(whole_vectors(spark.read.parquet(f"{root}/embeddings.parquet")), "vec_id % 50 = 0")
