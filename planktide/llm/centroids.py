"""K-means on whole numbers, exact and repeatable, with a distance matrix that is kept up to date.

Every vector keeps its exact dot products with all centroids. When the centroids move, a dot product
changes only by the components in which its centroid moved, so a round adds those changes instead of
comparing vectors with centroids anew. All arithmetic is on integers: no result depends on how rows
are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planktide.llm.staging import Scratch, staged

COMPONENTS = 64
CLUSTERS = 40
ROUNDS = 5
SCALE = 256
SEED = 2
#: Below this size of all components, squared distances fit in 64 bits.
MOST = 1 << 27

Batches = Iterator[pa.RecordBatch]


def integer_vectors(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """vec_id and vector, the components of embedding as floor(scale * x).

    Vectors that are null, of another length or hold null or non-finite components are left out.
    Components of ``MOST`` or more after scaling are an error, as their distances fit in no long.
    """

    def convert(batches: Batches) -> Batches:
        for batch in batches:
            flat = batch["embedding"].flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, components)
            good = np.isfinite(flat).all(axis=1)
            scaled = np.floor(flat[good] * scale)
            if scaled.size and np.abs(scaled).max() >= MOST:
                raise ValueError(f"vector components must stay below {MOST / scale:g}")
            yield pa.RecordBatch.from_arrays([batch["vec_id"].filter(pa.array(good)), _lists(scaled, np.int32)], ["vec_id", "vector"])

    whole = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").filter(F.size("embedding") == components)
    return whole.mapInArrow(convert, "vec_id long, vector array<int>")


def _lists(matrix: np.ndarray, kind: type) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.astype(kind).ravel()))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(-1, width)


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in the order of these; fewer if there are fewer."""
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.filter("vec_id is not null").orderBy(rank, "vec_id", "vector").limit(clusters).collect()
    return np.array([r["vector"] for r in rows], np.int64)


def add_products(known: DataFrame, change: np.ndarray) -> DataFrame:
    """``known`` with its dot products raised by those with ``change``, one row a centroid.

    Only components in which a centroid changed are read. Rows without products yet start at 0.
    """
    clusters, width = change.shape
    moved = [(j, np.flatnonzero(row), row[np.flatnonzero(row)]) for j, row in enumerate(change) if row.any()]

    def add(batches: Batches) -> Batches:
        for batch in batches:
            vector = _matrix(batch["vector"], width)
            had = "products" in batch.schema.names
            products = _matrix(batch["products"], clusters) if had else np.zeros((len(vector), clusters), np.int64)
            for j, at, by in moved:
                products[:, j] += vector[:, at] @ by
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["vector"], _lists(products, np.int64)], ["vec_id", "vector", "products"])

    return known.mapInArrow(add, "vec_id long, vector array<int>, products array<long>")


def _nearest(products: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest centroid, the first of equally near ones, and the distance without the row's own length."""
    away = length - 2 * products
    best = away.argmin(axis=1)
    return best, away[np.arange(len(best)), best]


def moved_centroids(known: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floored mean of the vectors nearest to each centroid; a centroid without any stays.

    Every task adds up its own vectors, so at most clusters times components sums reach the driver.
    """
    length, width = (centroids**2).sum(axis=1), centroids.shape[1]

    def add_up(batches: Batches) -> Batches:
        count, total = np.zeros(len(length), np.int64), np.zeros((len(length), width), np.int64)
        for batch in batches:
            best, _ = _nearest(_matrix(batch["products"], len(length)), length)
            count += np.bincount(best, minlength=len(length))
            np.add.at(total, best, _matrix(batch["vector"], width))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(length), dtype=np.int32)), pa.array(count), _lists(total, np.int64)],
                                         ["cluster", "n", "total"])

    sums = known.mapInArrow(add_up, "cluster int, n long, total array<long>").filter("n > 0")
    sums = sums.select("cluster", "n", F.posexplode("total").alias("at", "total")).groupBy("cluster", "at").agg(
        F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    out = centroids.copy()
    for r in sums.collect():
        out[r["cluster"], r["at"]] = int(r["total"]) // r["n"]
    return out


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED) -> DataFrame:
    """Clusters of whole-number vectors: vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256.

    ``vectors`` has vec_id and vector (int arrays of one length). Distances are squared and Euclidean;
    equally near centroids go to the smaller number. cluster_inertia and inertia add up the distances
    of a cluster and of all vectors. centroid_sha256 is the hash of the final centroid's components,
    joined by commas. Each row counts on its own, repeated ones too; a row without a vec_id is
    clustered but starts no centroid. Without any vec_id the result is empty.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark)
    known = scratch.write(vectors.select("vec_id", "vector"))
    centroids = first_centroids(known, clusters, seed)
    if not len(centroids):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    change = centroids
    for _ in range(rounds):
        known = scratch.write(add_products(known, change))
        scratch.drop(keep=1)
        after = moved_centroids(known, centroids)
        change, centroids = after - centroids, after
    length = (centroids**2).sum(axis=1)

    def place(batches: Batches) -> Batches:
        for batch in batches:
            vector = _matrix(batch["vector"], centroids.shape[1])
            best, away = _nearest(_matrix(batch["products"], len(length)), length)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(best.astype(np.int32)), pa.array(away + (vector**2).sum(axis=1))],
                                             ["vec_id", "cluster", "distance"])

    placed = staged(add_products(known, change).mapInArrow(place, "vec_id long, cluster int, distance long"))
    scratch.drop()
    inertia = {r["cluster"]: r["d"] for r in placed.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = spark.createDataFrame([(j, d, sum(inertia.values()), digest[j]) for j, d in inertia.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def cluster_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of all whole embeddings of 64 components."""
    return cluster_vectors(integer_vectors(spark.read.parquet(f"{root}/embeddings.parquet")))
