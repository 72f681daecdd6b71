"""Clusters against a plain k-means in Python integers on vectors made up for the test."""

import hashlib
import math

import numpy as np
import pytest

from planktide.llm.centroids import cluster_vectors, integer_vectors

SCHEMA = "vec_id long, embedding array<float>, vector string"


def plain_clusters(rows, clusters, rounds, width):
    kept = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v in rows
            if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)}
    order = sorted(kept, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centroids = [kept[i] for i in order[:clusters]]

    def place():
        return {i: min((sum((a - b)**2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids)) for i, v in kept.items()}

    for _ in range(rounds):
        placed = place()
        for j in range(len(centroids)):
            own = [kept[i] for i, (_, at) in placed.items() if at == j]
            if own:
                centroids[j] = [sum(c) // len(own) for c in zip(*own)]
    placed = place()
    total = sum(d for d, _ in placed.values())
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {(i, j, d, sum(x for x, at in placed.values() if at == j), total, digest[j]) for i, (d, j) in placed.items()}


@pytest.mark.parametrize("clusters,rounds", [(5, 4), (1, 2), (500, 3)])
def test_equals_plain_k_means(spark, clusters, rounds):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.normal(i % 4, 1, 6)]) for i in range(150)]
    rows += [(200 + i, rows[0][1]) for i in range(20)]  # repeated vectors: ties between centroids
    rows += [(300, None), (301, []), (302, [1.0] * 5), (303, [1.0] * 5 + [None]), (304, [1.0] * 5 + [float("nan")]), (305, [float("inf")] * 6)]
    table = spark.createDataFrame([(i, v, "clashing") for i, v in rows], SCHEMA).repartition(7)
    got = cluster_vectors(integer_vectors(table, 6), clusters, rounds)
    assert {tuple(r) for r in got.collect()} == plain_clusters(rows, clusters, rounds, 6)


def test_empty_and_oversized_input(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert cluster_vectors(integer_vectors(empty, 6)).collect() == []
    huge = spark.createDataFrame([(1, [1e30] * 6, "")], SCHEMA)
    with pytest.raises(Exception, match="components must stay below"):
        integer_vectors(huge, 6).collect()
