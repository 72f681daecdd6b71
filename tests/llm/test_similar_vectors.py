"""Links between vectors against a comparison of all pairs; the vectors are made up for the test."""

import numpy as np
import pytest

from planktide.llm.similar_vectors import link_similar

SCHEMA = "vec_id long, embedding array<double>, label int, unit string, node int"


def plain_links(rows, least):
    def usable(v, label):
        return label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)
    near = {k: set() for k in range(len(rows))}
    for i, (_, a, la) in enumerate(rows):
        for j, (_, b, lb) in enumerate(rows[:i]):
            if usable(a, la) and usable(b, lb) and la == lb and len(a) == len(b) and np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= least:
                near[i].add(j)
                near[j].add(i)
    out = []
    for i in near:
        seen, todo = {i}, [i]
        while todo:
            todo += (new := near[todo.pop()] - seen)
            seen |= new
        smallest = min(rows[j][0] for j in seen)
        out.append((rows[i][0], len(near[i]), smallest, rows[i][0] == smallest))
    return sorted(out)


def made_up(seed, width=8):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, width))
    vectors = [c + rng.normal(size=width) * spread for c in centres for spread in (0.001, 0.02, 0.1, 0.2, 0.3) for _ in range(7)]
    vectors += [vectors[0] * s for s in (1, 1, 1, 2, 3.7, -1)] + [rng.normal(size=width) for _ in range(60)]
    labels = [int(rng.integers(2)) for _ in vectors]
    return [(int(i), [float(x) for x in v], label) for i, v, label in zip(rng.permutation(len(vectors)), vectors, labels)]


@pytest.mark.parametrize("node_components", [1 << 20, 400])
def test_equals_comparison_of_all_pairs(spark, node_components):
    rows = made_up(1)
    rows += [(1001, None, 1), (1002, [], 1), (1003, [0.0] * 8, 1), (1004, [None] + [1.0] * 7, 1), (1005, [float("nan")] * 8, 1),
             (1006, rows[0][1], None), (1007, [1.0, 2.0], 1), (1008, [1.0, 2.0], 1), (5, rows[0][1], rows[0][2])]
    table = spark.createDataFrame([(*r, "clashing", 1) for r in rows], SCHEMA).repartition(5)
    got = sorted(tuple(r) for r in link_similar(table, 0.98, node_components).collect())
    assert got == plain_links(rows, 0.98)


def test_large_tight_group_is_split_and_counted(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in np.ones(8) + rng.normal(size=8) * 1e-9], 3, "", 1) for i in range(900)]
    got = link_similar(spark.createDataFrame(rows, SCHEMA), 0.98, 800).collect()
    assert len(got) == 900 and {(r["n_links"], r["component_id"]) for r in got} == {(899, 0)}


def test_empty_table(spark):
    assert link_similar(spark.createDataFrame([], SCHEMA)).collect() == []
