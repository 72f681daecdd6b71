"""Vector search against a full comparison, with ties, copies and unusable vectors."""

import numpy as np
from pyspark.sql import functions as F

from planktide.llm.vector_search import top_matches, whole_vectors


def test_top_matches_equal_a_full_comparison(spark):
    random = np.random.default_rng(2)
    vectors = [v.tolist() for v in random.normal(0, 0.2, (400, 8)).round(2)]
    vectors[10] = vectors[11] = vectors[12] = vectors[0]
    odd = [(500, None), (501, [None] + [0.1] * 7), (502, [float("nan")] * 8), (503, []), (504, [float("inf")] * 8)]
    rows = spark.createDataFrame([*enumerate(vectors), *odd], "vec_id long, embedding array<double>")
    whole = np.floor(np.array(vectors) * 256).astype(int)
    want = []
    for q in range(0, 400, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]
        want += [(q, n + 1, i, scores[i]) for n, i in enumerate(best)]
    got = top_matches(whole_vectors(rows), "vec_id % 50 = 0").collect()
    assert sorted(map(tuple, got)) == sorted(want)
    few = top_matches(whole_vectors(rows.filter("vec_id < 3 or vec_id >= 500")), "vec_id % 50 = 0").collect()
    assert sorted(r.vec_id for r in few) == [1, 2]
    assert top_matches(whole_vectors(rows.limit(0)), "vec_id % 50 = 0").count() == 0


def test_stray_short_vectors_do_not_displace_the_others(spark):
    ids = spark.range(100).orderBy(F.xxhash64("id")).limit(4).toPandas()["id"].tolist()
    rows = [(ids[0], [1.0])] + [(i, [1.0, float(i), 0.5]) for i in ids[1:]]
    got = top_matches(whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")), f"vec_id = {ids[1]}").collect()
    assert sorted(r.vec_id for r in got) == sorted(ids[2:])
