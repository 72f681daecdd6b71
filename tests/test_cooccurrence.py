"""Co-occurrence counts equal a plain self-join, however small the matrices must stay."""

import random
from collections import Counter
from itertools import combinations

import pytest

from planktide.plans.cooccurrence import cooccurrence_counts


@pytest.mark.parametrize("max_cells", [1, 50, 1000, 4_000_000])
def test_counts_equal_all_pairs(spark, max_cells):
    # Made-up events; one of them holds every taxon.
    pick = random.Random(1)
    taxa = [f"t{i:03d}" for i in range(80)]
    events = {e: set(pick.sample(taxa, pick.randint(1, 6))) for e in range(40)} | {99: set(taxa)}
    want = Counter(pair for own in events.values() for pair in combinations(sorted(own), 2))
    rows = [(e, t) for e, own in events.items() for t in own]
    got = cooccurrence_counts(spark.createDataFrame(rows + rows[:5], "event int, taxon string"), ["event"], "taxon",
                              max_cells=max_cells)
    assert {(r.taxon_a, r.taxon_b): r.n_events for r in got.collect()} == want
