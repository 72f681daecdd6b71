"""Taxon co-occurrence counts as a blocked sparse matrix product.

With an event-by-taxon incidence matrix M, the co-occurrence counts are M^T M.
Events are grouped per event (one row holding the event's taxa, bounded by the
taxonomy), and each partition multiplies chunks of those rows with numpy, emitting
one partial count per taxon pair seen in the chunk. Spark sums the partials per pair,
combining them inside each task before the shuffle. No per-event pair rows are
produced. A chunk's matrix has at most ``max_cells`` entries, and its product is
taken in blocks of columns that have no more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Entries allowed in a dense matrix, of incidences or of counts (float32, so 16 MB).
MAX_CELLS = 4_000_000
_PAIR_SCHEMA = "taxon_a string, taxon_b string, n_events long"


def partial_pair_counts(max_cells: int = MAX_CELLS):
    """A ``mapInPandas`` function turning rows of per-event taxon lists into partial pair counts.

    Built as a closure so that Spark ships it to Python workers by value, with no
    import of this package needed there.
    """

    def run(batches):
        import numpy as np
        import pandas as pd

        for pdf in batches:
            lists = [t for t in pdf["taxa"] if t is not None and len(t) > 1]
            start = 0
            while start < len(lists):
                # Grow the chunk while events times distinct taxa stay within the cell budget.
                end, seen = start, set()
                while end < len(lists):
                    fresh = [t for t in lists[end] if t not in seen]
                    if end > start and (end - start + 1) * (len(seen) + len(fresh)) > max_cells:
                        break
                    seen.update(fresh)
                    end += 1
                chunk = lists[start:end]
                start = end
                lengths = np.fromiter((len(t) for t in chunk), dtype=np.int64, count=len(chunk))
                codes, names = pd.factorize(np.concatenate([np.asarray(t, dtype=object) for t in chunk]), sort=True)
                names = np.asarray(names, dtype=object)
                m = np.zeros((len(chunk), len(names)), dtype=np.float32)
                m[np.repeat(np.arange(len(chunk)), lengths), codes] = 1.0
                width = max(1, max_cells // len(names))
                for at in range(0, len(names), width):
                    c = m[:, at:at + width].T @ m
                    ia, ib = np.nonzero(np.triu(c, k=at + 1))
                    if len(ia):
                        yield pd.DataFrame({"taxon_a": names[at + ia], "taxon_b": names[ib],
                                            "n_events": c[ia, ib].astype(np.int64)})

    return run


def cooccurrence_counts(incidence: DataFrame, event: list[str], taxon: str, min_events: int = 1,
                        max_cells: int = MAX_CELLS) -> DataFrame:
    """Pairs (taxon_a < taxon_b, binary order) and the number of events holding both.

    ``incidence`` has one row per (event, taxon) presence; repeats are removed here.
    """
    per_event = (incidence.select(*event, taxon).distinct()
                 .groupBy(*event).agg(F.collect_list(taxon).alias("taxa")))
    partial = per_event.select("taxa").mapInPandas(partial_pair_counts(max_cells), _PAIR_SCHEMA)
    return (partial.groupBy("taxon_a", "taxon_b").agg(F.sum("n_events").cast("long").alias("n_events"))
            .filter(F.col("n_events") >= min_events))
