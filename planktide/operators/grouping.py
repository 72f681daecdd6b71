"""Dealing rows to tasks by key, so that several groupings follow one shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame

#: Rows that one task should hold when it groups them.
ROWS_TOGETHER = 500_000


def gather(rows: DataFrame, keys: Sequence[str], together: int = ROWS_TOGETHER, size: int | None = None) -> DataFrame:
    """``rows`` with all those of equal ``keys`` in one task, to be grouped by ``keys`` and any further columns.

    The rows are counted first, unless ``size`` says about how many there are. The number of tasks grows
    with them, so that the groups a task keeps in memory don't. It is fixed if there are more rows than one
    task should hold: left to itself, Spark merges tasks by their compressed bytes, and a few megabytes
    can be millions of groups. For keys that few rows share: groupings of frequent keys should be added
    up where the rows are read.
    """
    tasks = ceil((rows.count() if size is None else size) / together)
    if tasks <= 1:
        return rows.repartition(*keys)
    return rows.repartition(max(tasks, rows.sparkSession.sparkContext.defaultParallelism), *keys)
