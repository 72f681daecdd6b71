"""Ordered operations that stay balanced when one group holds a large share of rows.

``Window.partitionBy(g).orderBy(t)`` sorts each whole group in one task, so a station
holding a third of all visits would be one third of the job in one task. Here the
rows are range-sorted globally on (group, order) instead: Spark samples the keys and
splits even a hot group across many partitions. Each row's predecessor is then the
previous row of its partition, or, for a partition's first row, the last row of the
nearest non-empty earlier partition; those boundary rows number at most one per
partition, so their table is small by construction.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planktide.operators.sinks import cut_lineage

# Positions in a row that ``nearest_known`` looks through in one task.
RUN = 1000
# monotonically_increasing_id puts the partition index in the upper 31 bits.
_PARTITION_SHIFT = 33


def with_previous(df: DataFrame, group: Sequence[str], order: Sequence[str], carry: Sequence[str],
                  prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: its value on the previous row of the group.

    Rows are ordered within ``group`` by ``order`` (ascending, nulls first); the order
    should be total (end it with a unique column) for a deterministic result. The
    first row of a group gets nulls. The sorted, numbered rows are written once to the
    session's checkpoint folder, so both sides of the self-join read the same numbering,
    also after an executor loss.
    """
    sorted_ = df.orderBy(*group, *order)
    numbered = (sorted_.withColumn("_rid", F.monotonically_increasing_id())
                .withColumn("_part", F.spark_partition_id()))
    numbered = cut_lineage(numbered)
    local_index = F.col("_rid") - F.shiftleft(F.col("_part").cast("long"), _PARTITION_SHIFT)
    tails = numbered.groupBy("_part").agg(F.max("_rid").alias("_tail"))
    # One row per non-empty partition: a window without partitioning is fine here.
    tails = tails.withColumn("_prev_tail", F.lag("_tail").over(Window.orderBy("_part"))).select("_part", "_prev_tail")
    rows = numbered.join(F.broadcast(tails), "_part", "left")
    rows = rows.withColumn("_prid", F.when(local_index > 0, F.col("_rid") - 1).otherwise(F.col("_prev_tail")))
    prev = numbered.select(F.col("_rid").alias("_prid"),
                           *[F.col(g).alias(f"_pg_{i}") for i, g in enumerate(group)],
                           *[F.col(c).alias(f"_pc_{i}") for i, c in enumerate(carry)])
    j = rows.join(prev, "_prid", "left")
    same: Column = F.lit(True)
    for i, g in enumerate(group):
        same = same & F.col(g).eqNullSafe(F.col(f"_pg_{i}"))
    out = j.select(*[F.col(c) for c in df.columns],
                   *[F.when(same, F.col(f"_pc_{i}")).alias(f"{prefix}{c}") for i, c in enumerate(carry)])
    return out



def nearest_known(df: DataFrame, group: str, position: str, tie: str, values: Mapping[str, str], run: int = RUN) -> DataFrame:
    """Add the nearest known values at a lower and at a higher position of the group, for each of ``values``.

    ``values`` maps columns to prefixes. ``<prefix>_below`` and ``<prefix>_above`` are structs with at, the
    position, and value; they are null if no such row has a value, or the row itself has no group or
    position. Of rows at one position the one with the smallest ``tie`` serves. Positions are whole numbers.

    Each group is cut into runs of ``run`` positions. What a run cannot see of the others comes from a
    table with one row a run, so a group with a large share of all rows is spread over many tasks.
    """
    rows = df.withColumn("_run", F.floor(F.col(position) / run))
    keys, earlier = [group, "_run"], (Window.unboundedPreceding, -1)
    placed = F.col(group).isNotNull() & F.col(position).isNotNull()
    ends, carried, here, near = [], [], {}, {}
    up, down = (Window.partitionBy(group).orderBy(o).rowsBetween(*earlier) for o in (F.col("_run"), F.desc("_run")))
    rising, falling = (Window.partitionBy(*keys).orderBy(o).rangeBetween(*earlier) for o in (F.col(position), F.desc(position)))
    for column, p in values.items():
        known = placed & F.col(column).isNotNull()
        point = F.when(known, F.struct(F.col(position).alias("at"), F.col(tie).alias("tie"), F.col(column).alias("value")))
        ends += [F.min(point).alias(f"_{p}_first"), F.min_by(point, F.when(known, F.struct(-F.col(position), F.col(tie)))).alias(f"_{p}_last")]
        carried += [F.last(f"_{p}_last", True).over(up).alias(f"_{p}_far_below"), F.last(f"_{p}_first", True).over(down).alias(f"_{p}_far_above")]
        here[f"_{p}"] = F.min(point).over(Window.partitionBy(*keys, position))
        for side, window in (("below", rising), ("above", falling)):
            near[f"{p}_{side}"] = F.when(placed, F.coalesce(F.last(f"_{p}", True).over(window), F.col(f"_{p}_far_{side}")))
    runs = rows.filter(placed).groupBy(*keys).agg(*ends).select(*keys, *carried)
    return rows.join(runs, keys, "left").withColumns(here).select(*df.columns, *[c.alias(n) for n, c in near.items()])
