"""Totals, sample attachment, not-yet-counted backfill and empty-sample markers.

The backfill replaces a per-taxon loop over all samples with one plan: observed
tracked totals are inner-joined to samples on the sample key, and sentinel rows come
from an equi-join of samples to the tracked taxa on the clock's calendar year (the
taxa side is exploded over the years before each start date, so its size is set by
the tracked taxa and the calendar, never by the number of samples), dropping pairs
whose taxon was observed in the sample.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from math import ceil
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planktide.operators.sinks import cut_lineage

# The value that marks a taxon as not yet counted when the sample was taken.
NOT_COUNTED = -999.0
# Largest value list ``pair_with_all`` sends whole to every task; beyond it the grid is shuffled.
MAX_BROADCAST_VALUES = 200_000
# Buckets the values are spread over when the grid is built by a shuffle.
GRID_BUCKETS = 64
# Largest taxon-by-year table broadcast to the samples when placing sentinels.
MAX_BROADCAST_TAXON_YEARS = 1_000_000
# Buckets each year's samples are spread over when that table is too large to broadcast.
YEAR_SALTS = 64
# Pairs of a sample and a tracked taxon that one task looks at when placing sentinels.
PAIRS_TOGETHER = 2_000_000


def null_safe_key_join(left: DataFrame, right: DataFrame, key: str, how: str) -> DataFrame:
    """Join on one key column where null matches null; the result keeps one key column."""
    r = right.withColumnRenamed(key, "_rk")
    j = left.join(r, left[key].eqNullSafe(r["_rk"]), how)
    return j.drop("_rk") if how not in ("left_semi", "left_anti") else j


def total_by_sample(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Sum ``value`` per ``keys``, skipping nulls; a group of only nulls totals 0."""
    return df.groupBy(*keys).agg(F.coalesce(F.sum(value), F.lit(0.0)).alias(value))


def attach_samples(totals: DataFrame, samples: DataFrame, key: str) -> DataFrame:
    """Add sample columns to totals; totals without a sample (orphans) keep nulls."""
    return null_safe_key_join(totals, samples, key, "left")


def total_by_event(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Sum ``value`` per ``keys`` (sentinels included, so they add up)."""
    return df.groupBy(*keys).agg(F.sum(value).alias(value))


def resolve_duplicates(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Keep the maximum per ``keys``: a real count beats a sentinel."""
    return df.groupBy(*keys).agg(F.max(value).alias(value))


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*columns).distinct()


def first_row_per_taxon(totals: DataFrame, key: str, taxon: str,
                        order: Sequence[str] = ("StartDate",)) -> DataFrame:
    """Per taxon, the row with the lowest sample key (binary order, nulls last).

    Ties go to the smallest values of ``order`` in turn (nulls last); the result holds
    the taxon and the ``order`` columns of that row. Computed as a ``min`` over an
    ordering struct, which aggregates partially before the shuffle, so a taxon holding
    a large share of rows never lands whole in one task.
    """
    fields = [F.col(key).isNull().alias("_n"), F.col(key).alias("_k")]
    for i, c in enumerate(order):
        fields += [F.col(c).isNull().alias(f"_n{i}"), F.col(c).alias(c)]
    out = totals.groupBy(taxon).agg(F.min(F.struct(*fields)).alias("_best"))
    return out.select(F.col(taxon), *[F.col(f"_best.{c}").alias(c) for c in order])


def not_counted_candidates(samples: DataFrame, firsts: DataFrame, clock_wall: Column,
                           max_broadcast: int = MAX_BROADCAST_TAXON_YEARS, salts: int = YEAR_SALTS) -> DataFrame:
    """Every (sample, taxon) pair whose clock time is strictly before the taxon's start date.

    ``firsts`` holds one row per taxon with its ``StartDate``. A null date or clock
    gives no pair. The inequality becomes an equi-join on calendar year: each taxon is
    listed once for every year from the earliest sample year to its start year, so a
    sample only meets the taxa that start in or after its own year.

    The taxon-year side is counted first. Up to ``max_broadcast`` rows it is broadcast
    and the samples stay where they are; beyond that, samples are spread over
    ``salts`` buckets per year and the taxon-years copied to each bucket, so one year
    of samples never lands in a single task.
    """
    s = samples.withColumn("_clock", clock_wall).filter(F.col("_clock").isNotNull())
    s = s.withColumn("_year", F.year("_clock"))
    floor_year = s.select(F.min("_year")).scalar()
    start_year = F.year("StartDate")
    years = F.when(floor_year <= start_year, F.sequence(floor_year, start_year))
    t = firsts.filter(F.col("StartDate").isNotNull()).withColumn("_year", F.explode(years))
    if t.count() <= max_broadcast:
        j = s.join(F.broadcast(t), "_year", "inner")
    else:
        s = s.withColumn("_salt", F.pmod(F.xxhash64(*samples.columns), F.lit(salts)))
        t = t.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
        j = s.join(t, ["_year", "_salt"], "inner").drop("_salt")
    return j.filter(_before_start()).drop("_year", "_clock")


def backfill_not_counted(samples: DataFrame, tracked: DataFrame, stable: DataFrame, firsts: DataFrame, key: str, taxon: str,
                         clock_wall: Column, value: str, event: Sequence[str], place: Sequence[str],
                         group: str | None = None, together: int = PAIRS_TOGETHER) -> tuple[DataFrame, DataFrame]:
    """Observed tracked totals on their samples, plus ``-999`` where a taxon was not yet counted.

    ``tracked`` holds totals per sample key, ``StartDate``, taxon (and ``group``), ``stable`` those of
    all other taxa; ``firsts`` one row per taxon with the start date (and group) of its first row.
    Each sample gets its observed rows for every tracked taxon; where a sample has no
    observed row for a taxon and its clock is before the taxon's start date, a
    sentinel row with that start date (and that row's group) is added. Observed rows
    without a sample are dropped.

    The result has two parts with the sample columns, ``StartDate``, the taxon (and group) columns and
    ``value``. Rows of the first may share their ``event`` and taxon with others and are still to be
    totalled. The second, by far the larger, holds sentinels that nothing else can meet: their sample
    is the only one of its event, has one of the columns ``place`` (counts without a sample have none)
    and no stable total of that name. They are final and need not be shuffled.
    """
    tcols = [taxon] + ([group] if group else [])
    observed = null_safe_key_join(samples, tracked.select(key, "StartDate", *tcols, value), key, "inner")
    firsts = firsts.select(taxon, "StartDate", *([group] if group else []))
    placed = reduce(or_, [F.col(c).isNotNull() for c in place])
    shared = samples.filter(placed).groupBy(*event).agg(F.count("*").alias("_n")).filter("_n > 1").select(*[F.col(c).alias(f"_e_{c}") for c in event], F.lit(False).alias("_single"))
    marked = samples.join(shared, [samples[c].eqNullSafe(shared[f"_e_{c}"]) for c in event], "left")
    marked = marked.select(*samples.columns, (placed & F.coalesce("_single", F.lit(True))).alias("_alone"))
    names = stable.join(firsts.select(taxon), taxon, "left_semi").groupBy(key).agg(F.collect_set(taxon).alias("_stable"))
    marked = cut_lineage(_with_seen(null_safe_key_join(marked, names, key, "left"), tracked, key, taxon))
    alone = marked.filter("_alone")
    spread = alone.repartition(ceil(alone.count() * firsts.count() / together) or 1, key)
    final = not_counted_candidates(spread, firsts, clock_wall).filter(~_holds("_seen", taxon) & ~_holds("_stable", taxon))
    # The few sentinels that meet a stable total of the same name, and those of shared events.
    met = alone.withColumns({"_clock": clock_wall, taxon: F.explode("_stable")}).join(firsts, taxon).filter(_before_start()).drop("_clock")
    others = met.unionByName(not_counted_candidates(marked.filter("not _alone"), firsts, clock_wall)).filter(~_holds("_seen", taxon))
    columns = [*samples.columns, "StartDate", *tcols, F.lit(NOT_COUNTED).alias(value)]
    return observed.unionByName(others.select(*columns)), final.select(*columns)


def _with_seen(samples: DataFrame, tracked: DataFrame, key: str, taxon: str) -> DataFrame:
    """``samples`` with ``_seen``, the tracked taxa observed in each."""
    return null_safe_key_join(samples, tracked.groupBy(key).agg(F.collect_set(taxon).alias("_seen")), key, "left")


def _holds(names: str, taxon: str) -> Column:
    return F.coalesce(F.array_contains(names, F.col(taxon)), F.lit(False))


def _before_start() -> Column:
    return F.col("_clock") < F.col("StartDate").cast("timestamp_ntz")


def not_counted_pairs(samples: DataFrame, tracked: DataFrame, firsts: DataFrame, key: str, taxon: str,
                      clock_wall: Column) -> DataFrame:
    """Samples and taxa that get the not-counted sentinel: clock before the start date, taxon not observed.

    Each sample carries the set of tracked taxa observed in it (at most the tracked taxa
    of the survey), so the candidate pairs, the largest intermediate here, are filtered
    where they are made instead of being shuffled for an anti-join. The result has the
    sample columns and the columns of ``firsts``.
    """
    cand = not_counted_candidates(_with_seen(samples, tracked, key, taxon), firsts, clock_wall)
    return cand.filter(~_holds("_seen", taxon)).drop("_seen")


def empty_sample_rows(samples: DataFrame, obs: DataFrame, key: str, null_column: str,
                      value: str | None = None) -> DataFrame:
    """Rows of the left join of samples to raw observations where ``null_column`` is null.

    That is one row per sample with no observation at all, plus one per observation
    row whose ``null_column`` is null (carrying that row's ``value``). Written as an
    anti-join and an inner join of the few null rows, so the raw observations are
    never shuffled whole.
    """
    keys = obs.select(key).distinct()
    lonely = null_safe_key_join(samples, keys, key, "left_anti")
    nulls = obs.filter(F.col(null_column).isNull()).select(key, *([value] if value else []))
    hits = null_safe_key_join(samples, nulls, key, "inner")
    if value:
        lonely = lonely.withColumn(value, F.lit(None).cast("double"))
    return lonely.unionByName(hits)


def per_m3_to_per_litre(v: Column | str) -> Column:
    """Divide by 1000 unless the value is exactly the not-counted sentinel."""
    c = F.col(v) if isinstance(v, str) else v
    return F.when(c == NOT_COUNTED, c).otherwise(c / 1000)


def sort_by_taxon(df: DataFrame, taxon: str) -> DataFrame:
    """Ascending by taxon in binary order, nulls last."""
    return df.orderBy(F.col(taxon).asc_nulls_last())


def stack_tables(*dfs: DataFrame) -> DataFrame:
    """Bag union matched by column name; duplicates kept."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def tag_project(df: DataFrame, number: int) -> DataFrame:
    return df.withColumn("ProjectNumber", F.lit(number).cast("int"))


def project_output(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.select(*columns)


def pair_with_all(rows: DataFrame, values: DataFrame, max_broadcast: int = MAX_BROADCAST_VALUES,
                  buckets: int = GRID_BUCKETS) -> DataFrame:
    """Every row of ``rows`` paired with every row of the one-column ``values``.

    For grids that are the result itself (each sample against each taxon a survey
    records). When ``values`` holds at most ``max_broadcast`` rows (counted first), they
    are gathered into one list by a scalar subquery that every task reads, and each
    task expands its own rows; the big side is never shuffled. Otherwise the values are spread over
    ``buckets`` buckets and each row is sent once to every bucket, so the grid is
    built by an ordinary equi-join.
    """
    col = values.columns[0]
    n = values.count()
    if n <= max_broadcast:
        listed = values.agg(F.collect_list(col)).scalar()
        return rows.select(*rows.columns, F.explode(listed).alias(col))
    spread = values.withColumn("_b", F.pmod(F.xxhash64(col), F.lit(buckets)))
    sent = rows.withColumn("_b", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return sent.join(spread, "_b").drop("_b")
