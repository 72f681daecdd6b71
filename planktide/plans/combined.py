"""Combined tables: all sources of a kingdom stacked, the cross-kingdom long view, matrices.

Abundances are only comparable within one ``ProjectNumber`` (one survey), so every
matrix is built per survey: a taxon a survey never looks for is not an absence there.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planktide.operators.abundance import stack_tables
from planktide.operators.grouping import gather
from planktide.plans.surveys import EVENT, NO_TAXA, PHYTO_COLUMNS, ZOO_COLUMNS


def phyto_all(other: DataFrame, daily: DataFrame, tow: DataFrame, station: DataFrame) -> DataFrame:
    """Bag union of the four phytoplankton sources, matched by column name."""
    return stack_tables(*(d.select(*PHYTO_COLUMNS) for d in (other, daily, tow, station)))


def zoo_all(station: DataFrame, tow: DataFrame, other: DataFrame) -> DataFrame:
    """Bag union of the three zooplankton sources, matched by column name."""
    return stack_tables(*(d.select(*ZOO_COLUMNS) for d in (station, tow, other)))


def abundance_long(phyto: DataFrame, zoo: DataFrame) -> DataFrame:
    """One long view of both kingdoms: kingdom, ProjectNumber, event, taxon, value.

    The phytoplankton taxon is ``TaxonName`` and its value ``Cells_L``; the
    zooplankton taxon is ``Species`` and its value ``ZAbund_m3``.
    """
    p = phyto.select(F.lit("phyto").alias("kingdom"), "ProjectNumber", *EVENT,
                     F.col("TaxonName").alias("taxon"), F.col("Cells_L").alias("value"))
    z = zoo.select(F.lit("zoo").alias("kingdom"), "ProjectNumber", *EVENT,
                   F.col("Species").alias("taxon"), F.col("ZAbund_m3").alias("value"))
    return p.unionByName(z)


def counted(long: DataFrame) -> DataFrame:
    """Rows that record a count: value > 0 (zeros, sentinels and nulls are not counts)."""
    return long.filter(F.col("value") > 0)


def survey_matrix(long: DataFrame, taxon: str, value: str, sample: Sequence[str] = EVENT) -> DataFrame:
    """Each survey's sample-by-taxon matrix, one sparse row per survey and sample.

    ``cells`` maps taxon to the cell value: the maximum over the sample's rows, null
    when that maximum is negative (not counted). A taxon absent from the map is 0 for
    that sample. ``No taxa`` keeps its sample's row without becoming a column.
    """
    real = F.when(F.col(taxon) != NO_TAXA, F.col(taxon)).alias(taxon)
    largest = gather(long, sample).groupBy("ProjectNumber", *sample, real).agg(F.max(value).alias("_v"))
    cell = F.when(F.col(taxon).isNotNull(), F.struct(F.col(taxon), F.when(F.col("_v") >= 0, F.col("_v")).alias("_v")))
    return largest.groupBy("ProjectNumber", *sample).agg(F.map_from_entries(F.collect_list(cell)).alias("cells"))


def pivot_survey(long: DataFrame, project: int, taxon: str, value: str,
                 sample: Sequence[str] = EVENT, taxa: Sequence[str] | None = None) -> DataFrame:
    """Wide matrix of one survey: one row per sample, one column per taxon.

    A missing cell is 0 and a negative cell (not counted) is null. Pass ``taxa`` to
    fix the columns; otherwise Spark finds the survey's distinct taxa itself.
    """
    one = long.filter(F.col("ProjectNumber") == project)
    real = one.filter(F.col(taxon).isNotNull() & (F.col(taxon) != NO_TAXA))
    g = real.groupBy(*sample)
    wide = (g.pivot(taxon, list(taxa)) if taxa is not None else g.pivot(taxon)).agg(F.max(value))
    tcols = [c for c in wide.columns if c not in sample]
    wide = wide.select(*sample, F.lit(True).alias("_has"),
                       *[F.when(F.col(f"`{c}`") >= 0, F.col(f"`{c}`"))
                         .when(F.col(f"`{c}`").isNull(), F.lit(0.0)).alias(c) for c in tcols])
    samples = one.select(*sample).distinct()
    j = samples.alias("s").join(wide.alias("w"), [F.col(f"s.{c}").eqNullSafe(F.col(f"w.{c}")) for c in sample], "left")
    return j.select(*[F.col(f"s.{c}").alias(c) for c in sample],
                    *[F.when(F.col("w._has").isNull(), F.lit(0.0)).otherwise(F.col(f"w.`{c}`")).alias(c)
                      for c in tcols])


def wide_cells(long: DataFrame) -> DataFrame:
    """Every survey's events and the taxa recorded there: survey, kingdom, ProjectNumber, event, taxon, value.

    ``long`` is the view of ``abundance_long``. value is the largest of a taxon at the event, negative if
    it was not yet counted or has no value at all. An event also has a row without a taxon if one of
    its rows has no real one, so that no event is lost. survey is a text that tells surveys apart.
    """
    real = F.when(F.col("taxon") != NO_TAXA, F.col("taxon"))
    survey = F.concat_ws("_", "kingdom", F.coalesce(F.col("ProjectNumber").cast("string"), F.lit("none")))
    return long.groupBy(survey.alias("survey"), "kingdom", "ProjectNumber", *EVENT, real.alias("taxon")).agg(F.coalesce(F.max("value"), F.lit(-1.0)).alias("value"))


def describe_columns(cells: DataFrame) -> DataFrame:
    """What the column of each taxon holds in its survey's wide table: cells above 0, equal to 0 and null, and their total."""
    survey = ["survey", "kingdom", "ProjectNumber"]
    events = cells.select(*survey, *EVENT).distinct().groupBy("survey").agg(F.count("*").alias("n_events"))
    v = F.col("value")
    taxa = cells.filter("taxon is not null").groupBy(*survey, "taxon").agg(
        F.count(F.when(v > 0, 1)).alias("n_positive"), F.count(F.when(v < 0, 1)).alias("n_null"), F.coalesce(F.sum(F.when(v >= 0, v)), F.lit(0.0)).alias("total"))
    return taxa.join(events, "survey").select(*survey, "taxon", "n_events", "n_positive", (F.col("n_events") - F.col("n_positive") - F.col("n_null")).alias("n_zero"), "n_null", "total")


def column_names(taxa: Sequence[str], taken: Sequence[str] = EVENT) -> dict[str, str]:
    """A column name for each taxon: its own, or with a number where another column's differs at most in case."""
    used, names = {t.lower() for t in taken}, {}
    for taxon in sorted(taxa):
        name, n = taxon, 1
        while name.lower() in used:
            n += 1
            name = f"{taxon} ({n})"
        used.add(name.lower())
        names[taxon] = name
    return names


def wide_table(cells: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """One survey's ``cells`` as one row per event and one column per taxon, named by ``names``.

    A cell is 0 where the event has no row of the taxon and null where it was not yet counted. Each
    event gathers its own few taxa in the order of their columns and is laid out as one array, with runs
    of zeros between them, whose elements become the columns. No column is looked up on its own, so the
    work and the plan stay small with thousands of taxa.
    """
    numbered = cells.sparkSession.createDataFrame([(taxon, i) for i, taxon in enumerate(names)], "taxon string, no int")
    found = cells.join(F.broadcast(numbered), "taxon", "left").groupBy(*EVENT).agg(
        F.sort_array(F.collect_list(F.when(F.col("no").isNotNull(), F.struct("no", "value")))).alias("found"))

    def number(i: Column) -> Column:
        """Column of the event's taxon ``i``, counted from 0; -1 before the first."""
        return F.coalesce(F.get("found", i)["no"], F.lit(-1))

    def zeros(n: Column) -> Column:
        return F.array_repeat(F.lit(0.0), n.cast("int"))

    filled = F.flatten(F.transform("found", lambda f, i: F.concat(zeros(f["no"] - number(i - 1) - 1), F.array(F.when(f["value"] >= 0, f["value"])))))
    row = found.select(*EVENT, F.concat(filled, zeros(len(names) - 1 - number(F.size("found") - 1))).alias("v"))
    if not names:
        return row.select(*EVENT)
    # One text for all columns: Spark parses it at once, where a call for each column would take seconds.
    columns = ", ".join(f"v[{i}] AS `{name.replace('`', '``')}`" for i, name in enumerate(names.values()))
    return row.select(*EVENT, F.expr(f"struct({columns})").alias("columns")).select(*EVENT, "columns.*")
