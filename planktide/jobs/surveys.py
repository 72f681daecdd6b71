"""Survey abundance jobs and their combined tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from planktide.operators import samples as sm
from planktide.operators.sinks import derived_table, publish
from planktide.plans import combined, flat, surveys
from planktide.sources import tables as tb


# Raw tables each shared intermediate is built from (their file listing versions it).
# The survey tables are read by their own jobs, the combined tables and the analyses,
# so each is built once per Spark application and input version (see ``derived_table``).
# Analyses read the stacked sources in place; only the jobs of that name write them as one table.
PHYTO_STATION_INPUTS = ("station_trips", "station_phyto_counts", "taxon_changelog", "zone_boxes")
PHYTO_TOW_INPUTS = ("tow_samples", "tow_phyto_counts", "taxon_changelog")
ZOO_STATION_INPUTS = ("station_trips", "station_zoo_counts", "taxon_changelog", "zone_boxes")
ZOO_TOW_INPUTS = ("tow_samples", "tow_zoo_counts", "taxon_changelog")
PHYTO_ALL_INPUTS = ("station_trips", "station_phyto_counts", "tow_samples", "tow_phyto_counts", "taxon_changelog",
                    "zone_boxes", "daily_phyto_flat", "phyto_flat")
ZOO_ALL_INPUTS = ("station_trips", "station_zoo_counts", "tow_samples", "tow_zoo_counts", "taxon_changelog",
                  "zone_boxes", "zoo_flat")


def _inputs(spark: SparkSession, root: str, names: tuple[str, ...]) -> list[str]:
    return [tb.table_source(spark, root, n) for n in names]


def phyto_station_frame(spark: SparkSession, root: str) -> DataFrame:
    """Station phytoplankton abundance, built once per application and input version."""
    return derived_table(spark, "phyto_station_abundance", _inputs(spark, root, PHYTO_STATION_INPUTS), lambda: surveys.phyto_station(
        tb.read_station_trips(spark, root), tb.read_counts(spark, root, "station_phyto"),
        tb.read_changelog(spark, root, "station_phyto"), tb.read_zone_boxes(spark, root)))


def phyto_tow_frame(spark: SparkSession, root: str) -> DataFrame:
    """Tow phytoplankton abundance, built once per application and input version."""
    return derived_table(spark, "phyto_tow_abundance", _inputs(spark, root, PHYTO_TOW_INPUTS), lambda: surveys.phyto_tow(
        tb.read_tow_samples(spark, root), tb.read_counts(spark, root, "tow_phyto"),
        tb.read_changelog(spark, root, "tow_phyto")))


def zoo_station_frame(spark: SparkSession, root: str) -> DataFrame:
    """Station zooplankton abundance, built once per application and input version."""
    return derived_table(spark, "zoo_station_abundance", _inputs(spark, root, ZOO_STATION_INPUTS), lambda: surveys.zoo_station(
        tb.read_station_trips(spark, root), tb.read_counts(spark, root, "station_zoo"),
        tb.read_changelog(spark, root, "station_zoo"), tb.read_zone_boxes(spark, root)))


def zoo_tow_frame(spark: SparkSession, root: str) -> DataFrame:
    """Tow zooplankton abundance, built once per application and input version."""
    return derived_table(spark, "zoo_tow_abundance", _inputs(spark, root, ZOO_TOW_INPUTS), lambda: surveys.zoo_tow(
        tb.read_tow_samples(spark, root), tb.read_counts(spark, root, "tow_zoo"),
        tb.read_changelog(spark, root, "tow_zoo")))


def phyto_daily_frame(spark: SparkSession, root: str) -> DataFrame:
    return flat.phyto_daily(tb.read_table(spark, root, "daily_phyto_flat"))


def phyto_other_frame(spark: SparkSession, root: str) -> DataFrame:
    return flat.phyto_other(tb.read_table(spark, root, "phyto_flat"))


def zoo_other_frame(spark: SparkSession, root: str) -> DataFrame:
    return flat.zoo_other(tb.read_table(spark, root, "zoo_flat"))


def phyto_all_frame(spark: SparkSession, root: str) -> DataFrame:
    """All phytoplankton sources stacked, read from where they are."""
    return combined.phyto_all(phyto_other_frame(spark, root), phyto_daily_frame(spark, root),
                              phyto_tow_frame(spark, root), phyto_station_frame(spark, root))


def zoo_all_frame(spark: SparkSession, root: str) -> DataFrame:
    """All zooplankton sources stacked, read from where they are."""
    return combined.zoo_all(zoo_station_frame(spark, root), zoo_tow_frame(spark, root), zoo_other_frame(spark, root))


def phyto_station_abundance(spark: SparkSession, root: str) -> DataFrame:
    """Station phytoplankton abundance per event and binomial, -999 where not yet counted."""
    return phyto_station_frame(spark, root)


def phyto_tow_abundance(spark: SparkSession, root: str) -> DataFrame:
    """Tow phytoplankton abundance per litre, with sentinels and empty-sample markers."""
    return phyto_tow_frame(spark, root)


def zoo_station_abundance(spark: SparkSession, root: str) -> DataFrame:
    """Station zooplankton abundance per event, group and binomial, -999 where not yet counted."""
    return zoo_station_frame(spark, root)


def zoo_tow_abundance(spark: SparkSession, root: str) -> DataFrame:
    """Tow zooplankton abundance per event, group and binomial, with sentinels and markers."""
    return zoo_tow_frame(spark, root)


def phyto_daily_records(spark: SparkSession, root: str) -> DataFrame:
    """Clean daily-resolution phytoplankton records; dropped rows are written beside them."""
    tagged = flat.daily_tagged(tb.read_table(spark, root, "daily_phyto_flat"))
    publish(spark, flat.daily_quarantine(tagged), "daily_phyto_quarantine")
    return publish(spark, flat.daily_clean(tagged), "phyto_daily_records")


def daily_phyto_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rows the daily cleaning drops, each with its first reason; the clean rows are written beside."""
    tagged = flat.daily_tagged(tb.read_table(spark, root, "daily_phyto_flat"))
    publish(spark, flat.daily_clean(tagged), "phyto_daily_records")
    return publish(spark, flat.daily_quarantine(tagged), "daily_phyto_quarantine")


def phyto_other_records(spark: SparkSession, root: str) -> DataFrame:
    """Clean phytoplankton records of other surveys."""
    return phyto_other_frame(spark, root)


def zoo_other_records(spark: SparkSession, root: str) -> DataFrame:
    """Clean zooplankton records of other surveys, copepod orders merged."""
    return zoo_other_frame(spark, root)


def phyto_all_surveys(spark: SparkSession, root: str) -> DataFrame:
    """All four phytoplankton sources stacked into one long table."""
    return derived_table(spark, "phyto_all_surveys", _inputs(spark, root, PHYTO_ALL_INPUTS), lambda: phyto_all_frame(spark, root))


def zoo_all_surveys(spark: SparkSession, root: str) -> DataFrame:
    """All three zooplankton sources stacked into one long table."""
    return derived_table(spark, "zoo_all_surveys", _inputs(spark, root, ZOO_ALL_INPUTS), lambda: zoo_all_frame(spark, root))


def station_samples_phyto(spark: SparkSession, root: str) -> DataFrame:
    """Station trips with phytoplankton samples, local date parts, zone and UTC time."""
    return sm.station_samples(tb.read_station_trips(spark, root), tb.read_zone_boxes(spark, root), "P")


def station_samples_zoo(spark: SparkSession, root: str) -> DataFrame:
    """Station trips with zooplankton samples, local date parts, zone and UTC time."""
    return sm.station_samples(tb.read_station_trips(spark, root), tb.read_zone_boxes(spark, root), "Z")


def zoo_station_observations(spark: SparkSession, root: str) -> DataFrame:
    """Station zooplankton raw counts in the shared vocabulary."""
    return tb.read_counts(spark, root, "station_zoo").select(
        "BGCcode", "TaxonName", "TaxonGroup", "Genus", "Species", "Copepod", "ZAbund_m3")


def phyto_survey_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Sample-by-taxon matrix of each phytoplankton survey, in long (sparse) form."""
    return combined.survey_matrix(phyto_all_frame(spark, root), "TaxonName", "Cells_L")


def zoo_survey_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Sample-by-taxon matrix of each zooplankton survey, in long (sparse) form."""
    return combined.survey_matrix(zoo_all_frame(spark, root), "Species", "ZAbund_m3")
