"""Data-quality and taxonomy reports over the raw tables and the survey pipelines' steps."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planktide.functions import clock, text
from planktide.functions.text import clean_text
from planktide.operators import abundance as ab
from planktide.operators import samples as sm
from planktide.operators import taxonomy as tx
from planktide.operators.sinks import publish
from planktide.plans import flat, surveys
from planktide.sources import tables as tb

_SAMPLE_TABLE = {"station_phyto": ("station_trips", "trip_code"), "station_zoo": ("station_trips", "trip_code"),
                 "tow_phyto": ("tow_samples", "sample"), "tow_zoo": ("tow_samples", "sample")}


def _raw_keys(spark: SparkSession, root: str, survey: str) -> DataFrame:
    table, key, _ = tb.COUNT_TABLES[survey]
    return tb.read_table(spark, root, table).select(F.col(key).alias("sample_key"))


def _sample_keys(spark: SparkSession, root: str, survey: str) -> DataFrame:
    table, key = _SAMPLE_TABLE[survey]
    return tb.read_table(spark, root, table).select(F.col(key).alias("sample_key"))


def _each_survey(fn) -> DataFrame:
    parts = [fn(s).select(F.lit(s).alias("survey"), "*") for s in tb.SURVEYS]
    return ab.stack_tables(*parts)


def raw_counts_frame(spark: SparkSession, root: str) -> DataFrame:
    def one(survey):
        table, key, value = tb.COUNT_TABLES[survey]
        return tb.read_table(spark, root, table).select(
            F.col(key).alias("sample_key"), text.clean_text("taxon_name").alias("TaxonName"),
            text.clean_text("taxon_group").alias("TaxonGroup"), text.clean_text("genus").alias("Genus"),
            text.clean_text("species").alias("Species"), F.col(value).alias("abundance"))
    return _each_survey(one)


def raw_counts_combined(spark: SparkSession, root: str) -> DataFrame:
    """All raw taxon counts of the four count tables in one typed table, tagged by survey."""
    return publish(spark, raw_counts_frame(spark, root), "raw_counts_combined", partition_by=["survey"])


def ingest_station_trips(spark: SparkSession, root: str) -> DataFrame:
    """Raw station trips as a typed table with the shared column names (text trimmed)."""
    return publish(spark, tb.read_station_trips(spark, root), "station_trips_typed")


def orphan_count_rows(spark: SparkSession, root: str) -> DataFrame:
    """Count rows per survey and key whose key names no sample at all (null keys included)."""
    def one(survey):
        known = _sample_keys(spark, root, survey).distinct()
        # Rows are counted per key first (partially, before the shuffle), so a key
        # holding a large share of the rows reaches the anti-join as one row.
        # A null key equals no sample, so the anti-join keeps it.
        per_key = _raw_keys(spark, root, survey).groupBy("sample_key").agg(F.count(F.lit(1)).alias("rows"))
        return per_key.join(known, "sample_key", "left_anti")
    return _each_survey(one)


def samples_without_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sample keys that occur in no row of a survey's count table."""
    def one(survey):
        present = _raw_keys(spark, root, survey).distinct()
        return _sample_keys(spark, root, survey).distinct().join(present, "sample_key", "left_anti")
    return _each_survey(one)


_REPORTED_TABLES = ("station_trips", "tow_samples", "station_phyto_counts", "tow_phyto_counts",
                    "station_zoo_counts", "tow_zoo_counts", "taxon_changelog", "daily_phyto_flat",
                    "phyto_flat", "zoo_flat", "zone_boxes")


def repeated_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct rows (all columns, nulls equal, no trimming) of each input table."""
    parts = []
    for name in _REPORTED_TABLES:
        df = tb.read_table(spark, root, name)
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
        parts.append(per_row.agg(F.sum("_c").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
                     .select(F.lit(name).alias("table_name"), F.coalesce("rows", F.lit(0)).alias("rows"),
                             "distinct_rows"))
    return ab.stack_tables(*parts)


def changed_taxa(spark: SparkSession, root: str) -> DataFrame:
    """Change-log entries marking a taxon split out of a coarser parent, per survey."""
    return tx.changed_taxa(tb.read_changelog(spark, root)).select("survey", "TaxonName", "StartDate", "ParentName")


def changelog_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Log names listed more than once in a survey, with how many dates and parents they carry."""
    log = tb.read_changelog(spark, root)
    return (log.groupBy("survey", F.col("TaxonName").alias("taxon_name"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("StartDate").alias("n_start_dates"),
                 F.count_distinct("ParentName").alias("n_parents"))
            .filter(F.col("n_rows") > 1))


def changelog_survey_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per survey: log rows, tracked and stable names, rows with null parent or name."""
    log = tb.read_changelog(spark, root)
    per_name = log.groupBy("survey", "TaxonName").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(F.col("ParentName").isNull(), 1)).alias("_null_parent"),
        F.max(F.coalesce(F.col("ParentName") != F.col("TaxonName"), F.lit(False))).alias("_tracked"))
    named = F.col("TaxonName").isNotNull()
    return per_name.groupBy("survey").agg(
        F.sum("_rows").cast("long").alias("n_rows"),
        F.count(F.when(named & F.col("_tracked"), 1)).alias("n_tracked"),
        F.count(F.when(named & ~F.col("_tracked"), 1)).alias("n_stable"),
        F.sum("_null_parent").cast("long").alias("n_null_parent"),
        F.sum(F.when(~named, F.col("_rows")).otherwise(0)).cast("long").alias("n_null_name"))


def tracked_observation_flags(spark: SparkSession, root: str) -> DataFrame:
    """Every raw count row flagged as belonging to a tracked taxon of its survey or not."""
    raw = raw_counts_frame(spark, root)
    changed = tx.changed_taxa(tb.read_changelog(spark, root)).select("survey", "TaxonName").distinct()
    hits = changed.select(F.col("survey").alias("_s"), F.col("TaxonName").alias("_t"), F.lit(True).alias("_hit"))
    j = raw.join(hits, (raw["survey"] == hits["_s"]) & (raw["TaxonName"] == hits["_t"]), "left")
    return j.select(*raw.columns, F.coalesce("_hit", F.lit(False)).alias("tracked"))


def binomial_name_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Distinct genus and species pairs per survey with the binomial they reduce to."""
    raw = raw_counts_frame(spark, root)
    return (raw.groupBy("survey", F.col("Genus").alias("genus"), F.col("Species").alias("species"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select("survey", "genus", "species", text.binomial("genus", "species").alias("binomial"), "n_rows"))


def binomial_merge_report(spark: SparkSession, root: str) -> DataFrame:
    """How many distinct raw names each binomial merges, per survey."""
    raw = raw_counts_frame(spark, root).withColumn("binomial", text.binomial("Genus", "Species"))
    per_name = raw.groupBy("survey", "binomial", "TaxonName").agg(F.count(F.lit(1)).alias("_rows"))
    return per_name.groupBy("survey", "binomial").agg(
        F.count("TaxonName").alias("n_names"), F.sum("_rows").cast("long").alias("n_rows"))


def species_filter_report(spark: SparkSession, root: str) -> DataFrame:
    """Per survey, raw rows removed by each species-level rule (first failing rule wins)."""
    raw = raw_counts_frame(spark, root)
    phyto = raw.filter(F.col("survey").endswith("phyto")).withColumn(
        "reason", tx.species_filter_reason(tx.PHYTO_SPECIES_PATTERNS))
    zoo = raw.filter(F.col("survey").endswith("zoo")).withColumn(
        "reason", tx.species_filter_reason(tx.ZOO_SPECIES_PATTERNS))
    return phyto.unionByName(zoo).groupBy("survey", "reason").agg(F.count(F.lit(1)).alias("n_rows"))


def tracked_taxa_never_observed(spark: SparkSession, root: str) -> DataFrame:
    """Tracked log names matching no raw count row of their survey, so they get no sentinels."""
    changed = tx.changed_taxa(tb.read_changelog(spark, root))
    per_name = changed.groupBy("survey", "TaxonName").agg(F.count(F.lit(1)).alias("n_log_rows"))
    seen = raw_counts_frame(spark, root).select("survey", "TaxonName").filter(F.col("TaxonName").isNotNull()).distinct()
    return (per_name.join(seen, ["survey", "TaxonName"], "left_anti")
            .select("survey", F.col("TaxonName").alias("taxon_name"), "n_log_rows"))


def flat_name_cleaning(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw names of the flat sources with the cleaned name each job gives them."""
    parts = []
    for source in ("daily_phyto_flat", "phyto_flat", "zoo_flat"):
        names = tb.read_table(spark, root, source).select(text.clean_text("taxon_name").alias("raw_name")).distinct()
        parts.append(names.select(F.lit(source).alias("source"), "raw_name",
                                  text.matches_none("raw_name", flat.flat_excluded_patterns(source)).alias("kept"),
                                  flat.flat_clean_name(source, F.col("raw_name")).alias("clean_name")))
    return ab.stack_tables(*parts)


def flat_repeated_records(spark: SparkSession, root: str) -> DataFrame:
    """Records occurring more than once in a flat source (exact comparison), with their copies."""
    specs = {"daily_phyto_flat": ("sample_date", "abundance"), "phyto_flat": ("sample_time_utc", "cells_l"),
             "zoo_flat": ("sample_time_utc", "abundance_m3")}
    parts = []
    for source, (time_col, value_col) in specs.items():
        df = tb.read_table(spark, root, source)
        g = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") >= 2)
        parts.append(g.select(F.lit(source).alias("source"), F.col("latitude").cast("string").alias("latitude"),
                              F.col("longitude").cast("string").alias("longitude"), F.col(time_col).alias("time"),
                              "taxon_name", F.col(value_col).alias("value"), "copies"))
    return ab.stack_tables(*parts)


def flat_records_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per flat source and UTC day: rows, null values and total abundance."""
    from planktide.functions import clock
    specs = {"daily_phyto_flat": ("sample_date", "abundance"), "phyto_flat": ("sample_time_utc", "cells_l"),
             "zoo_flat": ("sample_time_utc", "abundance_m3")}
    parts = []
    for source, (time_col, value_col) in specs.items():
        df = tb.read_table(spark, root, source)
        g = df.groupBy(clock.utc_wall(time_col).cast("date").alias("day")).agg(
            F.count(F.lit(1)).alias("n_rows"), F.count(F.when(F.col(value_col).isNull(), 1)).alias("n_null_values"),
            F.sum(value_col).alias("total"))
        parts.append(g.select(F.lit(source).alias("source"), "*"))
    return ab.stack_tables(*parts)


# --- steps of the survey pipelines, exposed as their own reports -----------------------------

def _survey_inputs(spark: SparkSession, root: str, survey: str):
    cfg = surveys.CONFIGS[survey]
    obs = tb.read_counts(spark, root, survey)
    log = tb.read_changelog(spark, root, survey)
    if survey.startswith("station"):
        samples = sm.station_samples(tb.read_station_trips(spark, root), tb.read_zone_boxes(spark, root), cfg.flag)
    else:
        samples = sm.tow_samples(tb.read_tow_samples(spark, root), cfg.flag)
    return cfg, samples, obs, log


def tracked_taxon_start_dates(spark: SparkSession, root: str) -> DataFrame:
    """The start date (and group) each survey job applies to each tracked binomial."""
    parts = []
    for survey in tb.SURVEYS:
        cfg, _, obs, log = _survey_inputs(spark, root, survey)
        _, tracked = surveys.sample_totals(cfg, obs, log)
        firsts = surveys.tracked_start_dates(cfg, tracked)
        group = F.col("TaxonGroup") if cfg.group else F.lit(None).cast("string")
        parts.append(firsts.select(F.lit(survey).alias("survey"), F.col("Binomial").alias("binomial"),
                                   "StartDate", group.alias("TaxonGroup")))
    return ab.stack_tables(*parts)


def stable_station_phyto_totals(spark: SparkSession, root: str) -> DataFrame:
    """Station phytoplankton totals of stable taxa per trip, station, event and binomial."""
    cfg, samples, obs, log = _survey_inputs(spark, root, "station_phyto")
    stable, _ = surveys.sample_totals(cfg, obs, log)
    tot = surveys.stable_totals(cfg, stable, samples)
    return tot.select("BGCcode", "Station", "Latitude", "Longitude", "SampleDateUTC",
                      F.col("Binomial").alias("TaxonName"), "Cells_L")


def stable_tow_zoo_totals(spark: SparkSession, root: str) -> DataFrame:
    """Tow zooplankton totals of stable taxa per event, group and binomial."""
    cfg, samples, obs, log = _survey_inputs(spark, root, "tow_zoo")
    stable, _ = surveys.sample_totals(cfg, obs, log)
    tot = surveys.stable_totals(cfg, stable, samples)
    return tot.select("Latitude", "Longitude", "SampleDateUTC", "TaxonGroup", F.col("Binomial").alias("Species"),
                      "ZAbund_m3")


def not_counted_station_phyto(spark: SparkSession, root: str) -> DataFrame:
    """Station trips and tracked binomials that get the not-yet-counted sentinel."""
    cfg, samples, obs, log = _survey_inputs(spark, root, "station_phyto")
    _, totals = surveys.sample_totals(cfg, obs, log)
    firsts = surveys.tracked_start_dates(cfg, totals)
    missing = ab.not_counted_pairs(samples.select("BGCcode", "SampleDateLocal"), totals, firsts, "BGCcode",
                                   "Binomial", F.col("SampleDateLocal"))
    return missing.select("BGCcode", F.col("Binomial").alias("TaxonName"), "StartDate", "SampleDateLocal").distinct()


def no_taxa_markers(spark: SparkSession, root: str) -> DataFrame:
    """Tow events that get a 'No taxa' marker row in the tow abundance jobs."""
    tows = tb.read_tow_samples(spark, root)
    p = surveys.phyto_empty_sample_markers(sm.tow_samples(tows, "P"), tb.read_counts(spark, root, "tow_phyto"))
    z = surveys.zoo_empty_event_markers(sm.tow_samples(tows, "Z"), tb.read_counts(spark, root, "tow_zoo"))
    return (p.select(F.lit("phyto").alias("kingdom"), *surveys.EVENT, F.col("Cells_L").alias("abundance"))
            .unionByName(z.select(F.lit("zoo").alias("kingdom"), *surveys.EVENT,
                                  F.col("ZAbund_m3").alias("abundance"))))


def taxon_parent_chain(spark: SparkSession, root: str) -> DataFrame:
    """Each logged name followed up its parent links to the coarsest name the log reaches."""
    log = tb.read_changelog(spark, root).filter(F.col("TaxonName").isNotNull())
    parents = log.groupBy("survey", "TaxonName").agg(F.min("ParentName").alias("ParentName"))
    return tx.follow_parents(parents).select(
        "survey", F.col("TaxonName").alias("taxon_name"), "root_name", "depth", "cyclic")


def taxon_first_record_lag(spark: SparkSession, root: str) -> DataFrame:
    """Days from each tracked taxon's start date to its first counted record, per survey.

    A large or negative lag points to a wrong start date in the change log. Counts are reduced to
    the sample keys of each taxon before the samples' times are attached.
    """
    starts = changed_taxa(spark, root).groupBy("survey", F.col("TaxonName").alias("taxon_name")).agg(F.min("StartDate").alias("start_date"))
    station = tb.read_table(spark, root, "station_trips").select(F.col("trip_code").alias("key"), F.col("sampledatelocal").cast("date").alias("day"))
    tow = tb.read_table(spark, root, "tow_samples").select(F.col("sample").alias("key"), clock.utc_wall("sampledateutc").cast("date").alias("day"))
    firsts = []
    for survey, (table, key, value) in tb.COUNT_TABLES.items():
        days = (station if key == "trip_code" else tow).groupBy("key").agg(F.min("day").alias("day"))
        counted = tb.read_table(spark, root, table).filter(F.col(value) > 0).select(F.col(key).alias("key"), clean_text("taxon_name").alias("taxon_name"))
        counted = counted.join(starts.filter(F.col("survey") == survey).select("taxon_name"), "taxon_name", "left_semi").distinct()
        firsts.append(counted.join(days, "key").groupBy(F.lit(survey).alias("survey"), "taxon_name").agg(F.min("day").alias("first_date")))
    found = reduce(DataFrame.unionByName, firsts)
    return starts.join(found, ["survey", "taxon_name"], "left").select(
        "survey", "taxon_name", "start_date", "first_date", F.datediff("first_date", "start_date").alias("lag_days"))


def current_station_trips(spark: SparkSession, root: str) -> DataFrame:
    """Station trips after all delivered updates, written as a table the survey jobs can read instead.

    To let survey jobs read them, set ``planktide.input.table.station_trips`` on the session to
    ``current_path(spark, "current_station_trips")``.
    """
    return publish(spark, corrected_trips(tb.read_table(spark, root, "station_trips"), tb.read_table(spark, root, "station_trip_updates")), "current_station_trips")


def corrected_trips(trips: DataFrame, updates: DataFrame) -> DataFrame:
    """``trips`` after ``updates``, in the columns of ``trips``.

    The latest update of a trip replaces all of its rows, or removes them if it withdraws the trip.
    The result depends on neither the updates' order nor how often they are applied.
    """
    latest = updates.groupBy("trip_code").agg(F.max_by(F.struct("withdrawn", *[c for c in trips.columns if c != "trip_code"]),
                                                      F.struct("delivered_utc", "update_id")).alias("u"))
    kept = trips.join(latest.select("trip_code"), "trip_code", "left_anti").select(*trips.columns)
    changed = latest.filter(~F.col("u.withdrawn")).select("trip_code", "u.*").select(*trips.columns)
    return kept.unionByName(changed)
