"""The four survey pipelines: one plan, four configurations.

Station and tow surveys of phytoplankton and zooplankton differ only in settings:
sample key, sample-kind flag, group filter, species patterns, how start dates are
looked up, which clock decides "not yet counted", and the grouping keys of the two
summing steps and the final maximum. ``SurveyConfig`` holds those settings and
``survey_abundance`` builds the plan:

1. stable branch: observations of untracked names, filtered, reduced to binomials,
   totalled per sample, attached to samples (orphans kept) and totalled per event;
2. tracked branch: observations of tracked names with their log start dates,
   totalled per sample and start date; each sample gets its observed totals, or the
   ``-999`` sentinel when its clock precedes the taxon's start date; totalled per event;
3. both branches stacked, the maximum kept per event and taxon, tagged with the survey.

Most rows are sentinels of a sample that is the only one of its event. Nothing can be added to
them, so they join the result after step 3 without being shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planktide.functions import clock, text
from planktide.operators import abundance as ab
from planktide.operators import samples as sm
from planktide.operators import taxonomy as tx
from planktide.operators.grouping import gather
from planktide.operators.sinks import cut_lineage

EVENT = ("Latitude", "Longitude", "SampleDateUTC")
PHYTO_COLUMNS = ("Latitude", "Longitude", "SampleDateUTC", "TaxonName", "Cells_L", "ProjectNumber")
ZOO_COLUMNS = ("Latitude", "Longitude", "SampleDateUTC", "TaxonGroup", "Species", "ZAbund_m3", "ProjectNumber")
NO_TAXA = "No taxa"
STATION_PROJECT, TOW_PROJECT = 599, 597


@dataclass(frozen=True)
class SurveyConfig:
    survey: str                      # station_phyto, tow_phyto, station_zoo or tow_zoo
    kingdom: str                     # phyto or zoo
    key: str                         # BGCcode (stations) or Sample (tows)
    flag: str                        # sample-kind letter: P or Z
    value: str                       # abundance column of the raw counts
    stable_patterns: tuple[str, ...]
    tracked_patterns: tuple[str, ...]
    start_date_by_binomial: bool     # look start dates up by binomial instead of raw name
    local_clock: bool                # compare start dates with local (True) or UTC time
    event_keys: tuple[str, ...]      # keys of the per-event totals (taxon columns added)
    final_keys: tuple[str, ...]      # keys of the final maximum (taxon columns added)
    recode_before_totals: bool = False
    recode_after_max: bool = False
    drop_null_group_stable: bool = False
    per_litre: bool = False
    project: int = STATION_PROJECT

    @property
    def taxon_cols(self) -> tuple[str, ...]:
        return ("Binomial",) if self.kingdom == "phyto" else ("TaxonGroup", "Binomial")

    @property
    def group(self) -> str | None:
        return None if self.kingdom == "phyto" else "TaxonGroup"


_STATION_EVENT = ("BGCcode", "Station") + EVENT
_TOW_PHYTO_EVENT = ("BGCcode",) + EVENT + ("Year", "Month", "Day", "Time_24hr")

PHYTO_STATION = SurveyConfig(
    survey="station_phyto", kingdom="phyto", key="BGCcode", flag="P", value="Cells_L",
    stable_patterns=tx.PHYTO_SPECIES_PATTERNS,
    tracked_patterns=tuple(p for p in tx.PHYTO_SPECIES_PATTERNS if p != "cf."),
    start_date_by_binomial=False, local_clock=True,
    event_keys=_STATION_EVENT, final_keys=_STATION_EVENT, project=STATION_PROJECT)

PHYTO_TOW = SurveyConfig(
    survey="tow_phyto", kingdom="phyto", key="Sample", flag="P", value="PAbun_m3",
    stable_patterns=tx.PHYTO_SPECIES_PATTERNS, tracked_patterns=tx.PHYTO_SPECIES_PATTERNS,
    start_date_by_binomial=True, local_clock=False,
    event_keys=_TOW_PHYTO_EVENT, final_keys=_TOW_PHYTO_EVENT, per_litre=True, project=TOW_PROJECT)

ZOO_STATION = SurveyConfig(
    survey="station_zoo", kingdom="zoo", key="BGCcode", flag="Z", value="ZAbund_m3",
    stable_patterns=tx.ZOO_SPECIES_PATTERNS, tracked_patterns=tx.ZOO_SPECIES_PATTERNS,
    start_date_by_binomial=False, local_clock=True,
    event_keys=_STATION_EVENT, final_keys=EVENT, recode_before_totals=True, project=STATION_PROJECT)

ZOO_TOW = SurveyConfig(
    survey="tow_zoo", kingdom="zoo", key="Sample", flag="Z", value="ZAbund_m3",
    stable_patterns=tx.ZOO_SPECIES_PATTERNS, tracked_patterns=tx.ZOO_SPECIES_PATTERNS,
    start_date_by_binomial=False, local_clock=False,
    event_keys=EVENT, final_keys=EVENT, recode_after_max=True, drop_null_group_stable=True,
    project=TOW_PROJECT)

CONFIGS = {c.survey: c for c in (PHYTO_STATION, PHYTO_TOW, ZOO_STATION, ZOO_TOW)}


def _group_filter(cfg: SurveyConfig, obs: DataFrame) -> DataFrame:
    if cfg.kingdom == "phyto":
        return tx.exclude_groups(obs)
    out = tx.include_groups(obs)
    if cfg.recode_before_totals:
        out = out.withColumn("TaxonGroup", tx.recode_ciliophora())
    return out


def _clock(cfg: SurveyConfig):
    return F.col("SampleDateLocal") if cfg.local_clock else clock.utc_wall("SampleDateUTC")


def sample_totals(cfg: SurveyConfig, obs: DataFrame, log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-sample totals of a survey's observations, split into (stable, tracked).

    The raw counts are read once: after the group filter every row is flagged as
    tracked or stable (a broadcast join with the survey's changed names), the
    species-level filter of its branch is applied, and the values are summed per
    sample, taxon, flag and start-date lookup key. That one aggregation (dealt by sample
    and taxon together, so one of them holding a large share of the rows never
    reaches a task whole) is written once and both branches read it:

    * stable: one row per sample key and taxon (``value`` 0 when every count was null);
    * tracked: the lookup key joined to the whole log for ``StartDate`` (each matching
      log row counts) and summed per sample key, start date and taxon.
    """
    changed = tx.changed_names(log)
    base = _group_filter(cfg, obs).withColumn("Binomial", text.binomial("Genus", "Species"))
    flagged = tx.flag_tracked(base, changed, out="_tracked")
    keep = F.when(F.col("_tracked"), tx.species_level(cfg.tracked_patterns)).otherwise(
        tx.species_level(cfg.stable_patterns))
    lookup = "Binomial" if cfg.start_date_by_binomial else "TaxonName"
    # Only tracked rows take a lookup key with them when they are dealt.
    slim = flagged.filter(keep).select(cfg.key, *cfg.taxon_cols, "_tracked", F.when(F.col("_tracked"), F.col(lookup)).alias("_lookup"), cfg.value)
    per = (gather(slim, (cfg.key,) + cfg.taxon_cols, size=obs.count())
           .groupBy(cfg.key, *cfg.taxon_cols, "_tracked", "_lookup")
           .agg(F.sum(cfg.value).alias(cfg.value)))
    per = cut_lineage(per)
    stable = per.filter(~F.col("_tracked")).select(
        cfg.key, *cfg.taxon_cols, F.coalesce(F.col(cfg.value), F.lit(0.0)).alias(cfg.value))
    dated = tx.attach_start_dates(per.filter(F.col("_tracked")), log, on="_lookup")
    tracked = ab.total_by_sample(dated, (cfg.key, "StartDate") + cfg.taxon_cols, cfg.value)
    return stable, tracked


def stable_rows(cfg: SurveyConfig, per_sample: DataFrame, samples: DataFrame) -> DataFrame:
    """Stable branch: per-sample totals attached to samples (orphans kept)."""
    attached = ab.attach_samples(per_sample, samples, cfg.key)
    return attached.filter(F.col("TaxonGroup").isNotNull()) if cfg.drop_null_group_stable else attached


def stable_totals(cfg: SurveyConfig, per_sample: DataFrame, samples: DataFrame) -> DataFrame:
    """The rows of the stable branch summed per event."""
    return ab.total_by_event(stable_rows(cfg, per_sample, samples), cfg.event_keys + cfg.taxon_cols, cfg.value)


def tracked_start_dates(cfg: SurveyConfig, totals: DataFrame) -> DataFrame:
    """One row per tracked taxon: start date (and group) of its lowest-sample-key total."""
    order = ("StartDate",) + (("TaxonGroup",) if cfg.group else ())
    return ab.first_row_per_taxon(totals, cfg.key, "Binomial", order=order)


def start_dates_from_counts(cfg: SurveyConfig, obs: DataFrame, log: DataFrame) -> DataFrame:
    """As ``tracked_start_dates``, straight from a survey's raw counts, without totalling them first."""
    lookup = "Binomial" if cfg.start_date_by_binomial else "TaxonName"
    named = _group_filter(cfg, obs).withColumn("Binomial", text.binomial("Genus", "Species"))
    tracked = tx.filter_species_level(tx.tracked_observations(named, tx.changed_names(log)), cfg.tracked_patterns)
    return tracked_start_dates(cfg, tx.attach_start_dates(tracked, log, on=lookup))


def tracked_rows(cfg: SurveyConfig, totals: DataFrame, stable: DataFrame, samples: DataFrame,
                 firsts: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Tracked branch: observed totals and not-counted sentinels still to be summed per event, and the sentinels that are final."""
    firsts = tracked_start_dates(cfg, totals) if firsts is None else firsts
    return ab.backfill_not_counted(samples, totals, stable, firsts, cfg.key, "Binomial", _clock(cfg),
                                   cfg.value, cfg.final_keys, EVENT, group=cfg.group)


def survey_abundance(cfg: SurveyConfig, samples: DataFrame, obs: DataFrame, log: DataFrame, firsts: DataFrame | None = None) -> DataFrame:
    """Long-form abundance of one survey (without empty-sample markers).

    ``samples`` are prepared samples (``station_samples`` / ``tow_samples``),
    ``obs`` conformed raw counts, ``log`` the survey's conformed change log. ``firsts`` gives the start
    dates of tracked taxa if ``obs`` is only a part of the counts.
    """
    stable, tracked = sample_totals(cfg, obs, log)
    rows, final = tracked_rows(cfg, tracked, stable, samples, firsts)
    parts, keys = cfg.event_keys + cfg.taxon_cols, cfg.final_keys + cfg.taxon_cols
    both = stable_rows(cfg, stable, samples).select(*parts, cfg.value, F.lit(False).alias("_tracked")).unionByName(
        rows.select(*parts, cfg.value, F.lit(True).alias("_tracked")))
    # Dealt once by the keys of the maximum, which those of the totals contain.
    totals = ab.total_by_event(gather(both, keys, size=obs.count()), parts + ("_tracked",), cfg.value)
    best = ab.resolve_duplicates(totals, keys, cfg.value)
    best = best.unionByName(final.select(*best.columns))
    if cfg.per_litre:
        best = best.withColumn(cfg.value, ab.per_m3_to_per_litre(cfg.value))
    if cfg.recode_after_max:
        best = best.withColumn("TaxonGroup", tx.recode_ciliophora())
    best = ab.tag_project(best, cfg.project)
    if cfg.kingdom == "phyto":
        return best.select(*EVENT, F.col("Binomial").alias("TaxonName"),
                           F.col(cfg.value).alias("Cells_L"), "ProjectNumber")
    return best.select(*EVENT, "TaxonGroup", F.col("Binomial").alias("Species"),
                       F.col(cfg.value).alias("ZAbund_m3"), "ProjectNumber")


def phyto_empty_sample_markers(samples: DataFrame, obs: DataFrame, project: int = TOW_PROJECT) -> DataFrame:
    """``No taxa`` rows: one per sample without raw rows, one per raw row with a null name."""
    rows = ab.empty_sample_rows(samples, obs, "Sample", "TaxonName", value="PAbun_m3")
    return rows.select(*EVENT, F.lit(NO_TAXA).alias("TaxonName"),
                       F.col("PAbun_m3").alias("Cells_L"), F.lit(project).cast("int").alias("ProjectNumber"))


def zoo_empty_event_markers(samples: DataFrame, obs: DataFrame, project: int = TOW_PROJECT) -> DataFrame:
    """``No taxa`` rows: one per distinct event with a sample without raw rows or a null-group row."""
    rows = ab.empty_sample_rows(samples, obs, "Sample", "TaxonGroup")
    return (rows.select(*EVENT).distinct()
            .select(*EVENT, F.lit(NO_TAXA).alias("TaxonGroup"), F.lit(NO_TAXA).alias("Species"),
                    F.lit(None).cast("double").alias("ZAbund_m3"),
                    F.lit(project).cast("int").alias("ProjectNumber")))


def phyto_station(trips: DataFrame, obs: DataFrame, log: DataFrame, zones: DataFrame) -> DataFrame:
    """Station phytoplankton abundance (``trips``: conformed station trips)."""
    samples = cut_lineage(sm.station_samples(trips, zones, "P"))
    return survey_abundance(PHYTO_STATION, samples, obs, log)


def phyto_tow(tows: DataFrame, obs: DataFrame, log: DataFrame) -> DataFrame:
    """Tow phytoplankton abundance per litre, with ``No taxa`` markers for empty samples."""
    samples = cut_lineage(sm.tow_samples(tows, "P"))
    main = survey_abundance(PHYTO_TOW, samples, obs, log)
    return main.unionByName(phyto_empty_sample_markers(samples, obs))


def zoo_station(trips: DataFrame, obs: DataFrame, log: DataFrame, zones: DataFrame) -> DataFrame:
    """Station zooplankton abundance (``trips``: conformed station trips)."""
    samples = cut_lineage(sm.station_samples(trips, zones, "Z"))
    return survey_abundance(ZOO_STATION, samples, obs, log)


def zoo_tow(tows: DataFrame, obs: DataFrame, log: DataFrame) -> DataFrame:
    """Tow zooplankton abundance, with ``No taxa`` markers for empty sampling events."""
    samples = cut_lineage(sm.tow_samples(tows, "Z"))
    main = survey_abundance(ZOO_TOW, samples, obs, log)
    return main.unionByName(zoo_empty_event_markers(samples, obs))


def refresh_station_survey(cfg: SurveyConfig, written: DataFrame, before: DataFrame, after: DataFrame, obs: DataFrame, log: DataFrame,
                           zones: DataFrame) -> DataFrame:
    """A station survey's table brought from the trips it was ``written`` with, ``before``, to the trips ``after``.

    Both trips tables are conformed. Rows depend on their own sampling event only, so those of events
    that no changed trip had or has are taken over. The others are computed anew from the trips and
    counts of these events alone. Counts without a sample have no event; their rows are always renewed,
    as trips may have been withdrawn or found. Start dates of tracked taxa depend on counts, not on trips.
    """
    changes = before.withColumn("_n", F.lit(1)).unionByName(after.withColumn("_n", F.lit(-1)))
    changed = changes.groupBy(*before.columns).agg(F.sum("_n").alias("_n")).filter("_n <> 0").drop("_n")
    events = cut_lineage(sm.station_samples(changed, zones, cfg.flag).select(*EVENT).distinct())
    there = after.join(events.select("Latitude", "Longitude").distinct(), ["Latitude", "Longitude"], "left_semi").select(*after.columns)
    samples = cut_lineage(sm.station_samples(there, zones, cfg.flag).join(events, list(EVENT), "left_semi"))
    # Counts of these samples, and those of no sample at all.
    affected = samples.select(cfg.key).distinct().withColumn("_affected", F.lit(True))
    known = sm.usable_station_trips(after, cfg.flag).select(cfg.key).distinct().join(affected, cfg.key, "left")
    known = known.select(F.col(cfg.key).alias("_key"), F.coalesce("_affected", F.lit(False)).alias("_affected"))
    part = obs.join(known, F.col(cfg.key) == F.col("_key"), "left").filter(F.coalesce("_affected", F.lit(True))).select(*obs.columns)
    renewed = survey_abundance(cfg, samples, part, log, start_dates_from_counts(cfg, obs, log))
    kept = written.filter(F.col("Latitude").isNotNull()).join(events, list(EVENT), "left_anti")
    return kept.select(*written.columns).unionByName(renewed)
