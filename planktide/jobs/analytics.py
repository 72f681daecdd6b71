"""Analyses over the harmonised long tables of both kingdoms.

Every job here starts from ``abundance_long``: the rows of the combined phytoplankton
and zooplankton tables with kingdom, ProjectNumber, event (Latitude, Longitude,
SampleDateUTC), taxon and value. Only values > 0 are counts; 0 is a recorded zero,
-999 means "not yet counted" and other negatives are added sentinels. Results are
always per ProjectNumber, since abundances are not comparable across surveys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planktide.functions import clock, geo
from planktide.jobs import quality
from planktide.jobs import surveys as sj
from planktide.operators import abundance as ab
from planktide.operators.grouping import gather
from planktide.operators.sinks import cut_lineage
from planktide.plans import combined
from planktide.plans.cooccurrence import cooccurrence_counts
from planktide.plans.surveys import EVENT, NO_TAXA, STATION_PROJECT, TOW_PROJECT
from planktide.operators import samples as sm
from planktide.sources import tables as tb

SURVEY = ("kingdom", "ProjectNumber")


def abundance_long(spark: SparkSession, root: str) -> DataFrame:
    """Rows of both combined tables in one long form (kingdom, survey, event, taxon, value)."""
    return combined.abundance_long(sj.phyto_all_frame(spark, root), sj.zoo_all_frame(spark, root))


def _utc(c="SampleDateUTC"):
    return clock.utc_wall(c)


def taxon_occurrence_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Per survey, taxon and UTC year: distinct events with a count, and the counted total."""
    long = abundance_long(spark, root)
    c = combined.counted(long).filter(
        F.col("SampleDateUTC").isNotNull() & ~F.coalesce(F.col("taxon") == NO_TAXA, F.lit(False)))
    per_event = gather(c, EVENT, size=long.count()).groupBy(*SURVEY, "taxon", F.year(_utc()).alias("year"), *EVENT).agg(F.sum("value").alias("_v"))
    return per_event.groupBy(*SURVEY, "taxon", "year").agg(
        F.count(F.lit(1)).alias("n_events"), F.sum("_v").alias("total"))


def monthly_mean_abundance(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal profile: counted rows and their mean per survey, taxon and UTC month."""
    c = combined.counted(abundance_long(spark, root)).filter(F.col("SampleDateUTC").isNotNull())
    return c.groupBy(*SURVEY, "taxon", F.month(_utc()).alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("value").alias("mean_value"))


def sentinel_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per survey and taxon: counted, zero, not-yet-counted, other negative and null rows."""
    v = F.col("value")
    return abundance_long(spark, root).groupBy(*SURVEY, "taxon").agg(
        F.count(F.when(v > 0, 1)).alias("n_counted"), F.count(F.when(v == 0, 1)).alias("n_zero"),
        F.count(F.when(v == -999, 1)).alias("n_not_counted"),
        F.count(F.when((v < 0) & (v != -999), 1)).alias("n_other_negative"),
        F.count(F.when(v.isNull(), 1)).alias("n_null"))


def first_detection_per_taxon(spark: SparkSession, root: str) -> DataFrame:
    """First and last counted time of each taxon per survey, and where it was first seen.

    The times come first, since a task keeps just two numbers a taxon for them. For the smallest
    place it would sort all its counts, so only those at a taxon's first time are compared by place.
    """
    c = combined.counted(abundance_long(spark, root)).filter(F.col("SampleDateUTC").isNotNull())
    keys = [*SURVEY, "taxon"]
    # Written, so that Spark knows how few they are and sends them to the counts.
    times = cut_lineage(c.groupBy(*keys).agg(F.min("SampleDateUTC").alias("first_utc"), F.max("SampleDateUTC").alias("last_utc")))
    t = times.withColumnsRenamed({k: f"_t_{k}" for k in keys})
    at_first = c.join(t, [c["SampleDateUTC"] == t["first_utc"], *[c[k].eqNullSafe(t[f"_t_{k}"]) for k in keys]])
    place = F.min(F.struct(F.col("Latitude").isNull().alias("n1"), F.col("Latitude").alias("lat"),
                           F.col("Longitude").isNull().alias("n2"), F.col("Longitude").alias("lon")))
    g = at_first.groupBy(*keys, "first_utc", "last_utc").agg(place.alias("_p"))
    return g.select(*keys, "first_utc", "last_utc", F.col("_p.lat").alias("first_lat"), F.col("_p.lon").alias("first_lon"))


def _real_taxon():
    return F.col("taxon").isNotNull() & (F.col("taxon") != NO_TAXA)


def grid_cell_richness(spark: SparkSession, root: str) -> DataFrame:
    """Distinct counted taxa and sampling events per survey and whole-degree cell."""
    L = abundance_long(spark, root).filter(F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull())
    cell = {"lat_cell": geo.grid_cell("Latitude"), "lon_cell": geo.grid_cell("Longitude")}
    # Events and taxa are told apart on their own, so no row is doubled and most rows give only their event.
    events = L.select(*SURVEY, *EVENT).distinct().withColumns(cell).groupBy(*SURVEY, *cell).agg(F.count("*").alias("n_events"), F.lit(0).cast("long").alias("n_taxa"))
    taxa = combined.counted(L).filter(_real_taxon()).withColumns(cell).select(*SURVEY, *cell, "taxon").distinct().groupBy(*SURVEY, *cell).agg(
        F.lit(0).cast("long").alias("n_events"), F.count("*").alias("n_taxa"))
    return events.unionByName(taxa).groupBy(*SURVEY, *cell).agg(F.sum("n_events").alias("n_events"), F.sum("n_taxa").alias("n_taxa"))


def top_taxa_per_survey(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` taxa with the highest counted total in each survey (ties by name)."""
    c = combined.counted(abundance_long(spark, root)).filter(_real_taxon())
    tot = c.groupBy(*SURVEY, "taxon").agg(F.sum("value").alias("total"))
    w = Window.partitionBy(*SURVEY).orderBy(F.col("total").desc(), F.col("taxon").asc())
    return (tot.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select(*SURVEY, "rank", "taxon", "total"))


def abundance_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of counted values per survey (n exact)."""
    c = combined.counted(abundance_long(spark, root))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], 10_000)
    g = c.groupBy(*SURVEY).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select(*SURVEY, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))


def approx_distinct_taxa_per_cell(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct counted taxa per survey and five-degree cell (row counts exact)."""
    c = combined.counted(abundance_long(spark, root)).filter(
        F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull())
    return c.groupBy(*SURVEY, geo.grid_cell("Latitude", 5).alias("lat_cell"),
                     geo.grid_cell("Longitude", 5).alias("lon_cell")).agg(
        F.approx_count_distinct("taxon", 0.01).alias("n_taxa_approx"), F.count(F.lit(1)).alias("n_rows"))


def shannon_diversity_per_event(spark: SparkSession, root: str) -> DataFrame:
    """Richness and Shannon diversity of counted taxa at each sampling event of each survey."""
    long = abundance_long(spark, root)
    c = combined.counted(long).filter(F.col("SampleDateUTC").isNotNull())
    per_taxon = gather(c, EVENT, size=long.count()).groupBy(*SURVEY, *EVENT, "taxon").agg(F.sum("value").alias("v"))
    # An event holds at most one value per taxon, so its list is bounded by the taxonomy.
    # -sum p ln p is summed term by term: the shortcut ln T - (sum v ln v) / T cancels
    # badly and leaves rounding noise where the diversity is (near) zero.
    g = per_taxon.groupBy(*SURVEY, *EVENT).agg(
        F.count(F.lit(1)).alias("richness"), F.sum("v").alias("total"), F.collect_list("v").alias("_vs"))
    total = F.col("total")
    shannon = F.aggregate("_vs", F.lit(0.0), lambda acc, v: acc - (v / total) * F.log(v / total))
    return g.select(*SURVEY, *EVENT, "richness", shannon.alias("shannon"), "total")


def taxon_cooccurrence_counts(spark: SparkSession, root: str, min_events: int = 20) -> DataFrame:
    """Pairs of tow zooplankton taxa counted together at at least ``min_events`` events."""
    z = sj.zoo_tow_frame(spark, root)
    hits = z.filter((F.col("ZAbund_m3") > 0) & (F.col("Species") != NO_TAXA)
                    & F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull()
                    & F.col("SampleDateUTC").isNotNull())
    return cooccurrence_counts(hits, list(EVENT), "Species", min_events)


def zoo_tow_presence_absence(spark: SparkSession, root: str) -> DataFrame:
    """For every tow event and every taxon the tow survey records: present, absent or not counted.

    The grid of events by taxa is the result itself, so it is never shuffled: each event
    first gets a map of the states observed there (at most one entry per taxon), and
    the grid is expanded from the events in place and read against that map.
    """
    z = sj.zoo_tow_frame(spark, root)
    real = F.col("Species").isNotNull() & (F.col("Species") != NO_TAXA)
    has_event = F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull() & F.col("SampleDateUTC").isNotNull()
    code = F.when(F.col("ZAbund_m3") > 0, 2).when(F.col("ZAbund_m3") < 0, 1).otherwise(0)
    states = gather(z.filter(has_event), EVENT, size=z.count()).groupBy(*EVENT, F.when(real, F.col("Species")).alias("Species")).agg(F.max(code).alias("_s"))
    observed = F.when(F.col("Species").isNotNull(), F.struct("Species", "_s"))
    events = states.groupBy(*EVENT).agg(F.map_from_entries(F.collect_list(observed)).alias("_states"))
    taxa = z.filter(real).select("Species").distinct()
    grid = ab.pair_with_all(events, taxa)
    s_ = F.coalesce(F.element_at("_states", F.col("Species")), F.lit(0))
    state = F.when(s_ == 2, "present").when(s_ == 1, "not_counted").otherwise("absent")
    return grid.select(*EVENT, "Species", state.alias("state"))


def survey_taxon_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Taxa counted by two or more surveys, with the sorted list of those surveys."""
    c = combined.counted(abundance_long(spark, root)).filter(_real_taxon())
    g = c.groupBy("kingdom", "taxon").agg(F.sort_array(F.collect_set("ProjectNumber")).alias("projects"))
    return (g.select("kingdom", "taxon", F.size("projects").alias("n_projects"), "projects")
            .filter(F.col("n_projects") >= 2))


def annual_trend_per_taxon(spark: SparkSession, root: str, min_years: int = 3) -> DataFrame:
    """Least-squares trend of the yearly mean log10 abundance per survey and taxon."""
    c = combined.counted(abundance_long(spark, root)).filter(F.col("SampleDateUTC").isNotNull())
    yearly = c.groupBy(*SURVEY, "taxon", F.year(_utc()).alias("year")).agg(F.avg(F.log10("value")).alias("y"))
    x = F.col("year").cast("double")
    g = yearly.groupBy(*SURVEY, "taxon").agg(
        F.count(F.lit(1)).alias("n_years"), F.regr_slope("y", x).alias("slope"),
        F.regr_intercept("y", x).alias("intercept"))
    return g.filter(F.col("n_years") >= min_years)


def plankton_region_clusters(spark: SparkSession, root: str, k: int = 6, seed: int = 7) -> DataFrame:
    """Whole-degree cells grouped into ``k`` regions by the similarity of their counted taxa.

    Each cell is described by which taxa (per kingdom and survey) were counted there;
    the presence vectors are L2-normalised, so k-means on them groups cells by cosine
    similarity of their plankton lists.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import CountVectorizer, Normalizer

    c = combined.counted(abundance_long(spark, root)).filter(
        _real_taxon() & F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull())
    token = F.concat_ws("|", "kingdom", F.col("ProjectNumber").cast("string"), "taxon")
    cells = c.groupBy(geo.grid_cell("Latitude").alias("lat_cell"), geo.grid_cell("Longitude").alias("lon_cell")).agg(
        F.collect_set(token).alias("taxa"))
    # The fits pass over the cells several times; keep the survey pipelines out of each pass.
    cells = cut_lineage(cells)
    # The vectoriser keeps a limited number of terms unless told how many there are.
    terms = cells.select(F.explode("taxa")).distinct().count()
    vec = CountVectorizer(inputCol="taxa", outputCol="counts", binary=True, vocabSize=max(1, terms)).fit(cells).transform(cells)
    vec = Normalizer(inputCol="counts", outputCol="features", p=2.0).transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="region").fit(vec)
    return model.transform(vec).select("lat_cell", "lon_cell", F.col("region").cast("int"),
                                       F.size("taxa").alias("n_taxa"))


def taxon_discovery_curve(spark: SparkSession, root: str) -> DataFrame:
    """Per survey and UTC year: taxa counted for the first time, and distinct taxa counted so far.

    One row per survey and year with a counted row. The curve flattens once a survey's
    taxon list is complete; a late jump marks a change in how the survey identifies taxa.
    """
    c = combined.counted(abundance_long(spark, root)).filter(F.col("SampleDateUTC").isNotNull())
    c = c.withColumn("year", F.year(_utc()))
    years = c.select(*SURVEY, "year").distinct()
    firsts = (c.filter(_real_taxon()).groupBy(*SURVEY, "taxon").agg(F.min("year").alias("year"))
              .groupBy(*SURVEY, "year").agg(F.count(F.lit(1)).alias("n_new_taxa")))
    j = _null_safe_join(years, firsts, [*SURVEY, "year"])
    # One row per survey and year: the window holds a survey's years, never its rows.
    w = Window.partitionBy(*SURVEY).orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    new = F.coalesce(F.col("n_new_taxa"), F.lit(0)).cast("long")
    return j.select(*SURVEY, "year", new.alias("n_new_taxa"), F.sum(new).over(w).cast("long").alias("n_taxa_to_date"))


def sentinel_share_per_event(spark: SparkSession, root: str) -> DataFrame:
    """Per survey and sampling event: taxon rows, rows not yet counted, and their share.

    Covers every event of the station and tow surveys, whose rows can carry sentinels;
    'No taxa' markers are left out. A high share marks an event sampled before most of its
    survey's taxon splits were counted, and 0 one where all of them were.
    """
    L = abundance_long(spark, root).filter(_real_taxon() & F.col("ProjectNumber").isin(STATION_PROJECT, TOW_PROJECT))
    g = L.groupBy(*SURVEY, *EVENT).agg(F.count(F.lit(1)).alias("n_rows"),
                                        F.count(F.when(F.col("value") < 0, 1)).alias("n_not_counted"))
    return g.select(*SURVEY, *EVENT, "n_rows", "n_not_counted",
                    (F.col("n_not_counted") / F.col("n_rows")).alias("share"))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on ``keys`` where null matches null; the result keeps the left key columns."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond, "left").drop(*[f"_r_{k}" for k in keys])


def unsplit_taxon_series(spark: SparkSession, root: str) -> DataFrame:
    """Counts with split-out taxa merged back into the taxon they came from, comparable over all years.

    Counts are dealt twice: by sample, to be totalled and to meet their samples, and by event.
    """
    stations = sj.station_samples_phyto(spark, root).withColumn("survey", F.lit("station_phyto")).unionByName(
        sj.station_samples_zoo(spark, root).withColumn("survey", F.lit("station_zoo"))).select("survey", F.col("BGCcode").alias("sample_key"), *EVENT)
    tows = sm.tow_samples(tb.read_tow_samples(spark, root))
    for survey, flag in (("tow_phyto", "P"), ("tow_zoo", "Z")):
        stations = stations.unionByName(sm.filter_sample_type(tows, flag).select(F.lit(survey).alias("survey"), F.col("Sample").alias("sample_key"), *EVENT))
    # Written first, so that Spark knows how few they are and sends them to the counts.
    roots = cut_lineage(quality.taxon_parent_chain(spark, root).filter(~F.col("cyclic")).select("survey", F.col("taxon_name").alias("TaxonName"), "root_name"))
    counts = quality.raw_counts_frame(spark, root).filter("TaxonName is not null and sample_key is not null").select("survey", "sample_key", "TaxonName", "abundance")
    size, sample = counts.count(), ["survey", "sample_key"]
    samples = gather(stations.dropna(), sample, size=size).distinct()
    totals = gather(counts, sample, size=size).groupBy(*sample, "TaxonName").agg(F.sum("abundance").alias("abundance"))
    placed = totals.join(samples, sample).select("survey", *EVENT, "TaxonName", "abundance")
    names = gather(placed, ["survey", *EVENT], size=size).groupBy("survey", *EVENT, "TaxonName").agg(F.sum("abundance").alias("abundance"))
    merged = names.join(roots, ["survey", "TaxonName"], "left").withColumn("taxon", F.coalesce("root_name", "TaxonName"))
    return merged.groupBy("survey", *EVENT, "taxon").agg(
        F.coalesce(F.sum("abundance"), F.lit(0.0)).alias("abundance"), F.count("*").alias("n_names"))
