"""Jobs about where and when samples were taken: zones, clocks, trips and stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planktide.functions import clock, geo
from planktide.operators import samples as sm
from planktide.operators.ordering import nearest_known, with_previous
from planktide.operators.sinks import cut_lineage
from planktide.sources import tables as tb


def _positions(spark: SparkSession, root: str) -> DataFrame:
    st = tb.read_table(spark, root, "station_trips").select(
        F.lit("station_trips").alias("source"), F.col("trip_code").alias("sample_key"), "latitude", "longitude")
    tw = tb.read_table(spark, root, "tow_samples").select(
        F.lit("tow_samples").alias("source"), F.col("sample").alias("sample_key"), "latitude", "longitude")
    return st.unionByName(tw).filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).distinct()


def assign_time_zone(spark: SparkSession, root: str) -> DataFrame:
    """IANA zone of every station trip and tow sample position, and whether a zone box matched."""
    pts = _positions(spark, root)
    return sm.assign_time_zone(pts, tb.read_zone_boxes(spark, root), lat="latitude", lon="longitude",
                               out="tz", flag="in_box")


def points_without_zone_box(spark: SparkSession, root: str) -> DataFrame:
    """Positions no zone box covers, per source, whole-degree cell and nautical zone."""
    z = assign_time_zone(spark, root).filter(~F.col("in_box"))
    return (z.groupBy("source", geo.grid_cell("latitude").alias("lat_cell"), geo.grid_cell("longitude").alias("lon_cell"), "tz")
            .agg(F.count_distinct("sample_key").alias("n_points")).select("source", "lat_cell", "lon_cell", "n_points", "tz"))


def local_to_utc_conversion(spark: SparkSession, root: str) -> DataFrame:
    """UTC instant of each station trip's local time, marking skipped and repeated clock times."""
    trips = tb.read_table(spark, root, "station_trips").filter(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("sampledatelocal").isNotNull())
    z = sm.assign_time_zone(trips.select("trip_code", "sampledatelocal", "latitude", "longitude"),
                            tb.read_zone_boxes(spark, root), lat="latitude", lon="longitude")
    z = z.select("trip_code", "sampledatelocal", "tz").distinct()
    utc, case = clock.local_to_utc_parts("sampledatelocal", "tz")
    return z.select("trip_code", "sampledatelocal", "tz", clock.instant_from_utc_wall(utc).alias("utc"),
                    case.alias("clock_case"))


def earlier_counts(seen: DataFrame, group: list[str], at: str, kind: str) -> DataFrame:
    """``n``, how often each ``kind`` of a group occurs in it before each of the group's values of ``at``."""
    counts = seen.groupBy(*group, at, kind).count()
    grid = counts.select(*group, at).distinct().join(counts.select(*group, kind).distinct(), group)
    before = Window.partitionBy(*group, kind).orderBy(at).rowsBetween(Window.unboundedPreceding, -1)
    return grid.join(counts, [*group, at, kind], "left").select(
        *group, at, kind, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("n"))


def station_zone_changes(spark: SparkSession, root: str) -> DataFrame:
    """Station visits in another time zone than most earlier visits to the station, to catch wrong coordinates.

    Visits come from the station trips and all later deliveries, withdrawn ones too. Earlier visits are
    counted by day first and then within the visit's day, so a station with very many visits is
    spread over many tasks.
    """
    visit = ["stationcode", "trip_code", "sampledatelocal", "latitude", "longitude"]
    visits = tb.read_table(spark, root, "station_trips").select(*visit).unionByName(
        tb.read_table(spark, root, "station_trip_updates").select(*visit))
    visits = visits.dropna(subset=[c for c in visit if c != "trip_code"]).distinct()
    placed = cut_lineage(sm.assign_time_zone(visits, tb.read_table(spark, root, "zone_boxes_fine"), lat="latitude", lon="longitude")
                         .withColumn("day", F.to_date("sampledatelocal")))
    times = placed.select("stationcode", "day", "sampledatelocal").distinct()
    before = times.join(earlier_counts(placed, ["stationcode"], "day", "tz"), ["stationcode", "day"]).unionByName(
        earlier_counts(placed, ["stationcode", "day"], "sampledatelocal", "tz"))
    totals = before.groupBy("stationcode", "sampledatelocal", "tz").agg(F.sum("n").alias("n")).filter("n > 0")
    usual = totals.groupBy("stationcode", "sampledatelocal").agg(F.min_by("tz", F.struct(-F.col("n"), "tz")).alias("usual_tz"))
    return placed.join(usual, ["stationcode", "sampledatelocal"]).filter("tz <> usual_tz").select(*visit, "tz", "usual_tz")


def tow_sample_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Tow samples renamed, with UTC year, month, day and time of day."""
    return sm.tow_samples(tb.read_tow_samples(spark, root))


def tow_trip_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per tow trip: samples, time span, bounding box and sample kinds."""
    t = tb.read_table(spark, root, "tow_samples")
    st = F.coalesce(F.col("sampletype"), F.lit(""))
    return t.groupBy("trip_code").agg(
        F.count(F.lit(1)).alias("n_samples"), F.min("sampledateutc").alias("first_utc"),
        F.max("sampledateutc").alias("last_utc"), F.min("latitude").alias("lat_min"),
        F.max("latitude").alias("lat_max"), F.min("longitude").alias("lon_min"),
        F.max("longitude").alias("lon_max"),
        F.count(F.when(st.contains("P"), 1)).alias("n_phyto"), F.count(F.when(st.contains("Z"), 1)).alias("n_zoo"))


def tow_event_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Tow sampling events (place and time) shared by two or more samples."""
    t = tb.read_table(spark, root, "tow_samples")
    g = t.groupBy(F.col("latitude").alias("Latitude"), F.col("longitude").alias("Longitude"),
                  F.col("sampledateutc").alias("SampleDateUTC"))
    return (g.agg(F.count(F.lit(1)).alias("n_samples"), F.count_distinct("trip_code").alias("n_trips"))
            .filter(F.col("n_samples") >= 2))


def station_sampling_effort(spark: SparkSession, root: str) -> DataFrame:
    """Distinct trips per station and local year, in all and by sample kind."""
    t = tb.read_table(spark, root, "station_trips").filter(F.col("sampledatelocal").isNotNull())
    st = F.coalesce(F.col("sampletype"), F.lit(""))
    per_trip = t.groupBy("stationcode", F.year("sampledatelocal").alias("year"), "trip_code").agg(
        F.max(st.contains("P").cast("int")).alias("_p"), F.max(st.contains("Z").cast("int")).alias("_z"))
    return per_trip.groupBy("stationcode", "year").agg(
        F.count(F.lit(1)).alias("n_trips"), F.sum("_p").cast("long").alias("n_phyto"),
        F.sum("_z").cast("long").alias("n_zoo"))


def station_biomass_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Mean zooplankton biomass per station and local month, over distinct trip rows."""
    t = tb.read_table(spark, root, "station_trips").distinct().filter(
        F.col("sampledatelocal").isNotNull() & F.col("biomass_mgm3").isNotNull())
    return t.groupBy("stationcode", F.year("sampledatelocal").alias("year"),
                     F.month("sampledatelocal").alias("month")).agg(
        F.count(F.lit(1)).alias("n_trips"), F.avg("biomass_mgm3").alias("mean_biomass"))


def station_revisit_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Days between consecutive visits to each station (the first visit has none)."""
    t = (tb.read_table(spark, root, "station_trips").filter(F.col("sampledatelocal").isNotNull())
         .select("stationcode", "trip_code", "sampledatelocal").distinct())
    p = with_previous(t, ["stationcode"], ["sampledatelocal", "trip_code"], ["trip_code", "sampledatelocal"])
    gap = (clock.wall_micros("sampledatelocal") - clock.wall_micros("prev_sampledatelocal")) / 86_400_000_000
    return p.select("stationcode", "trip_code", "sampledatelocal", F.col("prev_trip_code").alias("prev_trip"),
                    gap.cast("double").alias("gap_days"))


def tow_segment_distances(spark: SparkSession, root: str) -> DataFrame:
    """Great-circle distance and minutes from each tow sample to the previous one of its trip."""
    t = (tb.read_table(spark, root, "tow_samples")
         .filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("sampledateutc").isNotNull())
         .select("sample", "trip_code", "latitude", "longitude", "sampledateutc"))
    # A tow takes a few dozen samples however many tows there are, so a window per trip stays small.
    trip = Window.partitionBy("trip_code").orderBy("sampledateutc", "sample")
    p = t.select("*", *[F.lag(c).over(trip).alias(f"prev_{c}") for c in ("sample", "latitude", "longitude", "sampledateutc")])
    km = geo.haversine_km("prev_latitude", "prev_longitude", "latitude", "longitude")
    minutes = (F.unix_micros("sampledateutc") - F.unix_micros("prev_sampledateutc")) / 60_000_000
    return p.select("sample", "trip_code", F.col("prev_sample"), km.alias("km"), minutes.cast("double").alias("minutes"))


def interpolate_tows(samples: DataFrame) -> DataFrame:
    """Tow samples with missing coordinates and times filled from the nearest segments on both sides.

    ``samples`` has the columns of the tow samples and segment_no. Each value is interpolated on its own
    along the segment numbers, between measured values only; nothing is extended beyond a tow's ends.
    """
    known = samples.withColumn("micros", F.unix_micros("sampledateutc"))
    near = nearest_known(known, "trip_code", "segment_no", "sample", {"latitude": "lat", "longitude": "lon", "micros": "time"})

    def sides(p: str):
        """Values below and above, the distance to the lower one and that between both."""
        below, above = F.col(f"{p}_below"), F.col(f"{p}_above")
        return below["value"], above["value"], F.col("segment_no") - below["at"], above["at"] - below["at"]

    def between(column: str, p: str):
        low, high, at, span = sides(p)
        return F.coalesce(F.col(column), low + (high - low) * at / span)

    # Whole numbers throughout: the exact time is a fraction of microseconds, and rounding it could pass a full second.
    low, high, at, span = (v.cast("decimal(20,0)") for v in sides("time"))
    exact, second = low * span + (high - low) * at, span * F.lit(1_000_000).cast("decimal(7,0)")
    seconds = ((exact - F.pmod(exact, second)) / second).cast("long")
    return near.select(
        "sample", "trip_code", "segment_no", between("latitude", "lat").alias("Latitude"), between("longitude", "lon").alias("Longitude"),
        F.coalesce("sampledateutc", F.timestamp_seconds(seconds)).alias("SampleDateUTC"),
        ((F.col("latitude").isNull() & between("latitude", "lat").isNotNull()) | (F.col("longitude").isNull() & between("longitude", "lon").isNotNull())).alias("position_filled"),
        (F.col("micros").isNull() & seconds.isNotNull()).alias("time_filled"))


def fill_tow_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Tow samples with missing positions and times filled from neighbouring segments, so that they can be mapped."""
    return interpolate_tows(tb.read_table(spark, root, "tow_samples").join(tb.read_table(spark, root, "tow_segments"), "sample", "left"))
