"""Sample preparation: sample-kind and project filters, zone lookup and UTC times."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planktide.functions import clock

# Station projects whose trips the station survey jobs use.
STATION_PROJECTS = ("NRS", "NRS Ichthyoplankton", "NWS", "IIOE")
# Most zone boxes, counted once for each cell they touch, that are sent whole to every task.
MAX_BROADCAST_BOXES = 500_000
# Points of a whole-degree cell that are looked up together if there are more boxes than that.
POINTS_TOGETHER = 100_000


def filter_sample_type(df: DataFrame, flag: str, column: str = "SAMPLETYPE") -> DataFrame:
    """Keep samples whose sample-kind letters contain ``flag``; a null kind is dropped."""
    return df.filter(F.col(column).contains(flag))


def filter_projects(df: DataFrame, names: Iterable[str] = STATION_PROJECTS,
                    column: str = "ProjectName") -> DataFrame:
    """Keep rows whose project is exactly one of ``names``."""
    return df.filter(F.col(column).isin(list(names)))


def require_values(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``."""
    return df.dropna(subset=list(columns))


def zone_cells(zones: DataFrame) -> DataFrame:
    """Zone boxes exploded onto the whole-degree cells they touch.

    A point only needs to be compared with the boxes touching its own cell, which
    turns the range lookup into an equi-join on (cell latitude, cell longitude) plus
    an exact bounds check. Repeated boxes are removed first so no point fans out.
    """
    z = zones.select("lat_min", "lat_max", "lon_min", "lon_max", "tz").dropDuplicates()
    lat_cells = F.sequence(F.floor("lat_min").cast("int"), (F.ceil("lat_max") - 1).cast("int"))
    lon_cells = F.sequence(F.floor("lon_min").cast("int"), (F.ceil("lon_max") - 1).cast("int"))
    return (z.filter((F.col("lat_max") > F.col("lat_min")) & (F.col("lon_max") > F.col("lon_min")))
            .withColumn("_zlat", F.explode(lat_cells))
            .withColumn("_zlon", F.explode(lon_cells)))


def spread_crowded_cells(points: DataFrame, boxes: DataFrame, together: int = POINTS_TOGETHER) -> tuple[DataFrame, DataFrame]:
    """Both sides of the zone lookup with ``_part``, so that no cell with very many points lands in one task.

    Cells are cut into parts by their number of points, and their boxes are copied to each part. Only
    cells with more than ``together`` points are listed, and there are at most 64,800 cells on Earth, so
    that list fits in every task.
    """
    crowded = points.groupBy("_plat", "_plon").agg(F.ceil(F.count("*") / together).cast("int").alias("_parts")).filter("_parts > 1")
    parts = F.coalesce("_parts", F.lit(1))
    spread = points.join(F.broadcast(crowded), ["_plat", "_plon"], "left").withColumn("_part", F.pmod(F.xxhash64(*points.columns), parts).cast("int"))
    copied = boxes.join(F.broadcast(crowded.toDF("_zlat", "_zlon", "_parts")), ["_zlat", "_zlon"], "left").withColumn(
        "_box_part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return spread.drop("_parts"), copied.drop("_parts")


def assign_time_zone(df: DataFrame, zones: DataFrame, lat: str = "Latitude", lon: str = "Longitude", out: str = "tz",
                     flag: str | None = None, max_broadcast: int = MAX_BROADCAST_BOXES, together: int = POINTS_TOGETHER) -> DataFrame:
    """Add the IANA zone of each row's position.

    The zone is the one of the box with lat_min <= lat < lat_max and
    lon_min <= lon < lon_max; where no box covers the point it is the nautical zone
    of the longitude. ``flag`` names an optional boolean column telling whether a
    box matched. Rows are never dropped or repeated (boxes must not overlap).

    The boxes are counted first. Up to ``max_broadcast`` they go to every task and the points stay where
    they are; beyond it both are shuffled by cell, crowded cells in parts of about ``together`` points.
    """
    cells = zone_cells(zones).select("_zlat", "_zlon", "lat_min", "lat_max", "lon_min", "lon_max",
                                     F.col("tz").alias("_ztz"))
    pts = df.withColumn("_plat", F.floor(F.col(lat)).cast("int")).withColumn("_plon", F.floor(F.col(lon)).cast("int"))
    if cells.count() <= max_broadcast:
        cells, same_part = F.broadcast(cells), F.lit(True)
    else:
        pts, cells = spread_crowded_cells(pts, cells, together)
        same_part = pts["_part"] == cells["_box_part"]
    cond = (same_part & (pts["_plat"] == cells["_zlat"]) & (pts["_plon"] == cells["_zlon"])
            & (pts[lat] >= cells["lat_min"]) & (pts[lat] < cells["lat_max"])
            & (pts[lon] >= cells["lon_min"]) & (pts[lon] < cells["lon_max"]))
    j = pts.join(cells, cond, "left")
    j = j.withColumn(out, F.coalesce(F.col("_ztz"), clock.nautical_zone(F.col(lon))))
    if flag:
        j = j.withColumn(flag, F.col("_ztz").isNotNull())
    extra = [out] + ([flag] if flag else [])
    return j.select(*[F.col(c) for c in df.columns if c not in extra], *extra)


def usable_station_trips(trips: DataFrame, flag: str) -> DataFrame:
    """Trips of the station projects that carry ``flag`` samples and have coordinates and a local time."""
    s = filter_projects(filter_sample_type(trips, flag))
    return require_values(s, ["Latitude", "Longitude", "SampleDateLocal"])


def station_samples(trips: DataFrame, zones: DataFrame, flag: str) -> DataFrame:
    """Station trips carrying ``flag`` samples, with local date parts, zone and UTC time.

    ``trips`` uses the shared names (see ``conform_station_trips``). Trips must
    belong to a station project and have coordinates and a local time.
    """
    s = usable_station_trips(trips, flag).withColumns(clock.date_parts("SampleDateLocal"))
    s = assign_time_zone(s, zones)
    return s.withColumn("SampleDateUTC", clock.local_to_utc("SampleDateLocal", "tz"))


def tow_samples(samples: DataFrame, flag: str | None = None) -> DataFrame:
    """Tow samples (carrying ``flag`` when given) with UTC date parts and time of day."""
    s = samples if flag is None else filter_sample_type(samples, flag)
    return s.withColumns(clock.date_parts(clock.utc_wall("SampleDateUTC")))
