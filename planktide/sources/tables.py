"""Declared schemas of the raw survey tables and typed, conformed readers.

Each raw table is read with its declared schema (no inference), so a file whose
types drift fails loudly instead of silently changing a column's meaning. The
``conform_*`` functions trim text, turn empty text into null and rename columns
to the shared vocabulary used by every survey job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from planktide.functions.text import clean_text
from planktide.sources.csv import read_survey_csv

#: Session settings: ``csv`` reads ``<table>.csv`` instead of ``<table>.parquet``; ``true`` lets quoted fields hold line breaks.
INPUT_FORMAT = "planktide.input.format"
INPUT_LINE_BREAKS = "planktide.input.lineBreaks"
#: Session settings ``planktide.input.table.<name>``: a Parquet table to read in place of one raw table.
INPUT_TABLE = "planktide.input.table."

S, D, TS, NTZ, DT, I = (T.StringType(), T.DoubleType(), T.TimestampType(),
                        T.TimestampNTZType(), T.DateType(), T.IntegerType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_TAXON = (("taxon_name", S), ("taxon_group", S), ("genus", S), ("species", S))

SCHEMAS: dict[str, T.StructType] = {
    "station_trips": _schema(("trip_code", S), ("sampletype", S), ("projectname", S),
                             ("stationname", S), ("stationcode", S), ("latitude", D),
                             ("longitude", D), ("sampledatelocal", NTZ), ("biomass_mgm3", D)),
    "tow_samples": _schema(("sample", S), ("trip_code", S), ("sampletype", S),
                           ("latitude", D), ("longitude", D), ("sampledateutc", TS)),
    "station_phyto_counts": _schema(("trip_code", S), *_TAXON, ("cell_l", D), ("biovolume_um3l", D)),
    "tow_phyto_counts": _schema(("sample", S), *_TAXON, ("phyto_abundance_m3", D), ("biovol_um3m3", D)),
    "station_zoo_counts": _schema(("trip_code", S), *_TAXON, ("zoop_abundance_m3", D), ("copepod", S)),
    "tow_zoo_counts": _schema(("sample", S), *_TAXON, ("zoop_abundance_m3", D), ("copepod", S)),
    "taxon_changelog": _schema(("survey", S), ("taxon_name", S), ("startdate", DT), ("parent_name", S)),
    "daily_phyto_flat": _schema(("latitude", S), ("longitude", S), ("sample_date", TS),
                                ("taxon_name", S), ("abundance", D)),
    "phyto_flat": _schema(("latitude", D), ("longitude", D), ("sample_time_utc", TS),
                          ("taxon_name", S), ("cells_l", D), ("project_id", I)),
    "zoo_flat": _schema(("latitude", D), ("longitude", D), ("sample_time_utc", TS), ("taxon_name", S),
                        ("functional_group", S), ("abundance_m3", D), ("projectnumber", I)),
    "station_trip_updates": _schema(
        ("update_id", T.LongType()), ("delivered_utc", TS), ("withdrawn", T.BooleanType()), ("trip_code", S), ("sampletype", S),
        ("projectname", S), ("stationname", S), ("stationcode", S), ("latitude", D), ("longitude", D), ("sampledatelocal", NTZ),
        ("biomass_mgm3", D)),
    "phyto_csv_exports": _schema(("file_name", S), ("content", S)),
    "ocean_grid": _schema(("month", DT), ("latitude", D), ("longitude", D), ("sst_c", D), ("salinity_psu", D), ("chl_mgm3", D)),
    "tow_segments": _schema(("sample", S), ("segment_no", I)),
    "zone_boxes": _schema(("lat_min", D), ("lat_max", D), ("lon_min", D), ("lon_max", D), ("tz", S)),
    "zone_boxes_fine": _schema(("lat_min", D), ("lat_max", D), ("lon_min", D), ("lon_max", D), ("tz", S)),
}

# The four count tables: survey name, table, sample-key column and abundance column.
COUNT_TABLES: dict[str, tuple[str, str, str]] = {
    "station_phyto": ("station_phyto_counts", "trip_code", "cell_l"),
    "tow_phyto": ("tow_phyto_counts", "sample", "phyto_abundance_m3"),
    "station_zoo": ("station_zoo_counts", "trip_code", "zoop_abundance_m3"),
    "tow_zoo": ("tow_zoo_counts", "sample", "zoop_abundance_m3"),
}
SURVEYS = tuple(COUNT_TABLES)


def input_format(spark: SparkSession) -> str:
    """How the raw tables are stored: ``parquet``, or ``csv`` if the session says so."""
    return spark.conf.get(INPUT_FORMAT, "parquet")


def table_path(root: str, name: str, kind: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{kind}"


def table_source(spark: SparkSession, root: str, name: str) -> str:
    """Where a raw table is read from: the table the session names for it, else its own file below ``root``."""
    return spark.conf.get(INPUT_TABLE + name, None) or table_path(root, name, input_format(spark))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table from ``root`` with its declared schema, or the table that the session names instead.

    From CSV, columns are found by header name in any letter case, and fields that do not fit their type are null.
    """
    path = table_source(spark, root, name)
    if input_format(spark) == "csv" and not spark.conf.get(INPUT_TABLE + name, None):
        types = {f.name: f.dataType for f in SCHEMAS[name]}
        rows = read_survey_csv(spark, path, types, spark.conf.get(INPUT_LINE_BREAKS, "false") == "true")
        return rows.select(*[F.col(c).alias(c) for c in types])
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim every string column at both ends and turn empty text into null."""
    return df.select(*[clean_text(f.name).alias(f.name) if isinstance(f.dataType, T.StringType)
                       else F.col(f.name) for f in df.schema.fields])


def conform_station_trips(raw: DataFrame) -> DataFrame:
    """Station trips with text cleaned and the shared column names."""
    t = trim_strings(raw)
    return t.select(
        F.col("trip_code").alias("BGCcode"), F.col("sampletype").alias("SAMPLETYPE"),
        F.col("projectname").alias("ProjectName"), F.col("stationname").alias("Station"),
        F.col("stationcode").alias("StationCode"), F.col("latitude").alias("Latitude"),
        F.col("longitude").alias("Longitude"), F.col("sampledatelocal").alias("SampleDateLocal"),
        F.col("biomass_mgm3").alias("Biomass_mgm3"))


def conform_tow_samples(raw: DataFrame) -> DataFrame:
    """Tow samples with text cleaned and the shared column names."""
    t = trim_strings(raw)
    return t.select(
        F.col("sample").alias("Sample"), F.col("trip_code").alias("BGCcode"),
        F.col("sampletype").alias("SAMPLETYPE"), F.col("latitude").alias("Latitude"),
        F.col("longitude").alias("Longitude"), F.col("sampledateutc").alias("SampleDateUTC"))


_COUNT_NAMES = {
    "station_phyto": ("BGCcode", "Cells_L"),
    "tow_phyto": ("Sample", "PAbun_m3"),
    "station_zoo": ("BGCcode", "ZAbund_m3"),
    "tow_zoo": ("Sample", "ZAbund_m3"),
}


def conform_counts(raw: DataFrame, survey: str) -> DataFrame:
    """Raw counts of one survey: key, TaxonName, TaxonGroup, Genus, Species, value.

    The key column is ``BGCcode`` for stations and ``Sample`` for tows; the value
    column keeps the survey's own unit (``Cells_L``, ``PAbun_m3`` or ``ZAbund_m3``).
    Zooplankton tables also carry ``Copepod``.
    """
    _, key_src, value_src = COUNT_TABLES[survey]
    key, value = _COUNT_NAMES[survey]
    cols = [clean_text(key_src).alias(key), clean_text("taxon_name").alias("TaxonName"),
            clean_text("taxon_group").alias("TaxonGroup"), clean_text("genus").alias("Genus"),
            clean_text("species").alias("Species")]
    if "copepod" in raw.columns:
        cols.append(clean_text("copepod").alias("Copepod"))
    cols.append(F.col(value_src).alias(value))
    return raw.select(*cols)


def conform_changelog(raw: DataFrame, survey: str | None = None) -> DataFrame:
    """Change-log rows (of one survey when given): TaxonName, StartDate, ParentName."""
    t = raw if survey is None else raw.filter(F.col("survey") == survey)
    cols = [clean_text("taxon_name").alias("TaxonName"), F.col("startdate").alias("StartDate"),
            clean_text("parent_name").alias("ParentName")]
    if survey is None:
        cols.insert(0, F.col("survey"))
    return t.select(*cols)


def read_counts(spark: SparkSession, root: str, survey: str) -> DataFrame:
    return conform_counts(read_table(spark, root, COUNT_TABLES[survey][0]), survey)


def read_changelog(spark: SparkSession, root: str, survey: str | None = None) -> DataFrame:
    return conform_changelog(read_table(spark, root, "taxon_changelog"), survey)


def read_station_trips(spark: SparkSession, root: str) -> DataFrame:
    return conform_station_trips(read_table(spark, root, "station_trips"))


def read_tow_samples(spark: SparkSession, root: str) -> DataFrame:
    return conform_tow_samples(read_table(spark, root, "tow_samples"))


def read_zone_boxes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "zone_boxes")
