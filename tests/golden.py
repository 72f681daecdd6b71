"""A small hand-built survey input with hand-derived expected results.

All rows are made up for the tests. One set of samples, counts and change log feeds
all four survey pipelines: for stations the key is the trip code and the time is local
(Brisbane, UTC+10); for tows the key is the sample and the time is UTC.
"""

from datetime import date, datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from planktide.sources import tables as tb

ZONES = [(-45.0, -10.0, 110.0, 129.0, "Australia/Perth"), (-26.0, -10.0, 129.0, 141.0, "Australia/Darwin"),
         (-45.0, -26.0, 129.0, 141.0, "Australia/Adelaide"), (-29.0, -10.0, 141.0, 156.0, "Australia/Brisbane"),
         (-45.0, -29.0, 141.0, 156.0, "Australia/Sydney")]

SAMPLES = [("K1", "PZ", -27.0, 153.0, datetime(2009, 6, 1, 10)),
           ("K2", "PZ", -27.0, 153.0, datetime(2010, 1, 1, 5)),
           ("K3", "PZ", -27.0, 153.0, datetime(2011, 6, 1, 10)),
           ("K4", "PZ", -20.0, 150.0, datetime(2009, 3, 1, 10)),
           ("K5", "PZ", -20.0, 150.0, datetime(2009, 3, 1, 10)),
           ("K6", "B", -20.0, 150.0, datetime(2012, 3, 1, 10))]

LOG_NAMES = [("Alpha una", "Alpha una"), ("Beta nova", "Beta spp."),
             ("Gamma cf. rara", "Gamma spp."), ("Delta alta var. b", "Delta spp.")]

OBS = [("K1", "Alpha", "una", 1000.0), ("K1", "Alpha", "una f", 2000.0), ("K1", "Alpha", "spp.", 9000.0),
       ("K2", "Alpha", "una", None), ("K3", "Beta", "nova", 4000.0), ("K3", "Beta", "nova f", 7000.0),
       ("K3", "Gamma", "cf. rara", 5000.0), ("K3", "Delta", "alta var. b", 6000.0),
       ("K6", "Alpha", "una", 8000.0), ("K7", "Alpha", "una", 500.0)]


def raw_tables(spark: SparkSession) -> dict:
    trips = spark.createDataFrame(
        [(k, st, "NRS", "Station A", "STA", la, lo, t, None) for k, st, la, lo, t in SAMPLES],
        tb.SCHEMAS["station_trips"])
    # Tow times are the same clock readings taken as UTC.
    tows = spark.createDataFrame(
        [(k, "T1", st, la, lo, t) for k, st, la, lo, t in SAMPLES],
        "sample string, trip_code string, sampletype string, latitude double, longitude double, t timestamp_ntz"
    ).select("sample", "trip_code", "sampletype", "latitude", "longitude",
             F.to_utc_timestamp(F.col("t").cast("timestamp"), "UTC").alias("sampledateutc"))
    counts = [(k, f"{g} {s}", "Copepod", g, s, v) for k, g, s, v in OBS]
    log = [(sv, n, date(2010, 1, 1), p) for sv in tb.SURVEYS for n, p in LOG_NAMES]
    return {
        "station_trips": trips,
        "tow_samples": tows,
        "station_phyto_counts": spark.createDataFrame([c + (None,) for c in counts], tb.SCHEMAS["station_phyto_counts"]),
        "tow_phyto_counts": spark.createDataFrame([c + (None,) for c in counts], tb.SCHEMAS["tow_phyto_counts"]),
        "station_zoo_counts": spark.createDataFrame([c + (None,) for c in counts], tb.SCHEMAS["station_zoo_counts"]),
        "tow_zoo_counts": spark.createDataFrame([c + (None,) for c in counts], tb.SCHEMAS["tow_zoo_counts"]),
        "taxon_changelog": spark.createDataFrame(log, tb.SCHEMAS["taxon_changelog"]),
        "zone_boxes": spark.createDataFrame(ZONES, tb.SCHEMAS["zone_boxes"]),
    }


def write_tables(spark: SparkSession, root: str) -> None:
    for name, df in raw_tables(spark).items():
        df.write.mode("overwrite").parquet(tb.table_path(root, name))
