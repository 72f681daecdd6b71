"""The three flat sources: records that already carry place, time, taxon and abundance.

None of these pipelines aggregates or de-duplicates: each surviving input row gives
one output row. Exclusion patterns are applied to the trimmed raw name before any
name rewriting, and a null name always survives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planktide.functions import clock, text
from planktide.operators import taxonomy as tx

# Name patterns (case-sensitive regexes, the dot is any character) each source excludes.
DAILY_EXCLUDED = (" cyst", "spp.", "/", "cf.", "complex", "type", "iatom", "lagellate", "uglenida", "yanophyt")
OTHER_PHYTO_EXCLUDED = ("/", "spp.", "cf.", " cyst")
OTHER_ZOO_EXCLUDED = ("invalid", "complex")
# Names cut to their first two words, per source.
DAILY_TRUNCATE = "width"
OTHER_PHYTO_TRUNCATE = "Richelia"
DAILY_PROJECT = 794
# Text read as a missing coordinate in the daily records.
COORD_NULL_TOKENS = ("NA", "")


def daily_tagged(raw: DataFrame) -> DataFrame:
    """Daily records with parsed coordinates, trimmed name and the reason a row is dropped.

    ``_reason`` is null for kept rows, else ``no_latitude``, ``no_longitude`` or
    ``name_excluded`` (the first rule that fails).
    """
    lat = text.decimal_text_to_double("latitude", COORD_NULL_TOKENS)
    lon = text.decimal_text_to_double("longitude", COORD_NULL_TOKENS)
    name = text.clean_text("taxon_name")
    df = raw.withColumns({"_lat": lat, "_lon": lon, "_name": name})
    reason = (F.when(F.col("_lat").isNull(), F.lit("no_latitude"))
              .when(F.col("_lon").isNull(), F.lit("no_longitude"))
              .when(text.matches_any("_name", DAILY_EXCLUDED), F.lit("name_excluded")))
    return df.withColumn("_reason", reason)


def daily_clean(tagged: DataFrame) -> DataFrame:
    kept = tagged.filter(F.col("_reason").isNull())
    return kept.select(
        F.col("_lat").alias("Latitude"), F.col("_lon").alias("Longitude"),
        clock.instant_from_utc_wall(clock.day_start(clock.utc_wall("sample_date"))).alias("SampleDateUTC"),
        text.truncate_name_if("_name", DAILY_TRUNCATE).alias("TaxonName"),
        F.col("abundance").alias("Cells_L"), F.lit(DAILY_PROJECT).cast("int").alias("ProjectNumber"))


def daily_quarantine(tagged: DataFrame) -> DataFrame:
    return tagged.filter(F.col("_reason").isNotNull()).select(
        "latitude", "longitude", "sample_date", "taxon_name", "abundance", F.col("_reason").alias("reason"))


def phyto_daily(raw: DataFrame) -> DataFrame:
    """Daily-resolution phytoplankton records in the shared long form, dated to the UTC day."""
    return daily_clean(daily_tagged(raw))


def phyto_other(raw: DataFrame) -> DataFrame:
    """Phytoplankton records of other surveys in the shared long form."""
    df = raw.withColumn("_name", text.clean_text("taxon_name"))
    df = tx.exclude_names(df, OTHER_PHYTO_EXCLUDED, column="_name")
    name = text.strip_parentheticals(text.truncate_name_if("_name", OTHER_PHYTO_TRUNCATE))
    return df.select(F.col("latitude").alias("Latitude"), F.col("longitude").alias("Longitude"),
                     F.col("sample_time_utc").alias("SampleDateUTC"), name.alias("TaxonName"),
                     F.col("cells_l").alias("Cells_L"), F.col("project_id").alias("ProjectNumber"))


def zoo_other(raw: DataFrame) -> DataFrame:
    """Zooplankton records of other surveys in the shared long form, copepod orders merged."""
    df = raw.withColumn("_name", text.clean_text("taxon_name"))
    df = tx.exclude_names(df, OTHER_ZOO_EXCLUDED, column="_name")
    return df.select(F.col("latitude").alias("Latitude"), F.col("longitude").alias("Longitude"),
                     F.col("sample_time_utc").alias("SampleDateUTC"),
                     tx.merge_copepod_orders(text.clean_text("functional_group")).alias("TaxonGroup"),
                     text.strip_parentheticals("_name").alias("Species"),
                     F.col("abundance_m3").alias("ZAbund_m3"), F.col("projectnumber").alias("ProjectNumber"))


def flat_clean_name(source: str, name):
    """Output name a flat cleaning job gives a trimmed raw name, null when it is excluded."""
    if source == "daily_phyto_flat":
        return F.when(text.matches_none(name, DAILY_EXCLUDED), text.truncate_name_if(name, DAILY_TRUNCATE))
    if source == "phyto_flat":
        return F.when(text.matches_none(name, OTHER_PHYTO_EXCLUDED),
                      text.strip_parentheticals(text.truncate_name_if(name, OTHER_PHYTO_TRUNCATE)))
    if source == "zoo_flat":
        return F.when(text.matches_none(name, OTHER_ZOO_EXCLUDED), text.strip_parentheticals(name))
    raise ValueError(source)


def flat_excluded_patterns(source: str) -> tuple[str, ...]:
    return {"daily_phyto_flat": DAILY_EXCLUDED, "phyto_flat": OTHER_PHYTO_EXCLUDED,
            "zoo_flat": OTHER_ZOO_EXCLUDED}[source]
