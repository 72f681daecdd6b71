"""The shuffle paths taken when a side is too large to broadcast give the same rows as the broadcast paths."""

from datetime import date, datetime

from pyspark.sql import functions as F

from planktide.operators import abundance as ab
from planktide.operators import samples as sm
from tests import sqlcheck


def test_not_counted_candidates_salted_equals_broadcast(spark):
    # Made-up samples and taxa: clocks on both sides of each start date, a null clock and a null date.
    samples = spark.createDataFrame(
        [("S1", datetime(2008, 5, 1, 10)), ("S2", datetime(2010, 1, 1, 0)), ("S3", datetime(2012, 12, 31, 23)),
         ("S4", None), ("S5", datetime(2009, 12, 31, 23, 59)), ("S5", datetime(2009, 12, 31, 23, 59))],
        "Sample string, clock timestamp_ntz")
    firsts = spark.createDataFrame(
        [("Alpha una", date(2010, 1, 1)), ("Beta nova", date(2013, 6, 1)), ("Gamma rara", None),
         ("Delta alta", date(2008, 1, 1))], "Binomial string, StartDate date")
    small = ab.not_counted_candidates(samples, firsts, F.col("clock"))
    large = ab.not_counted_candidates(samples, firsts, F.col("clock"), max_broadcast=0, salts=3)
    assert sqlcheck.spark_bag(small) == sqlcheck.spark_bag(large)
    pairs = sorted((r.Sample, r.Binomial) for r in small.collect())
    assert pairs == [("S1", "Alpha una"), ("S1", "Beta nova"), ("S2", "Beta nova"), ("S3", "Beta nova"),
                     ("S5", "Alpha una"), ("S5", "Alpha una"), ("S5", "Beta nova"), ("S5", "Beta nova")]


def test_pair_with_all_bucketed_equals_broadcast(spark):
    rows = spark.createDataFrame([(i, f"e{i}") for i in range(40)] + [(None, None)], "id int, name string")
    values = spark.createDataFrame([(f"t{j}",) for j in range(13)], "taxon string")
    small = ab.pair_with_all(rows, values)
    large = ab.pair_with_all(rows, values, max_broadcast=0, buckets=5)
    assert small.count() == 41 * 13
    assert sqlcheck.spark_bag(small) == sqlcheck.spark_bag(large.select(*small.columns))


def test_derived_table_is_built_once_per_input_version(spark, table_dir, tmp_path):
    from planktide.operators.sinks import derived_table

    src = str(tmp_path / "input.parquet")
    spark.createDataFrame([(1,), (2,)], "v int").write.parquet(src)
    builds = []

    def build():
        builds.append(1)
        return spark.read.parquet(src).selectExpr("sum(v) AS total")

    assert derived_table(spark, "total", [src], build).first().total == 3
    assert derived_table(spark, "total", [src], build).first().total == 3
    assert len(builds) == 1
    spark.createDataFrame([(10,)], "v int").write.mode("append").parquet(src)
    assert derived_table(spark, "total", [src], build).first().total == 13
    assert len(builds) == 2


def test_crowded_zone_cells_are_spread_over_tasks(spark):
    """A third of all points lie in one cell; with too many boxes to broadcast, parts of it go to different tasks."""
    points = spark.createDataFrame([(i, 10.5 if i % 3 else -33.9, 100.0 + i % 60 if i % 3 else 151.2) for i in range(3000)] + [(-1, None, 1.0)],
                                   "id int, Latitude double, Longitude double")
    boxes = [(-34.0, -33.5, 151.0, 151.5, "Australia/Sydney"), (-34.0, -33.0, 151.5, 152.0, "Etc/GMT-10")] + [(10.0, 11.0, float(x), x + 1.0, f"Etc/GMT-{x % 10}") for x in range(100, 150)]
    zones = spark.createDataFrame(boxes, "lat_min double, lat_max double, lon_min double, lon_max double, tz string")
    small = sm.assign_time_zone(points, zones, flag="in_box")
    large = sm.assign_time_zone(points, zones, flag="in_box", max_broadcast=0, together=100)
    assert sqlcheck.spark_bag(small) == sqlcheck.spark_bag(large) and small.count() == 3001
    spread, copied = sm.spread_crowded_cells(points.withColumns({"_plat": F.floor("Latitude"), "_plon": F.floor("Longitude")}), sm.zone_cells(zones), 100)
    sizes = [r["count"] for r in spread.filter("_plat = -34").groupBy("_part").count().collect()]
    assert len(sizes) == 10 and max(sizes) < 200
    assert copied.filter("_zlat = -34").count() == 20 and copied.filter("_zlat = 10").count() == 50


def test_sentinels_that_nothing_can_meet_are_final(spark):
    """Made-up samples: A and B share an event, C and D are alone, E has neither place nor time, like counts without a sample."""
    at = datetime(2009, 5, 1)
    samples = spark.createDataFrame([("A", 1.0, at), ("B", 1.0, at), ("C", 2.0, at), ("D", None, at), ("E", None, None)], "Sample string, Latitude double, At timestamp_ntz")
    firsts = spark.createDataFrame([("Alpha una", date(2010, 1, 1)), ("Beta nova", date(2010, 1, 1)), ("Gamma rara", date(2008, 1, 1))], "Binomial string, StartDate date")
    tracked = spark.createDataFrame([("C", date(2010, 1, 1), "Alpha una", 5.0)], "Sample string, StartDate date, Binomial string, v double")
    stable = spark.createDataFrame([("D", "Beta nova", 3.0), ("D", "Gamma rara", 3.0)], "Sample string, Binomial string, v double")
    met, final = ab.backfill_not_counted(samples, tracked, stable, firsts, "Sample", "Binomial", F.coalesce("At", F.lit(at).cast("timestamp_ntz")), "v",
                                         ["Latitude", "At"], ["Latitude", "At"], together=2)
    names = lambda df: sorted((r.Sample, r.Binomial, r.v) for r in df.collect())
    assert names(final) == [("C", "Beta nova", -999.0), ("D", "Alpha una", -999.0)]
    assert names(met) == sorted([("C", "Alpha una", 5.0), ("D", "Beta nova", -999.0), *[(s, t, -999.0) for s in "ABE" for t in ("Alpha una", "Beta nova")]])
