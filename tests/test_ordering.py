"""The previous row of a group, found without a window, equals a window lag, also for a hot group."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from planktide.operators.ordering import with_previous
from tests import sqlcheck


def test_previous_row_matches_window_lag(spark, table_dir):
    # Made-up visits: one station holds most rows, so the global sort splits it across partitions;
    # small stations, a null station and repeated times (ties broken by the visit id) are mixed in.
    hot = [("HOT", i // 3, f"v{i:05d}") for i in range(3000)]
    small = [(f"S{j}", j % 7, f"w{j:05d}") for j in range(200)]
    odd = [(None, 5, "n1"), (None, 5, "n2"), ("S1", None, "z1")]
    df = spark.createDataFrame(hot + small + odd, "station string, t int, visit string").repartition(13)
    spark.conf.set("spark.sql.shuffle.partitions", "17")
    try:
        got = with_previous(df, ["station"], ["t", "visit"], ["visit", "t"])
        w = Window.partitionBy("station").orderBy(F.col("t").asc_nulls_first(), "visit")
        want = df.select("*", F.lag("visit").over(w).alias("prev_visit"), F.lag("t").over(w).alias("prev_t"))
        assert sqlcheck.spark_bag(got.select(*want.columns)) == sqlcheck.spark_bag(want)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
