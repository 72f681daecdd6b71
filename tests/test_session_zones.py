"""Clock arithmetic gives the same results whatever zone the session is in."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from planktide.functions import clock


@pytest.fixture(params=["UTC", "Australia/Sydney", "America/New_York"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_times_inside_the_sessions_clock_changes(spark, zone):
    # Made-up times: 02:30 is skipped in Sydney on 2010-10-03 and in New York on 2010-03-14.
    texts = ["2010-10-03 02:30:00.25", "2010-10-03 12:30:59", "2010-03-14 02:30:00", "1969-12-31 23:59:59.5", "2010-04-04 02:30:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("wall", F.col("t").cast("timestamp_ntz"))
    rows = df.select("t", clock.wall_micros("wall").alias("m"), F.unix_micros(clock.instant_from_utc_wall("wall")).alias("i"),
                     clock.floor_minute("wall").alias("minute")).collect()
    for r in rows:
        t = dt.datetime.fromisoformat(r.t)
        micros = (t - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
        assert r.m == r.i == micros
        assert r.minute == t.replace(second=0, microsecond=0)


def test_local_time_converts_the_same(spark, zone):
    df = spark.createDataFrame([("2010-10-03 12:30:00",)], "t string")
    utc = clock.local_to_utc(F.col("t").cast("timestamp_ntz"), F.lit("Australia/Brisbane"))
    assert df.select(F.unix_seconds(utc)).first()[0] == int(dt.datetime(2010, 10, 3, 2, 30, tzinfo=dt.timezone.utc).timestamp())
