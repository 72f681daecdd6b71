"""Local clock times read in a zone, around clock changes, against a zoneinfo reading of the same rule."""

from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from planktide.functions import clock
from tests import bruteforce as bf

ZONES = ["Australia/Sydney", "Australia/Hobart", "Australia/Adelaide", "Australia/Lord_Howe",
         "Australia/Brisbane", "Australia/Perth", "Etc/GMT-10", "Etc/GMT+3"]

# Local times on the first weekends of April and October (Australian clock changes) and a
# few ordinary days, at all minutes of the small hours.
local_times = st.builds(
    datetime, st.integers(2008, 2021), st.sampled_from([4, 10, 1, 7]), st.integers(1, 8),
    st.integers(0, 4), st.integers(0, 59), st.sampled_from([0, 30]))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(local_times, st.sampled_from(ZONES)), min_size=20, max_size=60))
def test_local_to_utc_matches_zoneinfo(spark, pairs):
    df = spark.createDataFrame(pairs, "local timestamp_ntz, tz string")
    utc, _ = clock.local_to_utc_parts("local", "tz")
    got = [(r.local, r.tz, r.utc) for r in df.select("local", "tz", utc.alias("utc")).collect()]
    for local, tz, u in got:
        assert u == bf.local_to_utc(local, tz), (local, tz, u)


def test_clock_cases_on_known_changes(spark):
    # Sydney skipped 02:30 on 2010-10-03 (the change was at 16:00 UTC) and repeated 02:30 on
    # 2010-04-04 (later instant 16:30 UTC); Brisbane has no changes.
    df = spark.createDataFrame(
        [(datetime(2010, 10, 3, 2, 30), "Australia/Sydney"), (datetime(2010, 4, 4, 2, 30), "Australia/Sydney"),
         (datetime(2010, 10, 3, 2, 30), "Australia/Brisbane"), (None, "Australia/Sydney")],
        "local timestamp_ntz, tz string")
    utc, case = clock.local_to_utc_parts("local", "tz")
    got = [tuple(r) for r in df.select(utc, case).collect()]
    assert got == [(datetime(2010, 10, 2, 16, 0), "skipped"), (datetime(2010, 4, 3, 16, 30), "repeated"),
                   (datetime(2010, 10, 2, 16, 30), "normal"), (None, None)]
