"""Gaps of tows made up for the test: at the ends, at shared and missing segment numbers, and over long stretches."""

import datetime as dt
import random

import pytest

from planktide.jobs.places import interpolate_tows
from planktide.operators.ordering import nearest_known

SCHEMA = "sample string, trip_code string, segment_no int, latitude double, longitude double, sampledateutc timestamp"


def at(second):
    return dt.datetime(2015, 3, 1) + dt.timedelta(seconds=second)


def test_known_gaps(spark):
    # The last sample's time is earlier than that of segment 4, as recorders' clocks can be wrong.
    rows = [("a", "T1", 1, None, 10.0, at(0)), ("b", "T1", 2, 1.0, None, None), ("d", "T1", 4, None, 40.0, None), ("c", "T1", 4, 3.0, None, at(10)),
            ("e", "T1", 8, 8.0, 80.0, None), ("f", "T1", 9, None, None, at(0)), ("g", "T1", None, None, 1.0, at(5)), ("h", "T2", 3, None, None, None)]
    got = {r["sample"]: tuple(r)[3:] for r in interpolate_tows(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = {
        "a": (None, 10.0, at(0), False, False),                # nothing lies below the first segment
        "b": (1.0, 20.0, at(3), True, True),                   # 3 1/3 seconds, rounded down
        "c": (3.0, 10.0 + 70 * 3 / 7, at(10), True, False),    # between segments 1 and 8: its own segment doesn't serve
        "d": (1.0 + 7 * 2 / 6, 40.0, at(0), True, True),       # latitude between segments 2 and 8, time between 1 and 9
        "e": (8.0, 80.0, at(2), False, True),                  # the clock runs back from 10 to 0 seconds over five segments
        "f": (None, None, at(0), False, False),                # nothing lies above the last segment
        "g": (None, 1.0, at(5), False, False),
        "h": (None, None, None, False, False)}
    assert {k: v[2:] for k, v in got.items()} == {k: v[2:] for k, v in want.items()}
    for k, v in want.items():
        assert got[k][:2] == pytest.approx(v[:2])


@pytest.mark.parametrize("run", [1, 7, 1000])
def test_nearest_known_does_not_depend_on_runs(spark, run):
    rng = random.Random(4)
    rows = [(f"{i:03}", rng.choice(["hot", "hot", "x", None]), rng.choice([None, *range(60)]), rng.choice([None, None, float(i)])) for i in range(400)]
    df = spark.createDataFrame(rows, "sample string, trip string, segment int, v double")

    def nearest(row, sign):
        found = [(sign * r[2], r[0], r[2], r[3]) for r in rows if None not in (r[1], r[2], r[3], row[1], row[2]) and r[1] == row[1] and sign * r[2] > sign * row[2]]
        return min(found)[2:] if found else None

    got = nearest_known(df, "trip", "segment", "sample", {"v": "v"}, run).collect()
    assert len(got) == len(rows)
    by_sample = {r[0]: r for r in rows}
    for r in got:
        for side, sign in (("below", -1), ("above", 1)):
            found = r[f"v_{side}"]
            assert (found and (found["at"], found["value"])) == nearest(by_sample[r["sample"]], sign)
