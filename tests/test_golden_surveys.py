"""The four survey pipelines on the hand-built input, against hand-derived rows."""

from collections import Counter
from datetime import timedelta

import pytest

from planktide.jobs import surveys as jobs
from tests import golden

BRIS = 10  # Brisbane is UTC+10 with no daylight saving


def loc(k):
    t = dict((s[0], s[4]) for s in golden.SAMPLES)[k]
    la, lo = dict((s[0], (s[2], s[3])) for s in golden.SAMPLES)[k]
    return la, lo, t


def station_event(k):
    la, lo, t = loc(k)
    return (la, lo, t - timedelta(hours=BRIS))


def tow_event(k):
    return loc(k)


NULL_EVENT = (None, None, None)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("golden"))
    golden.write_tables(spark, d)
    return d


def bag(df, cols):
    rows = []
    for r in df.collect():
        vals = tuple(r[c] for c in cols)
        rows.append(tuple(round(v, 6) if isinstance(v, float) else v for v in vals))
    return Counter(rows)


def test_phyto_station(spark, root):
    got = bag(jobs.phyto_station_frame(spark, root), ["Latitude", "Longitude", "SampleDateUTC", "TaxonName", "Cells_L"])
    e = station_event
    want = Counter([
        (*e("K1"), "Alpha una", 3000.0), (*e("K1"), "Beta nova", -999.0), (*e("K1"), "Delta alta", -999.0),
        (*e("K1"), "Gamma cf.", -999.0), (*e("K2"), "Alpha una", 0.0), (*e("K3"), "Beta nova", 7000.0),
        (*e("K3"), "Delta alta", 6000.0), (*e("K3"), "Gamma cf.", 5000.0),
        (*e("K4"), "Beta nova", -999.0), (*e("K4"), "Beta nova", -999.0),
        (*e("K4"), "Delta alta", -999.0), (*e("K4"), "Delta alta", -999.0),
        (*e("K4"), "Gamma cf.", -999.0), (*e("K4"), "Gamma cf.", -999.0),
        (*NULL_EVENT, "Alpha una", 8000.0), (*NULL_EVENT, "Alpha una", 500.0)])
    assert got == want


def test_phyto_tow(spark, root):
    got = bag(jobs.phyto_tow_frame(spark, root), ["Latitude", "Longitude", "SampleDateUTC", "TaxonName", "Cells_L"])
    e = tow_event
    want = Counter([
        (*e("K1"), "Alpha una", 3.0), (*e("K1"), "Beta nova", -999.0), (*e("K2"), "Alpha una", 0.0),
        (*e("K3"), "Beta nova", 7.0), (*e("K3"), "Delta alta", 6.0), (*e("K4"), "Beta nova", -1.998),
        (*e("K4"), "No taxa", None), (*e("K5"), "No taxa", None), (*NULL_EVENT, "Alpha una", 8.5)])
    assert got == want


def test_zoo_station(spark, root):
    got = bag(jobs.zoo_station_frame(spark, root),
              ["Latitude", "Longitude", "SampleDateUTC", "TaxonGroup", "Species", "ZAbund_m3"])
    e = station_event
    c = "Copepod"
    want = Counter([
        (*e("K1"), c, "Alpha una", 3000.0), (*e("K1"), c, "Beta nova", -999.0), (*e("K1"), c, "Delta alta", -999.0),
        (*e("K2"), c, "Alpha una", 0.0), (*e("K3"), c, "Beta nova", 7000.0), (*e("K3"), c, "Delta alta", 6000.0),
        (*e("K4"), c, "Beta nova", -999.0), (*e("K4"), c, "Delta alta", -999.0),
        (*NULL_EVENT, c, "Alpha una", 8000.0)])
    assert got == want


def test_zoo_tow(spark, root):
    got = bag(jobs.zoo_tow_frame(spark, root),
              ["Latitude", "Longitude", "SampleDateUTC", "TaxonGroup", "Species", "ZAbund_m3"])
    e = tow_event
    c = "Copepod"
    want = Counter([
        (*e("K1"), c, "Alpha una", 3000.0), (*e("K1"), c, "Beta nova", -999.0), (*e("K1"), c, "Delta alta", -999.0),
        (*e("K2"), c, "Alpha una", 0.0), (*e("K3"), c, "Beta nova", 7000.0), (*e("K3"), c, "Delta alta", 6000.0),
        (*e("K4"), c, "Beta nova", -1998.0), (*e("K4"), c, "Delta alta", -1998.0),
        (*e("K4"), "No taxa", "No taxa", None), (*NULL_EVENT, c, "Alpha una", 8500.0)])
    assert got == want
