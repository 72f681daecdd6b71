"""The Spark survey plans against the literal per-taxon loop on the real test tables."""

import pytest

from planktide.jobs import surveys as jobs
from tests import bruteforce as bf
from tests.conftest import data_root

FRAMES = {"station_phyto": jobs.phyto_station_frame, "tow_phyto": jobs.phyto_tow_frame,
          "station_zoo": jobs.zoo_station_frame, "tow_zoo": jobs.zoo_tow_frame}


@pytest.mark.parametrize("sf", ["odd", "sf0.001"])
@pytest.mark.parametrize("survey", list(FRAMES))
def test_survey_matches_loop(spark, sf, survey):
    root = data_root(sf)
    df = FRAMES[survey](spark, root)
    cols = ["Latitude", "Longitude", "SampleDateUTC"] + (
        ["TaxonName", "Cells_L"] if survey.endswith("phyto") else ["TaxonGroup", "Species", "ZAbund_m3"])
    got = bf.as_bag([tuple(r[c] for c in cols) for r in df.collect()])
    want = bf.as_bag(bf.survey(root, survey).itertuples(index=False, name=None))
    missing, extra = want - got, got - want
    assert not missing and not extra, (list(missing.items())[:5], list(extra.items())[:5])
