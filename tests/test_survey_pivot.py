"""The wide pivot of one survey agrees with the sparse matrix of all surveys."""

from planktide.jobs import surveys as jobs
from planktide.plans import combined
from tests.conftest import data_root


def test_wide_pivot_matches_sparse_matrix(spark, table_dir):
    root = data_root("sf0.001")
    long = jobs.zoo_all_frame(spark, root)
    project = 597
    sparse = {(r.Latitude, r.Longitude, r.SampleDateUTC): r.cells
              for r in jobs.zoo_survey_matrix(spark, root).filter(f"ProjectNumber = {project}").collect()}
    wide = combined.pivot_survey(long, project, "Species", "ZAbund_m3")
    taxa = [c for c in wide.columns if c not in ("Latitude", "Longitude", "SampleDateUTC")]
    rows = wide.collect()
    assert len(rows) == len(sparse)
    for r in rows:
        cells = sparse[(r.Latitude, r.Longitude, r.SampleDateUTC)]
        for t in taxa:
            # A taxon missing from the sparse map is 0 in the wide form; a not-counted cell is null in both.
            assert r[t] == cells.get(t, 0.0), (t, r[t], cells.get(t))
