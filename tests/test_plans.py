"""Physical plans of the survey pipelines stay inside the JVM and join only on keys."""

import contextlib
import io

import pytest

from planktide.plans import surveys
from planktide.operators import samples as sm
from planktide.sources import tables as tb
from tests import sqlcheck
from tests.conftest import data_root


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("survey", ["station_phyto", "tow_phyto", "station_zoo", "tow_zoo"])
def test_survey_plan_has_no_python_and_no_cartesian_product(spark, table_dir, survey):
    root = data_root("sf0.001")
    cfg = surveys.CONFIGS[survey]
    if survey.startswith("station"):
        samples = sm.station_samples(tb.read_station_trips(spark, root), tb.read_zone_boxes(spark, root), cfg.flag)
    else:
        samples = sm.tow_samples(tb.read_tow_samples(spark, root), cfg.flag)
    df = surveys.survey_abundance(cfg, samples, tb.read_counts(spark, root, survey),
                                  tb.read_changelog(spark, root, survey))
    text = plan_text(df)
    for banned in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in text, banned
    # Filters on the raw tables reach the Parquet scans.
    assert "PushedFilters: [IsNotNull(survey), EqualTo(survey," in text


def test_results_do_not_depend_on_partitioning(spark, table_dir):
    root = data_root("odd")
    cfg = surveys.CONFIGS["tow_zoo"]

    def run(partitions, split):
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        obs = tb.read_counts(spark, root, "tow_zoo").repartition(split)
        samples = sm.tow_samples(tb.read_tow_samples(spark, root).repartition(split), cfg.flag)
        df = surveys.survey_abundance(cfg, samples, obs, tb.read_changelog(spark, root, "tow_zoo"))
        return sqlcheck.spark_bag(df)

    try:
        assert run(1, 1) == run(13, 7)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
