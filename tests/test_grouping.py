"""Groupings by sampling event follow one shuffle, whose tasks grow in number with the rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from planktide.jobs import analytics
from planktide.operators.grouping import gather
from planktide.plans import surveys
from planktide.plans.combined import survey_matrix
from planktide.sources import tables as tb

NOON, ONE = dt.datetime(2012, 6, 1, 12), math.e - 1  # ln(1 + ONE) = 1
LONG = "kingdom string, ProjectNumber int, Latitude double, Longitude double, SampleDateUTC timestamp, taxon string, value double"
ROWS = [("phyto", 1, -30.0, 150.0, NOON, "Alpha una", ONE), ("phyto", 2, -30.0, 150.0, NOON, "Alpha una", ONE),
        ("phyto", 1, -31.0, 150.0, NOON, "Alpha una", ONE), ("phyto", 1, -31.0, 150.0, NOON, "Beta una", ONE),
        ("phyto", 1, -31.0, 150.0, NOON, "Gamma una", -999.0), ("phyto", 1, -32.0, 150.0, NOON, "No taxa", None)]


@pytest.fixture()
def long(spark):
    return spark.createDataFrame(ROWS, LONG)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_tasks_grow_with_rows(spark):
    assert gather(spark.range(100), ["id"], together=5).rdd.getNumPartitions() == 20


def test_tasks_are_not_merged_by_their_few_bytes(spark):
    rows = gather(spark.range(1000), ["id"], together=300).groupBy("id").count()
    assert max(r["count"] for r in rows.groupBy(F.spark_partition_id().alias("task")).count().collect()) < 400


def test_matrix_follows_one_shuffle(long):
    got = survey_matrix(long, "taxon", "value")
    assert plan(got).count("Exchange hashpartitioning") == 1
    assert {(r.ProjectNumber, r.Latitude): r.cells for r in got.collect()} == {
        (1, -30.0): {"Alpha una": ONE}, (2, -30.0): {"Alpha una": ONE}, (1, -31.0): {"Alpha una": ONE, "Beta una": ONE, "Gamma una": None}, (1, -32.0): {}}


@pytest.mark.parametrize("job", [analytics.shannon_diversity_per_event, analytics.taxon_occurrence_by_year])
def test_counts_are_dealt_by_event(spark, long, monkeypatch, job):
    monkeypatch.setattr(analytics, "abundance_long", lambda *a: long)
    got = job(spark, "")
    assert plan(got).count("hashpartitioning(Latitude") == 1 and got.count() == 3


def test_presence_is_dealt_by_event(spark, long, monkeypatch):
    monkeypatch.setattr(analytics.sj, "zoo_tow_frame", lambda *a: long.withColumnsRenamed({"taxon": "Species", "value": "ZAbund_m3"}))
    got = analytics.zoo_tow_presence_absence(spark, "")
    assert plan(got).count("hashpartitioning(Latitude") == 1
    assert sorted(r.state for r in got.collect()) == ["absent"] * 5 + ["not_counted"] + ["present"] * 3


def test_cells_gather_their_taxa_in_one_shuffle(spark, long, monkeypatch):
    written = []
    monkeypatch.setattr(analytics, "abundance_long", lambda *a: long)
    monkeypatch.setattr(analytics, "cut_lineage", lambda df: written.append(df) or df)
    got = analytics.plankton_region_clusters(spark, "", k=2)
    assert sorted((r.lat_cell, r.n_taxa) for r in got.collect()) == [(-31, 2), (-30, 2)]
    assert plan(written[0]).count("Exchange hashpartitioning") == 1


def test_first_detection_sorts_only_counts_at_the_first_time(spark, monkeypatch):
    later, written, write = NOON + dt.timedelta(days=1), [], analytics.cut_lineage
    rows = [("phyto", 1, 5.0, 9.0, NOON, "Alpha una", 1.0), ("phyto", 1, 5.0, 8.0, NOON, "Alpha una", 1.0), ("phyto", 1, None, 1.0, NOON, "Alpha una", 1.0),
            ("phyto", 1, -5.0, 1.0, later, "Alpha una", 1.0), ("phyto", 1, -9.0, 1.0, NOON - dt.timedelta(days=1), "Alpha una", -999.0),
            ("phyto", None, None, 2.0, later, None, 1.0), ("phyto", 2, 6.0, None, later, "Alpha una", 1.0)]
    monkeypatch.setattr(analytics, "abundance_long", lambda *a: spark.createDataFrame(rows, LONG))
    monkeypatch.setattr(analytics, "cut_lineage", lambda df: written.append(df) or write(df))
    got = analytics.first_detection_per_taxon(spark, "")
    assert "Sort" not in plan(written[0]) and "SortMergeJoin" not in plan(got)
    assert {tuple(r) for r in got.collect()} == {
        ("phyto", 1, "Alpha una", NOON, later, 5.0, 8.0), ("phyto", None, None, later, later, None, 2.0), ("phyto", 2, "Alpha una", later, later, 6.0, None)}


def test_only_tracked_counts_carry_a_lookup_key(spark, monkeypatch):
    dealt = []
    monkeypatch.setattr(surveys, "gather", lambda rows, *a, **k: dealt.append(rows) or rows)
    obs = spark.createDataFrame([("T1", n, "Diatom", *n.split(), 1.0) for n in ("Alpha una", "Beta una")],
                                "BGCcode string, TaxonName string, TaxonGroup string, Genus string, Species string, Cells_L double")
    log = spark.createDataFrame([("Beta una", dt.date(2010, 1, 1), "Beta spp.")], "TaxonName string, StartDate date, ParentName string")
    surveys.sample_totals(surveys.PHYTO_STATION, obs, log)
    assert "TaxonName" not in dealt[0].columns
    assert {r.Binomial: r._lookup for r in dealt[0].collect()} == {"Alpha una": None, "Beta una": "Beta una"}


def test_series_deals_counts_by_sample_and_by_event(spark, tmp_path):
    rows = {"tow_samples": [("S1", "T", "P", -30.0, 150.0, NOON), ("S2", "T", "P", -30.0, 150.0, NOON), ("S3", "T", "P", None, 150.0, NOON)],
            "tow_phyto_counts": [("S1", "Beta una", None, None, None, 1.0, None), ("S1", "Beta una", None, None, None, 2.0, None),
                                 ("S2", "Beta spp.", None, None, None, 4.0, None), ("S2", "Alpha una", None, None, None, None, None),
                                 ("S3", "Alpha una", None, None, None, 8.0, None)],
            "taxon_changelog": [("tow_phyto", "Beta una", dt.date(2010, 1, 1), "Beta spp."), ("tow_phyto", "Beta spp.", dt.date(2010, 1, 1), "Beta spp.")]}
    for name in ("station_trips", "tow_samples", "station_phyto_counts", "tow_phyto_counts", "station_zoo_counts", "tow_zoo_counts", "taxon_changelog", "zone_boxes"):
        spark.createDataFrame(rows.get(name, []), tb.SCHEMAS[name]).write.parquet(tb.table_path(str(tmp_path), name))
    got = analytics.unsplit_taxon_series(spark, str(tmp_path))
    # Samples and counts by sample, then both by event.
    assert plan(got).count("Exchange hashpartitioning(survey") == 3
    assert sorted((r.taxon, r.abundance, r.n_names) for r in got.collect()) == [("Alpha una", 0.0, 1), ("Beta spp.", 7.0, 2)]
