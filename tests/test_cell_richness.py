"""Events and taxa of each cell on a few made-up rows."""

from planktide.jobs import analytics


def test_cells_count_events_and_taxa_without_doubling_rows(spark, monkeypatch):
    rows = [("zoo", None, 1.5, 2.5, 1, "a", 3.0), ("zoo", None, 1.5, 2.5, 1, "a", 1.0), ("zoo", None, 1.2, 2.5, None, "b", 1.0), ("zoo", None, 1.2, 2.5, 2, "c", -999.0),
            ("zoo", 5, 1.5, 2.5, 1, "No taxa", 1.0), ("zoo", 5, None, 2.5, 1, "a", 1.0)]
    long = spark.createDataFrame(rows, "kingdom string, ProjectNumber int, Latitude double, Longitude double, at int, taxon string, value double").selectExpr(
        "kingdom", "ProjectNumber", "Latitude", "Longitude", "timestamp_seconds(at) AS SampleDateUTC", "taxon", "value")
    monkeypatch.setattr(analytics, "abundance_long", lambda *_: long)
    cells = analytics.grid_cell_richness(spark, "")
    assert "Expand" not in cells._jdf.queryExecution().optimizedPlan().toString()
    assert {tuple(r) for r in cells.collect()} == {("zoo", None, 1, 2, 3, 2), ("zoo", 5, 1, 2, 1, 0)}
