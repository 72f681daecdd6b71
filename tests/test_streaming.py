"""Streaming jobs: restarts after a stop neither lose nor repeat rows, and late rows are kept."""

import os

import pytest
from pyspark.sql import functions as F

from planktide.plans import flat
from planktide.sources import tables as tb
from planktide.streaming import jobs as streams
from tests import sqlcheck
from tests.conftest import data_root


def _arrive(df, folder, name):
    """Write ``df`` as one more file batch arriving in the source folder."""
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


@pytest.fixture()
def split(spark, tmp_path):
    """Tow phytoplankton counts and zooplankton flat records split into two arrivals each."""
    root = data_root("odd")
    src = {}
    for table in ("tow_phyto_counts", "zoo_flat"):
        df = tb.read_table(spark, root, table).withColumn("_h", F.abs(F.xxhash64(*tb.SCHEMAS[table].names)) % 2)
        folder = str(tmp_path / table)
        os.makedirs(folder)
        src[table] = (folder, df.filter("_h = 0").drop("_h"), df.filter("_h = 1").drop("_h"))
    return root, src


def test_running_totals_survive_restart(spark, table_dir, split, tmp_path):
    root, src = split
    folder, first, second = src["tow_phyto_counts"]
    table, ck = str(tmp_path / "totals"), str(tmp_path / "totals_ck")
    _arrive(first, folder, "part1")
    streams.start_tow_phyto_totals(spark, f"{folder}/*", table, ck).awaitTermination()
    _arrive(second, folder, "part2")
    streams.start_tow_phyto_totals(spark, f"{folder}/*", table, ck).awaitTermination()
    # A restart with nothing new must not count anything twice.
    streams.start_tow_phyto_totals(spark, f"{folder}/*", table, ck).awaitTermination()
    got = streams.current_totals(spark, table)
    sqlcheck.assert_same(got, root, """
        SELECT sample, NULLIF(TRIM(taxon_name), '') AS taxon_name,
               COALESCE(sum(phyto_abundance_m3), 0.0) AS total, count(*) AS n_rows
        FROM tow_phyto_counts GROUP BY 1, 2""")


def test_totals_are_the_same_after_merging(spark, table_dir, split, tmp_path):
    root, src = split
    folder, first, second = src["tow_phyto_counts"]
    table, ck = str(tmp_path / "totals"), str(tmp_path / "totals_ck")
    want = "SELECT sample, NULLIF(TRIM(taxon_name), '') AS taxon_name, COALESCE(sum(phyto_abundance_m3), 0.0) AS total, count(*) AS n_rows FROM tow_phyto_counts GROUP BY 1, 2"
    for i, part in enumerate([*first.randomSplit([1.0] * 3, 1), *second.randomSplit([1.0] * 2, 1)]):
        _arrive(part, folder, f"part{i}")
    streams.start_tow_phyto_totals(spark, f"{folder}/*", table, ck, merge_every=2, files_per_batch=1).awaitTermination()
    merges = spark.read.parquet(f"{table}-merges")
    assert sorted(r["through"] for r in merges.collect()) == [1, 3]
    sqlcheck.assert_same(streams.current_totals(spark, table), root, want)
    # Merged batches are not read again: replacing one of them changes nothing, running the last one again neither.
    spark.read.parquet(f"{table}/batch_id=4").write.parquet(f"{tmp_path}/copy")
    spark.read.parquet(f"{tmp_path}/copy").write.mode("overwrite").parquet(f"{table}/batch_id=4")
    spark.read.parquet(f"{tmp_path}/copy").withColumn("total", F.lit(-1.0)).write.mode("overwrite").parquet(f"{table}/batch_id=0")
    sqlcheck.assert_same(streams.current_totals(spark, table), root, want)
    streams.merge_totals(spark, table, 4)
    sqlcheck.assert_same(streams.current_totals(spark, table), root, want)


def test_flat_records_survive_restart(spark, table_dir, split, tmp_path):
    root, src = split
    folder, first, second = src["zoo_flat"]
    table, ck = str(tmp_path / "records"), str(tmp_path / "records_ck")
    _arrive(first, folder, "part1")
    streams.start_zoo_flat_records(spark, f"{folder}/*", table, ck).awaitTermination()
    _arrive(second, folder, "part2")
    streams.start_zoo_flat_records(spark, f"{folder}/*", table, ck).awaitTermination()
    streams.start_zoo_flat_records(spark, f"{folder}/*", table, ck).awaitTermination()
    got = spark.read.parquet(table)
    want = flat.zoo_other(tb.read_table(spark, root, "zoo_flat"))
    assert sqlcheck.spark_bag(got.select(*want.columns)) == sqlcheck.spark_bag(want)
