"""Published tables keep earlier results readable; streams read exactly their own table."""

from pyspark.sql import functions as F
from planktide.jobs import places, surveys
from planktide.operators.sinks import current_table, publish
from planktide.sources import tables as tb
from planktide.streaming.jobs import source_glob
from tests.conftest import data_root


def test_an_earlier_result_survives_a_new_version(spark, table_dir):
    first = publish(spark, spark.range(3), "numbers")
    second = publish(spark, spark.range(5), "numbers")
    assert (first.count(), second.count(), current_table(spark, "numbers").count()) == (3, 5, 5)


def test_paired_daily_jobs_account_for_every_row(spark, table_dir):
    root = data_root("sf0.001")
    clean, dropped = surveys.phyto_daily_records(spark, root), surveys.daily_phyto_quarantine(spark, root)
    assert clean.count() + dropped.count() == tb.read_table(spark, root, "daily_phyto_flat").count()


def test_a_stream_reads_no_sibling_of_its_table(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "counts.parquet"))
    spark.range(4).write.parquet(str(tmp_path / "counts.parquet.bak"))
    assert spark.read.parquet(source_glob(str(tmp_path), "counts")).count() == 3


def test_the_first_sample_of_a_tow_has_no_distance(spark):
    found = places.tow_segment_distances(spark, data_root("sf0.001"))
    assert found.filter(F.col("prev_sample").isNull()).filter("km is not null or minutes is not null").count() == 0
    assert found.filter("km > 10000").count() == 0
