"""The command-line runner lists the jobs and writes a job's result."""

from planktide.__main__ import jobs, main
from planktide.jobs import places
from tests import sqlcheck
from tests.conftest import data_root


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "phyto_station_abundance" in out and "stream_zoo_flat_records" in out
    assert len(jobs()) >= 65


def test_run_writes_the_result(spark, table_dir, tmp_path):
    root = data_root("sf0.001")
    out = str(tmp_path / "summary")
    assert main(["tow_trip_summary", root, "--out", out]) == 0
    assert sqlcheck.spark_bag(spark.read.parquet(out)) == sqlcheck.spark_bag(places.tow_trip_summary(spark, root))
