"""Headered CSV readers: null tokens, trimming, typing by header name and leading-column scans."""

from pyspark.sql import types as T

from planktide.jobs import surveys
from planktide.sources import csv
from planktide.sources import tables as tb
from tests import sqlcheck
from tests.conftest import data_root


def _write(tmp_path, text):
    p = tmp_path / "export.csv"
    p.write_text(text)
    return str(p)


# Made-up survey export rows: padding, an NA text, an empty field, a quoted comma, a bad number.
EXPORT = (
    "TRIP_CODE,TaxonName,Cells_L,Note\n"
    "NRSMAI20100101, Alpha una ,12.5,plain\n"
    "NRSMAI20100102,NA,,\"with, comma\"\n"
    "NRSMAI20100103,Beta nova,lots,x\n"
)


def test_empty_is_null_and_na_stays_text(spark, tmp_path):
    df = csv.read_survey_csv(spark, _write(tmp_path, EXPORT), {"Cells_L": T.DoubleType()})
    rows = [tuple(r) for r in df.orderBy("TRIP_CODE").collect()]
    assert rows == [("NRSMAI20100101", "Alpha una", 12.5, "plain"),
                    ("NRSMAI20100102", "NA", None, "with, comma"),
                    ("NRSMAI20100103", "Beta nova", None, "x")]
    assert dict(df.dtypes)["Cells_L"] == "double"


def test_null_tokens_and_leading_columns(spark, tmp_path):
    path = _write(tmp_path, EXPORT)
    df = csv.read_with_null_tokens(spark, path, ("NA",), {"Cells_L": T.DoubleType()})
    assert [r.TaxonName for r in df.orderBy("TRIP_CODE").collect()] == ["Alpha una", None, "Beta nova"]
    lead = csv.read_leading_columns(spark, path, 2)
    assert lead.columns == ["TRIP_CODE", "TaxonName"]


def test_quoted_line_breaks_and_header_case(spark, tmp_path):
    # A made-up export with a line break and doubled quotes inside a field.
    path = _write(tmp_path, 'CELLS_L,NOTE\n1.5,"two\nlines, ""quoted"""\n2.5,x\n')
    df = csv.read_survey_csv(spark, path, {"cells_l": T.DoubleType()}, line_breaks=True)
    assert [tuple(r) for r in df.orderBy("CELLS_L").collect()] == [(1.5, 'two\nlines, "quoted"'), (2.5, "x")]


def test_a_survey_from_csv_equals_the_one_from_parquet(spark, table_dir, tmp_path):
    root = data_root("sf0.001")
    for name in surveys.PHYTO_STATION_INPUTS:
        table = tb.read_table(spark, root, name)
        table.toDF(*[c.upper() for c in table.columns]).write.option("header", True).option("escape", '"').csv(str(tmp_path / f"{name}.csv"))
    want = sqlcheck.spark_bag(surveys.phyto_station_abundance(spark, root))
    spark.conf.set(tb.INPUT_FORMAT, "csv")
    try:
        got = sqlcheck.spark_bag(surveys.phyto_station_abundance(spark, str(tmp_path)))
    finally:
        spark.conf.unset(tb.INPUT_FORMAT)
    assert got == want and want
