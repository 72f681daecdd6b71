"""Wide survey tables and CSV imports on small input made up for the test, some of it deliberately broken."""

import csv
import datetime as dt
import io
import random

from pyspark.sql import functions as F
from planktide.plans import combined
from planktide.sources.csv import split_fields, split_records

LONG = "kingdom string, ProjectNumber int, Latitude double, Longitude double, SampleDateUTC timestamp, taxon string, value double"
NOON = dt.datetime(2012, 6, 1, 12)


def test_splitting_equals_the_csv_module(spark):
    rng = random.Random(8)
    texts = []
    for _ in range(200):
        rows = [["".join(rng.choice('ab,"\n \r') for _ in range(rng.randint(0, 6))).strip("\r") for _ in range(rng.randint(1, 4))] for _ in range(rng.randint(1, 5))]
        out = io.StringIO()
        csv.writer(out, lineterminator=rng.choice(["\n", "\r\n"]), quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])).writerows(rows)
        texts.append((out.getvalue()[:None if rng.random() < 0.5 else -1].rstrip("\r"), rows))
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "i int, content string")
    got = df.select("i", F.transform(split_records("content"), split_fields).alias("rows")).collect()
    for r in got:
        assert r["rows"] == texts[r["i"]][1], texts[r["i"]]


def test_wide_rows_are_filled_between_sparse_columns(spark):
    """First, last and neighbouring columns, one not yet counted, and an event without taxa."""
    cells = spark.createDataFrame([(1.0, "a", 2.0), (1.0, "c", -1.0), (1.0, "d", 4.0), (2.0, "e", 5.0), (3.0, None, -1.0)], "Latitude double, taxon string, value double").selectExpr(
        "Latitude", "0D AS Longitude", "timestamp'2010-01-01' AS SampleDateUTC", "taxon", "value")
    wide = combined.wide_table(cells, {t: t for t in "abcde"})
    assert "try_element_at" not in wide._jdf.queryExecution().analyzed().toString()
    assert sorted((r.Latitude, r.a, r.b, r.c, r.d, r.e) for r in wide.collect()) == [(1, 2, 0, None, 4, 0), (2, 0, 0, 0, 0, 5), (3, 0, 0, 0, 0, 0)]
