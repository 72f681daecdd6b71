"""Column helpers and small operators on made-up rows, odd cases included."""

from datetime import date

from pyspark.sql import functions as F

from planktide.functions import clock, text
from planktide.operators import abundance as ab
from planktide.operators import taxonomy as tx


def test_binomial_and_name_rewrites(spark):
    # Made-up names: a null genus, a variety, doubled inner spaces, a one-word name, notes in brackets.
    df = spark.createDataFrame(
        [(None, "una"), ("Alpha", "una var. b"), ("Alpha  beta", None), ("Gamma", "rara (juvenile) (small)")],
        "genus string, species string")
    got = [r[0] for r in df.select(text.binomial("genus", "species")).collect()]
    assert got == ["NA una", "Alpha una", "Alpha NA", "Gamma rara"]
    names = spark.createDataFrame([("Richelia intracellularis (in Rhizosolenia)",), ("Richelia",), (None,),
                                   ("Beta  nova",)], "n string")
    out = names.select(text.first_two_words("n").alias("two"), text.strip_parentheticals("n").alias("bare"),
                       text.truncate_name_if("n", "Richelia").alias("cut")).collect()
    assert [tuple(r) for r in out] == [
        ("Richelia intracellularis", "Richelia intracellularis", "Richelia intracellularis"),
        ("Richelia NA", "Richelia", "Richelia NA"), ("NA NA", None, None), ("Beta ", "Beta  nova", "Beta  nova")]


def test_patterns_treat_dot_as_any_character_and_null_as_no_match(spark):
    df = spark.createDataFrame([("macfarlandi",), ("alpha spp",), ("cf. rara",), (None,)], "s string")
    got = [tuple(r) for r in df.select(text.matches_any("s", ["cf.", "spp."]),
                                       text.matches_none("s", ["cf.", "spp."])).collect()]
    assert got == [(True, False), (False, True), (True, False), (False, True)]
    kept = df.withColumnRenamed("s", "Species").filter(tx.species_level(["cf."]))
    assert sorted(r.Species for r in kept.collect()) == ["alpha spp"]


def test_decimal_text_and_nautical_zone(spark):
    df = spark.createDataFrame([(" -33.5 ",), ("NA",), ("",), ("n/a",), ("151",)], "t string")
    assert [r[0] for r in df.select(text.decimal_text_to_double("t")).collect()] == [-33.5, None, None, None, 151.0]
    lons = spark.createDataFrame([(151.2,), (-7.4,), (-7.6,), (7.5,), (0.0,), (None,)], "lon double")
    assert [r[0] for r in lons.select(clock.nautical_zone("lon")).collect()] == [
        "Etc/GMT-10", "Etc/GMT", "Etc/GMT+1", "Etc/GMT-1", "Etc/GMT", None]


def test_totals_sentinels_and_units(spark):
    df = spark.createDataFrame([("S1", "a", None), ("S1", "a", None), ("S2", "a", 3.0), ("S2", "a", None)],
                               "k string, t string, v double")
    got = sorted(tuple(r) for r in ab.total_by_sample(df, ["k", "t"], "v").collect())
    assert got == [("S1", "a", 0.0), ("S2", "a", 3.0)]
    vals = spark.createDataFrame([(-999.0,), (-1998.0,), (2500.0,), (None,)], "v double")
    assert [r[0] for r in vals.select(ab.per_m3_to_per_litre("v")).collect()] == [-999.0, -1.998, 2.5, None]


def test_first_row_per_taxon_orders_keys_nulls_last(spark):
    df = spark.createDataFrame(
        [(None, "A", date(2001, 1, 1)), ("S2", "A", date(2005, 1, 1)), ("S2", "A", date(2003, 1, 1)),
         ("S10", "A", date(2009, 1, 1)), ("S3", "B", None), ("S3", "B", date(2004, 1, 1))],
        "k string, taxon string, StartDate date")
    got = sorted(tuple(r) for r in ab.first_row_per_taxon(df, "k", "taxon").collect())
    # Binary order puts S10 before S2; a null date loses the tie to a real one.
    assert got == [("A", date(2009, 1, 1)), ("B", date(2004, 1, 1))]


def test_null_safe_join_and_sort(spark):
    left = spark.createDataFrame([("S1", 1), (None, 2)], "k string, v int")
    right = spark.createDataFrame([("S1", "x"), (None, "y")], "k string, w string")
    got = sorted((r.v, r.w) for r in ab.null_safe_key_join(left, right, "k", "inner").collect())
    assert got == [(1, "x"), (2, "y")]
    names = spark.createDataFrame([("beta",), (None,), ("Zeta",), ("alpha",)], "n string")
    assert [r.n for r in ab.sort_by_taxon(names, "n").collect()] == ["Zeta", "alpha", "beta", None]
