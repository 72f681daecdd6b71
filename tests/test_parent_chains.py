"""Parent-link walks on made-up change logs: long chains, cycles, unlisted parents, separate surveys."""

from planktide.operators.taxonomy import follow_parents


def test_follow_parents(spark, table_dir):
    # Made-up log: a chain of three links, a two-name cycle, a self-parent, a null parent,
    # a parent that is not listed, and the same names in another survey without links.
    rows = [("s1", "a", "b"), ("s1", "b", "c"), ("s1", "c", "d"), ("s1", "d", None),
            ("s1", "x", "y"), ("s1", "y", "x"), ("s1", "self", "self"), ("s1", "lone", "Outside"),
            ("s2", "a", None), ("s2", "b", "a")]
    parents = spark.createDataFrame(rows, "survey string, TaxonName string, ParentName string")
    got = {(r.survey, r.TaxonName): (r.root_name, r.depth, r.cyclic) for r in follow_parents(parents).collect()}
    assert got == {
        ("s1", "a"): ("d", 3, False), ("s1", "b"): ("d", 2, False), ("s1", "c"): ("d", 1, False),
        ("s1", "d"): ("d", 0, False), ("s1", "x"): (None, 2, True), ("s1", "y"): (None, 2, True),
        ("s1", "self"): ("self", 0, False), ("s1", "lone"): ("Outside", 1, False),
        ("s2", "a"): ("a", 0, False), ("s2", "b"): ("a", 1, False),
    }
