"""Grouping of spelling variants: words one inserted, deleted or replaced character apart.

Candidates come from pivotal grams. Of a word's bigrams, ordered from rare to frequent, the first
three (and those equal to the third) are its prefix, and two of them that share no character are its
pivots. One edit leaves at least one pivot whole, so of two near words the one whose prefix ends
earlier has a pivot in the other's prefix, shifted by no more than the edit moves it. Only words that
meet there are compared. All steps are Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planktide.llm.staging import small_side, staged

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LETTERS = r"[A-Za-zÀ-ÿ]"
#: Every how many-th run of letters, by its hash, loses a character.
SLIP_EVERY = 199
LEAST_LENGTH = 6
LEAST_COUNT = 5
#: A word's form is this many times as frequent, at least.
LEAST_RATIO = 5
#: Grams of a prefix: as many as one edit can change, and one more.
PREFIX = 3


def with_slips(run: Column, doc_id: Column, every: int = SLIP_EVERY) -> Column:
    """``run``, or with one character less if ``every`` divides the hash of doc_id and run."""
    h = F.crc32(F.concat(doc_id.cast("string"), F.lit(":"), run).cast("binary"))
    at = (h % F.length(run)).cast("int")
    return F.when(h % every == 0, F.concat(F.substring(run, F.lit(1), at), F.substring(run, at + 2, F.length(run)))).otherwise(run)


def count_words(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """word and n: the runs of letters of all texts, A-Z in lower case, that are long and frequent enough.

    Some runs lose a character first, see ``with_slips``; with a null doc_id none does. Runs that
    are too short before that are too short after it and aren't looked at.
    """
    runs = F.regexp_extract_all(F.translate("text", CAPITALS, CAPITALS.lower()), F.lit(f"{LETTERS}{{{least_length},}}"), F.lit(0))
    found = docs.select("doc_id", F.explode(runs).alias("run"))
    word = F.coalesce(with_slips(F.col("run"), F.col("doc_id")), F.col("run"))
    return found.select(word.alias("word")).filter(F.length("word") >= least_length).groupBy("word").agg(
        F.count("*").alias("n")).filter(F.col("n") >= least_count)


def _least_pair(prefix: Column) -> Column:
    """Two grams of ``prefix`` without a common character whose frequencies add up to the least.

    Goes through the grams in the order of their places. For each it keeps the rarest gram that ends
    before it begins, and the best pair so far.
    """
    grams = F.array_sort(F.transform(prefix, lambda g: F.struct(g["at"].alias("at"), g["n"].alias("n"), g["gram"].alias("gram"))))

    def pair_with_rarest(b: Column) -> Column:
        before = F.filter(grams, lambda a: a["at"] <= b["at"] - 2)
        rarest = F.array_min(F.transform(before, lambda a: F.struct(a["n"], a["at"], a["gram"])))
        return F.when(rarest.isNotNull(), F.struct((rarest["n"] + b["n"]).alias("cost"), rarest["at"].alias("at1"), rarest["gram"].alias("gram1"),
                                                   b["at"].alias("at2"), b["gram"].alias("gram2")))

    best = F.array_min(F.filter(F.transform(grams, pair_with_rarest), lambda p: p.isNotNull()))
    return F.array(F.struct(best["at1"].alias("at"), best["gram1"].alias("gram")), F.struct(best["at2"].alias("at"), best["gram2"].alias("gram")))


def with_grams(words: DataFrame) -> DataFrame:
    """``words`` with length, prefix and pivots, and last, the place of the prefix's end in the order of grams.

    There are no more different bigrams than pairs of letters, so their counts fit in every task.
    """
    bigrams = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.struct(i.alias("at"), F.substring(F.col("word"), i, F.lit(2)).alias("gram")))
    placed = words.select("word", F.explode(bigrams).alias("g")).select("word", "g.at", "g.gram")
    counts = placed.groupBy("gram").agg(F.count("*").alias("n"))
    listed = placed.join(F.broadcast(counts), "gram").groupBy("word").agg(F.array_sort(F.collect_list(F.struct("n", "gram", "at"))).alias("grams"))
    last = F.col("grams")[PREFIX - 1]
    within = F.filter("grams", lambda g: F.struct(g["n"], g["gram"]) <= F.struct(last["n"], last["gram"]))
    return listed.select("word", F.length("word").alias("length"), within.alias("prefix"), _least_pair(F.slice("grams", 1, PREFIX)).alias("pivots"),
                         F.struct(last["n"].alias("n"), last["gram"].alias("gram")).alias("last"))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of ``words`` (word; each once, of four characters or more) exactly one edit apart, each pair once: a, b.

    A pivot and a prefix gram meet only where one edit can put them: at the same place in words of one
    length; at the same or the next place where the other word is longer, at the same or the previous
    one where it is shorter.
    """
    words = staged(with_grams(words))
    moves = F.array(*[F.struct(F.lit(by).alias("by"), F.lit(longer).alias("longer")) for by, longer in ((0, 0), (0, 1), (1, 1), (0, -1), (-1, -1))])
    pivots = words.select(F.col("word").alias("a"), "length", F.col("last").alias("last_a"), F.explode("pivots").alias("g")).select(
        "a", "last_a", "length", "g", F.explode(moves).alias("m")).select(
        "a", "last_a", "g.gram", (F.col("g.at") + F.col("m.by")).alias("at"), (F.col("length") + F.col("m.longer")).alias("length"))
    prefixes = words.select(F.col("word").alias("b"), "length", F.col("last").alias("last_b"), F.explode("prefix").alias("g")).select(
        "b", "last_b", "length", "g.gram", "g.at")
    met = pivots.join(prefixes, ["gram", "at", "length"]).filter("last_a <= last_b and a <> b").filter(F.levenshtein("a", "b", 1) == 1)
    return met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """word and root for every word of ``forms`` (word, form): the last word reached from form to form.

    A form is always more frequent than its word, so there is no circle. Each round doubles the steps taken.
    """
    now = staged(forms.select("word", F.col("form").alias("root")))
    while True:
        further = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = staged(now.join(small_side(further), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        now = step.select("word", "root")
        if step.filter("moved").isEmpty():
            return now


def group_variants(words: DataFrame, least_ratio: int = LEAST_RATIO) -> DataFrame:
    """Spelling variants among counted words (word, n): word, form, root, n, n_near, form_n.

    form is the near word with the largest n (of equals the smallest in the order of code points) if
    its n is at least ``least_ratio`` times the word's, else null. root is the last word reached from
    form to form, the word itself if it has none. n_near counts near words. An empty table gives an
    empty result.
    """
    words = staged(words.select("word", "n"))
    pairs = staged(near_words(words.select("word")))
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near")).unionByName(pairs.select(F.col("b").alias("word"), F.col("a").alias("near")))
    counted = both.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = counted.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    near = words.join(best, "word", "left").withColumn("form_n", -F.col("best.less"))
    near = near.withColumn("form_n", F.when(F.col("form_n") >= least_ratio * F.col("n"), F.col("form_n")))
    near = staged(near.select("word", F.when(F.col("form_n").isNotNull(), F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
    roots = follow_forms(near.filter("form is not null"))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def group_corpus_variants(spark: SparkSession, root: str) -> DataFrame:
    """Spelling variants among the longer words of all documents; null texts have none."""
    return group_variants(count_words(spark.read.parquet(f"{root}/documents.parquet")))
