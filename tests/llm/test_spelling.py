"""Spelling variants against a comparison of all words; the texts are made up for the test."""

import random
import re
import zlib
from collections import Counter

import pytest

from planktide.llm.spelling import count_words, group_variants, near_words


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i:] == b[i + 1:]


def plain_counts(docs):
    n = Counter()
    for doc_id, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            n[run if h % 199 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    return {w: k for w, k in n.items() if len(w) >= 6 and k >= 5}


def plain_groups(n):
    out, form = set(), {}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 5 * n[w] else None
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n[w], len(near[w]), n[form[w]] if form[w] else None))
    return out


def test_texts_equal_plain_comparison(spark):
    rng = random.Random(3)
    words = ["".join(rng.choice("abcÀéÿÉ") for _ in range(rng.randint(5, 8))) for _ in range(40)] + ["aaaaaa", "aaaaaaa", "aaaaaaaa", "Banana", "bananas", "anana"]
    docs = [(i, " ".join(rng.choices(words, [1 / (1 + k)**1.5 for k in range(len(words))], k=400)).replace("b", rng.choice("bB"))) for i in range(150)]
    docs += [(900, None), (901, ""), (902, "12 ×÷ _ - ß"), (903, "repeat " * 30000), (904, "y" * 300000)]
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, word int")
    want = plain_groups(plain_counts(docs))
    assert {tuple(r) for r in group_variants(count_words(table)).collect()} == want
    assert any(w[1] for w in want)


@pytest.mark.parametrize("letters,seed", [("ab", 1), ("abcd", 2), ("abcdefghijklmnop", 3)])
def test_no_near_pair_is_missed(spark, letters, seed):
    rng = random.Random(seed)
    words = {"".join(rng.choice(letters) for _ in range(rng.randint(6, 10))) for _ in range(250)}
    for w in list(words)[:120]:
        i = rng.randrange(len(w))
        words |= {w[:i] + w[i + 1:], w[:i] + rng.choice(letters) + w[i:], w[:i] + rng.choice(letters) + w[i + 1:]}
    words = sorted(w for w in words if len(w) >= 6)
    got = near_words(spark.createDataFrame([(w,) for w in words], "word string"))
    assert {tuple(r) for r in got.collect()} == {(a, b) for i, a in enumerate(words) for b in words[i + 1:] if one_edit(a, b)}


def test_chain_of_forms_and_empty_table(spark):
    rows = [("planktan", 5), ("plankton", 30), ("planktons", 200), ("planktonse", 4000), ("copepod", 9)]
    got = {r["word"]: (r["form"], r["root"]) for r in group_variants(spark.createDataFrame(rows, "word string, n long")).collect()}
    assert got == {"planktan": ("plankton", "planktonse"), "plankton": ("planktons", "planktonse"), "planktons": ("planktonse", "planktonse"),
                   "planktonse": (None, "planktonse"), "copepod": (None, "copepod")}
    assert group_variants(spark.createDataFrame([], "word string, n long")).collect() == []
