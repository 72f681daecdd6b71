"""Operators on texts against plain Python versions, on small made-up rows with odd cases among them."""

import hashlib
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from planktide.llm import language, language_model, mixing, near_duplicates, packing, personal_data, quality, repeats, token_counts
from planktide.llm.tokens import WordEncoder, tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, score string, length string, size string, root string"


def texts(n=120):
    """Made-up prose in two invented languages with copies, near copies, long and empty texts and nulls."""
    pick = random.Random(4)
    words = {k: ["".join(pick.choices(letters, k=pick.randint(2, 8))) for _ in range(300)] for k, letters in (("aa", "abcdehilot"), ("bb", "mnrstuvzéü"))}
    rows = [(i, " ".join(pick.choices(words[k], k=pick.randint(60, 200))) + ".\n", k) for i, k in enumerate(pick.choices(["aa", "bb"], k=n))]
    copied = rows[3][1]
    rows += [(n, copied, "aa"), (n + 1, copied.replace(" ", "  ", 1), "aa"), (n + 2, copied + "one more", "aa"), (n + 3, rows[5][1][50:400], "aa")]
    rows += [(n + 4, None, "aa"), (n + 5, "", "bb"), (n + 6, " \n\t", None), (n + 7, "é", "bb"), (n + 8, rows[7][1] * 40, None), (n + 9, "ab " * 500, "aa")]
    return rows


@pytest.fixture(scope="module")
def rows():
    return texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The rows with extra columns that are named like results of the operators."""
    return spark.createDataFrame([(i, t, k, f"s{i % 3}" if i % 7 else None, "x", "x", "x", "x") for i, t, k in rows], SCHEMA).cache()


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeats_equal_a_search_of_every_window(docs, rows, nothing):
    seen, want = set(), {}
    for i, text, _ in rows:
        data = (text or "").encode()
        cut = np.zeros(len(data), bool)
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                cut[p:p + 100] = True
            seen.add(data[p:p + 100])
        want[i] = bytes(np.frombuffer(data, np.uint8)[~cut])
    got = {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(docs).collect()}
    assert got == want
    assert repeats.remove_repeats(nothing).count() == 0


def test_a_phrase_in_many_surroundings_is_not_compared_in_one_task(spark, monkeypatch):
    pick, phrase = random.Random(8), "".join(random.Random(9).choices("abcdefgh ", k=130))
    texts = ["".join(pick.choices("mnopqrst ", k=90)) + phrase + "".join(pick.choices("mnopqrst ", k=90)) for _ in range(200)]
    compare, sizes = repeats.compare_runs, []

    def counted(contexts, length):
        sizes.append(contexts.count())
        return compare(contexts, length)

    monkeypatch.setattr(repeats, "compare_runs", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: bytes(r.kept).decode() for r in repeats.remove_repeats(docs, most_compared=20).collect()}
    seen = set()
    for i, text in enumerate(texts):
        cut = np.zeros(len(text), bool)
        for p in range(len(text) - 99):
            if text[p:p + 100] in seen:
                cut[p:p + 100] = True
            seen.add(text[p:p + 100])
        assert got[i] == "".join(c for c, gone in zip(text, cut) if not gone)
    assert sizes[0] < 200


def test_maximal_repeats_have_all_occurrences():
    data, order, common = repeats.suffix_array([b"xabcdey", b"zabcdew", b"qabcdy"])
    found = {(size, tuple(sorted(at.tolist()))) for size, at in repeats.maximal_repeats(data, order, common, 4)}
    assert found == {(5, (1, 9)), (4, (1, 9, 17))}


def test_near_duplicates_equal_all_pairs(docs, rows, nothing):
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := words_of(t)) else set() for i, t, _ in rows}
    want = {i: sum(i != j and len(a & b) >= 0.8 * len(a | b) for j, b in sets.items() if a and b) for i, a in sets.items()}
    got = near_duplicates.near_duplicates(docs).collect()
    assert {r.doc_id: r.n_links for r in got} == want
    assert {r.class_id for r in got if r.doc_id in (3, 120, 121, 122)} == {3}
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_a_common_passage_alone_does_not_bring_texts_together(spark):
    random.seed(4)
    passage = " ".join(f"common{i}" for i in range(60))
    rows = [(i, passage + " " + " ".join(f"w{random.random()}" for _ in range(50))) for i in range(1500)]
    docs = spark.createDataFrame(rows + [(1500, rows[7][1] + " more")], "doc_id long, text string")
    signed = near_duplicates.signatures(docs, near_duplicates.prefix_length())
    met = signed.select(F.posexplode("nodes")).groupBy("pos", "col").count().filter("count > 1").agg(F.sum("count")).first()[0]
    assert met > 1000 and near_duplicates.partners(signed).select("a").distinct().count() < 50
    assert {r.doc_id for r in near_duplicates.near_duplicates(docs).filter("n_links > 0").collect()} == {7, 1500}


def test_near_duplicates_among_repeated_and_missing_ids(spark):
    text = " ".join(f"word{i}" for i in range(100))
    rows = [(None, text), (None, text + " end"), (None, "other"), (3, text + " stop"), (3, "something else"), (3, "something else")]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_links) for r in got) == [(0, 0), (0, 2), (0, 2), (3, 1), (3, 1), (3, 2)]


def test_signature_prefix_is_shortened_until_recall():
    assert near_duplicates.prefix_length(0.8, 20, 0.999) == 5
    assert near_duplicates.prefix_length(0.8, 20, 0.9999) < 5


def test_languages_on_held_out_texts(docs, nothing):
    model = language.fit_languages(docs.filter("doc_id % 4 <> 2"))
    got = language.predict_languages(docs.filter("doc_id % 4 = 2"), model).select("doc_id", "lang", "lang_pred", "score").collect()
    assert np.mean([r.lang == r.lang_pred for r in got if r.doc_id < 120]) > 0.95
    assert all(0 <= r.score <= 1 for r in got)
    assert {r.doc_id: r.lang_pred for r in language.predict_languages(docs, model).collect()}[124] == "und"
    assert language.fit_languages(nothing) is None
    assert {r.lang_pred for r in language.predict_languages(docs, None).collect()} == {"und"}


def test_language_sample_holds_few_copies_of_a_frequent_text(spark):
    rows = spark.range(20000).selectExpr("if(id % 2 = 0, 'the same text again', concat('text ', id)) as text", "'en' as lang")
    assert 300 < len(language.labelled_sample(rows, 400)) < 500


def test_language_model_beats_word_frequencies(docs, rows, nothing):
    got = language_model.score_texts(docs.select("doc_id", "text"), docs.filter("doc_id % 7 <> 2"), common=50).collect()
    counts, ends = {}, 0
    for i, text, _ in rows:
        if i % 7 != 2:
            ends += 1
            for w in words_of((text or "").lower()):
                counts[w] = counts.get(w, 0) + 1
    total, distinct = sum(counts.values()) + ends, len(counts) + 1
    for r in got:
        own = [counts.get(w, 0) for w in words_of((dict((i, t) for i, t, _ in rows)[r.doc_id] or "").lower())] + [ends]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(c > 0 for c in own), total)
        assert r.base_score == pytest.approx(sum(np.log10((c + 1) / (total + distinct + 1)) for c in own))
    held = [r for r in got if r.doc_id % 7 == 2 and r.doc_id < 120]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert language_model.score_texts(docs.select("doc_id", "text"), nothing).filter("n_known > 0").count() == 0


@pytest.mark.parametrize("size, bias", [(1, 0), (100, 0), (3000, 0), (3000, 120), (3000, -150)])
def test_language_model_probabilities_add_up_to_one(size, bias):
    # A made-up model with random vectors.
    random_state = np.random.default_rng(1)
    share = random_state.pareto(1, size) + 0.01
    vectors = random_state.normal(0, 0.7, (size, 3 * language_model.WIDTH + 1))
    vectors[:, -1] = np.log(share / share.sum()) + bias
    model = language_model.Model(share / share.sum(), vectors.astype(np.float16))
    groups = language_model.group_symbols(model)
    assert sorted(np.concatenate(groups.members)) == list(range(size))
    for before in random_state.integers(0, size, (5, 2)):
        symbols = np.column_stack([np.tile(before, (size, 1)), np.arange(size)]).ravel().astype(np.int32)
        found = language_model.log_probabilities(model, groups, symbols, np.arange(2, 3 * size, 3))
        assert (10 ** found).sum() == pytest.approx(1, abs=1e-4)


def test_language_model_tells_words_of_like_endings_apart(spark):
    # Made-up sentences: all colours and all things end alike and occur equally often, but each thing has one colour.
    pick = random.Random(6)
    pairs = [(f"{a}ish", f"{b}ing") for a, b in zip("abcdefghijklmnopqrstuvwxyz" * 2, "zyxwvutsrqponmlkjihgfedcba" * 2)][:26]
    training = [" ".join(f"the {a} {b}" for a, b in pick.sample(pairs, 26)) for _ in range(60)]
    asked = [f"the {a} {b}" for a, b in pairs] + [f"the {a} {b}" for (a, _), (_, b) in zip(pairs, pairs[1:] + pairs[:1])]
    tables = [spark.createDataFrame(list(enumerate(t)), "doc_id long, text string") for t in (asked, training)]
    got = {r.doc_id: r.score for r in language_model.score_texts(*tables).collect()}
    assert all(got[i] > got[i + 26] + 0.5 for i in range(26))


def test_mix_meets_its_targets(docs, nothing):
    got = mixing.mix_sources(docs).collect()
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert sum(r.copies * r.size for r in own) == pytest.approx(own[0].target, rel=0.05)
        assert max(r.copies for r in own) <= 2
    assert sum({r.source: r.target for r in got}.values()) == pytest.approx(1.5 * sum(r.size for r in got))
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_sources(docs.repartition(3)).collect()))
    assert mixing.mix_sources(nothing).count() == 0


def test_quality_statistics_and_verdict(spark, docs, rows, nothing):
    labels = spark.createDataFrame([(i, k == "aa") for i, _, k in rows[:120]], "doc_id long, good boolean")
    got = {r.doc_id: r for r in quality.judge_quality(docs, labels).collect()}
    for i, text, _ in rows:
        words = words_of(text)
        threes = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        twice = {k + j for k, t in enumerate(threes) if threes.count(t) > 1 for j in range(3)} if len(words) < 600 else None
        assert (got[i].n_words, got[i].word_chars) == (len(words), sum(map(len, words)))
        assert twice is None or got[i].n_repeat_words == len(twice)
    assert np.mean([got[i].kept == (k == "aa") for i, _, k in rows[:120]]) > 0.9
    assert quality.judge_quality(nothing, labels.limit(0)).count() == 0


def test_long_words_take_linear_time():
    """One long word in a text with a digit used to be searched from each of its letters."""
    began = time.process_time()
    assert personal_data.possible_spans("a" * 1_000_000 + " 1 " + "\u4e2d" * 1_000_000 + " user77x", []) == [(2_000_004, 2_000_011)]
    assert time.process_time() - began < 2
    plain = re.compile(r"[^\s,;:\"'()<>\[\]=]*[0-9@][^\s,;:\"'()<>\[\]=]*")
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choices("ab1@ ,=(.", k=rng.randint(0, 14)))
        assert [m.span() for m in personal_data.UNKNOWN.finditer(text)] == [m.span() for m in plain.finditer(text)]


def test_personal_data(spark, nothing):
    # All identifiers here are made up for the test.
    known = [(i, f"please write to user id {c}{i}@mail.example.com today") for i, c in enumerate("abcdefghijkl")]
    odd = [(20, "please write to user id zq-77-1x9 today"), (21, None), (22, ""), (23, "1.2.3.4 and 999.1.1.1, 4111 1111 1111 1111 or +1 (555) 010-9999"), (24, "a" * 50000 + "@")]
    docs = spark.createDataFrame(known + odd, "doc_id long, text string")
    found = personal_data.find_personal_data(docs)
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in found.collect()}
    assert got[20] == [("email", 24, 33)]
    assert [k for k, _, _ in got[23]] == ["ip", "card", "phone"]
    assert got[21] == got[22] == got[24] == []
    hidden = {r.doc_id: r.text for r in personal_data.masked(docs, found).collect()}
    assert hidden[0] == "please write to user id [email] today" and hidden[21] is None
    assert personal_data.find_personal_data(nothing).count() == 0


def test_numbers_in_groups_are_found_whole(spark):
    # All numbers here are made up for the test.
    known = [(i, f"please call me on +44 20 7946 {i:04} before noon") for i in range(12)]
    grouped = ["020 7946 0958", "555 123 4567", "(017) 555-7713", "DE89 3704 0044 0532", "GB29 NWBK 6016 1331 9268 19", "555.123.4567"]
    docs = spark.createDataFrame(known + [(20 + i, f"please call me on {g} before noon") for i, g in enumerate(grouped)], "doc_id long, text string")
    hidden = {r.doc_id: r.text for r in personal_data.masked(docs, personal_data.find_personal_data(docs)).collect()}
    assert set(hidden.values()) == {"please call me on [phone] before noon"}
    assert personal_data.possible_spans("(555 123 4567) at 2021-03-04 12:30, 12 34", []) == [(1, 13), (18, 28)]


def test_emails_equal_their_pattern():
    # Made-up strings of the signs that matter in an address.
    pick, pattern = random.Random(5), re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for _ in range(20000):
        text = "".join(pick.choices("ab1@@..-% é", k=pick.randint(0, 25)))
        assert list(personal_data.emails(text)) == [m.span() for m in pattern.finditer(text)]
    assert list(personal_data.emails("a@" * 300_000)) == []


def test_packing_fills_sequences_and_keeps_every_id(docs, rows, nothing):
    path = tokenizer_file()
    pieces = packing.token_pieces(docs, path, most=300)
    encode = WordEncoder(path, 4).tokenizer.encode
    ids = {}
    for r in pieces.orderBy("doc_id", "piece").collect():
        ids[r.doc_id] = ids.get(r.doc_id, b"") + bytes(r.ids)
    assert ids == {i: np.array(encode(t or "", add_special_tokens=False).ids + [1], "<u4").tobytes() for i, t, _ in rows}
    packed = packing.pack_pieces(pieces.drop("ids"), 300, partition_pieces=40).toPandas()
    for _, own in packed.sort_values("offset").groupby("sequence_id"):
        assert (own["offset"] == own["length"].cumsum() - own["length"]).all() and own["length"].sum() <= 300
    assert len(packed) == pieces.count()
    assert packed["sequence_id"].nunique() <= 1.1 * packing.fewest_bins(packed["length"].to_numpy(), 300)
    assert packing.pack_pieces(packing.token_pieces(nothing, path).drop("ids")).count() == 0


def test_bound_counts_what_no_packing_can_avoid():
    assert packing.fewest_bins(np.array([51] * 7), 100) == 7
    assert packing.fewest_bins(np.array([34] * 7), 100) == 4


def test_token_counts_across_blocks(spark):
    ids = [5, 9, 5, 7, 7, 7, 7, 9, 9, 3]
    files = spark.createDataFrame([("a", bytearray(np.array(ids, "<u2").tobytes())), ("b", bytearray()), ("c", None)], "path string, content binary")
    for block in (1, 2, 3, 100):
        got = token_counts.count_tokens(files, 9, 2, block).orderBy("document").collect()
        assert [(r.start, r.n_tokens) for r in got] == [(0, 1), (2, 5), (8, 0), (9, 1)]
