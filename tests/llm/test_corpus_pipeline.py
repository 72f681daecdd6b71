"""The pipeline on documents made up for the test, some with a doc_id that is missing or not their own."""

import random

import corpus_pipeline


def test_rows_without_a_doc_id_of_their_own_are_kept_apart(spark):
    # Addresses and texts are made up for the test.
    texts = [(None, "first note of ann@example.com about the harbour"), (None, "second and much longer note of the crew on deck"),
             (1, "all quiet on this side of the long grey pier"), (1, "ask bob@example.com for the keys of the old boat"),
             (2, "the same words twice in rows that share a number"), (2, "the same words twice in rows that share a number")]
    docs = spark.createDataFrame([(i, "log", t) for i, t in texts], "doc_id long, source string, text string")
    single = corpus_pipeline.keep_one_of_each_class(spark, docs, "")
    assert sorted(r.text for r in single.collect()) == sorted({t for _, t in texts})
    hidden = corpus_pipeline.mask_personal_data(spark, docs, "")
    want = sorted(t.replace("ann@example.com", "[email]").replace("bob@example.com", "[email]") for _, t in texts)
    assert sorted(r.text for r in hidden.collect()) == want
    mixed = corpus_pipeline.mix_to_weights(spark, docs, "")
    assert mixed.columns == docs.columns and {r.text for r in mixed.collect()} == {t for _, t in texts}


def test_whole_run_keeps_clean_documents_once_and_packs_them(spark, tmp_path):
    rng = random.Random(6)
    words = {"en": "the harbour boat sails under grey morning light with nets and crew".split(), "de": "das boot segelt unter grauem licht mit netzen und der mannschaft".split()}
    rows = [(i, " ".join(rng.choices(words[lang], k=60)), lang, "a" if i % 2 else None, 0.5) for i in range(80) for lang in [("en", "de")[i % 2]]]
    rows += [(100, rows[0][1], "en", "a", None), (101, None, None, "a", None), (102, "", None, None, None), (103, "12 34 !", None, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score double")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
        if name == "near duplicates":
            assert sorted(r["doc_id"] for r in kept.collect()) == list(range(80))
            assert {r["score"] for r in kept.collect()} == {0.5}
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in pieces.collect()} <= set(range(80)) and pieces.count() >= 80
    docs.limit(0).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
