from __future__ import annotations

import corpus_pipeline
from fleetlake.llm.storage import stored


def test_stages_keep_columns_and_drop_what_they_reject(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    extra = [(9001, "", "en", "s", 0), (9002, None, None, None, None), (9003, "12 34", "en", "s", 5)]
    docs = docs.unionByName(spark.createDataFrame(extra, docs.schema))
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, small_tables), name.replace(" ", "-"))
        assert docs.columns == columns
        assert docs.count() <= before
        before = docs.count()
    assert docs.where("doc_id > 9000").isEmpty()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_tables)
    assert packed.select("doc_id").distinct().count() == docs.count()
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), small_tables).isEmpty()


def test_texts_stay_without_known_or_main_language(spark, small_tables):
    schema = "doc_id long, text string, lang string"
    unlabelled = spark.createDataFrame([(1, "some words", None), (2, "12 34", None), (3, None, None), (4, "狐", None)], schema)
    kept = corpus_pipeline.keep_known_languages(spark, unlabelled, small_tables)
    assert {r.doc_id for r in kept.collect()} == {1, 4}
    parts = {"en": "the quick brown fox", "ru": "быстрая лиса прыгает", "el": "η γρήγορη αλεπού"}
    rows = [(i, text, lang) for i in range(20) for lang, text in parts.items()]
    mixed = spark.createDataFrame([*rows, (100, " ".join(parts.values()), None), (101, "5 !", None)], schema)
    kept = corpus_pipeline.keep_known_languages(spark, mixed, small_tables)
    assert {r.doc_id for r in kept.where("doc_id >= 100").collect()} == {100}
    assert kept.where("lang IS NULL").isEmpty()
    greek = corpus_pipeline.keep_known_languages(spark, mixed, small_tables, ("el",))
    assert {r.lang for r in greek.where("doc_id < 100").collect()} == {"el"}
