from __future__ import annotations

import itertools

import numpy as np

from fleetlake.llm.language import best_labels, document_languages, languages_of, learn_languages


def likeliest(scores: np.ndarray, penalty: float) -> float:
    steps, width = scores.shape
    return max(
        sum(scores[i, label] for i, label in enumerate(path)) - penalty * sum(a != b for a, b in itertools.pairwise(path))
        for path in itertools.product(range(width), repeat=steps)
    )


def test_viterbi_finds_the_likeliest_labels():
    texts = [np.random.default_rng(n).normal(size=(n, 3)).astype(np.float32) * 3 for n in (1, 5, 7, 5, 2)]
    for scores, path in zip(texts, best_labels(texts, 2.0), strict=True):
        value = scores[np.arange(len(path)), path].sum() - 2.0 * (np.diff(path) != 0).sum()
        assert np.isclose(value, likeliest(scores, 2.0), atol=1e-4)


def test_spans_scripts_and_odd_texts(spark):
    english = "the quick brown fox jumps over the lazy dog and then it runs away with the others"
    german = "der schnelle braune Fuchs springt über den faulen Hund und läuft dann mit den anderen weg"
    russian = "быстрая коричневая лиса прыгает через ленивую собаку и убегает вместе с другими"
    known = spark.createDataFrame(
        [(english, "en"), (german, "de"), (russian, "ru"), (None, "en"), (english, None)], "text string, lang string"
    )
    model = learn_languages(known)
    mixed = f"{english}. {german}."
    texts = [english, german, "лиса", mixed, None, "", "123 !?", "狐", f"İ {english}", "\u2764\ufe0f 5"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").coalesce(1)
    found = [r.l for r in rows.select("i", languages_of(rows.text, model).alias("l")).orderBy("i").collect()]
    assert [r.lang for r in found[:3]] == ["en", "de", "ru"]
    assert [(s.lang, mixed[s.start : s.end]) for s in found[3].spans] == [("en", english), ("de", german)]
    assert [(r.lang, r.score, r.spans) for r in found[4:7]] == [("und", 0.0, [])] * 3
    assert found[7].lang in ("de", "en", "ru")
    assert found[8].lang == "en"
    assert found[9].lang == "und"  # a mark without any letter


def test_words_of_another_script_get_a_language_written_in_it(spark):
    english = "the quick brown fox jumps over the lazy dog"
    russian, chinese = "быстрая лиса прыгает через собаку", "人们在北京的大学里学习数学和物理"
    known = spark.createDataFrame([(english, "en"), (russian, "ru"), (chinese, "zh")], "text string, lang string")
    texts = [f"{english} {part} {english}" for part in ("лиса", "我们在北京学习，人人都高兴")] + [f"{english}我们{english}", f"{english} \ufe0f"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").coalesce(1)
    found = [r.l for r in rows.select("i", languages_of(rows.text, learn_languages(known)).alias("l")).orderBy("i").collect()]
    spans = [[(s.lang, text[s.start : s.end]) for s in r.spans] for text, r in zip(texts, found, strict=True)]
    assert spans == [
        [("en", english), ("ru", "лиса"), ("en", english)],
        [("en", english), ("zh", "我们在北京学习，人人都高兴"), ("en", english)],
        [("en", english), ("zh", "我们"), ("en", english)],
        [("en", english)],
    ]


def test_copies_of_a_text_do_not_change_what_is_learnt(spark):
    texts = [("the quick brown fox", "en"), ("jumps over the dog", "en"), ("der schnelle Fuchs", "de")]
    once = spark.createDataFrame(texts, "text string, lang string")
    assert learn_languages(once) == learn_languages(once.unionByName(once.limit(1).crossJoin(spark.range(3000)).drop("id")))


def test_without_labels_nothing_is_determined(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    rows = spark.createDataFrame([("some words",)], "text string")
    assert rows.select(languages_of(rows.text, learn_languages(empty)).alias("l")).first().l.lang == "und"


def test_held_out_documents_are_recognised(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    truth = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    unseen = document_languages(spark, tables).where("held_out").join(truth, "doc_id")
    assert unseen.where("lang_pred = lang").count() > 0.98 * unseen.count()
