"""Languages of documents: held-out accuracy, subwords one by one, and odd texts."""

import math

import numpy as np
import pyarrow as pa

from tests.conftest import data_dir
from zilex.llm import jobs
from zilex.llm.language import LanguageModel, calibrate, fit_model, identify_language, subwords, train_language


def test_held_out_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "lang", "text")
    rows = jobs.identify_document_language(spark, data_dir("sf0.01")).join(docs, "doc_id").collect()
    assert len(rows) == docs.count()
    judged = [r for r in rows if r.held_out and r.lang]
    assert len(judged) > 150 and np.mean([r.lang == r.lang_pred for r in judged]) >= 0.97
    assert np.mean([r.lang == r.lang_pred for r in judged if r.reliable]) >= 0.98
    assert np.mean([r.reliable for r in judged]) >= 0.9
    assert all(0 <= r.score <= 1 for r in rows)


def test_subwords_are_those_of_single_words():
    texts = ["Ab-cDé 12!", "", None, "x", "  ab", "ßß ßß"]

    def plain(text):
        found = []
        for word in "".join(c.lower() if c.isalpha() else " " for c in text or "").split():
            data = b" " + word.encode() + b" "
            found += [data[i : i + n] for n in (2, 3, 4) for i in range(len(data) - n + 1)]
        return sorted(found)

    names = {}
    for first, last, buckets, text_of in subwords(pa.array(texts)):
        for i in range(first, last):
            want, got = plain(texts[i]), buckets[text_of == i - first].tolist()
            assert len(want) == len(got)
    for word in ("ab", "cdé", "x", "ßß"):  # equal words have equal subwords, wherever they stand
        for text in (word, f"{word.upper() if word != 'ßß' else word}", f"1{word}?"):
            ((_, _, buckets, _),) = subwords(pa.array([text]))
            assert names.setdefault(word, sorted(buckets)) == sorted(buckets)


def test_texts_without_letters_and_clashing_columns(spark):
    texts = [None, "", " \n", "123 !? 🙂", "the hat", "der hut", "the hat " * 50_000]
    rows = spark.createDataFrame([(i, t, "mine", 7) for i, t in enumerate(texts)], "doc_id long, text string, language string, place int")
    labelled = spark.createDataFrame(
        [(i, *t) for i, t in enumerate([("the cat", "en"), ("die katze", "de"), (None, "fr"), ("le chat", None)] * 40)],
        "doc_id long, text string, lang string",
    )
    model = train_language(labelled)
    assert model.languages == ["de", "en"]
    got = {r.doc_id: r for r in identify_language(rows, model).collect()}
    assert [got[i].language for i in range(7)] == ["und"] * 4 + ["en", "de", "en"]
    assert [(r.language_score, r.language_reliable) for r in (got[0], got[3])] == [(0, False)] * 2 and got[0].place == 7


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert train_language(none) is None and train_language(none.limit(0)) is None
    assert [r.language for r in identify_language(none, None).collect()] == ["und"]
    assert identify_language(none.limit(0), None).collect() == []


def test_sample_is_bounded_per_language(spark, monkeypatch):
    seen = []
    monkeypatch.setattr("zilex.llm.language.fit_model", lambda samples: seen.extend(samples))
    many = spark.range(3000).selectExpr("id AS doc_id", "concat('word ', id) AS text", "if(id % 100 = 0, 'rare', 'usual') AS lang")
    train_language(many, most=40)
    assert sum(s[0] == "usual" for s in seen) == 40 and sum(s[0] == "rare" for s in seen) == 30


def test_calibration_rejects_what_is_often_wrong():
    model = LanguageModel(["a", "b"], np.zeros((1, 2)), np.zeros(2))
    sure, unsure = [[4.0, 0.0]] * 100, [[1.0, 0.0]] * 100
    answers = np.array([0] * 100 + [0, 1] * 50)
    calibrate(model, np.array(sure + unsure), answers, 0.99)
    assert 0.5 < model.reliable and math.isclose(model.reliable, 1 / (1 + math.exp(-4 * model.sharpness)))


def test_one_language_only():
    model = fit_model([("en", np.array([1, 2]), np.array([0.5, 0.5]))] * 10)
    assert model.probabilities(pa.array(["word"])).tolist() == [[1.0]]
