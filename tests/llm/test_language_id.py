import pytest

from stridelake.llm import language_id
from stridelake.llm.language_id import (
    TrainingConfig,
    identify_language,
    train_language_model,
)
from tests.llm.corpus import make_documents_df, edge_case_rows, generate_text

# Synthetic languages. "cc" uses two scripts so that a single centroid cannot represent it.
LANGUAGE_SYLLABLES = [
    ("aa", "ka lo mi ner tu sha".split()),
    ("bb", "ka lo zé vo ü ñi".split()),
    ("cc", "dra go mir sla vo".split()),
    ("cc", "дра го мир сла во".split()),
]


def make_labelled_rows(seed, count, n_words):
    texts = [
        (generate_text((seed, n), n_words, syllables), lang)
        for lang, syllables in LANGUAGE_SYLLABLES
        for n in range(count)
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(texts)]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *make_labelled_rows("long", 30, 200),
        *make_labelled_rows("short", 30, 15),
        (1, "12", "dd"),
        (2, "no label", None),
        (3, None),
    ]
    return train_language_model(
        make_documents_df(spark, rows, clashing=True),
        TrainingConfig(docs_per_language=50),
    )


def predict(spark, rows, model):
    predictions = make_documents_df(spark, rows, clashing=True).select(
        "text", "lang", identify_language("text", model).alias("it")
    )
    return predictions.select("text", "lang", "it.*").collect()


def test_identifies_language_of_held_out_texts(spark, model):
    predictions = predict(spark, make_labelled_rows("held out", 25, 40), model)
    assert all(
        row.lang_pred == row.lang and row.score > 0.8 and not row.rejected
        for row in predictions
    )
    assert (
        set(model.value.languages) == {"aa", "bb", "cc"}
        and model.value.languages.count("cc") > 1
    )


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_text(1, 300, LANGUAGE_SYLLABLES[3][1])} {generate_text(2, 30_000, LANGUAGE_SYLLABLES[0][1]).upper()}"
    assert predict(spark, [(1, text)], model)[0].lang_pred == "aa"


def test_rejects_unknown_language(spark, model):
    (row,) = predict(spark, [(1, generate_text(1, 100, "θε ός ka wyx".split()))], model)
    assert row.rejected and row.lang_pred in ("aa", "bb", "cc")


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [*edge_case_rows(), (1, "12 + 3 😀"), (2, "漢")]
    predictions = predict(spark, rows, model)
    assert len(predictions) == len(rows)
    for row in predictions:
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        assert 0 <= row.score <= (row.lang_pred != "und")


def test_predicts_undetermined_with_empty_training_set(spark):
    (row,) = predict(
        spark, [(1, "some words")], train_language_model(make_documents_df(spark, []))
    )
    assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)


def test_training_raises_on_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="at most 2"):
        train_language_model(make_documents_df(spark, make_labelled_rows(1, 1, 5)))
