"""Tests for language identification, measuring accuracy on held-out texts."""

import numpy as np
import pytest
from pyspark.sql.functions import substring

from shopstrata.llm.corpus import load
from shopstrata.llm.language import LanguageModel, iter_subword_buckets
from shopstrata.llm.queries import document_languages
from tests.llm.corpora import generate_text, table

EXAMPLES_SCHEMA = "lang string, text string"
# Three synthetic languages with overlapping alphabets.
ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "abijmnöü"}


@pytest.fixture(scope="module")
def examples():
    rows = [
        (lang, generate_text(40, n, alphabet))
        for lang, alphabet in ALPHABETS.items()
        for n in range(30)
    ]
    return rows + [rows[0]] * 200 + [(None, "abc"), ("zz", None), ("zz", "123 !")]


@pytest.fixture(scope="module")
def model(spark, examples):
    return LanguageModel.fit(
        table(spark, examples, EXAMPLES_SCHEMA, count=0, language=0), steps=500
    )


def test_long_text_subwords_match_per_word_subwords():
    def get_buckets(*texts):
        return np.sort(
            np.concatenate(
                [chunk for text in texts for chunk in iter_subword_buckets(text)]
            )
        )

    text = generate_text(9000, "long")
    assert len(get_buckets("Ab, 1")) == len(
        ["a", "b", " a", "ab", "b ", " ab", "ab ", " ab "]
    )
    assert np.array_equal(get_buckets(text), get_buckets(*text.split()))


def test_held_out_documents_are_identified_and_accepted(spark, medium_shop):
    predictions_df = document_languages(spark, medium_shop).filter("held_out")
    rows = predictions_df.join(
        load(spark, medium_shop, "documents"), "doc_id"
    ).collect()
    assert 150 < len(rows) < 250
    assert (
        np.mean([row.lang_pred == row.lang and not row.rejected for row in rows])
        >= 0.98
    )


def test_scores_are_calibrated_on_short_excerpts(spark, medium_shop):
    documents_df = load(spark, medium_shop, "documents")
    excerpts_df = documents_df.filter("doc_id % 2 = 1").withColumn(
        "text", substring("text", 120, 9)
    )
    rows = (
        LanguageModel.fit(documents_df.filter("doc_id % 2 = 0"))
        .predict(excerpts_df)
        .collect()
    )
    is_correct = np.array([row.lang_pred == row.lang for row in rows])
    is_rejected = np.array([row.rejected for row in rows])
    assert abs(np.mean([row.score for row in rows]) - is_correct.mean()) < 0.07
    assert is_correct[~is_rejected].mean() > 0.9 > is_correct[is_rejected].mean()


def test_predict_handles_edge_case_texts(spark, model):
    mixed_text = f"{generate_text(20_000, 1, ALPHABETS['aa'])} {generate_text(80_000, 1, ALPHABETS['bb'])}"
    texts = [
        None,
        "",
        "12 € ?",
        "это другой язык",
        mixed_text,
        generate_text(9, 1, "ABIJMNÖÜ"),
    ]
    df = table(spark, list(enumerate(texts)), "number int, text string", score="clash")
    predictions = sorted(model.predict(df).collect())
    assert [(row.lang_pred, row.score) for row in predictions[:3]] == [("und", 0.0)] * 3
    assert [row.rejected for row in predictions] == [True] * 4 + [False] * 2
    assert [row.lang_pred for row in predictions[4:]] == ["bb", "cc"]
    assert list(model.languages) == ["aa", "bb", "cc"]


def test_fit_is_independent_of_example_order(spark, examples, model):
    refit_model = LanguageModel.fit(
        table(spark, examples[::-1], EXAMPLES_SCHEMA).repartition(5), steps=500
    )
    assert np.array_equal(refit_model.logits, model.logits)


def test_predicts_undetermined_without_training_examples(spark):
    empty_df = table(spark, [], EXAMPLES_SCHEMA)
    model = LanguageModel.fit(empty_df)
    assert (
        model.predict(table(spark, [("aa", "abc")], EXAMPLES_SCHEMA)).first().lang_pred
        == "und"
    )
    assert model.predict(empty_df).count() == 0
