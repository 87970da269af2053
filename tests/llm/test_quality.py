"""Tests for the positive-unlabeled quality model, including accuracy on held-out texts."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from shopstrata.llm.corpus import load
from shopstrata.llm.quality import SIGNALS, QualityModel, quality_signals
from shopstrata.llm.queries import quality_scores
from tests.llm.corpora import generate_text, table

SIGNALS_SCHEMA = "doc_id long, signals array<double>"


def test_classifies_held_out_documents_accurately(spark, medium_shop):
    scored_df = quality_scores(spark, medium_shop)
    rows = (
        scored_df.filter("held_out")
        .join(load(spark, medium_shop, "labels"), "doc_id")
        .collect()
    )
    assert scored_df.filter(col("score").between(0, 1)).count() == 1000
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            >= 0.9
        )


@pytest.mark.parametrize("prior", [0.3, 0.8])
def test_estimates_positive_class_prior(spark, prior):
    rng = np.random.default_rng(0)
    positive, unlabeled = rng.normal(size=(2, 4000, len(SIGNALS)))
    unlabeled[int(4000 * prior) :, 0] += 5
    corpus_df, trusted_df = (
        table(spark, list(enumerate(x.tolist())), SIGNALS_SCHEMA)
        for x in (unlabeled, positive)
    )
    model = QualityModel.fit(corpus_df, trusted_df, sample_rows=2000)
    assert model.prior == pytest.approx(prior, abs=0.04)
    is_correct = (model.score(col("signals")) >= 0.5) == (col("doc_id") < 4000 * prior)
    assert corpus_df.filter(is_correct).count() > 3800


def test_scores_edge_case_texts(spark):
    clean_rows = [(doc_id, generate_text(50 + doc_id, doc_id)) for doc_id in range(150)]
    # Synthetic text, deliberately corrupted for this test.
    corrupted_rows = [
        (None, generate_text(50 + n, n).upper().replace(" ", "!! ")) for n in range(50)
    ]
    edge_cases = [
        (-1, None),
        (-2, ""),
        (-3, " \n"),
        (-4, "x"),
        (-5, generate_text(99, 0) + " BUY!!" * 100_000),
    ]
    corpus_df = table(
        spark,
        clean_rows + corrupted_rows + edge_cases + clean_rows[:5],
        "doc_id long, text string",
        score=0,
    )
    corpus_df = corpus_df.withColumn("signals", quality_signals("text"))
    model = QualityModel.fit(
        corpus_df, corpus_df.filter("doc_id >= 0 AND doc_id % 2 = 0")
    )
    scores = dict(corpus_df.select("doc_id", model.score(col("signals"))).collect())
    assert scores[-1] == scores[-2] == scores[-3] == 0 and 0 <= scores[-4] <= 1
    assert max(scores[None], scores[-5]) < 0.3 and scores[71] > 0.7


def test_score_is_neutral_without_trusted_texts(spark):
    corpus_df = table(spark, [(1, [0.0] * len(SIGNALS))], SIGNALS_SCHEMA)
    model = QualityModel.fit(corpus_df, table(spark, [], SIGNALS_SCHEMA))
    assert corpus_df.select(model.score(col("signals"))).first()[0] == 0.5
