"""Saved steps, and what they are for: results that stay whole when executors are lost."""

import os
from unittest import mock
from urllib.parse import urlparse

import pyarrow as pa
import pytest

from shopstrata.llm import queries, steps
from shopstrata.llm.steps import save_result, saved_steps
from tests.rows import to_multiset
from tests.stops import Stopped, simulate_executor_loss


def test_saved_steps_are_removed_even_after_a_failure_but_results_stay(spark):
    with pytest.raises(Stopped), saved_steps(spark) as save:
        step = save(spark.range(5).repartition(2))
        result = save_result(step)
        files = step.inputFiles()
        raise Stopped
    assert files and not any(os.path.exists(urlparse(file).path) for file in files)
    assert result.count() == 5


def test_a_step_hands_long_texts_to_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch({"texts": [batch.num_rows], "bytes": [batch.nbytes]})

    settings = spark.conf.getAll
    texts = spark.range(0, 300, 1, 1).selectExpr(
        "repeat(string(id % 10), 100000) AS text"
    )
    batches = save_result(texts.mapInArrow(sizes, "texts long, bytes long")).collect()
    assert sum(batch.texts for batch in batches) == 300
    assert max(batch.bytes for batch in batches) < 5 << 20
    assert spark.conf.getAll == settings


@pytest.mark.parametrize(
    "query",
    [queries.repeated_passages, queries.near_duplicate_classes],
    ids=lambda query: query.__name__,
)
def test_losing_all_executors_after_every_step_changes_nothing(
    spark, small_shop, query
):
    save = steps._save

    def save_then_lose(*arguments):
        saved = save(*arguments)
        simulate_executor_loss(spark)
        return saved

    undisturbed = to_multiset(query(spark, small_shop))
    with mock.patch.object(steps, "_save", save_then_lose):
        assert to_multiset(query(spark, small_shop)) == undisturbed
