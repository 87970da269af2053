"""Tests for detecting scripted accounts from event timing."""

from datetime import timedelta
from itertools import accumulate

from shopstrata.models import queries, scripts
from shopstrata.schemas import ACCOUNT_REVIEWS
from tests import rows
from tests.rows import at, to_multiset

# Synthetic test data: seconds between consecutive events for each account type.
PAUSES = {
    None: [20, 95, 3, 240, 41] * 4,
    "too_fast": [1, 4, 2, 3, 1] * 4,
    "metronome": [60, 62, 59, 61, 60] * 4,
    "never_sleeps": [900, 4000, 2000, 5000, 1300] * 4,
}


def test_learned_thresholds_generalize_to_unreviewed_accounts(spark):
    start = at("2024-01-01 00:00")
    event_rows = [
        (second, base_id + id_offset, "cart", 1, 0.0, start + timedelta(seconds=second))
        for base_id, pauses in enumerate(PAUSES.values())
        for second in accumulate(pauses, initial=0)
        for id_offset in (0, 10)
    ]
    events = rows.events(
        spark, *event_rows, *[event_rows[0]] * 700, (1, None, "view", 1, 0.0, start)
    )
    verdicts = [(user, start, "bot" if user else "human", None) for user in range(4)]
    reviews = rows.make_df(spark, ACCOUNT_REVIEWS, verdicts)

    assert to_multiset(
        scripts.detect_scripts(events, reviews).filter("user_id >= 10")
    ) == to_multiset(
        [
            (10, 16, 0, 1, None, False),
            (11, 80, 0, 1, "too_fast", True),
            (12, 0, 76, 1, "metronome", True),
            (13, 0, 0, 12, "never_sleeps", True),
        ]
    )
    assert scripts.detect_scripts(events, reviews.limit(0)).filter("is_bot").isEmpty()


def test_verdict_comes_from_latest_conclusive_review(spark):
    verdicts = [
        (1, "2024-04-01", "human"),
        (1, "2024-04-02", "BOT"),
        (1, "2024-04-03", "unsure"),
        (2, "2024-04-01", "bot"),
        (2, "2024-04-01", "human"),
        (3, "2024-04-01", None),
        (None, "2024-04-01", "bot"),
    ]
    reviews = rows.make_df(
        spark, ACCOUNT_REVIEWS, [(*review, None) for review in verdicts]
    )
    assert dict(scripts.get_latest_verdicts(reviews).collect()) == {1: True, 2: False}


def test_precision_and_recall_on_held_out_reviews(spark, large_shop):
    predictions = queries.scripted_accounts(spark, large_shop).filter("held_out")
    outcomes = to_multiset(predictions.select("is_bot", "reviewed_as_bot"))
    true_pos = outcomes[True, True]
    false_pos = outcomes[True, False]
    false_neg = outcomes[False, True]
    assert true_pos / (true_pos + false_pos) >= 0.9
    assert true_pos / (true_pos + false_neg) >= 0.85
