"""Text quality classification by positive-unlabelled (PU) learning, with no negative examples.

Unlabelled text is a mixture of positives (high quality) and negatives. Given the class prior, the
fraction of positives, the risk on negatives can be estimated as the unlabelled loss minus the
prior-weighted loss on positives. Keeping this estimate non-negative prevents overfitting to the
trusted positives (Kiryo et al., 2017). The prior comes from best bin estimation (Garg et al., 2021).
"""

import math
import operator
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, floor, lit, tanh, when

from shopstrata.llm.columns import as_text, map_texts
from shopstrata.llm.sampling import collect_sample

# Features computed by ``quality_signals``. None depends on a language-specific vocabulary.
SIGNALS = (
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "letters",
    "capitals",
    "digits",
    "stops_and_commas",
    "other_symbols",
    "vocabulary_growth",
    "commonest_word",
    "words_said_twice_in_a_row",
    "repeated_lines",
)

_STEPS = 600
_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 1e-3
_SCORE_BINS = 1000
# Probability of exceeding the sampling error bound used to estimate the prior.
_PRIOR_RISK = 0.1

# Computes the gradients of a risk with respect to the positive and unlabelled logits.
_GradientFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def quality_signals(text: Column | str) -> Column:
    """Compute the ``SIGNALS`` array over a full text of any length; null for null or blank text."""
    return map_texts(as_text(text), "array<double>", lambda: _compute_signals)


def _compute_signals(text: str) -> list[float] | None:
    words = text.split()
    if not words:
        return None
    lines = [line for line in text.splitlines() if line.strip()]
    characters = np.frombuffer("".join(words).encode("utf-32-le"), "<U1")
    letter_ratio, uppercase_ratio, digit_ratio = (
        np.count_nonzero(predicate(characters)) / len(characters)
        for predicate in (np.strings.isalpha, np.strings.isupper, np.strings.isdigit)
    )
    punctuation_ratio = (text.count(".") + text.count(",")) / len(characters)
    frequencies = Counter(words)
    return [
        math.log(len(words)),
        math.log(len(characters) / len(words)),
        math.log(len(words) / len(lines)),
        letter_ratio,
        uppercase_ratio,
        digit_ratio,
        punctuation_ratio,
        1 - letter_ratio - digit_ratio - punctuation_ratio,
        math.log(1 + len(frequencies)) / math.log(1 + len(words)),
        (max(frequencies.values()) - 1) / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        1 - len(set(lines)) / len(lines),
    ]


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A logistic model of each signal's deviation from a baseline.

    Attributes:
        usual: The baseline for each signal, its median over the trusted sample.
        above: Weights for deviations above the baseline.
        below: Weights for deviations below the baseline.
        prior: The fraction of high-quality texts in the training corpus.
    """

    usual: np.ndarray
    above: np.ndarray
    below: np.ndarray
    bias: float
    prior: float

    @classmethod
    def fit(
        cls,
        corpus: DataFrame,
        trusted: DataFrame,
        *,
        prior: float | None = None,
        sample_rows: int = 20_000,
        id_column: str = "doc_id",
    ) -> "QualityModel":
        """Minimize the non-negative PU risk on at most ``sample_rows`` rows from each input.

        Rows with null signals are ignored, and duplicates are kept. If either input is empty after
        filtering, the returned model scores every non-blank text 0.5.

        Args:
            corpus: The id and ``signals`` of unlabelled texts. Scanned more than once.
            trusted: The same columns for positive examples, which should be representative of the
                high-quality texts in the corpus.
            prior: The fraction of positives in the corpus. Estimated from all rows by default.
        """
        corpus, trusted = (
            df.select(id_column, "signals").filter(col("signals").isNotNull())
            for df in (corpus, trusted)
        )
        mixed, good = (
            np.array(collect_sample(df, sample_rows)["signals"].to_pylist())
            for df in (corpus, trusted)
        )
        if not (mixed.size and good.size):
            return cls(*np.zeros((3, len(SIGNALS))), bias=0.0, prior=0.5)
        if prior is None:
            prior = _estimate_prior(
                _train(good, mixed, _logistic_gradients, 0.5), corpus, trusted
            )
        return _train(good, mixed, _make_nnpu_gradient_fn(prior), prior)

    def score(self, signals: Column) -> Column:
        """Return the probability that a text is high quality, or 0 for null or blank text."""
        logit = lit(self.bias)
        weights = zip(self.usual.tolist(), self.above.tolist(), self.below.tolist())
        for i, (baseline, weight_above, weight_below) in enumerate(weights):
            deviation = signals[i] - baseline
            logit += (
                when(deviation > 0, weight_above).otherwise(-weight_below) * deviation
            )
        return coalesce((1 + tanh(logit / 2)) / 2, lit(0.0))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _logistic_gradients(
    good: np.ndarray, mixed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return logistic loss gradients for positive vs. unlabelled, which is enough to rank texts."""
    return -_sigmoid(-good), _sigmoid(mixed)


def _make_nnpu_gradient_fn(prior: float) -> _GradientFn:
    """Build the gradient function for non-negative PU (nnPU) learning.

    It minimizes the unbiased risk, but switches to gradient ascent on the negative-class risk
    whenever that term falls below zero.
    """

    def compute_gradients(
        good: np.ndarray, mixed: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        negative_class_risk = (
            np.logaddexp(0, mixed).mean() - prior * np.logaddexp(0, good).mean()
        )
        if negative_class_risk < 0:
            return prior * _sigmoid(good), -_sigmoid(mixed)
        return np.full(len(good), -prior), _sigmoid(mixed)

    return compute_gradients


def _train(
    good: np.ndarray, mixed: np.ndarray, gradient_fn: _GradientFn, prior: float
) -> QualityModel:
    """Train on the positive (``good``) and unlabelled (``mixed``) samples.

    Uses gradient descent with momentum and a learning rate that decays linearly to zero.
    """
    baseline = np.median(good, axis=0)
    scale = np.maximum(mixed.std(axis=0), 0.01)

    def build_design_matrix(signals: np.ndarray) -> np.ndarray:
        deviation = (signals - baseline) / scale
        return np.column_stack(
            [deviation.clip(0), (-deviation).clip(0), np.ones(len(signals))]
        )

    good = build_design_matrix(good)
    mixed = build_design_matrix(mixed)
    weights, velocity = np.zeros((2, good.shape[1]))
    for step in range(_STEPS):
        positive_grad, unlabelled_grad = gradient_fn(good @ weights, mixed @ weights)
        gradient = positive_grad @ good / len(good) + unlabelled_grad @ mixed / len(
            mixed
        )
        gradient[:-1] += _WEIGHT_DECAY * weights[:-1]
        velocity = 0.9 * velocity + gradient
        weights -= _LEARNING_RATE * (1 - step / _STEPS) * velocity
    weights_above, weights_below = weights[:-1].reshape(2, -1) / scale
    return QualityModel(
        baseline, weights_above, weights_below, float(weights[-1]), prior
    )


def _estimate_prior(
    ranker: QualityModel, corpus: DataFrame, trusted: DataFrame
) -> float:
    """Estimate the class prior using best bin estimation.

    Assuming the top-ranked texts are all positive, the prior is the fraction of corpus rows above a
    score threshold divided by the fraction of trusted rows above it. The threshold is chosen to
    minimize this ratio plus its sampling error.
    """
    score_bin = floor(ranker.score(col("signals")) * _SCORE_BINS)
    tail_fractions, error_bound = [], 0.0
    for df in (corpus, trusted):
        counts = np.zeros(_SCORE_BINS + 1)
        for bin_index, count in df.groupBy(score_bin).count().collect():
            counts[bin_index] = count
        tail_fractions.append(np.cumsum(counts[::-1]) / counts.sum())
        error_bound += math.sqrt(math.log(4 / _PRIOR_RISK) / (2 * counts.sum()))
    corpus_tail, trusted_tail = (tail[tail_fractions[1] > 0] for tail in tail_fractions)
    best_index = np.argmin((corpus_tail + error_bound) / trusted_tail)
    return float(
        np.clip(corpus_tail[best_index] / trusted_tail[best_index], 0.01, 0.99)
    )
