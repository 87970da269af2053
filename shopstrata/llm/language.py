"""Language identification using averaged embeddings of hashed subwords (Joulin et al., 2017).

A linear softmax classifier over the mean embedding is trained with stochastic gradient descent on a
bounded sample. Temperature scaling on held-out texts then calibrates each score to estimate the
probability that the prediction is correct. Low-confidence predictions are rejected.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, when

from shopstrata.llm.columns import as_text, map_texts, with_struct_fields
from shopstrata.llm.sampling import lot
from shopstrata.llm.steps import CheckpointFn, saved_steps
from shopstrata.operators.skew import lookup_join

UNDETERMINED = "und"

_BUCKET_BITS = 18
_MAX_SUBWORD_BYTES = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_NON_LETTER_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_CHUNK_BYTES = 1 << 14

_DIMENSIONS = 16
_BATCH_SIZE = 16
_LEARNING_RATE = 0.5
# Subwords sampled per text in a training step. Sizes vary so the model also learns short texts.
_SUBWORD_SAMPLE_SIZES = (16, 32, 64, 128, 256)
_CALIBRATION_STRIDE = 5


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A classifier over ``languages``, with calibrated ``logits`` for each subword bucket.

    Averaging commutes with the linear layer, so the embedding-weight product is precomputed.
    """

    languages: Sequence[str]
    logits: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        *,
        text_column: str = "text",
        language_column: str = "lang",
        sample_texts: int = 2000,
        steps: int = 3000,
    ) -> "LanguageModel":
        """Train on at most ``sample_texts`` distinct texts, balanced across languages.

        Rows with a null language or no letters are ignored. If no rows remain, the model has no
        languages. The sample, and therefore the model, is independent of row order.
        """
        with saved_steps(examples.sparkSession) as checkpoint:
            sample = _sample_examples(
                examples, text_column, language_column, sample_texts, checkpoint
            )
            trained = sample.mapInArrow(
                partial(_train, steps), "language string, logits binary"
            )
            rows = trained.collect()
        logits = np.zeros((1 << _BUCKET_BITS, len(rows)), np.float32)
        for column, row in zip(logits.T, rows):
            column[:] = np.frombuffer(row.logits, "<f4")
        return cls([row.language for row in rows], logits)

    def predict(
        self,
        documents: DataFrame,
        min_score: float = 0.65,
        *,
        text_column: str = "text",
    ) -> DataFrame:
        """Predict the language of each text independently, without truncation.

        The prediction is ``und`` with a score of 0 if the text is null or has no letters, or if the
        model has no languages. Ties go to the language that sorts first. Unseen subwords contribute
        zero logits, so a text in an unknown script gets a low score.

        Returns:
            All input rows, with these columns added or replaced: ``lang_pred``, its calibrated
            ``score``, and ``rejected``, which is true if the prediction is ``und`` or scores
            below ``min_score``.
        """
        languages = self.languages
        logits = documents.sparkSession.sparkContext.broadcast(self.logits)
        prediction = map_texts(
            as_text(text_column),
            "lang_pred string, score double, rejected boolean",
            lambda: partial(_predict_language, languages, logits.value, min_score),
        )
        return with_struct_fields(
            documents, prediction, ["lang_pred", "score", "rejected"]
        )


def iter_subword_buckets(text: str) -> Iterator[np.ndarray]:
    """Yield the hash buckets of each word's 1- to 4-byte n-grams, including word boundaries.

    Buckets are yielded in chunks to limit memory use to a few copies of the text.
    """
    words = text.lower().encode().translate(_NON_LETTER_TO_SPACE).split()
    padded = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)
    for start in range(0, len(padded), _CHUNK_BYTES):
        chunk = padded[start : start + _CHUNK_BYTES + _MAX_SUBWORD_BYTES - 1].astype(
            np.uint32
        )
        in_word = chunk != ord(" ")
        mask = np.arange(len(chunk)) < _CHUNK_BYTES
        subwords = [chunk[in_word & mask]]
        ngrams = chunk
        mask = mask[:-1]
        for offset in range(1, _MAX_SUBWORD_BYTES):
            ngrams = ngrams[:-1] << np.uint32(8) | chunk[offset:]
            subwords.append(ngrams[mask])
            mask = mask[:-1] & in_word[offset:-1]
        yield (
            np.concatenate(subwords) * _HASH_MULTIPLIER >> np.uint32(32 - _BUCKET_BITS)
        ).view(np.int32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _predict_language(
    languages: Sequence[str], logits: np.ndarray, min_score: float, text: str
) -> tuple[str, float, bool]:
    if not languages or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0, True
    logit_sum = np.zeros(len(languages))
    n_subwords = 0
    for buckets in iter_subword_buckets(text):
        logit_sum += np.einsum("ij->j", logits.take(buckets, axis=0))
        n_subwords += len(buckets)
    probabilities = _softmax(logit_sum / n_subwords)
    score = float(probabilities.max())
    return languages[probabilities.argmax()], score, score < min_score


def _sample_examples(
    examples: DataFrame,
    text_column: str,
    language_column: str,
    limit: int,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Sample up to ``limit`` distinct texts, stratified by language, into a single partition."""
    labelled = examples.select(
        col(language_column).cast("string").alias("language"),
        col(text_column).alias("text"),
    ).filter(col("language").isNotNull())
    # Use each row's expected rank within its language to prioritize rare languages.
    rank = lot("text") * col("count")
    language_counts = checkpoint(labelled.groupBy("language").count())
    top_counts = np.array(
        [count for _, count in language_counts.orderBy(desc("count")).take(limit)]
    )
    # Find the rank cutoff at which all languages combined yield twice the required rows.
    rank_cutoff = bisect_left(
        range(2 * limit), 2 * limit, key=lambda n: top_counts.clip(max=n).sum()
    )
    return (
        lookup_join(labelled, language_counts, ["language"], "inner")
        .filter(when(rank < rank_cutoff, col("text").rlike(r"\p{L}")))
        .distinct()
        .orderBy(rank, "language")
        .limit(limit)
        .select("language", lot("text").alias("lot"), as_text("text").alias("text"))
        .coalesce(1)
    )


def _train(steps: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Train on the sample and yield one row per language with its calibrated logits."""
    batches = list(batches)
    if not batches:
        return
    order = [("language", "ascending"), ("lot", "ascending")]
    sample = pa.Table.from_batches(batches).sort_by(order)
    languages = sample["language"].unique().to_pylist()
    sampler = _SubwordSampler(sample, languages)
    # Hold out a fraction of each language for calibration, but never its first text.
    rank = np.arange(len(sampler.labels)) - np.searchsorted(
        sampler.labels, sampler.labels
    )
    is_holdout = rank % _CALIBRATION_STRIDE == _CALIBRATION_STRIDE - 1
    logits = _run_sgd(sampler, np.flatnonzero(~is_holdout), len(languages), steps)
    logits /= _fit_temperature(logits, sampler, np.flatnonzero(is_holdout))
    columns = [column.astype("<f4").tobytes() for column in logits.T]
    yield pa.record_batch({"language": languages, "logits": columns})


class _SubwordSampler:
    """Samples subwords from each text with replacement, weighted by frequency."""

    def __init__(self, sample: pa.Table, languages: Sequence[str]) -> None:
        # Two large buffers are released to the OS when freed; thousands of small arrays are not.
        buckets = bytearray()
        ends = bytearray()
        bounds = [0]
        for text in sample["text"]:
            text_buckets, counts = np.unique_counts(
                np.concatenate([*iter_subword_buckets(text.as_py())])
            )
            buckets += text_buckets.tobytes()
            ends += (bounds[-1] + np.cumsum(counts, dtype=np.int64)).tobytes()
            bounds.append(bounds[-1] + counts.sum())
        self.labels = np.array(
            [languages.index(name) for name in sample["language"].to_pylist()]
        )
        self.random = np.random.default_rng(0)
        self._buckets = np.frombuffer(buckets, np.int32)
        self._ends = np.frombuffer(ends, np.int64)
        self._bounds = np.array(bounds)

    def draw(self, text_indices: np.ndarray, size: int) -> np.ndarray:
        """Sample ``size`` subword buckets from each of the given texts."""
        low = self._bounds[text_indices, None]
        high = self._bounds[text_indices + 1, None]
        positions = np.sort(self.random.integers(low, high, (len(text_indices), size)))
        return self._buckets[np.searchsorted(self._ends, positions, side="right")]


def _run_sgd(
    sampler: _SubwordSampler, train_indices: np.ndarray, n_classes: int, steps: int
) -> np.ndarray:
    """Minimize cross-entropy with mini-batch SGD, decaying the learning rate linearly to zero."""
    embeddings = np.zeros((1 << _BUCKET_BITS, _DIMENSIONS), np.float32)
    weights = sampler.random.normal(0, 0.5, (_DIMENSIONS, n_classes)).astype(np.float32)
    for step in range(steps):
        lr = _LEARNING_RATE * (1 - step / steps)
        size = _SUBWORD_SAMPLE_SIZES[step % len(_SUBWORD_SAMPLE_SIZES)]
        batch = sampler.random.choice(train_indices, _BATCH_SIZE)
        subwords = sampler.draw(batch, size)
        mean_embeddings = embeddings[subwords].mean(axis=1)
        errors = _softmax(mean_embeddings @ weights)
        errors[np.arange(_BATCH_SIZE), sampler.labels[batch]] -= 1

        flat_indices = subwords[:, :, None] * _DIMENSIONS + np.arange(_DIMENSIONS)
        updates = np.repeat(errors @ weights.T * (lr / size), size, axis=0)
        np.subtract.at(embeddings.ravel(), flat_indices.ravel(), updates.ravel())
        weights -= mean_embeddings.T @ errors * (lr / _BATCH_SIZE)
    return embeddings @ weights


def _fit_temperature(
    logits: np.ndarray, sampler: _SubwordSampler, holdout_indices: np.ndarray
) -> float:
    """Find the temperature that minimizes log loss on short and long samples of held-out texts.

    Labels are smoothed as in Platt scaling to avoid overconfidence on an error-free holdout set.
    """
    if not holdout_indices.size:
        return 1.0
    scores = np.concatenate(
        [
            logits[sampler.draw(holdout_indices, n)].mean(axis=1)
            for n in _SUBWORD_SAMPLE_SIZES
        ]
    )
    n_classes = logits.shape[1]
    smoothing = 1 / (len(scores) + 2)
    one_hot = np.eye(n_classes)[
        np.tile(sampler.labels[holdout_indices], len(_SUBWORD_SAMPLE_SIZES))
    ]
    targets = one_hot * (1 - smoothing) + smoothing / n_classes

    def log_loss(temperature: float) -> float:
        return -np.sum(targets * np.log(_softmax(scores / temperature) + 1e-30))

    return min(np.geomspace(0.1, 10, 81).tolist(), key=log_loss)
