"""Quality classifier trained with positive-unlabelled (PU) learning, without negative examples.

The corpus is an unlabelled mixture of high-quality (positive) and low-quality (negative) text, and
trusted documents supply the positive examples. The class prior is estimated as the largest multiple
of the positive distribution bounded by the corpus distribution (Garg et al., 2021). Given that
prior, the negative-class risk can be estimated without negative labels; it is minimised subject to
a non-negativity correction (nnPU; Kiryo et al., 2017).
"""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from leafmill.llm import batches as arrays
from leafmill.llm.corpus import bounded_sample, store, sanitized_text
from leafmill.llm.logistic import sigmoid, with_intercept
from leafmill.runtime.matrices import row_dot_products, solve, sum_over_rows
from leafmill.runtime.scratch import release

_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".?",
    ",;:",
    "!",
    "\"'()-",
    "#$%&*+/<=>@[\\]^_`{|}~",
    "\n",
)
_NUM_SIGNALS = len(_CHARACTER_CLASSES) + 8
_SHORT_TEXT_WORDS = 20
_WINDOW_WORDS = 100
_RAMPS = ((1.5, 3), (3, 6), (6, 12))
_MIN_SPREAD = 0.01
_SCORE_BINS = 1000
_RANKER_PASSES = 4
_RANKER_RIDGE = 2.0
_INITIAL_DAMPING = 0.01
_WEIGHT_DECAY = 1e-4
_PRIOR_WEIGHT = -0.5


def _compute_signals(texts: pa.Array) -> np.ndarray:
    """Compute character class ratios, word statistics and repetition rates for each text.

    No signal grows unboundedly with text length, which would make long texts look like outliers
    relative to the trusted set. Any long text reuses most of its words, so unigram repeats are
    counted only within fixed-size windows.
    """
    data, offsets = arrays.flatten_bytes(texts)
    starts, ends, word_offsets = arrays.word_ranges(
        ~arrays.is_ascii_whitespace(data), offsets
    )
    unigrams = arrays.RollingHash(data).of(starts, ends)
    word_counts = np.diff(word_offsets)
    row_ids, positions = arrays.expand_counts(word_counts)

    # Smooth the word and character denominators to avoid extreme ratios on short texts.
    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return np.bincount(row_ids, values, len(texts)) / (word_counts + 5)

    def compute_repeat_rate(hashes: np.ndarray, mask: np.ndarray) -> np.ndarray:
        keys = np.sort(row_ids[mask].astype(np.uint64) << 48 | hashes[mask] >> 16)
        repeat_row_ids = (keys[1:][keys[1:] == keys[:-1]] >> 48).astype(np.intp)
        return np.bincount(repeat_row_ids, minlength=len(texts)) / (word_counts + 5)

    histogram = np.array(
        [
            np.bincount(text_bytes, minlength=256)
            for text_bytes in np.split(data, offsets[1:-1])
        ]
    )
    byte_freqs = histogram / (np.diff(offsets)[:, None] + 30)
    trigrams = arrays.combine_hashes(
        unigrams + 3 * np.roll(unigrams, 1) + 5 * np.roll(unigrams, 2)
    )
    columns = [
        *(
            byte_freqs[:, list(chars.encode())].sum(axis=1)
            for chars in _CHARACTER_CLASSES
        ),
        -(byte_freqs * np.log2(byte_freqs.clip(1e-12))).sum(axis=1),
        word_counts / (word_counts + _SHORT_TEXT_WORDS),
        mean_per_word(np.log(ends - starts)),
        mean_per_word(ends - starts == 1),
        mean_per_word(ends - starts <= 3),
        mean_per_word((unigrams == np.roll(unigrams, 1)) & (positions >= 1)),
        compute_repeat_rate(
            arrays.combine_hashes(unigrams, positions // _WINDOW_WORDS), positions >= 0
        ),
        compute_repeat_rate(trigrams, positions >= 2),
    ]
    return np.column_stack(columns).astype(np.float32)


def _compute_packed_signals(texts: pa.Array) -> pa.Array:
    return arrays.binary_column(
        _compute_signals(texts).ravel(), _NUM_SIGNALS * np.arange(len(texts) + 1)
    )


def _unpack_signals(signals: pa.Array) -> np.ndarray:
    return arrays.flatten_bytes(signals)[0].view(np.float32).reshape(-1, _NUM_SIGNALS)


@dataclass(frozen=True)
class _Yardstick:
    """Robust scaler that encodes each signal's deviation from the trusted set as features."""

    centre: np.ndarray
    spread: np.ndarray

    @classmethod
    def of(cls, trusted_signals: np.ndarray) -> "_Yardstick":
        low, median, high = np.quantile(trusted_signals, [0.05, 0.5, 0.95], axis=0)
        return cls(median, np.maximum((high - low) / 3.3, _MIN_SPREAD))

    def features(self, signals: np.ndarray) -> np.ndarray:
        z_scores = (signals - self.centre) / self.spread
        ramps = [
            (sign * z_scores - low) / (high - low)
            for sign in (1, -1)
            for low, high in _RAMPS
        ]
        return with_intercept(np.hstack(ramps).clip(0, 1))


@dataclass(frozen=True)
class QualityModel:
    """Linear classifier with the estimated positive class prior of its training corpus."""

    prior: float
    yardstick: _Yardstick
    weights: np.ndarray

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a quality ``score`` from 0 (low) to 1 (high). Null or blank text scores 0."""
        scaler, weights = self.yardstick, self.weights

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(sigmoid(scaler.features(_compute_signals(texts)) @ weights))

        has_words = sanitized_text().rlike(r"[^\x20\x09-\x0D]").cast("int")
        return documents.withColumn(
            "score",
            arrays.make_text_udf(score_batch, "double")(sanitized_text()) * has_words,
        )


def fit_quality_model(
    documents: DataFrame,
    trusted: DataFrame,
    max_examples: int = 20_000,
    passes: int = 8,
) -> QualityModel:
    """Fit a model with all ``documents`` as unlabelled data and ``trusted`` IDs as positives.

    The positives are a deterministic sample of at most ``max_examples`` trusted documents, matched
    on ``doc_id``. The prior and the unlabelled risk term use the full corpus: texts are read once,
    and risk minimisation scans their stored signals ``passes`` times. If there are no trusted
    documents, every non-blank text scores 0.5.
    """
    trusted_ids = trusted.select("doc_id").distinct().withColumn("trusted", lit(True))
    signals = arrays.make_text_udf(_compute_packed_signals, "binary")(sanitized_text())
    signals_df = store(
        documents.select("doc_id", signals.alias("signals"))
        .distinct()
        .join(trusted_ids, "doc_id", "left")
        .fillna(False, ["trusted"])
        .withColumn("key", xxhash64("doc_id", "signals"))
    )
    sample = bounded_sample(signals_df.filter("trusted"), max_examples, "key")
    positives = _unpack_signals(sample.toArrow()["signals"].combine_chunks())
    scaler = _Yardstick.of(positives if len(positives) else np.zeros((1, _NUM_SIGNALS)))
    positives = scaler.features(positives)
    prior, weights = 0.5, np.zeros(positives.shape[1])
    if len(positives):
        corpus = _CorpusSignals(
            signals_df.select("signals"), signals_df.count(), scaler
        )
        prior = _estimate_prior(positives, corpus)
        weights = _minimise_risk(positives, corpus, prior, passes)
    release(signals_df)
    return QualityModel(prior, scaler, weights)


class _Moments(NamedTuple):
    """Means of ``p x`` and ``p (1 - p) x x'``, where ``p`` is the score of feature vector ``x``.

    The last feature is the intercept, so their last entries are the mean score and its gradient.
    """

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def of(cls, features: np.ndarray, weights: np.ndarray) -> "_Moments":
        scores = sigmoid(features @ weights)
        weighted = features.T * (scores / len(features))
        return cls(weighted.sum(axis=1), weighted * (1 - scores) @ features)


@dataclass(frozen=True)
class _CorpusSignals:
    """Stored ``signals`` and row count of the full corpus, used for distributed aggregation."""

    signals: DataFrame
    size: int
    yardstick: _Yardstick

    def moments(self, weights: np.ndarray) -> _Moments:
        def sum_moments(features: np.ndarray) -> np.ndarray:
            return np.vstack(_Moments.of(features, weights)) * len(features)

        means = self._sum(sum_moments, (len(weights) + 1, len(weights))) / self.size
        return _Moments(means[0], means[1:])

    def score_counts(self, weights: np.ndarray) -> np.ndarray:
        return self._sum(
            lambda features: _score_histogram(features @ weights), (1, _SCORE_BINS)
        )[0]

    def _sum(
        self, batch_fn: Callable[[np.ndarray], np.ndarray], shape: tuple[int, int]
    ) -> np.ndarray:
        scaler = self.yardstick

        def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for batch in filter(len, batches):
                yield np.arange(shape[0]), batch_fn(
                    scaler.features(_unpack_signals(batch["signals"]))
                )

        return sum_over_rows(self.signals, compute_partial_sums, shape)


def _fit_ranker(
    positives: np.ndarray, corpus: _CorpusSignals
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a class-balanced, positive-vs-unlabelled logistic regression with Newton's method.

    Only the score ranking is used, and it stabilises within a few iterations. Returns the weights
    and the approximate leave-one-out margin of each positive example.
    """
    weights = np.zeros(positives.shape[1])
    ridge = _RANKER_RIDGE / len(positives)
    for _ in range(_RANKER_PASSES):
        labelled = _Moments.of(positives, weights)
        unlabelled = corpus.moments(weights)
        gradient = (
            labelled.first - positives.mean(axis=0) + unlabelled.first + ridge * weights
        )
        hessian = labelled.second + unlabelled.second + ridge * np.eye(len(weights))
        weights = weights - solve(hessian, gradient)
    scores = sigmoid(margins := positives @ weights)
    leverage = row_dot_products(positives, solve(hessian, positives.T).T) / len(
        positives
    )
    return weights, margins - leverage * (1 - scores) / (
        1 - leverage * scores * (1 - scores)
    )


def _score_histogram(margins: np.ndarray) -> np.ndarray:
    """Count scores per bin, ordered from highest score to lowest."""
    return np.histogram(sigmoid(-margins), _SCORE_BINS, (0, 1))[0]


def _estimate_prior(positives: np.ndarray, corpus: _CorpusSignals) -> float:
    """Return the unlabelled-to-positive score tail ratio with the lowest upper confidence bound."""
    ranker_weights, loo_margins = _fit_ranker(positives, corpus)
    tail_counts = np.column_stack(
        [corpus.score_counts(ranker_weights), _score_histogram(loo_margins)]
    ).cumsum(axis=0)
    unlabelled_tail, positive_tail = (tail_counts / tail_counts[-1]).clip(1e-12).T
    error_bound = np.sqrt(2 / tail_counts[-1]).sum()
    best_bin = np.argmin((unlabelled_tail + error_bound) / positive_tail)
    return float(
        np.clip(unlabelled_tail[best_bin] / positive_tail[best_bin], 0.01, 0.99)
    )


def _minimise_risk(
    positives: np.ndarray, corpus: _CorpusSignals, prior: float, passes: int
) -> np.ndarray:
    """Minimise ``positive risk + max(0, negative risk)`` under the sigmoid loss.

    Each pass linearises both risks, adds a local curvature bound, and steps to the exact minimum
    of that surrogate. The negative-class risk is therefore only reduced as far as zero, since an
    estimate below zero would indicate overfitting.

    With few positives, many models reach zero risk. The weights decay towards a negative value to
    favour the model that rejects the texts least similar to the trusted set.
    """
    weights = prior_weights = np.append(
        np.full(positives.shape[1] - 1, _PRIOR_WEIGHT), 0
    )
    for iteration in range(passes):
        labelled = _Moments.of(positives, weights)
        unlabelled = corpus.moments(weights)
        neg_risk = unlabelled.first[-1] - prior * labelled.first[-1]
        pos_gradient = (
            _WEIGHT_DECAY * (weights - prior_weights) - prior * labelled.second[-1]
        )
        neg_gradient = unlabelled.second[-1] - prior * labelled.second[-1]
        # Damp early steps: the loss saturates far from zero, so overshot examples never recover.
        damping = _INITIAL_DAMPING / 2**iteration
        curvature = unlabelled.second + (_WEIGHT_DECAY + damping) * np.eye(len(weights))
        pos_step, neg_step = solve(
            curvature, np.column_stack([pos_gradient, neg_gradient])
        ).T
        neg_step_size = (neg_risk - neg_gradient @ pos_step) / max(
            neg_gradient @ neg_step, 1e-30
        )
        weights = weights - pos_step - np.clip(neg_step_size, 0, 1) * neg_step
    return weights
