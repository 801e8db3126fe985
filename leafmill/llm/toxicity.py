"""Toxic passage detection using maximal scoring segments.

Each token is scored by its log-odds of appearing in toxic text, smoothed with a Dirichlet prior.
One linear scan (Ruzzo and Tompa, 1999) finds all maximal segments. In clean text their scores
follow an extreme value distribution (Karlin and Altschul, 1990), which gives each a p-value
adjusted for text length. The significant passages are combined into the document score.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    broadcast,
    coalesce,
    col,
    exp,
    explode,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    pmod,
    transform,
)

from leafmill.llm import batches as arrays
from leafmill.llm.corpus import (
    bounded_sample,
    store,
    sanitized_text,
    with_derived_columns,
)
from leafmill.llm.logistic import fit_logistic, with_intercept
from leafmill.runtime.scratch import release

_STEM_LENGTHS = (7, 6, 5, 4, 3)
_MAX_FORMS_PER_TEXT = 8
_PRIOR_FLOOR = 1
_PRIOR_SHARE = 0.01
_MIN_LOG_LIKELIHOOD_RATIO = 7
_MIN_LOG_ODDS = 2
_FOLDS = 4
_SCAN_SCHEMA = (
    "tokens long, segments array<struct<start: long, end: long, log_odds: double>>"
)

_IS_WORD_BYTE = np.array([value > 127 or chr(value).isalnum() for value in range(256)])


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return all maximal scoring segments as (start, exclusive end, sum), in linear time."""
    prefix_sums = np.concatenate([[0], np.cumsum(scores)])
    positive_idx = np.flatnonzero(scores > 0)
    # Entries hold start, end, the prefix sums at both, and the last earlier entry with a lower low.
    stack = []
    for idx, low, high in zip(
        positive_idx.tolist(), prefix_sums[positive_idx], prefix_sums[positive_idx + 1]
    ):
        start, prev_idx = idx, len(stack) - 1
        while True:
            while prev_idx >= 0 and stack[prev_idx][2] >= low:
                prev_idx = stack[prev_idx][4]
            if prev_idx < 0 or stack[prev_idx][3] >= high:
                break
            start, _, low, _, back_pointer = stack[prev_idx]
            del stack[prev_idx:]
            prev_idx = back_pointer
        stack.append((start, idx + 1, low, high, prev_idx))
    return [(start, end, high - low) for start, end, low, high, _ in stack]


class _Tokens:
    """Lowercased alphanumeric tokens for a batch of texts."""

    def __init__(self, texts: pa.Array):
        normalized = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
        self._data, self._text_bounds = arrays.flatten_bytes(normalized)
        in_word = _IS_WORD_BYTE[self._data]
        self._starts, self._ends, self.bounds = arrays.word_ranges(
            in_word, self._text_bounds
        )
        words = arrays.binary_column(
            self._data[in_word], arrays.lengths_to_offsets(self._ends - self._starts)
        )
        encoded = words.view(pa.string()).dictionary_encode()
        lowercased = pc.utf8_lower(encoded.dictionary).dictionary_encode()
        self.words = lowercased.dictionary
        self.word_numbers = lowercased.indices.to_numpy()[encoded.indices.to_numpy()]

    def features(self) -> Iterator[pa.Array]:
        """Yield the distinct words, then their stems, longest first (null for shorter words)."""
        yield self.words
        word_lengths = pc.utf8_length(self.words)
        for stem_length in _STEM_LENGTHS:
            stems = pc.utf8_replace_slice(self.words, stem_length, 2**31 - 1, "*")
            yield pc.if_else(pc.greater_equal(word_lengths, stem_length), stems, None)

    def code_points(self, row: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Convert a text's token ranges to code point offsets, as two rows: starts and ends."""
        offset, stop = self._text_bounds[row : row + 2]
        byte_positions = np.array(
            [
                self._starts[self.bounds[row] + starts],
                self._ends[self.bounds[row] + ends - 1],
            ]
        )
        continuation_idx = np.flatnonzero(self._data[offset:stop] & 0xC0 == 0x80)
        return (
            byte_positions
            - offset
            - np.searchsorted(continuation_idx, byte_positions - offset)
        )


@dataclass(frozen=True)
class Lexicon:
    """The ``log_odds`` of toxic words and stems, with ``other`` as the default token score."""

    features: pa.StringArray
    log_odds: np.ndarray
    other: float

    @classmethod
    def estimate(
        cls, features: pa.Array, counts: np.ndarray, totals: np.ndarray
    ) -> "Lexicon":
        """Estimate a lexicon from feature counts and token totals in clean and toxic text.

        A feature's prior grows with its overall count, so frequent words need more evidence.
        """
        prior = _PRIOR_FLOOR + _PRIOR_SHARE * counts.sum(axis=1, keepdims=True)
        odds = (counts + prior) / (
            (totals + _PRIOR_SHARE * totals.sum() - counts).clip(0) + 1
        )
        log_odds = np.log(odds[:, 1] / odds[:, 0])
        expected = counts.sum(axis=1, keepdims=True) * totals / max(1, totals.sum())
        log_likelihood_ratio = (
            counts * np.log(counts.clip(1) / expected.clip(1e-9))
        ).sum(axis=1)
        is_toxic = (log_odds >= _MIN_LOG_ODDS) & (
            log_likelihood_ratio >= _MIN_LOG_LIKELIHOOD_RATIO
        )
        features = features.filter(is_toxic)

        # Out-of-vocabulary tokens are rarer in toxic text by the share that lexicon tokens make up.
        stem_counts = {}
        for feature, count in zip(features.to_pylist(), counts[is_toxic, 1]):
            stem = feature[: _STEM_LENGTHS[-1]]
            stem_counts[stem] = max(count, stem_counts.get(stem, 0))
        lexicon_share = np.clip(
            sum(stem_counts.values()) / max(1, totals[1]), 0.01, 0.5
        )
        return cls(features, log_odds[is_toxic], math.log(1 - lexicon_share))

    def scores(self, tokens: _Tokens) -> np.ndarray:
        """Return each token's log-odds, falling back to its longest known stem, then ``other``."""
        feature_idx = pc.coalesce(
            *(pc.index_in(values, self.features) for values in tokens.features())
        )
        word_scores = np.append(self.log_odds, self.other)[
            feature_idx.fill_null(-1).to_numpy()
        ]
        return word_scores[tokens.word_numbers]


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """Null distribution of segment scores.

    Clean text of n tokens averages ``rate * n * exp(-decay * s)`` segments scoring at least s.
    """

    rate: float
    decay: float
    significance: float

    def p_value(self, segment: Column, num_tokens: Column) -> Column:
        """Return the probability of an equal or higher score in clean text of this length."""
        return -expm1(-exp(self._log_expected(segment, num_tokens)))

    def evidence(self, scan: Column) -> Column:
        """Sum ``-log(p)`` over the significant p-values, falling back to the smallest p-value."""

        def neg_log_p(segment: Column) -> Column:
            # When the p-value underflows to zero, the expected count is a close approximation.
            exact = -log(self.p_value(segment, scan["tokens"]))
            return coalesce(exact, -self._log_expected(segment, scan["tokens"]))

        neg_log_p_values = transform(scan["segments"], neg_log_p)
        significant = F.filter(
            neg_log_p_values, lambda x: x >= -math.log(self.significance)
        )
        total = aggregate(significant, lit(0.0), lambda acc, x: acc + x)
        return greatest(total, array_max(neg_log_p_values))

    def _log_expected(self, segment: Column, num_tokens: Column) -> Column:
        return log(self.rate * num_tokens) - self.decay * segment["log_odds"]


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the null distribution of its segment scores, and a logistic calibration."""

    lexicon: Lexicon
    extremes: ExtremeValueDistribution
    slope: float
    intercept: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Add the significant ``passages`` and ``score``, the probability that the text is toxic.

        A passage has ``start`` and exclusive ``end`` in code points, ``log_odds`` and ``p_value``.
        A null or empty text has no passages and scores the same as a text with no lexicon matches.
        """

        def build_columns(scan: Column) -> dict[str, Column]:
            def add_p_value(segment: Column) -> Column:
                return segment.withField(
                    "p_value", self.extremes.p_value(segment, scan["tokens"])
                )

            passages = transform(scan["segments"], add_p_value)
            logit = self.slope * log1p(self.extremes.evidence(scan)) + self.intercept
            return {
                "passages": F.filter(
                    passages,
                    lambda passage: passage["p_value"] <= self.extremes.significance,
                ),
                "score": 1 / (1 + exp(-logit)),
            }

        return with_derived_columns(
            documents,
            _scan_segments([self.lexicon], sanitized_text(), lit(0)),
            build_columns,
        )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_features: int = 100_000,
    significance: float = 0.05,
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Uses a deterministic sample of at most ``max_examples`` labelled ids, and keeps at most
    ``max_features`` words and stems. Null labels are ignored, and conflicting labels resolve to 1.
    Calibration uses out-of-fold scores. Unless both classes are present, every text gets the same
    score, which is below 0.5 if there are no examples at all.
    """
    examples = store(_sample_examples(documents, labels, max_examples))
    features, counts, totals = _count_features(examples, max_features)
    out_of_fold_lexicons = [
        Lexicon.estimate(
            features, counts.sum(axis=1) - counts[:, fold], totals.sum(0) - totals[fold]
        )
        for fold in range(_FOLDS)
    ]
    scans = store(
        examples.select(
            "toxic",
            _scan_segments(out_of_fold_lexicons, col("text"), col("fold")).alias(
                "scan"
            ),
        )
    )
    distribution = _fit_extreme_value_distribution(
        scans.filter("toxic = 0").select("scan.*"), significance
    )
    calibration_rows = scans.select(
        log1p(distribution.evidence(col("scan"))), "toxic"
    ).collect()
    release(examples, scans)
    # Always include one clean pseudo-observation with zero evidence.
    evidence, toxic = np.array([(0.0, 0), *calibration_rows], float).T
    slope, intercept = fit_logistic(
        with_intercept(evidence), toxic, ridge=0.05
    ).tolist()
    lexicon = Lexicon.estimate(features, counts.sum(axis=1), totals.sum(axis=0))
    return ToxicityModel(lexicon, distribution, slope, intercept)


def _sample_examples(documents: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample distinct texts, each with its ``toxic`` label and a cross-validation ``fold``."""
    toxic = F.max(col("toxic").cast("int")).alias("toxic")
    valid_labels = (
        labels.filter(col("toxic").cast("int").isin(0, 1)).groupBy("doc_id").agg(toxic)
    )
    matched_labels = valid_labels.join(documents.select("doc_id").distinct(), "doc_id")
    sample = broadcast(bounded_sample(matched_labels, limit, "doc_id"))
    texts = documents.select("doc_id", sanitized_text().alias("text")).join(
        sample, "doc_id"
    )
    return (
        texts.groupBy("text")
        .agg(toxic)
        .withColumn("fold", pmod(F.hash("text"), _FOLDS))
    )


def _count_features(
    examples: DataFrame, limit: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the features most overrepresented in toxic text, their counts, and token totals.

    Counts and totals are broken down by fold and label. Within a text, a word counts once and a
    stem counts once per distinct word form, up to ``_MAX_FORMS_PER_TEXT``.
    """
    count_cols = [f"cell_{idx}" for idx in range(2 * _FOLDS)]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.text_batches(batches, max_bytes=4 << 20):
            tokens = _Tokens(batch["text"])
            cell_idx = batch["cell"].to_numpy()
            row, _ = arrays.expand_counts(np.diff(tokens.bounds))
            totals = np.bincount(cell_idx[row], minlength=len(count_cols))
            yield pa.record_batch(
                [pa.array([""]), *totals[:, None]], ["feature", *count_cols]
            )
            doc_words = arrays.distinct(row << 32 | tokens.word_numbers)
            for encoded in map(pc.dictionary_encode, tokens.features()):
                feature_idx = encoded.indices.fill_null(-1).to_numpy()[
                    doc_words & 0xFFFFFFFF
                ]
                doc_features, form_counts = np.unique(
                    (doc_words >> 32 << 32 | feature_idx)[feature_idx >= 0],
                    return_counts=True,
                )
                count_matrix = np.zeros(
                    (len(count_cols), len(encoded.dictionary)), np.int64
                )
                indices = cell_idx[doc_features >> 32], doc_features & 0xFFFFFFFF
                np.add.at(
                    count_matrix, indices, form_counts.clip(max=_MAX_FORMS_PER_TEXT)
                )
                yield pa.record_batch(
                    [encoded.dictionary, *count_matrix], ["feature", *count_cols]
                )

    feature_counts = store(
        examples.select("text", (2 * col("fold") + col("toxic")).alias("cell"))
        .mapInArrow(
            count_partition,
            ", ".join(["feature string", *(f"{name} long" for name in count_cols)]),
        )
        .groupBy("feature")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    totals = feature_counts.filter("feature = ''").select(count_cols).first() or [
        0
    ] * len(count_cols)
    clean, toxic = (sum(map(col, count_cols[label::2])) for label in (0, 1))
    excess = toxic - clean * math.e * sum(totals[1::2]) / max(1, sum(totals[::2]))
    top_features = (
        feature_counts.filter(excess >= 2)
        .orderBy(excess.desc(), "feature")
        .limit(limit)
        .toArrow()
    )
    release(feature_counts)
    counts = np.column_stack(
        [top_features[name].to_numpy() for name in count_cols]
    ).reshape(-1, _FOLDS, 2)
    return (
        top_features["feature"].combine_chunks(),
        counts,
        np.reshape(totals, (_FOLDS, 2)),
    )


def _scan_segments(
    lexicons: Sequence[Lexicon], text: Column, lexicon_index: Column
) -> Column:
    """Count a text's ``tokens`` and find its maximal ``segments`` using the selected lexicon."""

    def scan_batch(texts: pa.Array, lexicon_indices: pa.Array) -> pa.Array:
        tokens = _Tokens(texts)
        scores = [lexicon.scores(tokens) for lexicon in lexicons]
        columns = [np.zeros((3, 0))]
        counts = np.zeros(len(texts), int)
        for row, idx in enumerate(lexicon_indices.to_pylist()):
            row_scores = scores[idx][tokens.bounds[row] : tokens.bounds[row + 1]]
            if row_scores.max(initial=0) > 0:
                first_token, end, log_odds = map(
                    np.array, zip(*maximal_segments(row_scores))
                )
                columns.append(
                    np.vstack([tokens.code_points(row, first_token, end), log_odds])
                )
                counts[row] = len(first_token)
        start, end, log_odds = np.hstack(columns)
        segments = arrays.struct_column(start=start, end=end, log_odds=log_odds)
        return arrays.struct_column(
            tokens=np.diff(tokens.bounds), segments=arrays.list_column(segments, counts)
        )

    return arrays.make_text_udf(scan_batch, _SCAN_SCHEMA, max_bytes=4 << 20)(
        text, lexicon_index
    )


def _fit_extreme_value_distribution(
    clean_scans: DataFrame, significance: float
) -> ExtremeValueDistribution:
    """Fit an exponential tail to the clean-text segment scores at or above the median.

    One pseudo-observation, with the excess expected under exact log-odds, keeps the fit defined.
    """
    scores = clean_scans.select(explode("segments.log_odds").alias("score"))
    median = scores.agg(F.median("score")).first()[0] or _MIN_LOG_ODDS
    tail = scores.filter(col("score") >= median)
    tail_count, excess = tail.agg(F.count("*"), F.sum(col("score") - median)).first()
    num_tokens = clean_scans.agg(F.sum("tokens")).first()[0] or 1
    decay = min(1.0, (tail_count + 1) / ((excess or 0) + 1))
    return ExtremeValueDistribution(
        (tail_count + 1) / num_tokens * math.exp(min(decay * median, 500)),
        decay,
        significance,
    )
