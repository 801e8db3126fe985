"""Language identification with a string kernel.

The kernel is the cosine-normalised count of character n-grams, up to a maximum length, that two
texts share. One-versus-rest kernel ridge regression is solved in the span of a few landmark texts
(the Nystroem method), so matrix sizes are independent of the corpus size.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from leafmill.llm import batches as arrays
from leafmill.llm.corpus import (
    bounded_sample,
    store,
    sanitized_text,
    with_derived_columns,
)
from leafmill.runtime.balancing import spread
from leafmill.runtime.matrices import sum_over_rows
from leafmill.runtime.scratch import release

UNDETERMINED = "und"

_SLOT_BITS = 18
_BATCH_LIMITS = {"max_rows": 64}
_CHARS_PER_BATCH = 1 << 16
_SPACE = 32


class _NgramSpectrum:
    """Binary character n-gram features, hashed into ``2 ** _SLOT_BITS`` slots."""

    def __init__(self, max_ngram: int):
        self._max_ngram = max_ngram
        self._is_letter = np.char.isalpha(
            np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
        )

    def slots(self, text: str) -> np.ndarray:
        """Return a text's hash slots after lowercasing and collapsing non-letters to one space."""
        if len(text) <= _CHARS_PER_BATCH:
            return self._slots_of_part(f" {text} ")
        present = np.zeros(1 << _SLOT_BITS, bool)
        text = f" {text} "
        for start in range(0, len(text), _CHARS_PER_BATCH):
            present[
                self._slots_of_part(
                    text[start : start + _CHARS_PER_BATCH + self._max_ngram]
                )
            ] = 1
        return np.flatnonzero(present).astype(np.uint32)

    def _slots_of_part(self, text: str) -> np.ndarray:
        codes = np.frombuffer(text.lower().encode("utf-32-le"), "<u4")
        is_letter = self._is_letter[codes]
        if not is_letter.any():
            return codes[:0]
        codes = np.where(is_letter, codes, _SPACE)[
            is_letter | np.append(True, is_letter[:-1])
        ]
        state = np.zeros(len(codes) + 1, np.uint32)
        hashes = []
        for offset in range(self._max_ngram):
            state = (state[:-1] ^ codes[offset:]) * np.uint32(0x9E3779B1)
            hashes.append(state)
        return np.concatenate(hashes) >> 32 - _SLOT_BITS

    def presence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a binary matrix of texts by active slots, the active slots, and the row norms."""
        slots = [self.slots(text) for text in texts.to_pylist()]
        slot_to_column = np.zeros(1 << _SLOT_BITS, np.intp)
        slot_to_column[np.concatenate(slots)] = 1
        active_slots = np.flatnonzero(slot_to_column)
        slot_to_column[active_slots] = np.arange(len(active_slots))
        matrix = np.zeros((len(slots), len(active_slots)), np.float32)
        for row, row_slots in zip(matrix, slots):
            row[slot_to_column[row_slots]] = 1
        return (
            matrix,
            active_slots,
            np.sqrt(matrix @ np.ones((len(active_slots), 1), np.float32)),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. ``weights`` is the landmark matrix times the coefficients."""

    languages: tuple[str, ...]
    weights: np.ndarray
    spectrum: _NgramSpectrum

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score``, its fraction of the summed positive regression outputs.

        Predicts ``und`` with score 0 if the text has no letters or the model has no languages.
        Ties go to the language that sorts first.
        """
        labels = pa.array([*self.languages, UNDETERMINED])
        weights = self.weights
        spectrum = self.spectrum

        def classify(texts: pa.Array) -> pa.Array:
            matrix, active_slots, norms = spectrum.presence(texts)
            outputs = (matrix @ weights[active_slots]).astype(np.float64)
            undetermined = np.where(norms > 0, -np.inf, np.inf)
            predictions = np.hstack([outputs, undetermined]).argmax(axis=1)
            scores = outputs.max(axis=1, initial=0) / outputs.clip(0).sum(axis=1).clip(
                1e-30
            )
            return arrays.struct_column(
                lang_pred=labels.take(predictions), score=scores
            )

        classify_udf = arrays.make_text_udf(
            classify, "lang_pred string, score double", **_BATCH_LIMITS
        )
        return with_derived_columns(
            documents,
            classify_udf(sanitized_text()),
            lambda result: {name: result[name] for name in ("lang_pred", "score")},
        )


def fit_language_model(
    examples: DataFrame,
    examples_per_language: int = 1000,
    max_examples: int = 100_000,
    landmarks: int = 256,
    max_ngram: int = 4,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a classifier on the ``examples`` with a non-null ``lang`` and a letter in ``text``.

    Training uses a deterministic sample of distinct texts, capped at ``examples_per_language`` per
    language and ``max_examples`` in total. The ``landmarks`` are taken from this sample, balanced
    across languages.
    """
    spectrum = _NgramSpectrum(max_ngram)
    sample = _balanced_sample(examples, examples_per_language, max_examples)
    class_counts = dict(sample.groupBy("lang").count().collect())
    languages = sorted(class_counts)
    if not languages:
        return LanguageModel((), np.zeros((1 << _SLOT_BITS, 0), np.float32), spectrum)
    basis = _Landmarks(sample, landmarks, spectrum)
    num_landmarks = len(basis.norms)
    mean_count = sum(class_counts.values()) / len(class_counts)

    @arrays.frees_memory
    def build_normal_equations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in arrays.text_batches(batches, **_BATCH_LIMITS):
            matrix, active_slots, norms = spectrum.presence(batch["text"])
            kernel = (matrix @ basis.rows(active_slots)).astype(
                np.float64
            ) / norms.clip(1)
            labels = batch["lang"].to_pylist()
            targets = np.array(labels)[:, None] == np.array(languages)
            sample_weights = np.array(
                [mean_count / class_counts[label] for label in labels]
            )
            yield np.arange(num_landmarks), kernel.T * sample_weights @ np.hstack(
                [kernel, targets]
            )

    sums = sum_over_rows(
        spread(sample),
        build_normal_equations,
        (num_landmarks, num_landmarks + len(languages)),
    )
    release(sample)
    gram_matrix = sum(block.T @ block for _, block in basis.blocks()).astype(np.float64)
    system = sums[:, :num_landmarks] + ridge * gram_matrix
    coefficients = np.linalg.lstsq(system, sums[:, num_landmarks:], rcond=1e-9)[
        0
    ].astype(np.float32)
    weights = np.zeros((1 << _SLOT_BITS, len(languages)), np.float32)
    for slots, block in basis.blocks():
        weights[slots] = block @ coefficients
    return LanguageModel(tuple(languages), weights, spectrum)


def _balanced_sample(examples: DataFrame, per_language: int, limit: int) -> DataFrame:
    """Sample texts with a per-language ``rank``, shuffling only hashes to select them."""
    labelled = examples.select(
        "lang", sanitized_text().alias("text"), xxhash64("text").alias("hash")
    )
    labelled = labelled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    hashes = store(labelled.select("lang", "hash").distinct())
    sampled_hashes = bounded_sample(hashes, per_language, "hash", ["lang"]).orderBy(
        "rank", "lang"
    )
    sample = store(
        labelled.join(
            broadcast(sampled_hashes.limit(limit)), ["lang", "hash"]
        ).distinct()
    )
    release(hashes)
    return sample


class _Landmarks:
    """Landmark unit vectors, stored as one bit per slot and landmark."""

    def __init__(self, sample: DataFrame, count: int, spectrum: _NgramSpectrum):
        def pack_features(texts: pa.Array) -> pa.Array:
            present = np.zeros((len(texts), 1 << _SLOT_BITS), bool)
            for row, text in zip(present, texts.to_pylist()):
                row[spectrum.slots(text)] = True
            return pa.array([row.tobytes() for row in np.packbits(present, axis=1)])

        landmark_keys = broadcast(
            sample.select("rank", "lang").orderBy("rank", "lang").limit(count)
        )
        bits = arrays.make_text_udf(pack_features, "binary", **_BATCH_LIMITS)("text")
        packed = sorted(
            sample.join(landmark_keys, ["rank", "lang"])
            .select("rank", "lang", bits)
            .collect()
        )
        self._bits = np.zeros((1 << _SLOT_BITS, -(-len(packed) // 8)), np.uint8)
        self.norms = np.ones(len(packed), np.float32)
        for i, (_, _, bitmap) in enumerate(packed):
            slots = np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))
            self._bits[slots, i // 8] |= 128 >> i % 8
            self.norms[i] = np.sqrt(max(1, len(slots)))

    def rows(self, slots: np.ndarray) -> np.ndarray:
        """Return the given rows of the slot-by-landmark matrix."""
        return (
            np.unpackbits(self._bits[slots], axis=1, count=len(self.norms)) / self.norms
        )

    def blocks(
        self, block_size: int = 1 << 14
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``(slots, rows)`` blocks covering every slot used by a landmark."""
        active_slots = np.flatnonzero(self._bits.any(axis=1))
        for slots in np.split(
            active_slots, range(block_size, len(active_slots), block_size)
        ):
            yield slots, self.rows(slots)
