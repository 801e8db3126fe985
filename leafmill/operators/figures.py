"""An image encoder trained on captioned figures, for text-to-image search on pixel content.

Ridge regression maps a small, contrast-normalized thumbnail to the embedding of its caption.
Tasks accumulate the normal equations, whose size is independent of the dataset and vocabulary.
"""

from collections.abc import Iterator, Sequence
from contextlib import suppress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from leafmill.encoders import TextEncoder
from leafmill.formats.raster import decode_grayscale_png
from leafmill.functions.vectors import DIMENSIONS
from leafmill.runtime.balancing import spread
from leafmill.runtime.matrices import (
    solve,
    sum_over_rows,
    to_matrix,
    to_vectors,
    normalize_rows,
)
from leafmill.runtime.tasks import slices

_THUMBNAIL_SIZE = 16
_NUM_FEATURES = _THUMBNAIL_SIZE * _THUMBNAIL_SIZE
_FIGURE_BATCH_SIZE = 1024


def _thumbnail(image: bytes) -> np.ndarray:
    pixels = decode_grayscale_png(image).astype(float)
    for axis, size in enumerate(pixels.shape):
        bin_starts = np.arange(_THUMBNAIL_SIZE) * size // _THUMBNAIL_SIZE
        bin_widths = np.expand_dims(np.diff(bin_starts, append=size).clip(1), 1 - axis)
        pixels = np.add.reduceat(pixels, bin_starts, axis) / bin_widths
    return normalize_rows((pixels - pixels.mean()).reshape(1, -1))[0]


class FigureEncoder(NamedTuple):
    """An ``ImageEncoder`` for grayscale PNG images. Raises ValueError for any other input.

    The last row of ``weights`` is the bias term.
    """

    weights: np.ndarray

    def __call__(self, images: Sequence[bytes]) -> np.ndarray:
        return (
            np.array(list(map(_thumbnail, images))) @ self.weights[:-1]
            + self.weights[-1]
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a ``(feature, weights)`` DataFrame."""
        columns = {
            "feature": range(len(self.weights)),
            "weights": to_vectors(self.weights),
        }
        return spark.createDataFrame(pa.table(columns))

    @classmethod
    def from_table(cls, model: DataFrame) -> "FigureEncoder":
        """Load an encoder from a DataFrame produced by ``to_table``."""
        return cls(to_matrix(model.toArrow().sort_by("feature")["weights"]))


def train_figure_encoder(
    figures: DataFrame, text_encoder: TextEncoder, l2_penalty: float = 1.0
) -> FigureEncoder:
    """Train on distinct pairs of readable ``image_bytes`` and a ``caption`` with a non-zero vector.

    The encoder predicts mean-centered caption embeddings, so common words do not produce matches.
    """

    def compute_normal_equations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slices(batches, _FIGURE_BATCH_SIZE):
            caption_vectors = normalize_rows(
                np.asarray(text_encoder(batch["caption"].to_pylist()))
            )
            features = np.zeros((len(batch), _NUM_FEATURES + 1))
            for row in np.flatnonzero(caption_vectors.any(axis=1)):
                with suppress(ValueError):
                    features[row] = np.append(
                        _thumbnail(batch["image_bytes"][row].as_py()), 1
                    )
            yield np.arange(_NUM_FEATURES + 1), features.T @ np.hstack(
                [features, caption_vectors]
            )

    pairs = spread(figures.select("image_bytes", "caption").dropna().distinct())
    sums = sum_over_rows(
        pairs,
        compute_normal_equations,
        (_NUM_FEATURES + 1, _NUM_FEATURES + 1 + DIMENSIONS),
    )
    means = sums[-1] / max(1, sums[-1, _NUM_FEATURES])
    centered = sums[:-1] - np.outer(sums[:-1, _NUM_FEATURES], means)
    regularized_gram = centered[:, :_NUM_FEATURES] + l2_penalty * np.eye(_NUM_FEATURES)
    weights = solve(regularized_gram, centered[:, -DIMENSIONS:])
    return FigureEncoder(np.vstack([weights, -means[:_NUM_FEATURES] @ weights]))
