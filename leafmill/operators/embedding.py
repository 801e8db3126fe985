"""Apply encoders to a column in batches, without a shuffle."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, posexplode

from leafmill.encoders import ImageEncoder, JointModel, TextEncoder, encode_terms
from leafmill.functions.vectors import DIMENSIONS
from leafmill.runtime.balancing import spread
from leafmill.runtime.matrices import to_vectors
from leafmill.runtime.tasks import describe_failure

NO_BYTES_ERROR = "the image has no bytes"

_ENCODER_BATCH_SIZE = 512
_PRECISIONS = {"float": np.float32, "double": np.float64}


def embed_text(
    df: DataFrame,
    column: str,
    encoder: TextEncoder = encode_terms,
    precision: str = "float",
) -> DataFrame:
    """Add an embedding ``vector``, null for null text. A dimension mismatch fails the job."""
    return spread(df).withColumn(
        "vector", _encode_text_column(column, encoder, precision)
    )


def embed_images(images: DataFrame, model: JointModel = JointModel()) -> DataFrame:
    """Add each image's embedding ``vector``, or an ``error`` if it cannot be encoded.

    The image encoder receives all non-empty ``image_bytes``, and one failing image does not affect
    the others. A model with no image encoder embeds ``surrounding_text``, treating null as empty.
    """
    if model.image is None:
        vector = _encode_text_column(
            coalesce("surrounding_text", lit("")), model.text, "float"
        )
        return spread(images).withColumns(
            {"vector": vector, "error": lit(None).cast("string")}
        )
    encoded = spread(images).withColumn("encoded", _encode_image_column(model.image))
    return encoded.select(*images.columns, "encoded.*")


def vector_weights(df: DataFrame, key: str) -> DataFrame:
    """Return ``(key, position, weight)`` for every non-zero element of the ``vector`` column."""
    return (
        df.select(key, posexplode("vector").alias("position", "weight"))
        .filter(col("weight") != 0)
        .withColumn("weight", col("weight").cast("double"))
    )


def encode_in_batches(
    texts: pa.Array, encoder: TextEncoder, precision: str
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield, per mini-batch, the distinct texts' vectors and each text's row index (or null).

    A vector is far larger than a short text, so mini-batches keep memory usage bounded.
    """
    for start in range(0, len(texts), _ENCODER_BATCH_SIZE):
        dictionary_array = texts.slice(start, _ENCODER_BATCH_SIZE).dictionary_encode()
        unique_texts = dictionary_array.dictionary.to_pylist()
        vectors = (
            _validate_vectors(encoder(unique_texts), len(unique_texts))
            if unique_texts
            else np.empty((0, DIMENSIONS))
        )
        yield vectors.astype(_PRECISIONS[precision]), dictionary_array.indices


def _validate_vectors(vectors: np.ndarray, count: int) -> np.ndarray:
    vectors = np.asarray(vectors)
    if vectors.shape != (count, DIMENSIONS):
        raise ValueError(
            f"expected {count} vectors of {DIMENSIONS} values, got {vectors.shape}"
        )
    return vectors


def _encode_text_column(
    column: Column | str, encoder: TextEncoder, precision: str
) -> Column:
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for vectors, indices in encode_in_batches(texts, encoder, precision):
                yield to_vectors(vectors).take(indices)

    # Nondeterministic so the optimizer does not inline the UDF into later filters and encode twice.
    return arrow_udf(encode, f"array<{precision}>").asNondeterministic()(column)


def _encode_image_column(encoder: ImageEncoder) -> Column:
    def encode(column: pa.Array) -> pa.Array:
        images = column.to_pylist()
        vectors = np.zeros((len(images), DIMENSIONS), np.float32)
        errors = [None if image else NO_BYTES_ERROR for image in images]

        def encode_or_split(indices: list[int]) -> None:
            try:
                encoded = encoder([images[i] for i in indices])
            except ImportError:
                raise
            except Exception as error:
                if len(indices) == 1:
                    errors[indices[0]] = describe_failure(error)
                else:
                    encode_or_split(indices[::2])
                    encode_or_split(indices[1::2])
            else:
                vectors[indices] = _validate_vectors(encoded, len(indices))

        nonempty_indices = [i for i, image in enumerate(images) if image]
        for start in range(0, len(nonempty_indices), _ENCODER_BATCH_SIZE):
            encode_or_split(nonempty_indices[start : start + _ENCODER_BATCH_SIZE])
        vector_indices = pa.array(
            [None if error else i for i, error in enumerate(errors)], pa.int32()
        )
        fields = [
            to_vectors(vectors).take(vector_indices),
            pa.array(errors, pa.string()),
        ]
        return pa.StructArray.from_arrays(fields, ["vector", "error"])

    encode_udf = arrow_udf(encode, "vector array<float>, error string")
    return encode_udf.asNondeterministic()("image_bytes")
