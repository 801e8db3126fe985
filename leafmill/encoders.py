"""Encoders that map a batch of texts or images to a matrix with one embedding per item.

Any picklable callable with the same signature can be used as an encoder. Model-backed encoders
should load their weights lazily on the first call, so that each task loads them once.
"""

import hashlib
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from leafmill.functions.text import TERM_CLASS
from leafmill.functions.vectors import DIMENSIONS
from leafmill.runtime.matrices import normalize_rows

TextEncoder = Callable[[Sequence[str]], np.ndarray]
ImageEncoder = Callable[[Sequence[bytes]], np.ndarray]


def tokenize_texts(texts: Sequence[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return a list of terms, plus the text index and term index of every token."""
    token_lists = pc.split_pattern_regex(
        pa.array(texts, pa.large_string()), f"[^{TERM_CLASS}]+"
    )
    tokens = token_lists.flatten()
    is_term = pc.not_equal(tokens, "")
    encoded = tokens.filter(is_term).dictionary_encode()
    return (
        [token.lower() for token in encoded.dictionary.to_pylist()],
        token_lists.value_parent_indices().filter(is_term).to_numpy(),
        encoded.indices.to_numpy(),
    )


def hash_terms(texts: Sequence[str]) -> np.ndarray:
    """Vectorize texts with signed feature hashing (Weinberger et al., 2009).

    The first four bytes of a term's SHA-256 determine its feature index and the fifth its sign.
    All output values are integers, so floats represent them exactly.
    """
    terms, text_indices, term_indices = tokenize_texts(texts)
    digests = b"".join(hashlib.sha256(term.encode()).digest()[:5] for term in terms)
    hashed = np.frombuffer(digests, [("position", ">u4"), ("sign", "u1")])[term_indices]
    sums = np.bincount(
        text_indices * DIMENSIONS + hashed["position"] % DIMENSIONS,
        weights=np.where(hashed["sign"] % 2, -1.0, 1.0),
        minlength=len(texts) * DIMENSIONS,
    )
    return sums.reshape(len(texts), DIMENSIONS)


def encode_terms(texts: Sequence[str]) -> np.ndarray:
    """Return L2-normalized ``hash_terms`` vectors. This is the default text encoder."""
    return normalize_rows(hash_terms(texts))


class JointModel(NamedTuple):
    """Text and image encoders that share an embedding space.

    Without an image encoder, images fall back to the embedding of their surrounding text.
    """

    text: TextEncoder = hash_terms
    image: ImageEncoder | None = None
