"""Validation functions for embedding vectors."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    lit,
    size,
    when,
)

DIMENSIONS = 1024


def all_finite(vector: Column | str) -> Column:
    """Return true if a non-empty vector contains no null, NaN or infinite values.

    ``array_contains`` returns null instead of false if the array contains a null, so one call
    checks for both nulls and NaN. Unlike ``forall``, these functions support code generation.
    """
    no_null_or_nan = array_contains(vector, lit(math.nan).cast("float")).eqNullSafe(
        False
    )
    return (
        no_null_or_nan
        & (array_max(vector) < math.inf)
        & (array_min(vector) > -math.inf)
    )


def is_searchable(vector: Column | str, dimensions: int = DIMENSIONS) -> Column:
    """Return true if the vector is valid for cosine similarity: expected size, finite, non-zero."""
    is_nonzero = (array_max(vector) != 0) | (array_min(vector) != 0)
    return size(vector).eqNullSafe(dimensions) & all_finite(vector) & is_nonzero


def finite_sum(vector: Column | str) -> Column:
    """Return the double-precision sum of the finite values, or null if there are none."""

    def sum_array(values: Column | str) -> Column:
        return aggregate(values, lit(0.0), lambda acc, value: acc + value)

    finite = F.filter(vector, lambda value: F.abs(value) < math.inf)
    return when(all_finite(vector), sum_array(vector)).when(
        size(finite) > 0, sum_array(finite)
    )
