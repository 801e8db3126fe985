"""Column expression helpers shared by the operators."""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, lit, sequence, transform, when


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark otherwise re-evaluates an expression used in an array lambda for every element.
    """
    return transform(array(value), lambda x: body(x))[0]


def index_range(count: Column) -> Column:
    """Return the integers from 0 to ``count - 1``, or an empty array if ``count <= 0``."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(empty("int"))


def empty(element_type: str) -> Column:
    """Return an empty array of the given element type."""
    return array().cast(f"array<{element_type}>")


def total(values: Column, func: Callable[[Column], Column] = lambda x: x) -> Column:
    """Apply the integer-valued ``func`` to each element and return the sum as a long."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + func(x))


def to_exact_fraction(threshold: float) -> Fraction:
    """Convert a decimal threshold to a fraction so comparisons can use exact integer arithmetic."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def meets_threshold(part: Column, threshold: Fraction, whole: Column) -> Column:
    """Check whether ``part >= threshold * whole``, without rounding error."""
    return (
        part.cast("long") * threshold.denominator
        >= whole.cast("long") * threshold.numerator
    )
