"""Numeric expressions for rounding, percentages, binning and deterministic pseudo-random numbers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_even(value: Column) -> Column:
    """Round to the nearest integer, with ties to even. Adding 0.0 normalises -0.0 to 0.0."""
    return F.rint(value) + 0.0


def volume_weight_product() -> Column:
    """Return the interaction feature volume times weight, rounded to the nearest integer."""
    return round_even(F.col("volume") * F.col("weight"))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is zero."""
    return F.try_divide(100.0 * numerator, denominator)


def hashed_uniform(*cols: Column | str) -> Column:
    """Hash ``cols`` to a uniform value in [0, 1). Unlike ``rand``, the result depends only on the input values."""
    num_buckets = 2**52
    return F.pmod(F.xxhash64(*cols), F.lit(num_buckets)) / num_buckets


def band_number(value: Column, edges: Sequence[float]) -> Column:
    """Return the 1-based bin index of a value, or null if out of range. Bins are left-open and right-closed."""
    bin_expr = F.when(value <= edges[0], F.lit(None).cast("int"))
    for bin_index, upper_bound in enumerate(edges[1:], start=1):
        bin_expr = bin_expr.when(value <= upper_bound, bin_index)
    return bin_expr


def isolate_codegen(expression: str) -> str:
    """Wrap a long numeric SQL ``expression`` so it compiles to its own method, without changing its value.

    Whole-stage codegen puts a stage's expressions in one method, which the JVM won't JIT-compile above 8,000 bytes.
    Repeating the expression triggers subexpression elimination, which evaluates it once in a separate method.
    """
    return f"least({expression}, {expression})"
