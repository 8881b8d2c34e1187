"""Column expressions for score ordering, majority voting and ranking metrics.

``hits`` is the ascending array of 1-based positions of relevant items in a ranked list. It is
never longer than the list, regardless of the user's total number of relevant items (``n_actual``).
"""

from itertools import accumulate

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# From this n onward, the asymptotic series for harmonic numbers is accurate to double precision.
_HARMONIC_APPROX_THRESHOLD = 40


def to_fixed_point(score_col: str, decimals: int) -> Column:
    """Round a score to a fixed-point integer so floating-point error cannot affect ordering."""
    return F.floor(F.col(score_col) * 10.0**decimals + 0.5)


def array_argmax(values: Column | str) -> Column:
    """Return the 0-based index of an array's maximum, taking the first on ties."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def majority_vote(first: Column, second: Column, third: Column) -> Column:
    """Return the majority value of three columns, or ``first`` if all three differ."""
    return F.when(second.eqNullSafe(third), second).otherwise(first)


def prefix_precision(hits: Column, n_actual: Column) -> Column:
    """Compute the mean of precision@k for k from 1 to ``n_actual``."""
    # A hit at position p contributes 1/k to precision@k for every k >= p.
    total = F.aggregate(
        F.filter(hits, lambda position: position <= n_actual),
        F.lit(0.0),
        lambda acc, position: acc
        + (_harmonic_number(n_actual) - _harmonic_number(position - 1)),
    )
    return total / n_actual


def average_precision(hits: Column, n_actual: Column) -> Column:
    """Compute the sum of the precision at each hit, divided by ``n_actual``."""
    precisions = F.transform(
        hits, lambda position, hit_index: (hit_index + 1) / position
    )
    return (
        F.aggregate(precisions, F.lit(0.0), lambda acc, value: acc + value) / n_actual
    )


def _harmonic_number(n: Column) -> Column:
    """Compute 1 + 1/2 + ... + 1/n in constant time."""
    partial_sums = accumulate(
        (1 / k for k in range(1, _HARMONIC_APPROX_THRESHOLD)), initial=0.0
    )
    x = F.pow(n, -2)
    series = (
        F.log(n)
        + float(np.euler_gamma)
        + 0.5 / n
        - x * (1 / 12 - x * (1 / 120 - x / 252))
    )
    return F.when(
        n < _HARMONIC_APPROX_THRESHOLD, F.lit(list(partial_sums))[n]
    ).otherwise(series)
