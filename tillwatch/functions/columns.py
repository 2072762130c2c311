"""Column expressions shared by the jobs; all are built-in Spark functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag(condition: Column) -> Column:
    """1 where the condition holds, 0 where it fails or is NULL."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def floor_at(c: Column, low: float) -> Column:
    """max(c, low), keeping NULL as NULL (``greatest`` would skip it)."""
    return F.when(c < low, F.lit(low)).otherwise(c)


def cap_at(c: Column, high: float) -> Column:
    """min(c, high), keeping NULL as NULL."""
    return F.when(c > high, F.lit(high)).otherwise(c)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")), F.lit(0.0))


def first_max_label(values: Sequence[Column], labels: Sequence[str]) -> Column:
    """Label of the largest value; ties go to the earliest label, NULLs are skipped.

    NULL when every value is NULL.
    """
    top = F.greatest(*values)
    chain = None
    for v, name in zip(values, labels):
        cond = v == top
        chain = F.when(cond, F.lit(name)) if chain is None else chain.when(cond, F.lit(name))
    return chain


def band(score: Column, cuts: Sequence[float], labels: Sequence[str], top: float | None = None) -> Column:
    """Bin a score into labels by ascending cut points (each cut opens a band).

    ``labels[0]`` covers [cuts[0], cuts[1]) and so on. With ``top`` the last band
    closes before it and higher scores get NULL; scores below cuts[0] get NULL.
    """
    chain = None
    bounds = list(cuts) + ([top] if top is not None else [None])
    for i in range(len(labels) - 1, -1, -1):
        lo, hi = bounds[i], bounds[i + 1]
        cond = score >= lo if hi is None else (score >= lo) & (score < hi)
        chain = F.when(cond, F.lit(labels[i])) if chain is None else chain.when(cond, F.lit(labels[i]))
    return chain
