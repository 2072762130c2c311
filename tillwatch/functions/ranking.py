"""Ranks, quantiles and running totals that stay distributed when one group is huge.

Equal values are counted first, with partial aggregation, so however many rows
share a value they become one row. These value counts are cut into value
ranges by a range partitioning, whose number of ranges follows the shuffle
partitions. Running totals are taken inside each range and the totals of the
lower ranges are added: no task ever sorts a whole group. Ranks and quantiles
both follow from the running totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.plans.workspace import stored

# Sums of the same numbers in another order differ from about the 15th digit on.
VALUE_DECIMALS = 12
# A value with more rows than this is looked up by several tasks. At most MOST_COMMON values are, the most
# common ones, so any other value has less than one row in MOST_COMMON.
ROWS_OF_A_PART, MOST_COMMON = 200_000, 10_000


def with_running_totals(df: DataFrame, groups: Sequence[str], order: str, counts: Sequence[str]) -> DataFrame:
    """Add ``<c>_below`` and ``<c>_total`` for each column of ``counts``.

    These sum ``c`` over the rows of the group with a lower ``order``, and over
    the whole group. ``order`` must be unique within a group; groups and
    ``order`` must not be NULL. Without ``groups`` the table is one group.
    """
    keys = [*groups, "_range"]
    # Stored, so that every later read sees the same ranges.
    ranged = stored(df.repartitionByRange(*groups, order).withColumn("_range", F.spark_partition_id()), "ranges")
    lower_ranges = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    # At most one row per group and range.
    offsets = (
        ranged.groupBy(*keys)
        .agg(*[F.sum(c).alias(c) for c in counts])
        .select(
            *keys,
            *[F.coalesce(F.sum(c).over(lower_ranges), F.lit(0)).alias(f"_{c}_lower") for c in counts],
            *[F.sum(c).over(whole).alias(f"{c}_total") for c in counts],
        )
    )
    inside = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return ranged.join(offsets, keys).select(
        *df.columns,
        *[(F.coalesce(F.sum(c).over(inside), F.lit(0)) + F.col(f"_{c}_lower")).alias(f"{c}_below") for c in counts],
        *[f"{c}_total" for c in counts],
    )


def count_values(long: DataFrame, groups: Sequence[str], value: str = "value") -> DataFrame:
    """How often (``n``) each value occurs in each group; NULL values are left out."""
    return long.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("n"))


def value_ranks(counts: DataFrame, groups: Sequence[str], value: str = "value") -> DataFrame:
    """One row per group and distinct value: its rows ``n``, the rows below it and the group's rows.

    ``counts`` may be split by more columns than ``groups``. NULL groups are left out.
    """
    keys = [*groups, value]
    return with_running_totals(counts.dropna(subset=keys).groupBy(*keys).agg(F.sum("n").alias("n")), groups, value, ["n"])


def average_rank_percentile(
    long: DataFrame,
    groups: Sequence[str],
    value: str = "value",
    out: str = "percentile",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Add ``out`` = average rank of ``value`` within its group / non-null count.

    Ties share the mean of their positions; a NULL value or group gives NULL.
    Values equal to VALUE_DECIMALS places are ties. ``counts`` are the stored
    ``count_values`` of the same rows, where a caller has them.

    Rows look their rank up by value. Those of a very common value are dealt
    over several tasks, each with its own copy of the rank.
    """
    same, parts, part = "_value", "_parts", "_part"
    keys = [*groups, same]
    if counts is None:
        counts = stored(count_values(long, groups, value), "value-counts")
    counts = counts.withColumn(same, F.round(value, VALUE_DECIMALS))
    ranks = value_ranks(counts, groups, same)
    common = (
        counts.dropna(subset=keys).groupBy(*keys).agg(F.sum("n").alias("n")).where(F.col("n") > ROWS_OF_A_PART)
        .orderBy(F.desc("n"), *keys).limit(MOST_COMMON)
        .select(*keys, F.ceil(F.col("n") / ROWS_OF_A_PART).alias(parts))
    )
    percentile = (2 * F.col("n_below") + F.col("n") + 1) / (2.0 * F.col("n_total"))
    copies = F.explode(F.sequence(F.lit(1), F.coalesce(parts, F.lit(1)))).alias(part)
    ranks = ranks.join(F.broadcast(common), keys, "left").select(*keys, percentile.alias(out), copies)
    # Rows without a value have no rank to find, so they may go anywhere.
    spread = F.coalesce(parts, F.when(F.col(same).isNull(), F.lit(MOST_COMMON)), F.lit(1))
    rows = long.withColumn(same, F.round(value, VALUE_DECIMALS)).join(F.broadcast(common), keys, "left")
    rows = rows.withColumn(part, 1 + F.pmod(F.xxhash64(*long.columns), spread))
    return rows.join(ranks, [*keys, part], "left").select(*long.columns, out)


def exact_quantiles(counts: DataFrame, group: str, probs: Sequence[float], value: str = "value") -> DataFrame:
    """Linearly interpolated quantiles per ``group``, from the ``count_values`` of its rows.

    Returns one row per group with columns ``q0``, ``q1``, ... for ``probs``.
    """
    ranks = value_ranks(counts, [group], value)

    def value_at(position):
        return F.max(F.when((F.col("n_below") <= position) & (position < F.col("n_below") + F.col("n")), F.col(value)))

    picks = []
    for i, p in enumerate(probs):
        position = (F.col("n_total") - 1) * F.lit(float(p))
        picks += [
            value_at(F.floor(position)).alias(f"_low{i}"),
            value_at(F.ceil(position)).alias(f"_high{i}"),
            F.max(position - F.floor(position)).alias(f"_part{i}"),
        ]
    return ranks.groupBy(group).agg(*picks).select(
        group,
        *[
            (F.col(f"_low{i}") + F.col(f"_part{i}") * (F.col(f"_high{i}") - F.col(f"_low{i}"))).alias(f"q{i}")
            for i in range(len(probs))
        ],
    )
