"""Exact ranks and prefix sums over a sorted column without a single-task sort.

A window ordered over a whole group puts the group in one task.  Here the
ordering column is cut into ranges at approximate quantiles (so the ranges
hold similar numbers of rows), the window runs within each range, and each
range's offset is the sum over the ranges before it — a table of at most
``groups x buckets`` rows.  The approximation only balances the ranges; the
result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ordered_prefix_sum(
    df: DataFrame,
    group: list[str],
    order: list[str],
    value: str | None,
    out: str,
    buckets: int = 64,
    accuracy: int = 10000,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same group before this one.

    Rows are ordered by ``order`` (the first column must be numeric and
    decides the ranges; the rest break ties).  With ``value=None`` each row
    counts 1, so ``out`` is the row's 0-based rank.  ``group`` should have
    few distinct values: one row of range bounds is kept per group.
    """
    lead = order[0]
    probs = [i / buckets for i in range(1, buckets)]
    bound = F.percentile_approx(F.col(lead).cast("double"), probs, accuracy)
    if group:
        bounds = df.groupBy(*group).agg(bound.alias("_bounds"))
        staged = df.join(F.broadcast(bounds), group)
    else:
        staged = df.withColumn("_bounds", df.agg(bound).scalar())
    staged = staged.withColumn(
        "_range", F.size(F.filter("_bounds", lambda b: b < F.col(lead).cast("double")))
    ).drop("_bounds")
    weight = F.col(value) if value else F.lit(1)
    staged = staged.withColumn("_w", weight)
    in_range = Window.partitionBy(*group, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = staged.withColumn("_local", F.coalesce(F.sum("_w").over(in_range), F.lit(0)))
    totals = staged.groupBy(*group, "_range").agg(F.sum("_w").alias("_tot"))
    across = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group, "_range", F.coalesce(F.sum("_tot").over(across), F.lit(0)).alias("_off"))
    return (
        local.join(F.broadcast(offsets), [*group, "_range"])
        .withColumn(out, F.col("_off") + F.col("_local"))
        .drop("_range", "_w", "_local", "_off")
    )
