"""Exact medians, percent ranks and modes, computed per feature in long (feature, value) form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.ordered import ordered_prefix_sum


def to_long(df: DataFrame, columns: list[str], value_type: str = "double",
            keep: list[str] | None = None) -> DataFrame:
    """Stack ``columns`` into ``(feature, value)`` rows in one pass, dropping nulls.

    ``keep`` names columns carried along unchanged on every stacked row.
    """
    keep = keep or []
    typed = df.select(*keep, *[F.col(c).cast(value_type).alias(c) for c in columns])
    return typed.unpivot(keep, columns, "feature", "value").where(F.col("value").isNotNull())


def exact_medians(long: DataFrame) -> DataFrame:
    """Per feature, the median of ``value``: the mean of the two middle values for an even count.

    Equal values are counted before they are ordered, so a value that most rows share is one row.
    """
    counted = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("_rows"))
    before = ordered_prefix_sum(counted, ["feature"], ["value"], "_rows", "_before")
    totals = counted.groupBy("feature").agg(F.sum("_rows").alias("_n"))

    def holds(place: Column) -> Column:
        return ((F.col("_before") <= place) & (place < F.col("_before") + F.col("_rows"))).cast("int")

    halves = holds(F.floor((F.col("_n") - 1) / 2)) + holds(F.ceil((F.col("_n") - 1) / 2))
    middle = before.join(F.broadcast(totals), "feature").withColumn("_halves", halves).where("_halves > 0")
    return middle.groupBy("feature").agg((F.sum(F.col("value") * F.col("_halves")) / 2).alias("median"))


def percent_ranks(long: DataFrame) -> DataFrame:
    """Per feature and distinct ``value``: the share of rows below it plus half the share of rows equal to it."""
    counted = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("_rows"))
    before = ordered_prefix_sum(counted, ["feature"], ["value"], "_rows", "_before")
    totals = counted.groupBy("feature").agg(F.sum("_rows").alias("_n"))
    return before.join(F.broadcast(totals), "feature").select(
        "feature", "value", ((F.col("_before") + F.col("_rows") / 2) / F.col("_n")).alias("percent_rank")
    )


def modes(long: DataFrame) -> DataFrame:
    """Per feature, the most frequent ``value``; the smallest value wins ties.

    ``value`` must sort in the intended natural order (numbers numerically).
    """
    counts = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("_c"))
    best = counts.groupBy("feature").agg(F.max("_c").alias("_c"))
    return counts.join(best, ["feature", "_c"]).groupBy("feature").agg(F.min("value").alias("mode"))
