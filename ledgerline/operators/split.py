"""Seeded, exactly stratified train/test split.

Each class ``c`` with ``n_c`` rows gets ``floor(f * n_c)`` test rows, and the
remaining places of ``ceil(f * n)`` go one each to the classes with the
largest fractional parts (the higher class first on a tie).  Within a class
rows are ranked by a seeded hash of their key, so the choice is repeatable
and independent of partitioning; the rank is exact and computed without
sorting a class in one task.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.ordered import ordered_prefix_sum


def class_quotas(df: DataFrame, label: str, test_fraction: Fraction) -> DataFrame:
    """Per class: its row count and its number of test rows."""
    num, den = test_fraction.numerator, test_fraction.denominator
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_c"))
    everything = Window.partitionBy()
    total = F.sum("n_c").over(everything)
    base = F.floor(F.col("n_c") * num / den)
    frac = F.pmod(F.col("n_c") * num, F.lit(den))
    staged = counts.withColumns({
        "_base": base,
        "_frac": frac,
        "_total_test": F.floor((total * num + den - 1) / den),
    })
    staged = staged.withColumn("_left", F.col("_total_test") - F.sum("_base").over(everything))
    order = Window.partitionBy().orderBy(F.desc("_frac"), F.desc(label))
    return staged.withColumn(
        "test_rows", (F.col("_base") + F.when(F.row_number().over(order) <= F.col("_left"), 1).otherwise(0)).cast("long")
    ).select(label, "n_c", "test_rows")


def stratified_split(df: DataFrame, label: str, key: list[str], test_fraction: Fraction = Fraction(1, 5),
                     seed: int = 42) -> DataFrame:
    """Add ``is_test`` to every row of ``df``, drawing exact per-class test quotas."""
    hashed = df.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(k) for k in key]))
    ranked = ordered_prefix_sum(hashed, [label], ["_h", *key], None, "_rank")
    quotas = class_quotas(df, label, test_fraction).select(label, "test_rows")
    return (
        ranked.join(F.broadcast(quotas), label)
        .withColumn("is_test", F.col("_rank") < F.col("test_rows"))
        .drop("_h", "_rank", "test_rows")
    )
