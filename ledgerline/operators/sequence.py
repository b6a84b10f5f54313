"""Ordered per-account sequences that stay balanced when one account is huge.

A window partitioned by account alone sends every row of an account to one
task; with a settlement account holding a large share of all transactions
that task becomes the whole job.  These operators partition the sequence by
(account, day) instead: the within-day part runs as an ordinary window on
small partitions, and the day-to-day carry runs over a per-account summary
with one row per active day, which the fixed date span bounds no matter how
many transactions the account has.  The carry is then joined back on
(account, day).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_and_running(
    df: DataFrame,
    account: str,
    day: str,
    order: str,
    previous: tuple[str, ...] = (),
    running: dict[str, Column] | None = None,
) -> DataFrame:
    """Add the previous row's values and inclusive running sums along each account.

    Rows are ordered by ``(day, order)`` within ``account``; ``order`` must be
    unique within an account.  For each name ``v`` in ``previous`` the column
    ``prev_<v>`` holds ``v`` of the preceding row (null for the account's
    first row).  For each ``name: expr`` in ``running`` the column ``name``
    holds the sum of ``expr`` over the account's rows up to and including
    the current one.
    """
    running = running or {}
    in_day = Window.partitionBy(account, day).orderBy(order)
    upto = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staged = df.withColumns({f"_run_{n}": e for n, e in running.items()})
    local = staged.withColumns(
        {f"_lag_{v}": F.lag(v).over(in_day) for v in previous}
        | {f"_cum_{n}": F.sum(f"_run_{n}").over(upto) for n in running}
        | {"_first_in_day": F.row_number().over(in_day) == 1}
    )
    per_day = staged.groupBy(account, day).agg(
        *[F.max_by(v, order).alias(f"_last_{v}") for v in previous],
        *[F.sum(f"_run_{n}").alias(f"_tot_{n}") for n in running],
    )
    across = Window.partitionBy(account).orderBy(day)
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    carry = per_day.select(
        account,
        day,
        *[F.lag(f"_last_{v}").over(across).alias(f"_carry_{v}") for v in previous],
        *[F.coalesce(F.sum(f"_tot_{n}").over(before), F.lit(0)).alias(f"_carry_{n}") for n in running],
    )
    joined = local.join(carry, [account, day], "left")
    out = joined.withColumns(
        {f"prev_{v}": F.when(F.col("_first_in_day"), F.col(f"_carry_{v}")).otherwise(F.col(f"_lag_{v}"))
         for v in previous}
        | {n: F.col(f"_carry_{n}") + F.col(f"_cum_{n}") for n in running}
    )
    return out.drop(*[c for c in out.columns if c.startswith("_")])


def prior_maximum(df: DataFrame, account: str, order: str, value: str, out: str,
                  block: int = 1 << 16) -> DataFrame:
    """Add ``out``: the largest ``value`` among the account's rows with a smaller ``order``.

    ``order`` is a unique long.  Rows are segmented by (account, order div
    ``block``); the window runs inside each segment and a per-segment
    maximum carries across segments, so no account is sorted whole.
    """
    seg = F.floor(F.col(order) / F.lit(block))
    staged = df.withColumn("_seg", seg)
    in_seg = Window.partitionBy(account, "_seg").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = staged.withColumn("_local", F.max(value).over(in_seg))
    seg_max = staged.groupBy(account, "_seg").agg(F.max(value).alias("_seg_max"))
    across = Window.partitionBy(account).orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    carry = seg_max.select(account, "_seg", F.max("_seg_max").over(across).alias("_carry"))
    joined = local.join(carry, [account, "_seg"], "left")
    return joined.withColumn(out, F.greatest("_local", "_carry")).drop("_seg", "_local", "_carry")


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_col: str = "rank", tie_key: str | None = None, salts: int = 1024) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, ranked from 1.

    Ranks are computed in two rounds so that a group with many rows is never
    sorted in one task: first within (group, hash(tie_key) mod ``salts``),
    keeping each slice's first ``k``, then over the at most ``k * salts``
    survivors of each group.  The result is exact because a row in a group's
    first ``k`` is among the first ``k`` of its own slice.
    """
    key = tie_key or df.columns[0]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(key), F.lit(salts)))
    local = Window.partitionBy(*group, "_salt").orderBy(*order)
    survivors = salted.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k)
    final = Window.partitionBy(*group).orderBy(*order)
    return (
        survivors.withColumn(rank_col, F.row_number().over(final).cast("int"))
        .where(F.col(rank_col) <= k)
        .drop("_salt", "_r")
    )
