"""Key checks re-aimed as validation queries.

Columnar table formats cannot enforce keys, so each primary and foreign key
becomes an aggregate.  Both checks aggregate before they shuffle: counts per
key value are combined map-side, so a key value held by a large share of the
rows never lands whole in one task, and the anti join compares distinct child
values rather than child rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Rows per key value (null included as its own group)."""
    return df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("occurrences"))


def primary_key_violation_count(df: DataFrame, key: str) -> DataFrame:
    """One row: rows with a null key plus, per repeated value, its rows beyond the first."""
    return df.agg(
        (F.count(F.lit(1)) - F.count_distinct(F.col(key))).cast("long").alias("violations")
    )


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Null or repeated key values, with their row count and whether the rows are copies.

    Rows holding one value are copies when the smallest and the largest row,
    compared column by column with nulls equal, are the same row.
    Keys are counted first, so whole rows are compared for null and repeated keys only.
    """
    suspect = key_counts(df, key).where(F.col("key_value").isNull() | (F.col("occurrences") > 1))
    whole_row = F.struct(*[F.col(c) for c in df.columns])
    rows = df.select(F.col(key).alias("row_key"), whole_row.alias("whole_row"))
    found = rows.join(suspect, F.col("row_key").eqNullSafe(F.col("key_value")), "left_semi")
    return found.groupBy(F.col("row_key").alias("key_value")).agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.min("whole_row").eqNullSafe(F.max("whole_row")).alias("identical_rows"),
    )


def orphan_values(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Distinct non-null child values that no parent row holds, with their child row counts."""
    values = (
        child.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("child_value"))
        .agg(F.count(F.lit(1)).alias("child_rows"))
    )
    parents = parent.select(F.col(parent_column).alias("child_value")).where(
        F.col("child_value").isNotNull()
    ).distinct()
    return values.join(parents, "child_value", "left_anti")


def foreign_key_violation_count(child: DataFrame, column: str, parent: DataFrame,
                                parent_column: str) -> DataFrame:
    """One row: child rows whose non-null value has no parent row."""
    return orphan_values(child, column, parent, parent_column).agg(
        F.coalesce(F.sum("child_rows"), F.lit(0)).cast("long").alias("violations")
    )
