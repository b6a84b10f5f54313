"""De-duplication of transactions shuffles a large table into parts of bounded size."""

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import dedup


@pytest.fixture
def trans(spark, monkeypatch):
    monkeypatch.setattr(dedup, "MANY_ROWS", 1000)
    monkeypatch.setattr(dedup, "ROWS_PER_PART", 100)
    rows = spark.range(3000).select(
        F.col("id").alias("trans_id"), (F.col("id") % 97).alias("account_id"), (F.lit(930101) + F.col("id") % 28).alias("date"),
    )
    return rows.union(rows.where("trans_id < 50"))


@pytest.mark.parametrize("distinct", [dedup.distinct_transactions, dedup.dated_by_day])
def test_parts_of_a_large_table_stay_small(trans, distinct):
    rows = distinct(trans)
    parts = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(parts) == 3000 and max(parts) < 300
