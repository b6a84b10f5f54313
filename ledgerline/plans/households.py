"""Households: clients connected through shared accounts, directly or in chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.graph import bipartite_components
from ledgerline.sources.tables import read_table


def household_components(client: DataFrame, disp: DataFrame) -> DataFrame:
    """Per client: household id (smallest client id of its component), clients and accounts in it."""
    clients = client.select(F.col("client_id").alias("node")).distinct()
    edges = disp.select(F.col("client_id").alias("node"), F.col("account_id").alias("right")).join(
        clients, "node", "left_semi"
    ).where(F.col("right").isNotNull())
    labels = bipartite_components(clients, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("household_clients"))
    accounts = (
        edges.join(labels, "node")
        .groupBy("component")
        .agg(F.count_distinct("right").alias("household_accounts"))
    )
    per_client = labels.join(sizes, "component").join(accounts, "component", "left")
    return client.select("client_id").join(
        per_client.select(
            F.col("node").alias("client_id"), F.col("component").alias("household_id"),
            "household_clients", F.coalesce("household_accounts", F.lit(0)).alias("household_accounts"),
        ),
        "client_id",
        "left",
    )


def run_household_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return household_components(read_table(spark, data_dir, "client"), read_table(spark, data_dir, "disp"))
