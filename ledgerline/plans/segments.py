"""Behaviour segments of the bank's clients.

Clients are compared by activity, balance, borrowing and cards, each as a percent rank, so that
no value outweighs the others by its unit or its extremes. The clustering is fitted on a grid of
these ranks: counts and means per cell describe all clients, but their number is bounded by the
grid, whatever the number of clients. Every client then joins the nearest group by its own ranks.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.dedup import distinct_transactions
from ledgerline.operators.stats import percent_ranks, to_long
from ledgerline.sources.tables import checkpoint_dir, lake_for, read_table, write_table

SEGMENTS = 4
BEHAVIOUR = ("transactions", "mean_balance", "loan_amount", "cards")
RANKS = tuple(f"{c}_rank" for c in BEHAVIOUR)
# Grid cells per rank; the fit sees at most this number to the power of four.
GRID = 20
# The clustering starts from several seeds and keeps the tightest result.
SEEDS = range(42, 50)


def client_behaviour(client: DataFrame, disp: DataFrame, card: DataFrame, loan: DataFrame, trans: DataFrame) -> DataFrame:
    """Per client row: transactions and their mean balance (null without any), loans of its accounts, and own cards."""
    activity = distinct_transactions(trans, "account_id", "balance").groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("balance").alias("total")
    )
    borrowed = loan.groupBy("account_id").agg(F.sum("amount").alias("amount"))
    accounts = disp.select("client_id", "account_id").distinct().join(activity, "account_id", "left").join(borrowed, "account_id", "left")
    per_client = accounts.groupBy("client_id").agg(F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum("amount").alias("amount"))
    cards = card.select("disp_id").join(disp.select("disp_id", "client_id").distinct(), "disp_id").groupBy("client_id").agg(
        F.count(F.lit(1)).alias("cards")
    )
    return client.select("client_id").join(per_client, "client_id", "left").join(cards, "client_id", "left").select(
        "client_id",
        F.coalesce("n", F.lit(0)).alias("transactions"),
        (F.col("total").cast("double") / F.col("n")).alias("mean_balance"),
        F.coalesce("amount", F.lit(0)).cast("long").alias("loan_amount"),
        F.coalesce("cards", F.lit(0)).alias("cards"),
    )


def with_ranks(clients: DataFrame) -> DataFrame:
    """Add the percent rank of each behaviour value, a null balance ranking as 0.

    Ranks are found per distinct value and joined back. Most clients share the value 0 of loans and
    cards; adaptive execution splits that key.
    """
    filled = clients.select(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in BEHAVIOUR])
    ranks = percent_ranks(to_long(filled, list(BEHAVIOUR)))
    for c, rank in zip(BEHAVIOUR, RANKS):
        of_value = ranks.where(F.col("feature") == c).select(F.col("value").alias("_value"), F.col("percent_rank").alias(rank))
        clients = clients.join(of_value, F.coalesce(F.col(c).cast("double"), F.lit(0.0)) == F.col("_value"), "left").drop("_value")
    return clients


def fit_segments(ranked: DataFrame) -> KMeansModel | None:
    """The tightest of several clusterings of all clients, or None without clients.

    The cells are sorted in one partition, so that the result does not depend on how clients were partitioned.
    """
    cell = [F.floor(F.col(r) * GRID).alias(f"{r}_cell") for r in RANKS]
    # Rounded, since sums of doubles depend on their order in the last digits.
    means = [F.round(F.avg(r), 9).alias(r) for r in RANKS]
    cells = ranked.groupBy(*cell).agg(F.count(F.lit(1)).cast("double").alias("clients"), *means)
    points = VectorAssembler(inputCols=list(RANKS), outputCol="features").transform(cells)
    # A shuffle, since one task would otherwise hold the hash tables of all parts of the aggregation.
    points = points.repartition(1).sortWithinPartitions(*[f"{r}_cell" for r in RANKS]).cache()
    fits = [] if points.isEmpty() else [KMeans(k=SEGMENTS, seed=s, weightCol="clients", maxIter=50).fit(points) for s in SEEDS]
    points.unpersist()
    return min(fits, key=lambda m: m.summary.trainingCost, default=None)


def customer_segments(clients: DataFrame) -> DataFrame:
    """Add ``segment`` to the rows of ``client_behaviour``: 1 is the group with the lowest ranks, 4 the highest.

    Clients with equal values share a segment. Fewer than four kinds of clients give fewer segments.
    """
    checkpoint_dir(clients.sparkSession)
    ranked = with_ranks(clients).checkpoint()
    model = fit_segments(ranked)
    if model is None:
        return clients.withColumn("segment", F.lit(None).cast("int"))
    centers = [tuple(c) for c in model.clusterCenters()]
    order = sorted(range(len(centers)), key=lambda i: (sum(centers[i]), centers[i]))
    numbers = F.array(*[F.lit(order.index(i) + 1) for i in range(len(centers))])
    assigned = model.transform(VectorAssembler(inputCols=list(RANKS), outputCol="features").transform(ranked))
    return assigned.select(*clients.columns, F.get(numbers, F.col("prediction")).alias("segment"))


def segment_profile(segmented: DataFrame) -> DataFrame:
    """Size and mean values of each segment; clients without transactions have no part in the mean balance."""
    return segmented.groupBy("segment").agg(F.count(F.lit(1)).alias("clients"), *[F.avg(c).alias(c) for c in BEHAVIOUR])


def run_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment all clients, and store the profile of the segments in the mart as ``customer_segment_profile``."""
    tables = [read_table(spark, data_dir, n) for n in ("client", "disp", "card", "loan", "trans")]
    segmented = customer_segments(client_behaviour(*tables))
    write_table(segment_profile(segmented), lake_for(spark, data_dir).mart, "customer_segment_profile")
    return segmented


CLIENT_BEHAVIOUR_SQL = """
WITH t AS (SELECT DISTINCT trans_id, account_id, balance FROM trans),
held AS (SELECT DISTINCT client_id, account_id FROM disp),
moved AS (SELECT client_id, count(*) AS n, avg(CAST(balance AS DOUBLE)) AS mean_balance FROM held JOIN t USING (account_id) GROUP BY client_id),
borrowed AS (SELECT client_id, sum(amount) AS amount FROM held JOIN loan USING (account_id) GROUP BY client_id),
own AS (SELECT client_id, count(*) AS cards FROM card JOIN (SELECT DISTINCT disp_id, client_id FROM disp) USING (disp_id) GROUP BY client_id)
SELECT c.client_id, coalesce(n, 0) AS transactions, mean_balance, CAST(coalesce(amount, 0) AS BIGINT) AS loan_amount, coalesce(cards, 0) AS cards
FROM client c LEFT JOIN moved USING (client_id) LEFT JOIN borrowed USING (client_id) LEFT JOIN own USING (client_id)
"""
