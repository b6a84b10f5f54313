"""Loan-risk features: one row per loan and holder link of the loan's account.

The per-account transaction profile is a single partially-aggregated pass
over distinct transactions.  The point-in-time variant needs, for every
loan, only the transactions before its grant date; it joins each loan to a
per-account, per-day summary (bounded by the number of active days, not by
transactions) and merges the day partials, variance included, with the
pairwise update of Chan, Golub and LeVeque.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.codes import WITHDRAWAL_TYPE, is_risky
from ledgerline.functions.dates import (
    age_in_year,
    birth_date,
    completed_years,
    gender,
    packed_date,
    packed_text_date,
)
from ledgerline.operators.dedup import dated_by_day, distinct_transactions
from ledgerline.sources.tables import lake_for, read_table, write_table

NUMERIC_FEATURES = (
    "loan_amount", "duration", "monthly_payment", "avg_balance", "transaction_count",
    "withdrawal_ratio", "transaction_volatility", "negative_balance_count", "has_card", "age",
)
CATEGORICAL_FEATURES = ("gender", "district_id")
FEATURE_COLUMNS = (
    "loan_amount", "duration", "monthly_payment", "avg_balance", "transaction_count",
    "withdrawal_ratio", "transaction_volatility", "negative_balance_count", "has_card",
    "gender", "age", "district_id", "target",
)
ROW_KEY = ("loan_id", "disp_id")

# has_card rules: "any_holder" flags every account with a holder link, the
# bank's historical rule; "issued" flags accounts whose holders hold a card.
CARD_RULES = ("any_holder", "issued")


def account_profile(trans: DataFrame) -> DataFrame:
    """Whole-history transaction profile per account."""
    withdrawal = F.when(F.col("type") == WITHDRAWAL_TYPE, F.col("amount"))
    return distinct_transactions(trans, "account_id", "type", "amount", "balance").groupBy("account_id").agg(
        F.avg("balance").cast("double").alias("avg_balance"),
        F.count("trans_id").alias("transaction_count"),
        F.sum(withdrawal).alias("_withdrawn"),
        F.sum("amount").alias("_total"),
        F.stddev_samp("amount").cast("double").alias("transaction_volatility"),
        F.count(F.when(F.col("balance") < 0, F.lit(1))).alias("negative_balance_count"),
    )


def withdrawal_ratio() -> F.Column:
    """Withdrawn over total amount; 0 when there is none or the total is 0."""
    ratio = F.when(F.col("_total") != 0, F.col("_withdrawn").cast("double") / F.col("_total").cast("double"))
    return F.coalesce(ratio, F.lit(0.0))


def card_flags(disp: DataFrame, card: DataFrame, card_rule: str = "any_holder") -> DataFrame:
    """Per account with a holder link: ``has_card`` under the chosen rule."""
    if card_rule not in CARD_RULES:
        raise ValueError(f"card_rule must be one of {CARD_RULES}")
    links = disp.select("disp_id", "account_id")
    if card_rule == "any_holder":
        return links.groupBy("account_id").agg(F.lit(1).alias("has_card"))
    holders = card.select("disp_id").distinct()
    return (
        links.join(holders.withColumn("_c", F.lit(1)), "disp_id", "left")
        .groupBy("account_id")
        .agg(F.coalesce(F.max("_c"), F.lit(0)).alias("has_card"))
    )


def holders(disp: DataFrame, client: DataFrame) -> DataFrame:
    """Holder links with the linked client's gender, birth date and home district."""
    people = client.select(
        "client_id", gender("birth_number").alias("gender"), birth_date("birth_number").alias("born"),
        F.col("district_id"),
    )
    return disp.select("disp_id", "account_id", "client_id").join(people, "client_id", "left")


def loan_risk_rows(loan: DataFrame, trans: DataFrame, disp: DataFrame, card: DataFrame,
                   client: DataFrame, card_rule: str = "any_holder") -> DataFrame:
    """Feature rows keyed by (loan_id, disp_id), with ``account_id`` kept for scoring."""
    profile = account_profile(trans)
    flags = card_flags(disp, card, card_rule)
    people = holders(disp, client).drop("client_id")
    rows = (
        loan.join(profile, "account_id", "left")
        .join(flags, "account_id", "left")
        .join(people, "account_id", "left")
    )
    return rows.select(
        "loan_id", "disp_id", "account_id",
        F.col("amount").alias("loan_amount"),
        "duration",
        F.col("payments").alias("monthly_payment"),
        "avg_balance",
        "transaction_count",
        withdrawal_ratio().alias("withdrawal_ratio"),
        "transaction_volatility",
        F.coalesce("negative_balance_count", F.lit(0)).cast("long").alias("negative_balance_count"),
        F.coalesce("has_card", F.lit(0)).cast("int").alias("has_card"),
        "gender",
        age_in_year("born").alias("age"),
        F.col("district_id").cast("long").alias("district_id"),
        is_risky("status").cast("int").alias("target"),
        "status",
    )


def loan_risk_features(loan, trans, disp, card, client, card_rule: str = "any_holder") -> DataFrame:
    """The feature table: thirteen columns, no key."""
    return loan_risk_rows(loan, trans, disp, card, client, card_rule).select(*FEATURE_COLUMNS)


def _daily_partials(trans: DataFrame) -> DataFrame:
    """Per account and booking day: count, sums and the amount's within-day second moment."""
    withdrawal = F.when(F.col("type") == WITHDRAWAL_TYPE, F.col("amount"))
    tx = dated_by_day(trans, "type", "amount", "balance").withColumnRenamed("booking_date", "day")
    return tx.groupBy("account_id", "day").agg(
        F.count(F.lit(1)).alias("n_d"),
        F.sum("balance").alias("bal_d"),
        F.sum("amount").alias("amt_d"),
        F.sum(withdrawal).alias("wd_d"),
        F.avg(F.col("amount").cast("double")).alias("mean_d"),
        (F.var_pop(F.col("amount").cast("double")) * F.count(F.lit(1))).alias("m2_d"),
        F.count(F.when(F.col("balance") < 0, F.lit(1))).alias("neg_d"),
    )


def point_in_time_profile(loan: DataFrame, trans: DataFrame) -> DataFrame:
    """Per loan: the account profile over transactions dated strictly before the grant date."""
    loans = loan.select("loan_id", "account_id", packed_date("date").alias("grant_date"))
    days = _daily_partials(trans)
    pairs = loans.join(
        days, (loans.account_id == days.account_id) & (days.day < loans.grant_date), "inner"
    ).select("loan_id", "n_d", "bal_d", "amt_d", "wd_d", "mean_d", "m2_d", "neg_d")
    per_loan = Window.partitionBy("loan_id")
    n = F.sum("n_d").over(per_loan)
    mean = F.sum(F.col("mean_d") * F.col("n_d")).over(per_loan) / n
    merged = pairs.withColumn("_spread", F.col("m2_d") + F.col("n_d") * F.pow(F.col("mean_d") - mean, 2))
    profile = merged.groupBy("loan_id").agg(
        F.sum("n_d").alias("transaction_count"),
        (F.sum("bal_d") / F.sum("n_d")).cast("double").alias("avg_balance"),
        F.sum("wd_d").alias("_withdrawn"),
        F.sum("amt_d").alias("_total"),
        F.when(F.sum("n_d") > 1, F.sqrt(F.greatest(F.sum("_spread"), F.lit(0.0)) / (F.sum("n_d") - 1)))
        .alias("transaction_volatility"),
        F.sum("neg_d").alias("negative_balance_count"),
    )
    return profile


def loan_risk_features_point_in_time(loan, trans, disp, card, client) -> DataFrame:
    """Features known on each loan's grant date, keyed by loan and holder link."""
    grants = loan.withColumn("grant_date", packed_date("date"))
    issued = (
        card.select("disp_id", packed_text_date("issued").alias("issued_date"))
        .join(disp.select("disp_id", "account_id"), "disp_id")
        .groupBy("account_id")
        .agg(F.min("issued_date").alias("first_card"))
    )
    rows = (
        grants.join(point_in_time_profile(loan, trans), "loan_id", "left")
        .join(issued, "account_id", "left")
        .join(holders(disp, client).drop("client_id"), "account_id", "left")
    )
    return rows.select(
        "loan_id", "disp_id",
        F.col("amount").alias("loan_amount"),
        "duration",
        F.col("payments").alias("monthly_payment"),
        "avg_balance",
        F.col("transaction_count").cast("long").alias("transaction_count"),
        withdrawal_ratio().alias("withdrawal_ratio"),
        "transaction_volatility",
        F.coalesce("negative_balance_count", F.lit(0)).cast("long").alias("negative_balance_count"),
        F.when(F.col("first_card") <= F.col("grant_date"), 1).otherwise(0).cast("int").alias("has_card"),
        "gender",
        completed_years("born", "grant_date").alias("age"),
        F.col("district_id").cast("long").alias("district_id"),
        is_risky("status").cast("int").alias("target"),
    )


def _inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in ("loan", "trans", "disp", "card", "client")]


def run_loan_risk_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return loan_risk_rows(*_inputs(spark, data_dir))


def run_loan_risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table and store it in the cleaned layer as ``loan_risk_features``."""
    folder = lake_for(spark, data_dir).clean
    write_table(loan_risk_features(*_inputs(spark, data_dir)), folder, "loan_risk_features")
    return read_table(spark, folder, "loan_risk_features")


def run_loan_risk_features_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return loan_risk_features_point_in_time(*_inputs(spark, data_dir))




def _features_sql(point_in_time: bool) -> str:
    from ledgerline.functions.dates import (
        sql_birth_date, sql_completed_years, sql_gender, sql_packed_date,
    )
    t = f"t AS (SELECT DISTINCT *, {sql_packed_date('date')} AS d FROM trans)"
    h = (f"h AS (SELECT d.disp_id, d.account_id, {sql_gender('c.birth_number')} AS gender, "
         f"{sql_birth_date('c.birth_number')} AS born, c.district_id FROM disp d "
         f"LEFT JOIN client c ON c.client_id = d.client_id)")
    l = f"l AS (SELECT *, {sql_packed_date('date')} AS g FROM loan)"
    if point_in_time:
        p = ("p AS (SELECT l.loan_id, CAST(avg(t.balance) AS DOUBLE) AS ab, count(t.trans_id) AS n, "
             "sum(t.amount) FILTER (WHERE t.type = 'VYDAJ') AS w, sum(t.amount) AS tot, "
             "stddev_samp(t.amount) AS v, count(t.trans_id) FILTER (WHERE t.balance < 0) AS neg "
             "FROM l JOIN t ON t.account_id = l.account_id AND t.d < l.g GROUP BY l.loan_id)")
        k = ("k AS (SELECT d.account_id, min(" + sql_packed_date("c.issued") + ") AS first_card "
             "FROM card c JOIN disp d ON d.disp_id = c.disp_id GROUP BY d.account_id)")
        return f"""
WITH {t}, {h}, {l}, {p}, {k}
SELECT l.loan_id, h.disp_id, l.amount AS loan_amount, l.duration, l.payments AS monthly_payment,
       p.ab AS avg_balance, p.n AS transaction_count,
       CAST(coalesce(CASE WHEN p.tot <> 0 THEN CAST(p.w AS DOUBLE) / CAST(p.tot AS DOUBLE) END, 0) AS DOUBLE) AS withdrawal_ratio,
       CAST(p.v AS DOUBLE) AS transaction_volatility, coalesce(p.neg, 0) AS negative_balance_count,
       CAST(CASE WHEN k.first_card <= l.g THEN 1 ELSE 0 END AS INTEGER) AS has_card, h.gender,
       CAST({sql_completed_years('h.born', 'l.g')} AS INTEGER) AS age, h.district_id,
       CAST(CASE WHEN l.status IN ('B', 'D') THEN 1 ELSE 0 END AS INTEGER) AS target
FROM l LEFT JOIN p ON p.loan_id = l.loan_id LEFT JOIN k ON k.account_id = l.account_id
LEFT JOIN h ON h.account_id = l.account_id
"""
    p = ("p AS (SELECT account_id, CAST(avg(balance) AS DOUBLE) AS ab, count(trans_id) AS n, "
         "sum(amount) FILTER (WHERE type = 'VYDAJ') AS w, sum(amount) AS tot, stddev_samp(amount) AS v, "
         "count(*) FILTER (WHERE balance < 0) AS neg FROM t GROUP BY account_id)")
    return f"""
WITH {t}, {h}, {p}, f AS (SELECT DISTINCT account_id FROM disp)
SELECT l.amount AS loan_amount, l.duration, l.payments AS monthly_payment, p.ab AS avg_balance,
       p.n AS transaction_count,
       CAST(coalesce(CASE WHEN p.tot <> 0 THEN CAST(p.w AS DOUBLE) / CAST(p.tot AS DOUBLE) END, 0) AS DOUBLE) AS withdrawal_ratio,
       CAST(p.v AS DOUBLE) AS transaction_volatility, coalesce(p.neg, 0) AS negative_balance_count,
       CAST(CASE WHEN f.account_id IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS has_card, h.gender,
       CAST(2025 - year(h.born) AS INTEGER) AS age, h.district_id,
       CAST(CASE WHEN l.status IN ('B', 'D') THEN 1 ELSE 0 END AS INTEGER) AS target
FROM loan l LEFT JOIN p ON p.account_id = l.account_id LEFT JOIN f ON f.account_id = l.account_id
LEFT JOIN h ON h.account_id = l.account_id
"""


LOAN_RISK_FEATURES_SQL = _features_sql(point_in_time=False)
LOAN_RISK_FEATURES_POINT_IN_TIME_SQL = _features_sql(point_in_time=True)
