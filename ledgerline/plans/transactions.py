"""Transaction analytics: balances, overdrafts, activity, trends and rankings.

All jobs read distinct transactions (one per ``trans_id``), because about
0.3% of rows are re-delivered copies.  Per-account results aggregate first
and join small summaries afterwards, so the settlement account, which holds
a large share of all rows, is combined map-side instead of in one task.
Jobs that follow an account's transactions in order (balances, overdraft
spells, trailing sums, as-of balances) de-duplicate on an (account, day)
shuffle and window within it, carrying values across days through a
per-day summary (see ``operators.sequence``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.codes import CREDIT_TYPE, LOAN_PAYMENT_PURPOSE
from ledgerline.functions.dates import completed_months, packed_date, sql_packed_date
from ledgerline.operators.dedup import dated_by_day, distinct_transactions
from ledgerline.operators.sequence import previous_and_running, prior_maximum, top_k_per_group
from ledgerline.sources.tables import read_table

# The last day covered by the bank's data; instalments fall due up to it.
DATA_END_DATE = "1998-12-31"
# Days in the trailing window of the spending monitor, and of the dormancy test.
ROLLING_DAYS = 30
DORMANT_DAYS = 180

SUM28 = "decimal(28,2)"


def booked(trans: DataFrame, *columns: str) -> DataFrame:
    """Distinct transactions (``trans_id`` and ``columns``) with the decoded ``booking_date``.

    The booking date is null when the packed date does not decode.
    """
    return distinct_transactions(trans, *columns, "date").withColumn("booking_date", packed_date("date"))


def dated(trans: DataFrame, *columns: str) -> DataFrame:
    """Distinct transactions whose booking date decodes."""
    return booked(trans, *columns).where(F.col("booking_date").isNotNull())


def is_credit() -> F.Column:
    return F.col("type") == CREDIT_TYPE


def is_outgoing() -> F.Column:
    """Money out: every type text other than the exact credit code (null type included)."""
    return ~F.coalesce(is_credit(), F.lit(False))


def signed_amount() -> F.Column:
    return F.when(is_credit(), F.col("amount")).otherwise(-F.col("amount"))


def _sum28(c) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(SUM28)


def monthly_closing_balance(trans: DataFrame) -> DataFrame:
    """Month-end balance, count and net flow per account and active month.

    Days are summarised first on the (account, day) shuffle the
    de-duplication already made; months then combine one row per active day.
    """
    days = dated_by_day(trans, "type", "amount", "balance").groupBy("account_id", "booking_date").agg(
        F.max_by("balance", "trans_id").alias("day_balance"),
        F.count(F.lit(1)).alias("n"),
        F.sum(signed_amount()).alias("net"),
    )
    return days.groupBy(
        "account_id", F.year("booking_date").alias("year"), F.month("booking_date").alias("month")
    ).agg(
        F.max_by("day_balance", "booking_date").alias("closing_balance"),
        F.sum("n").cast("long").alias("transactions"),
        F.sum("net").cast(SUM28).alias("net_flow"),
    )


def balance_continuity_breaks(trans: DataFrame) -> DataFrame:
    """Transactions whose balance does not follow from the previous balance and amount."""
    tx = dated_by_day(trans, "type", "amount", "balance")
    seq = previous_and_running(tx, "account_id", "booking_date", "trans_id", previous=("balance",))
    expected = (F.col("prev_balance") + signed_amount()).cast(SUM28)
    return (
        seq.where(F.col("prev_balance").isNotNull())
        .withColumn("expected_balance", expected)
        .where(F.col("balance") != F.col("expected_balance"))
        .select(
            "trans_id", "account_id", "booking_date", "expected_balance",
            F.col("balance").alias("reported_balance"),
            (F.col("balance") - F.col("expected_balance")).cast(SUM28).alias("difference"),
        )
    )


def overdraft_spells(trans: DataFrame) -> DataFrame:
    """Maximal runs of an account's consecutive transactions with a balance below zero.

    A run is keyed by the number of non-negative rows before it, a prefix sum
    that stays constant along a run of negative rows.
    """
    tx = dated_by_day(trans, "balance")
    seq = previous_and_running(
        tx, "account_id", "booking_date", "trans_id",
        running={"settled_before": F.when(F.col("balance") < 0, 0).otherwise(1)},
    )
    return (
        seq.where(F.col("balance") < 0)
        .groupBy("account_id", "settled_before")
        .agg(
            F.min_by("trans_id", F.struct("booking_date", "trans_id")).alias("start_trans_id"),
            F.min("booking_date").alias("start_date"),
            F.max("booking_date").alias("end_date"),
            F.count(F.lit(1)).alias("transactions"),
            F.min("balance").alias("min_balance"),
        )
        .drop("settled_before")
    )


def dormant_accounts(account: DataFrame, trans: DataFrame, days: int = DORMANT_DAYS) -> DataFrame:
    """Accounts with no transaction in the last ``days`` days of the data, or none at all."""
    tx = trans.select("account_id", packed_date("date").alias("booking_date")).where(F.col("booking_date").isNotNull())
    as_of = tx.agg(F.max("booking_date")).scalar()
    last = tx.groupBy("account_id").agg(F.max("booking_date").alias("last_transaction_date"))
    return (
        account.select("account_id")
        .join(last, "account_id", "left")
        .where(
            F.col("last_transaction_date").isNull()
            | (F.col("last_transaction_date") < F.date_sub(as_of, days - 1))
        )
        .select(
            "account_id", "last_transaction_date",
            F.datediff(as_of, F.col("last_transaction_date")).cast("int").alias("days_inactive"),
        )
    )


def out_of_order_transactions(trans: DataFrame) -> DataFrame:
    """Transactions dated before some earlier-numbered transaction of the same account."""
    tx = dated_by_day(trans)
    prior = prior_maximum(tx, "account_id", "trans_id", "booking_date", "latest_prior_date")
    return prior.where(F.col("latest_prior_date") > F.col("booking_date")).select(
        "trans_id", "account_id", "booking_date", "latest_prior_date",
        F.datediff("latest_prior_date", "booking_date").cast("int").alias("days_late"),
    )


def rolling_withdrawal_sums(trans: DataFrame, days: int = ROLLING_DAYS) -> DataFrame:
    """Per transaction, the account's outgoing amount and count over the trailing ``days`` days.

    The window covers whole days, so it runs over one row per account and
    active day and is joined back to the transactions of that day.
    """
    tx = dated_by_day(trans, "type", "amount")
    daily = tx.groupBy("account_id", "booking_date").agg(
        F.sum(F.when(is_outgoing(), F.col("amount"))).alias("_out"),
        F.count(F.when(is_outgoing(), F.lit(1))).alias("_n"),
    )
    trailing = (
        Window.partitionBy("account_id").orderBy(F.unix_date("booking_date"))
        .rangeBetween(-(days - 1), 0)
    )
    rolled = daily.select(
        "account_id", "booking_date",
        F.coalesce(F.sum("_out").over(trailing), F.lit(0)).cast(SUM28).alias("outgoing_30d"),
        F.sum("_n").over(trailing).cast("long").alias("outgoing_count_30d"),
    )
    return tx.select("trans_id", "account_id", "booking_date").join(
        rolled, ["account_id", "booking_date"], "inner"
    ).select("trans_id", "account_id", "booking_date", "outgoing_30d", "outgoing_count_30d")


def top_accounts_per_year(trans: DataFrame, k: int = 10) -> DataFrame:
    """Per year, the ``k`` accounts with the largest outgoing amount."""
    per_year = (
        dated(trans, "account_id", "type", "amount").where(is_outgoing())
        .groupBy(F.year("booking_date").alias("year"), "account_id")
        .agg(F.sum("amount").cast(SUM28).alias("outgoing_amount"))
    )
    top = top_k_per_group(
        per_year, ["year"], [F.desc("outgoing_amount"), F.asc("account_id")], k, tie_key="account_id"
    )
    return top.select("year", "rank", "account_id", "outgoing_amount")


def top_partner_banks(trans: DataFrame, k: int = 5) -> DataFrame:
    """Per year, the ``k`` partner banks with the most transfers."""
    per_bank = (
        dated(trans, "bank", "amount").where(F.col("bank").isNotNull())
        .groupBy(F.year("booking_date").alias("year"), "bank")
        .agg(F.count(F.lit(1)).alias("transfers"), F.sum("amount").cast(SUM28).alias("transfer_amount"))
    )
    top = top_k_per_group(per_bank, ["year"], [F.desc("transfers"), F.asc("bank")], k, tie_key="bank")
    return top.select("year", "rank", "bank", "transfers", "transfer_amount")


def operation_mix_by_year(trans: DataFrame) -> DataFrame:
    return (
        booked(trans, "operation", "amount")
        .groupBy(F.year("booking_date").alias("year"), "operation")
        .agg(F.count(F.lit(1)).alias("transactions"), F.sum("amount").cast(SUM28).alias("total_amount"))
    )


def regional_transaction_volume(trans: DataFrame, account: DataFrame, district: DataFrame) -> DataFrame:
    """Count and amount per region and year, by the account's branch district.

    Transactions are summed per account and year before the join, so the
    join carries one row per account-year rather than one per transaction.
    """
    per_account = (
        booked(trans, "account_id", "amount")
        .groupBy("account_id", F.year("booking_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amt"))
    )
    regions = account.select("account_id", "district_id").join(
        district.select(F.col("A1").alias("district_id"), F.col("A3").alias("region")), "district_id", "left"
    )
    return (
        per_account.join(regions, "account_id", "left")
        .groupBy("region", "year")
        .agg(F.sum("n").cast("long").alias("transactions"), F.sum("amt").cast(SUM28).alias("total_amount"))
    )


def transaction_trend(trans: DataFrame) -> DataFrame:
    return (
        dated(trans, "type", "amount")
        .groupBy(F.year("booking_date").alias("year"), F.month("booking_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum("amount").cast(SUM28).alias("total_amount"),
            _sum28(F.when(is_credit(), F.col("amount"))).alias("credit_amount"),
        )
    )


def account_activity_profile(account: DataFrame, trans: DataFrame) -> DataFrame:
    profile = booked(trans, "account_id", "type", "amount", "balance").groupBy("account_id").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        _sum28(F.when(is_credit(), F.col("amount"))).alias("credit_amount"),
        _sum28(F.when(is_outgoing(), F.col("amount"))).alias("debit_amount"),
        F.avg("balance").cast("double").alias("avg_balance"),
        F.min("balance").alias("min_balance"),
        F.count(F.when(F.col("balance") < 0, F.lit(1))).alias("negative_balance_count"),
        F.min("booking_date").alias("first_date"),
        F.max("booking_date").alias("last_date"),
    )
    out = account.select("account_id").join(profile, "account_id", "left")
    return out.select(
        "account_id",
        F.coalesce("transaction_count", F.lit(0)).alias("transaction_count"),
        F.coalesce("credit_amount", F.lit(0).cast(SUM28)).alias("credit_amount"),
        F.coalesce("debit_amount", F.lit(0).cast(SUM28)).alias("debit_amount"),
        "avg_balance", "min_balance",
        F.coalesce("negative_balance_count", F.lit(0)).alias("negative_balance_count"),
        "first_date", "last_date",
    )


def daily_balances(trans: DataFrame) -> DataFrame:
    """One row per account and active day: the day's last balance and its transaction count."""
    return dated_by_day(trans, "balance").groupBy("account_id", "booking_date").agg(
        F.max_by("balance", "trans_id").alias("day_balance"),
        F.count(F.lit(1)).alias("day_transactions"),
    )


def balance_at_loan_date(loan: DataFrame, trans: DataFrame) -> DataFrame:
    """The balance after the account's last transaction on or before each loan's grant date.

    An as-of join over the per-day summary: each loan meets at most one row
    per active day of its account, however many transactions those days hold.
    """
    loans = loan.select("loan_id", "account_id", packed_date("date").alias("grant_date"))
    daily = daily_balances(trans)
    matched = loans.join(
        daily,
        (loans.account_id == daily.account_id) & (daily.booking_date <= loans.grant_date),
        "left",
    ).select(loans.loan_id, loans.account_id, "booking_date", "day_balance", "day_transactions")
    return matched.groupBy("loan_id", "account_id").agg(
        F.max_by("day_balance", "booking_date").alias("balance_at_grant"),
        F.max("booking_date").alias("last_trans_date"),
        F.coalesce(F.sum("day_transactions"), F.lit(0)).cast("long").alias("transactions_before"),
    )


def loan_repayment_history(loan: DataFrame, trans: DataFrame, end_date: str = DATA_END_DATE) -> DataFrame:
    """Instalments paid from each loan's account after its grant date against those due so far."""
    loans = loan.select(
        "loan_id", "account_id", "duration", "payments", packed_date("date").alias("grant_date")
    )
    paid_daily = (
        dated_by_day(trans, "k_symbol", "amount").where(F.col("k_symbol") == LOAN_PAYMENT_PURPOSE)
        .groupBy("account_id", "booking_date")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amt"))
    )
    matched = loans.join(
        paid_daily,
        (loans.account_id == paid_daily.account_id) & (paid_daily.booking_date > loans.grant_date),
        "left",
    ).select(loans["*"], "n", "amt")
    per_loan = matched.groupBy("loan_id", "account_id", "duration", "payments", "grant_date").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("payments_made"),
        _sum28("amt").alias("amount_paid"),
    )
    months = F.least(F.col("duration"), completed_months("grant_date", F.lit(end_date).cast("date")))
    due = (F.col("months_due") * F.col("payments")).cast(SUM28)
    return (
        per_loan.withColumn("months_due", F.when(F.col("grant_date").isNotNull(), months).cast("long"))
        .withColumn("amount_due", due)
        .select(
            "loan_id", "account_id", "payments_made", "amount_paid", "months_due", "amount_due",
            (F.col("amount_due") - F.col("amount_paid")).cast(SUM28).alias("shortfall"),
        )
    )


def partner_reach_approx(trans: DataFrame) -> DataFrame:
    """Distinct transfer partners and transfers per account.

    Counted exactly in two steps: most accounts have few partners, where a sketch
    is larger than the partners and off by more than 5 % after one collision.
    """
    transfers = distinct_transactions(trans, "account_id", "bank", "account").where(F.col("bank").isNotNull() & F.col("account").isNotNull())
    partners = transfers.groupBy("account_id", "bank", "account").agg(F.count(F.lit(1)).alias("transfers"))
    return partners.groupBy("account_id").agg(
        F.count(F.lit(1)).cast("double").alias("distinct_partners"), F.sum("transfers").alias("transfers")
    )


def amount_quantiles_approx(trans: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile amounts per raw type, with exact counts.

    ``percentile_approx`` returns a value of the group whose rank error is at
    most ``n / accuracy``.
    """
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        distinct_transactions(trans, "type", "amount")
        .groupBy("type")
        .agg(F.count(F.lit(1)).alias("transactions"), q.alias("_q"))
        .select(
            "type", "transactions",
            F.col("_q")[0].cast("double").alias("p50"),
            F.col("_q")[1].cast("double").alias("p90"),
            F.col("_q")[2].cast("double").alias("p99"),
        )
    )


def approx_active_accounts_by_month(trans: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Transactions per month, and about how many accounts they touch: one sketch a month, over distinct rows."""
    tx = distinct_transactions(trans, "account_id", "date").withColumn("booking_date", packed_date("date")).where(
        F.col("booking_date").isNotNull()
    )
    return (
        tx.groupBy(F.year("booking_date").alias("year"), F.month("booking_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.approx_count_distinct("account_id", rsd).cast("double").alias("active_accounts"),
        )
    )


def _t(spark, d):
    return read_table(spark, d, "trans")


def run_monthly_closing_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_closing_balance(_t(spark, data_dir))


def run_balance_continuity_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return balance_continuity_breaks(_t(spark, data_dir))


def run_overdraft_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    return overdraft_spells(_t(spark, data_dir))


def run_dormant_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return dormant_accounts(read_table(spark, data_dir, "account"), _t(spark, data_dir))


def run_out_of_order_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return out_of_order_transactions(_t(spark, data_dir))


def run_rolling_withdrawal_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_withdrawal_sums(_t(spark, data_dir))


def run_top_accounts_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_accounts_per_year(_t(spark, data_dir))


def run_top_partner_banks(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_partner_banks(_t(spark, data_dir))


def run_operation_mix_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return operation_mix_by_year(_t(spark, data_dir))


def run_regional_transaction_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return regional_transaction_volume(
        _t(spark, data_dir), read_table(spark, data_dir, "account"), read_table(spark, data_dir, "district")
    )


def run_transaction_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return transaction_trend(_t(spark, data_dir))


def run_account_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return account_activity_profile(read_table(spark, data_dir, "account"), _t(spark, data_dir))


def run_balance_at_loan_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return balance_at_loan_date(read_table(spark, data_dir, "loan"), _t(spark, data_dir))


def run_loan_repayment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return loan_repayment_history(read_table(spark, data_dir, "loan"), _t(spark, data_dir))


def run_partner_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return partner_reach_approx(_t(spark, data_dir))


def run_amount_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return amount_quantiles_approx(_t(spark, data_dir))


def run_approx_active_accounts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_active_accounts_by_month(_t(spark, data_dir))


# Reference SQL (DuckDB) for the exact jobs above.  ``t`` is the distinct
# transactions with their decoded booking date ``d``.
_T = f"t AS (SELECT DISTINCT *, {sql_packed_date('date')} AS d FROM trans)"
_SIGNED = "CASE WHEN type = 'PRIJEM' THEN amount ELSE -amount END"
_OUT = "coalesce(type = 'PRIJEM', false) = false"

MONTHLY_CLOSING_BALANCE_SQL = f"""
WITH {_T}
SELECT account_id, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       arg_max(balance, (d, trans_id)) AS closing_balance, count(*) AS transactions,
       CAST(sum({_SIGNED}) AS DECIMAL(28,2)) AS net_flow
FROM t WHERE d IS NOT NULL GROUP BY ALL
"""

BALANCE_CONTINUITY_BREAKS_SQL = f"""
WITH {_T}, s AS (
  SELECT *, lag(balance) OVER (PARTITION BY account_id ORDER BY d, trans_id) AS prev
  FROM t WHERE d IS NOT NULL
)
SELECT trans_id, account_id, d AS booking_date, CAST(prev + {_SIGNED} AS DECIMAL(28,2)) AS expected_balance,
       balance AS reported_balance, CAST(balance - (prev + {_SIGNED}) AS DECIMAL(28,2)) AS difference
FROM s WHERE prev IS NOT NULL AND balance <> prev + {_SIGNED}
"""

OVERDRAFT_SPELLS_SQL = f"""
WITH {_T}, s AS (
  SELECT *, sum(CASE WHEN balance < 0 THEN 0 ELSE 1 END)
         OVER (PARTITION BY account_id ORDER BY d, trans_id) AS k
  FROM t WHERE d IS NOT NULL
)
SELECT account_id, arg_min(trans_id, (d, trans_id)) AS start_trans_id, min(d) AS start_date,
       max(d) AS end_date, count(*) AS transactions, min(balance) AS min_balance
FROM s WHERE balance < 0 GROUP BY account_id, k
"""

DORMANT_ACCOUNTS_SQL = f"""
WITH {_T}, a AS (SELECT max(d) AS as_of FROM t),
last AS (SELECT account_id, max(d) AS l FROM t WHERE d IS NOT NULL GROUP BY account_id)
SELECT x.account_id, last.l AS last_transaction_date, CAST(a.as_of - last.l AS INTEGER) AS days_inactive
FROM account x LEFT JOIN last ON x.account_id = last.account_id, a
WHERE last.l IS NULL OR last.l < a.as_of - INTERVAL 179 DAY
"""

OUT_OF_ORDER_TRANSACTIONS_SQL = f"""
WITH {_T}, s AS (
  SELECT trans_id, account_id, d, max(d) OVER (PARTITION BY account_id ORDER BY trans_id
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p
  FROM t WHERE d IS NOT NULL
)
SELECT trans_id, account_id, d AS booking_date, p AS latest_prior_date, CAST(p - d AS INTEGER) AS days_late
FROM s WHERE p > d
"""

ROLLING_WITHDRAWAL_SUMS_SQL = f"""
WITH {_T}, v AS (SELECT * FROM t WHERE d IS NOT NULL)
SELECT a.trans_id, a.account_id, a.d AS booking_date,
       CAST(coalesce(sum(b.amount), 0) AS DECIMAL(28,2)) AS outgoing_30d, count(b.trans_id) AS outgoing_count_30d
FROM v a LEFT JOIN v b ON a.account_id = b.account_id AND b.d BETWEEN a.d - INTERVAL 29 DAY AND a.d
     AND coalesce(b.type = 'PRIJEM', false) = false
GROUP BY a.trans_id, a.account_id, a.d
"""

TOP_ACCOUNTS_PER_YEAR_SQL = f"""
WITH {_T}, y AS (
  SELECT CAST(year(d) AS INTEGER) AS year, account_id, CAST(sum(amount) AS DECIMAL(28,2)) AS outgoing_amount
  FROM t WHERE d IS NOT NULL AND {_OUT} GROUP BY ALL
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY outgoing_amount DESC, account_id) AS INTEGER) AS rank FROM y
)
SELECT year, rank, account_id, outgoing_amount FROM r WHERE rank <= 10
"""

TOP_PARTNER_BANKS_SQL = f"""
WITH {_T}, y AS (
  SELECT CAST(year(d) AS INTEGER) AS year, bank, count(*) AS transfers,
         CAST(sum(amount) AS DECIMAL(28,2)) AS transfer_amount
  FROM t WHERE d IS NOT NULL AND bank IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY transfers DESC, bank) AS INTEGER) AS rank FROM y
)
SELECT year, rank, bank, transfers, transfer_amount FROM r WHERE rank <= 5
"""

OPERATION_MIX_BY_YEAR_SQL = f"""
WITH {_T}
SELECT CAST(year(d) AS INTEGER) AS year, operation, count(*) AS transactions,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM t GROUP BY ALL
"""

REGIONAL_TRANSACTION_VOLUME_SQL = f"""
WITH {_T}
SELECT r.A3 AS region, CAST(year(t.d) AS INTEGER) AS year, count(*) AS transactions,
       CAST(sum(t.amount) AS DECIMAL(28,2)) AS total_amount
FROM t LEFT JOIN account a ON t.account_id = a.account_id LEFT JOIN district r ON a.district_id = r.A1
GROUP BY ALL
"""

TRANSACTION_TREND_SQL = f"""
WITH {_T}
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, count(*) AS transactions,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
       CAST(coalesce(sum(CASE WHEN type = 'PRIJEM' THEN amount END), 0) AS DECIMAL(28,2)) AS credit_amount
FROM t WHERE d IS NOT NULL GROUP BY ALL
"""

ACCOUNT_ACTIVITY_PROFILE_SQL = f"""
WITH {_T}, p AS (
  SELECT account_id, count(*) AS n,
         sum(CASE WHEN type = 'PRIJEM' THEN amount END) AS cr,
         sum(CASE WHEN {_OUT} THEN amount END) AS db,
         avg(balance) AS ab, min(balance) AS mb, count(*) FILTER (WHERE balance < 0) AS neg,
         min(d) AS f, max(d) AS l
  FROM t GROUP BY account_id
)
SELECT a.account_id, coalesce(p.n, 0) AS transaction_count,
       CAST(coalesce(p.cr, 0) AS DECIMAL(28,2)) AS credit_amount,
       CAST(coalesce(p.db, 0) AS DECIMAL(28,2)) AS debit_amount,
       CAST(p.ab AS DOUBLE) AS avg_balance, p.mb AS min_balance, coalesce(p.neg, 0) AS negative_balance_count,
       p.f AS first_date, p.l AS last_date
FROM account a LEFT JOIN p ON a.account_id = p.account_id
"""

BALANCE_AT_LOAN_DATE_SQL = f"""
WITH {_T}, l AS (SELECT loan_id, account_id, {sql_packed_date('date')} AS g FROM loan)
SELECT l.loan_id, l.account_id, arg_max(t.balance, (t.d, t.trans_id)) AS balance_at_grant,
       max(t.d) AS last_trans_date, count(t.trans_id) AS transactions_before
FROM l LEFT JOIN t ON t.account_id = l.account_id AND t.d IS NOT NULL AND t.d <= l.g
GROUP BY l.loan_id, l.account_id
"""

LOAN_REPAYMENT_HISTORY_SQL = f"""
WITH {_T}, l AS (SELECT loan_id, account_id, duration, payments, {sql_packed_date('date')} AS g FROM loan),
p AS (
  SELECT l.loan_id, l.account_id, any_value(l.duration) AS duration, any_value(l.payments) AS payments,
         any_value(l.g) AS g, count(t.trans_id) AS payments_made,
         CAST(coalesce(sum(t.amount), 0) AS DECIMAL(28,2)) AS amount_paid
  FROM l LEFT JOIN t ON t.account_id = l.account_id AND t.k_symbol = 'UVER' AND t.d > l.g
  GROUP BY l.loan_id, l.account_id
), m AS (
  SELECT *, CASE WHEN g IS NOT NULL THEN least(duration,
         (1998 - year(g)) * 12 + (12 - month(g)) - CASE WHEN 31 < day(g) THEN 1 ELSE 0 END) END AS months_due
  FROM p
)
SELECT loan_id, account_id, payments_made, amount_paid, CAST(months_due AS BIGINT) AS months_due,
       CAST(months_due * payments AS DECIMAL(28,2)) AS amount_due,
       CAST(months_due * payments - amount_paid AS DECIMAL(28,2)) AS shortfall
FROM m
"""
