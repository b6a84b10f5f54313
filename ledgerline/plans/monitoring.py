"""Account and loan monitoring over time, quiet months included.

These jobs report periods in which nothing may have happened. None of them makes a row per
day: balances are intervals from one active day to the next, cut at month ends only, empty
30-day windows are counted instead of built, and months without payments or activity come
from a grid per loan or cohort, which the fixed date span bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.codes import CREDIT_TYPE, LOAN_PAYMENT_PURPOSE
from ledgerline.functions.dates import packed_date, sql_packed_date
from ledgerline.operators.dedup import dated_by_day
from ledgerline.plans.reports import RUNNING_STATUSES
from ledgerline.plans.transactions import ROLLING_DAYS, SUM28, daily_balances, dated, is_outgoing
from ledgerline.sources.tables import read_table

# An account is watched when its outgoing money exceeds its usual level so many times.
WATCH_MULTIPLE = 3
# Loans further behind than this are counted together.
MOST_MISSED = 3
# Income and spending are taken from the last year.
OBSERVED_DAYS = 365
REMITTANCE = "PREVOD NA UCET"


def latest_date(trans: DataFrame) -> Column:
    """The latest booking date that decodes, as a subquery."""
    return trans.select(packed_date("date").alias("d")).agg(F.max("d")).scalar()


def month_number(date: Column | str) -> Column:
    """Months since year 0, so that differences count calendar months."""
    return F.year(date) * 12 + F.month(date) - 1


def average_daily_balance(trans: DataFrame) -> DataFrame:
    """Per account and month from its first transaction on: days, mean and last balance, and days overdrawn.

    Each active day's last balance holds until the next active day, or to the latest date of the data.
    """
    following = Window.partitionBy("account_id").orderBy("booking_date")
    last = F.date_add(latest_date(trans), 1)
    held = daily_balances(trans).select(
        "account_id", F.col("day_balance").alias("balance"), F.col("booking_date").alias("since"),
        F.coalesce(F.lead("booking_date").over(following), last).alias("until"),
    )
    months = F.sequence(F.trunc("since", "month"), F.trunc(F.date_sub("until", 1), "month"), F.expr("INTERVAL 1 MONTH"))
    parts = held.withColumn("month", F.explode(months)).withColumn("start", F.greatest("since", "month")).withColumn(
        "n", F.datediff(F.least("until", F.add_months("month", 1)), "start")
    )
    return parts.groupBy("account_id", F.year("month").alias("year"), F.month("month").alias("month")).agg(
        F.sum("n").cast("int").alias("days"),
        (F.sum(F.col("balance") * F.col("n")).cast("double") / F.sum("n")).alias("average_balance"),
        F.sum(F.when(F.col("balance") < 0, F.col("n")).otherwise(0)).cast("int").alias("overdrawn_days"),
        F.max_by("balance", "start").alias("closing_balance"),
    )


def account_risk_watchlist(trans: DataFrame, loan: DataFrame, multiple: float = WATCH_MULTIPLE) -> DataFrame:
    """Accounts whose outgoing money of the last 30 days exceeds ``multiple`` times their median over earlier windows.

    Windows of 30 days are numbered backwards from the latest date. Those without outgoing money count as 0: sorted,
    they come first, so the median is found by its place among the others.
    """
    ago = F.datediff(latest_date(trans), "booking_date")
    windows = dated(trans, "account_id", "type", "amount").groupBy("account_id", F.floor(ago / ROLLING_DAYS).cast("int").alias("window")).agg(
        F.sum(F.when(is_outgoing(), F.col("amount"))).alias("outgoing"), F.max(ago).alias("first_ago")
    )
    accounts = windows.groupBy("account_id").agg(
        F.max("first_ago").alias("first_ago"), F.sum(F.when(F.col("window") == 0, F.col("outgoing"))).alias("latest"),
        F.collect_list(F.when((F.col("window") > 0) & (F.col("outgoing") != 0), F.struct("window", "outgoing"))).alias("earlier"),
    )
    # Earlier windows that start on or after the account's first transaction.
    accounts = accounts.withColumn("n", F.floor((F.col("first_ago") + 1) / ROLLING_DAYS).cast("int") - 1).where("n > 0")
    sums = F.array_sort(F.transform(F.filter("earlier", lambda w: w["window"] <= F.col("n")), lambda w: w["outgoing"]))
    accounts = accounts.withColumn("sums", sums).withColumn("empty", F.col("n") - F.size("sums"))

    def at(place: Column) -> Column:
        return F.when(place < F.col("empty"), F.lit(0)).otherwise(F.get("sums", place - F.col("empty")))

    middle = at(F.floor((F.col("n") - 1) / 2).cast("int")) + at(F.floor(F.col("n") / 2).cast("int"))
    watched = accounts.withColumn("twice_usual", middle).where(2 * F.col("latest") > multiple * F.col("twice_usual"))
    running = loan.where(F.col("status").isin(*RUNNING_STATUSES)).groupBy("account_id").agg(
        F.count("*").alias("loans"), F.sum("amount").alias("lent"), F.sum("payments").alias("monthly")
    )
    return watched.join(running, "account_id", "left").select(
        "account_id", F.col("latest").cast(SUM28).alias("outgoing_30d"), (F.col("twice_usual").cast("double") / 2).alias("usual_30d"),
        F.coalesce("loans", F.lit(0)).alias("running_loans"), F.coalesce("lent", F.lit(0)).cast("long").alias("running_loan_amount"),
        F.coalesce("monthly", F.lit(0)).cast(SUM28).alias("monthly_payments"),
    )


def loan_delinquency_roll_rates(loan: DataFrame, trans: DataFrame) -> DataFrame:
    """Per month, how many loans moved from one number of missed instalments to another.

    Payments are summed per loan and month before they meet the loan's months. Loans that share an id, or equal rows,
    count each.
    """
    facts = ["loan_id", "account_id", "granted", "amount", "duration", "payments"]
    loans = loan.withColumn("granted", packed_date("date")).where("granted IS NOT NULL AND payments > 0").groupBy(*facts).agg(
        F.count("*").alias("rows")
    )
    paid = dated_by_day(trans, "k_symbol", "amount").where(F.col("k_symbol") == LOAN_PAYMENT_PURPOSE).groupBy("account_id", "booking_date").agg(
        F.sum("amount").alias("paid")
    )
    after = (loans["account_id"] == paid["account_id"]) & (paid["booking_date"] > loans["granted"])
    by_month = loans.join(paid, after).select(
        *(loans[c] for c in facts), (month_number("booking_date") - month_number("granted")).alias("k"), "paid"
    ).groupBy(*facts, "k").agg(F.sum("paid").alias("paid"))

    last = F.least(F.col("duration"), month_number(latest_date(trans)) - month_number("granted"))
    grid = loans.withColumn("last", last).where("last > 0").withColumn("k", F.explode(F.sequence(F.lit(0), F.col("last").cast("int"))))
    known = grid.join(by_month, [*facts, "k"], "left")
    order = Window.partitionBy(*facts).orderBy("k")
    covered = F.floor(F.coalesce(F.sum("paid").over(order), F.lit(0)) / F.col("payments"))
    missed = F.least(F.lit(MOST_MISSED), F.greatest(F.lit(0), F.col("k") - covered)).cast("int")
    moves = known.withColumn("to_bucket", missed).withColumn("from_bucket", F.lag("to_bucket").over(order)).where("k > 0")
    at = month_number("granted") + F.col("k")
    counted = moves.groupBy(F.floor(at / 12).cast("int").alias("year"), (at % 12 + 1).cast("int").alias("month"), "from_bucket", "to_bucket").agg(
        F.sum("rows").alias("loans"), F.sum(F.col("amount") * F.col("rows")).alias("loan_amount")
    )
    start = Window.partitionBy("year", "month", "from_bucket")  # four rows at most
    return counted.withColumn("share", F.col("loans") / F.sum("loans").over(start))


def loan_repayment_capacity(loan: DataFrame, trans: DataFrame) -> DataFrame:
    """Per account with running loans: its instalments against what it takes in and spends in a month.

    Income and spending are those of the last year, or since the account's first transaction, scaled to a month. Loan
    instalments are no spending. Accounts without transactions have neither, and no coverage.
    """
    borrowers = loan.where(F.col("status").isin(*RUNNING_STATUSES)).groupBy("account_id").agg(
        F.count("*").alias("running_loans"), F.sum("amount").alias("loan_amount"), F.sum("payments").cast(SUM28).alias("monthly_payment")
    )
    ago = F.datediff(latest_date(trans), "booking_date")
    credit = F.col("type") == CREDIT_TYPE
    spent = ~credit & ~F.col("k_symbol").eqNullSafe(LOAN_PAYMENT_PURPOSE)

    def monthly(kind: Column) -> Column:
        total = F.coalesce(F.sum(F.when(kind & (ago < OBSERVED_DAYS), F.col("amount"))), F.lit(0)).cast("double")
        return total * 365 / 12 / F.least(F.lit(OBSERVED_DAYS), F.max(ago) + 1)

    flows = dated(trans, "account_id", "type", "k_symbol", "amount").groupBy("account_id").agg(
        monthly(credit).alias("monthly_income"), monthly(spent).alias("monthly_spending")
    )
    left = F.col("monthly_income") - F.col("monthly_spending")
    payment = F.col("monthly_payment").cast("double")
    return borrowers.join(flows, "account_id", "left").withColumn("coverage", F.when(payment != 0, left / payment))


def account_cohort_retention(account: DataFrame, trans: DataFrame) -> DataFrame:
    """Per opening month and month since then, how many of the accounts opened had a transaction."""
    opened = account.select("account_id", month_number(packed_date("date")).alias("opened")).where("opened IS NOT NULL")
    active = trans.select("account_id", month_number(packed_date("date")).alias("active")).where("active IS NOT NULL").distinct()
    used = opened.join(active, "account_id").where("active >= opened").groupBy(
        "opened", (F.col("active") - F.col("opened")).alias("months_since")
    ).agg(F.count("*").alias("active_accounts"))
    since = month_number(latest_date(trans)) - F.col("opened")
    cohorts = opened.groupBy("opened").agg(F.count("*").alias("accounts")).withColumn("since", since).where("since >= 0")
    grid = cohorts.withColumn("months_since", F.explode(F.sequence(F.lit(0), F.col("since"))))
    n = F.coalesce("active_accounts", F.lit(0)).cast("long")
    return grid.join(used, ["opened", "months_since"], "left").select(
        F.floor(F.col("opened") / 12).cast("int").alias("opening_year"), (F.col("opened") % 12 + 1).cast("int").alias("opening_month"),
        "months_since", "accounts", n.alias("active_accounts"), (n / F.col("accounts")).alias("retention"),
    )


def standing_order_reconciliation(orders: DataFrame, trans: DataFrame) -> DataFrame:
    """Per standing order, the transfers made to its payee, those of its exact amount, and the months without any.

    Transfers are summed per payee, amount and month first, so orders that share a payee multiply nothing.
    """
    payee = ["account_id", "bank_to", "account_to"]
    made = dated(trans, "account_id", "operation", "amount", "bank", "account").where(F.col("operation") == REMITTANCE).groupBy(
        "account_id", F.col("bank").alias("bank_to"), F.col("account").alias("account_to"), "amount", month_number("booking_date").alias("month")
    ).agg(F.count("*").alias("n"), F.sum("amount").alias("sum"), F.min("booking_date").alias("first"), F.max("booking_date").alias("last"))
    by_month = made.groupBy(*payee, "month").agg(F.sum("n").alias("n"), F.sum("sum").alias("sum"), F.min("first").alias("first"), F.max("last").alias("last"))
    by_payee = by_month.groupBy(*payee).agg(
        F.sum("n").alias("transfers"), F.sum("sum").alias("transferred"), F.min("first").alias("first_date"), F.max("last").alias("last_date"),
        F.count("*").alias("months"),
    )
    exact = made.groupBy(*payee, "amount").agg(F.sum("n").alias("exact_transfers"))
    span = month_number(latest_date(trans)) - month_number("first_date") + 1
    return orders.select("order_id", *payee, "amount").join(by_payee, payee, "left").join(exact, [*payee, "amount"], "left").select(
        "order_id", "account_id", F.coalesce("transfers", F.lit(0)).alias("transfers"), F.coalesce("exact_transfers", F.lit(0)).alias("exact_transfers"),
        F.coalesce("transferred", F.lit(0)).cast(SUM28).alias("transferred"), "first_date", "last_date",
        (span - F.col("months")).cast("int").alias("months_skipped"),
    )


def run_average_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return average_daily_balance(read_table(spark, data_dir, "trans"))


def run_account_risk_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return account_risk_watchlist(read_table(spark, data_dir, "trans"), read_table(spark, data_dir, "loan"))


def run_loan_delinquency_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return loan_delinquency_roll_rates(read_table(spark, data_dir, "loan"), read_table(spark, data_dir, "trans"))


def run_loan_repayment_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    return loan_repayment_capacity(*(read_table(spark, data_dir, n) for n in ("loan", "trans")))


def run_account_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return account_cohort_retention(read_table(spark, data_dir, "account"), read_table(spark, data_dir, "trans"))


def run_standing_order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return standing_order_reconciliation(read_table(spark, data_dir, "standing_order"), read_table(spark, data_dir, "trans"))


_DATED_SQL = f"""t AS (SELECT * FROM (SELECT DISTINCT *, {sql_packed_date('date')} AS d FROM trans) WHERE d IS NOT NULL),
latest AS (SELECT max(d) AS last FROM t)"""

# A row per account and day, each with the balance of the last transaction up to then.
AVERAGE_DAILY_BALANCE_SQL = f"""
WITH {_DATED_SQL},
ends AS (SELECT account_id, d, arg_max(balance, trans_id) AS balance FROM t GROUP BY ALL),
days AS (SELECT account_id, CAST(unnest(generate_series(min(d), any_value(last), INTERVAL 1 DAY)) AS DATE) AS d
         FROM t, latest GROUP BY account_id),
held AS (SELECT days.account_id, days.d, ends.balance FROM days ASOF JOIN ends ON days.account_id = ends.account_id AND days.d >= ends.d)
SELECT account_id, year(d) AS year, month(d) AS month, count(*) AS days, avg(balance) AS average_balance,
       count(*) FILTER (WHERE balance < 0) AS overdrawn_days, arg_max(balance, d) AS closing_balance
FROM held GROUP BY ALL
"""

# Every window of every account, the empty ones with 0.
ACCOUNT_RISK_WATCHLIST_SQL = f"""
WITH {_DATED_SQL},
firsts AS (SELECT account_id, min(d) AS first FROM t GROUP BY account_id),
windows AS (SELECT account_id, first, k, last - 30 * k - 29 AS starts, last - 30 * k AS ends
            FROM firsts, latest, (SELECT CAST(range AS INT) AS k FROM range(0, 400))
            WHERE k = 0 OR last - 30 * k - 29 >= first),
sums AS (SELECT w.account_id, k, coalesce(sum(amount) FILTER (WHERE type IS DISTINCT FROM 'PRIJEM'), 0) AS outgoing
         FROM windows w LEFT JOIN t ON t.account_id = w.account_id AND d BETWEEN starts AND ends GROUP BY w.account_id, k),
usual AS (SELECT account_id, max(outgoing) FILTER (WHERE k = 0) AS latest, median(CAST(outgoing AS DOUBLE)) FILTER (WHERE k > 0) AS usual
          FROM sums GROUP BY account_id)
SELECT u.account_id, CAST(latest AS DECIMAL(28,2)) AS outgoing_30d, usual AS usual_30d, count(l.loan_id) AS running_loans,
       coalesce(sum(l.amount), 0) AS running_loan_amount, coalesce(sum(l.payments), 0) AS monthly_payments
FROM usual u LEFT JOIN loan l ON l.account_id = u.account_id AND l.status IN ('C', 'D')
WHERE usual IS NOT NULL AND latest > {WATCH_MULTIPLE} * usual GROUP BY ALL
"""

LOAN_DELINQUENCY_ROLL_RATES_SQL = f"""
WITH {_DATED_SQL},
l AS (SELECT *, row_number() OVER () AS id, {sql_packed_date('date')} AS granted FROM loan WHERE payments > 0),
ends AS (SELECT l.*, k, CAST(last_day(CAST(date_trunc('month', granted) + k * INTERVAL 1 MONTH AS DATE)) AS DATE) AS month_end
         FROM l, range(0, 1000) r(k) WHERE granted IS NOT NULL AND k <= duration),
states AS (SELECT e.id, k, month_end, any_value(e.amount) AS loan_amount,
             least({MOST_MISSED}, greatest(0, k - floor(coalesce(sum(t.amount), 0) / any_value(payments)))) AS missed
           FROM ends e LEFT JOIN t ON t.account_id = e.account_id AND t.k_symbol = 'UVER' AND t.d > granted AND t.d <= month_end
           WHERE month_end <= (SELECT last_day(last) FROM latest) GROUP BY e.id, k, month_end),
moves AS (SELECT b.month_end, a.missed AS from_bucket, b.missed AS to_bucket, b.loan_amount
          FROM states a JOIN states b ON a.id = b.id AND b.k = a.k + 1)
SELECT year(month_end) AS year, month(month_end) AS month, CAST(from_bucket AS INT) AS from_bucket, CAST(to_bucket AS INT) AS to_bucket,
       count(*) AS loans, sum(loan_amount) AS loan_amount,
       count(*) / sum(count(*)) OVER (PARTITION BY year(month_end), month(month_end), from_bucket) AS share
FROM moves GROUP BY month_end, from_bucket, to_bucket
"""

ACCOUNT_COHORT_RETENTION_SQL = f"""
WITH {_DATED_SQL},
a AS (SELECT account_id, row_number() OVER () AS id, date_trunc('month', {sql_packed_date('date')}) AS opened FROM account),
grid AS (SELECT id, account_id, opened, k FROM a, latest, range(0, 1000) r(k) WHERE opened + k * INTERVAL 1 MONTH <= last),
used AS (SELECT g.*, EXISTS (SELECT 1 FROM t WHERE t.account_id = g.account_id AND date_trunc('month', t.d) = opened + k * INTERVAL 1 MONTH) AS active
         FROM grid g)
SELECT year(opened) AS opening_year, month(opened) AS opening_month, k AS months_since, count(*) AS accounts,
       count(*) FILTER (WHERE active) AS active_accounts, count(*) FILTER (WHERE active) / count(*) AS retention
FROM used GROUP BY opened, k
"""

STANDING_ORDER_RECONCILIATION_SQL = f"""
WITH {_DATED_SQL}
SELECT o.order_id, o.account_id, count(t.trans_id) AS transfers, count(t.trans_id) FILTER (WHERE t.amount = o.amount) AS exact_transfers,
       coalesce(sum(t.amount), 0) AS transferred, min(d) AS first_date, max(d) AS last_date,
       datediff('month', min(d), (SELECT last FROM latest)) + 1 - nullif(count(DISTINCT date_trunc('month', d)), 0) AS months_skipped
FROM (SELECT *, row_number() OVER () AS id FROM standing_order) o LEFT JOIN t
  ON t.account_id = o.account_id AND t.bank = o.bank_to AND t.account = o.account_to AND t.operation = '{REMITTANCE}'
GROUP BY o.id, o.order_id, o.account_id
"""

LOAN_REPAYMENT_CAPACITY_SQL = f"""
WITH t AS (SELECT DISTINCT trans_id, account_id, type, k_symbol, amount, {sql_packed_date('date')} AS day FROM trans),
d AS (SELECT * FROM t WHERE day IS NOT NULL), latest AS (SELECT max(day) AS last FROM d),
span AS (SELECT account_id, greatest(min(day), any_value(last) - 364) AS since, any_value(last) AS last FROM d, latest GROUP BY account_id),
flow AS (SELECT account_id, CAST(coalesce(sum(amount) FILTER (WHERE type = 'PRIJEM'), 0) AS DOUBLE) * 365 / 12 / any_value(last - since + 1) AS monthly_income,
    CAST(coalesce(sum(amount) FILTER (WHERE type <> 'PRIJEM' AND k_symbol IS DISTINCT FROM 'UVER'), 0) AS DOUBLE) * 365 / 12 / any_value(last - since + 1) AS monthly_spending
  FROM span LEFT JOIN d USING (account_id) WHERE day >= since GROUP BY account_id),
b AS (SELECT account_id, count(*) AS running_loans, CAST(sum(amount) AS BIGINT) AS loan_amount, CAST(sum(payments) AS DECIMAL(28,2)) AS monthly_payment
  FROM loan WHERE status IN ('C', 'D') GROUP BY account_id)
SELECT *, CASE WHEN monthly_payment <> 0 THEN (monthly_income - monthly_spending) / CAST(monthly_payment AS DOUBLE) END AS coverage
FROM b LEFT JOIN flow USING (account_id)
"""
