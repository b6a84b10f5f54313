"""Account statements at the frequency each account has agreed.

An account's transactions are ordered within a day only. Whole days are then put in order, of which
an account has no more than the data's date span, so that an account with a large share of all
transactions is spread over its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.codes import CREDIT_TYPE
from ledgerline.functions.dates import sql_packed_date
from ledgerline.operators.dedup import dated_by_day
from ledgerline.plans.transactions import SUM28
from ledgerline.sources.tables import read_table

WEEKLY = "POPLATEK TYDNE"
EACH_TRANSACTION = "POPLATEK PO OBRATU"
STATEMENT = (
    "account_id", "statement_no", "period_start", "period_end", "transactions", "opening_balance", "credits", "debits", "closing_balance",
)


def _periodic(days: DataFrame) -> DataFrame:
    """Weekly and monthly statements, those of quiet periods included."""
    unit = F.when(F.col("frequency") == WEEKLY, F.trunc("booking_date", "week")).otherwise(F.trunc("booking_date", "month"))
    active = days.withColumn("period_start", unit).groupBy("account_id", "frequency", "period_start").agg(
        F.sum("transactions").alias("transactions"), F.sum("credits").alias("credits"), F.sum("debits").alias("debits"),
        F.max_by("closing", "booking_date").alias("closing"), F.min_by("opening", "booking_date").alias("opening"),
    )
    last = days.agg(F.max("booking_date")).scalar()
    weeks = F.sequence("since", F.trunc(last, "week"), F.expr("INTERVAL 7 DAYS"))
    months = F.sequence("since", F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH"))
    periods = active.groupBy("account_id", "frequency").agg(F.min("period_start").alias("since")).select(
        "account_id", "frequency", F.explode(F.when(F.col("frequency") == WEEKLY, weeks).otherwise(months)).alias("period_start")
    )
    order = Window.partitionBy("account_id").orderBy("period_start")
    carried = periods.join(active.drop("frequency"), ["account_id", "period_start"], "left").withColumn(
        "closing_balance", F.last("closing", ignorenulls=True).over(order)
    )
    end = F.when(F.col("frequency") == WEEKLY, F.date_add("period_start", 6)).otherwise(F.last_day("period_start"))
    return carried.withColumns({
        "statement_no": F.row_number().over(order).cast("long"),
        "period_end": end,
        "opening_balance": F.coalesce(F.lag("closing_balance").over(order), "opening"),
    }).select(*STATEMENT)


def _per_transaction(moves: DataFrame, days: DataFrame) -> DataFrame:
    """A statement for each transaction, numbered and opened by what the account's earlier days left."""
    order = Window.partitionBy("account_id").orderBy("booking_date")
    earlier = F.coalesce(F.sum("transactions").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    before = days.select("account_id", "booking_date", earlier.alias("earlier"), F.lag("closing").over(order).alias("carried"))
    in_day = Window.partitionBy("account_id", "booking_date").orderBy("trans_id")
    numbered = moves.withColumns({"place": F.row_number().over(in_day), "previous": F.lag("balance").over(in_day)})
    return numbered.join(before, ["account_id", "booking_date"]).withColumns({
        "statement_no": F.col("earlier") + F.col("place"),
        "period_start": F.col("booking_date"),
        "period_end": F.col("booking_date"),
        "transactions": F.lit(1).cast("long"),
        "opening_balance": F.coalesce("previous", "carried", "undone"),
        "closing_balance": F.col("balance"),
    }).select(*STATEMENT)


def account_statements(account: DataFrame, trans: DataFrame) -> DataFrame:
    """One row per account and agreed period from its first transaction to the latest of all.

    ``unexplained`` is what the bookings do not account for between opening and closing balance.
    """
    credit = F.col("type") == CREDIT_TYPE
    moves = dated_by_day(trans, "type", "amount", "balance").join(account.select("account_id", "frequency"), "account_id").withColumns({
        "credits": F.when(credit, F.col("amount")).otherwise(0).cast(SUM28),
        "debits": F.when(credit, 0).otherwise(F.col("amount")).cast(SUM28),
    }).withColumn("undone", F.col("balance") - F.col("credits") + F.col("debits"))
    days = moves.groupBy("account_id", "frequency", "booking_date").agg(
        F.count("*").alias("transactions"), F.sum("credits").alias("credits"), F.sum("debits").alias("debits"),
        F.max_by("balance", "trans_id").alias("closing"), F.min_by("undone", "trans_id").alias("opening"),
    )
    each = F.col("frequency") == EACH_TRANSACTION
    # The latest date is that of all accounts, so the periodic branch sees every day and keeps its own afterwards.
    periodic = _periodic(days).join(account.where(~each).select("account_id"), "account_id", "left_semi")
    rows = periodic.unionByName(_per_transaction(moves.where(each), days.where(each)))
    money = {c: F.coalesce(F.col(c), F.lit(0)).cast(SUM28) for c in ("opening_balance", "credits", "debits")}
    whole = rows.withColumns(money | {"transactions": F.coalesce("transactions", F.lit(0))})
    unexplained = F.col("closing_balance") - F.col("opening_balance") - F.col("credits") + F.col("debits")
    return whole.withColumn("unexplained", unexplained.cast(SUM28))


def run_account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return account_statements(read_table(spark, data_dir, "account"), read_table(spark, data_dir, "trans"))


ACCOUNT_STATEMENTS_SQL = f"""
WITH t AS (SELECT DISTINCT trans_id, account_id, type, amount, balance, {sql_packed_date('date')} AS day FROM trans),
m AS (SELECT t.*, frequency, row_number() OVER (PARTITION BY account_id ORDER BY day, trans_id) AS i,
    CASE WHEN frequency = 'POPLATEK TYDNE' THEN CAST(date_trunc('week', day) AS DATE)
         WHEN frequency = 'POPLATEK PO OBRATU' THEN day ELSE CAST(date_trunc('month', day) AS DATE) END AS period_start,
    CASE WHEN type = 'PRIJEM' THEN amount ELSE 0 END AS credit, CASE WHEN type = 'PRIJEM' THEN 0 ELSE amount END AS debit
  FROM t JOIN account USING (account_id) WHERE day IS NOT NULL),
latest AS (SELECT max(day) AS last FROM m),
firsts AS (SELECT account_id, frequency, period_start AS since, balance - credit + debit AS undone FROM m WHERE i = 1),
grid AS (
  SELECT account_id, CAST(unnest(generate_series(since, last, INTERVAL 7 DAYS)) AS DATE) AS period_start, NULL AS single FROM firsts, latest WHERE frequency = 'POPLATEK TYDNE'
  UNION ALL SELECT account_id, CAST(unnest(generate_series(since, last, INTERVAL 1 MONTH)) AS DATE), NULL FROM firsts, latest WHERE frequency NOT IN ('POPLATEK TYDNE', 'POPLATEK PO OBRATU')
  UNION ALL SELECT account_id, day, i FROM m WHERE frequency = 'POPLATEK PO OBRATU'),
p AS (SELECT g.account_id, g.period_start, single, count(i) AS transactions, coalesce(sum(credit), 0) AS credits, coalesce(sum(debit), 0) AS debits, arg_max(balance, i) AS closing
  FROM grid g LEFT JOIN m ON m.account_id = g.account_id AND m.period_start = g.period_start AND (single IS NULL OR single = i) GROUP BY ALL),
c AS (SELECT *, last_value(closing IGNORE NULLS) OVER w AS closing_balance, row_number() OVER w AS statement_no FROM p WINDOW w AS (PARTITION BY account_id ORDER BY period_start, single)),
o AS (SELECT c.*, frequency, coalesce(lag(closing_balance) OVER (PARTITION BY account_id ORDER BY statement_no), undone) AS opening_balance FROM c JOIN firsts USING (account_id))
SELECT account_id, statement_no, period_start,
  CASE frequency WHEN 'POPLATEK TYDNE' THEN period_start + 6 WHEN 'POPLATEK PO OBRATU' THEN period_start ELSE last_day(period_start) END AS period_end,
  transactions, CAST(opening_balance AS DECIMAL(28,2)) AS opening_balance, CAST(credits AS DECIMAL(28,2)) AS credits, CAST(debits AS DECIMAL(28,2)) AS debits,
  CAST(closing_balance AS DECIMAL(18,2)) AS closing_balance, CAST(closing_balance - opening_balance - credits + debits AS DECIMAL(28,2)) AS unexplained
FROM o
"""
