"""Portfolio, regional and customer reports for the bank's dashboard.

Reports join loans, accounts and districts; every fact is aggregated per
account (or per district) before it meets a dimension, so no join carries
transaction rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.codes import LOAN_STATUS_LABELS, RISKY_STATUSES, is_risky, sql_translate, translate
from ledgerline.functions.dates import (
    birth_date,
    completed_years,
    gender,
    packed_date,
    packed_text_date,
    sql_birth_date,
    sql_completed_years,
    sql_gender,
    sql_packed_date,
)
from ledgerline.operators.dedup import distinct_transactions
from ledgerline.plans.transactions import LOAN_REPAYMENT_HISTORY_SQL, loan_repayment_history
from ledgerline.sources.tables import read_table

SUM28 = "decimal(28,2)"
OWNER = "OWNER"


def _share(num: str, den: str) -> F.Column:
    return F.when(F.col(den) > 0, F.col(num) / F.col(den)).cast("double")


def loan_regions(loan: DataFrame, account: DataFrame, district: DataFrame) -> DataFrame:
    """Loans with their account's branch district and its region (null when unknown)."""
    branches = account.select("account_id", "district_id")
    regions = district.select(F.col("A1").alias("district_id"), F.col("A3").alias("region"))
    return loan.join(branches, "account_id", "left").join(regions, "district_id", "left")


def portfolio_overview(trans: DataFrame, loan: DataFrame) -> DataFrame:
    tx = distinct_transactions(trans, "balance").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.avg("balance").cast("double").alias("mean_balance"),
    )
    loans = loan.agg(F.struct(
        F.count(F.lit(1)).alias("loan_count"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("long").alias("total_loan_amount"),
        F.coalesce(F.sum(is_risky("status")), F.lit(0)).cast("long").alias("risky_loans"),
    ).alias("l")).scalar()
    return tx.select(
        "transaction_count", "mean_balance",
        loans.getField("loan_count").alias("loan_count"),
        loans.getField("total_loan_amount").alias("total_loan_amount"),
        loans.getField("risky_loans").alias("risky_loans"),
    ).withColumn("risky_share", _share("risky_loans", "loan_count"))


def account_cards(account: DataFrame, disp: DataFrame, card: DataFrame) -> DataFrame:
    """Per account row: holders, cards held by those holders, and whether there is any."""
    cards_per_link = card.groupBy("disp_id").agg(F.count(F.lit(1)).alias("cards"))
    holders = disp.groupBy("account_id").agg(F.count(F.lit(1)).alias("holders"))
    cards = (
        disp.select("account_id", "disp_id").distinct()
        .join(cards_per_link, "disp_id")
        .groupBy("account_id")
        .agg(F.sum("cards").alias("card_count"))
    )
    per_account = holders.join(cards, "account_id", "left")
    return account.select("account_id").join(per_account, "account_id", "left").select(
        "account_id",
        F.coalesce("holders", F.lit(0)).cast("long").alias("holders"),
        F.coalesce("card_count", F.lit(0)).cast("long").alias("card_count"),
        F.when(F.col("card_count") > 0, 1).otherwise(0).alias("has_card"),
    )


def card_segments(account: DataFrame, disp: DataFrame, card: DataFrame, trans: DataFrame,
                  loan: DataFrame) -> DataFrame:
    """Accounts whose holders have a card against those without: activity, balance and lending."""
    owners = account_cards(account, disp, card).select("account_id", "has_card")
    tx = distinct_transactions(trans, "account_id", "balance").groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("balance").alias("bal"), F.count("balance").alias("nb")
    )
    loans = loan.groupBy("account_id").agg(F.count(F.lit(1)).alias("nl"), F.sum("amount").alias("amt"))
    return (
        owners.join(tx, "account_id", "left").join(loans, "account_id", "left")
        .groupBy("has_card")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("transactions"),
            (F.sum("bal") / F.sum("nb")).cast("double").alias("mean_balance"),
            F.coalesce(F.sum("nl"), F.lit(0)).cast("long").alias("loans"),
            F.coalesce(F.sum("amt"), F.lit(0)).cast("long").alias("total_loan_amount"),
        )
    )


def loan_status_by_region(loan: DataFrame, account: DataFrame, district: DataFrame) -> DataFrame:
    return (
        loan_regions(loan, account, district)
        .groupBy("region", "status")
        .agg(F.count(F.lit(1)).alias("loans"))
    )


def regional_risk(loan: DataFrame, account: DataFrame, district: DataFrame) -> DataFrame:
    return (
        loan_regions(loan, account, district)
        .groupBy("region")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.sum(is_risky("status")).cast("long").alias("risky_loans"),
            F.sum("amount").cast("long").alias("total_loan_amount"),
        )
        .select("region", "loans", "risky_loans", _share("risky_loans", "loans").alias("risky_share"),
                "total_loan_amount")
    )


def loan_exposure_by_status(loan: DataFrame) -> DataFrame:
    return loan.groupBy("status").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("amount").cast("long").alias("total_amount"),
        F.sum("payments").cast(SUM28).alias("total_monthly_payment"),
    ).select(
        "status", translate("status", LOAN_STATUS_LABELS).alias("status_label"),
        "loans", "total_amount", "total_monthly_payment",
    )


# grouping_id() of (region, district_id, status) -> grouping level of the rollup.
_ROLLUP_LEVELS = {0: 0, 2: 1, 3: 2}


def loan_amount_rollup(loan: DataFrame, account: DataFrame, district: DataFrame) -> DataFrame:
    """Loans by (region, district, status), (region, status), region, and a grand total."""
    placed = loan_regions(loan, account, district)
    sets = placed.groupingSets(
        [["region", "district_id", "status"], ["region", "status"], ["region"]],
        "region", "district_id", "status",
    ).agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("loans"),
        F.sum("amount").cast("long").alias("total_amount"),
    )
    level = F.lit(None).cast("int")
    for gid, lvl in _ROLLUP_LEVELS.items():
        level = F.when(F.col("_gid") == gid, F.lit(lvl)).otherwise(level)
    grouped = sets.select(
        level.alias("grouping_level"), "region", F.col("district_id").cast("long").alias("district_id"),
        "status", "loans", "total_amount",
    )
    total = placed.agg(
        F.lit(3).alias("grouping_level"), F.lit(None).cast("string").alias("region"),
        F.lit(None).cast("long").alias("district_id"), F.lit(None).cast("string").alias("status"),
        F.count(F.lit(1)).alias("loans"), F.coalesce(F.sum("amount"), F.lit(0)).cast("long").alias("total_amount"),
    )
    return grouped.unionByName(total)


def loan_vintages(loan: DataFrame) -> DataFrame:
    per = loan.groupBy(F.year(packed_date("date")).alias("grant_year"), "status").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("amount").cast("long").alias("total_amount")
    )
    year_total = F.sum("loans").over(Window.partitionBy("grant_year"))
    return per.withColumn("share_of_year", (F.col("loans") / year_total).cast("double"))


def risk_by_age_gender(loan: DataFrame, disp: DataFrame, client: DataFrame) -> DataFrame:
    """Risky share by the owner's gender and ten-year age band on the grant date."""
    owners = disp.where(F.col("type") == OWNER).select("account_id", "client_id")
    people = client.select("client_id", gender("birth_number").alias("gender"),
                           birth_date("birth_number").alias("born"))
    rows = (
        loan.select("account_id", "status", packed_date("date").alias("granted"))
        .join(owners, "account_id", "left")
        .join(people, "client_id", "left")
    )
    age = completed_years("born", "granted")
    return (
        rows.withColumn("age_band", (F.floor(age / 10) * 10).cast("int"))
        .groupBy("gender", "age_band")
        .agg(F.count(F.lit(1)).alias("loans"), F.sum(is_risky("status")).cast("long").alias("risky_loans"))
        .withColumn("risky_share", _share("risky_loans", "loans"))
    )


def card_issuance_by_month(card: DataFrame) -> DataFrame:
    issued = packed_text_date("issued")
    return card.groupBy(
        F.year(issued).alias("year"), F.month(issued).alias("month"), F.col("type").alias("card_type")
    ).agg(F.count(F.lit(1)).alias("cards"))


def district_risk_indicators(district: DataFrame, account: DataFrame, loan: DataFrame) -> DataFrame:
    accounts = account.groupBy("district_id").agg(F.count(F.lit(1)).alias("accounts"))
    loans = (
        loan.select("account_id", "status")
        .join(account.select("account_id", "district_id"), "account_id")
        .groupBy("district_id")
        .agg(F.count(F.lit(1)).alias("loans"), F.sum(is_risky("status")).cast("long").alias("risky_loans"))
    )
    return (
        district.select(
            F.col("A1").alias("district_id"), F.col("A2").alias("district_name"),
            F.col("A11").alias("average_salary"),
            F.col("A12").try_cast("double").alias("unemployment_1995"),
            F.col("A13").alias("unemployment_1996"),
        )
        .join(accounts, "district_id", "left")
        .join(loans, "district_id", "left")
        .select(
            "district_id", "district_name", "average_salary", "unemployment_1995", "unemployment_1996",
            F.coalesce("accounts", F.lit(0)).alias("accounts"),
            F.coalesce("loans", F.lit(0)).alias("loans"),
            F.coalesce("risky_loans", F.lit(0)).alias("risky_loans"),
            _share("risky_loans", "loans").alias("risky_share"),
        )
    )


def client_portfolio(client: DataFrame, disp: DataFrame, card: DataFrame, loan: DataFrame) -> DataFrame:
    """Per client: accounts owned and co-held, cards on its links, loans on its accounts."""
    cards_per_link = card.groupBy("disp_id").agg(F.count(F.lit(1)).alias("n"))
    links = disp.select("disp_id", "client_id", "account_id", "type")
    owned = F.when(F.col("type") == OWNER, F.col("account_id"))
    co_held = F.when(~F.coalesce(F.col("type") == OWNER, F.lit(False)), F.col("account_id"))
    accounts = links.groupBy("client_id").agg(
        F.count_distinct(owned).alias("owned_accounts"),
        F.count_distinct(co_held).alias("disponent_accounts"),
        F.count_distinct("account_id").alias("linked_accounts"),
    )
    cards = (
        links.select("client_id", "disp_id").distinct()
        .join(cards_per_link, "disp_id")
        .groupBy("client_id")
        .agg(F.sum("n").cast("long").alias("cards"))
    )
    per_client = accounts.join(cards, "client_id", "left")
    loans_per_account = loan.groupBy("account_id").agg(F.count(F.lit(1)).alias("n"))
    loans = (
        disp.select("client_id", "account_id").distinct()
        .join(loans_per_account, "account_id")
        .groupBy("client_id")
        .agg(F.sum("n").cast("long").alias("loans"))
    )
    out = client.select("client_id").join(per_client, "client_id", "left").join(loans, "client_id", "left")
    return out.select(
        "client_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
          for c in ("owned_accounts", "disponent_accounts", "linked_accounts", "cards", "loans")],
    )


# Standing-order purposes pivoted into their own columns; everything else is "other".
ORDER_PURPOSE_COLUMNS = {
    "SIPO": "household_amount",
    "POJISTNE": "insurance_amount",
    "LEASING": "leasing_amount",
    "UVER": "loan_amount",
}


def standing_order_profile(order: DataFrame) -> DataFrame:
    listed = list(ORDER_PURPOSE_COLUMNS)
    other = ~F.coalesce(F.col("k_symbol").isin(*listed), F.lit(False))
    return order.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("orders"),
        *[F.coalesce(F.sum(F.when(F.col("k_symbol") == code, F.col("amount"))), F.lit(0)).cast(SUM28).alias(name)
          for code, name in ORDER_PURPOSE_COLUMNS.items()],
        F.coalesce(F.sum(F.when(other, F.col("amount"))), F.lit(0)).cast(SUM28).alias("other_amount"),
        F.sum("amount").cast(SUM28).alias("total_amount"),
    )


def _r(spark, d, *names):
    return [read_table(spark, d, n) for n in names]


def run_portfolio_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio_overview(*_r(spark, data_dir, "trans", "loan"))


def run_card_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return card_segments(*_r(spark, data_dir, "account", "disp", "card", "trans", "loan"))


def run_loan_status_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return loan_status_by_region(*_r(spark, data_dir, "loan", "account", "district"))


def run_regional_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return regional_risk(*_r(spark, data_dir, "loan", "account", "district"))


def run_loan_exposure_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return loan_exposure_by_status(*_r(spark, data_dir, "loan"))


def run_loan_amount_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return loan_amount_rollup(*_r(spark, data_dir, "loan", "account", "district"))


def run_loan_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    return loan_vintages(*_r(spark, data_dir, "loan"))


def run_risk_by_age_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk_by_age_gender(*_r(spark, data_dir, "loan", "disp", "client"))


def run_card_issuance_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return card_issuance_by_month(*_r(spark, data_dir, "card"))


def run_district_risk_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return district_risk_indicators(*_r(spark, data_dir, "district", "account", "loan"))


def run_client_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    return client_portfolio(*_r(spark, data_dir, "client", "disp", "card", "loan"))


def run_standing_order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return standing_order_profile(*_r(spark, data_dir, "standing_order"))


def run_account_card_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    return account_cards(*_r(spark, data_dir, "account", "disp", "card"))


_RISKY = f"status IN ({', '.join(repr(s) for s in RISKY_STATUSES)})"
_PLACED = ("l AS (SELECT l.*, a.district_id, d.A3 AS region FROM loan l "
           "LEFT JOIN account a ON l.account_id = a.account_id LEFT JOIN district d ON a.district_id = d.A1)")

PORTFOLIO_OVERVIEW_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM trans),
a AS (SELECT count(*) AS transaction_count, CAST(avg(balance) AS DOUBLE) AS mean_balance FROM t),
b AS (SELECT count(*) AS loan_count, CAST(coalesce(sum(amount), 0) AS BIGINT) AS total_loan_amount,
             count(*) FILTER (WHERE {_RISKY}) AS risky_loans FROM loan)
SELECT transaction_count, mean_balance, loan_count, total_loan_amount, risky_loans,
       CASE WHEN loan_count > 0 THEN risky_loans / loan_count END AS risky_share
FROM a, b
"""

ACCOUNT_CARD_OWNERSHIP_SQL = """
SELECT a.account_id,
       (SELECT count(*) FROM disp d WHERE d.account_id = a.account_id) AS holders,
       (SELECT count(*) FROM card c WHERE c.disp_id IN (SELECT disp_id FROM disp d WHERE d.account_id = a.account_id))
         AS card_count,
       CASE WHEN EXISTS (SELECT 1 FROM card c WHERE c.disp_id IN
                         (SELECT disp_id FROM disp d WHERE d.account_id = a.account_id)) THEN 1 ELSE 0 END AS has_card
FROM account a
"""

CARD_SEGMENTS_SQL = f"""
WITH o AS ({ACCOUNT_CARD_OWNERSHIP_SQL}), t AS (SELECT DISTINCT * FROM trans),
tx AS (SELECT o.has_card, count(t.trans_id) AS n, CAST(avg(t.balance) AS DOUBLE) AS mb
       FROM o LEFT JOIN t ON t.account_id = o.account_id GROUP BY o.has_card),
ln AS (SELECT o.has_card, count(l.loan_id) AS nl, CAST(coalesce(sum(l.amount), 0) AS BIGINT) AS amt
       FROM o LEFT JOIN loan l ON l.account_id = o.account_id GROUP BY o.has_card),
ac AS (SELECT has_card, count(*) AS accounts FROM o GROUP BY has_card)
SELECT ac.has_card, ac.accounts, tx.n AS transactions, tx.mb AS mean_balance, ln.nl AS loans,
       ln.amt AS total_loan_amount
FROM ac JOIN tx USING (has_card) JOIN ln USING (has_card)
"""

LOAN_STATUS_BY_REGION_SQL = f"""
WITH {_PLACED} SELECT region, status, count(*) AS loans FROM l GROUP BY ALL
"""

REGIONAL_RISK_SQL = f"""
WITH {_PLACED}
SELECT region, count(*) AS loans, count(*) FILTER (WHERE {_RISKY}) AS risky_loans,
       (count(*) FILTER (WHERE {_RISKY})) / count(*) AS risky_share, CAST(sum(amount) AS BIGINT) AS total_loan_amount
FROM l GROUP BY region
"""

LOAN_EXPOSURE_BY_STATUS_SQL = f"""
SELECT status, {sql_translate('status', LOAN_STATUS_LABELS)} AS status_label, count(*) AS loans,
       CAST(sum(amount) AS BIGINT) AS total_amount, CAST(sum(payments) AS DECIMAL(28,2)) AS total_monthly_payment
FROM loan GROUP BY status
"""

LOAN_AMOUNT_ROLLUP_SQL = f"""
WITH {_PLACED}
SELECT 0 AS grouping_level, region, district_id, status, count(*) AS loans, CAST(sum(amount) AS BIGINT) AS total_amount
FROM l GROUP BY region, district_id, status
UNION ALL SELECT 1, region, NULL, status, count(*), CAST(sum(amount) AS BIGINT) FROM l GROUP BY region, status
UNION ALL SELECT 2, region, NULL, NULL, count(*), CAST(sum(amount) AS BIGINT) FROM l GROUP BY region
UNION ALL SELECT 3, NULL, NULL, NULL, count(*), CAST(coalesce(sum(amount), 0) AS BIGINT) FROM l
"""

LOAN_VINTAGES_SQL = f"""
WITH g AS (
  SELECT CAST(year({sql_packed_date('date')}) AS INTEGER) AS grant_year, status, count(*) AS loans,
         CAST(sum(amount) AS BIGINT) AS total_amount
  FROM loan GROUP BY ALL
)
SELECT *, loans / sum(loans) OVER (PARTITION BY grant_year) AS share_of_year FROM g
"""

RISK_BY_AGE_GENDER_SQL = f"""
WITH r AS (
  SELECT l.status, {sql_packed_date('l.date')} AS granted, {sql_gender('c.birth_number')} AS gender,
         {sql_birth_date('c.birth_number')} AS born
  FROM loan l LEFT JOIN (SELECT * FROM disp WHERE type = 'OWNER') d ON d.account_id = l.account_id
  LEFT JOIN client c ON c.client_id = d.client_id
)
SELECT gender, CAST(floor({sql_completed_years('born', 'granted')} / 10) * 10 AS INTEGER) AS age_band,
       count(*) AS loans, count(*) FILTER (WHERE {_RISKY}) AS risky_loans,
       (count(*) FILTER (WHERE {_RISKY})) / count(*) AS risky_share
FROM r GROUP BY ALL
"""

CARD_ISSUANCE_BY_MONTH_SQL = f"""
SELECT CAST(year({sql_packed_date('issued')}) AS INTEGER) AS year,
       CAST(month({sql_packed_date('issued')}) AS INTEGER) AS month, type AS card_type, count(*) AS cards
FROM card GROUP BY ALL
"""

DISTRICT_RISK_INDICATORS_SQL = f"""
SELECT d.A1 AS district_id, d.A2 AS district_name, d.A11 AS average_salary,
       TRY_CAST(d.A12 AS DOUBLE) AS unemployment_1995, d.A13 AS unemployment_1996,
       (SELECT count(*) FROM account a WHERE a.district_id = d.A1) AS accounts,
       (SELECT count(*) FROM loan l JOIN account a ON l.account_id = a.account_id WHERE a.district_id = d.A1) AS loans,
       (SELECT count(*) FROM loan l JOIN account a ON l.account_id = a.account_id
        WHERE a.district_id = d.A1 AND l.{_RISKY}) AS risky_loans,
       (SELECT CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE l.{_RISKY})) / count(*) END
        FROM loan l JOIN account a ON l.account_id = a.account_id WHERE a.district_id = d.A1) AS risky_share
FROM district d
"""

CLIENT_PORTFOLIO_SQL = """
SELECT c.client_id,
  (SELECT count(DISTINCT account_id) FROM disp d WHERE d.client_id = c.client_id AND d.type = 'OWNER') AS owned_accounts,
  (SELECT count(DISTINCT account_id) FROM disp d WHERE d.client_id = c.client_id
     AND coalesce(d.type = 'OWNER', false) = false) AS disponent_accounts,
  (SELECT count(DISTINCT account_id) FROM disp d WHERE d.client_id = c.client_id) AS linked_accounts,
  (SELECT count(*) FROM card k WHERE k.disp_id IN (SELECT disp_id FROM disp d WHERE d.client_id = c.client_id)) AS cards,
  (SELECT count(*) FROM loan l WHERE l.account_id IN (SELECT account_id FROM disp d WHERE d.client_id = c.client_id)) AS loans
FROM client c
"""

STANDING_ORDER_PROFILE_SQL = """
SELECT account_id, count(*) AS orders,
  CAST(coalesce(sum(amount) FILTER (WHERE k_symbol = 'SIPO'), 0) AS DECIMAL(28,2)) AS household_amount,
  CAST(coalesce(sum(amount) FILTER (WHERE k_symbol = 'POJISTNE'), 0) AS DECIMAL(28,2)) AS insurance_amount,
  CAST(coalesce(sum(amount) FILTER (WHERE k_symbol = 'LEASING'), 0) AS DECIMAL(28,2)) AS leasing_amount,
  CAST(coalesce(sum(amount) FILTER (WHERE k_symbol = 'UVER'), 0) AS DECIMAL(28,2)) AS loan_amount,
  CAST(coalesce(sum(amount) FILTER (WHERE coalesce(k_symbol IN ('SIPO', 'POJISTNE', 'LEASING', 'UVER'), false) = false), 0)
       AS DECIMAL(28,2)) AS other_amount,
  CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM standing_order GROUP BY account_id
"""


# Loan statuses of contracts still running: C (fine so far) and D (in debt).
RUNNING_STATUSES = ("C", "D")


def repayment_arrears_by_region(loan: DataFrame, trans: DataFrame, account: DataFrame,
                                district: DataFrame) -> DataFrame:
    """Per region: running loans, those paid short of the instalments due so far, and the amount short.

    A running loan is in arrears when its repayment shortfall (instalments due
    by the end of the data minus loan payments booked after the grant) is
    positive.  Loans are placed by their account's branch district.
    """
    running = loan.where(F.col("status").isin(*RUNNING_STATUSES))
    history = loan_repayment_history(running, trans).select("loan_id", "shortfall")
    placed = loan_regions(running.select("loan_id", "account_id"), account, district)
    in_arrears = F.col("shortfall") > 0
    return (
        placed.join(history, "loan_id", "left")
        .groupBy("region")
        .agg(
            F.count(F.lit(1)).alias("running_loans"),
            F.count(F.when(in_arrears, F.lit(1))).alias("loans_in_arrears"),
            F.coalesce(F.sum(F.when(in_arrears, F.col("shortfall"))), F.lit(0)).cast(SUM28).alias("amount_short"),
        )
        .withColumn("arrears_share", _share("loans_in_arrears", "running_loans"))
    )


def run_repayment_arrears_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return repayment_arrears_by_region(*_r(spark, data_dir, "loan", "trans", "account", "district"))


def _repayment_arrears_sql() -> str:
    return f"""
WITH h AS ({LOAN_REPAYMENT_HISTORY_SQL}), {_PLACED}
SELECT l.region, count(*) AS running_loans, count(*) FILTER (WHERE h.shortfall > 0) AS loans_in_arrears,
       CAST(coalesce(sum(h.shortfall) FILTER (WHERE h.shortfall > 0), 0) AS DECIMAL(28,2)) AS amount_short,
       (count(*) FILTER (WHERE h.shortfall > 0)) / count(*) AS arrears_share
FROM l LEFT JOIN h ON h.loan_id = l.loan_id
WHERE l.status IN ('C', 'D')
GROUP BY l.region
"""


REPAYMENT_ARREARS_BY_REGION_SQL = _repayment_arrears_sql()
