import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerline.plans import monitoring as m
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql

CASES = [
    (m.run_average_daily_balance, m.AVERAGE_DAILY_BALANCE_SQL),
    (m.run_account_risk_watchlist, m.ACCOUNT_RISK_WATCHLIST_SQL),
    (m.run_loan_delinquency_roll_rates, m.LOAN_DELINQUENCY_ROLL_RATES_SQL),
    (m.run_loan_repayment_capacity, m.LOAN_REPAYMENT_CAPACITY_SQL),
    (m.run_account_cohort_retention, m.ACCOUNT_COHORT_RETENTION_SQL),
    (m.run_standing_order_reconciliation, m.STANDING_ORDER_RECONCILIATION_SQL),
]

TRANS = "trans_id long, account_id long, date long, type string, operation string, amount decimal(18,2), balance decimal(18,2), k_symbol string, bank string, account long"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_monitoring_jobs_match_sql(spark, folder, run, sql):
    assert_matches_sql(run(spark, data_dir(folder)), data_dir(folder), sql)


def moves(spark, *rows):
    """Transactions from (id, account, date, type, amount) and further columns by name."""
    full = []
    for i, account, date, kind, amount, *rest in rows:
        more = {"operation": None, "balance": 0, "k_symbol": None, "bank": None, "account": None} | (rest[0] if rest else {})
        full.append((i, account, date, kind, more["operation"], D(amount), D(more["balance"]), more["k_symbol"], more["bank"], more["account"]))
    return spark.createDataFrame(full, TRANS)


def rows_of(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_balances_are_weighted_by_the_days_they_held(spark):
    trans = moves(
        spark, (1, 7, 930121, "PRIJEM", 1, {"balance": 100}), (2, 7, 930121, "VYDAJ", 1, {"balance": -50}),
        (2, 7, 930121, "VYDAJ", 1, {"balance": -50}), (3, 7, 930316, "PRIJEM", 1, {"balance": 300}),
        (4, 8, 930331, "PRIJEM", 1, {"balance": 9}), (5, 8, 930230, "PRIJEM", 1, {"balance": 5}),
    )
    assert rows_of(m.average_daily_balance(trans), "account_id", "year", "month") == [
        (7, 1993, 1, 11, -50.0, 11, D(-50)), (7, 1993, 2, 28, -50.0, 28, D(-50)),
        (7, 1993, 3, 31, pytest.approx((15 * -50 + 16 * 300) / 31), 15, D(300)), (8, 1993, 3, 1, 9.0, 0, D(9)),
    ]


def test_watchlist_counts_empty_windows_as_zero(spark):
    # The latest date is 1993-12-31; account 1 has three earlier windows, one of them with outgoing money.
    loans = spark.createDataFrame([(1, 1, 1200, D(100), "C"), (2, 1, 600, D(50), "D"), (3, 1, 9, D(1), "A")],
                                  "loan_id long, account_id long, amount long, payments decimal(18,2), status string")
    trans = moves(
        spark, (1, 1, 930903, "PRIJEM", 5), (2, 1, 931031, "VYDAJ", 80), (3, 1, 931231, "VYBER", 1),
        (4, 2, 931103, "VYDAJ", 1), (5, 2, 931104, "VYDAJ", 1), (6, 2, 931202, "VYDAJ", 31),  # a day short of an earlier window
        (7, 3, 931003, "VYDAJ", 10), (8, 3, 931103, "VYDAJ", 10), (9, 3, 931210, "vydaj", 30),
        (10, 4, 931003, "VYDAJ", 10), (11, 4, 931103, "VYDAJ", 10), (12, 4, 931210, "VYDAJ", "30.01"),
    )
    assert rows_of(m.account_risk_watchlist(trans, loans), "account_id") == [
        (1, D(1), 0.0, 2, 1800, D(150)), (4, D("30.01"), 10.0, 0, 0, D(0)),
    ]


def test_a_loan_slips_and_recovers(spark):
    loans = spark.createDataFrame([(1, 1, 930115, 1200, 12, D(100), "C"), (2, 1, 930230, 1, 12, D(1), "C"), (3, 9, 930115, 1, 12, D(0), "C")],
                                  "loan_id long, account_id long, date long, amount long, duration long, payments decimal(18,2), status string")
    pay = {"k_symbol": "UVER"}
    trans = moves(
        spark, (1, 1, 930115, "VYDAJ", 900, pay), (2, 1, 930210, "VYDAJ", 100, pay), (3, 1, 930401, "VYDAJ", 150, pay), (4, 1, 930402, "VYDAJ", 50, pay),
        (4, 1, 930402, "VYDAJ", 50, pay), (5, 2, 930501, "PRIJEM", 1),
    )
    assert rows_of(m.loan_delinquency_roll_rates(loans, trans), "month") == [
        (1993, 2, 0, 0, 1, 1200, 1.0), (1993, 3, 0, 1, 1, 1200, 1.0), (1993, 4, 1, 0, 1, 1200, 1.0), (1993, 5, 0, 1, 1, 1200, 1.0),
    ]


def test_cohorts_keep_silent_months_and_accounts(spark):
    accounts = spark.createDataFrame([(1, 930105), (2, 930131), (3, 930301), (4, 930501), (5, 930230)], "account_id long, date long")
    trans = moves(spark, (1, 1, 930110, "PRIJEM", 1), (1, 1, 930110, "PRIJEM", 1), (2, 2, 930301, "PRIJEM", 1), (3, 1, 930302, "PRIJEM", 1), (4, 3, 930215, "PRIJEM", 1))
    assert rows_of(m.account_cohort_retention(accounts, trans), "opening_month", "months_since") == [
        (1993, 1, 0, 2, 1, 0.5), (1993, 1, 1, 2, 0, 0.0), (1993, 1, 2, 2, 2, 1.0), (1993, 3, 0, 1, 0, 0.0),
    ]


def test_orders_share_the_transfers_to_their_payee(spark):
    orders = spark.createDataFrame([(1, 1, "AB", 77, D(10)), (2, 1, "AB", 77, D(20)), (3, 1, "ab", 77, D(10))],
                                   "order_id long, account_id long, bank_to string, account_to long, amount decimal(18,2)")
    to = {"operation": "PREVOD NA UCET", "bank": "AB", "account": 77}
    trans = moves(spark, (1, 1, 930110, "VYDAJ", 10, to), (2, 1, 930120, "VYDAJ", 10, to), (2, 1, 930120, "VYDAJ", 10, to), (3, 1, 930301, "VYDAJ", 20, to),
                  (4, 1, 930501, "VYDAJ", 10, to | {"operation": None}), (5, 2, 930301, "VYDAJ", 10, to))
    span = (dt.date(1993, 1, 10), dt.date(1993, 3, 1), 3)
    assert rows_of(m.standing_order_reconciliation(orders, trans), "order_id") == [
        (1, 1, 3, 2, D(40), *span), (2, 1, 3, 1, D(40), *span), (3, 1, 0, 0, D(0), None, None, None),
    ]


def test_repayment_capacity_counts_observed_days(spark):
    loans = spark.createDataFrame([(1, 1, 1200, D(100), "C"), (2, 1, 600, D(50), "D"), (3, 2, 9, D(1), "A"), (4, 3, 5, D(0), "C"), (5, 4, 8, D(2), "C")],
                                  "loan_id long, account_id long, amount long, payments decimal(18,2), status string")
    trans = moves(
        spark, (1, 1, 940101, "PRIJEM", 7300), (1, 1, 940101, "PRIJEM", 7300), (2, 1, 931231, "PRIJEM", 999), (3, 1, 940301, "VYDAJ", 3650),
        (4, 1, 940302, "VYDAJ", 150, {"k_symbol": "UVER"}), (5, 3, 941222, "PRIJEM", 12), (6, 2, 941231, "PRIJEM", 1), (7, 4, 940230, "PRIJEM", 1),
    )
    near = pytest.approx
    assert rows_of(m.loan_repayment_capacity(loans, trans), "account_id") == [
        (1, 2, 1800, D(150), near(7300 / 12), near(3650 / 12), near(3650 / 12 / 150)), (3, 1, 5, D(0), near(36.5), 0.0, None), (4, 1, 8, D(2), None, None, None),
    ]
