from decimal import Decimal as D

import pytest

from ledgerline.plans import features as ft
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_features_match_sql(spark, folder):
    assert_matches_sql(ft.run_loan_risk_features(spark, data_dir(folder)), data_dir(folder),
                       ft.LOAN_RISK_FEATURES_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_point_in_time_features_match_sql(spark, folder):
    assert_matches_sql(ft.run_loan_risk_features_point_in_time(spark, data_dir(folder)), data_dir(folder),
                       ft.LOAN_RISK_FEATURES_POINT_IN_TIME_SQL)


def _fixture(spark):
    # Five hand-made loans; account 5 has no holder and an unknown status.
    loan = spark.createDataFrame(
        [(i, i, 950101, 1000, 12, D(10), s) for i, s in enumerate("DABCX", start=1)],
        "loan_id long, account_id long, date long, amount long, duration long, payments decimal(18,2), status string")
    trans = spark.createDataFrame(
        [(i, a, d, t, D(x), D(b)) for i, a, d, t, x, b in [
            (1, 1, 940101, "PRIJEM", 1000, 1000), (2, 1, 940102, "VYDAJ", 400, 600),
            (3, 1, 940103, "VYDAJ", 700, -100), (4, 2, 940101, "PRIJEM", 500, 500),
            (5, 3, 940101, "PRIJEM", 300, 300), (6, 3, 940102, "VYBER", 300, 0),
            (7, 5, 940101, "VYDAJ", 0, 0)]],
        "trans_id long, account_id long, date long, type string, amount decimal(18,2), balance decimal(18,2)")
    disp = spark.createDataFrame(
        [(11, 101, 1, "OWNER"), (12, 102, 1, "DISPONENT"), (21, 201, 2, "OWNER"), (31, 301, 3, "OWNER"),
         (41, 401, 4, "OWNER")], "disp_id long, client_id long, account_id long, type string")
    client = spark.createDataFrame(
        [(101, 725130, 18), (102, 451204, 1), (201, 5101, 1), (301, None, 5), (401, 991231, 5)],
        "client_id long, birth_number long, district_id long")
    card = spark.createDataFrame([(1, 11, "classic", "930101 00:00:00")],
                                 "card_id long, disp_id long, type string, issued string")
    return loan, trans, disp, card, client


def test_hand_made_feature_rows(spark):
    rows = ft.loan_risk_rows(*_fixture(spark)).collect()
    got = sorted((r.account_id, r.avg_balance, r.transaction_count, round(r.withdrawal_ratio, 5),
                  r.transaction_volatility, r.negative_balance_count, r.has_card, r.gender, r.age,
                  r.district_id, r.target) for r in rows)
    assert got == [
        (1, 500.0, 3, 0.52381, 300.0, 1, 1, "Female", 53, 18, 1),
        (1, 500.0, 3, 0.52381, 300.0, 1, 1, "Male", 80, 1, 1),
        (2, 500.0, 1, 0.0, None, 0, 1, "Female", 125, 1, 0),
        (3, 150.0, 2, 0.0, 0.0, 0, 1, None, None, 5, 1),
        (4, None, None, 0.0, None, 0, 1, "Male", 26, 5, 0),
        (5, 0.0, 1, 0.0, None, 0, 0, None, None, None, 0),
    ]
    issued = ft.loan_risk_rows(*_fixture(spark), card_rule="issued").collect()
    assert sorted({(r.account_id, r.has_card) for r in issued}) == [(1, 1), (2, 0), (3, 0), (4, 0), (5, 0)]
