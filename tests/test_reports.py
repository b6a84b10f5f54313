import pytest

from ledgerline.plans import reports as rp
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql

CASES = [
    (rp.run_portfolio_overview, rp.PORTFOLIO_OVERVIEW_SQL),
    (rp.run_account_card_ownership, rp.ACCOUNT_CARD_OWNERSHIP_SQL),
    (rp.run_card_segments, rp.CARD_SEGMENTS_SQL),
    (rp.run_loan_status_by_region, rp.LOAN_STATUS_BY_REGION_SQL),
    (rp.run_regional_risk, rp.REGIONAL_RISK_SQL),
    (rp.run_loan_exposure_by_status, rp.LOAN_EXPOSURE_BY_STATUS_SQL),
    (rp.run_loan_amount_rollup, rp.LOAN_AMOUNT_ROLLUP_SQL),
    (rp.run_loan_vintages, rp.LOAN_VINTAGES_SQL),
    (rp.run_risk_by_age_gender, rp.RISK_BY_AGE_GENDER_SQL),
    (rp.run_card_issuance_by_month, rp.CARD_ISSUANCE_BY_MONTH_SQL),
    (rp.run_district_risk_indicators, rp.DISTRICT_RISK_INDICATORS_SQL),
    (rp.run_client_portfolio, rp.CLIENT_PORTFOLIO_SQL),
    (rp.run_standing_order_profile, rp.STANDING_ORDER_PROFILE_SQL),
    (rp.run_repayment_arrears_by_region, rp.REPAYMENT_ARREARS_BY_REGION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_reports_match_sql(spark, folder, run, sql):
    assert_matches_sql(run(spark, data_dir(folder)), data_dir(folder), sql)


def test_regional_totals_add_up_to_status_totals(spark):
    d = data_dir("sf0.01")
    by_region = rp.run_loan_status_by_region(spark, d).groupBy("status").sum("loans").collect()
    by_status = {r.status: r.loans for r in rp.run_loan_exposure_by_status(spark, d).collect()}
    assert {r[0]: r[1] for r in by_region} == by_status
