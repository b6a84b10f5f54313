import math

import pytest

from ledgerline.plans import transactions as tx
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql, duck

CASES = [
    (tx.run_monthly_closing_balance, tx.MONTHLY_CLOSING_BALANCE_SQL),
    (tx.run_balance_continuity_breaks, tx.BALANCE_CONTINUITY_BREAKS_SQL),
    (tx.run_overdraft_spells, tx.OVERDRAFT_SPELLS_SQL),
    (tx.run_dormant_accounts, tx.DORMANT_ACCOUNTS_SQL),
    (tx.run_out_of_order_transactions, tx.OUT_OF_ORDER_TRANSACTIONS_SQL),
    (tx.run_rolling_withdrawal_sums, tx.ROLLING_WITHDRAWAL_SUMS_SQL),
    (tx.run_top_accounts_per_year, tx.TOP_ACCOUNTS_PER_YEAR_SQL),
    (tx.run_top_partner_banks, tx.TOP_PARTNER_BANKS_SQL),
    (tx.run_operation_mix_by_year, tx.OPERATION_MIX_BY_YEAR_SQL),
    (tx.run_regional_transaction_volume, tx.REGIONAL_TRANSACTION_VOLUME_SQL),
    (tx.run_transaction_trend, tx.TRANSACTION_TREND_SQL),
    (tx.run_account_activity_profile, tx.ACCOUNT_ACTIVITY_PROFILE_SQL),
    (tx.run_balance_at_loan_date, tx.BALANCE_AT_LOAN_DATE_SQL),
    (tx.run_loan_repayment_history, tx.LOAN_REPAYMENT_HISTORY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_transaction_jobs_match_sql(spark, folder, run, sql):
    assert_matches_sql(run(spark, data_dir(folder)), data_dir(folder), sql)


def test_sequences_cross_day_and_segment_boundaries(spark):
    from ledgerline.operators.sequence import prior_maximum
    import datetime as dt
    rows = [(i, 7, dt.date(1995, 1, 1 + (i * 5) % 28)) for i in range(1, 60)]
    df = spark.createDataFrame(rows, "trans_id long, account_id long, d date")
    got = {r.trans_id: r.p for r in prior_maximum(df, "account_id", "trans_id", "d", "p", block=4).collect()}
    for i, _, _ in rows:
        prior = [d for j, _, d in rows if j < i]
        assert got[i] == (max(prior) if prior else None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_partner_reach_within_five_percent(spark, folder):
    got = {r.account_id: (r.distinct_partners, r.transfers)
           for r in tx.run_partner_reach_approx(spark, data_dir(folder)).collect()}
    want = duck(data_dir(folder)).execute(
        "SELECT account_id, count(DISTINCT (bank, account)), count(DISTINCT trans_id) FROM trans "
        "WHERE bank IS NOT NULL AND account IS NOT NULL GROUP BY account_id").fetchall()
    assert len(got) == len(want)
    for acc, exact, transfers in want:
        est, n = got[acc]
        assert n == transfers and abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_active_accounts_within_five_percent(spark, folder):
    from ledgerline.functions.dates import sql_packed_date
    got = {(r.year, r.month): (r.transactions, r.active_accounts)
           for r in tx.run_approx_active_accounts_by_month(spark, data_dir(folder)).collect()}
    d = sql_packed_date("date")
    want = duck(data_dir(folder)).execute(
        f"SELECT year({d}), month({d}), count(DISTINCT trans_id), count(DISTINCT account_id) FROM trans "
        f"WHERE {d} IS NOT NULL GROUP BY ALL").fetchall()
    assert len(got) == len(want)
    for y, m, n, exact in want:
        assert got[(y, m)][0] == n and abs(got[(y, m)][1] - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_amount_quantiles_within_rank_tolerance(spark, folder):
    got = {r.type: r for r in tx.run_amount_quantiles_approx(spark, data_dir(folder)).collect()}
    con = duck(data_dir(folder))
    groups = con.execute("SELECT type, list(CAST(amount AS DOUBLE)) FROM (SELECT DISTINCT * FROM trans) GROUP BY type").fetchall()
    assert len(got) == len(groups)
    for typ, amounts in groups:
        amounts.sort()
        n = len(amounts)
        row = got[typ]
        assert row.transactions == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            lo = amounts.index(v) + 1
            hi = n - amounts[::-1].index(v)
            tol = max(1, 0.01 * n)
            assert lo - tol <= target <= hi + tol
