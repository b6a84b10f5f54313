"""Physical-plan checks: native expressions only, one scan of transactions, pushed filters."""

import contextlib
import io

import pytest

from ledgerline.plans import features, reports, transactions
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="simple")
    return buffer.getvalue()


@pytest.mark.parametrize("run", [
    transactions.run_balance_continuity_breaks, transactions.run_overdraft_spells,
    transactions.run_rolling_withdrawal_sums, transactions.run_out_of_order_transactions,
    transactions.run_balance_at_loan_date, features.run_loan_risk_features_point_in_time,
    reports.run_card_segments, reports.run_loan_amount_rollup,
])
def test_no_python_in_plans(spark, run):
    plan = _plan(run(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_feature_table_scans_transactions_once(spark):
    from ledgerline.sources.tables import read_table
    tables = [read_table(spark, data_dir("sf0.001"), n) for n in ("loan", "trans", "disp", "card", "client")]
    plan = _plan(features.loan_risk_features(*tables))
    assert plan.count("trans.parquet") == 1


def test_projection_and_filter_reach_the_scan(spark):
    plan = _plan(transactions.run_transaction_trend(spark, data_dir("sf0.001")))
    scan = [line for line in plan.splitlines() if "trans.parquet" in line][0]
    assert "ReadSchema: struct<trans_id:bigint,date:bigint,type:string,amount:decimal(18,2)>" in scan
    assert "DataFilters" in scan


def test_sequences_partition_by_account_and_day(spark):
    plan = _plan(transactions.run_balance_continuity_breaks(spark, data_dir("sf0.001")))
    windows = [line for line in plan.splitlines() if "Window [lag(balance" in line]
    assert windows and all("[account_id" in w and "booking_date" in w.split("], [")[1] for w in windows)


def test_recommended_settings_apply(spark):
    from ledgerline.session import apply_recommended
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = {k: spark.conf.get(k) for k in (key, "spark.sql.files.maxPartitionBytes",
                                             "spark.sql.streaming.stateStore.providerClass")}
    try:
        applied = apply_recommended(spark, keep=("spark.sql.session.timeZone",))
        assert spark.conf.get(key) == "256m" and "spark.sql.session.timeZone" not in applied
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


@pytest.mark.parametrize("run", [transactions.run_balance_continuity_breaks, transactions.run_overdraft_spells,
                                 transactions.run_out_of_order_transactions, transactions.run_rolling_withdrawal_sums])
def test_sequence_branches_share_one_shuffle(spark, run):
    df = run(spark, data_dir("sf0.01"))
    df.collect()
    plan = _plan(df)
    assert "ReusedExchange" in plan
