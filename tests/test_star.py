import glob
import os

import pytest

from ledgerline.plans import star
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql

CASES = [
    (star.run_dim_customers, star.DIM_CUSTOMERS_SQL),
    (star.run_dim_districts, star.DIM_DISTRICTS_SQL),
    (star.run_dim_accounts, star.DIM_ACCOUNTS_SQL),
    (star.run_dim_cards, star.DIM_CARDS_SQL),
    (star.run_dim_dates, star.DIM_DATES_SQL),
    (star.run_fact_transactions, star.FACT_TRANSACTIONS_SQL),
    (star.run_fact_loans, star.FACT_LOANS_SQL),
    (star.run_fact_orders, star.FACT_ORDERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_star_tables_match_sql(spark, folder, run, sql):
    assert_matches_sql(run(spark, data_dir(folder)), data_dir(folder), sql)


def test_star_schema_writes_eight_tables(spark):
    out = {r.table_name: r.row_count for r in star.run_star_schema(spark, data_dir("odd")).collect()}
    assert set(out) == set(star.STAR_TABLES)
    assert out["dim_districts"] == spark.read.parquet(f"{data_dir('odd')}/district.parquet").count()
    trans = spark.read.parquet(f"{data_dir('odd')}/trans.parquet")
    assert out["fact_transactions"] == trans.select("trans_id").distinct().count()


def test_star_schema_fails_without_a_cleaned_table(spark, tmp_path):
    with pytest.raises(Exception):
        star.write_star_schema(spark, str(tmp_path / "nothing"), str(tmp_path / "mart"))


def test_export_is_one_quoted_crlf_file(spark, tmp_path):
    out = star.export_dimensions(spark, data_dir("odd"), str(tmp_path))
    assert_matches_sql(out, data_dir("odd"), star.EXPORT_DIMENSION_CSV_SQL)
    for name in ("dim_cards", "dim_districts"):
        parts = glob.glob(os.path.join(tmp_path, f"{name}.csv", "part-*"))
        assert len(parts) == 1
        raw = open(parts[0], "rb").read()
        first = raw.split(b"\r\n")[0]
        assert first.startswith(b'"') and b"\r\n" in raw and b"\n" not in raw.replace(b"\r\n", b"")


def test_parallel_export_reads_back_whole(spark, tmp_path):
    cards = star.run_dim_cards(spark, data_dir("sf0.01")).repartition(4)
    star.export_csv(cards, str(tmp_path / "cards"), single_file=False)
    back = star.read_exported_csv(spark, str(tmp_path / "cards"), cards.columns)
    assert back.count() == cards.count()
    assert len(glob.glob(os.path.join(tmp_path, "cards", "part-*"))) > 1
