import pytest

from ledgerline.plans import clean
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql

CASES = [
    (clean.run_clean_account, clean.CLEAN_ACCOUNT_SQL),
    (clean.run_clean_card, clean.CLEAN_CARD_SQL),
    (clean.run_clean_client, clean.CLEAN_CLIENT_SQL),
    (clean.run_clean_loan, clean.CLEAN_LOAN_SQL),
    (clean.run_clean_standing_order, clean.CLEAN_STANDING_ORDER_SQL),
    (clean.run_clean_trans, clean.CLEAN_TRANS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_cleaners_match_sql(spark, folder, run, sql):
    assert_matches_sql(run(spark, data_dir(folder)), data_dir(folder), sql)


def test_decoder_edge_cases(spark):
    from ledgerline.functions import birth_date, gender, packed_date, packed_text_date
    import datetime as dt
    rows = spark.createDataFrame(
        [("950324",), ("960229 00:00:00",), ("10203",), ("930230",), ("12a456",),
         ("1234567",), ("",), (None,)], "v string")
    got = [r[0] for r in rows.select(packed_text_date("v")).collect()]
    assert got == [dt.date(1995, 3, 24), dt.date(1996, 2, 29), dt.date(1901, 2, 3),
                   None, None, None, None, None]
    numbers = spark.createDataFrame([(950324,), (10203,), (930230,), (991301,), (1231231,), (-10203,), (None,)], "n long")
    got = [r[0] for r in numbers.select(packed_date("n")).collect()]
    assert got == [dt.date(1995, 3, 24), dt.date(1901, 2, 3), None, None, None, None, None]
    births = spark.createDataFrame([(725130,), (451204,), (5101,), (None,)], "b long")
    got = [(r[0], r[1]) for r in births.select(gender("b"), birth_date("b")).collect()]
    assert got == [("Female", dt.date(1972, 1, 30)), ("Male", dt.date(1945, 12, 4)),
                   ("Female", dt.date(1900, 1, 1)), (None, None)]


def test_clean_layer_writes_every_table(spark):
    out = {r.table_name: r.row_count for r in clean.run_clean_layer(spark, data_dir("odd")).collect()}
    raw = {n: spark.read.parquet(f"{data_dir('odd')}/{n}.parquet").count() for n in clean.CLEAN_ORDER}
    assert out == raw


def test_clean_layer_skips_missing_trans_only(spark, scratch, tmp_path):
    src = tmp_path / "raw"
    for name in clean.CLEAN_ORDER:
        if name != "trans":
            spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").write.parquet(str(src / f"{name}.parquet"))
    out = clean.write_clean_layer(spark, str(src), str(tmp_path / "clean"))
    assert sorted(r.table_name for r in out.collect()) == sorted(n for n in clean.CLEAN_ORDER if n != "trans")
    (src / "loan.parquet").rename(src / "loan_moved.parquet")
    with pytest.raises(Exception):
        clean.write_clean_layer(spark, str(src), str(tmp_path / "clean2"))
