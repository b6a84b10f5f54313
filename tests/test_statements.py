import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerline.plans import statements
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_statements_match_sql(spark, folder):
    assert_matches_sql(statements.run_account_statements(spark, data_dir(folder)), data_dir(folder), statements.ACCOUNT_STATEMENTS_SQL)


def test_statements_follow_the_agreed_frequency(spark):
    account = spark.createDataFrame([(1, "POPLATEK MESICNE"), (2, "POPLATEK TYDNE"), (3, "POPLATEK PO OBRATU")], "account_id long, frequency string")
    rows = [
        (1, 1, 930110, "PRIJEM", 10, 15), (2, 1, 930301, "VYDAJ", 5, 9), (2, 1, 930301, "VYDAJ", 5, 9),
        (3, 2, 930219, "VYBER", 1, 7), (4, 2, 930301, "PRIJEM", 2, 9),
        (6, 3, 930302, "VYDAJ", 1, 3), (5, 3, 930302, "PRIJEM", 4, 4), (7, 3, 930303, "PRIJEM", 1, 4),
        (8, 9, 930801, "PRIJEM", 1, 1),  # of no known account, so it does not extend the others
    ]
    trans = spark.createDataFrame([(*r[:4], D(r[4]), D(r[5])) for r in rows], "trans_id long, account_id long, date long, type string, amount decimal(18,2), balance decimal(18,2)")
    got = [tuple(r) for r in statements.account_statements(account, trans).orderBy("account_id", "statement_no").collect()]

    def day(month, d):
        return dt.date(1993, month, d)

    assert got == [
        (1, 1, day(1, 1), day(1, 31), 1, 5, 10, 0, 15, 0), (1, 2, day(2, 1), day(2, 28), 0, 15, 0, 0, 15, 0), (1, 3, day(3, 1), day(3, 31), 1, 15, 0, 5, 9, -1),
        (2, 1, day(2, 15), day(2, 21), 1, 8, 0, 1, 7, 0), (2, 2, day(2, 22), day(2, 28), 0, 7, 0, 0, 7, 0), (2, 3, day(3, 1), day(3, 7), 1, 7, 2, 0, 9, 0),
        (3, 1, day(3, 2), day(3, 2), 1, 0, 4, 0, 4, 0), (3, 2, day(3, 2), day(3, 2), 1, 4, 0, 1, 3, 0), (3, 3, day(3, 3), day(3, 3), 1, 3, 1, 0, 4, 0),
    ]
