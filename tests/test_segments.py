from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.stats import percent_ranks
from ledgerline.plans import segments
from ledgerline.sources.tables import lake_for, read_table
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql

TABLES = ("client", "disp", "card", "loan", "trans")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_behaviour_matches_sql(spark, folder):
    tables = [read_table(spark, data_dir(folder), n) for n in TABLES]
    assert_matches_sql(segments.client_behaviour(*tables), data_dir(folder), segments.CLIENT_BEHAVIOUR_SQL)


def test_behaviour_of_shared_accounts_and_copies(spark):
    # Client 1 holds both accounts, client 2 only the second, client 3 none.
    client = spark.createDataFrame([(1,), (2,), (3,)], "client_id long")
    disp = spark.createDataFrame([(1, 1, 10), (2, 1, 20), (3, 2, 20), (4, 1, 20)], "disp_id long, client_id long, account_id long")
    card = spark.createDataFrame([(1, 3), (2, 3), (3, 4)], "card_id long, disp_id long")
    loan = spark.createDataFrame([(1, 20, 500), (2, 10, 70)], "loan_id long, account_id long, amount long")
    trans = spark.createDataFrame([(1, 10, D(6)), (1, 10, D(6)), (2, 20, D(-2)), (3, 20, D(-1))], "trans_id long, account_id long, balance decimal(18,2)")
    got = segments.client_behaviour(client, disp, card, loan, trans).orderBy("client_id").collect()
    assert [tuple(r) for r in got] == [(1, 3, 1.0, 570, 1), (2, 2, -1.5, 500, 2), (3, 0, None, 0, 0)]


def test_percent_ranks_count_half_of_equal_values(spark):
    long = spark.createDataFrame([("a", v) for v in (0.0, 0.0, 5.0, 9.0)], "feature string, value double")
    assert {r.value: r.percent_rank for r in percent_ranks(long).collect()} == {0.0: 0.25, 5.0: 0.625, 9.0: 0.875}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_segments_are_tight_and_repeatable(spark, folder):
    rows = segments.run_customer_segments(spark, data_dir(folder)).toPandas().fillna({"mean_balance": 0.0})
    assert len(rows) == read_table(spark, data_dir(folder), "client").count()
    assert set(rows.segment) == {1, 2, 3, 4}
    values = list(segments.BEHAVIOUR)
    assert rows.groupby(values).segment.nunique().max() == 1
    ranks = rows[values].apply(lambda c: (c.rank(method="min") - 1 + c.map(c.value_counts()) / 2) / len(c))
    within = ranks.groupby(rows.segment).transform(lambda c: (c - c.mean()) ** 2).sum().sum()
    assert within <= 0.45 * ((ranks - ranks.mean()) ** 2).sum().sum()

    tables = [read_table(spark, data_dir(folder), n).repartition(5, F.rand(1)) for n in TABLES]
    again = segments.customer_segments(segments.client_behaviour(*tables)).toPandas()
    assert dict(zip(again.client_id, again.segment)) == dict(zip(rows.client_id, rows.segment))
    profile = read_table(spark, lake_for(spark, data_dir(folder)).mart, "customer_segment_profile").toPandas()
    assert dict(zip(profile.segment, profile.clients)) == rows.segment.value_counts().to_dict()


def test_no_clients_give_no_segments(spark):
    tables = [read_table(spark, data_dir("sf0.001"), n).limit(0) for n in TABLES]
    assert segments.customer_segments(segments.client_behaviour(*tables)).collect() == []
