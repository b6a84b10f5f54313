"""Deliveries applied one by one against a full build of all that was delivered."""

from pyspark.sql import functions as F

from ledgerline.plans import star
from ledgerline.plans.clean import CLEANERS
from ledgerline.plans.features import loan_risk_features
from ledgerline.plans.incremental import RefreshedMart
from ledgerline.sources.schemas import RAW_SCHEMAS
from tests.conftest import data_dir


def full_build(raw):
    built = star.build_star({t: CLEANERS[t](rows) for t, rows in raw.items()})
    return built | {"loan_risk_features": loan_risk_features(*(raw[t] for t in ("loan", "trans", "disp", "card", "client")))}


def rows_of(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


def test_late_rows_change_what_depends_on_them(spark, tmp_path):
    tables = {t: spark.read.parquet(f"{data_dir('sf0.001')}/{t}.parquet") for t in RAW_SCHEMAS}
    loans = [r.account_id for r in tables["loan"].orderBy("loan_id").limit(3).collect()]
    late = {"disp": f"account_id = {loans[0]}", "trans": f"account_id = {loans[1]} AND trans_id % 2 = 0", "loan": f"account_id = {loans[2]}", "client": "client_id % 5 = 0"}
    first = {t: df.where(f"NOT coalesce({late[t]}, false)") if t in late else df for t, df in tables.items()}
    # The second delivery also repeats transactions, and brings nothing else.
    second = {t: df.where(late[t]) if t in late else df.limit(0) for t, df in tables.items()}
    second["trans"] = second["trans"].union(first["trans"].where("trans_id % 7 = 0"))

    mart = RefreshedMart(spark, str(tmp_path / "mart"), buckets=8)
    mart.apply(1, first)
    for name, want in full_build(first).items():
        assert rows_of(mart.table(name)) == rows_of(want), name
    report = rows_of(mart.apply(2, second))
    everything = full_build(tables)
    for name, want in everything.items():
        assert mart.table(name).columns == want.columns and rows_of(mart.table(name)) == rows_of(want), name
    assert rows_of(mart.apply(2, second)) == report
    assert {r[1]: r[2] for r in report} == {name: df.count() for name, df in everything.items()}
    assert rows_of(mart.table("loan_risk_features")) == rows_of(everything["loan_risk_features"])


def test_received_transactions_are_stored_by_the_tasks_that_read_them(spark, tmp_path):
    # Made-up transactions of one account, in three parts.
    ids = F.col("id").alias("trans_id")
    columns = [ids if c.name == "trans_id" else F.lit(1).cast(c.dataType).alias(c.name) for c in RAW_SCHEMAS["trans"]]
    rows = spark.range(30, numPartitions=3).select(*columns)
    mart = RefreshedMart(spark, str(tmp_path / "mart"), buckets=8)
    mart._receive(1, "trans", rows)
    assert sorted(r.trans_id for r in mart.received("trans").collect()) == list(range(30))
    assert len(mart.received("trans").inputFiles()) == 3
