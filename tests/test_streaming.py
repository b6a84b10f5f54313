import os

import pytest
from pyspark.sql import functions as F

from ledgerline.streaming import keyed
from ledgerline.streaming import transactions as st
from ledgerline.streaming.keyed import KeyedTable
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql


def _arrivals(spark, folder, out, parts=4):
    """Write the raw trans rows as ``parts`` files in arrival (trans_id) order."""
    trans = spark.read.parquet(f"{data_dir(folder)}/trans.parquet")
    bounds = trans.approxQuantile("trans_id", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    files = []
    for i in range(parts):
        lo, hi = edges[i], edges[i + 1]
        part = trans
        if lo is not None:
            part = part.where(F.col("trans_id") > lo)
        if hi is not None:
            part = part.where(F.col("trans_id") <= hi)
        path = f"{out}/incoming/batch{i}"
        part.coalesce(1).write.parquet(path)
        files.append(path)
    return files


def _feed(files, landing, upto):
    import glob
    import os
    import shutil
    import time
    os.makedirs(landing, exist_ok=True)
    for i, f in enumerate(files[:upto]):
        target = os.path.join(landing, f"trans-{i:03d}.parquet")
        if not os.path.exists(target):
            src = glob.glob(os.path.join(f, "part-*.parquet"))[0]
            shutil.copyfile(src, target)
            time.sleep(0.05)


@pytest.mark.parametrize("folder", ["odd"])
def test_streams_resume_after_stops(spark, folder, tmp_path):
    files = _arrivals(spark, folder, str(tmp_path))
    landing = str(tmp_path / "landing")
    clean_target, clean_ckpt = str(tmp_path / "clean"), str(tmp_path / "ck_clean")
    turnover = KeyedTable(spark, str(tmp_path / "turnover"), ["account_id", "booking_date"], st.TURNOVER_SCHEMA)
    alerts = KeyedTable(spark, str(tmp_path / "alerts"), ["account_id"], st.ALERT_SCHEMA)
    for upto in (1, 3, 4, 4):
        _feed(files, landing, upto)
        stream = st.transaction_stream(spark, landing)
        st.stream_clean_transactions(stream, clean_target, clean_ckpt)
        st.stream_into_keyed_table(st.daily_turnover_updates(st.transaction_stream(spark, landing)),
                                   turnover, str(tmp_path / "ck_turnover"))
        st.stream_into_keyed_table(st.overdraft_alert_updates(st.transaction_stream(spark, landing)),
                                   alerts, str(tmp_path / "ck_alerts"))
    assert_matches_sql(spark.read.parquet(clean_target), data_dir(folder), st.STREAM_CLEAN_TRANSACTIONS_SQL)
    assert_matches_sql(turnover.read(), data_dir(folder), st.STREAM_DAILY_TURNOVER_SQL)
    assert_matches_sql(alerts.read(), data_dir(folder), st.STREAM_OVERDRAFT_ALERTS_SQL)


@pytest.mark.parametrize("run,sql", [
    (st.run_stream_clean_transactions, st.STREAM_CLEAN_TRANSACTIONS_SQL),
    (st.run_stream_daily_turnover, st.STREAM_DAILY_TURNOVER_SQL),
    (st.run_stream_overdraft_alerts, st.STREAM_OVERDRAFT_ALERTS_SQL),
])
def test_registered_streams_match_sql_and_rerun(spark, run, sql):
    assert_matches_sql(run(spark, data_dir("sf0.01")), data_dir("sf0.01"), sql)
    assert_matches_sql(run(spark, data_dir("sf0.01")), data_dir("sf0.01"), sql)


def test_keyed_merge_is_idempotent(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), ["k"], spark.createDataFrame([], "k long, v string").schema)
    table.merge(spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string"))
    table.merge(spark.createDataFrame([(2, "c"), (3, "d")], "k long, v string"))
    table.merge(spark.createDataFrame([(2, "c"), (3, "d")], "k long, v string"))
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, "a"), (2, "c"), (3, "d")]
    table.merge(spark.createDataFrame([(4, "e")], "k long, v string"), version=1)
    assert sorted(tuple(r) for r in table.read(1).collect()) == [(1, "a"), (2, "b"), (4, "e")]


def test_many_merges_write_little_and_can_be_replayed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "KEPT_VERSIONS", 5)
    schema = spark.createDataFrame([], "k long, v string").schema
    table = KeyedTable(spark, str(tmp_path / "t"), ["k"], schema)

    def batch(i):  # a new key, and a change to one that an earlier batch brought; every batch changes the null key
        return spark.createDataFrame([(i, f"new {i}"), (i // 2 - 100, f"changed {i}"), (None, f"null {i}")], schema)

    want, states = {}, []
    for i in range(18):
        table.merge(batch(i), version=i)
        want |= {i: f"new {i}", i // 2 - 100: f"changed {i}", None: f"null {i}"}
        states.append(dict(want))
    assert {r.k: r.v for r in table.read().collect()} == want and table.read().count() == len(want)
    assert {r.k: r.v for r in table.read(14).collect()} == states[14]
    written = sum(spark.read.parquet(str(p)).count() for p in tmp_path.glob("t/run=*"))
    assert written < 3 * 3 * 18  # complete versions would hold over 250 rows
    assert len(table._commits()[-1].runs) == 3  # sixteen merges, and one run for each of the last two

    for _ in range(7):  # a batch that fails after each commit is replayed again and again
        table.merge(batch(16), version=16)
    assert {r.k: r.v for r in table.read().collect()} == states[16]
    with pytest.raises(ValueError):
        table.read(17)
    with pytest.raises(ValueError):
        table.merge(batch(9), version=9)
    table.merge(batch(0), version=0)  # a stream that starts over starts with an empty table
    assert {r.k: r.v for r in table.read().collect()} == states[0]


def test_late_rows_replace_alerts_and_copies_count_once(spark, tmp_path):
    import datetime as dt
    from decimal import Decimal as D
    from ledgerline.sources.schemas import RAW_SCHEMAS
    # Made-up transactions arriving in three files; the third re-delivers a copy
    # from the first and brings an earlier-dated overdraft for account 1.
    files = [
        [(10, 1, 950501, "VYDAJ", None, D(50), D(-20), None, None, None),
         (11, 2, 950501, "PRIJEM", None, D(70), D(70), None, None, None)],
        [(12, 1, 950503, "VYDAJ", None, D(5), D(-25), None, None, None),
         (13, 2, 950230, "VYDAJ", None, D(1), D(-1), None, None, None)],
        [(10, 1, 950501, "VYDAJ", None, D(50), D(-20), None, None, None),
         (14, 1, 950420, "VYDAJ", None, D(9), D(-3), None, None, None)],
    ]
    landing = str(tmp_path / "landing")
    turnover = KeyedTable(spark, str(tmp_path / "turnover"), ["account_id", "booking_date"], st.TURNOVER_SCHEMA)
    alerts = KeyedTable(spark, str(tmp_path / "alerts"), ["account_id"], st.ALERT_SCHEMA)
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, RAW_SCHEMAS["trans"]).coalesce(1).write.parquet(f"{landing}/part{i}")
        stream = st.transaction_stream(spark, landing + "/*")
        st.stream_into_keyed_table(st.daily_turnover_updates(stream), turnover, str(tmp_path / "ck_t"))
        stream = st.transaction_stream(spark, landing + "/*")
        st.stream_into_keyed_table(st.overdraft_alert_updates(stream), alerts, str(tmp_path / "ck_a"))
        if i == 0:
            assert [(r.account_id, r.trans_id) for r in alerts.read().collect()] == [(1, 10)]
    got_alerts = sorted((r.account_id, r.trans_id, r.alert_date, r.balance) for r in alerts.read().collect())
    assert got_alerts == [(1, 14, dt.date(1995, 4, 20), D("-3.00"))]
    got_turnover = sorted((r.account_id, r.booking_date, r.credits, r.debits, r.transactions)
                          for r in turnover.read().collect())
    assert got_turnover == [
        (1, dt.date(1995, 4, 20), D("0.00"), D("9.00"), 1),
        (1, dt.date(1995, 5, 1), D("0.00"), D("50.00"), 1),
        (1, dt.date(1995, 5, 3), D("0.00"), D("5.00"), 1),
        (2, dt.date(1995, 5, 1), D("70.00"), D("0.00"), 1),
    ]


def test_streams_read_a_table_of_part_files(spark, scratch, tmp_path):
    # Made up: every fiftieth balance is overdrawn, so that there are alerts.
    overdrawn = F.when(F.col("trans_id") % 50 == 0, F.lit(-1).cast("decimal(18,2)")).otherwise(F.col("balance"))
    raw = spark.read.parquet(data_dir("sf0.001") + "/trans.parquet").withColumn("balance", overdrawn)
    sources = []
    for name, parts in (("one", 1), ("many", 3)):
        sources.append(str(tmp_path / name / "raw"))  # folders of the same last name
        raw.repartition(parts).write.parquet(f"{sources[-1]}/trans.parquet")
    for run in (st.run_stream_clean_transactions, st.run_stream_daily_turnover, st.run_stream_overdraft_alerts):
        one, many = (run(spark, s).count() for s in sources)
        assert one == many > 0


@pytest.mark.parametrize("run, name", [
    (st.run_stream_clean_transactions, "clean_trans"),
    (st.run_stream_overdraft_alerts, "overdraft_alerts"),
    (st.run_stream_daily_turnover, "daily_turnover"),
])
def test_a_stored_table_of_many_files_takes_few_batches(spark, tmp_path, run, name):
    rows = spark.read.parquet(f"{data_dir('odd')}/trans.parquet").limit(600)
    rows.repartition(6).write.parquet(f"{tmp_path}/trans.parquet")
    assert run(spark, str(tmp_path)).count() > 0
    commits = f"{st.lake_for(spark, str(tmp_path)).layer('_streams')}/{name}/commits"
    assert len([f for f in os.listdir(commits) if f.isdigit()]) == 1


def test_alerts_keep_their_state_in_few_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(st, "ALERT_STATE_PARTITIONS", 3)
    spark.read.parquet(f"{data_dir('odd')}/trans.parquet").limit(600).write.parquet(f"{tmp_path}/trans.parquet")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    assert st.run_stream_overdraft_alerts(spark, str(tmp_path)).count() > 0
    state = f"{st.lake_for(spark, str(tmp_path)).layer('_streams')}/overdraft_alerts/state/0"
    assert len([f for f in os.listdir(state) if f.isdigit()]) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_merged_batches_are_stored_without_a_shuffle_and_copies_count_once(spark, tmp_path):
    trans = spark.read.parquet(f"{data_dir('odd')}/trans.parquet").where("trans_id IS NOT NULL")
    ids = trans.select("trans_id").distinct().count()
    table = st.cleaned_transaction_table(spark, str(tmp_path / "t"))
    twice = trans.union(trans)
    for version in range(5):  # the fourth joins the runs before it
        st.merge_transaction_batch(table, twice, version=version)
        assert table.read().count() == table.read().select("trans_id").distinct().count() == ids
    stored = [spark.read.parquet(table._run_path(v)).count() for v in (0, 3)]
    assert stored == [twice.count(), ids]
