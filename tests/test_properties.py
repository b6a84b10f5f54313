import calendar
import datetime as dt
import random
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerline.functions import birth_date, gender, packed_date
from ledgerline.plans import transactions as tx


def _pack(d: dt.date) -> int:
    return (d.year - 1900) * 10000 + d.month * 100 + d.day


@settings(max_examples=5, deadline=None)
@given(st.lists(st.dates(dt.date(1900, 1, 1), dt.date(1999, 12, 31)), min_size=1, max_size=200),
       st.lists(st.booleans(), min_size=200, max_size=200))
def test_packed_dates_and_birth_numbers_round_trip(spark, days, women):
    rows = [(_pack(d), _pack(d) + (5000 if w else 0), d, "Female" if w else "Male")
            for d, w in zip(days, women)]
    df = spark.createDataFrame(rows, "packed long, birth long, want date, sex string")
    got = df.select(packed_date("packed").alias("d"), birth_date("birth").alias("b"),
                    gender("birth").alias("g"), "want", "sex").collect()
    assert all(r.d == r.want and r.b == r.want and r.g == r.sex for r in got)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(0, 999999), min_size=1, max_size=300))
def test_packed_dates_null_exactly_when_no_such_day(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = [r[0] for r in df.select(packed_date("v")).collect()]
    for v, d in zip(values, got):
        y, m, day = 1900 + v // 10000, (v // 100) % 100, v % 100
        valid = 1 <= m <= 12 and 1 <= day <= calendar.monthrange(y, m)[1]
        assert d == (dt.date(y, m, day) if valid else None)


def _skewed_transactions(seed=7):
    """A hot account holding most rows, with repeated deliveries and odd rows (made up for the test)."""
    rnd = random.Random(seed)
    rows, tid = [], 0
    for account, n in ((1, 600), (2, 25), (3, 3)):
        balance = Decimal(100)
        for _ in range(n):
            tid += 1
            day = dt.date(1995, 1, 1) + dt.timedelta(days=rnd.randrange(40))
            amount = Decimal(rnd.randrange(0, 400))
            typ = rnd.choice(["PRIJEM", "VYDAJ", "VYBER", "vydaj"])
            balance = balance + (amount if typ == "PRIJEM" else -amount)
            if rnd.random() < 0.05:
                balance = Decimal(0)
            reported = balance + (Decimal(1) if rnd.random() < 0.03 else 0)
            date = _pack(day) if rnd.random() > 0.02 else 950230
            rows.append((tid, account, date, typ, amount, reported))
    rows += rnd.sample(rows, 15)
    rnd.shuffle(rows)
    return rows


def _brute_force(rows):
    distinct = {r[0]: r for r in rows}
    per_account = {}
    for tid, acc, date, typ, amount, bal in distinct.values():
        y, m, d = 1900 + date // 10000, (date // 100) % 100, date % 100
        try:
            day = dt.date(y, m, d)
        except ValueError:
            continue
        per_account.setdefault(acc, []).append((day, tid, typ, amount, bal))
    breaks, spells = {}, set()
    for acc, seq in per_account.items():
        seq.sort()
        for prev, cur in zip(seq, seq[1:]):
            expected = prev[4] + (cur[3] if cur[2] == "PRIJEM" else -cur[3])
            if cur[4] != expected:
                breaks[cur[1]] = expected
        run = []
        for item in seq + [None]:
            if item is not None and item[4] < 0:
                run.append(item)
            elif run:
                spells.add((acc, run[0][1], run[0][0], run[-1][0], len(run), min(x[4] for x in run)))
                run = []
    return breaks, spells


def test_sequences_on_a_hot_account_match_brute_force(spark):
    rows = _skewed_transactions()
    trans = spark.createDataFrame(
        rows, "trans_id long, account_id long, date long, type string, amount decimal(18,2), balance decimal(18,2)")
    want_breaks, want_spells = _brute_force(rows)
    got_breaks = {r.trans_id: r.expected_balance for r in tx.balance_continuity_breaks(trans).collect()}
    assert got_breaks == want_breaks
    got_spells = {(r.account_id, r.start_trans_id, r.start_date, r.end_date, r.transactions, r.min_balance)
                  for r in tx.overdraft_spells(trans).collect()}
    assert got_spells == want_spells


def test_a_dominant_account_is_spread_over_partitions(spark):
    from pyspark.sql import functions as F
    from ledgerline.operators.dedup import dated_by_day
    # Made-up rows: account 1 holds 9,000 of 9,200 transactions across 90 days.
    rows = [(i, 1, _pack(dt.date(1996, 1, 1) + dt.timedelta(days=i % 90))) for i in range(9000)]
    rows += [(9000 + i, 2 + i % 20, 960101) for i in range(200)]
    trans = spark.createDataFrame(rows, "trans_id long, account_id long, date long")
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = (dated_by_day(trans).where(F.col("account_id") == 1)
                 .groupBy(F.spark_partition_id().alias("p")).count().collect())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)
    assert len(sizes) >= 6 and max(r["count"] for r in sizes) < 0.3 * 9000
