"""Streaming jobs over transactions as they arrive.

The source is a folder of raw transaction Parquet files, read in arrival
(file) order.  Re-delivered copies of a ``trans_id`` may arrive arbitrarily
far apart, so de-duplication keeps every seen ``trans_id`` in the streaming
state store rather than bounding it with a watermark; the RocksDB state
store is used unless the session names another.  Progress lives in each
query's checkpoint folder, so a stopped job resumes without losing or
repeating rows: the cleaned-transaction sink is Spark's exactly-once file
sink, and aggregated outputs are merged into keyed tables under the
stream's batch id, which a replayed batch rewrites identically.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.codes import CREDIT_TYPE
from ledgerline.functions.dates import packed_date, sql_packed_date
from ledgerline.plans.clean import clean_trans
from ledgerline.sources.schemas import RAW_SCHEMAS
from ledgerline.sources.tables import lake_for
from ledgerline.streaming.keyed import KeyedTable

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Counting the rows of a state costs a look-up before each write; nothing here reads that count.
ROW_COUNT_SETTING = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
SUM28 = T.DecimalType(28, 2)
# Every batch opens and commits all state partitions and sinks, so a stored table comes in few large ones.
STORED_BATCH_BYTES = 1 << 30
# Alerts keep one small row per overdrawn account, so a few state partitions hold them; each costs every batch time.
ALERT_STATE_PARTITIONS = 16

TURNOVER_SCHEMA = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("booking_date", T.DateType()),
    T.StructField("credits", SUM28),
    T.StructField("debits", SUM28),
    T.StructField("transactions", T.LongType()),
])
ALERT_SCHEMA = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("trans_id", T.LongType()),
    T.StructField("alert_date", T.DateType()),
    T.StructField("balance", T.DecimalType(18, 2)),
])


def _use_rocksdb_state(spark: SparkSession) -> None:
    if not spark.conf.get(STATE_STORE_SETTING, None) or "HDFSBacked" in spark.conf.get(STATE_STORE_SETTING):
        spark.conf.set(STATE_STORE_SETTING, ROCKSDB_STATE_STORE)
    if spark.conf.get(ROW_COUNT_SETTING, None) is None:
        spark.conf.set(ROW_COUNT_SETTING, "false")


def transaction_stream(spark: SparkSession, source: str, files_per_batch: int = 1,
                       bytes_per_batch: int | None = None) -> DataFrame:
    """Raw transactions arriving as Parquet files in ``source``, oldest file first.

    With ``bytes_per_batch`` a batch takes as many files as fit in it (one at least), however many they are.
    """
    limit = ("maxBytesPerTrigger", bytes_per_batch) if bytes_per_batch else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(RAW_SCHEMAS["trans"]).option(*limit).parquet(source)


def stored_transaction_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw ``trans`` table of a folder as a stream, be it one file or a folder of part files."""
    # As a pattern, the path may name a file; as a plain path, a stream takes folders only.
    return transaction_stream(spark, f"{data_dir.rstrip('/')}/trans.parque[t]", bytes_per_batch=STORED_BATCH_BYTES)


@contextmanager
def _shuffle_partitions(spark: SparkSession, count: int | None) -> Iterator[None]:
    """Let queries started inside have ``count`` shuffle and state partitions; None keeps the session's number."""
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(count or before))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _run(writer, available_now: bool, spark: SparkSession, state_partitions: int | None = None):
    with _shuffle_partitions(spark, state_partitions):  # a started query has a copy of the session's settings
        query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def stream_clean_transactions(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    """Append each distinct transaction, cleaned, once to the Parquet table ``target``."""
    _use_rocksdb_state(stream.sparkSession)
    cleaned = clean_trans(stream.dropDuplicates(["trans_id"]))
    writer = cleaned.writeStream.format("parquet").outputMode("append").option("path", target) \
        .option("checkpointLocation", checkpoint)
    return _run(writer, available_now, stream.sparkSession)


def daily_turnover_updates(stream: DataFrame) -> DataFrame:
    """Running daily credits, debits and counts per account, over distinct dated transactions."""
    credit = F.col("type") == CREDIT_TYPE
    dated = stream.dropDuplicates(["trans_id"]).withColumn("booking_date", packed_date("date")).where(
        F.col("booking_date").isNotNull()
    )
    return dated.groupBy("account_id", "booking_date").agg(
        F.coalesce(F.sum(F.when(credit, F.col("amount"))), F.lit(0)).cast(SUM28).alias("credits"),
        F.coalesce(F.sum(F.when(~F.coalesce(credit, F.lit(False)), F.col("amount"))), F.lit(0)).cast(SUM28)
        .alias("debits"),
        F.count(F.lit(1)).alias("transactions"),
    )


def overdraft_alert_updates(stream: DataFrame) -> DataFrame:
    """Per account, its earliest overdrawn transaction seen so far (date, then smallest trans_id)."""
    overdrawn = stream.withColumn("alert_date", packed_date("date")).where(
        F.col("alert_date").isNotNull() & (F.col("balance") < 0)
    )
    first = F.min(F.struct("alert_date", "trans_id", "balance")).alias("_first")
    return overdrawn.groupBy("account_id").agg(first).select(
        "account_id", "_first.trans_id", "_first.alert_date", "_first.balance"
    )


def stream_into_keyed_table(updates: DataFrame, table: KeyedTable, checkpoint: str, available_now: bool = True,
                            state_partitions: int | None = None):
    """Merge each micro-batch of updated rows into ``table`` under the batch id.

    ``state_partitions`` counts for a new ``checkpoint`` only; a resumed stream keeps the number it began with.
    """
    _use_rocksdb_state(updates.sparkSession)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, version=batch_id)

    writer = updates.writeStream.outputMode("update").foreachBatch(merge_batch) \
        .option("checkpointLocation", checkpoint)
    return _run(writer, available_now, updates.sparkSession, state_partitions)


def _stream_paths(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    lake = lake_for(spark, data_dir)
    return f"{lake.stream}/{name}", f"{lake.layer('_streams')}/{name}"


def run_stream_clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw trans table into the cleaned stream table and return that table."""
    target, checkpoint = _stream_paths(spark, data_dir, "clean_trans")
    stream = stored_transaction_stream(spark, data_dir)
    stream_clean_transactions(stream, target, checkpoint)
    return spark.read.parquet(target)


def run_stream_daily_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    target, checkpoint = _stream_paths(spark, data_dir, "daily_turnover")
    table = KeyedTable(spark, target, ["account_id", "booking_date"], TURNOVER_SCHEMA)
    stream = stored_transaction_stream(spark, data_dir)
    stream_into_keyed_table(daily_turnover_updates(stream), table, checkpoint)
    return table.read()


def run_stream_overdraft_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    target, checkpoint = _stream_paths(spark, data_dir, "overdraft_alerts")
    table = KeyedTable(spark, target, ["account_id"], ALERT_SCHEMA)
    stream = stored_transaction_stream(spark, data_dir)
    stream_into_keyed_table(overdraft_alert_updates(stream), table, checkpoint, state_partitions=ALERT_STATE_PARTITIONS)
    return table.read()


CLEAN_TRANS_SCHEMA = T.StructType([
    T.StructField("trans_id", T.LongType()), T.StructField("account_id", T.LongType()),
    T.StructField("date", T.DateType()), T.StructField("type", T.StringType()),
    T.StructField("operation", T.StringType()), T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("balance", T.DecimalType(18, 2)), T.StructField("k_symbol", T.StringType()),
    T.StructField("bank", T.StringType()), T.StructField("account", T.LongType()),
])


def cleaned_transaction_table(spark: SparkSession, path: str) -> KeyedTable:
    """The keyed cleaned-transaction table that batch merges maintain."""
    return KeyedTable(spark, path, ["trans_id"], CLEAN_TRANS_SCHEMA, copies=True)


def merge_transaction_batch(table: KeyedTable, batch: DataFrame, version: int | None = None) -> int:
    """Clean one batch of raw transactions and merge it into ``table`` by ``trans_id``.

    Repeated rows of a ``trans_id`` within the batch are identical and count once.
    """
    return table.merge(clean_trans(batch), version=version)


def _distinct_trans_sql() -> str:
    from ledgerline.plans.clean import CLEAN_TRANS_SQL
    return f"SELECT DISTINCT * FROM ({CLEAN_TRANS_SQL})"


STREAM_CLEAN_TRANSACTIONS_SQL = _distinct_trans_sql()

STREAM_DAILY_TURNOVER_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM trans), d AS (
  SELECT *, {sql_packed_date('date')} AS booking_date FROM t)
SELECT account_id, booking_date,
       CAST(coalesce(sum(amount) FILTER (WHERE type = 'PRIJEM'), 0) AS DECIMAL(28,2)) AS credits,
       CAST(coalesce(sum(amount) FILTER (WHERE coalesce(type = 'PRIJEM', false) = false), 0) AS DECIMAL(28,2)) AS debits,
       count(*) AS transactions
FROM d WHERE booking_date IS NOT NULL GROUP BY account_id, booking_date
"""

STREAM_OVERDRAFT_ALERTS_SQL = f"""
WITH d AS (
  SELECT *, {sql_packed_date('date')} AS alert_date FROM trans)
SELECT account_id, arg_min(trans_id, (alert_date, trans_id)) AS trans_id, min(alert_date) AS alert_date,
       arg_min(balance, (alert_date, trans_id)) AS balance
FROM d WHERE alert_date IS NOT NULL AND balance < 0 GROUP BY account_id
"""
