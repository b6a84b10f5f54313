"""Cleaning: decode packed dates and birth numbers, translate Czech codes.

Each cleaner keeps every row and every column in place, so it is a single
narrow projection with no shuffle.  ``clean_layer`` writes all eight cleaned
tables; only a raw ``trans`` table that does not exist is tolerated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.functions.codes import (
    FREQUENCY_LABELS,
    LOAN_STATUS_LABELS,
    ORDER_PURPOSE_LABELS,
    TRANS_OPERATION_LABELS,
    TRANS_PURPOSE_LABELS,
    TRANS_TYPE_LABELS,
    sql_translate,
    translate,
)
from ledgerline.functions.dates import (
    birth_date,
    gender,
    packed_date,
    packed_text_date,
    sql_birth_date,
    sql_gender,
    sql_packed_date,
)
from ledgerline.sources.tables import lake_for, read_optional_table, read_table, write_table


def clean_account(account: DataFrame) -> DataFrame:
    """Translate the statement frequency and decode the opening date."""
    return account.withColumns({
        "frequency": translate("frequency", FREQUENCY_LABELS),
        "date": packed_date("date"),
    })


def clean_card(card: DataFrame) -> DataFrame:
    """Decode the issue date, dropping its time part."""
    return card.withColumn("issued", packed_text_date("issued"))


def clean_client(client: DataFrame) -> DataFrame:
    """Derive gender from the birth number, then replace it by the birth date."""
    return client.withColumns({
        "birth_number": birth_date("birth_number"),
        "gender": gender("birth_number"),
    })


def clean_loan(loan: DataFrame) -> DataFrame:
    """Decode the grant date and translate the status."""
    return loan.withColumns({
        "date": packed_date("date"),
        "status": translate("status", LOAN_STATUS_LABELS),
    })


def clean_standing_order(order: DataFrame) -> DataFrame:
    """Translate the payment purpose."""
    return order.withColumn("k_symbol", translate("k_symbol", ORDER_PURPOSE_LABELS))


def clean_trans(trans: DataFrame) -> DataFrame:
    """Decode the booking date and translate type, operation and purpose."""
    return trans.withColumns({
        "date": packed_date("date"),
        "type": translate("type", TRANS_TYPE_LABELS),
        "operation": translate("operation", TRANS_OPERATION_LABELS),
        "k_symbol": translate("k_symbol", TRANS_PURPOSE_LABELS),
    })


CLEANERS = {
    "account": clean_account,
    "card": clean_card,
    "client": clean_client,
    "loan": clean_loan,
    "standing_order": clean_standing_order,
    "trans": clean_trans,
    "disp": lambda df: df,
    "district": lambda df: df,
}


def run_clean_account(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_account(read_table(spark, data_dir, "account"))


def run_clean_card(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_card(read_table(spark, data_dir, "card"))


def run_clean_client(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_client(read_table(spark, data_dir, "client"))


def run_clean_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_loan(read_table(spark, data_dir, "loan"))


def run_clean_standing_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_standing_order(read_table(spark, data_dir, "standing_order"))


def run_clean_trans(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_trans(read_table(spark, data_dir, "trans"))


CLEAN_ORDER = ("district", "account", "client", "disp", "card", "loan", "standing_order", "trans")


def write_clean_layer(spark: SparkSession, raw_dir: str, clean_dir: str) -> DataFrame:
    """Clean the raw tables in ``raw_dir`` and write them to ``clean_dir``.

    Returns one row per table written with its stored row count.  The raw
    ``trans`` table alone may be absent: then its cleaned table is neither
    built nor written.  Any other read failure fails the run before anything
    is written.
    """
    sources = {}
    for name in CLEAN_ORDER:
        if name == "trans":
            df = read_optional_table(spark, raw_dir, name)
            if df is None:
                continue
        else:
            df = read_table(spark, raw_dir, name)
        sources[name] = df
    counts = []
    for name, df in sources.items():
        write_table(CLEANERS[name](df), clean_dir, name)
        counts.append((name, read_table(spark, clean_dir, name).count()))
    return spark.createDataFrame(counts, "table_name string, row_count long")


def run_clean_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned layer of the lake from the raw tables in ``data_dir``."""
    return write_clean_layer(spark, data_dir, lake_for(spark, data_dir).clean)


CLEAN_ACCOUNT_SQL = f"""
SELECT account_id, district_id,
       {sql_translate('frequency', FREQUENCY_LABELS)} AS frequency,
       {sql_packed_date('date')} AS date
FROM account
"""

CLEAN_CARD_SQL = f"""
SELECT card_id, disp_id, type, {sql_packed_date('issued')} AS issued FROM card
"""

CLEAN_CLIENT_SQL = f"""
SELECT client_id, {sql_birth_date('birth_number')} AS birth_number, district_id,
       {sql_gender('birth_number')} AS gender
FROM client
"""

CLEAN_LOAN_SQL = f"""
SELECT loan_id, account_id, {sql_packed_date('date')} AS date, amount, duration, payments,
       {sql_translate('status', LOAN_STATUS_LABELS)} AS status
FROM loan
"""

CLEAN_STANDING_ORDER_SQL = f"""
SELECT order_id, account_id, bank_to, account_to, amount,
       {sql_translate('k_symbol', ORDER_PURPOSE_LABELS)} AS k_symbol
FROM standing_order
"""

CLEAN_TRANS_SQL = f"""
SELECT trans_id, account_id, {sql_packed_date('date')} AS date,
       {sql_translate('type', TRANS_TYPE_LABELS)} AS type,
       {sql_translate('operation', TRANS_OPERATION_LABELS)} AS operation,
       amount, balance,
       {sql_translate('k_symbol', TRANS_PURPOSE_LABELS)} AS k_symbol,
       bank, account
FROM trans
"""

# Every cleaned table keeps its raw table's rows.
CLEAN_LAYER_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in CLEAN_ORDER
)
