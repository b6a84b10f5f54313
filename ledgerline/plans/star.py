"""Star schema: five dimensions and three facts over the cleaned layer.

Natural keys are kept; there are no surrogate keys or history rows.  Only
``dim_customers`` (a join) and ``dim_dates`` / ``fact_transactions``
(de-duplication) exchange data; the rest are narrow projections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.codes import (
    FREQUENCY_LABELS,
    LOAN_STATUS_LABELS,
    ORDER_PURPOSE_LABELS,
    TRANS_OPERATION_LABELS,
    TRANS_PURPOSE_LABELS,
    TRANS_TYPE_LABELS,
    sql_translate,
)
from ledgerline.functions.dates import sql_birth_date, sql_gender, sql_packed_date
from ledgerline.operators.dedup import distinct_transactions
from ledgerline.plans import clean
from ledgerline.sources.tables import lake_for, read_table, write_table

DISTRICT_RENAMES = {
    "A1": "district_id",
    "A2": "district_name",
    "A3": "region",
    "A4": "population",
    "A10": "urban_ratio",
}


def dim_customers(client: DataFrame, disp: DataFrame) -> DataFrame:
    """One row per cleaned client and holder link; a client without links keeps a null account."""
    links = disp.select("client_id", "account_id")
    return client.join(links, "client_id", "left").select(
        "client_id", "account_id", "gender", "birth_number", "district_id"
    )


def dim_districts(district: DataFrame) -> DataFrame:
    """The district table with readable names for its main columns."""
    return district.withColumnsRenamed(DISTRICT_RENAMES)


def dim_accounts(account: DataFrame) -> DataFrame:
    return account.select(
        "account_id", "district_id", "frequency", F.col("date").alias("account_created_date")
    )


def dim_cards(card: DataFrame) -> DataFrame:
    return card.withColumnsRenamed({"type": "card_type", "issued": "issued_date"})


def dim_dates(trans: DataFrame, loan: DataFrame, account: DataFrame) -> DataFrame:
    """Observed dates of transactions, loans and account openings, with calendar parts."""
    dates = (
        trans.select("date")
        .unionByName(loan.select("date"))
        .unionByName(account.select("date"))
        .dropna()
        .distinct()
    )
    return dates.select(
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.quarter("date").alias("quarter"),
        F.dayofmonth("date").alias("day"),
    )


def fact_transactions(trans: DataFrame) -> DataFrame:
    """One row per distinct transaction, decoded and translated."""
    columns = ("account_id", "date", "type", "operation", "amount", "balance", "k_symbol")
    return distinct_transactions(trans, *columns).select(
        "trans_id",
        "account_id",
        F.col("date").alias("transaction_date"),
        F.col("type").alias("transaction_type"),
        "operation",
        "amount",
        "balance",
        "k_symbol",
    )


def fact_loans(loan: DataFrame) -> DataFrame:
    return loan.select(
        "loan_id",
        "account_id",
        F.col("date").alias("loan_date"),
        F.col("amount").alias("loan_amount"),
        "duration",
        F.col("payments").alias("monthly_payment"),
        "status",
    )


def fact_orders(order: DataFrame) -> DataFrame:
    return order.withColumnRenamed("amount", "order_amount")


STAR_TABLES = (
    "dim_customers", "dim_districts", "dim_accounts", "dim_cards", "dim_dates",
    "fact_transactions", "fact_loans", "fact_orders",
)


def build_star(cleaned: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All eight star tables from the eight cleaned tables."""
    c = cleaned
    return {
        "dim_customers": dim_customers(c["client"], c["disp"]),
        "dim_districts": dim_districts(c["district"]),
        "dim_accounts": dim_accounts(c["account"]),
        "dim_cards": dim_cards(c["card"]),
        "dim_dates": dim_dates(c["trans"], c["loan"], c["account"]),
        "fact_transactions": fact_transactions(c["trans"]),
        "fact_loans": fact_loans(c["loan"]),
        "fact_orders": fact_orders(c["standing_order"]),
    }


def write_star_schema(spark: SparkSession, clean_dir: str, mart_dir: str) -> DataFrame:
    """Read the eight cleaned tables, write the star tables, return their row counts.

    Every cleaned table is required; a missing one fails before any write.
    """
    cleaned = {name: read_table(spark, clean_dir, name) for name in clean.CLEAN_ORDER}
    star = build_star(cleaned)
    counts = []
    for name in STAR_TABLES:
        write_table(star[name], mart_dir, name)
        counts.append((name, read_table(spark, mart_dir, name).count()))
    return spark.createDataFrame(counts, "table_name string, row_count long")


def run_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw tables into the lake, then build the star schema from that layer."""
    lake = lake_for(spark, data_dir)
    clean.write_clean_layer(spark, data_dir, lake.clean)
    return write_star_schema(spark, lake.clean, lake.mart)


def _cleaned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return clean.CLEANERS[name](read_table(spark, data_dir, name))


def run_dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return dim_customers(_cleaned(spark, data_dir, "client"), _cleaned(spark, data_dir, "disp"))


def run_dim_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return dim_districts(_cleaned(spark, data_dir, "district"))


def run_dim_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return dim_accounts(_cleaned(spark, data_dir, "account"))


def run_dim_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return dim_cards(_cleaned(spark, data_dir, "card"))


def run_dim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return dim_dates(
        _cleaned(spark, data_dir, "trans"),
        _cleaned(spark, data_dir, "loan"),
        _cleaned(spark, data_dir, "account"),
    )


def run_fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_transactions(_cleaned(spark, data_dir, "trans"))


def run_fact_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_loans(_cleaned(spark, data_dir, "loan"))


def run_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_orders(_cleaned(spark, data_dir, "standing_order"))


def export_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write comma-separated text with a header, every field quoted, CRLF line ends.

    The reporting tool takes a single file, so by default the export is
    coalesced into one writer; that suits dimensions, not facts.  With
    ``single_file=False`` every partition writes its own part, each with the
    header, for readers that take a folder of files.
    """
    writer = (df.coalesce(1) if single_file else df).write.mode("overwrite")
    (writer
     .option("header", True).option("quoteAll", True).option("escape", '"').option("lineSep", "\r\n")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("encoding", "UTF-8").option("dateFormat", "yyyy-MM-dd")
     .csv(path))


def read_exported_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an exported file back with every field as text."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.read.option("header", True).option("escape", '"').schema(schema).csv(path)


def export_dimensions(spark: SparkSession, data_dir: str, export_dir: str) -> DataFrame:
    """Export the card and district dimensions; return the card file read back as text."""
    cards = run_dim_cards(spark, data_dir)
    districts = run_dim_districts(spark, data_dir)
    card_path = f"{export_dir.rstrip('/')}/dim_cards.csv"
    export_csv(cards, card_path)
    export_csv(districts, f"{export_dir.rstrip('/')}/dim_districts.csv")
    return read_exported_csv(spark, card_path, cards.columns)


def run_export_dimension_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_dimensions(spark, data_dir, lake_for(spark, data_dir).export)


DIM_CUSTOMERS_SQL = f"""
SELECT c.client_id, d.account_id, {sql_gender('c.birth_number')} AS gender,
       {sql_birth_date('c.birth_number')} AS birth_number, c.district_id
FROM client c LEFT JOIN disp d ON c.client_id = d.client_id
"""

DIM_DISTRICTS_SQL = """
SELECT A1 AS district_id, A2 AS district_name, A3 AS region, A4 AS population,
       A5, A6, A7, A8, A9, A10 AS urban_ratio, A11, A12, A13, A14, A15, A16
FROM district
"""

DIM_ACCOUNTS_SQL = f"""
SELECT account_id, district_id, {sql_translate('frequency', FREQUENCY_LABELS)} AS frequency,
       {sql_packed_date('date')} AS account_created_date
FROM account
"""

DIM_CARDS_SQL = f"""
SELECT card_id, disp_id, type AS card_type, {sql_packed_date('issued')} AS issued_date FROM card
"""

DIM_DATES_SQL = f"""
SELECT DISTINCT d AS date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(day(d) AS INTEGER) AS day
FROM (
  SELECT {sql_packed_date('date')} AS d FROM trans
  UNION ALL SELECT {sql_packed_date('date')} FROM loan
  UNION ALL SELECT {sql_packed_date('date')} FROM account
) WHERE d IS NOT NULL
"""

FACT_TRANSACTIONS_SQL = f"""
SELECT DISTINCT trans_id, account_id, {sql_packed_date('date')} AS transaction_date,
       {sql_translate('type', TRANS_TYPE_LABELS)} AS transaction_type,
       {sql_translate('operation', TRANS_OPERATION_LABELS)} AS operation,
       amount, balance,
       {sql_translate('k_symbol', TRANS_PURPOSE_LABELS)} AS k_symbol
FROM trans
"""

FACT_LOANS_SQL = f"""
SELECT loan_id, account_id, {sql_packed_date('date')} AS loan_date, amount AS loan_amount, duration,
       payments AS monthly_payment, {sql_translate('status', LOAN_STATUS_LABELS)} AS status
FROM loan
"""

FACT_ORDERS_SQL = f"""
SELECT order_id, account_id, bank_to, account_to, amount AS order_amount,
       {sql_translate('k_symbol', ORDER_PURPOSE_LABELS)} AS k_symbol
FROM standing_order
"""

EXPORT_DIMENSION_CSV_SQL = f"""
SELECT CAST(card_id AS VARCHAR) AS card_id, CAST(disp_id AS VARCHAR) AS disp_id, type AS card_type,
       CAST({sql_packed_date('issued')} AS VARCHAR) AS issued_date
FROM card
"""

# Row counts of the star tables written from the cleaned layer.
STAR_SCHEMA_SQL = f"""
SELECT 'dim_customers' AS table_name, count(*) AS row_count FROM client c LEFT JOIN disp d ON c.client_id = d.client_id
UNION ALL SELECT 'dim_districts', count(*) FROM district
UNION ALL SELECT 'dim_accounts', count(*) FROM account
UNION ALL SELECT 'dim_cards', count(*) FROM card
UNION ALL SELECT 'dim_dates', count(*) FROM ({DIM_DATES_SQL})
UNION ALL SELECT 'fact_transactions', count(DISTINCT trans_id) FROM trans
UNION ALL SELECT 'fact_loans', count(*) FROM loan
UNION ALL SELECT 'fact_orders', count(*) FROM standing_order
"""
