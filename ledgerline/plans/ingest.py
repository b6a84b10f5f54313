"""Ingest of the bank's delimited files, and the full refresh of every layer.

The raw files are ';'-separated with a header, CRLF line ends, double-quoted
text and empty fields for nulls.  Each column gets its declared type by its
header name, so files may carry columns in any order; columns the schema does
not know are kept as text.  Only empty fields become null: text such as
``' '`` or ``'NA'`` is kept exactly, unless ``null_marks`` names it.  The bank's
own files (``SOURCE_FILES``) use such marks, quoted or not.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import clean, quality, star
from ledgerline.plans.features import loan_risk_features
from ledgerline.sources.schemas import RAW_SCHEMAS, RAW_TABLES
from ledgerline.sources.tables import Lake, lake_for, read_table, write_table


# A value no field holds, so only fields the parser sees as empty become null.
NULL_MARKER = "\u0000"

# Texts that spreadsheets and data tools write for a missing value.
MISSING_MARKS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL",
    "NaN", "None", "n/a", "nan", "null",
)
# The bank's own files that are not named after their table.
SOURCE_FILES = {"standing_order": "order"}


def read_delimited(spark: SparkSession, path: str, table: str, null_marks: tuple[str, ...] = ()) -> DataFrame:
    """Read one raw file with declared types applied by header name; fields equal to a null mark are null."""
    text = (
        spark.read.option("header", True).option("sep", ";").option("quote", '"').option("escape", '"')
        .option("inferSchema", False).option("ignoreLeadingWhiteSpace", False)
        # Only an empty, unquoted field is null; a quoted "" stays empty text.
        .option("nullValue", NULL_MARKER).option("emptyValue", "")
        .option("ignoreTrailingWhiteSpace", False).option("mode", "FAILFAST")
        .csv(path)
    )
    if null_marks:
        text = text.select(*(F.when(~F.col(f"`{c}`").isin(*null_marks), F.col(f"`{c}`")).alias(c) for c in text.columns))
    declared = {f.name: f.dataType for f in RAW_SCHEMAS[table].fields}
    known = [F.col(f"`{c}`").cast(declared[c]).alias(c) for c in declared if c in text.columns]
    extra = [F.col(f"`{c}`") for c in text.columns if c not in declared]
    return text.select(*known, *extra)


def ingest_raw(spark: SparkSession, source_dir: str, raw_dir: str,
               tables: tuple[str, ...] = RAW_TABLES, suffix: str = ".csv",
               file_names: dict[str, str] | None = None, null_marks: tuple[str, ...] = ()) -> DataFrame:
    """Read every listed file ``<source_dir>/<table><suffix>`` and store it as a raw table.

    ``file_names`` gives the names, without suffix, of files not named after their table:
    ``SOURCE_FILES`` for the bank's own set.

    All files are opened before anything is stored, so a missing file fails
    the run with no table replaced.  Returns the stored row count per table.
    """
    frames = {
        t: read_delimited(spark, f"{source_dir.rstrip('/')}/{(file_names or {}).get(t, t)}{suffix}", t, null_marks) for t in tables
    }
    counts = []
    for name, df in frames.items():
        write_table(df, raw_dir, name)
        counts.append((name, read_table(spark, raw_dir, name).count()))
    return spark.createDataFrame(counts, "table_name string, row_count long")


def ingest_source_files(spark: SparkSession, source_dir: str, raw_dir: str) -> DataFrame:
    """Store the bank's original files as raw tables, and report rows and nulls of every stored column."""
    ingest_raw(spark, source_dir, raw_dir, file_names=SOURCE_FILES, null_marks=MISSING_MARKS)
    reports = []
    for name in RAW_TABLES:
        stored = read_table(spark, raw_dir, name)
        counts = stored.agg(F.count(F.lit(1)).alias("row_count"), *(F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in stored.columns))
        reports.append(counts.unpivot(["row_count"], [F.col(f"`{c}`") for c in stored.columns], "column_name", "null_count").select(
            F.lit(name).alias("table_name"), "column_name", "row_count", "null_count"
        ))
    return reduce(DataFrame.union, reports)


def copy_raw_tables(spark: SparkSession, source_dir: str, raw_dir: str) -> DataFrame:
    """Store raw tables already delivered as Parquet into the lake's raw layer."""
    frames = {t: read_table(spark, source_dir, t) for t in RAW_TABLES}
    counts = []
    for name, df in frames.items():
        write_table(df, raw_dir, name)
        counts.append((name, read_table(spark, raw_dir, name).count()))
    return spark.createDataFrame(counts, "table_name string, row_count long")


def full_refresh(spark: SparkSession, source_dir: str, lake: Lake, source_format: str = "parquet") -> DataFrame:
    """Ingest, key checks, cleaning, star schema and feature table, in that order.

    Every step replaces its own outputs from the layer before it, so a run
    stopped at any point is completed by simply running it again.  Returns
    one row per table written: step, table_name, row_count.
    """
    if source_format == "csv":
        ingested = ingest_raw(spark, source_dir, lake.raw)
    else:
        ingested = copy_raw_tables(spark, source_dir, lake.raw)
    steps = [ingested.withColumn("step", F.lit("ingest"))]

    raw = {t: read_table(spark, lake.raw, t) for t in RAW_TABLES}
    write_table(quality.constraint_report(raw), lake.quarantine, "constraint_report")
    write_table(quality.bad_dates(raw), lake.quarantine, "bad_dates")
    steps.append(spark.createDataFrame(
        [(n, read_table(spark, lake.quarantine, n).count()) for n in ("constraint_report", "bad_dates")],
        "table_name string, row_count long").withColumn("step", F.lit("key_checks")))

    steps.append(clean.write_clean_layer(spark, lake.raw, lake.clean).withColumn("step", F.lit("clean")))
    steps.append(star.write_star_schema(spark, lake.clean, lake.mart).withColumn("step", F.lit("star_schema")))

    feats = loan_risk_features(*[read_table(spark, lake.raw, n) for n in ("loan", "trans", "disp", "card", "client")])
    write_table(feats, lake.clean, "loan_risk_features")
    steps.append(spark.createDataFrame(
        [("loan_risk_features", read_table(spark, lake.clean, "loan_risk_features").count())],
        "table_name string, row_count long").withColumn("step", F.lit("features")))

    out = steps[0]
    for s in steps[1:]:
        out = out.unionByName(s)
    return out.select("step", "table_name", "row_count")


def run_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh every layer of the lake from the raw tables in ``data_dir``."""
    return full_refresh(spark, data_dir, lake_for(spark, data_dir))
