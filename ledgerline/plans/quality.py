"""Data-quality jobs over the raw tables: key constraints, repeated keys,
orphans, undecodable dates, untranslated codes and column profiles.

Each job checks every table and every constraint and reports all findings;
a failure never stops the checks that follow it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.codes import CODE_DICTIONARIES
from ledgerline.functions.dates import birth_date, packed_date, packed_text_date, sql_birth_date, sql_packed_date
from ledgerline.operators.integrity import (
    foreign_key_violation_count,
    orphan_values,
    primary_key_violation_count,
    repeated_keys,
)
from ledgerline.sources.schemas import (
    BIRTH_NUMBER_COLUMNS,
    FOREIGN_KEYS,
    PACKED_DATE_COLUMNS,
    PRIMARY_KEYS,
    RAW_TABLES,
)
from ledgerline.sources.tables import lake_for, read_table, write_table


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _raw(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in RAW_TABLES}


def constraint_report(tables: dict[str, DataFrame]) -> DataFrame:
    """All sixteen key constraints: violations and whether each passed.

    A foreign key passes only when it has no violation and its parent's
    primary key passed too; a failed parent does not change the child's count.
    """
    pk_rows = [
        primary_key_violation_count(tables[pk.table], pk.column).select(
            F.lit(pk.name).alias("constraint_name"), F.lit(pk.table).alias("table_name"),
            F.lit("primary").alias("kind"), "violations", F.lit(None).cast("string").alias("parent_key"),
        )
        for pk in PRIMARY_KEYS
    ]
    fk_rows = [
        foreign_key_violation_count(tables[fk.table], fk.column, tables[fk.parent], fk.parent_column).select(
            F.lit(fk.name).alias("constraint_name"), F.lit(fk.table).alias("table_name"),
            F.lit("foreign").alias("kind"), "violations", F.lit(fk.parent_key).alias("parent_key"),
        )
        for fk in FOREIGN_KEYS
    ]
    report = _union(pk_rows + fk_rows)
    parents = report.where(F.col("kind") == "primary").select(
        F.col("constraint_name").alias("parent_key"),
        (F.col("violations") == 0).alias("parent_passed"),
    )
    return (
        report.join(F.broadcast(parents), "parent_key", "left")
        .select(
            "constraint_name", "table_name", "kind", "violations",
            ((F.col("violations") == 0) & F.coalesce(F.col("parent_passed"), F.lit(True))).alias("passed"),
        )
    )


def primary_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([
        repeated_keys(tables[pk.table], pk.column).select(
            F.lit(pk.table).alias("table_name"), F.col("key_value").cast("long").alias("key_value"),
            "occurrences", "identical_rows",
        )
        for pk in PRIMARY_KEYS
    ])


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([
        orphan_values(tables[fk.table], fk.column, tables[fk.parent], fk.parent_column).select(
            F.lit(fk.name).alias("constraint_name"), F.col("child_value").cast("long").alias("child_value"),
            "child_rows",
        )
        for fk in FOREIGN_KEYS
    ])


def bad_dates(tables: dict[str, DataFrame]) -> DataFrame:
    """Every raw row whose packed date or birth number does not decode to a calendar day."""
    def decoder(table: str, column: str):
        is_text = isinstance(tables[table].schema[column].dataType, T.StringType)
        return packed_text_date if is_text else packed_date

    checks = [(t, k, c, decoder(t, c)) for t, k, c in PACKED_DATE_COLUMNS]
    checks += [(t, k, c, birth_date) for t, k, c in BIRTH_NUMBER_COLUMNS]
    return _union([
        tables[table].where(F.col(column).isNotNull() & decode(column).isNull()).select(
            F.lit(table).alias("table_name"), F.col(key).cast("long").alias("row_key"),
            F.lit(column).alias("column_name"), F.col(column).cast("string").alias("raw_value"),
        )
        for table, key, column, decode in checks
    ])


def unmapped_codes(tables: dict[str, DataFrame]) -> DataFrame:
    """Coded values no cleaning dictionary translates, with their raw row counts."""
    return _union([
        tables[table].where(F.col(column).isNotNull() & ~F.col(column).isin(*mapping))
        .groupBy(F.col(column).alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "raw_value", "rows")
        for (table, column), mapping in CODE_DICTIONARIES.items()
    ])


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, nulls and distinct non-null values of every column of every table."""
    frames = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for c in df.columns:
            aggs += [F.count(F.col(c)).alias(f"n_{c}"), F.count_distinct(F.col(c)).alias(f"d_{c}")]
        stats = df.agg(*aggs)
        cols = [
            F.struct(F.lit(c).alias("column_name"),
                     (F.col("_rows") - F.col(f"n_{c}")).alias("null_count"),
                     F.col(f"d_{c}").cast("long").alias("distinct_count"))
            for c in df.columns
        ]
        frames.append(
            stats.select(F.col("_rows").alias("row_count"), F.explode(F.array(*cols)).alias("c"))
            .select(F.lit(name).alias("table_name"), "c.column_name", "row_count",
                    "c.null_count", "c.distinct_count")
        )
    return _union(frames)


def run_raw_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return constraint_report(_raw(spark, data_dir))


def run_primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return primary_key_violations(_raw(spark, data_dir))


def run_orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphan_references(_raw(spark, data_dir))


def run_quarantine_bad_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rows with undecodable dates to the quarantine table and return it."""
    folder = lake_for(spark, data_dir).quarantine
    write_table(bad_dates(_raw(spark, data_dir)), folder, "bad_dates")
    return read_table(spark, folder, "bad_dates")


def run_unmapped_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return unmapped_codes(_raw(spark, data_dir))


def run_raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_profile(_raw(spark, data_dir))


def _sql_pk_violations(table: str, key: str) -> str:
    return f"SELECT '{table}_pkey' AS c, '{table}' AS t, 'primary' AS kind, count(*) - count(DISTINCT {key}) AS v, NULL AS parent FROM {table}"


def _sql_fk_violations(name, table, column, parent, parent_column) -> str:
    return (
        f"SELECT '{name}' AS c, '{table}' AS t, 'foreign' AS kind, count(*) AS v, '{parent}_pkey' AS parent "
        f"FROM {table} x WHERE x.{column} IS NOT NULL AND NOT EXISTS "
        f"(SELECT 1 FROM {parent} p WHERE p.{parent_column} = x.{column})"
    )


_PARTS = [_sql_pk_violations(pk.table, pk.column) for pk in PRIMARY_KEYS] + [
    _sql_fk_violations(fk.name, fk.table, fk.column, fk.parent, fk.parent_column) for fk in FOREIGN_KEYS
]

RAW_CONSTRAINT_REPORT_SQL = (
    "WITH r AS (" + " UNION ALL ".join(_PARTS) + ") "
    "SELECT r.c AS constraint_name, r.t AS table_name, r.kind, CAST(r.v AS BIGINT) AS violations, "
    "(r.v = 0 AND coalesce(p.v = 0, true)) AS passed FROM r LEFT JOIN r p ON p.c = r.parent"
)

PRIMARY_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{pk.table}' AS table_name, CAST({pk.column} AS BIGINT) AS key_value, count(*) AS occurrences, "
    f"count(DISTINCT {pk.table}) = 1 AS identical_rows FROM {pk.table} GROUP BY {pk.column} "
    f"HAVING {pk.column} IS NULL OR count(*) > 1"
    for pk in PRIMARY_KEYS
)

ORPHAN_REFERENCES_SQL = " UNION ALL ".join(
    f"SELECT '{fk.name}' AS constraint_name, CAST(x.{fk.column} AS BIGINT) AS child_value, count(*) AS child_rows "
    f"FROM {fk.table} x WHERE x.{fk.column} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {fk.parent} p WHERE p.{fk.parent_column} = x.{fk.column}) GROUP BY x.{fk.column}"
    for fk in FOREIGN_KEYS
)

QUARANTINE_BAD_DATES_SQL = " UNION ALL ".join(
    [f"SELECT '{t}' AS table_name, CAST({k} AS BIGINT) AS row_key, '{c}' AS column_name, "
     f"CAST({c} AS VARCHAR) AS raw_value FROM {t} WHERE {c} IS NOT NULL AND {sql_packed_date(c)} IS NULL"
     for t, k, c in PACKED_DATE_COLUMNS]
    + [f"SELECT '{t}', CAST({k} AS BIGINT), '{c}', CAST({c} AS VARCHAR) FROM {t} "
       f"WHERE {c} IS NOT NULL AND {sql_birth_date(c)} IS NULL"
       for t, k, c in BIRTH_NUMBER_COLUMNS]
)

UNMAPPED_CODE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS raw_value, count(*) AS rows FROM {t} "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN ({', '.join(repr(k) for k in m)}) GROUP BY {c}"
    for (t, c), m in CODE_DICTIONARIES.items()
)


def _sql_profile(table: str, columns: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
        f"count(*) - count({c}) AS null_count, count(DISTINCT {c}) AS distinct_count FROM {table}"
        for c in columns
    )


def raw_column_profile_sql() -> str:
    from ledgerline.sources.schemas import RAW_SCHEMAS
    return " UNION ALL ".join(_sql_profile(t, RAW_SCHEMAS[t].fieldNames()) for t in RAW_TABLES)


RAW_COLUMN_PROFILE_SQL = raw_column_profile_sql()
