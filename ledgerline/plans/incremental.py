"""Bring the star schema and the loan-risk features up to date with each delivery of bank data.

A full refresh rebuilds every table. Here a delivery changes only what depends on it:

- Tables with one row per received row (accounts, cards, districts, loans, orders) and those of
  distinct values (transactions, dates) are stored per delivery, so new rows are added next to
  the old ones. A value that another delivery brought is left out.
- Customers depend on clients and holder links, and features on loans, transactions, links and
  clients, any of which may come late. These tables are stored in buckets of their key. The keys
  that a delivery touches name the buckets, and only those are built again, from all rows
  received for them. Received transactions lie in the same buckets, so no others are read.

No table is built from its own earlier state. A delivery that stopped half way, or is applied
again, therefore ends the same.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.plans import star
from ledgerline.plans.clean import CLEANERS
from ledgerline.plans.features import FEATURE_COLUMNS, loan_risk_features, loan_risk_rows
from ledgerline.sources.schemas import RAW_SCHEMAS, RAW_TABLES
from ledgerline.sources.tables import is_missing_path_error, table_path

# The summed column of each table that has one, to compare a refresh with its source.
CONTROL_COLUMNS = {
    "dim_customers": None, "dim_districts": None, "dim_accounts": None, "dim_cards": None, "dim_dates": None,
    "fact_transactions": "amount", "fact_loans": "loan_amount", "fact_orders": "order_amount", "loan_risk_features": "transaction_count",
}
# Distinct values, with the column that tells them apart.
DISTINCT_KEYS = {"fact_transactions": "trans_id", "dim_dates": "date"}


@cache
def _built_schemas(spark: SparkSession) -> dict[str, T.StructType]:
    raw = {t: spark.createDataFrame([], schema) for t, schema in RAW_SCHEMAS.items()}
    built = star.build_star({t: CLEANERS[t](rows) for t, rows in raw.items()})
    built["loan_risk_features"] = loan_risk_features(*(raw[t] for t in ("loan", "trans", "disp", "card", "client")))
    return {name: rows.schema for name, rows in built.items()}


@dataclass(frozen=True)
class RefreshedMart:
    """The nine tables under ``root``, and the rows they were built from.

    ``buckets`` should give each bucket of transactions a few gigabytes; it stays the same for good.
    """

    spark: SparkSession
    root: str
    buckets: int = 16

    def _bucket(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def _write(self, rows: DataFrame, layer: str, name: str, *parts: str) -> None:
        """Replace the partitions that ``rows`` fall in, and no others."""
        if parts == ("bucket",):
            rows = rows.repartition("bucket")
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(table_path(f"{self.root}/{layer}", name))

    def _read(self, layer: str, name: str) -> DataFrame:
        """A stored table with its partition columns; without rows until a delivery brings some."""
        columns = RAW_SCHEMAS[name] if layer == "received" else _built_schemas(self.spark)[name]
        kept_by = ["delivery"] if name != "trans" else ["bucket", "delivery"]
        if name in ("dim_customers", "loan_risk_features"):
            kept_by = ["bucket"]
        schema = T.StructType([*columns, *(T.StructField(c, T.IntegerType()) for c in kept_by)])
        try:
            return self.spark.read.schema(schema).parquet(table_path(f"{self.root}/{layer}", name))
        except AnalysisException as err:
            if is_missing_path_error(err):
                return self.spark.createDataFrame([], schema)
            raise

    def table(self, name: str) -> DataFrame:
        """A table as it stands, without the columns it is stored by."""
        return self._read("mart", name).drop("delivery", "bucket")

    def received(self, name: str) -> DataFrame:
        """All rows received of a raw table, with their ``delivery``."""
        return self._read("received", name)

    def _receive(self, number: int, name: str, rows: DataFrame) -> None:
        kept = rows.select(*RAW_SCHEMAS[name].fieldNames(), F.lit(number).alias("delivery"))
        if name == "trans":
            # Each task writes its rows to their buckets, so that a delivery isn't shuffled to be stored.
            self._write(kept.withColumn("bucket", self._bucket("account_id")), "received", name, "bucket", "delivery")
        else:
            self._write(kept, "received", name, "delivery")

    def _touched(self, *keys: DataFrame) -> list[int]:
        """Buckets of the keys, each a frame of one column."""
        buckets = [k.select(self._bucket(k.columns[0]).alias("bucket")) for k in keys]
        return [r.bucket for r in reduce(DataFrame.union, buckets).distinct().collect()]  # ``buckets`` rows at most

    def _add_rows(self, number: int, rows: dict[str, DataFrame]) -> None:
        built = star.build_star({t: CLEANERS[t](rows[t]) for t in RAW_TABLES})
        for name in star.STAR_TABLES:
            new = built[name]
            if name == "dim_customers":
                continue
            if name in DISTINCT_KEYS:
                key = DISTINCT_KEYS[name]
                bounds = new.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
                # Ids and dates rise from delivery to delivery: files outside the range are skipped.
                known = self._read("mart", name).where((F.col("delivery") != number) & F.col(key).between(bounds.lo, bounds.hi))
                new = new.join(known.select(key), key, "left_anti").select(new.columns)
            self._write(new.withColumn("delivery", F.lit(number)), "mart", name, "delivery")

    def _rebuild_customers(self, rows: dict[str, DataFrame]) -> None:
        touched = self._touched(rows["client"].select("client_id"), rows["disp"].select("client_id"))
        client, disp = (CLEANERS[t](self.received(t).where(self._bucket("client_id").isin(touched)).drop("delivery")) for t in ("client", "disp"))
        self._write(star.dim_customers(client, disp).withColumn("bucket", self._bucket("client_id")), "mart", "dim_customers", "bucket")

    def _rebuild_features(self, rows: dict[str, DataFrame]) -> None:
        links = self.received("disp")
        touched = self._touched(
            *(rows[t].select("account_id") for t in ("loan", "trans", "disp")),
            links.join(rows["client"].select("client_id"), "client_id", "left_semi").select("account_id"),
            links.join(rows["card"].select("disp_id"), "disp_id", "left_semi").select("account_id"),
        )
        loan, disp = (self.received(t).where(self._bucket("account_id").isin(touched)) for t in ("loan", "disp"))
        trans = self.received("trans").where(F.col("bucket").isin(touched)).join(loan.select("account_id"), "account_id", "left_semi")
        built = loan_risk_rows(loan, trans, disp, self.received("card"), self.received("client"))
        self._write(built.select(*FEATURE_COLUMNS, self._bucket("account_id").alias("bucket")), "mart", "loan_risk_features", "bucket")

    def apply(self, number: int, rows: dict[str, DataFrame]) -> DataFrame:
        """Apply delivery ``number``: ``rows`` has a frame for each raw table, which may be empty.

        Returns a row per table: ``delivery``, ``table_name``, ``row_count`` and ``control_total``.
        """
        for name in RAW_TABLES:
            self._receive(number, name, rows[name])
        self._add_rows(number, rows)
        self._rebuild_customers(rows)
        self._rebuild_features(rows)
        return self.report(number)

    def report(self, number: int) -> DataFrame:
        reports = []
        for name, column in CONTROL_COLUMNS.items():
            total = F.coalesce(F.sum(F.col(column).cast("decimal(38,2)")), F.lit(0)) if column else F.lit(None)
            reports.append(self.table(name).agg(F.lit(number).alias("delivery"), F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"), total.cast("decimal(38,2)").alias("control_total")))
        report = reduce(DataFrame.union, reports)
        # The tables may change before the report is read, so it is taken now.
        return self.spark.createDataFrame(report.collect(), report.schema)
