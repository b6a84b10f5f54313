import os

import pytest

from ledgerline.plans import ingest
from ledgerline.sources.schemas import RAW_SCHEMAS
from tests.conftest import data_dir


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(text.replace("\n", "\r\n").encode("utf-8"))


def test_reads_declared_types_by_header_name(spark, tmp_path):
    # Made-up rows; columns out of order, plus one the schema does not know.
    _write(str(tmp_path / "src" / "standing_order.csv"),
           'k_symbol;amount;note;order_id;account_id;bank_to;account_to\n'
           '" ";12.50;"x";7;1;"AB";99\n'
           '"NA";;;8;1;"C""D";100\n'
           ';3;"";9;2;"EF";101\n'
           '"";4;;10;2;"";102\n')
    df = ingest.read_delimited(spark, str(tmp_path / "src" / "standing_order.csv"), "standing_order")
    assert df.columns == ["order_id", "account_id", "bank_to", "account_to", "amount", "k_symbol", "note"]
    assert dict(df.dtypes)["amount"] == "decimal(18,2)" and dict(df.dtypes)["order_id"] == "bigint"
    rows = sorted(df.collect(), key=lambda r: r.order_id)
    assert rows[0].k_symbol == " " and str(rows[0].amount) == "12.50"
    assert rows[1].k_symbol == "NA" and rows[1].amount is None and rows[1].bank_to == 'C"D'
    assert rows[2].k_symbol is None and rows[2].note == ""
    assert rows[3].k_symbol == "" and rows[3].note is None and rows[3].bank_to == ""


def test_missing_file_fails_before_storing(spark, tmp_path):
    for t in ("district", "account"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{t}.parquet").limit(3).write.option("header", True) \
            .option("sep", ";").csv(str(tmp_path / "src" / f"{t}.csv"))
    with pytest.raises(Exception):
        ingest.ingest_raw(spark, str(tmp_path / "src"), str(tmp_path / "raw"), tables=("district", "account", "loan"))
    assert not os.path.exists(tmp_path / "raw")


def test_source_files_read_missing_marks_as_null(spark, tmp_path):
    # Made-up rows of orders; the other files have a header only.
    for t, schema in RAW_SCHEMAS.items():
        if t != "standing_order":
            _write(str(tmp_path / "src" / f"{t}.csv"), ";".join(schema.fieldNames()) + "\n")
    with pytest.raises(Exception):
        ingest.ingest_source_files(spark, str(tmp_path / "src"), str(tmp_path / "raw"))
    assert not os.path.exists(tmp_path / "raw")
    rows = ['7;1;"NA";99;NULL;" "', '8;1;"Na";nan;12.5;""', '8;1;"Na";nan;12.5;""', '9;<NA>;"-1.#IND ";5;0;"null"']
    _write(str(tmp_path / "src" / "order.csv"), "\n".join(["order_id;account_id;bank_to;account_to;amount;k_symbol", *rows]) + "\n")
    report = {(r.table_name, r.column_name): (r.row_count, r.null_count) for r in ingest.ingest_source_files(spark, str(tmp_path / "src"), str(tmp_path / "raw")).collect()}
    nulls = {"order_id": 0, "account_id": 1, "bank_to": 1, "account_to": 2, "amount": 1, "k_symbol": 3}
    assert {c: report["standing_order", c] for c in nulls} == {c: (4, n) for c, n in nulls.items()}
    assert report["trans", "trans_id"] == (0, 0) and len(report) == sum(len(s) for s in RAW_SCHEMAS.values())
    stored = spark.read.parquet(str(tmp_path / "raw" / "standing_order.parquet")).orderBy("order_id").collect()
    assert [r.bank_to for r in stored] == [None, "Na", "Na", "-1.#IND "] and stored[0].k_symbol == " "


def test_full_refresh_reruns(spark, tmp_path):
    from ledgerline.sources.tables import Lake
    lake = Lake(str(tmp_path / "lake"))
    first = {(r.step, r.table_name): r.row_count for r in ingest.full_refresh(spark, data_dir("odd"), lake).collect()}
    again = {(r.step, r.table_name): r.row_count for r in ingest.full_refresh(spark, data_dir("odd"), lake).collect()}
    assert first == again
    raw_trans = spark.read.parquet(f"{data_dir('odd')}/trans.parquet").count()
    assert first[("ingest", "trans")] == raw_trans and first[("clean", "trans")] == raw_trans
    assert ("star_schema", "fact_transactions") in first and ("features", "loan_risk_features") in first
