import pytest

from ledgerline.plans import quality
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql

CASES = [
    (quality.run_raw_constraint_report, quality.RAW_CONSTRAINT_REPORT_SQL),
    (quality.run_primary_key_violations, quality.PRIMARY_KEY_VIOLATIONS_SQL),
    (quality.run_orphan_references, quality.ORPHAN_REFERENCES_SQL),
    (quality.run_quarantine_bad_dates, quality.QUARANTINE_BAD_DATES_SQL),
    (quality.run_unmapped_code_report, quality.UNMAPPED_CODE_REPORT_SQL),
    (quality.run_raw_column_profile, quality.RAW_COLUMN_PROFILE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_quality_reports_match_sql(spark, folder, run, sql):
    assert_matches_sql(run(spark, data_dir(folder)), data_dir(folder), sql)


def test_planted_key_violations_are_found(spark):
    from ledgerline.operators.integrity import orphan_values, primary_key_violation_count, repeated_keys
    keys = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (None, "c"), (3, "x"), (3, "y")], "k long, v string")
    assert primary_key_violation_count(keys, "k").first().violations == 3
    got = {r.key_value: (r.occurrences, r.identical_rows) for r in repeated_keys(keys, "k").collect()}
    assert got == {2: (2, True), None: (1, True), 3: (2, False)}
    child = spark.createDataFrame([(1,), (9,), (9,), (None,)], "p long")
    parent = spark.createDataFrame([(1,), (2,), (2,)], "p long")
    assert [(r.child_value, r.child_rows) for r in orphan_values(child, "p", parent, "p").collect()] == [(9, 2)]
