import math

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import model
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql, duck

CASES = [
    (model.run_overdraft_rule_evaluation, model.OVERDRAFT_RULE_EVALUATION_SQL),
    (model.run_risk_profile, model.RISK_PROFILE_SQL),
    (model.run_feature_univariate_auc, model.FEATURE_UNIVARIATE_AUC_SQL),
    (model.run_feature_fill_values, model.FEATURE_FILL_VALUES_SQL),
    (model.run_categorical_vocabulary, model.CATEGORICAL_VOCABULARY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_model_inputs_match_sql(spark, folder, run, sql):
    assert_matches_sql(run(spark, data_dir(folder)), data_dir(folder), sql)


def test_split_quotas_and_repeatability(spark):
    from fractions import Fraction
    from ledgerline.operators.split import stratified_split
    rows = spark.createDataFrame([(i, None if i % 7 == 0 else i * 3, 1 if i < 10 else 0) for i in range(100)],
                                 "loan_id long, disp_id long, target int")
    a = stratified_split(rows, "target", ["loan_id", "disp_id"], Fraction(1, 5), 42)
    b = stratified_split(rows.repartition(7), "target", ["loan_id", "disp_id"], Fraction(1, 5), 42)
    got = {r.target: r["count"] for r in a.where("is_test").groupBy("target").count().collect()}
    assert got == {0: 18, 1: 2}
    assert a.count() == 100
    assert sorted(r.loan_id for r in a.where("is_test").collect()) == \
        sorted(r.loan_id for r in b.where("is_test").collect())


def test_split_largest_remainder(spark):
    from fractions import Fraction
    from ledgerline.operators.split import class_quotas
    rows = spark.createDataFrame([(0,)] * 6 + [(1,)] * 1, "target int")
    quotas = {r.target: r.test_rows for r in class_quotas(rows, "target", Fraction(1, 5)).collect()}
    # 7 rows: 2 test places; floors 1 and 0; remainders 0.2 and 0.2 -> class 1 takes the last place.
    assert quotas == {0: 1, 1: 1}
    rows = spark.createDataFrame([(0,)] * 13 + [(1,)] * 8, "target int")
    quotas = {r.target: r.test_rows for r in class_quotas(rows, "target", Fraction(1, 5)).collect()}
    assert quotas == {0: 3, 1: 2}


def test_exact_median_and_auc_operators(spark):
    from ledgerline.operators.metrics import classification_metrics, roc_auc
    from ledgerline.operators.stats import exact_medians, modes
    long = spark.createDataFrame([("a", float(v)) for v in (1, 2, 3, 10)] + [("b", 5.0)] + [("c", 1.0)] * 500 + [("c", 0.0)] * 3, "feature string, value double")
    assert {r.feature: r.median for r in exact_medians(long).collect()} == {"a": 2.5, "b": 5.0, "c": 1.0}
    cats = spark.createDataFrame([("g", "Male"), ("g", "Female"), ("g", "Male"), ("g", "Female")], "feature string, value string")
    assert modes(cats).first()["mode"] == "Female"
    scored = spark.createDataFrame(
        [(0, 0.1), (0, 0.4), (0, 0.5), (0, 0.7), (1, 0.4), (1, 0.8), (1, 0.9)], "target int, p double"
    ).withColumn("pred", (F.col("p") > 0.5).cast("int"))
    assert math.isclose(roc_auc(scored, "p", "target").first().auc, 9.5 / 12)
    m = {r.metric: r.value for r in classification_metrics(scored, "target", "pred", "p").collect()}
    assert (m["tn"], m["fp"], m["fn"], m["tp"]) == (3, 1, 1, 2)
    assert math.isclose(m["precision_0"], 0.75) and math.isclose(m["recall_1"], 2 / 3)
    assert math.isclose(m["accuracy"], 5 / 7)


def test_split_rows_follow_quotas(spark):
    out = model.run_loan_risk_split(spark, data_dir("sf0.01"))
    n = {r.target: r["count"] for r in out.groupBy("target").count().collect()}
    t = {r.target: r["count"] for r in out.where("is_test").groupBy("target").count().collect()}
    assert sum(t.values()) == math.ceil(0.2 * sum(n.values()))
    for c in n:
        assert t.get(c, 0) in (math.floor(0.2 * n[c]), math.floor(0.2 * n[c]) + 1)


def test_model_laws(spark):
    folder = data_dir("sf0.01")
    split = model.run_loan_risk_split(spark, folder)
    scores = model.run_loan_risk_scores(spark, folder)
    test_keys = sorted((r.loan_id, r.disp_id) for r in split.where("is_test").collect())
    assert sorted((r.loan_id, r.disp_id) for r in scores.collect()) == test_keys
    for r in scores.collect():
        assert 0.0 <= r.probability <= 1.0 and r.prediction == int(r.probability > 0.5)
    metrics = {r.metric: r.value for r in model.run_loan_risk_model_evaluation(spark, folder).collect()}
    assert metrics["tn"] + metrics["fp"] + metrics["fn"] + metrics["tp"] == len(test_keys)
    top = model.run_feature_importance_top15(spark, folder).collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1)) and len(top) <= 15
    assert all(r.importance >= 0 for r in top) and sum(r.importance for r in top) <= 1 + 1e-9
    assert all(a.importance >= b.importance for a, b in zip(top, top[1:]))
    running = model.run_score_running_loans(spark, folder).collect()
    n_c = duck(folder).execute("SELECT count(*) FROM loan WHERE status = 'C'").fetchone()[0]
    assert len(running) == n_c and all(0 <= r.risk_probability <= 1 and r.holders >= 1 for r in running)


def test_point_in_time_model_metrics_laws(spark):
    folder = data_dir("sf0.01")
    m = {r.metric: r.value for r in model.run_loan_risk_model_evaluation_point_in_time(spark, folder).collect()}
    test_rows = model.run_loan_risk_split(spark, folder).where("is_test").count()
    assert m["tn"] + m["fp"] + m["fn"] + m["tp"] == test_rows
    assert all(0 <= m[k] <= 1 for k in ("accuracy", "macro_f1", "weighted_f1", "precision_0", "recall_1"))


def test_forest_finds_a_planted_signal(spark):
    import random
    from decimal import Decimal
    from ledgerline.operators.metrics import roc_auc
    rnd = random.Random(3)
    rows = []
    # Made-up feature rows: risky loans have low balances, everything else is noise.
    for i in range(600):
        risky = 1 if i % 5 == 0 else 0
        balance = rnd.gauss(5000 if risky else 40000, 6000)
        rows.append((i, None if i % 11 == 0 else i, rnd.randrange(5000, 500000), 12 * rnd.randrange(1, 6),
                     Decimal(rnd.randrange(300, 9000)), balance, rnd.randrange(1, 500), rnd.random(),
                     rnd.random() * 1000, rnd.randrange(0, 3), 1, rnd.choice(["Male", "Female", None]),
                     rnd.randrange(20, 90), rnd.randrange(1, 30), risky))
    schema = ("loan_id long, disp_id long, loan_amount long, duration long, monthly_payment decimal(18,2), "
              "avg_balance double, transaction_count long, withdrawal_ratio double, transaction_volatility double, "
              "negative_balance_count long, has_card int, gender string, age int, district_id long, target int")
    split = model.split_rows(spark.createDataFrame(rows, schema)).cache()
    fitted = model.fit_risk_model(split.where("not is_test"))
    scored = fitted.score(split.where("is_test"))
    auc = roc_auc(scored, "probability", "target").first().auc
    assert auc >= 0.9
    top = max(fitted.importances(), key=lambda kv: kv[1])
    assert top[0] == "avg_balance"


def test_a_feature_without_values_keeps_its_row(spark):
    columns = ", ".join(f"{f} double" for f in model.NUMERIC_FEATURES)
    rows = [(t, *([None, float(v)] + [1.0] * (len(model.NUMERIC_FEATURES) - 2))) for t, v in [(1, 3), (0, 2), (0, 3), (1, 5)]]
    got = {r.feature: (r.rows_used, r.auc) for r in model.univariate_auc(spark.createDataFrame(rows, f"target int, {columns}")).collect()}
    empty, second, *others = model.NUMERIC_FEATURES
    assert got == {empty: (0, None), second: (4, 0.875)} | {f: (4, 0.5) for f in others}


def test_changed_tables_are_fitted_again(spark, tmp_path, monkeypatch):
    fits = []
    monkeypatch.setattr(model, "split_rows", lambda rows: rows)
    monkeypatch.setattr(model, "fit_risk_model", lambda rows: fits.append(rows.count()) or len(fits))
    for name in model.FEATURE_SOURCES:
        spark.range(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    rows_of = lambda session, folder: session.read.parquet(f"{folder}/loan.parquet")
    fit = lambda: model._fit_once(spark, str(tmp_path), "all", rows_of)
    assert fit()[1] == fit()[1] == 1
    spark.range(5).write.mode("overwrite").parquet(str(tmp_path / "loan.parquet"))
    rows, fitted = fit()
    assert fitted == 2 and rows.count() == 5 and fits == [3, 5]


def feature_rows(spark, loans):
    """Made-up feature rows: two holders for loans divisible by three, and an overdraft where the loan is risky."""
    rows = [(i, h, 1000 + i, 12, 9.0, 5.0, 7, 0.5, 1.0, 3 * risky, 0, "Female", 30, 1, risky)
            for i, risky in loans for h in range(2 if i % 3 == 0 else 1)]
    return spark.createDataFrame(rows, "loan_id long, disp_id int, loan_amount long, duration long, monthly_payment double, avg_balance double, "
                                 "transaction_count long, withdrawal_ratio double, transaction_volatility double, negative_balance_count long, "
                                 "has_card int, gender string, age int, district_id long, target int")


def test_cross_validation_scores_each_loan_once(spark):
    rows = feature_rows(spark, [(i, int(i % 4 == 0)) for i in range(43)])
    model.checkpoint_dir(spark)
    got = model.cross_validate(rows).toPandas()
    assert sorted(got.loan_id) == list(range(43))
    assert all(got.holders == [2 if i % 3 == 0 else 1 for i in got.loan_id])
    for _, of_class in got.groupby("target"):
        sizes = of_class.fold.value_counts().reindex(range(1, 6), fill_value=0)
        assert sizes.max() - sizes.min() <= 1
    assert got.probability.between(0, 1).all()
    assert got[got.target == 1].probability.min() > got[got.target == 0].probability.max()
    folds = {r.loan_id: r.fold for r in model.assign_folds(rows.repartition(7)).collect()}
    assert folds == dict(zip(got.loan_id, got.fold))
    report = model.fold_report(spark.createDataFrame(got)).collect()
    assert [(r.auc, r.mean_auc, r.auc_spread) for r in report] == [(1.0, 1.0, 0.0)] * 5


def test_cross_validation_without_two_classes(spark):
    model.checkpoint_dir(spark)
    assert [r.probability for r in model.cross_validate(feature_rows(spark, [(1, 1)])).collect()] == [None]
    assert {r.probability for r in model.cross_validate(feature_rows(spark, [(i, 1) for i in range(6)])).collect()} == {1.0}
    # The only risky loan is scored by a fold that saw safe ones alone.
    got = {r.target: r.probability for r in model.cross_validate(feature_rows(spark, [(i, int(i == 5)) for i in range(6)])).where("target = 1").collect()}
    assert got == {1: 0.0}
    assert model.cross_validate(feature_rows(spark, [(1, 1)]).limit(0)).collect() == []
