"""Loan-risk model: split, fill values, encoding, random forest, evaluation.

Preparation is learned from training rows only: numeric features are filled
with their exact training medians, categorical ones with their most frequent
training value, then one-hot encoded over the training categories in natural
order (districts numerically).  The forest is MLlib's, trained on executors;
only its fitted parameters and the metrics reach the Spark driver.

Features include transactions made after the grant date, so scores measured
on them are optimistic; the point-in-time feature table avoids that.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.metrics import classification_metrics, roc_auc
from ledgerline.operators.ordered import ordered_prefix_sum
from ledgerline.operators.split import stratified_split
from ledgerline.operators.stats import exact_medians, modes, to_long
from ledgerline.plans.features import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    ROW_KEY,
    loan_risk_features_point_in_time,
    loan_risk_rows,
)
from ledgerline.sources.tables import checkpoint_dir, lake_for, read_table, table_path, write_table

SEED = 42
TEST_FRACTION = Fraction(1, 5)
FOREST = {"numTrees": 200, "maxDepth": 8, "seed": SEED, "impurity": "gini",
          "featureSubsetStrategy": "sqrt", "bootstrap": True, "subsamplingRate": 1.0}
RUNNING_FINE_STATUS = "C"
TOP_FEATURES = 15
FOLDS = 5


@dataclass(frozen=True)
class Preparation:
    """Fill values and category lists learned from training rows."""

    medians: dict[str, float]
    modes: dict[str, str | None]
    categories: dict[str, list[str]]


def fill_values(rows: DataFrame) -> DataFrame:
    """One row per feature: kind, numeric fill (median) or text fill (mode)."""
    medians = exact_medians(to_long(rows, list(NUMERIC_FEATURES)))
    numeric = (
        rows.sparkSession.createDataFrame([(f,) for f in NUMERIC_FEATURES], "feature string")
        .join(medians, "feature", "left")
        .select("feature", F.lit("median").alias("kind"),
                F.coalesce("median", F.lit(0.0)).alias("fill_number"),
                F.lit(None).cast("string").alias("fill_text"))
    )
    cats = [
        modes(to_long(rows, [c], rows.schema[c].dataType.simpleString()))
        .select("feature", F.col("mode").cast("string").alias("fill_text"))
        for c in CATEGORICAL_FEATURES
    ]
    cat_names = rows.sparkSession.createDataFrame([(c,) for c in CATEGORICAL_FEATURES], "feature string")
    text = cat_names.join(cats[0].unionByName(cats[1]), "feature", "left").select(
        "feature", F.lit("mode").alias("kind"), F.lit(None).cast("double").alias("fill_number"), "fill_text"
    )
    return numeric.unionByName(text)


def vocabulary(rows: DataFrame) -> DataFrame:
    """One indicator slot per category seen, in natural order (districts numerically)."""
    parts = []
    for c in CATEGORICAL_FEATURES:
        distinct = rows.select(F.col(c).alias("_v")).where(F.col("_v").isNotNull()).distinct()
        by_natural_order = Window.partitionBy().orderBy("_v")
        parts.append(distinct.select(
            F.lit(c).alias("column_name"),
            F.col("_v").cast("string").alias("category"),
            (F.row_number().over(by_natural_order) - 1).cast("int").alias("slot"),
            F.count(F.lit(1)).over(Window.partitionBy()).cast("int").alias("width"),
        ))
    return parts[0].unionByName(parts[1])


def learn_preparation(train: DataFrame) -> Preparation:
    """Fill values and category lists from the training rows.

    Medians are exact and computed on executors.  Category counts are
    gathered on the Spark driver: their number is bounded by the categories'
    cardinality (two genders, the bank's fixed set of districts), not by rows.
    """
    medians = {r.feature: r.median for r in exact_medians(to_long(train, list(NUMERIC_FEATURES))).collect()}
    counts = {}
    for c in CATEGORICAL_FEATURES:
        rows = train.where(F.col(c).isNotNull()).groupBy(c).count().collect()
        counts[c] = sorted((r[0], r["count"]) for r in rows)
    modes_ = {}
    for c, pairs in counts.items():
        best = max((n for _, n in pairs), default=None)
        modes_[c] = None if best is None else str(min(v for v, n in pairs if n == best))
    return Preparation(
        medians={f: (medians.get(f) if medians.get(f) is not None else 0.0) for f in NUMERIC_FEATURES},
        modes=modes_,
        categories={c: [str(v) for v, _ in pairs] for c, pairs in counts.items()},
    )


def prepare(rows: DataFrame, prep: Preparation) -> DataFrame:
    """Fill missing values and turn categories into text for the encoder."""
    filled = {f: F.coalesce(F.col(f).cast("double"), F.lit(prep.medians[f])) for f in NUMERIC_FEATURES}
    for c in CATEGORICAL_FEATURES:
        filled[f"{c}_text"] = F.coalesce(F.col(c).cast("string"), F.lit(prep.modes[c]))
    return rows.withColumns(filled).withColumn("label", F.col("target").cast("double"))


def feature_names(prep: Preparation) -> list[str]:
    names = list(NUMERIC_FEATURES)
    for c in CATEGORICAL_FEATURES:
        names += [f"{c}_{v}" for v in prep.categories[c]]
    return names


def forest_pipeline(prep: Preparation) -> Pipeline:
    stages = []
    vectors = []
    for c in CATEGORICAL_FEATURES:
        labels = prep.categories[c] or ["__none__"]
        stages.append(StringIndexerModel.from_labels(
            labels, inputCol=f"{c}_text", outputCol=f"{c}_index", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}_index", outputCol=f"{c}_vector", dropLast=True))
        vectors.append(f"{c}_vector")
    stages.append(VectorAssembler(inputCols=[*NUMERIC_FEATURES, *vectors], outputCol="features"))
    stages.append(RandomForestClassifier(featuresCol="features", labelCol="label", **FOREST))
    return Pipeline(stages=stages)


@dataclass(frozen=True)
class FittedRisk:
    prep: Preparation
    model: PipelineModel

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``probability`` (mean tree probability of class 1) and ``prediction`` (above 0.5)."""
        scored = self.model.transform(prepare(rows, self.prep))
        # A forest trained on safe rows only has a single probability slot.
        p = F.coalesce(F.get(vector_to_array("probability"), 1), F.lit(0.0))
        return scored.select(*rows.columns, p.cast("double").alias("probability")).withColumn(
            "prediction", (F.col("probability") > 0.5).cast("int")
        )

    def importances(self) -> list[tuple[str, float]]:
        forest = self.model.stages[-1]
        values = forest.featureImportances.toArray()
        return list(zip(feature_names(self.prep), (float(v) for v in values)))


def fit_risk_model(train: DataFrame) -> FittedRisk:
    train = train.cache()
    prep = learn_preparation(train)
    model = forest_pipeline(prep).fit(prepare(train, prep))
    train.unpersist()
    return FittedRisk(prep, model)


def split_rows(rows: DataFrame, seed: int = SEED) -> DataFrame:
    return stratified_split(rows, "target", list(ROW_KEY), TEST_FRACTION, seed)


FEATURE_SOURCES = ("loan", "trans", "disp", "card", "client")
_FITTED: dict[tuple, tuple[int, DataFrame, FittedRisk]] = {}


def _files_state(spark: SparkSession, data_dir: str) -> int:
    """A hash of names, sizes and change times of the files behind the feature rows; no file is opened."""
    files = spark.read.format("binaryFile").load([table_path(data_dir, n) for n in FEATURE_SOURCES])
    return files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[0]


def _fit_once(spark: SparkSession, data_dir: str, which: str, rows_of: Callable[[SparkSession, str], DataFrame]) -> tuple[DataFrame, FittedRisk]:
    """The split rows and the forest fitted on them, kept for the session until the tables change."""
    key, state = (id(spark), data_dir, which), _files_state(spark, data_dir)
    if key in _FITTED and _FITTED[key][0] != state:
        _FITTED.pop(key)[1].unpersist()
    if key not in _FITTED:
        rows = split_rows(rows_of(spark, data_dir)).cache()
        _FITTED[key] = (state, rows, fit_risk_model(rows if which == "all" else rows.where(~F.col("is_test"))))
    return _FITTED[key][1:]


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature rows, checkpointed once to the shared checkpoint folder.

    The jobs below pass over these rows several times (range bounds, ranks,
    quotas, counts); the checkpoint keeps each pass from aggregating the
    transactions again and cuts the lineage for executors lost later.
    """
    checkpoint_dir(spark)
    tables = [read_table(spark, data_dir, n) for n in FEATURE_SOURCES]
    return loan_risk_rows(*tables).checkpoint(eager=True)


def _fitted(spark: SparkSession, data_dir: str, which: str) -> tuple[DataFrame, FittedRisk]:
    """The split rows and the forest fitted on the training rows (``train``) or on all of them (``all``)."""
    return _fit_once(spark, data_dir, which, _rows)


def _point_in_time_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_dir(spark)
    tables = [read_table(spark, data_dir, n) for n in FEATURE_SOURCES]
    return loan_risk_features_point_in_time(*tables).checkpoint(eager=True)


def run_loan_risk_model_evaluation_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics of the same forest trained on point-in-time features.

    The features use only transactions before each grant date and cards
    issued by then, so unlike the whole-history model the score carries no
    information from after the decision.  Split, fill values, encoding and
    forest settings are those of the whole-history model.
    """
    rows, fitted = _fit_once(spark, data_dir, "point_in_time", _point_in_time_rows)
    scored = fitted.score(rows.where(F.col("is_test"))).cache()
    return classification_metrics(scored, "target", "prediction", "probability")


def run_loan_risk_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_rows(_rows(spark, data_dir)).select("loan_id", "disp_id", "target", "is_test")


def run_feature_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_values(_rows(spark, data_dir))


def run_categorical_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return vocabulary(_rows(spark, data_dir))


def run_loan_risk_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, fitted = _fitted(spark, data_dir, "train")
    scored = fitted.score(rows.where(F.col("is_test"))).cache()
    return classification_metrics(scored, "target", "prediction", "probability")


def run_loan_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, fitted = _fitted(spark, data_dir, "train")
    return fitted.score(rows.where(F.col("is_test"))).select(
        "loan_id", "disp_id", "target", "probability", "prediction"
    )


def run_feature_importance_top15(spark: SparkSession, data_dir: str) -> DataFrame:
    _, fitted = _fitted(spark, data_dir, "train")
    ranked = sorted(fitted.importances(), key=lambda kv: (-kv[1], kv[0]))[:TOP_FEATURES]
    return spark.createDataFrame(
        [(i + 1, name, value) for i, (name, value) in enumerate(ranked)],
        "rank int, feature string, importance double",
    )


def run_score_running_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every running loan still rated fine with the forest trained on all feature rows."""
    rows, fitted = _fitted(spark, data_dir, "all")
    running = rows.where(F.col("status") == RUNNING_FINE_STATUS)
    return fitted.score(running).groupBy("loan_id", "account_id").agg(
        F.avg("probability").alias("risk_probability"), F.count(F.lit(1)).alias("holders")
    )


def assign_folds(rows: DataFrame, folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Add ``fold`` (from 1) to feature rows: all rows of a loan share it, and each class is spread evenly."""
    loans = rows.groupBy("loan_id").agg(F.max("target").alias("_class")).withColumn("_h", F.xxhash64(F.lit(seed), "loan_id"))
    ranked = ordered_prefix_sum(loans, ["_class"], ["_h", "loan_id"], None, "_rank")
    return rows.join(ranked.select("loan_id", (F.col("_rank") % folds + 1).cast("int").alias("fold")), "loan_id")


def cross_validate(rows: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Score every loan by a forest fitted on the other folds, fill values and categories included.

    Returns ``loan_id``, ``target``, ``fold``, ``holders`` (the loan's feature rows) and their mean ``probability``.
    Training rows of one class give that class; without training rows the probability is null. Folds are fitted side
    by side, since a small fit leaves most of a cluster idle.
    """
    rows = assign_folds(rows, folds).checkpoint()
    counted = rows.groupBy("fold", "target").count().collect()  # at most two rows a fold

    def score_fold(fold: int) -> DataFrame:
        held_out = rows.where(F.col("fold") == fold)
        classes = {r.target for r in counted if r.fold != fold}
        if len(classes) < 2:
            return held_out.withColumn("probability", F.lit(min(classes, default=None)).cast("double"))
        return fit_risk_model(rows.where(F.col("fold") != fold)).score(held_out).drop("prediction")

    with ThreadPoolExecutor(folds) as pool:
        scored = reduce(DataFrame.unionByName, pool.map(inheritable_thread_target(rows.sparkSession)(score_fold), range(1, folds + 1)))
    return scored.groupBy("loan_id", "fold").agg(
        F.max("target").alias("target"), F.count(F.lit(1)).alias("holders"), F.avg("probability").alias("probability")
    ).select("loan_id", "target", "fold", "holders", "probability")


def fold_report(scored: DataFrame) -> DataFrame:
    """The ROC area of each fold next to their mean and standard deviation."""
    every = Window.partitionBy()
    return roc_auc(scored, "probability", "target", ["fold"]).select(
        "fold", F.col("rows_used").alias("loans"), "auc", F.avg("auc").over(every).alias("mean_auc"), F.stddev("auc").over(every).alias("auc_spread")
    )


def run_loan_risk_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the forest on the whole portfolio; the folds' ROC areas go to the mart as ``loan_risk_folds``."""
    scored = cross_validate(_rows(spark, data_dir)).checkpoint()
    write_table(fold_report(scored), lake_for(spark, data_dir).mart, "loan_risk_folds")
    return scored


def run_overdraft_rule_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the fixed rule "any overdraft predicts a risky loan"."""
    rows = _rows(spark, data_dir).withColumn(
        "prediction", (F.col("negative_balance_count") > 0).cast("int")
    )
    return classification_metrics(rows, "target", "prediction", "negative_balance_count")


def run_feature_univariate_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area of each numeric feature taken alone as a risk score."""
    return univariate_auc(_rows(spark, data_dir))


def univariate_auc(rows: DataFrame) -> DataFrame:
    """``feature``, ``rows_used`` and ``auc`` of each numeric feature; one that is null in all rows has 0 rows and no area."""
    labelled = to_long(rows, list(NUMERIC_FEATURES), keep=["target"])
    areas = roc_auc(labelled, "value", "target", ["feature"])
    features = rows.sparkSession.createDataFrame([(f,) for f in NUMERIC_FEATURES], "feature string")
    return features.join(areas, "feature", "left").select("feature", F.coalesce("rows_used", F.lit(0)).alias("rows_used"), "auc")


def run_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rows(spark, data_dir).groupBy("target").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.col("monthly_payment").cast("double")).alias("avg_monthly_payment"),
        F.avg("withdrawal_ratio").alias("avg_withdrawal_ratio"),
        F.avg("avg_balance").alias("avg_balance"),
        F.avg("transaction_volatility").alias("avg_volatility"),
    )


def _sql_rows() -> str:
    """The feature rows with their key, as DuckDB SQL over the raw tables."""
    from ledgerline.plans.features import LOAN_RISK_FEATURES_SQL
    return LOAN_RISK_FEATURES_SQL


def _sql_metrics(rows_sql: str, score: str, prediction: str) -> str:
    from ledgerline.operators.metrics import METRIC_ORDER
    _UNSTACK = " UNION ALL ".join(
        f"SELECT '{m}' AS metric, CAST({m} AS DOUBLE) AS value FROM g" for m in METRIC_ORDER
    )
    return f"""
WITH r AS ({rows_sql}), s AS (SELECT target, {score} AS score, {prediction} AS pred FROM r),
c AS (SELECT count(*) FILTER (WHERE target = 0 AND pred = 0)::DOUBLE AS tn,
             count(*) FILTER (WHERE target = 0 AND pred = 1)::DOUBLE AS fp,
             count(*) FILTER (WHERE target = 1 AND pred = 0)::DOUBLE AS fn,
             count(*) FILTER (WHERE target = 1 AND pred = 1)::DOUBLE AS tp FROM s),
a AS (SELECT CASE WHEN count(*) FILTER (WHERE p.target = 1) > 0 AND count(*) FILTER (WHERE p.target = 0) > 0 THEN
        (SELECT sum(CASE WHEN x.score > y.score THEN 1.0 WHEN x.score = y.score THEN 0.5 ELSE 0 END)
         FROM s x, s y WHERE x.target = 1 AND y.target = 0 AND x.score IS NOT NULL AND y.score IS NOT NULL)
        / ((count(*) FILTER (WHERE p.target = 1)) * (count(*) FILTER (WHERE p.target = 0))) END AS roc_auc
      FROM s p WHERE p.score IS NOT NULL),
m AS (SELECT *, tn + fp AS support_0, fn + tp AS support_1,
             CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS precision_0,
             CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS recall_0,
             CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision_1,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall_1 FROM c, a),
f AS (SELECT *, CASE WHEN precision_0 + recall_0 > 0 THEN 2 * precision_0 * recall_0 / (precision_0 + recall_0) ELSE 0 END AS f1_0,
             CASE WHEN precision_1 + recall_1 > 0 THEN 2 * precision_1 * recall_1 / (precision_1 + recall_1) ELSE 0 END AS f1_1,
             CASE WHEN tn + fp + fn + tp > 0 THEN (tn + tp) / (tn + fp + fn + tp) ELSE 0 END AS accuracy FROM m),
g AS (SELECT *, (f1_0 + f1_1) / 2 AS macro_f1,
             CASE WHEN support_0 + support_1 > 0 THEN (f1_0 * support_0 + f1_1 * support_1) / (support_0 + support_1) ELSE 0 END
             AS weighted_f1 FROM f)
{_UNSTACK}
"""


OVERDRAFT_RULE_EVALUATION_SQL = _sql_metrics(
    _sql_rows(), "negative_balance_count", "CASE WHEN negative_balance_count > 0 THEN 1 ELSE 0 END"
)

RISK_PROFILE_SQL = f"""
WITH r AS ({_sql_rows()})
SELECT target, count(*) AS rows, avg(CAST(monthly_payment AS DOUBLE)) AS avg_monthly_payment,
       avg(withdrawal_ratio) AS avg_withdrawal_ratio, avg(avg_balance) AS avg_balance,
       avg(transaction_volatility) AS avg_volatility
FROM r GROUP BY target
"""

FEATURE_UNIVARIATE_AUC_SQL = "WITH r AS (" + _sql_rows() + "), s AS (" + " UNION ALL ".join(
    f"SELECT '{f}' AS feature, CAST({f} AS DOUBLE) AS v, target FROM r WHERE {f} IS NOT NULL UNION ALL SELECT '{f}', NULL, NULL"
    for f in NUMERIC_FEATURES
) + """)
SELECT s.feature, count(v) AS rows_used,
  CASE WHEN count(*) FILTER (WHERE target = 1) > 0 AND count(*) FILTER (WHERE target = 0) > 0 THEN
    (SELECT sum(CASE WHEN x.v > y.v THEN 1.0 WHEN x.v = y.v THEN 0.5 ELSE 0 END) FROM s x, s y
     WHERE x.feature = s.feature AND y.feature = s.feature AND x.target = 1 AND y.target = 0)
    / ((count(*) FILTER (WHERE target = 1)) * (count(*) FILTER (WHERE target = 0))) END AS auc
FROM s GROUP BY s.feature
"""

_MEDIAN_PARTS = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, 'median' AS kind, CAST(coalesce(median(CAST({f} AS DOUBLE)), 0) AS DOUBLE) AS fill_number, "
    f"CAST(NULL AS VARCHAR) AS fill_text FROM r"
    for f in NUMERIC_FEATURES
)
_MODE_PARTS = " UNION ALL ".join(
    f"SELECT '{c}', 'mode', CAST(NULL AS DOUBLE), (SELECT CAST({c} AS VARCHAR) FROM r WHERE {c} IS NOT NULL "
    f"GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)"
    for c in CATEGORICAL_FEATURES
)
FEATURE_FILL_VALUES_SQL = f"WITH r AS ({_sql_rows()}) {_MEDIAN_PARTS} UNION ALL {_MODE_PARTS}"

CATEGORICAL_VOCABULARY_SQL = f"WITH r AS ({_sql_rows()}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(v AS VARCHAR) AS category, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS slot, "
    f"CAST(count(*) OVER () AS INTEGER) AS width FROM (SELECT DISTINCT {c} AS v FROM r WHERE {c} IS NOT NULL)"
    for c in CATEGORICAL_FEATURES
)
