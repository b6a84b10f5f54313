"""Binary classification metrics as DataFrame aggregates.

The ROC area is exact: each positive counts the negatives with a lower score,
plus one half per negative with an equal score, over all pairs.  It is
computed from per-score class counts and an exact prefix sum, never from
pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.ordered import ordered_prefix_sum

METRIC_ORDER = (
    "tn", "fp", "fn", "tp", "support_0", "support_1",
    "precision_0", "recall_0", "f1_0", "precision_1", "recall_1", "f1_1",
    "accuracy", "macro_f1", "weighted_f1", "roc_auc",
)


def roc_auc(scored: DataFrame, score: str, label: str, group: list[str] | None = None) -> DataFrame:
    """Exact ROC area of ``score`` for ``label`` = 1, ties counting half, per group.

    Rows with a null score are left out.  The area is null when a class is absent.
    Returns ``group`` columns, ``rows_used`` and ``auc``.
    """
    group = group or []
    rows = scored.where(F.col(score).isNotNull())
    per_score = rows.groupBy(*group, F.col(score).cast("double").alias("_s")).agg(
        F.count(F.when(F.col(label) == 1, F.lit(1))).alias("_pos"),
        F.count(F.when(F.col(label) != 1, F.lit(1))).alias("_neg"),
    )
    below = ordered_prefix_sum(per_score, group, ["_s"], "_neg", "_neg_below")
    summed = below.groupBy(*group).agg(
        F.sum(F.col("_pos") * (F.col("_neg_below") + F.col("_neg") / 2.0)).alias("_wins"),
        F.sum("_pos").alias("_p"),
        F.sum("_neg").alias("_n"),
    )
    return summed.select(
        *group,
        (F.col("_p") + F.col("_n")).cast("long").alias("rows_used"),
        F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_wins") / (F.col("_p") * F.col("_n")))
        .cast("double").alias("auc"),
    )


def _ratio(num: F.Column, den: F.Column) -> F.Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def classification_metrics(scored: DataFrame, label: str, prediction: str, score: str) -> DataFrame:
    """Confusion counts, per-class precision, recall and F1, accuracy, macro and weighted F1,
    and ROC area, as ``(metric, value)`` rows; undefined ratios are 0."""
    y, p = F.col(label), F.col(prediction)
    counts = scored.agg(
        F.count(F.when((y == 0) & (p == 0), 1)).alias("tn"),
        F.count(F.when((y == 0) & (p == 1), 1)).alias("fp"),
        F.count(F.when((y == 1) & (p == 0), 1)).alias("fn"),
        F.count(F.when((y == 1) & (p == 1), 1)).alias("tp"),
    )
    c = {k: F.col(k).cast("double") for k in ("tn", "fp", "fn", "tp")}
    s0, s1 = c["tn"] + c["fp"], c["fn"] + c["tp"]
    prec0, rec0 = _ratio(c["tn"], c["tn"] + c["fn"]), _ratio(c["tn"], s0)
    prec1, rec1 = _ratio(c["tp"], c["tp"] + c["fp"]), _ratio(c["tp"], s1)
    metrics = counts.select(
        *[c[k].alias(k) for k in ("tn", "fp", "fn", "tp")],
        s0.alias("support_0"), s1.alias("support_1"),
        prec0.alias("precision_0"), rec0.alias("recall_0"),
        prec1.alias("precision_1"), rec1.alias("recall_1"),
    ).select(
        "*",
        _ratio(2 * F.col("precision_0") * F.col("recall_0"), F.col("precision_0") + F.col("recall_0")).alias("f1_0"),
        _ratio(2 * F.col("precision_1") * F.col("recall_1"), F.col("precision_1") + F.col("recall_1")).alias("f1_1"),
        _ratio(F.col("tn") + F.col("tp"), F.col("support_0") + F.col("support_1")).alias("accuracy"),
    ).select(
        "*",
        ((F.col("f1_0") + F.col("f1_1")) / 2).alias("macro_f1"),
        _ratio(F.col("f1_0") * F.col("support_0") + F.col("f1_1") * F.col("support_1"),
               F.col("support_0") + F.col("support_1")).alias("weighted_f1"),
    )
    auc = roc_auc(scored, score, label).select("auc").scalar()
    joined = metrics.withColumn("roc_auc", auc)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in METRIC_ORDER
    ]))
    return joined.select(stacked.alias("m")).select("m.metric", "m.value")
