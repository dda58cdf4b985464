"""Threshold metrics of 0/1 predictions against 0/1 labels, per group.

All of them reduce the scored rows to four counts per group in one aggregate; the rest
is arithmetic on that small result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def threshold_predict(score: str | Column, threshold: float = 0.5) -> Column:
    """1 when the score is at least the threshold (inclusive), else 0; NULL stays NULL."""
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s.isNotNull(), (s >= threshold).cast("int"))


def confusion_counts(scored: DataFrame, group: Sequence[str], label: str = "label", pred: str = "prediction") -> DataFrame:
    """Per group: ``tn``, ``fp``, ``fn``, ``tp`` counts."""
    a, p = F.col(label), F.col(pred)
    return scored.groupBy(*group).agg(
        F.count_if((a == 0) & (p == 0)).alias("tn"),
        F.count_if((a == 0) & (p == 1)).alias("fp"),
        F.count_if((a == 1) & (p == 0)).alias("fn"),
        F.count_if((a == 1) & (p == 1)).alias("tp"),
    )


def confusion_matrix(scored: DataFrame, group: Sequence[str], label: str = "label", pred: str = "prediction") -> DataFrame:
    """Four rows per group -- actual by predicted -- with zero cells included."""
    counts = confusion_counts(scored, group, label, pred)
    cells = F.array(
        *[
            F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(name).alias("n"))
            for a, p, name in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))
        ]
    )
    return counts.select(*group, F.inline(cells))


def accuracy(scored: DataFrame, group: Sequence[str], label: str = "label", pred: str = "prediction") -> DataFrame:
    """Rows and share of correct predictions per group."""
    return scored.groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col(label) == F.col(pred)).cast("double")).alias("accuracy"),
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def report_from_counts(counts: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per group: rows '0', '1', 'accuracy', 'macro avg' and 'weighted avg' with precision,
    recall, f1 and support; a ratio with a zero denominator is 0."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    total = tn + fp + fn + tp
    # Class 1 as positive, then class 0 as positive (the roles of the cells swap).
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    staged = counts.select(
        *group,
        p0.alias("p0"),
        r0.alias("r0"),
        p1.alias("p1"),
        r1.alias("r1"),
        (tn + fp).alias("s0"),
        (fn + tp).alias("s1"),
        total.alias("n"),
        _ratio(tn + tp, total).alias("acc"),
    ).withColumns(
        {
            "f0": _ratio(2 * F.col("p0") * F.col("r0"), F.col("p0") + F.col("r0")),
            "f1": _ratio(2 * F.col("p1") * F.col("r1"), F.col("p1") + F.col("r1")),
        }
    )
    s0, s1, n = F.col("s0").cast("double"), F.col("s1").cast("double"), F.col("n").cast("double")

    def wmean(a: str, b: str) -> Column:
        return F.when(n > 0, (F.col(a) * s0 + F.col(b) * s1) / n).otherwise(F.lit(0.0))

    def row(label: str, precision: Column, recall: Column, f1: Column, support: Column) -> Column:
        return F.struct(
            F.lit(label).alias("row_label"),
            precision.cast("double").alias("precision"),
            recall.cast("double").alias("recall"),
            f1.cast("double").alias("f1"),
            support.cast("bigint").alias("support"),
        )

    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("accuracy", F.lit(None), F.lit(None), F.col("acc"), F.col("n")),
        row(
            "macro avg",
            (F.col("p0") + F.col("p1")) / 2,
            (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2,
            F.col("n"),
        ),
        row("weighted avg", wmean("p0", "p1"), wmean("r0", "r1"), wmean("f0", "f1"), F.col("n")),
    )
    return staged.select(*group, F.inline(rows))


def classification_report(
    scored: DataFrame, group: Sequence[str], label: str = "label", pred: str = "prediction"
) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, and macro/weighted means."""
    return report_from_counts(confusion_counts(scored, group, label, pred), group)
