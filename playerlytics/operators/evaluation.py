"""Evaluation of churn scores against labels: confusion counts, ROC / PR curves, AUC,
average precision, per-class report and the release quality gate.

Threshold metrics are conditional counts in one aggregate. Curves and AUC first count
rows per distinct score (partial aggregation), then take distributed running sums
(``ordered.running_totals``), so no step needs the whole table in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerlytics.operators.ordered import count_once, running_totals


def _ratio(n, d):
    return F.when(d > 0, n.cast("double") / d.cast("double")).otherwise(F.lit(0.0))


def confusion_counts(scored: DataFrame, label: str = "is_churned", score: str = "churn_probability", cut: float = 0.5) -> DataFrame:
    pred = F.col(score) >= cut
    y = F.col(label) == 1
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(y & pred).alias("tp"),
        F.count_if(~y & pred).alias("fp"),
        F.count_if(y & ~pred).alias("fn"),
        F.count_if(~y & ~pred).alias("tn"),
    )


def classification_metrics(scored: DataFrame, label: str = "is_churned", score: str = "churn_probability", cut: float = 0.5) -> DataFrame:
    c = confusion_counts(scored, label, score, cut)
    p = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    r = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    out = c.withColumns({"accuracy": _ratio(F.col("tp") + F.col("tn"), F.col("n")), "precision": p, "recall": r})
    out = out.withColumn("f1", F.when(F.col("precision") + F.col("recall") > 0, 2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0))
    return out.select("n", "accuracy", "precision", "recall", "f1")


def confusion_matrix(scored: DataFrame, label: str = "is_churned", score: str = "churn_probability", cut: float = 0.5) -> DataFrame:
    c = confusion_counts(scored, label, score, cut)
    return c.selectExpr("stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual, predicted, count)")


def class_report(scored: DataFrame, label: str = "is_churned", score: str = "churn_probability", cut: float = 0.5) -> DataFrame:
    c = confusion_counts(scored, label, score, cut)

    def f1(p, r):
        return F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(0.0)

    p1, r1 = _ratio(F.col("tp"), F.col("tp") + F.col("fp")), _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    p0, r0 = _ratio(F.col("tn"), F.col("tn") + F.col("fn")), _ratio(F.col("tn"), F.col("tn") + F.col("fp"))
    s1, s0 = F.col("tp") + F.col("fn"), F.col("tn") + F.col("fp")
    w = c.select(
        p0.alias("p0"), r0.alias("r0"), f1(p0, r0).alias("f0"), s0.alias("s0"),
        p1.alias("p1"), r1.alias("r1"), f1(p1, r1).alias("f1"), s1.alias("s1"), F.col("n"),
    )
    def wm(a, b):
        return F.when(F.col("n") > 0, (F.col(a) * F.col("s0") + F.col(b) * F.col("s1")) / F.col("n")).otherwise(0.0)

    def entry(name, p, r, f, n):
        return F.struct(F.lit(name).alias("label"), p.alias("precision"), r.alias("recall"), f.alias("f1"), n.alias("support"))

    rows = w.select(
        F.array(
            entry("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
            entry("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
            entry("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2, (F.col("f0") + F.col("f1")) / 2, F.col("n")),
            entry("weighted avg", wm("p0", "p1"), wm("r0", "r1"), wm("f0", "f1"), F.col("n")),
        ).alias("rows")
    )
    return rows.select(F.inline("rows"))


def score_counts(scored: DataFrame, label: str = "is_churned", score: str = "churn_probability") -> DataFrame:
    """Rows per distinct score: pos (label 1) and neg (label 0)."""
    return scored.filter(F.col(score).isNotNull()).groupBy(F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")
    )


def _curve(scored: DataFrame, label: str, score: str) -> DataFrame:
    counts = score_counts(scored, label, score)
    totals = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return running_totals(counts, [], "threshold", ["pos", "neg"], descending=True).crossJoin(F.broadcast(totals))


def roc_curve(scored: DataFrame, label: str = "is_churned", score: str = "churn_probability") -> DataFrame:
    cur = _curve(scored, label, score)
    pts = cur.select(
        "threshold",
        F.when(F.col("N") > 0, F.col("cum_neg") / F.col("N")).alias("fpr"),
        F.when(F.col("P") > 0, F.col("cum_pos") / F.col("P")).alias("tpr"),
    )
    start = scored.sparkSession.range(1).select(F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return start.unionByName(pts).orderBy(F.desc_nulls_first("threshold"))


def pr_curve(scored: DataFrame, label: str = "is_churned", score: str = "churn_probability") -> DataFrame:
    cur = _curve(scored, label, score)
    return cur.select(
        "threshold",
        (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("precision"),
        F.when(F.col("P") > 0, F.col("cum_pos") / F.col("P")).alias("recall"),
    ).orderBy(F.desc("threshold"))


def roc_auc(scored: DataFrame, label: str = "is_churned", score: str = "churn_probability", group: list[str] | None = None) -> DataFrame:
    """Exact AUC: the share of (churned, retained) pairs ordered correctly, ties counting half.
    Optional ``group`` columns give one AUC per group (for example per model)."""
    group = group or []
    counts = count_once(scored.filter(F.col(score).isNotNull()).groupBy(*group, F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")
    ))
    cum = running_totals(counts, group, "threshold", ["neg"])  # ascending: negatives at or below
    pos = F.col("pos").cast("double")  # products of large classes don't fit whole numbers
    pairs = pos * (F.col("cum_neg") - F.col("neg")) + 0.5 * pos * F.col("neg")
    agg = cum.groupBy(*group).agg(F.sum(pairs).alias("_good"), F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"))
    return agg.select(
        *group,
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_good") / (F.col("n_pos").cast("double") * F.col("n_neg"))).alias("auc"),
        "n_pos",
        "n_neg",
    )


def average_precision(scored: DataFrame, label: str = "is_churned", score: str = "churn_probability") -> DataFrame:
    cur = _curve(scored, label, score)
    prec = F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    return cur.agg(F.sum(F.when(F.col("P") > 0, F.col("pos") / F.col("P") * prec)).alias("ap"), F.max("P").alias("P")).select(
        F.when(F.col("P") > 0, F.col("ap")).alias("ap")
    )


def quality_gate(scored: DataFrame, label: str = "is_churned", score: str = "churn_probability", min_auc: float = 0.90, min_accuracy: float = 0.85) -> DataFrame:
    auc = roc_auc(scored, label, score).select("auc")
    acc = classification_metrics(scored, label, score).select("accuracy")
    rng = scored.agg(
        F.count_if((F.col(score) < 0) | (F.col(score) > 1)).cast("double").alias("outside"),
        F.count_distinct((F.col(score) >= 0.5).cast("int")).cast("double").alias("classes"),
    )
    w = auc.crossJoin(acc).crossJoin(rng)
    return w.selectExpr(
        f"stack(4, 'auc', auc, coalesce(auc >= {min_auc}, false), 'accuracy', accuracy, accuracy >= {min_accuracy}, "
        "'score_range', outside, outside = 0, 'both_classes', classes, classes = 2) AS (check, value, passed)"
    )


# Reference SQL (DuckDB) over the raw tables, for the latest stored score of each current player.
def _latest_scores_with():
    from playerlytics.operators.players import CURRENT_PLAYERS_CTE
    from playerlytics.plans.inputs import LATEST_SCORES_CTE

    return "WITH " + CURRENT_PLAYERS_CTE + ", " + LATEST_SCORES_CTE


CLASSIFICATION_METRICS_SQL = _latest_scores_with() + """
, c AS (SELECT count(*) AS n,
    count(*) FILTER (WHERE is_churned = 1 AND churn_probability >= 0.5) AS tp,
    count(*) FILTER (WHERE is_churned <> 1 AND churn_probability >= 0.5) AS fp,
    count(*) FILTER (WHERE is_churned = 1 AND churn_probability < 0.5) AS fn,
    count(*) FILTER (WHERE is_churned <> 1 AND churn_probability < 0.5) AS tn FROM latest_scores)
SELECT n, CASE WHEN n > 0 THEN (tp + tn) / n::DOUBLE ELSE 0 END AS accuracy,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp)::DOUBLE ELSE 0 END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn)::DOUBLE ELSE 0 END AS recall,
  CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn)::DOUBLE ELSE 0 END AS f1
FROM c
"""

CONFUSION_MATRIX_SQL = _latest_scores_with() + """
, grid AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) g(actual, predicted))
SELECT g.actual, g.predicted, count(s.player_id) AS count
FROM grid g LEFT JOIN latest_scores s
  ON s.is_churned = g.actual AND CAST(s.churn_probability >= 0.5 AS INTEGER) = g.predicted
GROUP BY g.actual, g.predicted ORDER BY g.actual, g.predicted
"""

ROC_AUC_SQL = _latest_scores_with() + """
, per AS (SELECT churn_probability AS s, count(*) FILTER (WHERE is_churned = 1) AS pos,
                 count(*) FILTER (WHERE is_churned <> 1) AS neg FROM latest_scores GROUP BY 1),
cum AS (SELECT *, sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - neg AS below FROM per)
SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * below + 0.5 * pos * neg) / (sum(pos) * sum(neg)) END AS auc,
       CAST(sum(pos) AS BIGINT) AS n_pos, CAST(sum(neg) AS BIGINT) AS n_neg
FROM cum
"""
