"""Evaluation of churn scores: AUC, ROC curves, recall-target thresholds,
confusion counts and per-class reports.

Input rows are (group, score, label) with label 0 or 1, for example one row per
scored session with the model version as the group. Every metric is a Spark
aggregate over all rows; nothing is collected to the driver. The ROC family
shares ``score_curve``: one row per (group, distinct score) with exact
cumulative counts, built with ``running_totals`` so that no single task sorts
all scores of a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.operators.ordering import BROADCAST_ROWS, running_totals
from churnwise.sources.tables import materialize

RECALL_TARGETS = [0.6, 0.7, 0.8, 0.9, 1.0]
GROUP = "modelVersion"


def _div(num: Column, den: Column) -> Column:
    """num / den as a double, 0.0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when the denominator is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def _small(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only after checking that it is small."""
    return F.broadcast(df) if df.count() <= limit else df


def labelled_scores(
    scores: DataFrame, score_col: str = "probability_1", label_col: str = "churn", group: str = GROUP
) -> DataFrame:
    """Evaluation rows: exact repeats count once, rows without a label are left out."""
    rows = scores.distinct().where(F.col(label_col).isNotNull())
    return rows.select(F.col(group), F.col(score_col).alias("score"), F.col(label_col).alias("label"))


def score_curve(rows: DataFrame, group: str = GROUP) -> DataFrame:
    """One row per (group, distinct score): ``pos``/``neg`` rows at that score,
    ``tp``/``fp`` rows scoring at least it, group totals ``P``/``N``, the
    1-based ascending position ``cum_rows`` and the group's ``n_scores``."""
    per = rows.groupBy(group, "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    )
    per = materialize(per, "score_counts")
    totals = per.groupBy(group).agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.count(F.lit(1)).alias("n_scores")
    )
    cum = running_totals(per, [group], "score", ["pos", "neg"])
    curve = cum.join(_small(totals), group)
    return curve.withColumns(
        {
            "tp": F.col("P") - F.col("cum_pos") + F.col("pos"),
            "fp": F.col("N") - F.col("cum_neg") + F.col("neg"),
        }
    ).drop("cum_pos", "cum_neg")


def roc_auc(curve: DataFrame, group: str = GROUP) -> DataFrame:
    """Exact area under the ROC curve per group: the chance that a positive
    scores above a negative, ties counting one half. Null without both classes."""
    # Positives at this score outrank every lower-scored negative and tie with
    # the negatives at this score: a count per distinct score, no pairing.
    below = F.col("N") - F.col("fp")
    wins = F.col("pos").cast("double") * (below.cast("double") + 0.5 * F.col("neg").cast("double"))
    agg = curve.groupBy(group).agg(
        F.sum(wins).alias("_wins"), F.first("P").alias("positives"), F.first("N").alias("negatives")
    )
    auc = F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0),
        F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives").cast("double")),
    )
    return agg.select(group, auc.alias("auc"), F.col("positives").cast("long"), F.col("negatives").cast("long"))


def roc_points(curve: DataFrame, group: str = GROUP, drop_intermediate: bool = True) -> DataFrame:
    """ROC points, highest threshold first, plus the origin (threshold null).

    With ``drop_intermediate`` an inner point is dropped when its tp and fp
    steps from the previous point equal those to the next one; the highest and
    lowest scores always stay. The step into a point equals that score's own
    (pos, neg) counts, so the test needs only the next lower score's counts,
    fetched by an equi-join on the position, not a window over the group.
    """
    points = curve
    if drop_intermediate:
        lower = curve.select(
            group,
            (F.col("cum_rows") + 1).alias("cum_rows"),
            F.col("pos").alias("_pos_next"),
            F.col("neg").alias("_neg_next"),
        )
        points = curve.join(lower, [group, "cum_rows"], "left")
        inner = (F.col("cum_rows") > 1) & (F.col("cum_rows") < F.col("n_scores"))
        same = (F.col("pos") == F.col("_pos_next")) & (F.col("neg") == F.col("_neg_next"))
        points = points.where(~(inner & F.coalesce(same, F.lit(False))))
    kept = points.select(
        group,
        F.col("score").alias("threshold"),
        F.col("tp").cast("long").alias("tp"),
        F.col("fp").cast("long").alias("fp"),
        _ratio(F.col("tp"), F.col("P")).alias("tpr"),
        _ratio(F.col("fp"), F.col("N")).alias("fpr"),
    )
    origin = curve.select(group).distinct().select(
        group,
        F.lit(None).cast("double").alias("threshold"),
        F.lit(0).cast("long").alias("tp"),
        F.lit(0).cast("long").alias("fp"),
        F.lit(0.0).alias("tpr"),
        F.lit(0.0).alias("fpr"),
    )
    return kept.unionByName(origin)


def _with_targets(df: DataFrame, targets: list[float]) -> DataFrame:
    """Repeat each row once per recall target (a fixed, small factor)."""
    return df.withColumn("target", F.explode(F.array(*[F.lit(float(t)) for t in targets])))


def threshold_for_recall(
    points: DataFrame, targets: list[float] = RECALL_TARGETS, group: str = GROUP
) -> DataFrame:
    """Per (group, target): the largest threshold among ``points`` whose tpr
    reaches the target; null when none does."""
    grid = _with_targets(points.select(group).distinct(), targets)
    reached = _with_targets(points.where(F.col("threshold").isNotNull()), targets).where(
        F.col("tpr") >= F.col("target")
    )
    best = reached.groupBy(group, "target").agg(F.max("threshold").alias("threshold"))
    return grid.join(best, [group, "target"], "left").select(group, "target", "threshold")


def confusion_at(rows: DataFrame, thresholds: DataFrame, group: str = GROUP) -> DataFrame:
    """Confusion counts per (group, target) when predicting 1 for score >=
    threshold; a null threshold predicts nothing positive.

    The thresholds table has a handful of rows per group and is broadcast after
    a size check, so the rows are scanned once and never shuffled.
    """
    joined = rows.join(_small(thresholds), group)
    pred = F.coalesce(F.col("score") >= F.col("threshold"), F.lit(False))
    label = F.col("label") == 1
    counts = joined.groupBy(group, "target").agg(
        F.first("threshold").alias("threshold"),
        F.count_if(pred & label).alias("tp"),
        F.count_if(pred & ~label).alias("fp"),
        F.count_if(~pred & ~label).alias("tn"),
        F.count_if(~pred & label).alias("fn"),
    )
    # Groups and targets with no rows at all still get zero counts.
    full = thresholds.join(counts.drop("threshold"), [group, "target"], "left")
    return full.select(
        group,
        "target",
        "threshold",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("tp", "fp", "tn", "fn")],
    )


def positive_class_metrics(counts: DataFrame) -> DataFrame:
    """Add positive-class precision, recall and F1 (0.0 on a zero denominator)."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    precision = _div(tp, tp + fp)
    recall = _div(tp, tp + fn)
    f1 = _div(2 * precision * recall, precision + recall)
    return counts.withColumns({"precision": precision, "recall": recall, "f1": f1})


def _class_stats(counts: DataFrame) -> DataFrame:
    tp, fp, tn, fn = F.col("tp"), F.col("fp"), F.col("tn"), F.col("fn")
    cols = {
        "p1": _div(tp, tp + fp),
        "r1": _div(tp, tp + fn),
        "s1": (tp + fn).cast("long"),
        "p0": _div(tn, tn + fn),
        "r0": _div(tn, tn + fp),
        "s0": (tn + fp).cast("long"),
    }
    out = counts.withColumns(cols)
    return out.withColumns(
        {
            "f1_1": _div(2 * F.col("p1") * F.col("r1"), F.col("p1") + F.col("r1")),
            "f1_0": _div(2 * F.col("p0") * F.col("r0"), F.col("p0") + F.col("r0")),
            "total": (F.col("s0") + F.col("s1")).cast("long"),
        }
    )


def classification_report(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy, macro and
    weighted rows, for every row of confusion ``counts`` identified by ``keys``."""
    s = _class_stats(counts)
    total = F.col("total")

    def weighted(a: str, b: str) -> Column:
        return _div(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), total)

    rows = {
        "0": (F.col("p0"), F.col("r0"), F.col("f1_0"), F.col("s0")),
        "1": (F.col("p1"), F.col("r1"), F.col("f1_1"), F.col("s1")),
        "accuracy": (
            F.lit(None).cast("double"),
            F.lit(None).cast("double"),
            _div(F.col("tp") + F.col("tn"), total),
            total,
        ),
        "macro avg": (
            (F.col("p0") + F.col("p1")) / 2,
            (F.col("r0") + F.col("r1")) / 2,
            (F.col("f1_0") + F.col("f1_1")) / 2,
            total,
        ),
        "weighted avg": (weighted("p0", "p1"), weighted("r0", "r1"), weighted("f1_0", "f1_1"), total),
    }
    entries = [
        F.struct(
            F.lit(name).alias("row_label"),
            p.alias("precision"),
            r.alias("recall"),
            f.alias("f1"),
            sup.cast("long").alias("support"),
        )
        for name, (p, r, f, sup) in rows.items()
    ]
    exploded = s.select(*keys, F.explode(F.array(*entries)).alias("_r"))
    return exploded.select(*keys, "_r.row_label", "_r.precision", "_r.recall", "_r.f1", "_r.support")


def default_counts(rows: DataFrame, cutoff: float = 0.5, group: str = GROUP) -> DataFrame:
    """Confusion counts per group at the model's default decision: predict 1
    when the score is strictly above ``cutoff``."""
    pred = F.col("score") > cutoff
    label = F.col("label") == 1
    return rows.groupBy(group).agg(
        F.count_if(pred & label).cast("long").alias("tp"),
        F.count_if(pred & ~label).cast("long").alias("fp"),
        F.count_if(~pred & ~label).cast("long").alias("tn"),
        F.count_if(~pred & label).cast("long").alias("fn"),
    )


def weighted_metrics(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Support-weighted F1, precision and recall of the two classes."""
    s = _class_stats(counts)
    total = F.col("total")

    def weighted(a: str, b: str) -> Column:
        return _div(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), total)

    return s.select(
        *keys,
        weighted("f1_0", "f1_1").alias("weighted_f1"),
        weighted("p0", "p1").alias("weighted_precision"),
        weighted("r0", "r1").alias("weighted_recall"),
    )


def confusion_matrix(counts: DataFrame, group: str = GROUP) -> DataFrame:
    """Actual-by-predicted counts, one row per (group, actual class)."""
    entries = F.array(
        F.struct(F.lit(0).alias("actual"), F.col("tn").alias("predicted_0"), F.col("fp").alias("predicted_1")),
        F.struct(F.lit(1).alias("actual"), F.col("fn").alias("predicted_0"), F.col("tp").alias("predicted_1")),
    )
    out = counts.select(group, F.explode(entries).alias("_r"))
    return out.select(group, "_r.actual", "_r.predicted_0", "_r.predicted_1")


def model_version_comparison(rows: DataFrame, group: str = GROUP, key: str = "sessionId") -> DataFrame:
    """Compare groups on the keys that every group scored (with a label).

    ``rows`` holds ``key`` besides (group, score, label). Per group: number of
    shared rows, exact AUC, default-decision weighted F1 and the AUC rank
    (1 + groups with a strictly higher AUC; a null AUC ranks last). The rank is
    taken over one row per group, so its window is bounded by the group count.
    """
    n_groups = rows.select(group).distinct().count()
    shared_keys = rows.groupBy(key).agg(F.count_distinct(group).alias("_g")).where(F.col("_g") == n_groups)
    shared = rows.join(shared_keys.select(key), key, "left_semi")
    auc = roc_auc(score_curve(shared, group), group).select(group, "auc")
    f1 = weighted_metrics(default_counts(shared, group=group), [group]).select(group, "weighted_f1")
    sizes = shared.groupBy(group).agg(F.count(F.lit(1)).alias("sessions"))
    table = sizes.join(auc, group, "left").join(f1, group, "left")
    ranked = table.withColumn(
        "auc_rank", F.rank().over(Window.orderBy(F.col("auc").desc_nulls_last())).cast("int")
    )
    return ranked.select(group, F.col("sessions").cast("long"), "auc", "weighted_f1", "auc_rank")


# --- approximate curves ------------------------------------------------------

# Parts that the sketched quantiles cut the scores of each class into. Neighbouring points are
# then under 0.01 apart, and there are at most four times as many points.
APPROX_PARTS = 160


def approx_roc_points(rows: DataFrame, group: str = GROUP, parts: int = APPROX_PARTS) -> DataFrame:
    """A bounded number of ROC points per group, each with its exact tpr and fpr.

    Quantile sketches of the positive and of the negative scores, merged over all tasks, give cut
    points. One more pass counts the rows on and between them; no curve over all
    distinct scores is built. The highest and the lowest score are always among the points.
    """
    shares = F.array(*[F.lit(i / parts) for i in range(parts + 1)])
    of_class = [F.percentile_approx(F.when(F.col("label") == c, F.col("score")), shares, F.lit(20 * parts)) for c in (0, 1)]
    none = F.array().cast("array<double>")
    cuts = F.array_sort(F.array_distinct(F.concat(F.array(F.max("score")), *[F.coalesce(q, none) for q in of_class])))
    cuts = _small(materialize(rows.groupBy(group).agg(cuts.alias("_cuts")), "score_cuts"))
    passed = F.size(F.filter("_cuts", lambda cut: cut <= F.col("score")))
    placed = rows.join(cuts, group).withColumn("_passed", passed)
    on_cut = F.coalesce(F.get("_cuts", F.col("_passed") - 1) == F.col("score"), F.lit(False))
    counts = placed.groupBy(group, "_passed", (~on_cut).alias("_above")).agg(
        F.min("score").alias("threshold"), F.count_if(F.col("label") == 1).alias("_pos"), F.count_if(F.col("label") == 0).alias("_neg")
    )
    every = Window.partitionBy(group)  # a bounded number of rows per group
    reached = every.orderBy(F.desc("_passed"), F.desc("_above"))
    rates = [_ratio(F.sum(c).over(reached), F.sum(c).over(every)).alias(name) for c, name in (("_pos", "tpr"), ("_neg", "fpr"))]
    return counts.select(group, "threshold", *rates)


def approx_roc_auc(points: DataFrame, group: str = GROUP) -> DataFrame:
    """Trapezoidal AUC over approximate ROC points (plus the origin).

    Points per group are bounded by the grid, so ordering them in one window
    per group is cheap.
    """
    order = Window.partitionBy(group).orderBy(F.col("threshold").desc())
    with_prev = points.withColumns(
        {
            "_pt": F.coalesce(F.lag("tpr").over(order), F.lit(0.0)),
            "_pf": F.coalesce(F.lag("fpr").over(order), F.lit(0.0)),
        }
    )
    area = (F.col("fpr") - F.col("_pf")) * (F.col("tpr") + F.col("_pt")) / 2
    agg = with_prev.groupBy(group).agg(
        F.sum(area).alias("_area"), F.max(F.col("tpr").isNull() | F.col("fpr").isNull()).alias("_undefined")
    )
    return agg.select(group, F.when(~F.col("_undefined"), F.col("_area")).alias("auc"))


def approx_threshold_for_recall(
    points: DataFrame, targets: list[float] = RECALL_TARGETS, group: str = GROUP
) -> DataFrame:
    """Per (group, target): the highest approximate point reaching the target,
    with its exact tpr and fpr; nulls when no point does."""
    point = F.struct(F.col("threshold").alias("threshold"), "tpr", "fpr")
    grid = _with_targets(points.select(group).distinct(), targets)
    reached = _with_targets(points, targets).where(F.col("tpr") >= F.col("target"))
    best = reached.groupBy(group, "target").agg(F.max_by(point, F.col("threshold")).alias("_b"))
    out = grid.join(best, [group, "target"], "left")
    return out.select(group, "target", "_b.threshold", "_b.tpr", "_b.fpr")


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect), run by the tests, over a view named scored_sessions.

_EVAL_TEMPLATE = """
WITH rows AS (
  SELECT modelVersion, probability_1 AS score, churn AS label, sessionId, userId, scoredAt
  FROM (SELECT DISTINCT * FROM scored_sessions) WHERE churn IS NOT NULL
),
per AS (
  SELECT modelVersion, score, count(*) FILTER (WHERE label = 1) AS pos,
         count(*) FILTER (WHERE label = 0) AS neg
  FROM rows GROUP BY modelVersion, score
),
tot AS (SELECT modelVersion, sum(pos) AS P, sum(neg) AS N FROM per GROUP BY modelVersion),
curve AS (
  SELECT per.*, tot.P, tot.N,
    sum(pos) OVER d AS tp, sum(neg) OVER d AS fp,
    lead(pos) OVER d AS pos_next, lead(neg) OVER d AS neg_next,
    row_number() OVER d AS rn, count(*) OVER (PARTITION BY per.modelVersion) AS n_scores
  FROM per JOIN tot USING (modelVersion)
  WINDOW d AS (PARTITION BY per.modelVersion ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
points AS (
  SELECT modelVersion, score AS threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
         CASE WHEN P > 0 THEN tp / P END AS tpr, CASE WHEN N > 0 THEN fp / N END AS fpr
  FROM curve
  WHERE rn = 1 OR rn = n_scores OR NOT (pos = pos_next AND neg = neg_next)
  UNION ALL
  SELECT modelVersion, NULL, 0, 0, 0.0, 0.0 FROM tot
),
targets AS (SELECT CAST(unnest([0.6, 0.7, 0.8, 0.9, 1.0]) AS DOUBLE) AS target),
thresholds AS (
  SELECT v.modelVersion, t.target,
         max(p.threshold) FILTER (WHERE p.tpr >= t.target AND p.threshold IS NOT NULL) AS threshold
  FROM tot v CROSS JOIN targets t LEFT JOIN points p ON p.modelVersion = v.modelVersion
  GROUP BY v.modelVersion, t.target
),
{COUNTS}
default_counts AS (
  SELECT modelVersion,
    CAST(count(*) FILTER (WHERE score > 0.5 AND label = 1) AS BIGINT) AS tp,
    CAST(count(*) FILTER (WHERE score > 0.5 AND label = 0) AS BIGINT) AS fp,
    CAST(count(*) FILTER (WHERE score <= 0.5 AND label = 0) AS BIGINT) AS tn,
    CAST(count(*) FILTER (WHERE score <= 0.5 AND label = 1) AS BIGINT) AS fn
  FROM rows GROUP BY modelVersion
)"""


def _counts_sql(prefix: str, thresholds: str) -> str:
    """Confusion counts and positive-class metrics at the thresholds of CTE
    ``thresholds``, as CTEs ``<prefix>counts``, ``<prefix>metrics`` and
    ``<prefix>metrics_f1``."""
    return f"""{prefix}counts AS (
  SELECT h.modelVersion, h.target, h.threshold,
    CAST(count(*) FILTER (WHERE r.score >= h.threshold AND r.label = 1) AS BIGINT) AS tp,
    CAST(count(*) FILTER (WHERE r.score >= h.threshold AND r.label = 0) AS BIGINT) AS fp,
    CAST(count(*) FILTER (WHERE (h.threshold IS NULL OR r.score < h.threshold) AND r.label = 0) AS BIGINT) AS tn,
    CAST(count(*) FILTER (WHERE (h.threshold IS NULL OR r.score < h.threshold) AND r.label = 1) AS BIGINT) AS fn
  FROM {thresholds} h JOIN rows r ON r.modelVersion = h.modelVersion
  GROUP BY h.modelVersion, h.target, h.threshold
),
{prefix}metrics AS (
  SELECT *,
    CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
    CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall
  FROM {prefix}counts
),
{prefix}metrics_f1 AS (
  SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
  FROM {prefix}metrics
),"""


EVAL_ROWS_CTE = _EVAL_TEMPLATE.replace(
    "{COUNTS}",
    _counts_sql("", "thresholds")
    + """
report_thresholds AS (
  SELECT h.modelVersion, h.target, CASE WHEN t.P > 0 AND t.N > 0 THEN h.threshold END AS threshold
  FROM thresholds h JOIN tot t USING (modelVersion)
),
"""
    + _counts_sql("report_", "report_thresholds"),
)


def _class_sql(source: str) -> str:
    return f"""
class_stats AS (
  SELECT *,
    CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS p1,
    CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS r1,
    tp + fn AS s1,
    CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0.0 END AS p0,
    CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0.0 END AS r0,
    tn + fp AS s0
  FROM {source}
),
class_f1 AS (
  SELECT *,
    CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0.0 END AS f1_1,
    CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0.0 END AS f1_0,
    s0 + s1 AS total
  FROM class_stats
)"""


ROC_AUC_SQL = f"""{EVAL_ROWS_CTE}
SELECT modelVersion,
  CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(pos * (N - fp + 0.5 * neg)) / (max(P) * max(N)) END AS auc,
  CAST(max(P) AS BIGINT) AS positives, CAST(max(N) AS BIGINT) AS negatives
FROM curve GROUP BY modelVersion
"""

ROC_CURVE_SQL = f"{EVAL_ROWS_CTE}\nSELECT modelVersion, threshold, tp, fp, tpr, fpr FROM points"

THRESHOLD_FOR_RECALL_SQL = f"{EVAL_ROWS_CTE}\nSELECT modelVersion, target, threshold FROM thresholds"

THRESHOLD_METRICS_SQL = f"""{EVAL_ROWS_CTE}
SELECT modelVersion, target, threshold, tp, fp, tn, fn, precision, recall, f1 FROM metrics_f1
"""

WEIGHTED_METRICS_SQL = f"""{EVAL_ROWS_CTE},{_class_sql('default_counts')}
SELECT modelVersion,
  CASE WHEN total > 0 THEN (f1_0 * s0 + f1_1 * s1) / total ELSE 0.0 END AS weighted_f1,
  CASE WHEN total > 0 THEN (p0 * s0 + p1 * s1) / total ELSE 0.0 END AS weighted_precision,
  CASE WHEN total > 0 THEN (r0 * s0 + r1 * s1) / total ELSE 0.0 END AS weighted_recall
FROM class_f1
"""

CONFUSION_MATRIX_SQL = f"""{EVAL_ROWS_CTE}
SELECT modelVersion, 0 AS actual, tn AS predicted_0, fp AS predicted_1 FROM default_counts
UNION ALL
SELECT modelVersion, 1 AS actual, fn AS predicted_0, tp AS predicted_1 FROM default_counts
"""

CLASSIFICATION_REPORT_SQL = f"""{EVAL_ROWS_CTE},{_class_sql('counts')}
SELECT modelVersion, target, '0' AS row_label, p0 AS precision, r0 AS recall, f1_0 AS f1,
       CAST(s0 AS BIGINT) AS support FROM class_f1
UNION ALL
SELECT modelVersion, target, '1', p1, r1, f1_1, CAST(s1 AS BIGINT) FROM class_f1
UNION ALL
SELECT modelVersion, target, 'accuracy', NULL, NULL,
       CASE WHEN total > 0 THEN (tp + tn) / total ELSE 0.0 END, CAST(total AS BIGINT) FROM class_f1
UNION ALL
SELECT modelVersion, target, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2,
       CAST(total AS BIGINT) FROM class_f1
UNION ALL
SELECT modelVersion, target, 'weighted avg',
       CASE WHEN total > 0 THEN (p0 * s0 + p1 * s1) / total ELSE 0.0 END,
       CASE WHEN total > 0 THEN (r0 * s0 + r1 * s1) / total ELSE 0.0 END,
       CASE WHEN total > 0 THEN (f1_0 * s0 + f1_1 * s1) / total ELSE 0.0 END,
       CAST(total AS BIGINT) FROM class_f1
"""

MODEL_VERSION_COMPARISON_SQL = """
WITH rows AS (
  SELECT modelVersion, probability_1 AS score, churn AS label, sessionId
  FROM (SELECT DISTINCT * FROM scored_sessions) WHERE churn IS NOT NULL
),
shared_keys AS (
  SELECT sessionId FROM rows GROUP BY sessionId
  HAVING count(DISTINCT modelVersion) = (SELECT count(DISTINCT modelVersion) FROM rows)
),
shared AS (SELECT * FROM rows WHERE sessionId IN (SELECT sessionId FROM shared_keys)),
ranked AS (
  SELECT modelVersion, label,
    rank() OVER (PARTITION BY modelVersion ORDER BY score)
      + (count(*) OVER (PARTITION BY modelVersion, score) - 1) / 2.0 AS avg_rank
  FROM shared
),
rank_sums AS (
  SELECT modelVersion, sum(avg_rank) FILTER (WHERE label = 1) AS positive_ranks FROM ranked GROUP BY modelVersion
),
stats AS (
  SELECT modelVersion, count(*) AS sessions,
    count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label = 0) AS N,
    count(*) FILTER (WHERE score > 0.5 AND label = 1) AS tp,
    count(*) FILTER (WHERE score > 0.5 AND label = 0) AS fp,
    count(*) FILTER (WHERE score <= 0.5 AND label = 0) AS tn,
    count(*) FILTER (WHERE score <= 0.5 AND label = 1) AS fn
  FROM shared GROUP BY modelVersion
),
cls AS (
  SELECT s.*, CASE WHEN P > 0 AND N > 0 THEN (w.positive_ranks - P * (P + 1) / 2.0) / (P * N) END AS auc,
    CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS p1,
    CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS r1,
    CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0.0 END AS p0,
    CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0.0 END AS r0
  FROM stats s LEFT JOIN rank_sums w USING (modelVersion)
),
f1s AS (
  SELECT *,
    CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0.0 END AS f1_1,
    CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0.0 END AS f1_0
  FROM cls
)
SELECT modelVersion, CAST(sessions AS BIGINT) AS sessions, auc,
  (f1_0 * (tn + fp) + f1_1 * (tp + fn)) / sessions AS weighted_f1,
  CAST(rank() OVER (ORDER BY auc DESC NULLS LAST) AS INTEGER) AS auc_rank
FROM f1s
"""

APPLY_THRESHOLD_SQL = """
SELECT sessionId, userId, modelVersion, probability_1, churn,
       CAST(probability_1 >= 0.5 AS INTEGER) AS prediction
FROM scored_sessions
"""

RETENTION_TARGET_LIST_SQL = f"""{EVAL_ROWS_CTE},
version_thresholds AS (
  SELECT v.target, max(p.threshold) FILTER (WHERE p.tpr >= v.target AND p.threshold IS NOT NULL) AS threshold
  FROM (SELECT 0.6::DOUBLE AS target) v
  LEFT JOIN points p ON p.modelVersion = 'lr-2025.04'
  GROUP BY v.target
),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY userId ORDER BY scoredAt DESC, probability_1 DESC, sessionId DESC) AS rn
  FROM (SELECT DISTINCT * FROM scored_sessions) WHERE modelVersion = 'lr-2025.04'
)
SELECT userId, sessionId, scoredAt, probability_1 FROM latest
WHERE rn = 1 AND probability_1 >= (SELECT threshold FROM version_thresholds)
"""
