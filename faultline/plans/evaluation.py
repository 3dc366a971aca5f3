"""Evaluation jobs over ``holdout_scores``: per-run confusion counts, rates,
score histograms, ROC curves and AUC.

Rows with a NULL label, or a NULL or NaN score, are ignored; every other row
counts. A score strictly above 0.5 predicts class 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.operators import evaluation as E
from faultline.operators.ranking import running_sums
from faultline.sources.tables import read_table

RUN = ["run_id"]
# Bins per run for the approximate AUC.
APPROX_AUC_BINS = 400
# Tables with a row of bin borders for each run are broadcast up to this many runs.
BROADCAST_RUNS_LIMIT = 5_000


def scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "holdout_scores")


def confusion_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """tn, fp, fn, tp per evaluation run at the 0.5 threshold."""
    return E.confusion(scores(spark, base_dir), RUN)


COUNTED_SQL = """
counted AS (SELECT run_id, label, score, CAST(score > 0.5::DOUBLE AS INTEGER) AS pred
            FROM holdout_scores WHERE label IS NOT NULL AND (isfinite(score) OR isinf(score)))"""

CONFUSION_COUNTS_SQL = f"""
WITH {COUNTED_SQL}
SELECT run_id,
  CAST(count(*) FILTER (WHERE label = 0 AND pred = 0) AS BIGINT) AS tn,
  CAST(count(*) FILTER (WHERE label = 0 AND pred = 1) AS BIGINT) AS fp,
  CAST(count(*) FILTER (WHERE label = 1 AND pred = 0) AS BIGINT) AS fn,
  CAST(count(*) FILTER (WHERE label = 1 AND pred = 1) AS BIGINT) AS tp
FROM counted GROUP BY run_id
"""


def precision_recall_f1(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision, recall and F1 of the positive class per run."""
    return E.with_rates(E.confusion(scores(spark, base_dir), RUN)).select("run_id", "precision", "recall", "f1")


RATES_SQL = f"""
WITH c AS ({CONFUSION_COUNTS_SQL}),
r AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
                CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall FROM c)
SELECT *, CASE WHEN tp > 0 THEN 2 * precision * recall / (precision + recall) END AS f1 FROM r
"""

PRECISION_RECALL_F1_SQL = f"SELECT run_id, precision, recall, f1 FROM ({RATES_SQL}) AS r"


def decision_point(spark: SparkSession, base_dir: str) -> DataFrame:
    """False and true positive rates of the 0.5 threshold per run."""
    return E.decision_rates(E.confusion(scores(spark, base_dir), RUN)).select("run_id", "fpr", "tpr")


DECISION_POINT_SQL = f"""
SELECT run_id, CASE WHEN fp + tn > 0 THEN fp / (fp + tn) END AS fpr,
               CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS tpr
FROM ({CONFUSION_COUNTS_SQL}) AS c
"""


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact area under the ROC curve per run, ties counting one half."""
    return E.roc_auc(scores(spark, base_dir), RUN)


ROC_AUC_SQL = f"""
WITH {COUNTED_SQL},
pn AS (SELECT run_id, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label <> 1) AS n
       FROM counted GROUP BY run_id),
pairs AS (SELECT a.run_id, sum(CASE WHEN a.score > b.score THEN 1.0::DOUBLE WHEN a.score = b.score THEN 0.5::DOUBLE ELSE 0::DOUBLE END) AS w
          FROM counted a JOIN counted b ON a.run_id = b.run_id AND a.label = 1 AND b.label <> 1
          GROUP BY a.run_id)
SELECT pn.run_id, CASE WHEN p > 0 AND n > 0 THEN CAST(w AS DOUBLE) / (p * n) END AS auc
FROM pn LEFT JOIN pairs ON pn.run_id = pairs.run_id
"""


def roc_curve_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Thinned ROC curve per run with both classes."""
    return E.roc_points(scores(spark, base_dir), RUN)


ROC_CURVE_POINTS_SQL = f"""
WITH {COUNTED_SQL},
s AS (SELECT run_id, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
      FROM counted GROUP BY run_id, score),
c AS (SELECT run_id, score, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
             sum(pos) OVER (PARTITION BY run_id) AS P, sum(neg) OVER (PARTITION BY run_id) AS N
      FROM s WINDOW w AS (PARTITION BY run_id ORDER BY score DESC ROWS UNBOUNDED PRECEDING)),
t AS (SELECT *, lag(tp) OVER w AS ptp, lag(fp) OVER w AS pfp, lead(tp) OVER w AS ntp, lead(fp) OVER w AS nfp
      FROM c WHERE P > 0 AND N > 0 WINDOW w AS (PARTITION BY run_id ORDER BY score DESC)),
k AS (SELECT run_id, score, tp, fp, P, N FROM t
      WHERE NOT (ptp IS NOT NULL AND ntp IS NOT NULL AND tp - ptp = ntp - tp AND fp - pfp = nfp - fp)
      UNION ALL
      SELECT DISTINCT run_id, 'Infinity'::DOUBLE, 0, 0, P, N FROM t)
SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY score DESC) - 1 AS INTEGER) AS point,
       score AS threshold, fp / N AS fpr, tp / P AS tpr
FROM k
"""


def class_score_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, minimum, maximum and mean score per run and true class."""
    return E.class_summary(scores(spark, base_dir), RUN)


CLASS_SCORE_SUMMARY_SQL = f"""
WITH {COUNTED_SQL}
SELECT run_id, label, count(*) AS n, min(score) AS min_score, max(score) AS max_score, avg(score) AS mean_score
FROM counted GROUP BY run_id, label
"""


def score_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    """25-bin density histogram of scores per run and true class."""
    return E.score_histogram(scores(spark, base_dir), RUN)


SCORE_HISTOGRAMS_SQL = f"""
WITH {COUNTED_SQL},
b AS (SELECT run_id, label, count(*) AS cnt,
             CASE WHEN min(score) = max(score) THEN min(score) - 0.5::DOUBLE ELSE min(score) END AS lo,
             CASE WHEN min(score) = max(score) THEN max(score) + 0.5::DOUBLE ELSE max(score) END AS hi
      FROM counted GROUP BY run_id, label),
g AS (SELECT run_id, label, cnt, lo, (hi - lo) / 25 AS w, unnest(range(25)) AS bin FROM b),
x AS (SELECT g.run_id, g.label, g.bin, g.lo + g.bin * g.w AS lower, g.lo + (g.bin + 1) * g.w AS upper, g.cnt, g.w
      FROM g)
SELECT x.run_id, x.label, CAST(x.bin AS INTEGER) AS bin, x.lower, x.upper,
       CAST(count(c.score) AS BIGINT) AS n, count(c.score) / (x.cnt * x.w) AS density
FROM x LEFT JOIN counted c ON c.run_id = x.run_id AND c.label = x.label
  AND c.score >= x.lower AND (c.score < x.upper OR (x.bin = 24))
GROUP BY x.run_id, x.label, x.bin, x.lower, x.upper, x.cnt, x.w
"""


def evaluate_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classifier report per run: confusion counts, precision, recall, F1, AUC."""
    return E.classifier_report(scores(spark, base_dir), RUN).select(
        "run_id", "tn", "fp", "fn", "tp", "precision", "recall", "f1", "auc"
    )


EVALUATE_CLASSIFIER_SQL = f"""
SELECT r.run_id, tn, fp, fn, tp, precision, recall, f1, a.auc
FROM ({RATES_SQL}) AS r JOIN ({ROC_AUC_SQL}) AS a ON r.run_id = a.run_id
"""


def threshold_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, precision, recall and F1 per run at every distinct score as the threshold;
    scores at or above it predict class 1."""
    at = running_sums(E.score_counts(scores(spark, base_dir), RUN), RUN, "score", ["pos", "neg"], descending=True)
    positives = confusion_counts(spark, base_dir).select("run_id", (F.col("tp") + F.col("fn")).alias("_p"))
    tp, fp = F.col("pos_cum"), F.col("neg_cum")
    precision, recall = tp / (tp + fp), F.when(F.col("_p") > 0, tp / F.col("_p"))
    return at.join(positives, "run_id").select(
        "run_id", F.col("score").alias("threshold"), tp.alias("tp"), fp.alias("fp"), (F.col("_p") - tp).alias("fn"),
        precision.alias("precision"), recall.alias("recall"), F.when(tp > 0, 2 * precision * recall / (precision + recall)).alias("f1"),
    )


THRESHOLD_SWEEP_SQL = f"""
WITH {COUNTED_SQL},
s AS (SELECT run_id, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
      FROM counted GROUP BY run_id, score),
c AS (SELECT run_id, score AS threshold, CAST(sum(pos) OVER w AS BIGINT) AS tp, CAST(sum(neg) OVER w AS BIGINT) AS fp,
             CAST(sum(pos) OVER (PARTITION BY run_id) AS BIGINT) AS p
      FROM s WINDOW w AS (PARTITION BY run_id ORDER BY score DESC ROWS UNBOUNDED PRECEDING)),
r AS (SELECT *, p - tp AS fn, tp / (tp + fp) AS precision, CASE WHEN p > 0 THEN tp / p END AS recall FROM c)
SELECT run_id, threshold, tp, fp, fn, precision, recall,
       CASE WHEN tp > 0 THEN 2 * precision * recall / (precision + recall) END AS f1 FROM r
"""


def approx_roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """AUC per run from scores put into bins of about equal row count, whatever their
    range. Only tied scores can fill a bin with more than its share, and ties
    earn half credit anyway, so the error stays below 1 / APPROX_AUC_BINS."""
    df = E.counted(scores(spark, base_dir))
    cuts = df.groupBy("run_id").agg(
        F.percentile_approx("score", F.array(*(F.lit(i / APPROX_AUC_BINS) for i in range(1, APPROX_AUC_BINS))), 10_000).alias("_cuts")
    )
    right = F.broadcast(cuts) if cuts.count() <= BROADCAST_RUNS_LIMIT else cuts
    # Find the bin in two steps: first among every 20th cut, then among the cuts before it.
    score, step = F.col("score"), 20
    passed = lambda a: F.size(F.filter(a, lambda c: c < score))
    coarse = passed(F.transform(F.sequence(F.lit(step), F.lit(APPROX_AUC_BINS - 1), F.lit(step)), lambda i: F.get("_cuts", i - 1)))
    binned = df.join(right, "run_id").withColumn("_from", coarse * step)
    fine = passed(F.slice("_cuts", F.col("_from") + 1, F.lit(step)))
    return E.roc_auc(binned.withColumn("score", (F.col("_from") + fine).cast("double")), RUN)
