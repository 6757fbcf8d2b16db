"""DuckDB SQL equivalents of the queries in `scores`."""

_VALID_SCORES_CTE = (
    "usable AS (SELECT * FROM fold_scores WHERE outcome IN (0, 1) AND isfinite(score))"
)

_POSITIVE_CLASS_METRICS = """
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""


def _build_binary_metrics_sql(predicted_positive: str) -> str:
    return f"""
WITH {_VALID_SCORES_CTE}
SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy, {_POSITIVE_CLASS_METRICS}
FROM (
    SELECT run_id, fold, side,
           count(*) FILTER ({predicted_positive} AND outcome = 1) AS tp,
           count(*) FILTER ({predicted_positive} AND outcome = 0) AS fp,
           count(*) FILTER (NOT {predicted_positive} AND outcome = 1) AS fn,
           count(*) FILTER (NOT {predicted_positive} AND outcome = 0) AS tn
    FROM usable GROUP BY ALL
)"""


THRESHOLD_PREDICTIONS = """
SELECT run_id, fold, sample_id, (p >= 0.45)::INT AS at_default, (p >= 0.5)::INT AS at_half,
       (p > 0.5)::INT AS by_model
FROM (SELECT *, CASE WHEN isfinite(score) THEN score END AS p FROM fold_scores)
WHERE side = 'valid'
"""

BINARY_METRICS = _build_binary_metrics_sql("score > 0.5")

VALIDATION_AT_DEFAULT_THRESHOLD = f"""
SELECT * EXCLUDE (side) FROM ({_build_binary_metrics_sql("score >= 0.45")}) WHERE side = 'valid'
"""

THRESHOLD_METRICS = f"""
SELECT run_id, metric, count(*)::INT AS n_folds, list(x ORDER BY fold) AS fold_values,
       avg(x) AS mean, stddev_pop(x) AS std
FROM ({VALIDATION_AT_DEFAULT_THRESHOLD}) UNPIVOT (x FOR metric IN (accuracy, "precision", recall, f1))
GROUP BY run_id, metric
"""

# Compute AUC as the normalised Mann-Whitney U statistic, using the mid-ranks of the positive class.
ROC_AUC = f"""
WITH {_VALID_SCORES_CTE},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY run_id, fold, side ORDER BY score)
              + (count(*) OVER (PARTITION BY run_id, fold, side, score) - 1) / 2 AS mid_rank
    FROM usable
)
SELECT run_id, fold, side, count(*) FILTER (outcome = 1) AS n_pos, count(*) FILTER (outcome = 0) AS n_neg,
       (sum(mid_rank * outcome) - n_pos * (n_pos + 1) / 2) / nullif(n_pos * n_neg, 0) AS roc_auc
FROM ranked
GROUP BY run_id, fold, side
"""

PRECISION_RECALL_CURVE = f"""
WITH {_VALID_SCORES_CTE}
SELECT *, {_POSITIVE_CLASS_METRICS}
FROM (
    SELECT DISTINCT run_id, fold, score AS threshold,
           sum(outcome) OVER downwards::BIGINT AS tp, sum(1 - outcome) OVER downwards::BIGINT AS fp,
           sum(outcome) OVER (PARTITION BY run_id, fold)::BIGINT - tp AS fn
    FROM usable
    WHERE side = 'valid'
    WINDOW downwards AS (PARTITION BY run_id, fold ORDER BY score DESC)
)
"""

BEST_F1_THRESHOLD = f"""
WITH best AS (
    SELECT run_id, fold, CASE WHEN tp + fn = 0 THEN 0.5 ELSE c.threshold END AS threshold,
           CASE WHEN tp + fn = 0 THEN 1 ELSE c."precision" END AS "precision", recall, f1
    FROM ({PRECISION_RECALL_CURVE}) c
    QUALIFY row_number() OVER (PARTITION BY run_id, fold ORDER BY f1 DESC, c.threshold) = 1
)
SELECT *, avg(threshold) OVER run AS mean_threshold, stddev_pop(threshold) OVER run AS std_threshold,
       avg("precision") OVER run AS mean_precision, avg(recall) OVER run AS mean_recall,
       avg(f1) OVER run AS mean_f1
FROM best
WINDOW run AS (PARTITION BY run_id)
"""

FOLD_SUMMARY = f"""
WITH measured AS (
    SELECT run_id, fold, side, metric, x
    FROM (SELECT * FROM ({BINARY_METRICS}) JOIN ({ROC_AUC}) USING (run_id, fold, side))
    UNPIVOT (x FOR metric IN (accuracy, "precision", recall, f1, roc_auc))
)
SELECT run_id, metric, count(*)::INT AS n_folds,
       avg(t.x) AS train_mean, stddev_pop(t.x) AS train_std,
       avg(v.x) AS valid_mean, stddev_pop(v.x) AS valid_std,
       avg(t.x) - avg(v.x) AS gap, list(t.x - v.x ORDER BY fold) AS fold_gaps
FROM measured t JOIN measured v USING (run_id, fold, metric)
WHERE t.side = 'train' AND v.side = 'valid'
GROUP BY run_id, metric
"""

SEARCH_RESULTS_EXPORT = """
WITH fits AS (
    SELECT DISTINCT search_id, candidate_no, fold, params,
           CASE WHEN isfinite(train_score) THEN train_score END AS train,
           CASE WHEN isfinite(test_score) THEN test_score END AS test,
           CASE WHEN isfinite(fit_seconds) THEN fit_seconds END AS fitting,
           CASE WHEN isfinite(score_seconds) THEN score_seconds END AS scoring
    FROM search_fits
),
candidates AS (
    SELECT search_id, candidate_no, min(params) AS params,
           list(train ORDER BY fold) AS train_scores, list(test ORDER BY fold) AS test_scores,
           CASE WHEN count(train) = count(*) THEN avg(train) END AS mean_train_score,
           CASE WHEN count(train) = count(*) THEN stddev_pop(train) END AS std_train_score,
           CASE WHEN count(test) = count(*) THEN avg(test) END AS mean_test_score,
           CASE WHEN count(test) = count(*) THEN stddev_pop(test) END AS std_test_score,
           avg(fitting) AS mean_fit_seconds, avg(scoring) AS mean_score_seconds
    FROM fits GROUP BY search_id, candidate_no
)
SELECT *, 1 + (
    SELECT count(*) FROM candidates rival
    WHERE rival.search_id = c.search_id
      AND rival.mean_test_score > coalesce(c.mean_test_score, '-infinity'::DOUBLE) + 1e-9
)::INT AS rank
FROM candidates c
"""

SEARCH_LEADERBOARD = f"""
SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY rank, candidate_no)::INT AS place,
       candidate_no, params, mean_test_score, std_test_score, mean_train_score,
       mean_train_score - mean_test_score AS gap
FROM ({SEARCH_RESULTS_EXPORT})
WHERE mean_test_score IS NOT NULL
QUALIFY place <= 10
"""

_WITH_PREDICTIONS = """(
    SELECT *, CASE WHEN len(logits) = 10 AND len(list_filter(logits, lambda x: isfinite(x))) = 10
                   THEN (list_position(logits, list_max(logits)) - 1)::INT END AS predicted
    FROM digit_logits
)"""

LOGIT_ARGMAX = f"SELECT sample_id, epoch_no, predicted, predicted = digit AS is_correct FROM {_WITH_PREDICTIONS}"

MULTICLASS_METRICS = f"""
SELECT epoch_no, count(*) FILTER (usable) AS n, count(*) - n AS n_skipped,
       avg(ln(list_sum(list_transform(logits, lambda x: exp(x - top)))) + top - logits[digit + 1])
           FILTER (usable) AS loss,
       avg((predicted = digit)::INT) FILTER (usable) AS accuracy
FROM (
    SELECT *, list_max(logits)::DOUBLE AS top, predicted IS NOT NULL AND digit BETWEEN 0 AND 9 AS usable
    FROM {_WITH_PREDICTIONS}
)
GROUP BY epoch_no
"""
