"""DuckDB reference queries for the evaluation jobs. AUC is computed from the rank sum of the positive rows."""

_EVALUATION_KEY = "run_name, step, split"

_LABELS = """
SELECT 'diagnosis' AS task, (row_number() OVER (ORDER BY pos) - 1)::INT AS label_idx, entry AS label
FROM rule_lists WHERE list_name = 'diagnosis_labels'
UNION ALL SELECT 'mortality', range::INT, range::VARCHAR FROM range(2)
UNION ALL SELECT 'stay', range::INT, range::VARCHAR FROM range(4)"""

_WITH_LOGITS = f"""
SELECT *, list_position(logits, list_max(logits)) - 1 AS top_class,
    list_max(logits) + ln(list_sum(list_transform(logits, lambda x: exp(x - list_max(logits))))) AS log_total
FROM model_outputs JOIN (SELECT task, count(*) AS n_labels FROM ({_LABELS}) GROUP BY task) USING (task)
WHERE len(logits) = n_labels AND len(list_filter(logits, lambda x: isfinite(x))) = n_labels"""

VALID_OUTPUTS = f"""
SELECT * FROM ({_WITH_LOGITS})
WHERE truth IS NOT NULL AND (task = 'diagnosis' OR list_contains(range(n_labels)::VARCHAR[], truth))"""

_LABEL_OUTPUTS = f"""
SELECT task, {_EVALUATION_KEY}, output_id, truth, label_idx, label, log_total, logits[label_idx + 1] AS logit,
    list_contains(string_split(truth, ','), label) AS positive,
    if(task = 'diagnosis', logit > 0, label_idx = top_class) AS predicted
FROM ({VALID_OUTPUTS}) JOIN ({_LABELS}) USING (task)"""


def _safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def _f1(tp: str, fp: str, fn: str) -> str:
    return _safe_divide(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}")


_LABEL_COUNTS = f"""
SELECT *, {_f1("tp", "fp", "fn")} AS f1
FROM (
    SELECT task, {_EVALUATION_KEY}, label_idx, label, count(*) AS n, count(*) FILTER (positive AND predicted) AS tp,
        count(*) FILTER (NOT positive AND predicted) AS fp, count(*) FILTER (positive AND NOT predicted) AS fn
    FROM ({_LABEL_OUTPUTS}) GROUP BY ALL)"""


def _auc(scores_sql: str, group_key: str) -> str:
    return f"""
SELECT {group_key}, count(*) FILTER (positive) AS n_positive, count(*) FILTER (NOT positive) AS n_negative,
    (sum(mid_rank) FILTER (positive) - n_positive * (n_positive + 1) / 2)
        / nullif(n_positive * n_negative, 0) AS roc_auc
FROM (
    SELECT *, rank() OVER (PARTITION BY {group_key} ORDER BY score)
        + (count(*) OVER (PARTITION BY {group_key}, score) - 1) / 2 AS mid_rank
    FROM ({scores_sql}))
GROUP BY {group_key}"""


_CLASS_SCORES = f"""
SELECT task, {_EVALUATION_KEY}, max(n) AS n, sum(tp) / max(n) AS acc, avg(f1) FILTER (tp + fp + fn > 0) AS f1_macro,
    max(f1) FILTER (label_idx = 0) AS f1_0, max(f1) FILTER (label_idx = 1) AS f1_1,
    coalesce((sum(tp) * max(n) - sum((tp + fp) * (tp + fn)))
        / nullif(sqrt((max(n) ** 2 - sum((tp + fp) ** 2)) * (max(n) ** 2 - sum((tp + fn) ** 2))), 0), 0) AS mcc
FROM ({_LABEL_COUNTS}) WHERE task <> 'diagnosis' GROUP BY task, {_EVALUATION_KEY}"""

_MARGINS = f"""
SELECT *, logits[2] - logits[1] AS score, truth = '1' AS positive FROM ({VALID_OUTPUTS}) WHERE task = 'mortality'"""

BINARY_SCORES = f"""
SELECT {_EVALUATION_KEY}, n, acc, roc_auc, roc_auc AS roc_auc_weighted, f1_macro, acc AS f1_micro, f1_0, f1_1, mcc
FROM ({_CLASS_SCORES}) JOIN ({_auc(_MARGINS, _EVALUATION_KEY)}) USING ({_EVALUATION_KEY}) WHERE task = 'mortality'"""

_ONE_VS_ONE_SCORES = f"""
SELECT *, round(exp(logit - log_total), 9) AS score
FROM (SELECT *, unnest(['0', '1', '2', '3']) AS rival FROM ({_LABEL_OUTPUTS}) WHERE task = 'stay')
WHERE rival <> label AND truth IN (label, rival)"""

MULTICLASS_SCORES = f"""
WITH aucs AS (
    SELECT {_EVALUATION_KEY}, avg(roc_auc) AS mean_auc,
        sum(roc_auc * (n_positive + n_negative)) / sum(n_positive + n_negative) AS roc_auc_weighted
    FROM ({_auc(_ONE_VS_ONE_SCORES, f"{_EVALUATION_KEY}, label, rival")}) WHERE roc_auc IS NOT NULL GROUP BY ALL)
SELECT {_EVALUATION_KEY}, n, acc, mean_auc AS roc_auc, roc_auc_weighted, f1_macro, acc AS f1_micro, mcc
FROM ({_CLASS_SCORES}) LEFT JOIN aucs USING ({_EVALUATION_KEY}) WHERE task = 'stay'"""

_DIAGNOSIS_LABEL_OUTPUTS = (
    f"SELECT *, logit AS score FROM ({_LABEL_OUTPUTS}) WHERE task = 'diagnosis'"
)

LABEL_AUC = _auc(_DIAGNOSIS_LABEL_OUTPUTS, f"{_EVALUATION_KEY}, label_idx, label")

_LABEL_SCORES = f"""
SELECT * FROM ({LABEL_AUC}) JOIN ({_LABEL_COUNTS}) USING ({_EVALUATION_KEY}, label_idx, label) WHERE task = 'diagnosis'"""


def _multilabel_scores(label_scores_sql: str, group_key: str) -> str:
    return f"""
SELECT {group_key}, max(n) AS n, count(*)::INT AS n_labels, (count(*) - count(l.roc_auc))::INT AS n_skipped,
    1 - sum(fp + fn) / sum(n) AS acc, avg(l.roc_auc) AS roc_auc,
    sum(l.roc_auc * n_positive) / sum(n_positive) FILTER (l.roc_auc IS NOT NULL) AS roc_auc_weighted,
    avg(f1) AS f1_macro, {_f1("sum(tp)", "sum(fp)", "sum(fn)")} AS f1_micro
FROM ({label_scores_sql}) l GROUP BY {group_key}"""


MULTILABEL_SCORES = _multilabel_scores(_LABEL_SCORES, _EVALUATION_KEY)

LABEL_SUBSET_SCORES = _multilabel_scores(
    f"""
WITH labels AS ({_LABEL_SCORES})
SELECT *, 'three_digit' AS subset FROM labels WHERE regexp_full_match(label, '[VE]?[0-9][0-9][0-9]')
UNION ALL SELECT *, 'risk_factor' FROM labels WHERE label IN ('250', '272', '278', '401', '414')""",
    f"{_EVALUATION_KEY}, subset",
)

CLASSIFICATION_REPORT = f"""
WITH labels AS (
    SELECT *, tp + fn AS support, {_safe_divide("tp", "tp + fp")} AS p, {_safe_divide("tp", "tp + fn")} AS r FROM ({_LABEL_COUNTS}))
SELECT task, {_EVALUATION_KEY}, label_idx AS row_no, label, support, p AS precision, r AS recall, f1 FROM labels
UNION ALL
SELECT task, {_EVALUATION_KEY}, count(*)::INT, 'micro avg', sum(support)::BIGINT, {_safe_divide("sum(tp)", "sum(tp + fp)")},
    {_safe_divide("sum(tp)", "sum(support)")}, {_f1("sum(tp)", "sum(fp)", "sum(fn)")}
FROM labels GROUP BY task, {_EVALUATION_KEY}
UNION ALL
SELECT task, {_EVALUATION_KEY}, count(*)::INT + 1, 'macro avg', sum(support)::BIGINT, avg(p), avg(r), avg(f1)
FROM labels GROUP BY task, {_EVALUATION_KEY}
UNION ALL
SELECT task, {_EVALUATION_KEY}, count(*)::INT + 2, 'weighted avg', sum(support)::BIGINT,
    {", ".join(_safe_divide(f"sum({metric} * support)", "sum(support)") for metric in ("p", "r", "f1"))}
FROM labels GROUP BY task, {_EVALUATION_KEY}"""

MEAN_LOSS = f"""
WITH losses AS (
    SELECT task, {_EVALUATION_KEY}, output_id, truth, count(*) AS k,
        sum(CASE WHEN task <> 'diagnosis' THEN if(positive, log_total - logit, 0)
            ELSE greatest(if(positive, -logit, logit), 0) + ln(1 + exp(-abs(logit))) END) AS row_loss
    FROM ({_LABEL_OUTPUTS}) GROUP BY ALL),
weighted AS (
    SELECT *, (count(*) OVER (PARTITION BY task, {_EVALUATION_KEY}) + k)
        / (k * (count(*) OVER (PARTITION BY task, {_EVALUATION_KEY}, truth) + 1)) AS weight
    FROM losses)
SELECT task, {_EVALUATION_KEY}, count(*) AS n, avg(row_loss) AS loss,
    avg(row_loss * weight) FILTER (task <> 'diagnosis') AS weighted_loss
FROM weighted GROUP BY ALL"""


def _mid_rank(column: str) -> str:
    tie_count = f"count(*) OVER (PARTITION BY {_EVALUATION_KEY}, {column})"
    return f"rank() OVER (PARTITION BY {_EVALUATION_KEY} ORDER BY {column}) + ({tie_count} - 1) / 2"


REGRESSION_SCORES = f"""
WITH ranked AS (
    SELECT *, {_mid_rank("x")} AS x_rank, {_mid_rank("y")} AS y_rank
    FROM (SELECT *, logits[1] AS x, true_value AS y FROM model_outputs WHERE task = 'stay_days' AND len(logits) = 1)
    WHERE isfinite(x) AND isfinite(y))
SELECT {_EVALUATION_KEY}, count(*) AS n, avg((x - y) ** 2) AS mse, CASE WHEN min(y) < max(y) THEN 1 - mse / var_pop(y) END AS r2,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
    CASE WHEN pearson IS NOT NULL THEN corr(x_rank, y_rank) END AS spearman, (pearson + spearman) / 2 AS corr_mean
FROM ranked GROUP BY {_EVALUATION_KEY}"""

NAMED_METRICS = f"""
SELECT {_EVALUATION_KEY}, unnest(['acc', 'acc_f1']) AS metric, unnest([acc, (acc + f1_1) / 2]) AS metric_value
FROM ({BINARY_SCORES})
UNION ALL SELECT {_EVALUATION_KEY}, 'brier', avg((exp(logits[2] - log_total) - positive::INT) ** 2) FROM ({_MARGINS}) GROUP BY ALL
"""

_F1_FROM_THRESHOLD = _f1(
    "count(*) FILTER (positive AND logit >= threshold)",
    "count(*) FILTER (NOT positive AND logit >= threshold)",
    "count(*) FILTER (positive AND logit < threshold)",
)
_LABEL_KEY = "run_name, step, label_idx, label"

LABEL_THRESHOLDS = f"""
WITH cells AS ({_DIAGNOSIS_LABEL_OUTPUTS}),
candidates AS (
    SELECT {_LABEL_KEY}, logit AS threshold, sum(positive::INT) OVER (PARTITION BY {_LABEL_KEY}) AS n_positive,
        2 * sum(positive::INT) OVER from_top / (count(*) OVER from_top + n_positive) AS val_f1
    FROM cells WHERE split = 'val' WINDOW from_top AS (PARTITION BY {_LABEL_KEY} ORDER BY logit DESC)),
best AS (
    SELECT {_LABEL_KEY}, threshold, val_f1 FROM candidates WHERE n_positive > 0
    QUALIFY row_number() OVER (PARTITION BY {_LABEL_KEY} ORDER BY val_f1 DESC, threshold DESC) = 1)
SELECT {_LABEL_KEY}, threshold, val_f1, CASE WHEN count(logit) > 0 THEN {_F1_FROM_THRESHOLD} END AS test_f1
FROM best LEFT JOIN (FROM cells WHERE split = 'test') USING ({_LABEL_KEY}) GROUP BY {_LABEL_KEY}, threshold, val_f1"""

BEST_CHECKPOINTS = f"""
WITH RECURSIVE scores AS (
    SELECT run_name, step, roc_auc, row_number() OVER (PARTITION BY run_name ORDER BY step) AS turn
    FROM ({BINARY_SCORES}) WHERE split = 'val'),
walk(run_name, turn, best_step, best_auc, last_step, stalled) AS (
    SELECT DISTINCT run_name, 0::BIGINT, NULL::INT, NULL::DOUBLE, NULL::INT, 0 FROM scores
    UNION ALL
    SELECT run_name, turn, if(gains, step, best_step), if(gains, roc_auc, best_auc), step, if(gains, 0, stalled + 1)
    FROM (
        SELECT scores.*, best_step, best_auc, stalled, roc_auc - coalesce(best_auc, 0) > 0.0001 AS gains
        FROM walk JOIN scores ON scores.run_name = walk.run_name AND scores.turn = walk.turn + 1 WHERE stalled < 11)),
ends AS (SELECT * FROM walk QUALIFY turn = max(turn) OVER (PARTITION BY run_name))
SELECT run_name, best_step, best_auc, last_step, stalled = 11 AS stopped_early,
    row_number() OVER (ORDER BY best_auc DESC NULLS LAST, run_name) = 1 AS is_best
FROM ends"""

RANKED_RUNS = f"""
WITH RECURSIVE scores AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY task, metric, run_name ORDER BY step) AS turn FROM (
        SELECT task, 'loss' AS metric, -1 AS sign, {_EVALUATION_KEY}, loss AS score FROM ({MEAN_LOSS})
        UNION ALL SELECT 'mortality', 'f1_macro', 1, {_EVALUATION_KEY}, f1_macro FROM ({BINARY_SCORES})
        UNION ALL SELECT 'stay', 'f1_macro', 1, {_EVALUATION_KEY}, f1_macro FROM ({MULTICLASS_SCORES})
        UNION ALL SELECT 'diagnosis', 'f1_macro', 1, {_EVALUATION_KEY}, f1_macro FROM ({MULTILABEL_SCORES})
        UNION ALL SELECT 'stay_days', 'mse', -1, {_EVALUATION_KEY}, mse FROM ({REGRESSION_SCORES}))
    WHERE split = 'val'),
walk(task, metric, run_name, sign, turn, best_step, best_value, last_step, stalled) AS (
    SELECT task, metric, run_name, sign, turn, step, score, step, 0 FROM scores WHERE turn = 1
    UNION ALL
    SELECT task, metric, run_name, sign, turn, if(gains, step, best_step), if(gains, score, best_value), step,
        if(gains, 0, stalled + 1)
    FROM (
        SELECT scores.*, best_step, best_value, stalled, scores.sign * (score - best_value) > 0.0001 AS gains
        FROM walk JOIN scores USING (task, metric, run_name) WHERE scores.turn = walk.turn + 1 AND stalled < 11))
SELECT task, metric, run_name, if(sign = 1, 'max', 'min') AS mode, best_step, best_value, last_step,
    row_number() OVER (PARTITION BY task, metric ORDER BY sign * round(best_value, 9) DESC, run_name)::INT AS run_rank
FROM (SELECT * FROM walk QUALIFY turn = max(turn) OVER (PARTITION BY task, metric, run_name))"""

PREDICTIONS = f"""
SELECT output_id, task,
    list(if(task = 'diagnosis', 1 / (1 + exp(-logit)), exp(logit - log_total)) ORDER BY label_idx)
        FILTER (task <> 'mortality' OR label_idx = 1) AS probs,
    coalesce(string_agg(label, ',' ORDER BY label_idx)
        FILTER (if(task = 'diagnosis', logit > 0, label_idx = top_class)), '') AS predicted
FROM (SELECT *, logits[label_idx + 1] AS logit FROM ({_WITH_LOGITS}) JOIN ({_LABELS}) USING (task))
GROUP BY output_id, task"""
