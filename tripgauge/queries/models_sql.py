"""DuckDB reference SQL for the baseline model and run tracking queries."""

from tripgauge.queries.shared_sql import (
    SPLIT_CTES,
    render_for_columns,
    regression_metrics,
)

MEDIAN_BASELINE = f"""
WITH {SPLIT_CTES}
SELECT split_name, count(*) AS row_count, predicted_duration_min,
       {regression_metrics("trip_duration_min", "predicted_duration_min")}
FROM (SELECT *, (SELECT median(trip_duration_min) FROM train) AS predicted_duration_min FROM splits)
GROUP BY split_name, predicted_duration_min
"""

_CANDIDATES_CTE = """
candidates AS (
    SELECT *, train_metrics.mae AS train_mae, val_metrics.mae AS val_mae,
           test_metrics.mae AS test_mae,
           (count(*) OVER (PARTITION BY training_id))::INT AS candidate_count,
           (row_number() OVER (PARTITION BY training_id ORDER BY val_metrics.mae,
               list_position(['baseline', 'ridge', 'random_forest', 'boosted_trees'], model_type)
               NULLS LAST, run_id))::INT AS val_rank
    FROM model_runs WHERE rerun_of IS NULL AND isfinite(val_metrics.mae))"""

RANK_CANDIDATE_RUNS = f"""
WITH {_CANDIDATES_CTE}
SELECT run_id, training_id, model_type, val_rank, train_mae, val_mae, test_mae,
       {render_for_columns("test_metrics.@ AS test_@", ("rmse", "r2", "mape", "p90_abs_error"))}, fit_seconds
FROM candidates
"""

SELECT_BEST_RUNS = f"""
WITH {_CANDIDATES_CTE}
SELECT training_id, candidate_count, run_id AS best_run_id, model_type AS best_model,
       val_mae, test_mae,
       coalesce(list_sort([p.param_name || '=' || p.param_value FOR p IN params
                           IF p.param_name IS NOT NULL AND p.param_value IS NOT NULL]), [])
           AS settings,
       row_number() OVER (ORDER BY started_at_utc, run_id) AS model_version,
       model_version = count(*) OVER () AS is_serving
FROM candidates WHERE val_rank = 1
"""

MODEL_FINDINGS = f"""
WITH {_CANDIDATES_CTE},
yardsticks AS (
    SELECT training_id, first(test_mae ORDER BY val_rank) AS yardstick
    FROM candidates WHERE model_type = 'baseline' GROUP BY training_id)
SELECT training_id, a.model_type AS best_model,
       (yardstick - a.test_mae) / nullif(yardstick, 0) * 100 AS lift_pct,
       a.test_mae - a.val_mae AS val_test_gap, abs(val_test_gap) > 0.1 * a.val_mae AS gap_is_wide,
       a.val_mae - a.train_mae AS train_val_spread,
       train_val_spread > 0.25 * greatest(a.train_mae, 1e-9) AS overfits,
       b.model_type AS runner_up, b.val_mae - a.val_mae AS runner_up_margin,
       b.fit_seconds - a.fit_seconds AS runner_up_extra_seconds
FROM (FROM candidates WHERE val_rank = 1) a
LEFT JOIN (FROM candidates WHERE val_rank = 2) b USING (training_id)
LEFT JOIN yardsticks USING (training_id)
"""

_COMPARED_METRICS = [
    f"{split}_metrics.{metric}"
    for split in ("train", "val", "test")
    for metric in ("mae", "rmse", "r2")
]

REPRODUCTION_DIFF = f"""
SELECT run_id, rerun_of, original_found, list_count(deltas)::INT AS compared_metrics,
       list_max(deltas) AS max_abs_delta, max_abs_delta <= 1e-6 AS reproduced, data_changed
FROM (
    SELECT a.run_id, a.rerun_of, b.run_id IS NOT NULL AS original_found,
           [{render_for_columns("CASE WHEN isfinite(a.@) AND isfinite(b.@) THEN abs(a.@ - b.@) END", _COMPARED_METRICS)}]
               AS deltas,
           (a.data_hash <> b.data_hash) IS TRUE AS data_changed
    FROM model_runs a LEFT JOIN model_runs b ON b.run_id = a.rerun_of WHERE a.rerun_of IS NOT NULL)
"""
