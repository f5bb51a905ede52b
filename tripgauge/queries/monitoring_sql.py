"""DuckDB reference SQL for the monitoring queries."""

from tripgauge.queries.features_sql import calendar_features_sql, geometry_features_sql
from tripgauge.queries.shared_sql import (
    ABSOLUTE_ERROR,
    COORDINATES,
    DURATION_BUCKETS,
    ERROR_BUCKETS,
    NUMERIC_INPUT_COLUMNS,
    LATENCY_BUCKETS,
    SPLIT_CTES,
    TRAIN_MOMENTS_CTES,
    render_for_columns,
    regression_metrics,
)

_LABELLED_PREDICTIONS = "(FROM prediction_log WHERE actual_duration_min IS NOT NULL)"
_SERVED_METRICS = regression_metrics("actual_duration_min", "predicted_duration_min")


def live_error_sql(log_table: str) -> str:
    return f"""
SELECT count(*) AS labelled, CASE WHEN labelled >= 50 THEN avg({ABSOLUTE_ERROR}) END AS live_mae,
       CASE WHEN labelled < 50 THEN 'insufficient' WHEN live_mae >= 8 THEN 'fail'
            WHEN live_mae >= 6 THEN 'warn' ELSE 'pass' END AS status
FROM (FROM {log_table} WHERE actual_duration_min IS NOT NULL
      ORDER BY feedback_at_utc DESC NULLS LAST, request_id LIMIT 5000)
"""


LIVE_ERROR_SIGNAL = live_error_sql("prediction_log")

WEEKLY_PERFORMANCE_DRIFT = f"""
WITH weeks AS (
    SELECT date_trunc('week', predicted_at_utc)::DATE AS week_start, count(*) AS labelled,
           avg({ABSOLUTE_ERROR}) AS current_mae FROM {_LABELLED_PREDICTIONS} GROUP BY 1)
SELECT week_start, labelled, reference_mae, current_mae,
       current_mae / nullif(reference_mae, 0) AS mae_ratio,
       CASE WHEN reference_mae = 0 OR mae_ratio >= 1.30 OR current_mae >= 8 THEN 'fail'
            WHEN mae_ratio >= 1.15 OR current_mae >= 6 THEN 'warn' ELSE 'pass' END AS status
FROM (SELECT *, min_by(current_mae, week_start) OVER () AS reference_mae FROM weeks)
"""


def _logged_number_sql(key_expr: str) -> str:
    valid_json = "CASE WHEN json_valid(features_json) THEN features_json END"
    value_expr = f"json_extract({valid_json}, '$.' || {key_expr})"
    is_number = f"json_type({value_expr}) IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_number} THEN {value_expr}::DOUBLE END"


LOGGED_INPUT_DRIFT = f"""
WITH {SPLIT_CTES}, {TRAIN_MOMENTS_CTES},
logged AS (
    SELECT predicted_at_utc::DATE AS log_date, feature, {_logged_number_sql("feature")} AS x
    FROM (SELECT *, unnest([{render_for_columns("'@'", NUMERIC_INPUT_COLUMNS)}]) AS feature FROM prediction_log))
SELECT log_date, feature, count(x) AS observed_rows, avg(x) AS observed_mean,
       abs(observed_mean - mean_value) / spread AS mean_shift_sd,
       CASE WHEN mean_shift_sd < 1 THEN 'pass' WHEN mean_shift_sd < 2 THEN 'warn'
            ELSE 'fail' END AS status
FROM logged LEFT JOIN train_moments ON column_name = feature
GROUP BY log_date, feature, mean_value, spread
"""

_LOGGED_COORDINATES = render_for_columns(
    _logged_number_sql("'@'") + " AS @", COORDINATES
)

TRAINING_SERVING_SKEW = f"""
WITH trips AS (SELECT request_id, pickup_datetime, {_LOGGED_COORDINATES} FROM prediction_log),
recomputed AS (
    SELECT * EXCLUDE (bearing_deg)
    FROM {geometry_features_sql("trips", "request_id")} JOIN {calendar_features_sql("trips", "request_id")}
         USING (request_id)),
gaps AS (
    SELECT model_version, feature, abs(x - {_logged_number_sql("feature")}) AS gap
    FROM (FROM recomputed UNPIVOT INCLUDE NULLS (x FOR feature IN (* EXCLUDE (request_id))))
         JOIN prediction_log USING (request_id))
SELECT model_version, feature, count(gap) AS compared_rows, count(*) - count(gap) AS missing_rows,
       count(*) FILTER (gap > 0.0001) AS mismatched_rows
FROM gaps GROUP BY 1, 2
"""

PREDICTION_LOG_COUNTS = """
SELECT predicted_at_utc::DATE AS log_date, model_version, count(*) AS total,
       count(actual_duration_min) AS labelled, labelled / total AS labelled_share
FROM prediction_log GROUP BY 1, 2
"""

ERROR_METRICS_BY_VERSION = f"""
SELECT model_version, count(*) AS labelled, {_SERVED_METRICS} FROM {_LABELLED_PREDICTIONS} GROUP BY 1
"""

ERROR_METRICS_BY_SEGMENT = f"""
SELECT segment_type, segment, count(*) AS labelled, {_SERVED_METRICS}
FROM (SELECT *, unnest(['overall', 'weather', 'hour', 'imputed']) AS segment_type,
             unnest(['all', coalesce(weather_condition, 'missing'), strftime(pickup_datetime, '%H'),
                     weather_imputed::VARCHAR]) AS segment FROM {_LABELLED_PREDICTIONS})
GROUP BY 1, 2
"""

RESIDUALS_BY_PREDICTION = f"""
SELECT model_version, floor(predicted_duration_min / 5)::BIGINT * 5 AS band_start,
       count(*) AS labelled, avg(predicted_duration_min) AS mean_predicted,
       avg(actual_duration_min) AS mean_actual,
       avg(actual_duration_min - predicted_duration_min) AS mean_residual,
       stddev_samp(actual_duration_min - predicted_duration_min) AS std_residual
FROM {_LABELLED_PREDICTIONS} GROUP BY 1, 2
"""


def _histogram_sql(group_keys: str, value_expr: str, table: str, buckets: str) -> str:
    return f"""
SELECT {group_keys}, bucket_index, CASE WHEN isfinite(high) THEN high END AS upper_bound,
       count(*) FILTER ({value_expr} > low AND {value_expr} <= high) AS bucket_count,
       count(*) FILTER ({value_expr} <= high) AS cumulative_count
FROM {table}, {buckets} GROUP BY ALL
"""


PREDICTION_HISTOGRAMS = " UNION ALL ".join(
    _histogram_sql(
        f"model_version, '{measure}' AS measure", value_expr, "prediction_log", buckets
    )
    for measure, value_expr, buckets in (
        ("predicted_duration", "predicted_duration_min", DURATION_BUCKETS),
        ("absolute_error", ABSOLUTE_ERROR, ERROR_BUCKETS),
    )
)

LATENCY_HISTOGRAM = _histogram_sql(
    "endpoint", "latency_s", "http_calls", LATENCY_BUCKETS
)

LATENCY_PERCENTILES = f"""
SELECT endpoint, count(*) AS calls, count(*) FILTER (status_code <> 200) AS errors,
       min(ms) AS min_ms, avg(ms) AS mean_ms,
       {render_for_columns("list(ms ORDER BY ms)[count(*) * @ // 100 + 1] AS p@_ms", (50, 90, 95, 99))},
       max(ms) AS max_ms
FROM (SELECT *, latency_s * 1000 AS ms FROM http_calls) GROUP BY endpoint
"""

BATCH_SIZE_THROUGHPUT = """
SELECT trip_count AS batch_size, count(*) AS calls, avg(latency_s) * 1000 AS mean_ms,
       mean_ms / trip_count AS ms_per_trip,
       coalesce(trip_count * calls / nullif(sum(latency_s), 0), 0) AS trips_per_second
FROM http_calls WHERE endpoint = '/predict/batch' AND status_code = 200 AND trip_count > 0
GROUP BY trip_count
"""
