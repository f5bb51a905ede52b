"""DuckDB reference SQL for the results of the streaming queries once all input is processed."""

from tripgauge.queries.drift_sql import category_checks
from tripgauge.queries.ingestion_sql import ADMIT_TRIP_BATCHES
from tripgauge.queries.monitoring_sql import live_error_sql
from tripgauge.queries.serving_sql import MERGE_PREDICTION_LOG
from tripgauge.queries.shared_sql import (
    ABSOLUTE_ERROR,
    ERROR_BUCKETS,
    FIELD_QUARANTINE_REASON,
    BATCH_VALIDATION_CTES,
    LATENCY_BUCKETS,
    SPLIT_CTES,
    TRAIN_MOMENTS_CTES,
    IS_VALID_FEEDBACK,
    unpivot_numeric,
    with_trip_metrics,
)

STREAM_VALIDATE_TRIPS = f"""
WITH {BATCH_VALIDATION_CTES}
SELECT feed_seq, batch_id, trip_id, quarantine_reason
FROM judged JOIN ({ADMIT_TRIP_BATCHES}) USING (batch_id) WHERE outcome = 'admitted'
"""

STREAM_WINDOW_DRIFT = f"""
WITH {SPLIT_CTES}, {TRAIN_MOMENTS_CTES},
sound AS (
    SELECT *, date_trunc('week', pickup_datetime)::DATE AS week_start
    FROM {with_trip_metrics("trips_raw")} WHERE {FIELD_QUARANTINE_REASON} IS NULL),
{category_checks("sound", "week_start")},
shifts AS (
    SELECT week_start, column_name, count(x) AS observed_rows,
           abs(avg(x) - mean_value) / spread AS shift, 1 AS warn_from, 2 AS fail_from
    FROM {unpivot_numeric("sound", "week_start,")} LEFT JOIN train_moments USING (column_name)
    GROUP BY week_start, column_name, mean_value, spread
    UNION ALL
    SELECT week_start, column_name, observed_rows, max_frequency_shift, 0.05, 0.15
    FROM category_checks)
SELECT * EXCLUDE (warn_from, fail_from),
       CASE WHEN shift < warn_from THEN 'pass' WHEN shift < fail_from THEN 'warn'
            ELSE 'fail' END AS status
FROM shifts
"""

STREAM_PREDICTION_UPSERT = """
SELECT request_id, write_seq, predicted_at_utc, pickup_datetime, model_version,
       predicted_duration_min, weather_condition
FROM prediction_writes
QUALIFY 1 = row_number() OVER (
    PARTITION BY request_id ORDER BY predicted_at_utc DESC, write_seq DESC)
"""

STREAM_PREDICTIONS_SERVED = """
SELECT model_version, count(DISTINCT write_seq) AS predictions,
       min(predicted_at_utc) AS first_served_at, max(predicted_at_utc) AS last_served_at,
       (SELECT count(DISTINCT write_seq) FROM prediction_writes) AS all_predictions
FROM prediction_writes GROUP BY model_version
"""

STREAM_FEEDBACK_JOIN = f"""
SELECT write_seq, w.request_id, predicted_duration_min, feedback_seq, feedback_at_utc,
       actual_duration_min, {ABSOLUTE_ERROR} AS absolute_error_min
FROM prediction_writes w LEFT JOIN (FROM feedback_events WHERE {IS_VALID_FEEDBACK}) f
     ON f.request_id = w.request_id
     AND feedback_at_utc BETWEEN predicted_at_utc AND predicted_at_utc + INTERVAL 24 HOUR
QUALIFY 1 = row_number() OVER (
    PARTITION BY write_seq ORDER BY feedback_at_utc DESC, feedback_seq DESC)
"""

UNMATCHED_FEEDBACK_COUNT = f"""
SELECT count(*) AS reports, count(*) FILTER (NOT matched) AS unmatched_reports,
       count(*) FILTER (NOT valid) AS invalid_reports
FROM (
    SELECT DISTINCT feedback_seq, {IS_VALID_FEEDBACK} IS TRUE AS valid, valid AND EXISTS (
        FROM prediction_writes w WHERE w.request_id = f.request_id
        AND feedback_at_utc BETWEEN predicted_at_utc AND predicted_at_utc + INTERVAL 24 HOUR
    ) AS matched
    FROM feedback_events f)
"""

STREAM_LIVE_ERROR = live_error_sql(f"({MERGE_PREDICTION_LOG})")


def _explode_sliding_windows(table: str, time_column: str, window_seconds: int) -> str:
    return f"""(
    SELECT *, time_bucket(INTERVAL 15 SECOND, {time_column}) - to_seconds(back) AS window_start
    FROM (SELECT *, unnest(range(0, {window_seconds}, 15)) AS back
          FROM {table} WHERE {time_column} IS NOT NULL))"""


STREAM_REQUEST_RATE = f"""
SELECT window_start, endpoint, status_code, count(*) AS calls, count(*) / 60 AS calls_per_second
FROM {_explode_sliding_windows("http_calls", "called_at_utc", 60)} GROUP BY ALL
"""


def _histogram_quantiles(
    source: str, keys: str, buckets: str, count_alias: str, **quantiles: float
) -> str:
    """Build a query that estimates quantiles per sliding window from histogram buckets.

    ``source`` must provide the non-window keys, an event time ``moment`` and a value ``x``.
    """
    estimates = ", ".join(
        f"""min_by(CASE WHEN isinf(high) THEN base ELSE
                   base + (high - base) * ({q}::DOUBLE * n - (reached - inside)) / inside END,
                   high) FILTER (reached >= {q}::DOUBLE * n) AS {name}"""
        for name, q in quantiles.items()
    )
    return f"""
WITH filled AS (
    SELECT {keys}, greatest(low, 0) AS base, high, count(*) AS inside
    FROM {_explode_sliding_windows(source, "moment", 300)} JOIN {buckets} ON x > low AND x <= high GROUP BY ALL),
running AS (
    SELECT *, sum(inside) OVER (PARTITION BY {keys} ORDER BY high) AS reached,
           sum(inside) OVER (PARTITION BY {keys}) AS n FROM filled)
SELECT {keys}, n::BIGINT AS {count_alias}, {estimates} FROM running GROUP BY {keys}, n
"""


STREAM_LATENCY_QUANTILES = _histogram_quantiles(
    "(SELECT endpoint, called_at_utc AS moment, latency_s AS x FROM http_calls)",
    "window_start, endpoint",
    LATENCY_BUCKETS,
    "calls",
    p95_s=0.95,
    p99_s=0.99,
)

STREAM_ERROR_QUANTILES = _histogram_quantiles(
    f"(SELECT feedback_at_utc AS moment, {ABSOLUTE_ERROR} AS x FROM prediction_log)",
    "window_start",
    ERROR_BUCKETS,
    "labelled",
    p50_error_min=0.5,
    p90_error_min=0.9,
)
