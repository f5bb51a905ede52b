"""DuckDB reference SQL for the prediction log and feedback queries."""

from tripgauge.queries.shared_sql import (
    ABSOLUTE_ERROR,
    IS_VALID_FEEDBACK,
    render_for_columns,
)

PREDICTION_RESPONSES = """
SELECT request_id, printf('%.2f', l.predicted_duration_min)::DOUBLE AS predicted_duration_min,
       pickup_datetime + to_microseconds(round_even(l.predicted_duration_min * 6e7, 0)::BIGINT)
           AS predicted_dropoff_time,
       printf('%.3f', distance_km)::DOUBLE AS distance_km, model_name, model_version,
       printf('%.3f', latency_ms)::DOUBLE AS latency_ms, weather_imputed
FROM prediction_log l
"""

_OUTCOME_TEMPLATE = "CASE WHEN feedback_seq IS NULL THEN p.@ ELSE f.@ END AS @"

MERGE_PREDICTION_LOG = f"""
WITH surviving AS (
    (FROM prediction_writes QUALIFY 1 = row_number() OVER (
        PARTITION BY request_id ORDER BY predicted_at_utc DESC, write_seq DESC))
    UNION ALL BY NAME (FROM prediction_log ANTI JOIN prediction_writes USING (request_id))),
answered AS (
    SELECT p.* REPLACE ({render_for_columns(_OUTCOME_TEMPLATE, ("actual_duration_min", "feedback_at_utc"))})
    FROM surviving p LEFT JOIN (FROM feedback_events WHERE {IS_VALID_FEEDBACK}) f
         ON f.request_id = p.request_id AND f.feedback_at_utc >= p.predicted_at_utc
    QUALIFY 1 = row_number() OVER (
        PARTITION BY p.request_id ORDER BY f.feedback_at_utc DESC, feedback_seq DESC))
SELECT request_id, predicted_at_utc, pickup_datetime, model_version, predicted_duration_min,
       actual_duration_min, {ABSOLUTE_ERROR} AS absolute_error_min, feedback_at_utc
FROM answered
"""

FEEDBACK_OUTCOMES = f"""
WITH reports AS (SELECT DISTINCT *, {IS_VALID_FEEDBACK} IS TRUE AS is_valid FROM feedback_events),
predictions AS (
    SELECT request_id, predicted_at_utc, predicted_duration_min, write_seq FROM prediction_writes
    UNION ALL SELECT request_id, predicted_at_utc, predicted_duration_min, NULL FROM prediction_log)
SELECT feedback_seq, r.request_id,
       CASE WHEN NOT is_valid THEN 'invalid' WHEN p.request_id IS NULL THEN 'unknown'
            ELSE 'recorded' END AS outcome,
       predicted_duration_min, {ABSOLUTE_ERROR} AS absolute_error_min
FROM reports r LEFT JOIN predictions p
     ON is_valid AND p.request_id = r.request_id AND predicted_at_utc <= feedback_at_utc
QUALIFY 1 = row_number() OVER (
    PARTITION BY feedback_seq ORDER BY write_seq IS NULL, predicted_at_utc DESC, write_seq DESC)
"""

UNUSABLE_FEEDBACK = f"""
SELECT DISTINCT *, CASE WHEN {IS_VALID_FEEDBACK} THEN 'unknown' ELSE 'invalid' END AS problem
FROM feedback_events
WHERE problem = 'invalid' OR request_id NOT IN (
    SELECT request_id FROM prediction_log UNION SELECT request_id FROM prediction_writes)
"""
