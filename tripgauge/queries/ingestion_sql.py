"""DuckDB reference SQL for the ingestion queries."""

from tripgauge.queries.drift_sql import COMPARE_BATCHES_TO_BASELINE
from tripgauge.queries.shared_sql import (
    COORDINATES,
    FIELD_RULES,
    NUMERIC_INPUT_COLUMNS,
    VALIDATION_CTES,
    BATCH_VALIDATION_CTES,
    WEATHER_NUMERIC_COLUMNS,
    duration_summary,
    render_for_columns,
    with_trip_metrics,
)

_TIMESTAMP_COLUMNS = ("pickup_datetime", "dropoff_datetime")
_REQUIRED_COLUMNS = (
    "trip_id",
    "vendor_id",
    *_TIMESTAMP_COLUMNS,
    *COORDINATES,
    "traffic_index",
)
_EXPECTED_COLUMNS = (
    *_REQUIRED_COLUMNS,
    "passenger_count",
    "weather_condition",
    *WEATHER_NUMERIC_COLUMNS,
)

VALIDATE_TRIPS = (
    f"WITH {VALIDATION_CTES} SELECT feed_seq, trip_id, quarantine_reason FROM judged"
)

ADMIT_TRIP_BATCHES = f"""
WITH {BATCH_VALIDATION_CTES}
SELECT batch_id, count(*) AS rows_in, count(*) - count(quarantine_reason) AS rows_validated,
       count(quarantine_reason) AS rows_quarantined,
       CASE WHEN rows_in < 100 THEN 'too_few_rows'
            WHEN rows_quarantined * 100 > rows_in * 15 THEN 'quarantine_rate'
            WHEN bool_or(trip_id IS NULL OR (store_and_fwd_flag IN ('Y', 'N')) IS NOT TRUE
                         OR (traffic_index BETWEEN 0 AND 1) IS NOT TRUE
                         OR temperature_c NOT BETWEEN -25 AND 45
                         OR precipitation_mm NOT BETWEEN 0 AND 80 OR wind_kph NOT BETWEEN 0 AND 120)
                 FILTER (quarantine_reason IS NULL) THEN 'schema'
            WHEN status = 'fail' THEN 'drift' ELSE 'admitted' END AS outcome
FROM judged JOIN ({COMPARE_BATCHES_TO_BASELINE}) USING (batch_id) GROUP BY batch_id, status
"""

_PARSE_NUMBER = r"""CASE WHEN regexp_full_match(t.@, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
    AND isfinite(try_cast(t.@ AS DOUBLE)) THEN try_cast(t.@ AS DOUBLE) END"""
_PARSE_TIMESTAMP = r"""CASE WHEN regexp_full_match(
    t.@, ' *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})? *')
    THEN try_cast(trim(t.@) AS TIMESTAMP) END"""
_PARSE_FAILED = "(coalesce(trim(t.@, ' '), '') <> '' AND typed.@ IS NULL)::INT"

PARSE_TEXT_TRIPS = f"""
WITH parsed AS (
    SELECT * REPLACE ({render_for_columns(_PARSE_NUMBER + " AS @", ("vendor_id", *NUMERIC_INPUT_COLUMNS))},
                      {render_for_columns(_PARSE_TIMESTAMP + " AS @", _TIMESTAMP_COLUMNS)})
    FROM trips_text t),
typed AS (
    SELECT * REPLACE (CASE WHEN vendor_id = floor(vendor_id) THEN try_cast(vendor_id AS INT) END
                      AS vendor_id)
    FROM parsed)
SELECT typed.*, {render_for_columns(_PARSE_FAILED, ("vendor_id", *_TIMESTAMP_COLUMNS, *NUMERIC_INPUT_COLUMNS), " + ")} AS unparsed_fields
FROM typed JOIN trips_text t USING (line_seq)
"""

DERIVE_TRIP_METRICS = f"""
SELECT feed_seq, trip_duration_min, straight_line_km, avg_speed_kmph FROM {with_trip_metrics("trips_raw")}
"""

DEDUPLICATE_TRIPS = """
SELECT feed_seq, trip_id, batch_id, pickup_datetime, dropoff_datetime, copies, batches
FROM trips_raw JOIN (
    SELECT min(feed_seq) AS feed_seq, count(*) AS copies, count(DISTINCT batch_id) AS batches
    FROM trips_raw GROUP BY trip_id) USING (feed_seq)
"""

ATTACH_DAILY_WEATHER = f"""
SELECT feed_seq, pickup_datetime::DATE AS pickup_date, report_seq,
       w.weather_condition AS day_condition, {render_for_columns("w.@ AS day_@", WEATHER_NUMERIC_COLUMNS)}
FROM trips_raw LEFT JOIN (
    SELECT * FROM weather_daily
    QUALIFY report_seq = max(report_seq) OVER (PARTITION BY weather_date)
) w ON weather_date = pickup_datetime::DATE
"""

_ALL_RULES = {
    "DUPLICATE_TRIP_ID": "quarantine_reason = 'DUPLICATE_TRIP_ID'",
    **FIELD_RULES,
}

RULE_VIOLATION_COUNTS = f"WITH {VALIDATION_CTES} " + " UNION ALL ".join(
    f"""SELECT '{rule_code}' AS rule_code, {rule_order} AS rule_order,
               CASE WHEN starts_with('{rule_code}', 'BR_') THEN 4 ELSE 2 END AS rule_level,
               count(*) FILTER ({predicate}) AS violating_rows,
               count(*) FILTER (quarantine_reason = '{rule_code}') AS first_reason_rows FROM judged"""
    for rule_order, (rule_code, predicate) in enumerate(_ALL_RULES.items(), start=1)
)

_VALID_RANGES = {
    "pickup_latitude": "40.55 AND 40.95",
    "dropoff_latitude": "40.55 AND 40.95",
    "pickup_longitude": "-74.10 AND -73.70",
    "dropoff_longitude": "-74.10 AND -73.70",
    "passenger_count": "1 AND 6",
    "temperature_c": "-25 AND 45",
    "precipitation_mm": "0 AND 80",
    "wind_kph": "0 AND 120",
    "traffic_index": "0 AND 1",
    "trip_duration_min": "1 AND 300",
    "avg_speed_kmph": "1 AND 120",
}
_NOT_NULL_COLUMNS = (
    *_REQUIRED_COLUMNS,
    "store_and_fwd_flag",
    "trip_duration_min",
    "avg_speed_kmph",
)
_ROW_CHECKS = [
    *((column, "not_null", "IS NULL") for column in _NOT_NULL_COLUMNS),
    *(
        (column, "in_range", f"NOT BETWEEN {bounds}")
        for column, bounds in _VALID_RANGES.items()
    ),
    ("vendor_id", "allowed", "NOT IN (1, 2, 3)"),
    ("store_and_fwd_flag", "allowed", "NOT IN ('Y', 'N')"),
    (
        "weather_condition",
        "allowed",
        "NOT IN ('Clear', 'Cloudy', 'Rain', 'Snow', 'Fog')",
    ),
    ("dropoff_datetime", "after_pickup", "<= pickup_datetime"),
]

SCHEMA_CONTRACT_VIOLATIONS = f"""
WITH trips AS {with_trip_metrics("trips_raw")}
SELECT 'trip_id' AS column_name, 'unique' AS check_name,
       count(trip_id) - count(DISTINCT trip_id) AS violations FROM trips
""" + " ".join(
    f"UNION ALL SELECT '{column}', '{check_name}', count(*) FILTER ({column} {predicate}) FROM trips"
    for column, check_name, predicate in _ROW_CHECKS
)

VALIDATION_REPORT = f"""
WITH {VALIDATION_CTES}
SELECT count(*) AS rows_in, count(*) FILTER (kept) AS rows_validated,
       count(*) FILTER (NOT starts_with(quarantine_reason, 'BR_')) AS level2_rows,
       count(*) FILTER (starts_with(quarantine_reason, 'BR_')) AS level4_rows,
       CASE WHEN rows_in = 0 THEN 1 ELSE (level2_rows + level4_rows) / rows_in END
           AS quarantine_rate,
       count(*) FILTER (kept AND weather_condition IS NULL) AS missing_weather,
       count(*) FILTER (kept AND passenger_count IS NULL) AS missing_passengers,
       {duration_summary("CASE WHEN kept THEN trip_duration_min END")}
FROM (SELECT *, quarantine_reason IS NULL AS kept FROM judged)
"""

QUARANTINE_REASON_COUNTS = f"""
WITH {VALIDATION_CTES}
SELECT quarantine_reason, count(*) AS reason_rows
FROM judged WHERE quarantine_reason IS NOT NULL GROUP BY 1
"""

QUARANTINE_REASON_TREND = f"""
WITH {VALIDATION_CTES},
days AS (
    SELECT pickup_datetime::DATE AS pickup_date, quarantine_reason,
           count(*) OVER (PARTITION BY pickup_datetime::DATE) AS day_rows FROM judged)
SELECT pickup_date, quarantine_reason, count(*) AS row_count, day_rows,
       count(*) / day_rows AS day_share
FROM days WHERE quarantine_reason IS NOT NULL GROUP BY pickup_date, quarantine_reason, day_rows
"""

TOP_QUARANTINE_EXAMPLES = f"""
WITH {VALIDATION_CTES},
ranked AS (
    SELECT *, (row_number() OVER (ORDER BY reason_rows DESC, quarantine_reason))::INT AS reason_rank
    FROM ({QUARANTINE_REASON_COUNTS}))
SELECT feed_seq, quarantine_reason, reason_rank, reason_rows, trip_id, pickup_datetime
FROM judged JOIN ranked USING (quarantine_reason) WHERE reason_rank <= 10
QUALIFY row_number() OVER (PARTITION BY quarantine_reason ORDER BY feed_seq) <= 10
"""

_FIELD_COUNTS = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, {column in _REQUIRED_COLUMNS} AS is_required,
               count(*) - count({column}) AS missing_rows,
               count({column}) / nullif(count(*), 0) AS non_null_rate, {position} AS listed
        FROM trips""" for position, column in enumerate(_EXPECTED_COLUMNS)
)

COLUMN_COMPLETENESS = f"""
WITH trips AS {with_trip_metrics("trips_raw")}
SELECT * EXCLUDE (listed),
       (row_number() OVER (ORDER BY missing_rows DESC, listed))::INT AS worst_rank
FROM ({_FIELD_COUNTS})
"""

QUALITY_DIMENSIONS = f"""
WITH {VALIDATION_CTES},
facts AS (
    SELECT *, {render_for_columns("(@ IS NOT NULL)::INT", _REQUIRED_COLUMNS, " + ")} AS present,
           coalesce(quarantine_reason, '') AS reason,
           (epoch_us(max(pickup_datetime) OVER ()) - epoch_us(pickup_datetime)) / 864e8 AS days_old
    FROM judged)
SELECT avg(present) / 9 AS required_completeness, avg((present = 9)::INT) AS fully_populated_rate,
       (count(DISTINCT trip_id) + max((trip_id IS NULL)::INT)) / count(*) AS uniqueness_ratio,
       avg((reason NOT IN ('GPS_OUT_OF_BOUNDS', 'DURATION_OUT_OF_RANGE', 'SPEED_OUT_OF_RANGE',
           'INVALID_PASSENGER_COUNT', 'INVALID_VENDOR', 'UNKNOWN_WEATHER_CATEGORY'))::INT)
           AS validity_rate,
       avg((reason NOT IN ('INVALID_TIMESTAMP_ORDER', 'BR_PRECIPITATION_WITHOUT_WET_WEATHER',
           'BR_SNOW_ABOVE_FREEZING', 'BR_PARTIAL_WEATHER_RECORD'))::INT) AS consistency_rate,
       avg((avg_speed_kmph < 3 OR avg_speed_kmph > 90)::INT) AS implausible_speed_rate,
       median(avg_speed_kmph) AS median_speed_kmph, median(days_old) AS median_age_days,
       avg((days_old <= 30)::INT) AS recent_share
FROM facts
"""

BATCH_TIMELINESS = """
SELECT batch_id, count(days_old) AS dated_rows, max(pickup_datetime) AS newest_pickup,
       min(pickup_datetime) AS oldest_pickup, max(days_old) AS span_days,
       median(days_old) AS median_age_days, avg((days_old <= 30)::INT) AS recent_share
FROM (
    SELECT *, (epoch_us(max(pickup_datetime) OVER (PARTITION BY batch_id))
               - epoch_us(pickup_datetime)) / 864e8 AS days_old FROM trips_raw)
GROUP BY batch_id
"""

BATCH_QUALITY_COUNTS = f"""
WITH {BATCH_VALIDATION_CTES},
ids AS (
    SELECT batch_id, count(*) AS row_count, count(DISTINCT [trip_id]) AS distinct_keys
    FROM trips_raw GROUP BY batch_id),
by_rule AS (
    SELECT batch_id, quarantine_reason AS rule_code, count(*) AS violations,
           quarantine_reason IN ('GPS_OUT_OF_BOUNDS', 'DURATION_OUT_OF_RANGE', 'SPEED_OUT_OF_RANGE',
               'INVALID_PASSENGER_COUNT', 'INVALID_VENDOR', 'UNKNOWN_WEATHER_CATEGORY') AS invalid,
           quarantine_reason IN ('INVALID_TIMESTAMP_ORDER', 'BR_PRECIPITATION_WITHOUT_WET_WEATHER',
               'BR_SNOW_ABOVE_FREEZING', 'BR_PARTIAL_WEATHER_RECORD') AS inconsistent
    FROM judged GROUP BY batch_id, quarantine_reason)
SELECT batch_id, row_count, distinct_keys, row_count - distinct_keys AS duplicate_rows,
       coalesce(sum(violations) FILTER (invalid), 0)::BIGINT AS invalid_rows,
       coalesce(sum(violations) FILTER (inconsistent), 0)::BIGINT AS inconsistent_rows,
       coalesce(list(struct_pack(rule_code, violations) ORDER BY violations DESC, rule_code)
                FILTER (invalid OR inconsistent), []) AS violations_by_rule
FROM ids JOIN by_rule USING (batch_id) GROUP BY batch_id, row_count, distinct_keys
"""
