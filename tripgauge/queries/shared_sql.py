"""Pieces of DuckDB SQL from which the statements of the queries' results are put together.

The statements take the plainest route, such as one window over a whole table, and spell out
their own thresholds. They share no code with the queries, so agreement between the two is
evidence.
"""

COORDINATES = (
    "pickup_latitude",
    "pickup_longitude",
    "dropoff_latitude",
    "dropoff_longitude",
)
WEATHER_NUMERIC_COLUMNS = ("temperature_c", "precipitation_mm", "wind_kph")
NUMERIC_INPUT_COLUMNS = (
    "passenger_count",
    *COORDINATES,
    *WEATHER_NUMERIC_COLUMNS,
    "traffic_index",
)
NUMERIC_COLUMNS = (*NUMERIC_INPUT_COLUMNS, "trip_duration_min", "avg_speed_kmph")
CATEGORICAL_COLUMNS = ("weather_condition", "vendor_id", "store_and_fwd_flag")


def render_for_columns(template: str, names, separator: str = ", ") -> str:
    """The template once per name, with the name in place of every ``@``."""
    return separator.join(template.replace("@", str(name)) for name in names)


def haversine_km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return f"""(2 * 6371.0088 * asin(sqrt(least(1, greatest(0,
        sin(radians({lat2} - {lat1}) / 2) ^ 2
        + cos(radians({lat1})) * cos(radians({lat2}))
        * sin(radians({lon2} - {lon1}) / 2) ^ 2)))))"""


HAS_FINITE_COORDINATES = render_for_columns("isfinite(@)", COORDINATES, " AND ")
TRIP_DISTANCE_KM = (
    f"CASE WHEN {HAS_FINITE_COORDINATES} THEN {haversine_km(*COORDINATES)} END"
)


def with_trip_metrics(table: str) -> str:
    """The table with NaN as null, and with duration, distance and speed."""
    return f"""(
    SELECT * REPLACE ({render_for_columns("CASE WHEN NOT isnan(@) THEN @ END AS @", NUMERIC_INPUT_COLUMNS)}),
           (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 6e7 AS trip_duration_min,
           {TRIP_DISTANCE_KM} AS straight_line_km,
           CASE WHEN trip_duration_min > 0 THEN straight_line_km / trip_duration_min * 60 END
               AS avg_speed_kmph
    FROM {table})"""


FIELD_RULES = {
    "MISSING_GPS": render_for_columns("@ IS NULL", COORDINATES, " OR "),
    "MISSING_TIMESTAMP": "pickup_datetime IS NULL OR dropoff_datetime IS NULL",
    "INVALID_TIMESTAMP_ORDER": "trip_duration_min <= 0",
    "GPS_OUT_OF_BOUNDS": """(pickup_latitude BETWEEN 40.55 AND 40.95
        AND dropoff_latitude BETWEEN 40.55 AND 40.95 AND pickup_longitude BETWEEN -74.10 AND -73.70
        AND dropoff_longitude BETWEEN -74.10 AND -73.70) IS NOT TRUE""",
    "DURATION_OUT_OF_RANGE": "(trip_duration_min BETWEEN 1 AND 300) IS NOT TRUE",
    "SPEED_OUT_OF_RANGE": "(avg_speed_kmph BETWEEN 1 AND 120) IS NOT TRUE",
    "INVALID_PASSENGER_COUNT": "passenger_count NOT BETWEEN 1 AND 6",
    "INVALID_VENDOR": "(vendor_id IN (1, 2, 3)) IS NOT TRUE",
    "UNKNOWN_WEATHER_CATEGORY": """weather_condition
        NOT IN ('Clear', 'Cloudy', 'Rain', 'Snow', 'Fog')""",
    "BR_PRECIPITATION_WITHOUT_WET_WEATHER": """precipitation_mm > 0
        AND weather_condition NOT IN ('Rain', 'Snow')""",
    "BR_SNOW_ABOVE_FREEZING": "weather_condition = 'Snow' AND temperature_c > 5",
    "BR_PARTIAL_WEATHER_RECORD": f"""(weather_condition IS NULL)::INT
        + {render_for_columns("(@ IS NULL)::INT", WEATHER_NUMERIC_COLUMNS, " + ")} IN (1, 2, 3)""",
    "BR_STATIONARY_LONG_TRIP": "straight_line_km < 0.05 AND trip_duration_min > 60",
}
_RULE_BRANCHES = " ".join(
    f"WHEN {test} THEN '{code}'" for code, test in FIELD_RULES.items()
)
FIELD_QUARANTINE_REASON = f"CASE {_RULE_BRANCHES} END"


def judged(scope: str) -> str:
    """The raw feed with its reasons, where rows are duplicates within ``scope``."""
    return f"""judged AS (
    SELECT *, CASE WHEN feed_seq > min(feed_seq) OVER (PARTITION BY {scope})
                   THEN 'DUPLICATE_TRIP_ID' ELSE {FIELD_QUARANTINE_REASON} END AS quarantine_reason
    FROM {with_trip_metrics("trips_raw")})"""


VALIDATION_CTES = judged("trip_id")
BATCH_VALIDATION_CTES = judged("batch_id, trip_id")

SPLIT_CTES = """
numbered AS (
    SELECT *, row_number() OVER (ORDER BY pickup_datetime, trip_id) AS place,
           count(*) OVER () AS trips, round_even(0.15 * trips, 0)::BIGINT AS held
    FROM trips_archive),
splits AS (
    SELECT * EXCLUDE (trips, held),
           CASE WHEN place <= trips - 2 * held THEN 'train'
                WHEN place <= trips - held THEN 'val' ELSE 'test' END AS split_name
    FROM numbered),
train AS (SELECT * FROM splits WHERE split_name = 'train')"""


def unpivot_numeric(table: str, keys: str, columns=NUMERIC_COLUMNS) -> str:
    """One row per row and column, with null for what is not finite. ``keys`` ends in a comma."""
    row = f"SELECT {keys} '@' AS column_name, CASE WHEN isfinite(@) THEN @ END AS x FROM {table}"
    return f"({render_for_columns(row, columns, ' UNION ALL ')})"


def unpivot_categorical(table: str, keys: str) -> str:
    row = f"SELECT {keys} '@' AS column_name, @::VARCHAR AS category FROM {table}"
    return f"({render_for_columns(row, CATEGORICAL_COLUMNS, ' UNION ALL ')})"


TRAIN_MOMENTS_CTES = f"""
train_values AS {unpivot_numeric("train", "")},
train_moments AS (
    SELECT column_name, count(x) AS n, (count(*) - count(x)) / count(*) AS null_rate,
           avg(x) AS mean_value, coalesce(nullif(stddev_samp(x), 0), 1e-9) AS spread
    FROM train_values GROUP BY 1 HAVING count(x) > 0)"""


def regression_metrics(actual: str, predicted: str) -> str:
    error = f"abs({actual} - {predicted})"
    return f"""avg({error}) AS mae, sqrt(avg({error} ^ 2)) AS rmse,
    CASE WHEN min({actual}) < max({actual}) THEN 1 - avg({error} ^ 2) / var_pop({actual}) END AS r2,
    avg(100 * {error} / abs({actual})) FILTER (abs({actual}) > 1e-9) AS mape,
    quantile_cont({error}, 0.9) AS p90_abs_error"""


def duration_summary(value: str) -> str:
    quartiles = render_for_columns(
        f"quantile_cont({value}, 0.@) AS duration_q@", (25, 50, 75)
    )
    return f"""avg({value}) AS duration_mean, stddev_samp({value}) AS duration_std,
    min({value}) AS duration_min, {quartiles}, max({value}) AS duration_max"""


def buckets(*bounds: float) -> str:
    """A table of buckets, each holding the values above ``low`` and up to ``high``."""
    edges = [f"'{edge}'::DOUBLE" for edge in ("-inf", *bounds, "inf")]
    rows = [f"({at}, {edges[at - 1]}, {edges[at]})" for at in range(1, len(edges))]
    return f"(VALUES {', '.join(rows)}) AS buckets(bucket_index, low, high)"


LATENCY_BUCKETS = buckets(0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1, 2.5, 5)
DURATION_BUCKETS = buckets(2, 5, 10, 15, 20, 30, 45, 60, 90, 120)
ERROR_BUCKETS = buckets(0.5, 1, 2, 3, 5, 8, 12, 20, 30, 60)

ABSOLUTE_ERROR = "abs(predicted_duration_min - actual_duration_min)"
IS_VALID_FEEDBACK = (
    "(request_id <> '' AND actual_duration_min > 0 AND actual_duration_min <= 1440)"
)
