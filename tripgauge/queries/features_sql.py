"""DuckDB reference SQL for the feature queries."""

from tripgauge.queries.shared_sql import (
    COORDINATES,
    HAS_FINITE_COORDINATES,
    SPLIT_CTES,
    TRIP_DISTANCE_KM,
    WEATHER_NUMERIC_COLUMNS,
    haversine_km,
    render_for_columns,
    unpivot_numeric,
)

_CORNER = ("dropoff_latitude", "pickup_longitude")


def geometry_features_sql(table: str, key: str) -> str:
    return f"""(
    SELECT {key}, {TRIP_DISTANCE_KM} AS haversine_km,
           CASE WHEN {HAS_FINITE_COORDINATES} THEN {haversine_km(*COORDINATES[:2], *_CORNER)}
                                    + {haversine_km(*_CORNER, *COORDINATES[2:])} END AS manhattan_km,
           CASE WHEN {HAS_FINITE_COORDINATES} THEN (360 + degrees(atan2(
               sin(turn) * cos(lat2), cos(lat1) * sin(lat2) - sin(lat1) * cos(lat2) * cos(turn)
           ))) % 360 END AS bearing_deg,
           sin(radians(bearing_deg)) AS bearing_sin, cos(radians(bearing_deg)) AS bearing_cos
    FROM (SELECT *, radians(pickup_latitude) AS lat1, radians(dropoff_latitude) AS lat2,
                 radians(dropoff_longitude - pickup_longitude) AS turn FROM {table}))"""


def calendar_features_sql(table: str, key: str) -> str:
    cyclical_template = (
        "sin(2 * pi() * @_turn) AS @_sin, cos(2 * pi() * @_turn) AS @_cos"
    )
    cyclical_columns = render_for_columns(cyclical_template, ("hour", "dow", "month"))
    return f"""(
    SELECT {key}, {cyclical_columns}, (dow >= 5)::DOUBLE AS is_weekend,
           (h IN (7, 8, 9, 16, 17, 18) AND dow < 5)::DOUBLE AS is_rush_hour,
           (h >= 22 OR h < 5)::DOUBLE AS is_night,
           CASE WHEN h IS NOT NULL
                THEN (pickup_datetime::DATE IN (SELECT holiday_date FROM holidays))::DOUBLE
           END AS is_holiday
    FROM (SELECT *, hour(pickup_datetime) AS h, isodow(pickup_datetime) - 1 AS dow,
                 h / 24 AS hour_turn, dow / 7 AS dow_turn,
                 (month(pickup_datetime) - 1) / 12 AS month_turn FROM {table}))"""


def _zone_features_sql(table: str, key: str) -> str:
    nearest_zone_template = f"""(
        SELECT {key}, zone_id AS @_zone, latitude AS @_zone_lat, longitude AS @_zone_lon
        FROM {table}, zone_centres
        QUALIFY 1 = row_number() OVER (PARTITION BY {key} ORDER BY
            CASE WHEN isfinite(@_latitude) AND isfinite(@_longitude)
                 THEN (@_latitude - latitude) ^ 2 + (@_longitude - longitude) ^ 2 END, zone_id))"""
    prefixes = ("pickup", "dropoff")
    return f"""(
    SELECT {key}, pickup_zone, dropoff_zone, {render_for_columns("@_zone_lat, @_zone_lon", prefixes)},
           (pickup_zone = dropoff_zone)::DOUBLE AS same_zone
    FROM {render_for_columns(nearest_zone_template, prefixes, " JOIN ")} USING ({key}))"""


_FILLS = f"""
months AS (SELECT *, unnest([0, month(pickup_datetime)::INT]) AS pickup_month FROM train),
modes AS (
    SELECT pickup_month, weather_condition FROM months WHERE weather_condition IS NOT NULL
    GROUP BY pickup_month, weather_condition
    QUALIFY 1 = row_number() OVER (
        PARTITION BY pickup_month ORDER BY count(*) DESC, weather_condition)),
fills AS (
    SELECT column_name, pickup_month, NULL::VARCHAR AS fill_text, median(x) AS fill_number
    FROM {unpivot_numeric("months", "pickup_month,", ("passenger_count", *WEATHER_NUMERIC_COLUMNS))}
    GROUP BY 1, 2 HAVING pickup_month = 0 OR (count(x) > 0 AND column_name <> 'passenger_count')
    UNION ALL SELECT 'weather_condition', *, NULL FROM modes
    UNION ALL SELECT 'weather_condition', 0, 'Clear', NULL WHERE NOT EXISTS (FROM modes))"""

_PRIORS = f"""
priors AS (
    SELECT CASE WHEN grouping(pickup_hour) = 0 THEN 'zone_hour'
                WHEN grouping(dropoff_zone) = 0 THEN 'route'
                WHEN grouping(pickup_zone) = 0 THEN 'zone' ELSE 'global' END AS prior_level,
           pickup_zone, dropoff_zone, pickup_hour, count(*) AS trip_count,
           median(avg_speed_kmph) AS speed_kmph
    FROM (SELECT *, hour(pickup_datetime)::INT AS pickup_hour FROM train)
         JOIN {_zone_features_sql("train", "trip_id")} USING (trip_id)
    GROUP BY GROUPING SETS (
        (pickup_zone, pickup_hour), (pickup_zone, dropoff_zone), (pickup_zone), ())
    HAVING count(*) > 0)"""


def _fill_non_finite_sql(table: str, key: str) -> str:
    non_key_columns = f"COLUMNS(* EXCLUDE ({key}))"
    return f"(SELECT {key}, CASE WHEN isfinite({non_key_columns}) THEN {non_key_columns} ELSE 0 END FROM {table})"


def _condition_features_sql(table: str, key: str) -> str:
    def fill_value_sql(value_column: str) -> str:
        return f"""(SELECT max_by({value_column}, pickup_month) FROM fills WHERE column_name = '@'
            AND pickup_month IN (0, coalesce(month(t.pickup_datetime), 0)))"""

    impute_template = f"coalesce(CASE WHEN NOT isnan(t.@) THEN t.@ END, {fill_value_sql('fill_number')}) AS @"
    imputed_weather = render_for_columns(
        f"coalesce(@, {fill_value_sql('fill_text')})", ["weather_condition"]
    )
    weather_one_hot = ", ".join(
        f"(weather = '{condition}')::DOUBLE AS weather_{condition.lower()}"
        for condition in ("Clear", "Cloudy", "Rain", "Snow", "Fog")
    )
    return f"""(
    SELECT {key}, traffic_index, {render_for_columns(impute_template, WEATHER_NUMERIC_COLUMNS)},
           list_position(['Cloudy', 'Fog', 'Rain', 'Snow'], weather)::DOUBLE AS weather_severity,
           {weather_one_hot}, {render_for_columns(impute_template, ["passenger_count"])},
           {render_for_columns("(vendor_id = @)::DOUBLE AS vendor_@", (1, 2, 3))},
           (store_and_fwd_flag = 'Y')::DOUBLE AS store_and_fwd,
           (weather_condition IS NULL)::DOUBLE AS weather_imputed,
           (isnan(t.passenger_count) IS NOT FALSE)::DOUBLE AS passenger_count_imputed
    FROM (SELECT *, {imputed_weather} AS weather FROM {table} t) t)"""


def _prior_features_sql(table: str, key: str) -> str:
    prior_template = """least(120, greatest(1, coalesce(by_@.speed_kmph, by_zone.speed_kmph,
        overall.speed_kmph))) AS @_speed_prior"""
    levels = ("zone_hour", "route")
    return f"""(
    SELECT {key}, {render_for_columns(prior_template, levels)},
           {render_for_columns(TRIP_DISTANCE_KM + " / @_speed_prior * 60 AS expected_duration_@", levels)}
    FROM {table} JOIN {_zone_features_sql(table, key)} z USING ({key})
    LEFT JOIN priors by_zone_hour ON by_zone_hour.pickup_zone = z.pickup_zone
         AND by_zone_hour.pickup_hour = hour(pickup_datetime)
    LEFT JOIN priors by_route ON by_route.pickup_zone = z.pickup_zone
         AND by_route.dropoff_zone = z.dropoff_zone
    LEFT JOIN priors by_zone ON by_zone.pickup_zone = z.pickup_zone
         AND by_zone.prior_level = 'zone'
    JOIN priors overall ON overall.prior_level = 'global')"""


FEATURE_STATE = f"{SPLIT_CTES}, {_FILLS}, {_PRIORS}"


def all_features_sql(table: str, key: str) -> str:
    """Build a subquery selecting the key and all 44 features. Requires the ``FEATURE_STATE`` CTEs."""
    joined_features = f"""(
    SELECT * EXCLUDE (bearing_deg, pickup_zone, dropoff_zone)
    FROM {geometry_features_sql(table, key)}
    JOIN (SELECT {key}, {render_for_columns("@", COORDINATES)} FROM {table}) USING ({key})
    JOIN {calendar_features_sql(table, key)} USING ({key})
    JOIN {_condition_features_sql(table, key)} USING ({key})
    JOIN {_zone_features_sql(table, key)} USING ({key})
    JOIN {_prior_features_sql(table, key)} USING ({key}))"""
    return _fill_non_finite_sql(joined_features, key)


GEOMETRY_FEATURES = f"SELECT * FROM {geometry_features_sql('trips_raw', 'feed_seq')}"
CALENDAR_FEATURES = f"SELECT * FROM {calendar_features_sql('trips_raw', 'feed_seq')}"
ASSIGN_ZONES = f"SELECT * FROM {_zone_features_sql('trips_raw', 'feed_seq')}"
FIT_IMPUTATION_VALUES = f"WITH {SPLIT_CTES}, {_FILLS} SELECT * FROM fills"
FIT_SPEED_PRIORS = f"WITH {SPLIT_CTES}, {_PRIORS} SELECT * FROM priors"

CONDITION_FEATURES = f"""
WITH {SPLIT_CTES}, {_FILLS} SELECT * FROM {_fill_non_finite_sql(_condition_features_sql("trips_raw", "feed_seq"), "feed_seq")}
"""

SPEED_PRIOR_FEATURES = f"""
WITH {SPLIT_CTES}, {_PRIORS}
SELECT * FROM {_fill_non_finite_sql(_prior_features_sql("trips_raw", "feed_seq"), "feed_seq")}
"""

TRANSFORM_WITH_SAVED_STATE = f"""
WITH {FEATURE_STATE} SELECT * FROM {all_features_sql("trips_raw", "feed_seq")}
"""
