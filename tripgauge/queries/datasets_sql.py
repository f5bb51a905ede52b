"""DuckDB reference SQL for the split and inspection queries."""

from tripgauge.queries.features_sql import FEATURE_STATE, all_features_sql
from tripgauge.queries.shared_sql import SPLIT_CTES, duration_summary, unpivot_numeric

SPLIT_TRIPS_BY_TIME = f"""
WITH {SPLIT_CTES}
SELECT trip_id, pickup_datetime, split_name FROM splits
WHERE (SELECT count(DISTINCT split_name) FROM splits) = 3
"""

SPLIT_MANIFEST = f"""
WITH {SPLIT_CTES}
SELECT split_name, count(*) AS row_count, count(*) / any_value(trips) AS row_share,
       CASE WHEN split_name = 'train' THEN row_share > 0.68 AND row_share < 0.72
            ELSE row_share > 0.13 AND row_share < 0.17 END AS share_ok,
       min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup,
       {duration_summary("trip_duration_min")}
FROM (SELECT *, count(*) OVER () AS trips FROM splits) GROUP BY split_name
"""

SPLIT_LEAKAGE_CHECK = f"""
WITH {SPLIT_CTES},
members AS (
    SELECT split_name, trip_id, pickup_datetime FROM splits
    UNION ALL SELECT 'feed', trip_id, pickup_datetime FROM trips_raw),
set_order(place, set_name) AS (VALUES (1, 'train'), (2, 'val'), (3, 'test'), (4, 'feed')),
pairs AS (
    SELECT a.set_name AS earlier_set, b.set_name AS later_set,
           (SELECT count(DISTINCT trip_id) FROM members x JOIN members y USING (trip_id)
            WHERE x.split_name = a.set_name AND y.split_name = b.set_name) AS shared_ids,
           (SELECT count(*) FROM members WHERE split_name = b.set_name AND pickup_datetime <
               (SELECT max(pickup_datetime) FROM members WHERE split_name = a.set_name))
               AS early_rows
    FROM set_order a JOIN set_order b ON a.place < b.place)
SELECT *, shared_ids = 0 AND early_rows = 0 AS leak_free FROM pairs
"""

SPLIT_DAILY_COVERAGE = f"""
WITH {SPLIT_CTES}
SELECT split_name, pickup_datetime::DATE AS pickup_date, count(*) AS row_count
FROM splits GROUP BY ALL
"""

TIME_SERIES_FOLDS = f"""
WITH {SPLIT_CTES},
sized AS (SELECT trip_id, place, count(*) OVER () AS m FROM train),
folds AS (SELECT *, m // 4 AS t, unnest([1, 2, 3]) AS fold FROM sized)
SELECT fold, trip_id, place AS train_position,
       CASE WHEN place <= m - (4 - fold) * t THEN 'fit' ELSE 'score' END AS fold_role
FROM folds WHERE t > 0 AND place <= m - (3 - fold) * t
"""

COLUMN_HISTOGRAMS = f"""
WITH {SPLIT_CTES},
train_values AS (SELECT * FROM {unpivot_numeric("train", "")} WHERE x IS NOT NULL),
extents AS (SELECT column_name, min(x) AS lo, max(x) AS hi FROM train_values GROUP BY 1),
binned AS (
    SELECT column_name, x,
           CASE WHEN hi = lo THEN 0 ELSE least(floor((x - lo) / (hi - lo) * 50), 49) END
               AS bin_index
    FROM train_values JOIN extents USING (column_name))
SELECT column_name, bin_index, lo + bin_index * (hi - lo) / 50 AS bin_start,
       lo + (bin_index + 1) * (hi - lo) / 50 AS bin_end, count(x) AS value_count
FROM (SELECT *, unnest(range(50))::INT AS bin_index FROM extents)
     LEFT JOIN binned USING (column_name, bin_index)
GROUP BY ALL
"""

FEATURE_TABLE_CHECKS = f"""
WITH {FEATURE_STATE}, features AS {all_features_sql("train", "trip_id")},
moments AS (
    SELECT feature, count(*) FILTER (NOT isfinite(x)) AS bad_values, min(x) AS min_value,
           max(x) AS max_value, avg(x) AS mean_value, var_samp(x) AS sample_variance,
           (max(x) > min(x) AND stddev_samp(x) > 0.001) AS is_varied
    FROM (UNPIVOT features ON * EXCLUDE (trip_id) INTO NAME feature VALUE x) GROUP BY feature)
SELECT * EXCLUDE (place), CASE WHEN place <= 10 THEN place::INT END AS variance_rank
FROM (SELECT *, row_number() OVER (ORDER BY sample_variance DESC, feature) AS place FROM moments)
"""

FEATURE_CORRELATIONS = f"""
WITH {FEATURE_STATE},
features AS (
    SELECT f.*, trip_duration_min
    FROM {all_features_sql("train", "trip_id")} f JOIN train USING (trip_id)),
cells AS (UNPIVOT features ON * EXCLUDE (trip_id) INTO NAME feature VALUE x),
chosen AS (
    SELECT * FROM cells WHERE feature IN (
        SELECT feature FROM cells GROUP BY feature ORDER BY var_samp(x) DESC, feature LIMIT 15))
SELECT a.feature AS feature_a, b.feature AS feature_b,
       CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
FROM chosen a JOIN chosen b USING (trip_id) GROUP BY 1, 2
"""
