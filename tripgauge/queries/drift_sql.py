"""DuckDB reference SQL for the profile and drift queries."""

from tripgauge.queries.shared_sql import (
    BATCH_VALIDATION_CTES,
    SPLIT_CTES,
    TRAIN_MOMENTS_CTES,
    render_for_columns,
    unpivot_categorical,
    unpivot_numeric,
)

BUILD_BASELINE_PROFILE = f"""
WITH {SPLIT_CTES}
SELECT column_name, count(x) AS value_count, (count(*) - count(x)) / count(*) AS null_rate,
       avg(x) AS mean_value, coalesce(stddev_samp(x), 0) AS std_value, min(x) AS min_value,
       max(x) AS max_value, {render_for_columns("quantile_cont(x, 0.@) AS q@", ("01", 25, 50, 75, 99))}
FROM {unpivot_numeric("train", "")} GROUP BY 1 HAVING count(x) > 0
"""

PROFILE_CATEGORIES = f"""
WITH {SPLIT_CTES}, labels AS {unpivot_categorical("train", "")}
SELECT column_name, category, count(*) AS value_count, count(*) / present AS frequency,
       (trips - present) / trips AS null_rate
FROM labels JOIN (
    SELECT column_name, count(*) AS trips, count(category) AS present FROM labels GROUP BY 1
) USING (column_name)
WHERE category IS NOT NULL GROUP BY column_name, category, trips, present
"""


def _numeric_checks_sql(table: str, key: str) -> str:
    """Build the CTEs for the numeric drift checks. Requires the ``train`` CTE.

    The KS statistic is computed by pooling each group with a copy of all train values.
    """
    return f"""{TRAIN_MOMENTS_CTES},
seen_values AS {unpivot_numeric(table, key + ",")},
shifts AS (
    SELECT {key}, column_name, n, count(x) AS m, abs(avg(x) - mean_value) / spread AS mean_shift_sd,
           (count(*) - count(x)) / count(*) - null_rate AS null_rate_increase
    FROM seen_values JOIN train_moments USING (column_name)
    GROUP BY {key}, column_name, n, mean_value, spread, null_rate),
pooled AS (
    SELECT {key}, column_name, x, 1 AS own FROM seen_values
    UNION ALL SELECT {key}, column_name, x, 0 FROM shifts JOIN train_values USING (column_name)),
steps AS (
    SELECT {key}, column_name, sum(own) OVER up AS own_so_far, sum(1 - own) OVER up AS train_so_far
    FROM pooled WHERE x IS NOT NULL WINDOW up AS (PARTITION BY {key}, column_name ORDER BY x)),
distances AS (
    SELECT {key}, column_name,
           max(abs(own_so_far * n - train_so_far * m)) / (n * m) AS ks_statistic,
           sqrt(n * m / (n + m)) AS root
    FROM steps JOIN shifts USING ({key}, column_name) WHERE m > 0
    GROUP BY {key}, column_name, n, m),
tails AS (
    SELECT {key}, column_name, ks_statistic,
           CASE WHEN (root + 0.12 + 0.11 / root) * ks_statistic < 0.05 THEN 1 ELSE least(1, sum(
               2 * (-1) ^ (k - 1) * exp(-2 * (k * (root + 0.12 + 0.11 / root) * ks_statistic) ^ 2)
           )) END AS tail
    FROM (SELECT *, unnest(range(1, 200)) AS k FROM distances)
    GROUP BY {key}, column_name, ks_statistic, root),
numeric_checks AS (
    SELECT {key}, column_name, m AS observed_rows, mean_shift_sd, null_rate_increase, ks_statistic,
           CASE WHEN tail < 1e-12 THEN 0 ELSE tail END AS ks_pvalue,
           CASE WHEN m = 0 OR mean_shift_sd >= 2 OR null_rate_increase >= 0.10 THEN 'fail'
                WHEN mean_shift_sd >= 1 OR (tail < 0.01 AND ks_statistic >= 0.05) THEN 'warn'
                ELSE 'pass' END AS status
    FROM shifts LEFT JOIN tails USING ({key}, column_name))"""


def category_checks(table: str, key: str) -> str:
    """Build the CTEs for the categorical drift checks. Requires the ``train`` CTE.

    The p-value is computed by integrating the tail of the chi density with Simpson's rule.
    """
    return f"""
seen_labels AS {unpivot_categorical(table, key + ",")},
label_groups AS (SELECT {key}, column_name, count(category) AS m FROM seen_labels GROUP BY ALL),
cells AS (
    SELECT {key}, column_name, category, sum(1 - own)::DOUBLE AS a, sum(own)::DOUBLE AS b
    FROM (SELECT *, 1 AS own FROM seen_labels
          UNION ALL SELECT {key}, column_name, category, 0
          FROM label_groups JOIN {unpivot_categorical("train", "")} USING (column_name))
    WHERE category IS NOT NULL GROUP BY ALL),
margins AS (
    SELECT *, sum(a) OVER whole AS sum_a, sum(b) OVER whole AS sum_b, count(*) OVER whole AS k
    FROM cells WINDOW whole AS (PARTITION BY {key}, column_name)),
tests AS (
    SELECT {key}, column_name, k, list(category ORDER BY category) FILTER (a = 0) AS unseen,
           max(abs(a / sum_a - b / sum_b)) FILTER (sum_a * sum_b > 0) AS shift,
           sum(greatest(abs(a - due_a) - yates, 0) ^ 2 / due_a
               + greatest(abs(b - due_b) - yates, 0) ^ 2 / due_b) FILTER (sum_a * sum_b > 0) AS chi2
    FROM (SELECT *, (a + b) * sum_a / (sum_a + sum_b) AS due_a,
                 (a + b) * sum_b / (sum_a + sum_b) AS due_b, (k = 2)::INT / 2 AS yates FROM margins)
    GROUP BY {key}, column_name, k),
integrals AS (
    SELECT {key}, column_name,
           sum(CASE WHEN step = 0 THEN 1 WHEN step % 2 = 1 THEN 4 ELSE 2 END / 3000
               * exp((k - 2) * ln(t) - t * t / 2 - (k - 3) / 2 * ln(2) - lgamma((k - 1) / 2)))
           AS area
    FROM (SELECT *, greatest(sqrt(chi2) + step / 1000, 1e-300) AS t
          FROM (SELECT {key}, column_name, k, chi2, unnest(range(20000)) AS step
                FROM tests WHERE k > 1 AND chi2 IS NOT NULL))
    GROUP BY ALL),
category_checks AS (
    SELECT {key}, column_name, m AS observed_rows, coalesce(unseen, []) AS unseen_categories,
           shift AS max_frequency_shift, chi2 AS chi2_statistic,
           CASE WHEN chi2 IS NULL THEN NULL WHEN k = 1 THEN 1 WHEN area < 1e-12 THEN 0
                ELSE least(area, 1) END AS chi2_pvalue,
           CASE WHEN shift IS NULL OR unseen IS NOT NULL OR shift >= 0.15 THEN 'fail'
                WHEN area < 0.01 OR shift >= 0.05 THEN 'warn' ELSE 'pass' END AS status
    FROM label_groups LEFT JOIN tests USING ({key}, column_name)
         LEFT JOIN integrals USING ({key}, column_name))"""


CONTINUOUS_DRIFT = f"""
WITH {SPLIT_CTES}, held_out AS (SELECT * FROM splits WHERE split_name <> 'train'),
{_numeric_checks_sql("held_out", "split_name")}
SELECT * FROM numeric_checks
"""

CATEGORICAL_DRIFT = f"""
WITH {SPLIT_CTES}, {category_checks("trips_raw", "batch_id")} SELECT * FROM category_checks
"""

_VALID_TRIPS_CTE = f"{BATCH_VALIDATION_CTES}, kept AS (SELECT * FROM judged WHERE quarantine_reason IS NULL)"

BATCH_NUMERIC_DRIFT = f"""
WITH {SPLIT_CTES}, {_VALID_TRIPS_CTE}, {_numeric_checks_sql("kept", "batch_id")} SELECT * FROM numeric_checks
"""

COMPARE_BATCHES_TO_BASELINE = f"""
WITH {SPLIT_CTES}, {_VALID_TRIPS_CTE},
{_numeric_checks_sql("kept", "batch_id")}, {category_checks("kept", "batch_id")},
due AS (
    SELECT batch_id, count(*) - count(quarantine_reason) AS batch_rows,
           unnest((SELECT list(column_name) FROM train_moments)
                  || ['weather_condition', 'vendor_id', 'store_and_fwd_flag']) AS column_name
    FROM judged GROUP BY batch_id),
checks AS (
    SELECT due.*, coalesce(status, 'fail') AS result
    FROM due
    LEFT JOIN (SELECT * FROM numeric_checks UNION ALL BY NAME SELECT * FROM category_checks)
         USING (batch_id, column_name))
SELECT batch_id, batch_rows,
       {render_for_columns("(count(*) FILTER (result = '@'))::INT AS n_@", ("pass", "warn", "fail"))},
       coalesce(list_sort(list(column_name) FILTER (result = 'fail')), []) AS failed_columns,
       coalesce(list_sort(list(column_name) FILTER (result = 'warn')), []) AS warned_columns,
       CASE WHEN n_fail > 0 THEN 'fail' WHEN n_warn > 0 THEN 'warn' ELSE 'pass' END AS status
FROM checks GROUP BY batch_id, batch_rows
"""

DRIFT_DIRECTION = f"""
WITH {SPLIT_CTES}, {_VALID_TRIPS_CTE},
batches AS (SELECT DISTINCT batch_id FROM trips_raw),
expected AS (
    SELECT column_name, avg(x) AS baseline_mean, 1 - count(x) / count(*) AS baseline_null_rate,
           CASE WHEN count(x) = 1 THEN 0 ELSE stddev_samp(x) END AS baseline_std
    FROM {unpivot_numeric("train", "")} GROUP BY ALL),
observed AS (
    SELECT batch_id, column_name, avg(x) AS observed_mean,
           1 - count(x) / count(*) AS observed_null_rate
    FROM {unpivot_numeric("kept", "batch_id,")} GROUP BY ALL),
cells AS (
    SELECT batch_id, column_name, category, sum(1 - own) AS a, sum(own) AS b
    FROM (SELECT *, 1 AS own FROM {unpivot_categorical("kept", "batch_id,")}
          UNION ALL SELECT *, 0 FROM batches, {unpivot_categorical("train", "")})
    GROUP BY ALL),
margins AS (
    SELECT *, sum(a) OVER whole AS all_a, sum(b) OVER whole AS all_b,
           sum(a * (category IS NOT NULL)::INT) OVER whole AS present_a,
           sum(b * (category IS NOT NULL)::INT) OVER whole AS present_b
    FROM cells WINDOW whole AS (PARTITION BY batch_id, column_name)),
sides AS (
    SELECT * FROM (FROM batches, expected) LEFT JOIN observed USING (batch_id, column_name)
    UNION ALL BY NAME
    SELECT batch_id, column_name, category,
           a / nullif(present_a, 0) AS baseline_mean, b / nullif(present_b, 0) AS observed_mean,
           1 - present_a / nullif(all_a, 0) AS baseline_null_rate,
           1 - present_b / nullif(all_b, 0) AS observed_null_rate
    FROM margins WHERE category IS NOT NULL)
SELECT batch_id, column_name, category, baseline_mean, baseline_std, observed_mean,
       observed_mean - baseline_mean AS mean_change, baseline_null_rate, observed_null_rate
FROM sides
"""
