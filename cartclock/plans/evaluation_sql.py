"""DuckDB SQL reference implementations of the evaluation queries."""

from cartclock.plans.inputs_sql import (
    IS_TRAINING,
    PAIRS,
    PERCENTAGE_ERROR,
    POOLED_ACCURACY,
    POSITIVE,
)

_ERROR_METRICS = (
    f"avg({PERCENTAGE_ERROR}) AS mape, median({PERCENTAGE_ERROR}) AS median_ape"
)

SCORE_REPORT = f"""
WITH {PAIRS}
SELECT estimator, margin, count(*) AS pair_count, count(*) FILTER (t <= 0) AS skipped_count,
       {POOLED_ACCURACY} AS accuracy, {_ERROR_METRICS}
FROM (SELECT *, unnest([1, 1.5, 2, 3, 5]::DOUBLE[]) AS margin FROM pairs) GROUP BY estimator, margin"""

BANDED_ACCURACY_MACRO = f"""
WITH {PAIRS}
SELECT estimator, margin, count(*) FILTER (t <= 10) AS low_count,
       count(*) FILTER (t > 10 AND p <= 20) AS middle_count, count(*) FILTER (t > 20) AS high_count,
       100 * avg((abs(t - p) < margin)::INTEGER) FILTER (t <= 10) AS low_rate,
       100 * avg((abs(t - p) <= margin + 2)::INTEGER) FILTER (t > 10 AND p <= 20) AS middle_rate,
       100 * avg((abs(t - p) < t * 0.15::DOUBLE)::INTEGER) FILTER (t > 20) AS high_rate,
       (low_rate + middle_rate + high_rate) / 3 AS accuracy
FROM (SELECT *, unnest([1, 1.5, 2]::DOUBLE[]) AS margin FROM pairs) GROUP BY estimator, margin"""

RELATIVE_ACCURACY = f"""
WITH {PAIRS}
SELECT estimator, margin, count(*) AS pair_count,
       count(*) FILTER (p BETWEEN t * (1 - margin) AND t * (1 + margin)) AS hit_count,
       100 * hit_count / pair_count AS accuracy
FROM (SELECT *, unnest([0.1, 1]::DOUBLE[]) AS margin FROM pairs) GROUP BY estimator, margin"""

ABSOLUTE_ACCURACY = f"""
WITH {PAIRS}
SELECT estimator, margin, count(*) AS pair_count, count(*) FILTER (abs(t - p) < margin) AS hit_count,
       100 * hit_count / pair_count AS accuracy
FROM (SELECT *, unnest([0.1, 1, 1.5, 2, 3, 5]::DOUBLE[]) AS margin FROM pairs) GROUP BY estimator, margin"""

ERRORS_BY_SEGMENT = f"""
WITH {PAIRS}
SELECT estimator, box_type, CASE WHEN t <= 10 THEN 'low' WHEN t <= 20 THEN 'middle' ELSE 'high' END AS band,
       count(*) AS pair_count, {_ERROR_METRICS}
FROM pairs WHERE t > 0 AND box_type IS NOT NULL GROUP BY ALL"""

MEDIAN_BASELINE_SCORES = f"""
WITH {POSITIVE},
sided AS (SELECT to_pick, box_type, pick_diff_seconds AS t, {IS_TRAINING} AS training FROM valid),
medians AS (SELECT to_pick, box_type, median(t) AS usual FROM sided WHERE training GROUP BY ALL),
pairs AS (
    SELECT t, coalesce(usual, (SELECT median(t) FROM sided WHERE training)) AS p
    FROM sided LEFT JOIN medians USING (to_pick, box_type) WHERE NOT training)
SELECT margin, count(*) AS test_rows, {POOLED_ACCURACY} AS accuracy, {_ERROR_METRICS}
FROM (SELECT *, unnest([1, 1.5, 2, 3, 5]::DOUBLE[]) AS margin FROM pairs WHERE p IS NOT NULL) GROUP BY margin"""
