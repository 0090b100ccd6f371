"""DuckDB SQL reference implementations of the streaming queries that have an exact expected final result."""

from cartclock.plans.inputs_sql import (
    PAIRS,
    PERCENTAGE_ERROR,
    POOLED_ACCURACY,
    VALID,
    VALID_FEED,
)

STREAM_CLEAN_FEED = f"WITH {VALID_FEED} SELECT * FROM valid_feed"

STREAM_HOURLY_DURATION = f"""
WITH {VALID}
SELECT date_trunc('hour', pick_start_date) AS hour_start, count(*) AS pick_count,
       avg(pick_diff_seconds) AS mean_seconds, max(pick_diff_seconds) AS max_seconds,
       count(*) FILTER (pick_diff_seconds > 600) AS outburst_count
FROM valid GROUP BY ALL"""

STREAM_ARTICLE_COUNTS = f"""
WITH {VALID}
SELECT art_id, count(*) AS art_amount, max(pick_start_date) AS last_start,
       if(count(*) <= 50, -1, art_id) AS collapsed_art_id
FROM valid WHERE los_order_id IS NOT NULL AND art_id IS NOT NULL GROUP BY art_id"""

STREAM_ORDER_PROGRESS = f"""
WITH {VALID}
SELECT los_order_id, count(*) AS pick_amount_in_order, sum(to_pick) AS total_quantity,
       sum(pick_diff_seconds) AS total_seconds, min(pick_start_date) AS first_start, max(pick_end_date) AS last_end
FROM valid WHERE los_order_id IS NOT NULL GROUP BY ALL"""

STREAM_ACCURACY = f"""
WITH {PAIRS}
SELECT estimator, pick_date, count(*) AS pair_count, {POOLED_ACCURACY} AS accuracy, avg({PERCENTAGE_ERROR}) AS mape
FROM (SELECT *, 1 AS margin FROM pairs) WHERE pick_date IS NOT NULL GROUP BY estimator, pick_date"""

STREAM_SLOW_PICK_ALERTS = f"""
WITH {VALID}, {VALID_FEED},
articles AS (SELECT art_id, avg(pick_diff_seconds) AS own FROM valid GROUP BY art_id HAVING count(*) > 50),
compared AS (
    SELECT los_pick_id, art_id, pick_start_date, pick_diff_seconds,
           coalesce(own, (SELECT avg(pick_diff_seconds) FROM valid)) AS usual_seconds
    FROM valid_feed LEFT JOIN articles USING (art_id))
SELECT * FROM compared WHERE pick_diff_seconds > 2 * usual_seconds"""
