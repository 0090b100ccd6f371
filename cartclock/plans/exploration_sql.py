"""DuckDB SQL reference implementations of the exploration queries."""

from cartclock.plans.inputs_sql import (
    BANDS,
    FEATURES,
    MICROS,
    VALID,
    VALID_IN_STUDY_YEAR,
)

_MONTH = "date_trunc('month', pick_start_date)::DATE"

DESCRIBE_DURATION = f"""
WITH {VALID}, durations AS (SELECT year(pick_start_date)::INTEGER AS start_year, pick_diff_seconds AS d FROM valid)
SELECT start_year, count(*) AS pick_count, avg(d) AS mean_seconds, stddev_samp(d) AS std_seconds,
       min(d) AS min_seconds, quantile_cont(d, 0.25) AS q1_seconds, median(d) AS median_seconds,
       quantile_cont(d, 0.75) AS q3_seconds, max(d) AS max_seconds
FROM durations GROUP BY start_year"""

WHOLE_SECOND_COUNTS = f"""
WITH {VALID} SELECT {MICROS} // 1000000 AS whole_seconds, count(*) AS pick_count FROM valid GROUP BY ALL"""

DAILY_DURATION = f"""
WITH {VALID}
SELECT pick_start_date::DATE AS pick_date, count(*) AS pick_count, min(pick_diff_seconds) AS min_seconds,
       avg(pick_diff_seconds) AS mean_seconds, max(pick_diff_seconds) AS max_seconds
FROM valid GROUP BY ALL"""

DURATION_BAND_COUNTS = f"""
WITH {VALID}, {BANDS}
SELECT *, (SELECT count(*) FROM banded WHERE banded.band = bands.band) AS pick_count FROM bands"""

HISTOGRAM_BY_WIDTH = f"""
WITH {VALID},
cells AS (
    SELECT 'to_pick' AS column_name, to_pick AS x, 1 AS unit FROM valid WHERE to_pick IS NOT NULL
    UNION ALL SELECT 'pick_diff_seconds', {MICROS}, 1000000 FROM valid),
binned AS (
    SELECT *, min(x) OVER (PARTITION BY column_name) AS lo, floor((x - lo) / (5 * unit))::BIGINT AS bin FROM cells),
bins AS (SELECT column_name, lo / unit AS lo, unnest(range(max(bin) + 1)) AS bin FROM binned GROUP BY 1, 2)
SELECT column_name, bin, bins.lo + 5 * bin AS lower_edge, bins.lo + 5 * (bin + 1) AS upper_edge,
       count(x) AS value_count
FROM bins LEFT JOIN binned USING (column_name, bin) GROUP BY ALL"""

HISTOGRAM_TEN_BINS = f"""
WITH {VALID},
cells AS (
    SELECT column_name, x
    FROM valid UNPIVOT (x FOR column_name IN (to_pick, weight, volume, box_position_on_cart, pick_diff_seconds))),
ranges AS (
    SELECT column_name, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM cells GROUP BY column_name),
binned AS (
    SELECT column_name, x, least(floor(10 * (x - lo) / (hi - lo)), 9)::INTEGER AS bin
    FROM cells JOIN ranges USING (column_name))
SELECT column_name, bin, lo + bin * (hi - lo) / 10 AS lower_edge, lo + (bin + 1) * (hi - lo) / 10 AS upper_edge,
       count(x) AS value_count
FROM (SELECT *, unnest(range(10))::INTEGER AS bin FROM ranges) LEFT JOIN binned USING (column_name, bin)
GROUP BY ALL"""

BOX_TYPE_SHARE = f"""
WITH {VALID}
SELECT box_type, count(*) AS pick_count, sum(count(*)) OVER ()::BIGINT AS total_count,
       100 * pick_count / total_count AS share_percent,
       row_number() OVER (ORDER BY count(*) DESC, box_type)::INTEGER AS place
FROM valid WHERE box_type IS NOT NULL GROUP BY box_type"""

BOX_SHARE_BY_POSITION = f"""
WITH {VALID}
SELECT box_position_on_cart, box_type, count(*) AS pick_count,
       sum(count(*)) OVER (PARTITION BY box_position_on_cart)::BIGINT AS position_count,
       100 * pick_count / position_count AS share_percent
FROM valid WHERE box_position_on_cart IS NOT NULL AND box_type IS NOT NULL GROUP BY 1, 2"""

BAND_SHARE_BY_BOX_TYPE = f"""
WITH {VALID}, {BANDS}
SELECT box_type, band, count(*) AS pick_count, sum(count(*)) OVER (PARTITION BY box_type)::BIGINT AS box_count,
       100 * pick_count / box_count AS share_percent
FROM banded WHERE box_type IS NOT NULL AND band IS NOT NULL GROUP BY 1, 2"""

SLOWEST_PICKS = f"""
WITH {VALID}
SELECT {_MONTH} AS pick_month,
       row_number() OVER (
           PARTITION BY pick_month
           ORDER BY pick_diff_seconds DESC, pick_start_date, los_pick_id NULLS LAST, art_id NULLS LAST,
                    to_pick NULLS LAST)::INTEGER AS place,
       los_pick_id, art_id, to_pick, pick_start_date, pick_diff_seconds
FROM valid QUALIFY place <= 20"""

PICKS_ON_SLOW_DAYS = f"""
WITH {VALID}
SELECT * EXCLUDE (export_date) FROM valid
WHERE pick_start_date::DATE IN (
    SELECT pick_start_date::DATE FROM valid GROUP BY 1 ORDER BY avg(pick_diff_seconds) DESC, 1 LIMIT 5)"""

TRIM_OUTBURSTS = f"""
WITH {VALID},
cut AS (SELECT {_MONTH} AS pick_month, pick_diff_seconds AS d, 2 * avg(d) OVER () AS cutoff_seconds FROM valid)
SELECT pick_month, cutoff_seconds, count(*) AS pick_count, count(*) FILTER (d > cutoff_seconds) AS removed_count,
       avg(d) AS mean_before, avg(d) FILTER (d <= cutoff_seconds) AS mean_after
FROM cut GROUP BY 1, 2"""

MEDIAN_BY_BOX_TYPE = f"""
WITH {VALID}
SELECT box_type, count(*) AS pick_count, median(pick_diff_seconds) AS median_seconds
FROM valid WHERE box_type IS NOT NULL GROUP BY ALL"""

MEAN_BY_WEIGHT = f"""
WITH {VALID}
SELECT round_even(weight, 0) AS rounded_weight, count(*) AS pick_count, avg(pick_diff_seconds) AS mean_seconds
FROM valid WHERE weight IS NOT NULL GROUP BY ALL"""

DURATION_BY_ARTICLE = f"""
WITH {VALID},
pooled AS (
    SELECT *, if(count(*) OVER (PARTITION BY art_id) <= 50, -1, art_id) AS pool FROM valid WHERE art_id IS NOT NULL)
SELECT pool AS art_id, count(DISTINCT art_id) AS article_count, count(*) AS pick_count,
       avg(pick_diff_seconds) AS mean_seconds, median(pick_diff_seconds) AS median_seconds
FROM pooled GROUP BY pool"""

DURATION_BY_TOUR = f"""
WITH {VALID}
SELECT tour_id, count(*) AS pick_count, count(DISTINCT los_order_id) AS order_count,
       min(pick_start_date) AS first_start, max(pick_end_date) AS last_end,
       sum(pick_diff_seconds) AS total_seconds, median(pick_diff_seconds) AS median_seconds
FROM valid WHERE tour_id IS NOT NULL GROUP BY ALL"""

DURATION_BY_SEQUENCE = f"""
WITH {VALID},
numbered AS (
    SELECT pick_diff_seconds, count(*) OVER (PARTITION BY los_order_id) AS size,
           row_number() OVER (
               PARTITION BY los_order_id ORDER BY pick_start_date, los_pick_id NULLS LAST, pick_diff_seconds) AS number
    FROM valid WHERE los_order_id IS NOT NULL)
SELECT if(size = 1, -1, number) AS pick_id_serial_number, count(*) AS pick_count,
       avg(pick_diff_seconds) AS mean_seconds, median(pick_diff_seconds) AS median_seconds
FROM numbered GROUP BY ALL"""

DURATION_DRIVER_REPORT = f"""
WITH {VALID_IN_STUDY_YEAR},
used AS (
    SELECT pick_diff_seconds, box_type, to_pick, box_position_on_cart,
           if(count(*) OVER (PARTITION BY tour_id) <= 2, -1, tour_id)::DOUBLE AS tour_id,
           round_even(volume, 0) AS volume, round_even(weight, 0) AS weight,
           round_even(volume, 0) * round_even(weight, 0) AS volume_weight_product
    FROM valid WHERE los_order_id IS NOT NULL AND art_id IS NOT NULL AND valid.tour_id IS NOT NULL),
cells AS (
    SELECT driver, NULL AS key_text, key_number, pick_diff_seconds FROM used
    UNPIVOT (key_number FOR driver IN (to_pick, tour_id, volume, weight, volume_weight_product, box_position_on_cart))
    UNION ALL SELECT 'box_type', box_type, NULL, pick_diff_seconds FROM used WHERE box_type IS NOT NULL),
figures AS (
    SELECT driver, 'median' AS statistic, key_text, key_number, median(pick_diff_seconds) AS seconds
    FROM cells GROUP BY ALL
    UNION ALL SELECT driver, 'mean', key_text, key_number, avg(pick_diff_seconds)
    FROM cells WHERE driver = 'weight' GROUP BY ALL),
kept AS (
    SELECT * FROM figures
    QUALIFY row_number() OVER (PARTITION BY driver, statistic ORDER BY key_text, key_number) <= 10
         OR row_number() OVER (PARTITION BY driver, statistic ORDER BY key_text DESC, key_number DESC) <= 10)
SELECT driver, statistic,
       row_number() OVER (PARTITION BY driver, statistic ORDER BY key_text, key_number)::INTEGER AS place,
       key_text, key_number, seconds
FROM kept"""

EXPLORE_COLUMNS = f"""
WITH {FEATURES},
binned AS (SELECT min(tour_amount) OVER () AS lo, (tour_amount - lo) // 5 AS bin FROM features),
bins AS (SELECT lo, unnest(range(max(bin) + 1)) AS bin FROM binned GROUP BY lo),
cells AS (
    SELECT feature, x, pick_diff_seconds AS y
    FROM features UNPIVOT INCLUDE NULLS (x FOR feature IN (
        to_pick, weight, volume, tour_id, art_id, box_position_on_cart))
    UNION ALL
    SELECT 'box_type_' || known, (box_type IS NOT DISTINCT FROM known)::INTEGER, pick_diff_seconds
    FROM features, (SELECT DISTINCT box_type AS known FROM features WHERE box_type IS NOT NULL))
SELECT 'mean' AS analysis, '' AS segment, pick_amount_in_order::VARCHAR AS item, count(*) AS row_count,
       avg(pick_diff_seconds) AS value
FROM features GROUP BY pick_amount_in_order
UNION ALL
SELECT 'median', '', pick_amount_in_order::VARCHAR, count(*), median(pick_diff_seconds)
FROM features GROUP BY pick_amount_in_order
UNION ALL
SELECT 'share', box_type, art_id::VARCHAR, count(*), 100 * count(*) / sum(count(*)) OVER (PARTITION BY box_type)
FROM features WHERE box_type IS NOT NULL GROUP BY box_type, art_id
UNION ALL
SELECT 'histogram', '', bins.bin::VARCHAR, count(binned.bin), bins.lo + 5 * bins.bin
FROM bins LEFT JOIN binned ON bins.bin = binned.bin GROUP BY bins.bin, bins.lo
UNION ALL
SELECT 'correlation', '', feature, count(x), nullif(abs(corr(x, y)), 'NaN') FROM cells GROUP BY feature"""
