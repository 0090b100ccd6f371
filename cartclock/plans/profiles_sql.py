"""DuckDB SQL reference implementations of the profiling queries that have an exact expected result."""

from cartclock.plans.inputs_sql import BANDS, FEATURES, VALID
from cartclock.schema import LOG_COLUMNS

_NUMERIC_COLUMNS = """los_order_id, art_id, to_pick, weight, volume, tour_id, box_position_on_cart,
    pick_diff_microseconds, pick_diff_seconds"""

# Unpivots the numeric columns of `valid`, including nulls. An all-null sentinel (pick 0) ensures every column appears.
_CELLS = f"""
numbers AS (
    SELECT row_number() OVER () AS pick, COLUMNS(*)::DOUBLE FROM (SELECT {_NUMERIC_COLUMNS} FROM valid)
    UNION ALL BY NAME SELECT 0 AS pick),
cells AS MATERIALIZED (FROM numbers UNPIVOT INCLUDE NULLS (x FOR column_name IN ({_NUMERIC_COLUMNS})))"""

# Self-joins `cells` to get one row per pick and column pair; both values are null if either is.
_PAIRS = """
pairs AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b,
           if(b.x IS NULL, NULL, a.x) AS x, if(a.x IS NULL, NULL, b.x) AS y
    FROM cells a JOIN cells b ON a.pick = b.pick AND a.column_name < b.column_name)"""

_PEARSON = "CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END"

COLUMN_PROFILE = f"""
WITH {VALID}, {_CELLS}
SELECT column_name, count(*) - 1 - count(x) AS null_count, count(DISTINCT x) AS distinct_count,
       count(*) FILTER (x = 0) AS zero_count, min(x) AS min_value,
       quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.95) AS p95, max(x) AS max_value,
       avg(x) AS mean_value, stddev_samp(x) AS std_value,
       if(min(x) < max(x), skewness(centred), NULL) AS skewness,
       if(min(x) < max(x), kurtosis(centred), NULL) AS kurtosis
FROM (SELECT *, x - avg(x) OVER (PARTITION BY column_name) AS centred FROM cells) GROUP BY column_name
UNION ALL BY NAME
SELECT 'box_type' AS column_name, count(*) - count(box_type) AS null_count, count(DISTINCT box_type) AS distinct_count
FROM valid"""

_VALUE_COUNTS = """
value_counts AS (
    SELECT *, count(*) AS value_count FROM (
        SELECT column_name, id_value FROM valid UNPIVOT (id_value FOR column_name IN (los_order_id, art_id, tour_id))
        UNION ALL BY NAME
        SELECT column_name, number_value FROM valid UNPIVOT (number_value FOR column_name IN (
            to_pick, weight, volume, box_position_on_cart, pick_diff_microseconds, pick_diff_seconds))
        UNION ALL BY NAME
        SELECT 'box_type' AS column_name, box_type AS text_value FROM valid WHERE box_type IS NOT NULL)
    GROUP BY ALL)"""

FREQUENT_VALUES = f"""
WITH {VALID}, {_VALUE_COUNTS}
SELECT column_name,
       row_number() OVER (
           PARTITION BY column_name ORDER BY value_count DESC, id_value, number_value, text_value)::INTEGER AS place,
       id_value, number_value, text_value, value_count
FROM value_counts QUALIFY place <= 10"""

EXTREME_VALUES = f"""
WITH {VALID}, {_VALUE_COUNTS},
ranked AS (
    SELECT * EXCLUDE (text_value),
           row_number() OVER (PARTITION BY column_name ORDER BY id_value, number_value) AS lowest,
           row_number() OVER (PARTITION BY column_name ORDER BY id_value DESC, number_value DESC) AS highest
    FROM value_counts WHERE text_value IS NULL)
SELECT column_name, side, place::INTEGER AS place, id_value, number_value, value_count
FROM ranked UNPIVOT (place FOR side IN (lowest, highest)) WHERE place <= 5"""

TABLE_PROFILE = f"""
WITH {VALID}, {_CELLS},
totals AS (
    SELECT count(*) AS row_count,
           count(*) - count(box_type) + (SELECT count(*) - count(x) FROM cells WHERE pick > 0) AS missing_cells,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT {_NUMERIC_COLUMNS}, box_type FROM valid)) AS duplicate_rows
    FROM valid)
SELECT row_count, 10 AS column_count, missing_cells, 10 * missing_cells / nullif(row_count, 0) AS missing_percent,
       duplicate_rows, 100 * duplicate_rows / nullif(row_count, 0) AS duplicate_percent
FROM totals"""

MISSING_PATTERNS = f"""
SELECT concat_ws(',', {", ".join(f"if({name} IS NULL, '{name}', NULL)" for name in LOG_COLUMNS)}) AS missing_columns,
       count(*) AS row_count, 100 * count(*) / sum(count(*)) OVER () AS share_percent
FROM picks GROUP BY missing_columns"""

MISSING_CORRELATIONS = f"""
WITH gaps AS (SELECT row_number() OVER () AS pick, (COLUMNS(* EXCLUDE (export_date)) IS NULL)::INTEGER FROM picks),
cells AS MATERIALIZED (FROM gaps UNPIVOT (x FOR column_name IN ({", ".join(LOG_COLUMNS)}))), {_PAIRS}
SELECT column_a, column_b, sum(x * y)::BIGINT AS both_missing, {_PEARSON} AS correlation
FROM pairs GROUP BY column_a, column_b"""

REPEATED_PICK_IDS = f"""
SELECT los_pick_id, count(*) AS row_count, count(DISTINCT row({", ".join(LOG_COLUMNS)})) AS version_count,
       min(export_date) AS first_export, max(export_date) AS last_export
FROM picks WHERE los_pick_id IS NOT NULL GROUP BY los_pick_id HAVING count(*) > 1"""

# Ranks the features in `cells` and the one-hot encoded box types in `numbers` by absolute correlation with `y`.
_RANKED_FEATURES = f"""
indicators AS (
    SELECT 'box_type_' || known AS feature, (known IS NOT DISTINCT FROM box_type)::INTEGER AS x, y
    FROM (SELECT *, unnest((SELECT list(DISTINCT box_type) FROM numbers)) AS known FROM numbers)
    WHERE known IS NOT NULL),
figures AS (
    SELECT feature, count(x) AS pair_count, {_PEARSON} AS correlation
    FROM (SELECT feature, x, if(x IS NULL, NULL, y) AS y FROM cells UNION ALL FROM indicators) GROUP BY feature)
SELECT *, abs(correlation) AS abs_correlation,
       row_number() OVER (ORDER BY round(abs(correlation), 9) DESC NULLS LAST, feature)::INTEGER AS place
FROM figures"""

TARGET_CORRELATION = f"""
WITH {VALID},
numbers AS (SELECT *, round_even(volume * weight, 0) AS volume_weight_product, pick_diff_seconds AS y FROM valid),
cells AS (
    FROM numbers UNPIVOT INCLUDE NULLS (x FOR feature IN (
        los_pick_id, los_order_id, art_id, to_pick, weight, volume, tour_id, box_position_on_cart,
        volume_weight_product, pick_diff_seconds))),
{_RANKED_FEATURES}"""

FEATURE_CORRELATIONS = f"""
WITH {FEATURES},
numbers AS (SELECT *, pick_diff_seconds AS y FROM features),
cells AS (
    FROM numbers UNPIVOT INCLUDE NULLS (x FOR feature IN (
        los_order_id, art_id, to_pick, weight, volume, tour_id, box_position_on_cart,
        pick_amount_in_order, art_amount, tour_amount, volume_weight_product))),
{_RANKED_FEATURES}"""

CATEGORY_ASSOCIATIONS = f"""
WITH {VALID}, {BANDS},
texts AS (SELECT row_number() OVER () AS pick, COLUMNS('^(band|box_.*|to_pick)$')::VARCHAR FROM banded),
cells AS MATERIALIZED (FROM texts UNPIVOT (x FOR column_name IN (band, box_position_on_cart, box_type, to_pick))),
{_PAIRS},
observed AS (SELECT column_a, column_b, x, y, count(*) AS n FROM pairs GROUP BY ALL),
expected AS (
    SELECT *, sum(n) OVER (PARTITION BY column_a, column_b, x) * sum(n) OVER (PARTITION BY column_a, column_b, y)
              / sum(n) OVER (PARTITION BY column_a, column_b) AS e
    FROM observed)
SELECT column_a, column_b, sum(n)::BIGINT AS pair_count,
       sqrt(greatest(sum((n - e) * (n - e) / e) + sum(n) - sum(e), 0) / sum(n)
            / nullif(least(count(DISTINCT x), count(DISTINCT y)) - 1, 0)) AS cramers_v
FROM expected GROUP BY column_a, column_b"""

CORRELATED_PAIRS = f"""
WITH {VALID}, {_CELLS}, {_PAIRS}
SELECT column_a, column_b, count(x) AS pair_count, {_PEARSON} AS correlation,
       coalesce(abs(correlation) > 0.9, false) AS highly_correlated
FROM pairs GROUP BY column_a, column_b"""

RANK_CORRELATIONS = f"""
WITH {VALID},
cells AS (FROM valid UNPIVOT (value FOR feature IN (to_pick, weight, volume, box_position_on_cart))),
ranks AS (
    SELECT feature,
           rank() OVER (PARTITION BY feature ORDER BY value)
               + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS x,
           rank() OVER (PARTITION BY feature ORDER BY pick_diff_seconds)
               + (count(*) OVER (PARTITION BY feature, pick_diff_seconds) - 1) / 2 AS y
    FROM cells)
SELECT feature, count(x) AS pair_count, {_PEARSON} AS correlation
FROM (VALUES ('to_pick'), ('weight'), ('volume'), ('box_position_on_cart')) names(feature)
LEFT JOIN ranks USING (feature) GROUP BY feature"""

_TREND_POINTS = """points AS (
    SELECT round_even(volume * weight, 0) AS x, pick_diff_seconds AS y FROM valid WHERE y < 1800 AND x IS NOT NULL)"""

LINEAR_TREND = f"""
WITH {VALID}, {_TREND_POINTS}
SELECT count(x) AS pair_count, if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept
FROM points"""

TREND_CONFIDENCE_BAND = f"""
WITH {VALID}, {_TREND_POINTS},
grid AS (
    SELECT unnest(range(100))::INTEGER AS point, min(x) AS lo, max(x) AS hi, avg(x) AS centre, count(*) AS n,
           regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, regr_sxx(y, x) AS sxx,
           greatest(regr_syy(y, x) * (1 - regr_r2(y, x)), 0) / nullif(count(*) - 2, 0) AS variance
    FROM points HAVING min(x) < max(x)),
line AS (
    SELECT point, lo + (hi - lo) * point / 99 AS x, intercept + slope * x AS y,
           1.959963984540054 * sqrt(variance * (1 / n + (x - centre) * (x - centre) / sxx)) AS reach
    FROM grid)
SELECT point, x AS volume_weight_product, y AS fitted_seconds, y - reach AS lower_seconds, y + reach AS upper_seconds
FROM line"""

APPROX_TOP_ARTICLES = f"""
WITH {VALID}
SELECT art_id, count(*) AS pick_count, sum(count(*)) OVER ()::BIGINT AS total_count
FROM valid WHERE art_id IS NOT NULL GROUP BY art_id QUALIFY 200 * pick_count >= total_count"""
