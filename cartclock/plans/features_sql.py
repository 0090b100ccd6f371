"""DuckDB SQL reference implementations of the feature queries."""

from cartclock.plans.inputs_sql import BANDS, COUNTED, FEATURES, IS_TRAINING, VALID

_BOX_TYPES = "SELECT coalesce(list(DISTINCT box_type ORDER BY box_type) FILTER (box_type IS NOT NULL), [])"
_BOX_FLAGS = "list_transform(box_types, lambda known: (known IS NOT DISTINCT FROM box_type)::INTEGER) AS box_flags"

FEATURE_TABLE = f"WITH {FEATURES} SELECT * FROM features"

ID_VALUE_COUNTS = f"""
WITH {VALID}
SELECT id_column, id_value, count(*) AS pick_count
FROM valid UNPIVOT (id_value FOR id_column IN (los_order_id, art_id, tour_id))
GROUP BY ALL"""

ID_FREQUENCIES = f"""
WITH {VALID}, {COUNTED}
SELECT los_pick_id, los_order_id, art_id, tour_id, pick_amount_in_order, art_amount, tour_amount FROM counted"""

RARE_ID_SUMMARY = f"""
WITH {VALID}, {COUNTED},
ids AS (
    SELECT 'los_order_id' AS id_column, los_order_id AS id, pick_amount_in_order = 1 AS rare FROM counted
    UNION ALL SELECT 'art_id', art_id, art_amount <= 50 FROM counted
    UNION ALL SELECT 'tour_id', tour_id, tour_amount <= 2 FROM counted)
SELECT id_column, count(DISTINCT id) AS id_count, count(DISTINCT id) FILTER (rare) AS rare_ids,
       count(id) AS row_count, count(id) FILTER (rare) AS rare_rows
FROM (VALUES ('los_order_id'), ('art_id'), ('tour_id')) names(id_column) LEFT JOIN ids USING (id_column)
GROUP BY id_column"""

PICK_SEQUENCE = f"""
WITH {VALID}
SELECT los_order_id,
       CASE WHEN count(*) OVER (PARTITION BY los_order_id) = 1 THEN -1
            ELSE row_number() OVER (PARTITION BY los_order_id ORDER BY pick_start_date, los_pick_id NULLS LAST)
       END AS pick_id_serial_number,
       los_pick_id, pick_start_date
FROM valid WHERE los_order_id IS NOT NULL"""

TOP_ID_CATEGORIES = f"""
WITH {VALID},
articles AS (SELECT art_id FROM valid WHERE art_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 100),
tours AS (SELECT tour_id FROM valid WHERE tour_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 100)
SELECT los_pick_id, art_id, tour_id,
       CASE WHEN art_id IN (FROM articles) THEN art_id ELSE -1 END AS top_art_id,
       CASE WHEN tour_id IN (FROM tours) THEN tour_id ELSE -1 END AS top_tour_id
FROM valid"""

ROUNDED_MEASURES = """
SELECT los_pick_id, weight, volume, round_even(weight, 0) AS rounded_weight, round_even(volume, 0) AS rounded_volume,
       round_even(volume * weight, 0) AS volume_weight_product, rounded_volume * rounded_weight AS rounded_product
FROM picks"""

DURATION_BANDS = f"""
WITH {VALID}, {BANDS} SELECT los_pick_id, pick_diff_seconds, band, lower_seconds, upper_seconds FROM banded"""

BOX_TYPE_ONE_HOT = f"""
WITH {VALID}
SELECT los_pick_id, box_type, {_BOX_FLAGS} FROM (SELECT *, ({_BOX_TYPES} FROM valid) AS box_types FROM valid)"""

DATE_SPLIT = f"""
WITH {VALID},
dates AS (
    SELECT pick_start_date::DATE AS pick_date, row_number() OVER (ORDER BY pick_date)::INTEGER AS date_number,
           count(*) AS pick_count, count(*) OVER () AS n
    FROM valid GROUP BY pick_date)
SELECT pick_date, date_number, pick_count,
       if(date_number <= floor(floor(n * 0.7::DOUBLE) * 0.7::DOUBLE), 'train', 'test') AS side,
       if(date_number <= floor(floor(n * 0.5::DOUBLE) * 0.5::DOUBLE), 'train', 'test') AS side_half
FROM dates"""

TRAIN_TEST_TABLES = f"""
WITH {FEATURES}
SELECT if({IS_TRAINING}, 'train', 'test') AS side, los_pick_id, los_order_id, art_id,
       coalesce(to_pick, 0) AS to_pick, coalesce(weight, 0) AS weight, coalesce(volume, 0) AS volume, tour_id,
       coalesce(box_position_on_cart, 0) AS box_position_on_cart, pick_amount_in_order, art_amount, tour_amount,
       coalesce(volume_weight_product, 0) AS volume_weight_product, {_BOX_FLAGS}, pick_diff_seconds
FROM (SELECT *, ({_BOX_TYPES} FROM features) AS box_types FROM features)"""

TRAIN_ONLY_FEATURES = f"""
WITH {VALID},
sided AS (SELECT *, {IS_TRAINING} AS training FROM valid),
learned AS (
    SELECT *, count(art_id) FILTER (training) OVER (PARTITION BY art_id) AS art_amount,
           bool_or(training) OVER (PARTITION BY box_type) AS known
    FROM sided)
SELECT los_pick_id, pick_start_date::DATE AS pick_date, if(training, 'train', 'test') AS side,
       if(art_amount <= 50, -1, art_id) AS art_id, art_amount, if(known, box_type, NULL) AS box_type
FROM learned"""

_PRIOR_TOTALS_TEMPLATE = """{0}_ends AS (
    SELECT {0}_id, pick_end_date, sum(count(*)) OVER so_far AS picks, sum(sum(pick_diff_seconds)) OVER so_far AS seconds
    FROM valid GROUP BY 1, 2 WINDOW so_far AS (PARTITION BY {0}_id ORDER BY pick_end_date))"""

HISTORY_FEATURES = f"""
WITH {VALID}, {_PRIOR_TOTALS_TEMPLATE.format("art")}, {_PRIOR_TOTALS_TEMPLATE.format("tour")}
SELECT los_pick_id, v.art_id, v.tour_id, pick_start_date, pick_diff_seconds,
       coalesce(a.picks, 0)::BIGINT AS art_prior_count, a.seconds / a.picks AS art_prior_seconds,
       coalesce(t.picks, 0)::BIGINT AS tour_prior_count, t.seconds / t.picks AS tour_prior_seconds,
       date_diff('microsecond', t.pick_end_date, pick_start_date) / 1e6 AS gap_seconds
FROM valid v
ASOF LEFT JOIN art_ends a ON v.art_id = a.art_id AND v.pick_start_date > a.pick_end_date
ASOF LEFT JOIN tour_ends t ON v.tour_id = t.tour_id AND v.pick_start_date > t.pick_end_date"""

FEATURE_DRIFT = f"""
WITH {FEATURES},
sided AS (SELECT *, {IS_TRAINING} AS training FROM features),
sizes AS (SELECT count(*) FILTER (training) AS train_rows, count(*) FILTER (NOT training) AS test_rows FROM sided),
numbers AS (
    SELECT column_name, coalesce(x, 0) AS x, training
    FROM sided UNPIVOT INCLUDE NULLS (x FOR column_name IN (
        los_order_id, art_id, to_pick, weight, volume, tour_id, box_position_on_cart,
        pick_amount_in_order, art_amount, tour_amount, volume_weight_product, pick_diff_seconds))),
steps AS (
    SELECT column_name,
           count(*) FILTER (training) OVER below / train_rows
               - count(*) FILTER (NOT training) OVER below / test_rows AS gap,
           x NOT BETWEEN min(x) FILTER (training) OVER whole AND max(x) FILTER (training) OVER whole AS outside
    FROM numbers, sizes
    WINDOW below AS (PARTITION BY column_name ORDER BY x), whole AS (PARTITION BY column_name)),
types AS (
    SELECT count(*) FILTER (training) AS train, count(*) FILTER (NOT training) AS test FROM sided GROUP BY box_type),
drift AS (
    SELECT column_name, max(abs(gap)) AS distance, count(*) FILTER (outside) AS outside_rows FROM steps GROUP BY 1
    UNION ALL
    SELECT 'box_type', sum(abs(train / train_rows - test / test_rows)) / 2, sum(if(train = 0, test, 0))::BIGINT
    FROM types, sizes)
SELECT column_name, train_rows, test_rows, distance, outside_rows
FROM drift, sizes WHERE train_rows > 0 AND test_rows > 0"""
