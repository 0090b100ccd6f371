"""Common table expressions (CTEs) shared by the DuckDB SQL queries."""

MICROS = "date_diff('microsecond', pick_start_date, pick_end_date)"
IS_VALID = f"year(pick_start_date) > 2000 AND year(pick_end_date) > 2000 AND {MICROS} BETWEEN 0 AND 86399999999"
DURATIONS = (
    f"{MICROS} % 1000000 AS pick_diff_microseconds, {MICROS} / 1e6 AS pick_diff_seconds"
)

VALID = f"valid AS (SELECT *, {DURATIONS} FROM picks WHERE {IS_VALID})"
POSITIVE = (
    f"valid AS (SELECT *, {DURATIONS} FROM picks WHERE {IS_VALID} AND {MICROS} > 0)"
)
VALID_IN_STUDY_YEAR = f"valid AS (SELECT *, {DURATIONS} FROM picks WHERE {IS_VALID} AND year(pick_start_date) = 2020)"

# Builds `parsed` by parsing the timestamp strings in `raw`.
PARSED = """
texts AS (SELECT pick_start_date AS text FROM raw UNION SELECT pick_end_date FROM raw),
numbered AS (
    SELECT text, string_split(text, '-') AS pieces, string_split(pieces[4], '.') AS clock,
           list_transform(
               pieces[1:3] || CASE WHEN len(clock) = 4 THEN clock ELSE ['0', '0', '0', '0'] END,
               lambda piece: CASE WHEN regexp_full_match(piece, ' *[0-9]+ *') THEN try_cast(piece AS BIGINT) END
           ) AS n
    FROM texts),
readings AS (
    SELECT text, try_cast(printf('%04d-%02d-%02d %02d:%02d:%02d.%06d', n[1], n[2], n[3], n[4], n[5], n[6], n[7])
                          AS TIMESTAMP) AS reading
    FROM numbered
    WHERE len(pieces) = 4 AND n[1] BETWEEN 1 AND 9999 AND n[4] < 24 AND n[5] < 60 AND n[6] < 60 AND n[7] < 1000000),
parsed AS (
    SELECT raw.* REPLACE (s.reading AS pick_start_date, e.reading AS pick_end_date),
           raw.pick_start_date AS start_text, raw.pick_end_date AS end_text
    FROM raw LEFT JOIN readings s ON s.text = raw.pick_start_date LEFT JOIN readings e ON e.text = raw.pick_end_date)"""

PARSED_FEED = f"raw AS (SELECT * FROM pick_feed), {PARSED}"
VALID_FEED = f"""{PARSED_FEED},
valid_feed AS (SELECT * EXCLUDE (start_text, end_text), {DURATIONS} FROM parsed WHERE {IS_VALID})"""

# Builds `counted` from `valid`, adding pick counts per order, article and tour.
COUNTED = """
by_order AS (
    SELECT *, count(*) OVER (PARTITION BY los_order_id) AS pick_amount_in_order
    FROM valid WHERE los_order_id IS NOT NULL),
by_article AS (SELECT *, count(*) OVER (PARTITION BY art_id) AS art_amount FROM by_order WHERE art_id IS NOT NULL),
counted AS (SELECT *, count(*) OVER (PARTITION BY tour_id) AS tour_amount FROM by_article WHERE tour_id IS NOT NULL)"""

FEATURES = f"""{VALID_IN_STUDY_YEAR}, {COUNTED},
features AS (
    SELECT * EXCLUDE (export_date) REPLACE (
               CASE WHEN pick_amount_in_order = 1 THEN -1 ELSE los_order_id END AS los_order_id,
               CASE WHEN art_amount <= 50 THEN -1 ELSE art_id END AS art_id,
               CASE WHEN tour_amount <= 2 THEN -1 ELSE tour_id END AS tour_id),
           round_even(volume * weight, 0) AS volume_weight_product
    FROM counted)"""

# True if a row's start date falls in the training split of the table being queried.
IS_TRAINING = """dense_rank() OVER (ORDER BY pick_start_date::DATE)
    <= floor(floor(count(DISTINCT pick_start_date::DATE) OVER () * 0.7::DOUBLE) * 0.7::DOUBLE)"""

# Bins the rows of `valid` into duration bands.
BANDS = """
edges AS (SELECT [0, 2, 3, 4, 6, 9, 13, 20, 60, 600, floor(max(pick_diff_seconds) / 10) * 10] AS edge FROM valid),
bands AS (
    SELECT * FROM (
        SELECT unnest(range(1, 11))::INTEGER AS band,
               unnest(edge[1:10]) AS lower_seconds, unnest(edge[2:11]) AS upper_seconds
        FROM edges)
    WHERE upper_seconds > lower_seconds),
banded AS (
    SELECT * FROM valid LEFT JOIN bands ON pick_diff_seconds > lower_seconds AND pick_diff_seconds <= upper_seconds)"""

# Metric expressions over `t` (actual seconds), `p` (predicted seconds) and `margin`.
POOLED_ACCURACY = """100 * (
        count(*) FILTER (t <= 10 AND abs(t - p) < margin)
        + count(*) FILTER (t > 10 AND p <= 20 AND abs(t - p) <= margin + 1)
        + count(*) FILTER (t > 20 AND abs(t - p) < t * 0.15::DOUBLE)
    ) / nullif(count(*) FILTER (t <= 10) + count(*) FILTER (t > 10 AND p <= 20) + count(*) FILTER (t > 20), 0)"""
PERCENTAGE_ERROR = "CASE WHEN t > 0 THEN 100 * abs(t - p) / t END"

PAIRS = """pairs AS (
    SELECT *, true_seconds AS t, predicted_seconds AS p FROM time_estimates
    WHERE true_seconds IS NOT NULL AND predicted_seconds IS NOT NULL)"""
