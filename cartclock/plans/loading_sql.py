"""DuckDB SQL reference implementations of the loading queries."""

from cartclock.plans.inputs_sql import (
    IS_VALID,
    MICROS,
    PARSED_FEED,
    VALID,
    VALID_FEED,
    VALID_IN_STUDY_YEAR,
)
from cartclock.schema import LOG_COLUMNS

# Builds `split` by parsing each row of `lines` into unquoted `fields`. Requires a `separator` column.
SPLIT_LINES = """
split AS (
    SELECT file_path, line_text, line_no = min(line_no) OVER (PARTITION BY file_path) AS is_header,
           list_transform(
               regexp_extract_all(separator || line_text, separator || '("(?:[^"]|"")*"|[^' || separator || ']*)', 1),
               lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
           ) AS fields
    FROM lines)"""

EXPORT_LINES = r"""lines AS (
    SELECT *, ';' AS separator FROM log_lines WHERE regexp_full_match(file_path, 'data/[^/]*\.csv'))"""

FILE_LAYOUT_CHECK = f"""
WITH {EXPORT_LINES}, {SPLIT_LINES},
headers AS (SELECT file_path, fields AS names, {list(LOG_COLUMNS)} AS expected FROM split WHERE is_header)
SELECT file_path, len(names)::INTEGER AS header_fields,
       list_filter(expected, lambda name: NOT list_contains(names, name)) AS missing_columns,
       list_filter(names, lambda name: name <> '' AND NOT list_contains(expected, name)) AS unknown_columns,
       names = expected OR names = expected || [''] AS standard,
       count(*) FILTER (line_text <> '' AND len(fields) < len(names)) AS short_lines,
       count(*) FILTER (line_text <> '' AND len(fields) > len(names)) AS long_lines
FROM headers JOIN split USING (file_path)
GROUP BY file_path, names, expected"""

EXPORT_SNAPSHOT_CSV = f"""
WITH {VALID}
SELECT * EXCLUDE (export_date, pick_diff_microseconds, pick_diff_seconds)
         REPLACE (CASE WHEN box_type NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN box_type END AS box_type),
       strftime(make_timestamp({MICROS}), '0 days %H:%M:%S.%f000') AS pick_diff,
       pick_diff_microseconds, pick_diff_seconds
FROM valid"""

LOAD_STUDY_YEAR = (
    f"WITH {VALID_IN_STUDY_YEAR} SELECT * EXCLUDE (export_date) FROM valid"
)

PARSE_LOG_TIMES = f"""
WITH {PARSED_FEED} SELECT los_pick_id, start_text, end_text, pick_start_date, pick_end_date FROM parsed"""

CLEAN_PICKS = f"""
WITH {PARSED_FEED}
SELECT * EXCLUDE (export_date, start_text, end_text) FROM parsed
WHERE year(pick_start_date) > 2000 AND year(pick_end_date) > 2000"""

PICK_DURATIONS = f"""
WITH timed AS (
    SELECT *, {MICROS} AS micros, (micros % 86400000000 + 86400000000) % 86400000000 AS rest FROM picks)
SELECT los_pick_id, pick_start_date, pick_end_date, micros AS total_microseconds,
       (micros - rest) // 86400000000 AS pick_diff_days, rest / 1e6 AS pick_diff_seconds,
       rest % 1000000 AS pick_diff_microseconds, coalesce(micros = rest, false) AS under_one_day
FROM timed"""

REJECTED_PICKS = f"""
WITH {PARSED_FEED},
tested AS (
    SELECT *, CASE WHEN start_text IS NULL OR end_text IS NULL THEN 'missing_time'
                   WHEN pick_start_date IS NULL OR pick_end_date IS NULL THEN 'unreadable_time'
                   WHEN year(pick_start_date) <= 2000 OR year(pick_end_date) <= 2000 THEN 'early_year'
                   WHEN {MICROS} < 0 THEN 'negative_duration'
                   WHEN {MICROS} >= 86400000000 THEN 'day_or_longer' END AS reason
    FROM parsed)
SELECT * EXCLUDE (start_text, end_text) REPLACE (start_text AS pick_start_date, end_text AS pick_end_date)
FROM tested WHERE reason IS NOT NULL"""

STRICT_EXPORT_LOAD = f"""
WITH {PARSED_FEED}
SELECT export_date, count(*) AS row_count,
       count(*) FILTER (start_text IS NOT NULL AND pick_start_date IS NULL
                        OR end_text IS NOT NULL AND pick_end_date IS NULL) AS unreadable_rows,
       unreadable_rows = 0 AS accepted,
       CASE WHEN accepted THEN count(*) FILTER ({IS_VALID}) ELSE 0 END AS loaded_rows
FROM parsed GROUP BY export_date"""

UPSERT_PICK_FEED = f"""
WITH {VALID}, {VALID_FEED},
versions AS (SELECT *, 'picks' AS source FROM valid UNION ALL SELECT *, 'pick_feed' FROM valid_feed)
SELECT * EXCLUDE (pick_diff_microseconds, pick_diff_seconds) FROM versions
WHERE los_pick_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY los_pick_id
    ORDER BY export_date DESC, source = 'pick_feed' DESC, pick_end_date DESC, pick_start_date DESC,
             los_order_id DESC NULLS LAST, art_id DESC NULLS LAST, to_pick DESC NULLS LAST, weight DESC NULLS LAST,
             volume DESC NULLS LAST, tour_id DESC NULLS LAST, box_position_on_cart DESC NULLS LAST,
             box_type DESC NULLS LAST) = 1"""

REFRESH_DAILY_MEDIANS = f"""
WITH {VALID}, {VALID_FEED}
SELECT pick_start_date::DATE AS pick_date, count(*) AS pick_count, count(*) FILTER (added) AS added_rows,
       median(pick_diff_seconds) AS median_seconds
FROM (SELECT *, false AS added FROM valid UNION ALL SELECT *, true FROM valid_feed)
GROUP BY pick_date"""
