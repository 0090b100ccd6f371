"""Column names and declared schemas of the pick tables.

A cart makes a tour and carries one box per order; each pick puts one article into a box. All timestamps
are wall-clock times without a time zone, so no result depends on the session's time zone.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

START = "pick_start_date"
END = "pick_end_date"
DURATION = "pick_diff_seconds"
SUBSECOND = "pick_diff_microseconds"
TRUE_SECONDS = "true_seconds"
PREDICTED_SECONDS = "predicted_seconds"

ID_COLUMNS = ("los_order_id", "art_id", "tour_id")
MEASURES = ("to_pick", "weight", "volume", "box_position_on_cart")

# Sentinel that replaces every id too infrequent to be its own category.
RARE_ID = -1


def extended(base_schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``base_schema`` with the given nullable columns appended."""
    return StructType(
        [
            *base_schema.fields,
            *(StructField(name, dtype) for name, dtype in columns.items()),
        ]
    )


_BASE_SCHEMA = extended(
    StructType(),
    los_pick_id=LongType(),
    los_order_id=LongType(),
    art_id=LongType(),
    to_pick=DoubleType(),
    weight=DoubleType(),
    volume=DoubleType(),
    tour_id=LongType(),
    box_position_on_cart=DoubleType(),
    box_type=StringType(),
)
RAW_LOG_SCHEMA = extended(
    _BASE_SCHEMA, pick_start_date=StringType(), pick_end_date=StringType()
)
LOG_SCHEMA = extended(
    _BASE_SCHEMA, pick_start_date=TimestampNTZType(), pick_end_date=TimestampNTZType()
)
SNAPSHOT_SCHEMA = extended(
    LOG_SCHEMA, pick_diff_microseconds=LongType(), pick_diff_seconds=DoubleType()
)
CSV_SNAPSHOT_SCHEMA = extended(
    LOG_SCHEMA,
    pick_diff=StringType(),
    pick_diff_microseconds=LongType(),
    pick_diff_seconds=DoubleType(),
)
LINES_SCHEMA = extended(
    StructType(), file_path=StringType(), line_no=LongType(), line_text=StringType()
)

LOG_COLUMNS = tuple(LOG_SCHEMA.names)
SNAPSHOT_COLUMNS = tuple(SNAPSHOT_SCHEMA.names)

TABLE_SCHEMAS = {
    "picks": extended(LOG_SCHEMA, export_date=DateType()),
    "pick_feed": extended(RAW_LOG_SCHEMA, export_date=DateType()),
    "log_lines": LINES_SCHEMA,
    "snapshot_lines": LINES_SCHEMA,
    "time_estimates": extended(
        StructType(),
        estimate_id=LongType(),
        estimator=StringType(),
        pick_date=DateType(),
        box_type=StringType(),
        true_seconds=DoubleType(),
        predicted_seconds=DoubleType(),
    ),
}
