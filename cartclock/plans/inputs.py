"""What the named queries have in common: their starting tables, and what they return without data."""

import logging
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from cartclock.models import NothingToLearnError
from cartclock.operators.cleaning import valid_picks
from cartclock.sources.tables import read_table, create_small_df

log = logging.getLogger(__name__)

STUDY_YEAR = 2020
SAMPLE_SEED = 55

Query = Callable[..., DataFrame]


def read_valid_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid picks of all years, with their durations. Repeated rows stay."""
    return valid_picks(read_table(spark, data_dir, "picks"))


def empty_if_no_training_data(schema: str) -> Callable[[Query], Query]:
    """Make a query return no rows, with the columns of ``schema``, if its model has nothing to learn from."""

    def decorate(query: Query) -> Query:
        @wraps(query)
        def run(
            spark: SparkSession, data_dir: str, *args: object, **options: object
        ) -> DataFrame:
            try:
                return query(spark, data_dir, *args, **options)
            except NothingToLearnError as reason:
                log.warning("%s has no result: %s", query.__name__, reason)
                return create_small_df(spark, [], schema)

        return run

    return decorate
