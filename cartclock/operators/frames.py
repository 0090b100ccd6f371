"""Generic DataFrame reshaping helpers shared by several operators."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

# Stacked (long) format has one value column per type, so that 64-bit ids don't lose precision.
VALUE_TYPES = {"id_value": "bigint", "number_value": "double", "text_value": "string"}
VALUE_COLUMNS = tuple(VALUE_TYPES)

_COPIES_PER_CHUNK = 100_000
_MAX_INLINED_CONVERTERS = 2


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_on_keys(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Merge DataFrames that each have at most one row per key. Matching is null-safe, and ``keys`` may be empty."""
    unioned_df = union_all(dfs)
    aggregates = [
        F.any_value(name, True).alias(name)
        for name in unioned_df.columns
        if name not in keys
    ]
    return unioned_df.groupBy(*keys).agg(*aggregates)


def convert_columns(
    df: DataFrame, converters: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Apply expensive converters to string columns, evaluating each conversion only once.

    Predicate pushdown copies a projected expression into the filter once per reference. Spark doesn't push
    such filters below a generator, so the results are produced by a single-row ``explode``.
    The JVM won't JIT-compile a generated method that contains many such expressions. So beyond a few columns,
    those with the same converter share one copy of it, as a ``transform`` lambda.
    """
    if len(converters) <= _MAX_INLINED_CONVERTERS:
        fields = [
            converter(F.col(name)).alias(name) for name, converter in converters.items()
        ]
        converted_columns = {name: F.col("_converted")[name] for name in converters}
    else:
        names_by_converter = defaultdict(list)
        for name, converter in converters.items():
            names_by_converter[converter].append(name)
        fields = [
            F.transform(F.array(*names), converter).alias(names[0])
            for converter, names in names_by_converter.items()
        ]
        converted_columns = {
            name: F.col("_converted")[names[0]][index]
            for names in names_by_converter.values()
            for index, name in enumerate(names)
        }
    return (
        df.withColumn("_converted", F.explode(F.array(F.struct(*fields))))
        .withColumns(converted_columns)
        .drop("_converted")
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition if there are fewer partitions than cluster cores, to parallelize expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def repeat_rows(df: DataFrame, count: Column, index_col: str) -> DataFrame:
    """Repeat each row ``count`` times, numbered from 0 in ``index_col``. Large counts are split across tasks."""
    chunk_start = F.col("_first")
    chunks_df = df.filter(count > 0).withColumn(
        "_first", F.explode(F.sequence(F.lit(0), count - 1, F.lit(_COPIES_PER_CHUNK)))
    )
    repartitioned_df = chunks_df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *chunks_df.columns
    )
    chunk_end = F.least(chunk_start + _COPIES_PER_CHUNK, count) - 1
    return repartitioned_df.withColumn(
        index_col, F.explode(F.sequence(chunk_start, chunk_end))
    ).drop("_first")


def get_value_column(df: DataFrame, column: str) -> str:
    """Return the name of the value column that holds ``column`` in stacked format."""
    data_type = df.schema[column].dataType
    if isinstance(data_type, IntegralType):
        return "id_value"
    return "number_value" if isinstance(data_type, NumericType) else "text_value"


def stack_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into one row per value, with ``column_name``, the value columns and ``keep``.

    A single aggregation over the result covers all the columns, avoiding one scan per column.
    """
    null_values = {
        value_col: F.lit(None).cast(data_type).alias(value_col)
        for value_col, data_type in VALUE_TYPES.items()
    }

    def to_struct(column: str) -> Column:
        value_col = get_value_column(df, column)
        values = {
            **null_values,
            value_col: F.col(column).cast(VALUE_TYPES[value_col]).alias(value_col),
        }
        return F.struct(F.lit(column).alias("column_name"), *values.values())

    return df.select(F.inline(F.array(*map(to_struct, columns))), *keep)


def has_value() -> Column:
    """Return whether a stacked row has a non-null value."""
    return (
        F.isnotnull("id_value")
        | F.isnotnull("number_value")
        | F.isnotnull("text_value")
    )


def numeric_value() -> Column:
    """Return a stacked row's value as a double, or null if it is text."""
    return F.coalesce("number_value", F.col("id_value").cast("double"))
