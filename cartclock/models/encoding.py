"""Feature encoding: numeric columns are imputed with 0 and categorical columns are one-hot encoded.

Categorical columns may have any cardinality, because each vocabulary is stored as a table and applied with a join.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cartclock.operators.features import STUDY_FEATURES
from cartclock.operators.frames import union_all
from cartclock.operators.ranking import with_row_numbers
from cartclock.operators.skew import join_lookup
from cartclock.operators.splitting import STUDY_SPLIT, split_by_date
from cartclock.schema import DURATION
from cartclock.sources import files
from cartclock.sources.tables import create_small_df
from cartclock.workspace import materialize

FEATURES_COLUMN = "features"

_ROWS_PER_FIT_PARTITION = 250_000


class Vocabulary(NamedTuple):
    """A column's known values: a lookup table of ``value``, ``code`` (1-based, in ascending order) and ``rows``."""

    table: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "Vocabulary":
        """Build a vocabulary by indexing the distinct non-null values of a column."""
        counts_df = (
            df.filter(F.isnotnull(column))
            .groupBy(F.col(column).alias("value"))
            .agg(F.count("*").alias("rows"))
        )
        table = materialize(
            with_row_numbers(materialize(counts_df), [], ["value"], "code")
        )
        return cls(table, table.count())

    def add_code(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add each row's category code to a batch or streaming DataFrame. Null and unseen values get 0."""
        joined_df = join_lookup(
            df,
            self.table.toDF(column, "_known_rows", output_col),
            [column],
            count_column="_known_rows",
        )
        return joined_df.select(
            *df.columns, F.coalesce(output_col, F.lit(0)).cast("int").alias(output_col)
        )


@dataclass(frozen=True)
class Encoder:
    """A model's numeric input columns and the vocabularies of its categorical columns."""

    numbers: list[str]
    categories: dict[str, Vocabulary]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], categorical_cols: Sequence[str] = ()
    ) -> "Encoder":
        """Fit vocabularies for the string columns in ``columns`` and for all of ``categorical_cols``."""
        string_cols = [
            name for name in columns if isinstance(df.schema[name].dataType, StringType)
        ]
        categories = {
            name: Vocabulary.of(df, name) for name in (*string_cols, *categorical_cols)
        }
        return cls([name for name in columns if name not in categories], categories)

    @property
    def columns(self) -> list[str]:
        """The encoder's input columns."""
        return [*self.numbers, *self.categories]

    @property
    def width(self) -> int:
        """The feature vector size: the numeric features followed by each categorical column's one-hot indicators."""
        return len(self.numbers) + sum(vocab.size for vocab in self.categories.values())

    @property
    def codes(self) -> dict[str, int]:
        """The columns added by ``add_codes``, each mapped to the vector offset of its first indicator."""
        offsets = accumulate(
            (vocab.size for vocab in self.categories.values()),
            initial=len(self.numbers),
        )
        return {
            f"_code_of_{name}": offset for name, offset in zip(self.categories, offsets)
        }

    def feature_names(self, spark: SparkSession) -> DataFrame:
        """Return each vector entry's 0-based ``position`` and ``feature``: a numeric column or ``<column>_<value>``."""
        name_dfs = [
            create_small_df(
                spark, enumerate(self.numbers), "position bigint, feature string"
            )
        ]
        for (name, vocab), offset in zip(self.categories.items(), self.codes.values()):
            feature = F.concat(F.lit(f"{name}_"), F.col("value").cast("string"))
            name_dfs.append(
                vocab.table.select(
                    (F.col("code") + offset - 1).alias("position"),
                    feature.alias("feature"),
                )
            )
        return union_all(name_dfs).orderBy("position")

    def add_codes(self, df: DataFrame) -> DataFrame:
        """Add the ``codes`` columns, one per categorical column."""
        for (name, vocab), code_col in zip(self.categories.items(), self.codes):
            df = vocab.add_code(df, name, code_col)
        return df

    def add_flags(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add a one-hot array with one entry per known value. Null and unseen values get all zeros."""
        vocab = self.categories[column]
        code = F.col(output_col)
        zero = F.lit(0)
        one_hot_with_unknown = F.concat(
            F.array_repeat(zero, code),
            F.lit([1]),
            F.array_repeat(zero, vocab.size - code),
        )
        return vocab.add_code(df, column, output_col).withColumn(
            output_col, F.slice(one_hot_with_unknown, 2, vocab.size)
        )

    def add_vector(self, df: DataFrame) -> DataFrame:
        """Add all inputs as one MLlib vector, ``FEATURES_COLUMN``, to a batch or streaming DataFrame."""
        return self.assemble(self.add_codes(df), self.numbers).drop(*self.codes)

    def assemble(self, encoded_df: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
        """Assemble ``FEATURES_COLUMN`` from ``numeric_cols`` and the category codes already in ``encoded_df``.

        The vector is sparse when that is smaller, so its cost doesn't grow with the number of categories.
        """
        imputed = {
            f"_number_{n}": F.coalesce(name, F.lit(0.0))
            for n, name in enumerate(numeric_cols)
        }
        sizes = {
            code: vocab.size + 1
            for code, vocab in zip(self.codes, self.categories.values())
            if vocab.size
        }
        # OneHotEncoder is 0-based and drops the last index. Setting sizes in the metadata avoids a scan during fit.
        index_cols = [
            F.pmod(F.col(code) - 1, F.lit(size)).alias(
                f"{code}_index",
                metadata={"ml_attr": {"type": "nominal", "num_vals": size}},
            )
            for code, size in sizes.items()
        ]
        prepared_df = encoded_df.withColumns(imputed).select("*", *index_cols)
        one_hot_cols = [f"{code}_flags" for code in sizes]
        if sizes:
            one_hot = OneHotEncoder(
                inputCols=[f"{code}_index" for code in sizes], outputCols=one_hot_cols
            )
            prepared_df = one_hot.fit(prepared_df).transform(prepared_df)
        assembled_df = VectorAssembler(
            inputCols=[*imputed, *one_hot_cols], outputCol=FEATURES_COLUMN
        ).transform(prepared_df)
        # Drop the indicators' categorical metadata, which would make MLlib's trees reject a single-row training set.
        vector = F.col(FEATURES_COLUMN).alias(
            FEATURES_COLUMN, metadata={"ml_attr": {"num_attrs": self.width}}
        )
        return assembled_df.select(*encoded_df.columns, vector)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the encoder under a path that is being published."""
        for i, vocab in enumerate(self.categories.values()):
            vocab.table.write.parquet(f"{path}/vocabulary-{i}")
        sizes = {name: vocab.size for name, vocab in self.categories.items()}
        files.write_text(
            spark,
            f"{path}/encoder.json",
            json.dumps({"numbers": self.numbers, "categories": sizes}),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Encoder":
        """Load an encoder written by ``save``."""
        metadata = json.loads(files.read_text(spark, f"{path}/encoder.json"))
        categories = {
            name: Vocabulary(spark.read.parquet(f"{path}/vocabulary-{i}"), size)
            for i, (name, size) in enumerate(metadata["categories"].items())
        }
        return cls(metadata["numbers"], categories)


def get_fit_partition_count(row_count: int, at_least: int = 8) -> int:
    """Return the number of partitions for fitting a model, based on data size rather than cluster size."""
    return max(at_least, math.ceil(row_count / _ROWS_PER_FIT_PARTITION))


def repartition_deterministically(df: DataFrame, num_partitions: int) -> DataFrame:
    """Hash-partition and sort distinct rows by all columns.

    MLlib's random sampling depends on the partitioning and the row order within partitions. With this layout,
    a seeded fit produces the same model regardless of how the input was stored.
    """
    return df.repartition(num_partitions, *df.columns).sortWithinPartitions(*df.columns)


class ModelTables(NamedTuple):
    """Numeric training and test tables with the same schema, plus the ``Encoder.feature_names`` table."""

    train: DataFrame
    test: DataFrame
    feature_names: DataFrame


def build_model_tables(
    features_df: DataFrame, fractions: Sequence[float] = STUDY_SPLIT
) -> ModelTables:
    """Split a feature table by date into model-ready training and test tables.

    They contain the pick id for traceability, the numeric features with nulls filled with 0, ``box_flags`` and
    the duration as the target. Timestamps and other columns that would leak the target are excluded.
    """
    encoder = Encoder.fit(features_df, STUDY_FEATURES)
    columns = ["los_pick_id", *encoder.numbers, "box_flags", DURATION]
    splits = (
        encoder.add_flags(split_df, "box_type", "box_flags")
        for split_df in split_by_date(features_df, fractions)
    )
    train, test = (
        split_df.select(columns).fillna(0, encoder.numbers) for split_df in splits
    )
    return ModelTables(train, test, encoder.feature_names(features_df.sparkSession))
