"""Helpers for building small test corpora. All texts and vectors are synthetic."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartclock.sources.tables import create_small_df

_SYLLABLES = "ka lo mi nu pe ra si to vu we an el in or ut".split()


def words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(count: int, seed: object) -> str:
    """Generate ``count`` random words formatted as sentences, up to three per line."""
    sampled_words = words(count, seed)
    sentences = [
        " ".join(sampled_words[start : start + 9]).capitalize() + "."
        for start in range(0, count, 9)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_small_df(spark, rows, "doc_id long, text string")


def create_embeddings_df(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, Sequence | None]],
    element_type: str = "double",
) -> DataFrame:
    return create_small_df(spark, rows, f"vec_id long, embedding array<{element_type}>")


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add literal columns containing their own names, to test operators for column name collisions."""
    return df.select("*", *(F.lit(name).alias(name) for name in names))


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.sql(sql).to_arrow_table()
