"""Pipeline that transforms a documents table into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the
last return the columns of ``docs``; a column that shares its name with an output of the stage's operator is
overwritten by that output. Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartclock.llm import queries
from cartclock.llm.line_dedup import drop_repeated_lines
from cartclock.llm.mixing import mix_sources
from cartclock.llm.near_dedup import drop_near_duplicates
from cartclock.llm.packing import pack_documents
from cartclock.llm.quality import keep_good_documents
from cartclock.workspace import stage


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labels in ``sf_dir``.

    Null and blank texts are also dropped. Only the text is scored, so duplicate rows are kept or dropped
    together and ids may be null.
    """
    return keep_good_documents(
        docs, queries.fit_quality_model(docs, sf_dir), queries.QUALITY_THRESHOLD
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines shared by three or more documents, keeping them in only one, and update ``n_chars``.

    No rows are dropped. Duplicate rows count as one document; rows with a null text or id are left unchanged.
    """
    deduplicated_df = drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    return _drop_new_columns(deduplicated_df, docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their 5-word shingles, keeping the smallest id in each group.

    Rows with no words or a null id never match and are kept. Duplicate rows are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mix by source weight. A document sampled twice appears as two identical rows.

    A null source is treated as a separate source, and a null text has zero words. Rows that share an id are
    sampled together, as are identical texts with a null id.
    """
    return _drop_new_columns(
        mix_sources(docs, queries.SOURCE_WEIGHTS, queries.MIX_SETTINGS).rows, docs
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return each chunk with its token ``ids`` and its position in a packed sequence.

    A null or empty text becomes a single end-of-text token. Duplicate rows are each packed.
    """
    return pack_documents(
        docs, queries.resolve_tokenizer_path(), queries.PACK_SETTINGS
    ).withColumn("ids_crc32", F.crc32("ids"))


def _drop_new_columns(result_df: DataFrame, docs: DataFrame) -> DataFrame:
    input_columns = {name.lower() for name in docs.columns}
    return result_df.drop(
        *(name for name in result_df.columns if name.lower() not in input_columns)
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("mix_sources", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is written as Parquet to the shared folder and read back."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
