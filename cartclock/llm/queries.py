"""Named queries over the corpus tables ``documents``, ``labels``, ``pages`` and ``embeddings``.

Each query applies one operator, with its production settings, to a full table in ``data_dir``.
"""

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartclock.llm.block_max import exact_top_k, quantize
from cartclock.llm.html_extraction import train_without_labels
from cartclock.llm.license_templates import LICENSE_NAMES
from cartclock.llm.licenses import scan_licenses
from cartclock.llm.line_dedup import drop_repeated_lines
from cartclock.llm.mixing import (
    MixSettings,
    cycled_weights,
    mix_sources,
    source_key,
    word_count,
)
from cartclock.llm.near_dedup import NearDedupSettings, find_near_duplicates
from cartclock.llm.neighbours import ForestIndex
from cartclock.llm.packing import PackSettings, pack_pieces
from cartclock.llm.quality import QualityModel, train_quality_model
from cartclock.llm.secret_scan import RULES, scan_secrets
from cartclock.llm.tokens import tokenize_into_pieces
from cartclock.operators.skew import join_lookup
from cartclock.workspace import stage

SOURCE_WEIGHTS = cycled_weights((5, 2, 1))
MIX_SETTINGS = MixSettings(budget=1.5, max_epochs=2)
PACK_SETTINGS = PackSettings(capacity=2_048)
QUALITY_THRESHOLD = 0.3
TOKENIZER_NAME = "byte_bpe_50k.json"

_NUM_NEIGHBOURS = 20
_QUERY_STRIDE = 20
_QUANTIZATION_SCALE = 64
_NUM_FOLDS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fit_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Fit the quality model on the labels in ``data_dir``, excluding the 20% held out for evaluation."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return train_quality_model(docs, labels.filter(~_is_held_out()))


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the corpus tokenizer in ``tokenizer_dir``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's size and target, and the words it contributes to the mix.

    Source weights cycle through 5, 2 and 1. The budget is 1.5 times the corpus size, with at most two epochs per source.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    sizes_df = stage(
        docs.select("doc_id", "source", source_key(), word_count().alias("size"))
    )
    mix = mix_sources(sizes_df, SOURCE_WEIGHTS, MIX_SETTINGS, size=F.col("size"))
    document_key = F.struct("doc_id", "source_key", "size").alias("document")
    epoch_counts_df = mix.rows.groupBy(document_key).agg(
        (F.max("epoch") + 1).alias("uses")
    )
    with_targets_df = join_lookup(sizes_df.drop("source"), mix.targets, ["source_key"])
    with_counts_df = with_targets_df.select("*", document_key).join(
        epoch_counts_df, "document", "left"
    )
    sampled_words = F.col("size") * F.coalesce("uses", F.lit(0))
    return with_counts_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages = read_corpus_table(spark, data_dir, "pages")
    texts = pages.select(
        "page_id", "url", train_without_labels(pages).main_text().alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 matches by inner product for every 20th vector, using embeddings quantized in steps of 1/64."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    quantized_df = vectors.select(
        "vec_id", quantize("embedding", _QUANTIZATION_SCALE).alias("embedding")
    )
    return exact_top_k(quantized_df.filter(_is_query()), quantized_df, _NUM_NEIGHBOURS)


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20 approximate nearest neighbours of every 20th vector from a projection forest, with exact inner products."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return ForestIndex.build(vectors).search(
        vectors.filter(_is_query()), _NUM_NEIGHBOURS
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's licence findings.

    Base findings are exact matches of the names of the four most common licences. ``labels`` also includes
    versions and recognised licence texts, and ``score`` is the highest coverage of any template.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    scanned_df = docs.select("doc_id", scan_licenses().alias("scan")).select(
        "doc_id", "scan.*"
    )
    base_labels = [template.label for template in LICENSE_NAMES]
    findings = F.col("findings")
    base_findings = F.filter(
        findings, lambda finding: finding["exact"] & finding["label"].isin(base_labels)
    )

    def format_labels(findings_col: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(findings_col["label"])), ",")

    return scanned_df.select(
        "doc_id",
        "n_words",
        F.size(base_findings).cast("long").alias("n_base"),
        F.array_min(base_findings["start"]).alias("first_word"),
        F.array_max(base_findings["start"]).alias("last_word"),
        format_labels(base_findings).alias("base_labels"),
        format_labels(findings).alias("labels"),
        F.coalesce(F.array_max(findings["coverage"]), F.lit(0.0)).alias("score"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each tokenized document piece's placement in a 2,048-token sequence and a checksum of its token ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = tokenize_into_pieces(
        docs, resolve_tokenizer_path(tokenizer_dir), PACK_SETTINGS.capacity
    )
    return pack_pieces(
        stage(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")), PACK_SETTINGS
    )


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line count, the number dropped as boilerplate, and the SHA-256 of the remaining text."""
    cleaned_df = drop_repeated_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return cleaned_df.select(
        "doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256")
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and hash each document's plain-text secret findings, and list all findings, encoded or not, in ``spans``."""
    scanned_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", scan_secrets().alias("findings")
    )
    base_findings = F.filter("findings", lambda finding: F.size(finding["layers"]) == 0)

    def is_kind(kind: str) -> Callable[[Column], Column]:
        return lambda finding: finding["kind"] == kind

    def format_spans(findings_col: Column) -> Column:
        spans = F.transform(
            findings_col,
            lambda finding: F.concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return F.array_join(spans, ",")

    return scanned_df.select(
        "doc_id",
        *(
            F.size(F.filter(base_findings, is_kind(rule.kind)))
            .cast("long")
            .alias(f"n_{rule.kind}")
            for rule in RULES
        ),
        F.sha2(format_spans(base_findings), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its connected component, linked by 80% overlap of 4-word shingles."""
    groups = find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"),
        NearDedupSettings(shingle_words=4),
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag the documents held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    score = fit_quality_model(docs, data_dir).score()
    scored_df = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def _is_query() -> Column:
    return F.col("vec_id") % _QUERY_STRIDE == 0


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % _NUM_FOLDS == 0
