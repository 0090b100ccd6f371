"""Cross-document deduplication of lines such as menus and disclaimers. No Python runs on the executors.

Only line hashes are shuffled. They are range-partitioned and sorted by document and position, so a
single pass finds each line's first occurrences. The result is a small bitmap per changed document.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartclock.operators.skew import join_lookup
from cartclock.workspace import stage

_ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
_ROW_KEY = ("doc_id", "text_hash")
_KEEP_ALL_MASK = -1


def build_keep_bitmaps(
    docs_df: DataFrame, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Return a keep bitmap for each row of ``docs_df`` (``doc_id``, ``text``) that has lines to drop.

    A line's deduplication key is the line with ASCII whitespace trimmed and A-Z lowercased. A key of at
    least ``min_length`` code points that occurs in at least ``min_documents`` documents is kept only in
    the one with the largest id, which retains all its occurrences. Rows that share an id count as one
    document, and rows with a null id are ignored.

    The output columns are ``doc_id``, ``text_hash``, ``copies`` (the number of identical rows), ``first_word``
    and ``words``. Line ``i`` is kept if bit ``i % 64`` of ``words[i // 64 - first_word]`` is set. Leading and
    trailing words with all bits set are omitted.
    """
    return _aggregate_bitmaps(
        _find_duplicate_occurrences(_hash_lines(docs_df, min_length), min_documents)
    )


def apply_bitmaps(docs_df: DataFrame, bitmaps_df: DataFrame) -> DataFrame:
    """Filter the lines of ``text`` using the materialized ``bitmaps_df``, and add ``n_lines`` and ``n_dropped``.

    All rows are preserved, and existing columns with those two names are replaced. A null or empty text
    counts as one empty line and is left unchanged. A text whose lines are all dropped becomes empty.
    """
    keyed_df = docs_df.select(
        F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash")
    )
    joined_df = join_lookup(keyed_df, bitmaps_df, _ROW_KEY, count_column="copies")
    text = F.col("row.text")
    bitmap_words = F.col("words")

    def should_keep(_: Column, position: Column) -> Column:
        word = F.get(bitmap_words, F.shiftright(position, 6) - F.col("first_word"))
        return F.bit_get(F.coalesce(word, F.lit(_KEEP_ALL_MASK)), position % 64) == 1

    deduped_text = F.when(bitmap_words.isNull(), text).otherwise(
        F.array_join(F.filter(_lines(text), should_keep), "\n")
    )
    dropped_count = F.aggregate(
        bitmap_words,
        F.lit(0).cast("long"),
        lambda acc, word: acc + F.bit_count(F.bitwise_not(word)),
    )
    output_columns = {
        "text": deduped_text,
        "n_lines": F.size(_lines(text)).cast("long"),
        "n_dropped": F.coalesce(dropped_count, F.lit(0)),
    }
    input_columns = {
        name.lower(): F.col("row")[name].alias(name) for name in docs_df.columns
    }
    return joined_df.select(
        *(
            input_columns
            | {name: value.alias(name) for name, value in output_columns.items()}
        ).values()
    )


def drop_repeated_lines(
    docs_df: DataFrame, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Find duplicate lines in ``docs_df`` with ``build_keep_bitmaps`` and drop them with ``apply_bitmaps``."""
    return apply_bitmaps(
        docs_df, stage(build_keep_bitmaps(docs_df, min_length, min_documents))
    )


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _hash_lines(docs_df: DataFrame, min_length: int) -> DataFrame:
    def build_line_struct(line: Column, position: Column) -> Column:
        return F.struct(
            "text_hash",
            position.alias("position"),
            F.btrim(line, F.lit(_ASCII_WHITESPACE)).alias("line"),
        )

    keyed_df = docs_df.filter(F.isnotnull("doc_id")).select(
        "doc_id", "text", F.xxhash64("text").alias("text_hash")
    )
    lines_df = keyed_df.select(
        "doc_id", F.inline(F.transform(_lines(F.col("text")), build_line_struct))
    )
    # lower() is much faster than translate() but also lowercases non-ASCII letters, so use it only on ASCII lines.
    ascii_lowercased = F.translate(
        "line", string.ascii_uppercase, string.ascii_lowercase
    )
    dedup_key = F.when(
        F.octet_length("line") == F.length("line"), F.lower("line")
    ).otherwise(ascii_lowercased)
    return lines_df.filter(F.length("line") >= min_length).select(
        F.unhex(F.md5(dedup_key)).alias("hash"), *_ROW_KEY, "position"
    )


def _find_duplicate_occurrences(hashes_df: DataFrame, min_documents: int) -> DataFrame:
    """Return the line occurrences to drop.

    A line may occur in a third of all documents, so to avoid skew its occurrences are first salted into as
    many buckets (the ``heat`` column) as there are shuffle partitions. The top ``min_documents`` documents of
    each bucket get a null salt and are ranked together, which is enough to find the largest id and check the
    threshold. The rest are known duplicates and keep their salt, so they stay spread across partitions.
    """
    num_salt_buckets = int(
        hashes_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket_window = Window.partitionBy("hash", "heat")
    doc_rank = F.dense_rank().over(bucket_window.orderBy(F.desc("doc_id")))
    salted_df = hashes_df.withColumn(
        "heat", F.pmod(F.xxhash64("doc_id"), F.lit(num_salt_buckets))
    )
    rebucketed_df = salted_df.withColumn(
        "heat", F.when(doc_rank > min_documents, F.col("heat"))
    )

    partitioned_df = rebucketed_df.repartitionByRange("hash", "heat")
    ranked_df = partitioned_df.sortWithinPartitions(
        "hash", "heat", F.desc("doc_id"), "position"
    ).withColumn("place", doc_rank)
    counted_df = ranked_df.withColumn("documents", F.max("place").over(bucket_window))
    is_duplicate = (F.col("place") > 1) & (F.col("documents") >= min_documents)
    return counted_df.filter(F.isnotnull("heat") | is_duplicate).select(
        *_ROW_KEY, "position"
    )


def _aggregate_bitmaps(duplicates_df: DataFrame) -> DataFrame:
    line_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.col("position") % 64
    )
    masks_df = duplicates_df.groupBy(
        *_ROW_KEY, F.shiftright("position", 6).alias("word")
    ).agg(
        F.bitwise_not(F.bit_or(line_bit)).alias("mask"),
        (F.count("*") / F.bit_count(F.bit_or(line_bit))).alias("copies"),
    )
    gap = (
        F.col("word")
        - F.lag("word").over(Window.partitionBy(*_ROW_KEY).orderBy("word"))
        - 1
    )
    padding = F.array_repeat(
        F.lit(_KEEP_ALL_MASK).cast("long"), F.coalesce(gap, F.lit(0))
    )
    padded_df = masks_df.withColumn("run", F.array_append(padding, F.col("mask")))
    bitmap_words = F.flatten(
        F.sort_array(F.collect_list(F.struct("word", "run")))["run"]
    )
    copies = F.max("copies").cast("long").alias("copies")
    return padded_df.groupBy(*_ROW_KEY).agg(
        copies, F.min("word").alias("first_word"), bitmap_words.alias("words")
    )
