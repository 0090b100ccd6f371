"""Tests for line-level deduplication against SQL, a brute-force reference and hand-written cases."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from cartclock.llm import line_dedup, queries, queries_sql
from cartclock.llm.line_dedup import drop_repeated_lines, build_keep_bitmaps
from tests.comparing import assert_tables_equal
from tests.llm.corpus import run_duckdb_query, documents, with_extra_columns
from tests.samples import settings, values

FOOTER = "All rights are reserved."


def _normalize_line(line):
    return line.encode().strip().lower().decode()


def test_repeated_line_report_matches_sql(spark, medium_data):
    expected = run_duckdb_query(queries_sql.REPEATED_LINE_REPORT, medium_data)
    assert_tables_equal(
        queries.repeated_line_report(spark, medium_data)
        .toArrow()
        .cast(expected.schema),
        expected,
    )


def test_line_dedup_matches_brute_force_on_random_texts(spark, as_if_huge):
    rng = random.Random(0)
    pool = (
        [FOOTER] * 400
        + [f"Line number {n} of the made-up pool" for n in range(3_000)]
        + ["short"] * 50
    )
    rows = [
        (n * 7 - 100, "\n".join(rng.choices(pool, k=rng.choice([1, 5, 300]))))
        for n in range(80)
    ]
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in text.split("\n"):
            doc_ids_by_line[_normalize_line(line)].add(doc_id)

    def should_keep(doc_id, line):
        return (
            len(_normalize_line(line)) < 20
            or len(doc_ids_by_line[_normalize_line(line)]) < 3
            or doc_id == max(doc_ids_by_line[_normalize_line(line)])
        )

    expected = {
        doc_id: "\n".join(
            line for line in text.split("\n") if should_keep(doc_id, line)
        )
        for doc_id, text in rows
    }
    assert (
        dict(values(drop_repeated_lines(documents(spark, rows)), "doc_id", "text"))
        == expected
    )


def test_dedup_keys_ignore_only_surrounding_ascii_whitespace_and_ascii_case(spark):
    short_line, min_length_line = "é" * 19, "é" * 20
    rows = [
        (1, f"\t{FOOTER.upper()} \r\n{short_line}\n{min_length_line}\nÉ{FOOTER}"),
        (2, f"\x0b{FOOTER}\x0c\n{short_line}\n{min_length_line}\né{FOOTER}\né{FOOTER}"),
        (3, f"{FOOTER}\n{short_line}\n{min_length_line}\né{FOOTER.lower()}\n{FOOTER}"),
        (0, f"\N{NO-BREAK SPACE}{FOOTER}"),
    ]
    assert sorted(values(drop_repeated_lines(documents(spark, rows)))) == [
        (*rows[3], 1, 0),
        (1, f"{short_line}\nÉ{FOOTER}", 4, 2),
        (2, f"{short_line}\né{FOOTER}\né{FOOTER}", 5, 2),
        (*rows[2], 5, 0),
    ]


def test_bitmaps_omit_unchanged_documents_and_leading_and_trailing_words(spark):
    lines = [FOOTER if n in (65, 255) else f"{n}" for n in range(400)]
    bitmaps_df = build_keep_bitmaps(
        documents(spark, [(1, "\n".join(lines)), (2, FOOTER), (3, FOOTER)])
    )
    assert sorted(values(bitmaps_df, "doc_id", "first_word", "words")) == [
        (1, 1, [~2, -1, 2**63 - 1]),
        (2, 0, [~1]),
    ]


def test_handles_nulls_duplicates_long_texts_and_column_name_collisions(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, FOOTER),
        (3, FOOTER),
        (3, FOOTER),
        (3, f"own\n{FOOTER}"),
    ]
    rows += [(4, f"{FOOTER}\n" * 100_000 + "end"), (5, FOOTER)]
    deduped_df = drop_repeated_lines(
        with_extra_columns(documents(spark, rows), "words", "row", "a.b", "N_LINES")
    )
    assert deduped_df.columns == [
        "doc_id",
        "text",
        "words",
        "row",
        "a.b",
        "n_lines",
        "n_dropped",
    ]
    assert Counter(
        values(deduped_df, "doc_id", "text", "n_lines", "n_dropped")
    ) == Counter(
        [
            (1, None, 1, 0),
            (2, "", 1, 0),
            (None, FOOTER, 1, 0),
            (3, "", 1, 1),
            (3, "", 1, 1),
            (3, "own", 2, 1),
        ]
        + [(4, "end", 100_001, 100_000), (5, FOOTER, 1, 0)]
    )
    assert drop_repeated_lines(documents(spark, [])).isEmpty()


def test_line_in_every_document_does_not_skew_partitions(spark):
    docs_df = spark.range(8_000).select(
        F.col("id").alias("doc_id"), F.lit(FOOTER).alias("text")
    )
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"},
    ):
        duplicates_df = line_dedup._find_duplicate_occurrences(
            line_dedup._hash_lines(docs_df, 20), 3
        )
        partition_sizes = values(
            duplicates_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert sum(partition_sizes) == 7_999 and max(partition_sizes) < 1_600


def test_plan_uses_range_partitioning_and_no_python_udfs(spark, capsys):
    docs_df = documents(spark, [(1, FOOTER)]).repartition(2)
    build_keep_bitmaps(docs_df).explain()
    drop_repeated_lines(docs_df).explain()
    plan = capsys.readouterr().out
    assert "rangepartitioning(hash" in plan and not any(
        name in plan for name in ("Python", "Arrow", "Pandas")
    )
