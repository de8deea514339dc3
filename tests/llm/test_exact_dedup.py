"""Test exact deduplication against hand-computed results and reference SQL."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, left, length, lit, spark_partition_id

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCS_SCHEMA,
    get_physical_plan,
    run_duckdb_query,
    with_conflicting_columns,
    write_document_rows,
)
from tests.support import assert_rows_equal, data_dir, collect_sorted_rows
from thawline.llm import queries, queries_sql
from thawline.llm.exact_dedup import (
    drop_exact_copies,
    exact_copies,
    merge_runs,
    normalize_whitespace,
)

LONG_TEXT = "word " * 200_000
ROWS = [
    *[(5, "a b"), (3, "a \t\r\n\x0b\x0cb"), (4, "a\tb"), (None, "a  b")],
    *[(6, "a b "), (7, "A b"), (8, "a b")],
    *[(10, None), (9, ""), (11, " ")],
    *[(12, "twice"), (12, "twice"), (None, "alone")],
    *[(13, LONG_TEXT + "x"), (14, LONG_TEXT + "y"), (15, LONG_TEXT + " x")],
]


def test_grouping_normalizes_only_ascii_whitespace(table):
    result_df = exact_copies(with_conflicting_columns(table(DOCS_SCHEMA, ROWS)))
    assert_rows_equal(
        result_df.select("doc_id", "keep_id", "group_size", "kept"),
        [
            *[(3, 3, 4, True), (4, 3, 4, False), (5, 3, 4, False), (None, 3, 4, False)],
            *[(doc_id, doc_id, 1, True) for doc_id in (6, 7, 8, 11, 14, None)],
            *[(9, 9, 2, True), (10, 9, 2, False), (12, 12, 2, True), (12, 12, 2, True)],
            *[(13, 13, 2, True), (15, 13, 2, False)],
        ],
    )
    assert collect_sorted_rows(result_df.filter("doc_id = 4"), "digest") == [
        (hashlib.sha256(b"a b").hexdigest(),)
    ]


def test_keeps_one_row_per_text_and_preserves_columns(table):
    deduped_df = drop_exact_copies(with_conflicting_columns(table(DOCS_SCHEMA, ROWS)))
    assert deduped_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduped_df, "doc_id")] == [
        None,
        3,
        6,
        7,
        8,
        9,
        11,
        12,
        13,
        14,
    ]


def test_removes_duplicates_but_keeps_distinct_texts_with_same_id(table):
    rows = [
        (1, "a b"),
        (1, "a  b"),
        (1, "other"),
        (None, "c d"),
        (None, "c\td"),
        (2, "alone"),
    ]
    deduped_df = drop_exact_copies(table(DOCS_SCHEMA, rows)).select(
        "doc_id", normalize_whitespace("text")
    )
    assert collect_sorted_rows(deduped_df) == [
        (None, "c d"),
        (1, "a b"),
        (1, "other"),
        (2, "alone"),
    ]


def test_hash_collisions_do_not_merge_distinct_texts(table):
    docs = table(DOCS_SCHEMA, [(doc_id, f"text {doc_id % 7}") for doc_id in range(50)])
    result_df = exact_copies(
        docs, fan_in=2, digest=lambda text: left(text, lit(1)).cast("binary")
    )
    assert collect_sorted_rows(result_df, "doc_id", "keep_id") == [
        (doc_id, doc_id % 7) for doc_id in range(50)
    ]


def test_sorted_merge_shuffles_once_per_round_and_balances_partitions(spark):
    digests_df = spark.range(3_000).selectExpr(
        "id AS doc_id", "string(if(id % 3 = 0, 0, id)) AS digest"
    )
    merged_df = merge_runs(
        digests_df.withColumns(
            {"length": length("digest"), "witness": F.hash("digest")}
        ),
        fan_in=2,
    )
    plan = get_physical_plan(merged_df)
    assert (
        plan.count("Exchange") == 1 + 3
        and "SortAggregate" in plan
        and "HashAggregate" not in plan
    )
    partition_stats = collect_sorted_rows(
        merged_df.groupBy(spark_partition_id()).agg(count("*"), F.max("group_size"))
    )
    assert (
        len(partition_stats) == 8
        and all(200 < size < 300 for _, size, _ in partition_stats)
        and max(row[2] for row in partition_stats) == 1_000
    )


def test_null_ids_do_not_skew_initial_runs(spark, monkeypatch):
    digests_df = spark.range(4_000, numPartitions=8).selectExpr(
        "bigint(null) AS doc_id", "string(id % 2 * id) AS digest"
    )
    original_repartition = type(digests_df).repartitionById
    shuffle_inputs = []

    def repartition_spy(df, *args):
        shuffle_inputs.append(df)
        return original_repartition(df, *args)

    monkeypatch.setattr(type(digests_df), "repartitionById", repartition_spy)
    merged_df = merge_runs(
        digests_df.withColumns(
            {"length": length("digest"), "witness": F.hash("digest")}
        ),
        fan_in=8,
    )
    assert collect_sorted_rows(shuffle_inputs[0].groupBy("run").count()) == [
        (run, pytest.approx(500, abs=100)) for run in range(8)
    ]
    assert collect_sorted_rows(merged_df.groupBy("group_size").count()) == [
        (1, 2_000),
        (2_000, 1),
    ]


def test_handles_empty_input_and_rejects_invalid_fan_in(table):
    assert collect_sorted_rows(drop_exact_copies(table(DOCS_SCHEMA, []))) == []
    with pytest.raises(ValueError):
        merge_runs(table(DOCS_SCHEMA, []), fan_in=3)


def test_query_matches_reference_sql(spark):
    folder = data_dir("sf0.001")
    expected = run_duckdb_query(folder, "documents", queries_sql.EXACT_DUPLICATE_GROUPS)
    assert_rows_equal(queries.exact_duplicate_groups(spark, folder), expected)


def test_query_matches_brute_force_comparison(spark, tmp_path):
    rows = [row for row in ROWS if row[0] is not None]
    rows += [
        (300 - n, "ab"[n % 2] + " \t\n"[: n % 4] + "c" * (n % 5)) for n in range(100)
    ]
    normalized_rows = [
        (doc_id, re.sub(rb"\s+", b" ", (text or "").encode())) for doc_id, text in rows
    ]
    expected = []
    for doc_id, text in normalized_rows:
        matching_ids = [
            other_id for other_id, other_text in normalized_rows if other_text == text
        ]
        expected.append(
            (
                doc_id,
                min(matching_ids),
                len(matching_ids),
                doc_id == min(matching_ids),
                hashlib.sha256(text).hexdigest(),
            )
        )
    assert_rows_equal(
        queries.exact_duplicate_groups(spark, write_document_rows(tmp_path, rows)),
        expected,
    )
