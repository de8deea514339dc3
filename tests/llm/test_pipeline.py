"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

import hashlib
import os
from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    get_physical_plan,
    generate_text,
    write_document_rows,
    write_table,
)
from tests.support import assert_rows_equal, collect_sorted_rows
from thawline.llm.queries import repartition_if_small, read_table
from thawline.sources.scratch import materialize

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer folder"
)


def write_documents(output_dir, rows):
    """Write (text, lang, source) rows with sequential doc IDs from 0 and extra columns with conflicting names."""
    names = "text", "lang", "source"
    columns = {
        name: pa.array([row[index] for row in rows], "string")
        for index, name in enumerate(names)
    }
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, columns["source"])
    return write_table(
        output_dir,
        "documents",
        doc_id=pa.array(range(len(rows)), "int64"),
        **columns,
        **extra_columns,
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    valid_rows = [
        (
            generate_text(n, 100, "north"),
            "north" if n % 9 else None,
            ("a", "b", None)[n % 3],
        )
        for n in range(120)
    ]
    invalid_rows = [
        (generate_text(0, 100, "west"), None, "a"),
        (None, "north", "a"),
        ("12345", "north", "b"),
    ]
    duplicates = [(valid_rows[0][0].replace(" ", "\n"), "north", "b"), valid_rows[1]]
    near_duplicates = [
        (f"{valid_rows[2][0]} {generate_text('tail', 21)}", "north", "a"),
        (valid_rows[3][0].upper(), "north", "a"),
    ]
    rows = valid_rows + near_duplicates + duplicates + invalid_rows
    input_dir = write_documents(tmp_path, rows)
    results = [read_table(spark, input_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], input_dir)))

    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    *filtered_ids, mixed_ids, encoded_ids = (
        [doc_id for (doc_id,) in collect_sorted_rows(result, "doc_id")]
        for result in results
    )
    assert (
        filtered_ids == [list(range(size)) for size in (127, 124, 122, 120)]
        and encoded_ids == mixed_ids
    )
    assert Counter(rows[doc_id][2] for doc_id in mixed_ids) == {
        "a": 75,
        "b": 30,
        None: 15,
    }
    for doc_id, n_tokens, token_bytes, decoded_sha256 in collect_sorted_rows(
        results[-1]
    ):
        assert (
            len(token_bytes) == 4 * n_tokens > 0
            and decoded_sha256 == hashlib.sha256(rows[doc_id][0].encode()).hexdigest()
        )


def test_pipeline_handles_empty_texts_long_texts_and_duplicate_ids(spark, tmp_path):
    valid_rows = [
        *((n, generate_text(n, 100)) for n in range(30)),
        (0, generate_text("other", 100)),
        (None, generate_text("long", 100_000)),
    ]
    rows = [
        (*row, "north", "a")
        for row in [*valid_rows, valid_rows[1], (40, ""), (41, None)]
    ]
    result_df = corpus_pipeline.run(spark, write_document_rows(tmp_path, rows))
    expected = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in valid_rows
    ]
    assert_rows_equal(result_df.select("doc_id", "decoded_sha256"), expected)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_documents(tmp_path, []))
    assert (
        result_df.columns == ["doc_id", "n_tokens", "ids", "decoded_sha256"]
        and result_df.isEmpty()
    )


def test_repartitions_only_tables_too_small_to_split_on_read(spark, tmp_path):
    (input_dir := tmp_path / "50% of a+b").mkdir()
    docs_df = read_table(
        spark,
        write_documents(
            input_dir, [(generate_text(n, 100), "north", "a") for n in range(50)]
        ),
        "documents",
    )
    assert ("Exchange" in get_physical_plan(repartition_if_small(docs_df))) == (
        spark.sparkContext.defaultParallelism > 1
    )
    assert "Exchange" not in get_physical_plan(
        repartition_if_small(docs_df, row_group_bytes=10)
    )
