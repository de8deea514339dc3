"""Test token counts against the reference tokenizer library. All texts are synthetic."""

import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tests.llm.corpus import (
    DOCS_SCHEMA,
    SYLLABLES,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
    write_table,
)
from tests.support import (
    assert_rows_equal,
    data_dir,
    collect_sorted_rows,
    run_duckdb_query,
)
from thawline.llm import queries
from thawline.llm.pretokens import PreTokenizer
from thawline.llm.token_counts import LengthTable, count_tokens, build_length_table
from thawline.llm.tokenizations import read_tokenizer_spec

END = "<|endoftext|>"
TEXT_FRAGMENTS = [
    *"'stremlvdS1 \n\t.é語🙂²\x00\x1c\x85\xa0\u2003\u200b",
    "  ",
    "'s",
    "'ll",
    "'re",
    "\U00020000",
    "\U000e0041",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    END,
    f"a  {END}  b{END}{END}'s",
    "<|endof",
    "text|>",
    "it's we'll 'd ''m",
]
EDGE_CASE_TEXTS += ["x" * 23, "x" * 24]
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *enumerate(
        (generate_text(n, 40, language) for n in range(10) for language in SYLLABLES),
        100,
    ),
    *((doc_id, "one row, several times") for doc_id in (200, 200, None)),
    *((n, " the" * n) for n in (1_024, 1_025)),
    (300, generate_text("long", 400_000)),
    (301, "ab" * 50_000 + " " * 5_000),
]


@pytest.fixture(scope="module")
def tokenization():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return read_tokenizer_spec(queries.tokenizer_path())


def reference_token_counts(rows, limit=1024):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    counts = (
        len(tokenizer.encode(text or "", add_special_tokens=False)) for _, text in rows
    )
    return [
        (doc_id, len((text or "").encode()), n, n > limit)
        for (doc_id, text), n in zip(rows, counts)
    ]


def test_report_matches_reference_on_edge_cases(spark, tokenization, tmp_path):
    doc_ids, texts = map(pa.array, zip(*ROWS))
    counts_df = queries.token_count_report(
        spark, write_table(tmp_path, "documents", doc_id=doc_ids, text=texts)
    )
    assert counts_df.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    assert_rows_equal(counts_df, reference_token_counts(ROWS))


def test_report_matches_reference_on_shared_tables(spark, tokenization):
    input_dir = data_dir("sf0.001")
    rows = run_duckdb_query(input_dir, "SELECT doc_id, text FROM documents")
    assert_rows_equal(
        queries.token_count_report(spark, input_dir), reference_token_counts(rows)
    )


@pytest.mark.parametrize("size", [0, 30])
def test_counts_are_independent_of_length_table_size_and_need_no_shuffle(
    table, tokenization, size
):
    docs_df = with_conflicting_columns(table(DOCS_SCHEMA, ROWS[:-2]))
    length_table = build_length_table(docs_df, tokenization, size=size)
    assert len(length_table) == size and length_table.look_up(
        pa.array([b" the"])
    ).tolist() == [size > 0]
    counts_df = count_tokens(docs_df, tokenization, limit=5, frequent=length_table)
    assert_rows_equal(counts_df, reference_token_counts(ROWS[:-2], 5))
    assert "Exchange" not in get_physical_plan(counts_df)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_table_and_null_or_empty_text(table, tokenization, rows):
    assert collect_sorted_rows(
        count_tokens(table(DOCS_SCHEMA, rows), tokenization)
    ) == [(doc_id, 0, 0, False) for doc_id, _ in rows]


def test_length_table_matches_only_stored_keys():
    stored_keys = [b"%d" % n for n in range(5_000)] + [b"\x00", b"x" * 23]
    missing_keys = [b"%d\x00" % n for n in range(5_000)] + [
        b"\x00\x00",
        b"x" * 22,
        b"x" * 24,
        b"x" * 279,
    ]
    lengths = np.arange(len(stored_keys) + 1) % 9 + 1
    actual = LengthTable(pa.array([*stored_keys, b"x" * 25]), lengths).look_up(
        pa.array(stored_keys + missing_keys)
    )
    assert actual.tolist() == [*lengths[:-1], *[0] * len(missing_keys)]


@settings(deadline=None, max_examples=1_000)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_pretokens_match_byte_level_reference(texts):
    pretokens, offsets = PreTokenizer([]).split(pa.array(texts))
    for text, (start, end) in zip(texts, pairwise(offsets), strict=True):
        spans = (
            span for _, span in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
        )
        assert pretokens[start:end].to_pylist() == [
            text[slice(*span)].encode() for span in spans
        ]
