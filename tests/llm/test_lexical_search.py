"""Test BM25 search against brute-force scoring of every document for every item. All texts are synthetic."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    DOCS_SCHEMA,
    generate_text,
    with_conflicting_columns,
    write_table,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    data_dir,
    database,
    collect_sorted_rows,
)
from thawline.llm import lexical_search, queries, queries_sql
from thawline.llm.lexical_search import TERM_PATTERN, Bm25, TermScanner, search

ITEMS_SCHEMA = "item_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " .,;",
    "Ñu ñu ÑU",
    "cat_cats concat CAT\x00cat",
    "a1 a-1 1a 🙂 a b",
    "x" * 300 + " cat",
]


def extract_terms(text):
    return [term.encode().lower() for term in re.findall(TERM_PATTERN, text or "")]


def brute_force_search(docs, items, k=10, k1=8, b=90):
    doc_term_counts = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in docs
        if extract_terms(text)
    ]
    n_docs = len(doc_term_counts)
    n_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_freq = Counter(term for _, counts in doc_term_counts for term in counts)
    terms_by_item = defaultdict(set)
    rows = []
    for item_id, text in items:
        terms_by_item[item_id].update(extract_terms(text))

    def compute_bm25(counts, terms):
        length_norm = 100 - b + b * counts.total() * n_docs // n_terms
        idf = {
            term: math.floor(
                1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1))
            )
            for term in terms
        }
        return sum(
            idf[term] * (10**9 * tf // (1000 * tf + k1 * length_norm))
            for term, tf in counts.items()
            if term in terms
        )

    for item_id, terms in terms_by_item.items():
        doc_scores = [
            (doc_id, score)
            for doc_id, counts in doc_term_counts
            if (score := compute_bm25(counts, terms)) > 0
        ]
        doc_scores.sort(key=lambda entry: (-entry[1], entry[0] is None, entry[0] or 0))
        rows += [
            (item_id, rank, *entry) for rank, entry in enumerate(doc_scores[:k], 1)
        ]
    return rows


@pytest.fixture(scope="module")
def corpus():
    """Return documents with tied scores, duplicates, null ids and a very long text, and items with duplicate and null ids."""
    docs = [
        (doc_id, generate_text(doc_id, 5 + doc_id % 60)) for doc_id in range(150)
    ] + [*enumerate(EDGE_CASE_TEXTS, 200)]
    docs += [
        (doc_id, "the same cat") for doc_id in (*range(320, 300, -1), 301, None, -4)
    ]
    docs += [
        (400, generate_text("long", 250_000) + " lastword " + "y" * 200_000),
        (401, "y" * 199_999),
    ]
    items = [(item_id, generate_text(item_id, 12)) for item_id in range(8)] + [
        *enumerate(EDGE_CASE_TEXTS, 20)
    ]
    items += [
        (30, "same"),
        (30, "cat CAT"),
        (None, "ñu"),
        (31, "LastWord"),
        (32, "y" * 200_000),
        (33, "nowhere"),
    ]
    return docs, items


def test_query_matches_brute_force_and_sql(spark, corpus, tmp_path):
    for table_name, id_column, rows in zip(
        ("documents", "benchmark"), ("doc_id", "item_id"), corpus
    ):
        input_dir = write_table(
            tmp_path,
            table_name,
            **dict(zip((id_column, "text"), map(pa.array, zip(*rows)))),
        )
    result_df = queries.benchmark_matches(spark, input_dir)
    assert_rows_equal(result_df, brute_force_search(*corpus))
    database(input_dir).sql(
        f"CREATE VIEW benchmark AS FROM '{input_dir}/benchmark.parquet'"
    )
    assert_matches_sql(result_df, queries_sql.BENCHMARK_MATCHES, input_dir)


def test_query_matches_sql_on_shared_tables(spark):
    input_dir = data_dir("sf0.01")
    database(input_dir).sql(
        f"CREATE VIEW benchmark AS FROM '{input_dir}/benchmark.parquet'"
    )
    assert_matches_sql(
        queries.benchmark_matches(spark, input_dir),
        queries_sql.BENCHMARK_MATCHES,
        input_dir,
    )


def test_search_handles_item_blocks_custom_parameters_and_extra_columns(
    table, corpus, spark_settings
):
    spark_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    docs, items = corpus[0][:-2], corpus[1][:-2]
    input_dfs = (
        with_conflicting_columns(table(*table_args))
        for table_args in ((DOCS_SCHEMA, docs), (ITEMS_SCHEMA, items))
    )
    result_df = search(*input_dfs, 25, ranking=Bm25(12, 75), block_bytes=700)
    assert_rows_equal(result_df, brute_force_search(docs, items, 25, 12, 75))


@pytest.mark.parametrize(
    ("docs", "items"),
    [
        ([], [(1, "cat")]),
        ([(1, "cat")], []),
        ([(1, None)], [(1, "cat")]),
        ([(1, "cat")], [(1, "?")]),
    ],
)
def test_inputs_without_terms_return_no_rows(table, docs, items):
    assert (
        collect_sorted_rows(
            search(table(DOCS_SCHEMA, docs), table(ITEMS_SCHEMA, items))
        )
        == []
    )


@settings(deadline=None)
@given(
    st.lists(st.text("abAB é_", max_size=30), min_size=1, max_size=5),
    st.integers(1, 20),
)
def test_term_scanner_counts_whole_terms_across_window_boundaries(texts, window_size):
    terms = [b"a", b"ab", b"aba", b"b", "é".encode()]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(lexical_search, "_BYTES_AT_ONCE", window_size)
        lengths, counts = TermScanner(terms).count([text.encode() for text in texts])
    for text, length, records in zip(texts, lengths, counts.to_pylist(), strict=True):
        actual = {
            terms[term_id]: tf
            for term_id, tf in np.frombuffer(records, np.int32).reshape(-1, 2)
        }
        assert length == len(extract_terms(text)) and actual == Counter(
            term for term in extract_terms(text) if term in terms
        )
