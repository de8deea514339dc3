"""Tests for embedding documents in a fixed content space."""

import math
import re

from tests.support import assert_rows_equal
from thawline.operators import content_space


def test_embed_scales_partitions_with_input_size_and_sums_frequent_and_rare_terms(
    spark, table, monkeypatch, capsys
):
    n_docs = 3 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(content_space, "_COUNTS_PER_TASK", 4)
    terms_df = table(
        "term_id long, df long, vec array<double>",
        [(1, 10**7, [9.0, 1.0, 0.0]), (2, 1, [9.0, 0.0, 2.0])],
    )
    counts_df = table(
        "term_counts",
        [(doc_id, term_id, 1) for doc_id in range(n_docs) for term_id in (1, 1, 2, 3)],
    )
    embeddings_df = content_space.ContentSpace(terms_df, 10**8, 3).embed(counts_df)
    expected_vector = [math.log(3) * math.log(10), 2 * math.log(2) * math.log(10**8)]
    assert_rows_equal(
        embeddings_df, [(doc_id, expected_vector) for doc_id in range(n_docs)]
    )
    embeddings_df.explain()
    assert re.search(
        rf"hashpartitioning\(doc_id#\w+, {n_docs}\)", capsys.readouterr().out
    )
