"""Tests for sparse count vectorization, with frequent terms indexed by a broadcast join."""

from collections import Counter

import pytest

from tests.support import assert_rows_equal
from thawline.operators import terms

DOCS = [
    (1, ["b", "a", "b", None]),
    (2, ["a", "c" * 40]),
    (3, None),
    (4, []),
    (None, ["a", "d"]),
]


@pytest.mark.parametrize("repeats", [[], [(1, ["b", "e"]), (None, ["d"])]])
def test_frequent_terms_are_broadcast_and_rare_terms_are_still_indexed(
    table, spark_settings, monkeypatch, capsys, repeats
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(terms, "_MOST_BROADCAST_TERMS", 3)
    result_df = terms.count_vectorize(
        table("doc_id long, tokens array<string>", DOCS + repeats)
    )
    expected_counts = Counter(
        (doc, term) for doc, tokens in DOCS + repeats for term in tokens or [] if term
    )
    vocabulary = sorted({term for _, term in expected_counts})
    assert_rows_equal(
        result_df,
        [
            (doc, term, vocabulary.index(term), n)
            for (doc, term), n in expected_counts.items()
        ],
    )
    result_df.explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out
