"""Tests for comparing the questionnaire with the popularity baseline."""

from tests.support import collect_sorted_rows
from thawline.operators import comparisons


def test_popularity_baseline_scores_only_top_k_candidates(table, monkeypatch):
    candidate_counts = []
    original_top_docs = comparisons.top_docs

    def top_docs_spy(users, docs, k, **options):
        candidate_counts.append(docs.count())
        return original_top_docs(users, docs, k, **options)

    monkeypatch.setattr(comparisons, "top_docs", top_docs_spy)
    train_df = table("cells", [(9, doc_id, 50 - doc_id // 2) for doc_id in range(40)])
    cells = [(1, doc_id, 1, doc_id >= 4) for doc_id in (0, 1, 2, 4, 5)] + [
        (2, 30, 1, False),
        (2, 0, 1, True),
        (2, 2, 1, True),
    ]
    eval_df = table("user_id long, doc_id long, edits long, held_out boolean", cells)
    factors_df = table(
        "doc_vectors", [(doc_id, [1.0, float(doc_id)]) for doc_id in range(60)]
    )
    comparison_df = comparisons.compare_with_popularity(
        train_df, eval_df, factors_df, cutoffs=(1, 2)
    )
    assert collect_sorted_rows(comparison_df, "k", "popularity_hits") == [
        (1, 1),
        (2, 2),
    ] and candidate_counts == [2 + 3]
