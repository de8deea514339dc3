"""Tests that tuning the collaborative baseline keeps only one fit's scratch tables on disk at a time."""

from pathlib import Path
from urllib.parse import urlparse

from tests.support import collect_sorted_rows
from thawline.plans import evaluation
from thawline.sources.scratch import materialize


def test_scratch_tables_are_deleted_before_fitting_next_candidate(
    spark, tmp_path, monkeypatch
):
    written_files, existing_file_counts = [], []

    def perfect_ranking(train, test, holdout, depth, settings):
        ranking_df = materialize(holdout)
        written_files.append(Path(urlparse(ranking_df.inputFiles()[0]).path))
        existing_file_counts.append(sum(file.exists() for file in written_files))
        return ranking_df, None

    monkeypatch.setattr(evaluation, "collaborative_ranking", perfect_ranking)
    interactions_df = spark.range(400).selectExpr(
        "id div 40 AS user_id", "id % 40 AS doc_id", "1L AS edits"
    )
    assert (
        collect_sorted_rows(
            evaluation.tune_collaborative(interactions_df, tmp_path), "recall"
        )
        == [(1.0,)] * 4
    )
    assert existing_file_counts == [1] * 4
