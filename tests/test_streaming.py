"""Tests that streaming results match batch results regardless of arrival order or restarts."""

from functools import partial
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tests import encyclopedia
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    run_checks_concurrently,
)
from thawline.queries import streams_sql
from thawline.sources.tables import Inputs
from thawline.streaming.edits import TopicAnswersStream
from thawline.streaming.jobs import STREAMS

CASES = {
    "ingest": ("dump_lines", streams_sql.STREAM_INGEST_REVISIONS),
    "activity": ("revisions", streams_sql.STREAM_ACTIVITY),
    "matrix": ("revisions", streams_sql.STREAM_INTERACTION_MATRIX),
    "popularity": ("revisions", streams_sql.STREAM_MONTHLY_POPULARITY),
    "answers": ("revisions", streams_sql.STREAM_TOPIC_ANSWERS),
    "newcomers": ("replies", streams_sql.STREAM_NEWCOMER_RECOMMENDATIONS),
}


def fail_next_batch(job, source, after_commit):
    original_commit_batch = job.commit_batch

    def failing_commit_batch(batch_df, batch_id):
        if after_commit:
            original_commit_batch(batch_df, batch_id)
        raise RuntimeError("stopped")

    job.commit_batch = failing_commit_batch
    with pytest.raises(StreamingQueryException, match="stopped"):
        job.catch_up(source)


def check_interrupted_stream(spark, name, folder):
    source_table, reference_sql = CASES[name]
    for static_table in "articles", "bot_names", "doc_vectors":
        encyclopedia.write(
            folder / f"{static_table}.parquet",
            static_table,
            encyclopedia.tables()[static_table],
        )
    rows = encyclopedia.tables()[source_table]
    create_stream = partial(STREAMS[name], Inputs(spark, folder), folder / "job")

    for batch_idx, after_commit in enumerate([False, True, None]):
        duplicates = rows[:: 3 * batch_idx] if batch_idx else []
        encyclopedia.write(
            folder / f"{source_table}.parquet/{batch_idx}.parquet",
            source_table,
            rows[batch_idx::3] + duplicates,
        )
        if after_commit is not None:
            fail_next_batch(*create_stream(), after_commit)
        if not after_commit:
            job, source = create_stream()
            job.catch_up(source)

    assert_matches_sql(job.result(), reference_sql, folder)
    if name == "ingest":
        assert (
            collect_sorted_rows(job.store.read("quarantine"), "reason")
            == [("bad_number",)] * 3 + [("short",)] * 3
        )
    if name == "newcomers":
        expected_reasons = [
            "rating_out_of_range",
            "skipped",
            "skipped",
            "unknown_question",
            "unknown_question",
        ]
        assert collect_sorted_rows(job.store.read("set_aside"), "fault") == list(
            zip(expected_reasons)
        )


def test_restarts_late_rows_and_duplicates_do_not_change_result(
    spark, tmp_path, subtests
):
    checks = {
        name: partial(check_interrupted_stream, spark, name, tmp_path / name)
        for name in STREAMS
    }
    run_checks_concurrently(subtests, checks)


def test_stream_fails_when_store_is_ahead_of_checkpoint(spark, built_inputs, tmp_path):
    job, source = STREAMS["answers"](Inputs(spark, built_inputs), tmp_path)
    job.store.commit(batch=5)
    with pytest.raises(StreamingQueryException, match="behind the stored tables"):
        job.catch_up(source)


def test_recommendations_are_removed_when_reply_excludes_remaining_candidates(
    spark, tmp_path
):
    vectors = [(doc, [float(doc), float((doc + 21) % 41)]) for doc in range(41)]
    encyclopedia.write(tmp_path / "doc_vectors.parquet", "doc_vectors", vectors)
    results = []
    for question in 0, 1:
        reply = question, 7, question, 3, encyclopedia.tables()["replies"][0][-1]
        encyclopedia.write(
            tmp_path / f"replies.parquet/{question}.parquet", "replies", [reply]
        )
        job, source = STREAMS["newcomers"](Inputs(spark, tmp_path), tmp_path / "job")
        results.append(collect_sorted_rows(job.catch_up(source)))
    assert results == [[(7, 1, 20, 20.0)], []]


@pytest.mark.parametrize("name", ["answers", "newcomers"])
def test_micro_batch_does_not_read_stored_tables(spark, tmp_path, name):
    source_table, reference_sql = CASES[name]
    rows = encyclopedia.tables()[source_table]
    encyclopedia.write(
        tmp_path / "doc_vectors.parquet",
        "doc_vectors",
        encyclopedia.tables()["doc_vectors"],
    )
    for batch_idx in 0, 1:
        encyclopedia.write(
            tmp_path / f"{source_table}.parquet/{batch_idx}.parquet",
            source_table,
            rows[batch_idx::2],
        )
        job, source = STREAMS[name](Inputs(spark, tmp_path), tmp_path / "job")
        with patch.object(
            job.store, "read", side_effect=AssertionError("a stored table was read")
        ):
            job.start(source).awaitTermination()
    assert_matches_sql(job.result(), reference_sql, tmp_path)


def test_micro_batch_writes_running_totals_for_changed_editors_only(spark, tmp_path):
    encyclopedia.write(
        tmp_path / "doc_vectors.parquet",
        "doc_vectors",
        [(1, [1.0, -2.0]), (2, [0.5, 0.0])],
    )
    schema = "rev_id long, user_id long, doc_id long"
    log_path = str(tmp_path / "log")
    for edits in [(1, 7, 1), (2, 8, 1)], [(1, 7, 1), (3, 7, 2), (4, 7, 3)]:
        spark.createDataFrame(edits, schema).coalesce(1).write.parquet(
            log_path, mode="append"
        )
        job = TopicAnswersStream(
            spark, tmp_path / "job", Inputs(spark, tmp_path)["doc_vectors"]
        )
        result_df = job.catch_up(spark.readStream.schema(schema).parquet(log_path))
    assert collect_sorted_rows(result_df) == [(7, 2, 1, -2.0), (8, 1, 1, -2.0)]
    latest_layer_df = spark.read.parquet(
        str(tmp_path / "job/tables/v000002/projections")
    )
    assert collect_sorted_rows(
        latest_layer_df.selectExpr("user_id", "edits", "vec[0]", "vec[1]")
    ) == [(7, 2, 1.5, -2.0)]


def test_hot_keys_are_partially_deduplicated_before_state_store(spark, tmp_path):
    edits = encyclopedia.tables()["revisions"][:20]
    encyclopedia.write(
        tmp_path / "revisions.parquet/0.parquet", "revisions", edits * 2_000
    )
    job, source = STREAMS["activity"](Inputs(spark, tmp_path), tmp_path / "job")
    query = job.start(source)
    query.awaitTermination()
    dedup_metrics = [
        state.customMetrics
        for state in query.lastProgress.stateOperators
        if state.operatorName == "dedupe"
    ]
    assert len(dedup_metrics) == 2 and all(
        0 < metrics["numDroppedDuplicateRows"] <= 100 for metrics in dedup_metrics
    )
    assert_matches_sql(job.result(), streams_sql.STREAM_ACTIVITY, tmp_path)
