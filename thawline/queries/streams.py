"""Queries that run each streaming job until it has processed all available input."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from thawline.sources.scratch import new_scratch_path
from thawline.sources.tables import Inputs
from thawline.streaming import jobs


def stream_ingest_revisions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse raw revision log lines into typed edit records."""
    return _run_stream_to_completion(jobs.ingest, spark, input_dir)


def stream_activity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count edits and distinct docs per user, and edits and distinct users per doc."""
    return _run_stream_to_completion(jobs.activity, spark, input_dir)


def stream_interaction_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the user-article edit matrix, excluding bots and anonymous users."""
    return _run_stream_to_completion(jobs.matrix, spark, input_dir)


def stream_monthly_popularity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank the most edited docs in each month."""
    return _run_stream_to_completion(jobs.popularity, spark, input_dir)


def stream_topic_answers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each user's strongest topic preference, by absolute projection."""
    return _run_stream_to_completion(jobs.answers, spark, input_dir)


def stream_newcomer_recommendations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each newcomer's recommendations as of their latest questionnaire response."""
    return _run_stream_to_completion(jobs.newcomers, spark, input_dir)


def _run_stream_to_completion(
    set_up: Callable, spark: SparkSession, input_dir: str
) -> DataFrame:
    job, source = set_up(Inputs(spark, input_dir), new_scratch_path(spark, "stream"))
    return job.catch_up(source)
