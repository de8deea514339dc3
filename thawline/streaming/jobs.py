"""Factories that build each streaming job and its source from the input tables and a per-job output directory."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from thawline.sources.tables import Inputs
from thawline.streaming.base import StreamJob
from thawline.streaming.edits import (
    ActivityStream,
    MatrixStream,
    MonthlyPopularityStream,
    TopicAnswersStream,
)
from thawline.streaming.lines import IngestStream
from thawline.streaming.replies import NewcomerStream


def ingest(inputs: Inputs, folder: str) -> tuple[StreamJob, DataFrame]:
    """Build the job that parses raw log lines into the typed edit table."""
    lines = inputs.stream("dump_lines").filter(col("feed") == "revisions").drop("feed")
    return (
        IngestStream(inputs.spark, folder, inputs["articles"], inputs["bot_names"]),
        lines,
    )


def activity(inputs: Inputs, folder: str) -> tuple[StreamJob, DataFrame]:
    """Build the job that computes user and doc activity from edits."""
    return ActivityStream(inputs.spark, folder), inputs.stream("revisions")


def matrix(inputs: Inputs, folder: str) -> tuple[StreamJob, DataFrame]:
    """Build the job that aggregates edits into the edit matrix."""
    return MatrixStream(
        inputs.spark, folder, inputs["articles"], inputs["bot_names"]
    ), inputs.stream("revisions")


def popularity(inputs: Inputs, folder: str) -> tuple[StreamJob, DataFrame]:
    """Build the job that computes monthly popularity rankings from edits."""
    return MonthlyPopularityStream(inputs.spark, folder), inputs.stream("revisions")


def answers(inputs: Inputs, folder: str) -> tuple[StreamJob, DataFrame]:
    """Build the job that computes editors' topic affinities from edits."""
    historical_edits = inputs["revisions"] if inputs.has("revisions") else None
    return TopicAnswersStream(
        inputs.spark, folder, inputs["doc_vectors"], historical_edits
    ), inputs.stream("revisions")


def newcomers(inputs: Inputs, folder: str) -> tuple[StreamJob, DataFrame]:
    """Build the job that computes newcomers' recommendations from their replies."""
    return NewcomerStream(inputs.spark, folder, inputs["doc_vectors"]), inputs.stream(
        "replies"
    )


STREAMS = {
    factory.__name__: factory
    for factory in (ingest, activity, matrix, popularity, answers, newcomers)
}
