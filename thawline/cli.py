"""Command-line interface for running Thawline jobs."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from thawline.plans import deliveries, ingest, study
from thawline.queries.catalogue import discover_queries
from thawline.session import get_session
from thawline.sources import feeds
from thawline.sources.tables import Inputs
from thawline.streaming.jobs import STREAMS

_PREVIEW_ROWS = 40

# Maps each feed, named after its input table, to (stored table, initial load function, incremental update function).
_DELIVERY_HANDLERS = {
    "revisions": ("edits", deliveries.load_edits, deliveries.merge_revisions),
    "articles": ("articles", deliveries.load_articles, deliveries.upsert_articles),
    "term_counts": (
        "term_counts",
        deliveries.load_term_counts,
        deliveries.refresh_document_frequency,
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the chosen job."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("thawline").setLevel(logging.INFO)
    args.run(get_session(args.master), args)


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest raw files into a directory of input tables."""
    readers = [
        (args.revisions, ingest.read_revisions, {"layout": args.layout}),
        (args.articles, ingest.read_articles, {}),
        (
            args.term_counts,
            ingest.read_term_counts,
            {"by_concept": bool(args.concept_map)},
        ),
        (args.concept_map, ingest.read_concept_map, {}),
        (args.bots, ingest.read_bot_names, {}),
        (args.page_views, ingest.read_view_responses, {}),
    ]
    for path, read, options in readers:
        if path:
            read(spark, path, args.output, **options)


def _run_profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run only the counting and filtering stages, whose statistics help choose thresholds."""
    pipeline = study.Study(spark, args.inputs, args.output, args.settings)
    pipeline.keep_lists(pipeline.counts())


def _run_questionnaire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Learn and publish the questionnaire, reusing completed stages."""
    poles_df = study.log_to_questionnaire(
        spark, args.inputs, args.output, args.settings
    )
    poles_df.orderBy("topic", "side", "pole_rank").show(_PREVIEW_ROWS, truncate=60)


def _run_experiment(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compare the questionnaires with the baselines, reusing completed stages."""
    study.offline_experiment(spark, args.inputs, args.output, args.settings).orderBy(
        "k", "method"
    ).show(_PREVIEW_ROWS)


def _run_compare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compare question coherence across the text, edit and joint topic models, reusing completed stages."""
    scores_df = study.compare_topic_models(
        spark, args.inputs, args.output, args.settings
    )
    scores_df.groupBy("model").avg("text_cohesion", "editor_cohesion").show()


def _run_deliver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge incremental files into the store in the output directory, initializing it from the input tables."""
    store = deliveries.open_store(spark, args.output)
    if args.embed and not store.has("embeddings"):
        term_counts_df = (
            store.read("term_counts")
            if store.has("term_counts")
            else Inputs(spark, args.inputs)["term_counts"]
        )
        deliveries.load_content_space(store, term_counts_df)
    for feed, (table, initialize_table, apply_update) in _DELIVERY_HANDLERS.items():
        if path := getattr(args, feed):
            if not store.has(table):
                initialize_table(store, Inputs(spark, args.inputs)[feed])
            apply_update(store, feeds.read_lines(spark, path))
    if args.term_counts and store.has("embeddings"):
        deliveries.embed_delivered_docs(
            store, feeds.read_lines(spark, args.term_counts)
        )
    if store.has("edits") and not store.has("matrix"):
        deliveries.load_matrix(store)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that updates its result as files are added to an input table."""
    job, source = STREAMS[args.name](Inputs(spark, args.inputs), args.output)
    job.start(source, args.interval).awaitTermination()
    job.result().show(_PREVIEW_ROWS)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query, and write its result as Parquet or show its first rows."""
    result_df = discover_queries()[args.name](spark, args.inputs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(_PREVIEW_ROWS)


def _as_argument_type(parse: Callable[[str], object]) -> Callable[[str], object]:
    """Wrap a parsing function so that argparse reports its errors as usage errors with the original message."""

    def parse_argument(text: str) -> object:
        try:
            return parse(text)
        except (OSError, TypeError, ValueError) as error:
            raise argparse.ArgumentTypeError(str(error)) from error

    return parse_argument


def _load_settings(path: str) -> study.StudySettings:
    return study.StudySettings.from_dict(
        json.loads(Path(path).read_text(encoding="utf-8"))
    )


def _parse_layout(text: str) -> feeds.RevisionLayout:
    return feeds.RevisionLayout(*map(int, text.split(",")))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="thawline", description="Mine a newcomer questionnaire from an edit log."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(
        name: str, handler: Callable, *, inputs: bool = True, needs_output: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if inputs:
            subparser.add_argument(
                "--inputs", required=True, help="folder of input tables"
            )
        subparser.add_argument(
            "--output", required=needs_output, help="folder to write to"
        )
        return subparser

    subparser = add_command("ingest", _run_ingest, inputs=False)
    for option in (
        "revisions",
        "articles",
        "term-counts",
        "concept-map",
        "bots",
        "page-views",
    ):
        subparser.add_argument(
            f"--{option}", metavar="PATH", help="a file, a folder or a glob"
        )
    subparser.add_argument(
        "--layout",
        type=_as_argument_type(_parse_layout),
        default=feeds.RevisionLayout(),
        help="the log's fields of doc id, user id, user name and optionally edit id and time (default: 1,3,4)",
    )
    study_handlers = {
        "profile": _run_profile,
        "questionnaire": _run_questionnaire,
        "experiment": _run_experiment,
        "compare": _run_compare,
    }
    for name, handler in study_handlers.items():
        add_command(name, handler).add_argument(
            "--settings",
            type=_as_argument_type(_load_settings),
            default=study.StudySettings(),
            help="JSON file of changed settings",
        )
    subparser = add_command("deliver", _run_deliver)
    for feed in _DELIVERY_HANDLERS:
        subparser.add_argument(
            f"--{feed.replace('_', '-')}",
            metavar="PATH",
            help="a file, a folder or a glob",
        )
    subparser.add_argument(
        "--embed",
        action="store_true",
        help="from now on, also keep the docs' content embeddings current",
    )
    subparser = add_command("stream", _run_stream)
    subparser.add_argument("name", choices=STREAMS)
    subparser.add_argument(
        "--interval",
        help="keep running, e.g. '1 minute'; by default stop once caught up",
    )
    subparser = add_command("query", _run_query, needs_output=False)
    subparser.add_argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="one of the queries below",
    )
    subparser.formatter_class = argparse.RawDescriptionHelpFormatter
    subparser.epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in discover_queries().items()
    )
    return parser
