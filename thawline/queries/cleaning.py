"""Queries that clean the edit log, profile it, and filter it by activity."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from thawline import defaults
from thawline.operators import activity, cleaning, thresholds
from thawline.operators.cleaning import CATALOGUE_RULES, PageRules
from thawline.operators.thresholds import ActivityThresholds
from thawline.plans import profiling
from thawline.queries.common import build_raw_cells
from thawline.sources.scratch import frees_unread_tables, materialize, new_scratch_path
from thawline.sources.tables import Inputs

USER_DOC_CAPS = (100, 1_000, 10_000, defaults.MAX_USER_DOCS)
USER_MINIMUMS = (defaults.MIN_USER_EDITS, 40)
DOC_MINIMUMS = (defaults.MIN_DOC_EDITS, 75)


def classify_titles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every title with flags for list pages and dated events."""
    return cleaning.classify_titles(Inputs(spark, input_dir)["articles"]).drop("ns")


def bot_list_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the edits, documents and accounts matching each name on the bot list."""
    inputs = Inputs(spark, input_dir)
    return cleaning.bot_list_report(inputs["revisions"], inputs["bot_names"])


def cleaning_funnel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the edits, users and documents affected by each cleaning rule."""
    inputs = Inputs(spark, input_dir)
    return profiling.cleaning_funnel(
        inputs["revisions"],
        inputs["articles"],
        inputs["bot_names"],
        inputs.id_list("discard_docs", "doc_id"),
        inputs.id_list("discard_users", "user_id"),
        new_scratch_path(spark, "funnel"),
    )


def cleaning_rule_sweep(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how much of the log each combination of catalogue and title rules retains, excluding listed bots."""
    inputs = Inputs(spark, input_dir)
    candidate_rules = [
        PageRules(*options)
        for options in product(CATALOGUE_RULES, (False, True), (False, True))
    ]
    cells = cleaning.clean_edits(inputs["revisions"], bot_names=inputs["bot_names"])
    return cleaning.sweep_page_rules(cells, inputs["articles"], candidate_rules)


def activity_histograms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return edit count and degree (`partners`) per user and document in the cleaned log, plus document length."""
    return _build_activity_profile(
        Inputs(spark, input_dir), new_scratch_path(spark, "counts")
    )


def keep_lists(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the users and non-stub documents eligible for the edit matrix."""
    counts_dir = new_scratch_path(spark, "counts")
    _build_activity_profile(Inputs(spark, input_dir), counts_dir)
    allowlists = profiling.make_keep_lists(
        spark, counts_dir, new_scratch_path(spark, "keep-lists")
    )
    return activity.union_users_and_docs(allowlists.users, allowlists.docs)


def activity_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return summary statistics for edit counts, degrees and document lengths in the raw log."""
    inputs = Inputs(spark, input_dir)
    return activity.activity_summary(
        activity.activity_profile(build_raw_cells(inputs), inputs["term_counts"])
    )


def activity_cap_sweep(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report what each candidate cap on documents per user would remove, excluding listed bots."""
    inputs = Inputs(spark, input_dir)
    return activity.sweep_activity_caps(
        cleaning.clean_edits(inputs["revisions"], bot_names=inputs["bot_names"]),
        USER_DOC_CAPS,
    )


def editor_entropy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the entropy of each editor's edits across documents, for selecting training users."""
    return activity.edit_entropy(build_raw_cells(Inputs(spark, input_dir)))


def approx_activity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the exact edit count and approximate degree of each user and document from monthly sketches."""
    return profiling.sketch_activity(
        Inputs(spark, input_dir)["revisions"], new_scratch_path(spark, "sketches")
    )


def filter_min_partners(spark: SparkSession, input_dir: str) -> DataFrame:
    """Drop the cells of documents with too few editors, then of users with too few documents, in one pass each."""
    cells = materialize(build_raw_cells(Inputs(spark, input_dir)))
    cells = thresholds.filter_min_activity(
        cells, "doc_id", defaults.MIN_DOC_EDITS, distinct=True
    )
    return thresholds.filter_min_activity(
        cells, "user_id", defaults.MIN_USER_EDITS, distinct=True
    )


def filter_top_percentile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the edits to the top 10% of documents by edit count."""
    top_doc_edits = thresholds.filter_top_percentile(
        Inputs(spark, input_dir)["revisions"]
    )
    return top_doc_edits.select("rev_id", "user_id", "doc_id", "doc_rank")


def core_filter_distinct(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the degree of each user and document in the full log and in the k-core."""
    cells = materialize(build_raw_cells(Inputs(spark, input_dir)))
    capped_cells = thresholds.filter_max_activity(
        cells, "user_id", defaults.MAX_USER_DOCS
    )
    core = thresholds.core_members(
        capped_cells, [ActivityThresholds(user_distinct=True, doc_distinct=True)]
    )
    all_degrees = activity.activity(
        activity.to_bidirectional_edges(cells, "edits"), "kind", "id"
    ).drop("edits")
    core_degrees = core.select("kind", "id", col("partners").alias("core_partners"))
    return all_degrees.join(core_degrees, ["kind", "id"], "left").fillna(
        {"core_partners": 0}
    )


@frees_unread_tables
def core_threshold_sweep(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the k-core size for the default minimum edit counts and for stricter thresholds."""
    threshold_grid = [
        ActivityThresholds(*minimums)
        for minimums in product(USER_MINIMUMS, DOC_MINIMUMS)
    ]
    return thresholds.compute_k_core_sizes(
        build_raw_cells(Inputs(spark, input_dir)), threshold_grid
    )


def _build_activity_profile(inputs: Inputs, output_dir: str) -> DataFrame:
    tables = (
        inputs[name] for name in ("revisions", "articles", "bot_names", "term_counts")
    )
    return profiling.profile_activity(*tables, output_dir)
