"""Clean the edit log, profile activity, and select the users and docs eligible for the matrix."""

from dataclasses import asdict, dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, isnotnull, lit, when

from thawline import defaults
from thawline.operators import activity, cleaning
from thawline.operators.activity import DOC, USER, filter_by_kind
from thawline.operators.cleaning import PageRules
from thawline.operators.terms import map_concepts
from thawline.session import run_concurrently
from thawline.sources import feeds
from thawline.sources.artifacts import ArtifactStore
from thawline.sources.scratch import materialize, temporary_tables

# Maps each table written by `profile_activity` to its (entity kind, measure). Each has an id and a count `n`.
COUNT_TABLES = {
    "doc_lengths": (DOC, "n_words"),
    "doc_edits": (DOC, "edits"),
    "doc_editors": (DOC, "partners"),
    "user_edits": (USER, "edits"),
    "user_docs": (USER, "partners"),
}


@dataclass(frozen=True)
class KeepLists:
    """The `users` and `docs` eligible for the matrix. The activity thresholds may still filter them out."""

    users: DataFrame
    docs: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "KeepLists":
        """Read the lists written by `make_keep_lists`."""
        store = ArtifactStore(spark, folder)
        return cls(
            store.read("users", "user_id long"), store.read("docs", "doc_id long")
        )


@temporary_tables()
def profile_activity(
    revisions: DataFrame,
    articles: DataFrame,
    bot_names: DataFrame,
    term_counts: DataFrame,
    output_dir: str,
    *,
    concept_docs: DataFrame | None = None,
    rules: PageRules = PageRules(),
) -> DataFrame:
    """Write the cleaned log's activity profile, its `COUNT_TABLES` and a summary, and return the profile.

    If `concept_docs` is given, the term counts are keyed by concept and are mapped to docs first.
    """
    output = ArtifactStore(revisions.sparkSession, output_dir)
    if concept_docs is not None:
        term_counts = map_concepts(term_counts, concept_docs)
    cells = cleaning.clean_edits(
        revisions, articles=articles, bot_names=bot_names, rules=rules
    )
    profile = output.write("profile", activity.activity_profile(cells, term_counts))

    tables, mean_exprs = {}, []
    for name, (kind, measure) in COUNT_TABLES.items():
        tables[name] = (
            filter_by_kind(profile, kind)
            .select(f"{kind}_id", col(measure).alias("n"))
            .dropna()
        )
        mean_exprs.append(
            avg(when(col("kind") == kind, col(measure))).alias(f"mean_{name}")
        )
    flag_count_exprs = [
        count_if(flag).alias(f"{flag}_titles") for flag in ("list_like", "dated")
    ]
    _, *stats = run_concurrently(
        output.spark,
        lambda: output.write_all(**tables),
        profile.agg(*mean_exprs).first,
        cleaning.classify_titles(articles).agg(*flag_count_exprs).first,
    )
    output.write_record(
        "summary", stats[0].asDict() | stats[1].asDict() | asdict(rules)
    )
    return profile


def read_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct the activity profile from the count tables written by `profile_activity`."""
    store = ArtifactStore(spark, folder)
    tables = (
        store.read(name, f"{kind}_id long, n long")
        .toDF("id", measure)
        .withColumn("kind", lit(kind))
        for name, (kind, measure) in COUNT_TABLES.items()
    )
    counts = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)
    return counts.groupBy("kind", "id").agg(
        *(F.max(name).alias(name) for name in ("edits", "partners", "n_words"))
    )


@temporary_tables()
def make_keep_lists(
    spark: SparkSession,
    profile_dir: str,
    output_dir: str,
    *,
    min_words: int = defaults.MIN_DOC_WORDS,
) -> KeepLists:
    """Build and write keep lists of all users and all non-stub docs from the output of `profile_activity`."""
    output = ArtifactStore(spark, output_dir)
    eligible = materialize(
        activity.keep_lists(read_profile(spark, profile_dir), min_words)
    )
    users, docs = (
        filter_by_kind(eligible, kind).select(f"{kind}_id") for kind in (USER, DOC)
    )
    tables, summary = run_concurrently(
        spark,
        lambda: output.write_all(users=users, docs=docs),
        activity.keep_list_summary(eligible).first,
    )
    output.write_record("summary", {"min_words": min_words, **summary.asDict()})
    return KeepLists(**tables)


@temporary_tables()
def cleaning_funnel(
    revisions: DataFrame,
    articles: DataFrame,
    bot_names: DataFrame,
    discard_docs: DataFrame,
    discard_users: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Write the edits that pass all cleaning rules and the drop counts per rule, and return the counts."""
    outcomes = materialize(
        cleaning.label_edit_outcomes(
            revisions, articles, bot_names, discard_docs, discard_users
        )
    )
    tables = ArtifactStore(revisions.sparkSession, output_dir).write_all(
        kept_edits=outcomes.filter(col("outcome") == "kept").drop("outcome"),
        funnel=cleaning.count_outcomes(outcomes),
    )
    return tables["funnel"]


@temporary_tables()
def apply_bot_list(list_path: str, revisions: DataFrame, output_dir: str) -> DataFrame:
    """Filter out edits by the bots listed in a text file. Writes `kept_edits` and `accounts`, and returns `accounts`."""
    bot_names = materialize(
        feeds.read_name_list(revisions.sparkSession, list_path, keep_blank=True)
    )
    non_bot_edits = (
        cleaning.drop_bots(revisions, bot_names)
        .filter(isnotnull("user_id"))
        .select("user_id", "doc_id")
    )
    output = ArtifactStore(revisions.sparkSession, output_dir)
    return output.write_all(
        kept_edits=non_bot_edits,
        accounts=cleaning.classify_bot_accounts(revisions, bot_names),
    )["accounts"]


def sketch_activity(revisions: DataFrame, output_dir: str) -> DataFrame:
    """Write monthly sketches for each user and doc, then merge the stored sketches and return activity estimates."""
    sketches = ArtifactStore(revisions.sparkSession, output_dir).write(
        "sketches", activity.monthly_sketches(revisions)
    )
    return activity.merge_sketches(sketches)
