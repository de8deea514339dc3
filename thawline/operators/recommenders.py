"""Recommenders. Each returns a ranking of (`user_id`, 1-based `pos`, `doc_id`), usually with a `score`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, isnull, lit, posexplode, when

from thawline import defaults
from thawline.functions.vectors import array_literal
from thawline.operators import answers
from thawline.operators.cleaning import titles
from thawline.operators.factors import (
    FactorModel,
    get_vector_size,
    fill_missing_vectors,
    truncate_topics,
    normalize_columns,
)
from thawline.operators.joins import anti_join_ids, flag_ids, join_by_key, semi_join_ids
from thawline.operators.ordering import global_rank
from thawline.operators.questions import topic_poles
from thawline.operators.scoring import top_docs
from thawline.sources.scratch import materialize

RANKING_DEPTH = max(defaults.CUTOFFS)


def recommend_from_answers(
    seen: DataFrame,
    factors: DataFrame,
    k: int = RANKING_DEPTH,
    *,
    n_questions: int | None = None,
    stratify: bool = True,
    levels: int = defaults.ANSWER_LEVELS,
    normalize: bool = False,
    skip_seen: bool = False,
) -> DataFrame:
    """Score docs using questionnaire answers simulated from each user's seen edits. This is the main recommender.

    `stratify` discretises the answers into the levels a user can choose from. Unless `skip_seen` is set,
    seen docs stay in the ranking, as they would for a newcomer whose history is unknown.
    """
    factors = truncate_topics(
        normalize_columns(factors) if normalize else factors, n_questions
    )
    if stratify:
        answer_vectors = answers.compute_stratified_answers(
            answers.compute_answer_projections(seen, factors), levels
        )
    else:
        answer_vectors = answers.project_edits(seen, factors)
    return top_docs(answer_vectors, factors, k, excluded=seen if skip_seen else None)


def recommend_from_profiles(
    seen: DataFrame, factors: DataFrame, k: int = RANKING_DEPTH
) -> DataFrame:
    """Score docs against user profiles built from yes/no answers and pole centroids."""
    sign_answers = answers.compute_sign_answers(
        answers.compute_answer_projections(seen, factors)
    )
    return top_docs(
        answers.answer_profiles(sign_answers, topic_poles(factors), factors), factors, k
    )


def recommend_newcomers(
    replies: DataFrame, factors: DataFrame, k: int = defaults.LIST_LENGTH
) -> DataFrame:
    """Score docs using only newcomers' replies, excluding docs shown in the questionnaire."""
    n_questions = get_vector_size(factors)
    answer_vectors = answers.replies_to_answers(
        answers.get_latest_valid_replies(replies, n_questions), n_questions
    )
    return top_docs(
        answer_vectors, anti_join_ids(factors, topic_poles(factors), "doc_id"), k
    )


def train_edits(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return (`doc_id`, `train_edits`) for every doc in either matrix, counting only training edits."""
    doc_edits = train.select("doc_id", "edits").unionByName(
        test.select("doc_id", lit(0).alias("edits"))
    )
    return doc_edits.groupBy("doc_id").agg(F.sum("edits").alias("train_edits"))


def edit_popularity(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return the output of `train_edits` with a 1-based `pop_rank`, breaking ties by lowest id."""
    ranked = global_rank(
        train_edits(train, test), [desc("train_edits"), "doc_id"], "pop_rank"
    )
    return ranked.withColumn("pop_rank", col("pop_rank") + 1)


def get_most_edited(
    train: DataFrame, test: DataFrame, k: int = RANKING_DEPTH
) -> list[int]:
    """Return the top `k` doc ids in `edit_popularity` order without computing the full ranking."""
    return [
        row.doc_id
        for row in train_edits(train, test)
        .orderBy(desc("train_edits"), "doc_id")
        .take(k)
    ]


def get_latest_view_snapshot(page_views: DataFrame) -> DataFrame:
    """Return the viewed titles from the latest non-empty snapshot."""
    page_views = materialize(page_views)
    return page_views.filter(
        col("snapshot_id") == page_views.agg(F.max("snapshot_id")).first()[0]
    )


def resolve_views(
    page_views: DataFrame, articles: DataFrame, docs: DataFrame
) -> DataFrame:
    """Match viewed titles to `docs`, adding `doc_id` and either a `pop_rank` or a drop reason in `dropped`.

    Duplicate titles resolve to the lowest id. Each snapshot is a single fetched payload, so it is small.
    """
    page_views = materialize(page_views)
    title_ids = (
        semi_join_ids(titles(articles), page_views, "title")
        .groupBy("title")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    joined = join_by_key(
        page_views, flag_ids(title_ids, docs, "doc_id", "known"), "title", "left"
    )
    first_rank = F.min("view_rank").over(Window.partitionBy("snapshot_id", "doc_id"))
    drop_reason = (
        when(isnull("doc_id"), "unknown_title")
        .when(~col("known"), "not_in_matrix")
        .when(col("view_rank") > first_rank, "repeat")
    )
    pop_rank = count_if(isnull("dropped")).over(
        Window.partitionBy("snapshot_id").orderBy("view_rank")
    )
    resolved = joined.repartition("snapshot_id").select(
        *page_views.columns, "doc_id", drop_reason.alias("dropped")
    )
    return resolved.withColumn(
        "pop_rank", when(isnull("dropped"), pop_rank.cast("int"))
    )


def view_popularity(resolved_views: DataFrame) -> DataFrame:
    """Return the valid rows of `resolve_views` as (`snapshot_id`, `pop_rank`, `doc_id`, `view_rank`)."""
    return resolved_views.filter(isnull("dropped")).select(
        "snapshot_id", "pop_rank", "doc_id", "view_rank"
    )


def get_most_viewed(resolved_views: DataFrame, k: int = RANKING_DEPTH) -> list[int]:
    """Return the top `k` doc ids from a single resolved snapshot."""
    return [
        row.doc_id
        for row in view_popularity(resolved_views).orderBy("pop_rank").take(k)
    ]


def recommend_popular(users: DataFrame, doc_ids: list[int]) -> DataFrame:
    """Recommend the same short list of docs to each distinct `user_id`."""
    ranked_docs = posexplode(array_literal(doc_ids, "long")).alias("pos", "doc_id")
    return (
        users.select("user_id")
        .distinct()
        .select("user_id", ranked_docs)
        .withColumn("pos", col("pos") + 1)
    )


def recommend_als(
    model: FactorModel, seen: DataFrame, docs: DataFrame, k: int = RANKING_DEPTH
) -> DataFrame:
    """Rank the unseen `docs` for each user in `seen`. Docs missing from the model score 0."""
    candidates = fill_missing_vectors(
        docs.select("doc_id").distinct(),
        model.docs,
        "doc_id",
        get_vector_size(model.docs),
    )
    return top_docs(
        semi_join_ids(model.users, seen, "user_id"),
        materialize(candidates),
        k,
        excluded=seen,
    )
