"""Evaluate how well each recommender predicts the held-out edits of test users.

Each job takes the test cells and the holdout, writes precision and recall per user and cutoff (`per_user`)
along with their means and standard deviations (`report`, as CSV), and returns the per-user metrics.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from thawline import defaults
from thawline.operators import metrics, recommenders
from thawline.operators.als import AlsSettings, fit_implicit_als
from thawline.operators.answers import get_latest_valid_replies, replies_to_answers
from thawline.operators.factors import get_vector_size
from thawline.operators.joins import anti_join_ids, flag_ids, semi_join_ids
from thawline.operators.questions import topic_poles
from thawline.operators.sampling import (
    USER_DOC_KEYS,
    TEST,
    TRAIN,
    drop_holdout,
    sample_holdout_positives,
    select_split,
    get_seen_cells,
    split_users,
    build_evaluation_cells,
)
from thawline.operators.scoring import top_docs
from thawline.session import run_concurrently
from thawline.sources.artifacts import ArtifactStore
from thawline.sources.page_views import viewed_titles
from thawline.sources.scratch import materialize, temporary_tables
from thawline.sources.tables import create_local_dataframe

ALS_CANDIDATES = tuple(
    AlsSettings(regularization=reg_param, confidence=confidence)
    for reg_param in (0.1, 1.0)
    for confidence in (1.0, 10.0)
)


@dataclass(frozen=True)
class EvaluationProtocol:
    """Evaluation settings: the top-k cutoffs and the holdout size used as the recall denominator."""

    cutoffs: tuple[int, ...] = defaults.CUTOFFS
    holdout_size: int = defaults.HOLDOUT_SIZE

    def __post_init__(self) -> None:
        if not self.cutoffs or min(*self.cutoffs, self.holdout_size) < 1:
            raise ValueError(
                f"the cut-offs and the holdout size must be at least 1: {self}"
            )

    @property
    def depth(self) -> int:
        """The ranking length required by the largest cutoff."""
        return max(self.cutoffs)


@temporary_tables()
def evaluate_questionnaire(
    test: DataFrame,
    holdout: DataFrame,
    factors: DataFrame,
    output_dir: str,
    *,
    n_questions: int | None = None,
    stratify: bool = True,
    levels: int = defaults.ANSWER_LEVELS,
    normalize: bool = False,
    protocol: EvaluationProtocol = EvaluationProtocol(),
) -> DataFrame:
    """Evaluate a questionnaire built from the first `n_questions` topics of the given doc `factors`."""
    eval_cells = build_evaluation_cells(test, holdout)
    ranking = recommenders.recommend_from_answers(
        get_seen_cells(eval_cells),
        factors,
        protocol.depth,
        n_questions=n_questions,
        stratify=stratify,
        levels=levels,
        normalize=normalize,
    )
    return export_metrics(ranking, eval_cells, output_dir, protocol)


@temporary_tables()
def evaluate_edit_popularity(
    train: DataFrame,
    test: DataFrame,
    holdout: DataFrame,
    output_dir: str,
    *,
    protocol: EvaluationProtocol = EvaluationProtocol(),
) -> DataFrame:
    """Evaluate the popularity baseline that recommends the docs most edited by training users."""
    eval_cells, popular_doc_ids = run_concurrently(
        test.sparkSession,
        lambda: build_evaluation_cells(test, holdout),
        lambda: recommenders.get_most_edited(train, test, protocol.depth),
    )
    return export_metrics(
        recommenders.recommend_popular(holdout, popular_doc_ids),
        eval_cells,
        output_dir,
        protocol,
    )


@temporary_tables()
def evaluate_view_popularity(
    page_views: DataFrame,
    articles: DataFrame,
    docs: DataFrame,
    test: DataFrame,
    holdout: DataFrame,
    output_dir: str,
    *,
    protocol: EvaluationProtocol = EvaluationProtocol(),
) -> DataFrame:
    """Evaluate the popularity baseline from the latest usable page view snapshot, restricted to the matrix's `docs`.

    Also writes `dropped_titles`, which lists each excluded entry and the reason.
    """

    def resolve_most_viewed_docs() -> list[int]:
        latest_snapshot = recommenders.get_latest_view_snapshot(
            viewed_titles(page_views)
        )
        resolved = materialize(
            recommenders.resolve_views(latest_snapshot, articles, docs)
        )
        dropped = resolved.filter(isnotnull("dropped")).drop("pop_rank")
        ArtifactStore(test.sparkSession, output_dir).write_json(
            "dropped_titles", dropped
        )
        return recommenders.get_most_viewed(resolved, protocol.depth)

    eval_cells, popular_doc_ids = run_concurrently(
        test.sparkSession,
        lambda: build_evaluation_cells(test, holdout),
        resolve_most_viewed_docs,
    )
    return export_metrics(
        recommenders.recommend_popular(holdout, popular_doc_ids),
        eval_cells,
        output_dir,
        protocol,
    )


def collaborative_ranking(
    train: DataFrame,
    test: DataFrame,
    holdout: DataFrame,
    depth: int = EvaluationProtocol().depth,
    settings: AlsSettings = AlsSettings(),
) -> tuple[DataFrame, DataFrame]:
    """Fit implicit ALS on all cells except the holdout, and return its ranking and the evaluation cells."""
    eval_cells, model = run_concurrently(
        test.sparkSession,
        lambda: build_evaluation_cells(test, holdout),
        lambda: fit_implicit_als(
            train.unionByName(drop_holdout(test, holdout)), settings
        ),
    )
    return (
        recommenders.recommend_als(
            model, get_seen_cells(eval_cells), train.unionByName(test), depth
        ),
        eval_cells,
    )


@temporary_tables()
def evaluate_collaborative(
    train: DataFrame,
    test: DataFrame,
    holdout: DataFrame,
    output_dir: str,
    *,
    settings: AlsSettings = AlsSettings(),
    protocol: EvaluationProtocol = EvaluationProtocol(),
) -> DataFrame:
    """Evaluate collaborative filtering. Unlike the other methods, it excludes seen docs from the ranking."""
    return export_metrics(
        *collaborative_ranking(train, test, holdout, protocol.depth, settings),
        output_dir,
        protocol,
    )


@temporary_tables()
def tune_collaborative(
    train: DataFrame,
    output_dir: str,
    *,
    candidates: Sequence[AlsSettings] = ALS_CANDIDATES,
    k: int = 100,
    validation_fraction: float = 0.2,
    seed: int = defaults.SEED + 1,
) -> DataFrame:
    """Return each candidate's recall@k on a validation split of the training users, flagging the best as `chosen`.

    Test users are excluded to avoid leaking test data into the baseline's hyperparameters.
    """
    if not candidates:
        raise ValueError("tuning needs at least one candidate")
    output = ArtifactStore(train.sparkSession, output_dir)
    split = split_users(materialize(train), validation_fraction, seed)
    holdout = materialize(
        sample_holdout_positives(select_split(split, TEST), seed=seed)
    )
    n_held_out = max(holdout.count(), 1)

    @temporary_tables()
    def compute_recall(settings: AlsSettings) -> float:
        ranking, _ = collaborative_ranking(
            select_split(split, TRAIN), select_split(split, TEST), holdout, k, settings
        )
        return ranking.join(holdout, USER_DOC_KEYS, "semi").count() / n_held_out

    # Fit sequentially: one fit saturates the cluster, so concurrent fits would only multiply disk usage.
    recalls = [compute_recall(settings) for settings in candidates]
    best_idx = recalls.index(max(recalls))
    output.write_record("chosen", asdict(candidates[best_idx]))
    rows = [
        (i, settings.regularization, settings.confidence, recalls[i], i == best_idx)
        for i, settings in enumerate(candidates)
    ]
    schema = "setting int, regularization double, confidence double, recall double, chosen boolean"
    return output.write(
        "candidates", create_local_dataframe(output.spark, rows, schema)
    )


@temporary_tables()
def evaluate_newcomers(
    replies: DataFrame,
    cells: DataFrame,
    factors: DataFrame,
    output_dir: str,
    *,
    protocol: EvaluationProtocol = EvaluationProtocol(),
) -> DataFrame:
    """Evaluate rankings based on real replies and on popularity among all other users against all newcomer edits.

    No holdout is needed because neither ranking uses newcomer edits. The recall denominator is the
    user's `n_docs`, and both the metrics and the report include a `method` column.
    """
    output = ArtifactStore(replies.sparkSession, output_dir)
    n_questions = get_vector_size(factors)
    answers = materialize(
        replies_to_answers(get_latest_valid_replies(replies, n_questions), n_questions)
    )
    cells = materialize(
        flag_ids(
            semi_join_ids(cells, factors, "doc_id"), answers, "user_id", "newcomer"
        )
    )
    newcomer_cells = cells.filter("newcomer")
    candidates = anti_join_ids(factors, topic_poles(factors), "doc_id")
    other_user_cells = semi_join_ids(
        cells.filter(~col("newcomer")), candidates, "doc_id"
    )
    rankings = {
        "questionnaire": top_docs(
            semi_join_ids(answers, newcomer_cells, "user_id"),
            candidates,
            protocol.depth,
        ),
        "edit_popularity": recommenders.recommend_popular(
            newcomer_cells,
            recommenders.get_most_edited(other_user_cells, candidates, protocol.depth),
        ),
    }
    method_metrics = (
        metrics.recall_of_edits(ranking, newcomer_cells, protocol.cutoffs).select(
            lit(method).alias("method"), "*"
        )
        for method, ranking in rankings.items()
    )
    per_user = output.write("per_user", reduce(DataFrame.union, method_metrics))
    output.write_report("report", metrics.metric_summary(per_user, by=("method", "k")))
    return per_user


def export_metrics(
    ranking: DataFrame,
    eval_cells: DataFrame,
    output_dir: str,
    protocol: EvaluationProtocol = EvaluationProtocol(),
) -> DataFrame:
    """Evaluate a ranking against the output of `build_evaluation_cells`, and write the metrics and summary report."""
    output = ArtifactStore(ranking.sparkSession, output_dir)
    labelled = metrics.label_recommendations(ranking, eval_cells)
    precision_recall = metrics.precision_recall_at_k(
        labelled, protocol.cutoffs, protocol.holdout_size
    )
    per_user = output.write("per_user", precision_recall)
    output.write_report("report", metrics.metric_summary(per_user))
    return per_user


def read_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Read the per-user metrics written by an evaluation job."""
    return ArtifactStore(spark, folder).read(
        "per_user", "user_id long, k int, hits long, prec double, recall double"
    )
