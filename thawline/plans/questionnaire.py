"""Build a questionnaire from document factors, score its cohesion, and export it for serving."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, size

from thawline import defaults
from thawline.operators import questions
from thawline.operators.cleaning import with_titles
from thawline.operators.factors import truncate_topics, normalize_columns
from thawline.operators.joins import flag_ids
from thawline.operators.metrics import bootstrap_interval
from thawline.operators.ordering import global_rank
from thawline.operators.similarity import sparse_cohesion, topic_cohesion
from thawline.session import run_concurrently
from thawline.sources.artifacts import ArtifactStore
from thawline.sources.scratch import temporary_tables


@temporary_tables()
def write_questionnaire(
    factors: DataFrame,
    articles: DataFrame,
    output_dir: str,
    *,
    n_questions: int | None = None,
    width: int = defaults.POLE_WIDTH,
    normalize: bool = False,
) -> DataFrame:
    """Build and return one question for each of the first `n_questions` topics (all by default).

    Writes the questions as JSON and as text with weights, the exclusion list as ids and as titles, and
    the factors truncated to those topics. If `normalize` is set, each topic is scaled to unit length.
    """
    question_factors = truncate_topics(factors, n_questions)
    output = ArtifactStore(factors.sparkSession, output_dir)
    poles = _write_poles(question_factors, articles, width, output)
    excluded_docs = questions.build_exclusion_list(poles)
    listing = (
        questions.format_questions(poles)
        .repartition(1)
        .sortWithinPartitions("topic")
        .select("text")
    )
    run_concurrently(
        output.spark,
        lambda: _write_questions(poles, output),
        lambda: listing.write.text(output.path("listing")),
        lambda: output.write(
            "doc_factors",
            normalize_columns(question_factors) if normalize else question_factors,
        ),
        lambda: output.write_json("avoid_ids", excluded_docs.select("doc_id")),
        lambda: output.write_json(
            "avoid_titles", excluded_docs.select("title").dropna()
        ),
    )
    return questions.build_questionnaire(poles)


@temporary_tables()
def export_serving_bundle(
    factors: DataFrame,
    articles: DataFrame,
    output_dir: str,
    *,
    n_questions: int | None = None,
    width: int = defaults.POLE_WIDTH,
) -> None:
    """Write the serving artifacts for the online questionnaire, using a single shared document index.

    The bundle contains the factors by row index, the id-to-index and id-to-title maps, the questions and
    the exclusion list. `bundle.json` is written last, so a bundle without it is incomplete.
    """
    question_factors = truncate_topics(factors, n_questions)
    output = ArtifactStore(factors.sparkSession, output_dir)
    indexed_docs, poles = run_concurrently(
        output.spark,
        lambda: global_rank(question_factors, ["doc_id"], "doc_idx"),
        lambda: _write_poles(question_factors, articles, width, output),
    )
    shape, *_ = run_concurrently(
        output.spark,
        indexed_docs.agg(
            count("*").alias("n_docs"), F.max(size("vec")).alias("n_questions")
        ).first,
        lambda: output.write("factors", indexed_docs.select("doc_idx", "vec")),
        lambda: output.write_json(
            "id_to_index", indexed_docs.select("doc_id", "doc_idx")
        ),
        lambda: output.write_json(
            "id_to_title", with_titles(indexed_docs.select("doc_id"), articles)
        ),
        lambda: _write_questions(poles, output),
        lambda: output.write_json(
            "avoid_ids", questions.build_exclusion_list(poles).select("doc_id")
        ),
    )
    output.write_record("bundle", {**shape.asDict(), "pole_width": width})


def read_serving_bundle(spark: SparkSession, bundle_dir: str) -> DataFrame:
    """Read a complete bundle as one row per document: (`doc_id`, `doc_idx`, `title`, `vec`, `avoid`)."""
    bundle = ArtifactStore(spark, bundle_dir)
    if not bundle.has_record("bundle"):
        raise FileNotFoundError(f"{bundle_dir} does not hold a complete serving bundle")
    docs = (
        bundle.read_json("id_to_index", "doc_id long, doc_idx long")
        .join(bundle.read_json("id_to_title", "doc_id long, title string"), "doc_id")
        .join(bundle.read("factors", "doc_idx long, vec array<double>"), "doc_idx")
        .select("doc_id", "doc_idx", "title", "vec")
    )
    return flag_ids(
        docs, bundle.read_json("avoid_ids", "doc_id long"), "doc_id", "avoid"
    )


def read_poles(spark: SparkSession, artifact_dir: str) -> DataFrame:
    """Read the topic poles, with document titles, from a saved questionnaire or serving bundle."""
    schema = "topic int, side string, pole_rank int, doc_id long, title string, weight double"
    return ArtifactStore(spark, artifact_dir).read("poles", schema)


@temporary_tables()
def cohesion_report(
    factors: DataFrame,
    space: DataFrame,
    output_dir: str,
    *,
    n_topics: int | None = None,
    dims: int | None = None,
) -> DataFrame:
    """Score the first `n_topics` topics of `factors` by cosine similarity in the first `dims` dimensions of `space`.

    Writes per-topic scores and returns one row with their sum, mean, standard deviation and bootstrap interval.
    """
    question_factors = truncate_topics(factors, n_topics)
    space = truncate_topics(space, dims)
    output = ArtifactStore(factors.sparkSession, output_dir)
    scores = output.write(
        "topic_scores", topic_cohesion(questions.topic_poles(question_factors), space)
    )
    renames = {"total": "score_sum", "mean": "score_mean", "sd": "score_sd"}
    return output.write_json(
        "summary",
        bootstrap_interval(scores, "cohesion").drop("n").withColumnsRenamed(renames),
    )


@temporary_tables()
def judge_questions(
    factors: DataFrame,
    articles: DataFrame,
    words: DataFrame,
    editors: DataFrame,
    output_dir: str,
    *,
    width: int = defaults.POLE_WIDTH,
) -> None:
    """Write the questionnaire for `factors` and each question's cohesion in the doc-term and doc-editor matrices.

    `cohesion.json` contains both mean scores, with 95% confidence intervals bootstrapped over topics.
    """
    output = ArtifactStore(factors.sparkSession, output_dir)
    scores = write_questionnaire(factors, articles, output_dir, width=width).select(
        "topic", "top_ids", "bottom_ids"
    )
    poles = read_poles(output.spark, output_dir)
    spaces = {"text_cohesion": words, "editor_cohesion": editors}
    for metric, space in spaces.items():
        scores = scores.join(
            sparse_cohesion(poles, space).toDF("topic", metric), "topic"
        )
    scores = output.write("question_scores", scores)
    output.write_record(
        "cohesion",
        {
            metric: bootstrap_interval(scores, metric).first().asDict()
            for metric in spaces
        },
    )


def read_question_scores(spark: SparkSession, artifact_dir: str) -> DataFrame:
    """Read the per-question cohesion scores written by `judge_questions`."""
    schema = "topic int, top_ids array<long>, bottom_ids array<long>, text_cohesion double, editor_cohesion double"
    return ArtifactStore(spark, artifact_dir).read("question_scores", schema)


def _write_poles(
    factors: DataFrame, articles: DataFrame, width: int, output: ArtifactStore
) -> DataFrame:
    return output.write(
        "poles",
        questions.with_pole_titles(questions.topic_poles(factors, width), articles),
    )


def _write_questions(poles: DataFrame, output: ArtifactStore) -> None:
    renames = {"top_titles": "top", "bottom_titles": "bottom"}
    output.write_json(
        "questions", questions.build_questionnaire(poles).withColumnsRenamed(renames)
    )
