"""Build and store the edit matrix, its holdout and the TF-IDF matrix."""

from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from thawline import defaults
from thawline.operators import cleaning, matrix, sampling, terms, thresholds
from thawline.operators.activity import doc_activity
from thawline.operators.cleaning import PageRules
from thawline.operators.joins import semi_join_ids
from thawline.operators.ordering import dense_index, global_rank
from thawline.operators.sampling import USER_DOC_KEYS, TEST, TRAIN
from thawline.operators.terms import FrequencyBand
from thawline.operators.thresholds import ActivityThresholds
from thawline.session import run_concurrently
from thawline.sources.artifacts import ArtifactStore
from thawline.sources.scratch import materialize, temporary_tables

_DOC_INDEX_SCHEMA = "doc_id long, doc_idx long"


@dataclass(frozen=True)
class EditMatrix:
    """A stored edit matrix: `train` and `test` cells with a shared column index, `doc_index`."""

    train: DataFrame
    test: DataFrame
    doc_index: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "EditMatrix":
        """Read the matrix written by `build_edit_matrix` or `build_edit_matrix_one_pass`."""
        store = ArtifactStore(spark, folder)
        cell_schema = "user_id long, doc_id long, edits long"
        return cls(
            store.read(TRAIN, cell_schema),
            store.read(TEST, cell_schema),
            store.read("doc_index", _DOC_INDEX_SCHEMA),
        )

    def cells(self) -> DataFrame:
        """Union the train and test cells, adding a `split` column."""
        return self.train.withColumn("split", lit(TRAIN)).unionByName(
            self.test.withColumn("split", lit(TEST))
        )


@dataclass(frozen=True)
class TermMatrix:
    """A stored TF-IDF matrix: `scores` keyed by row and column index, with a lookup table for each index."""

    scores: DataFrame
    doc_index: DataFrame
    term_index: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "TermMatrix":
        """Read the matrix written by `build_tf_idf`."""
        store = ArtifactStore(spark, folder)
        return cls(
            store.read("scores", "doc_idx long, term_idx long, score double"),
            store.read("doc_index", _DOC_INDEX_SCHEMA),
            store.read("term_index", "term_id long, term_idx long, df long"),
        )

    def by_id(self) -> DataFrame:
        """Decode the indices to ids and return (`doc_id`, `term_id`, `df`, `score`)."""
        decoded = matrix.decode_ids(self.scores, self.doc_index, self.term_index)
        return decoded.select("doc_id", "term_id", "df", "score")


@temporary_tables()
def build_edit_matrix(
    revisions: DataFrame,
    output_dir: str,
    *,
    keep_users: DataFrame | None = None,
    keep_docs: DataFrame | None = None,
    test_fraction: float = defaults.TEST_FRACTION,
    minimums: ActivityThresholds = ActivityThresholds(),
    max_user_docs: int | None = defaults.MAX_USER_DOCS,
    seed: int = defaults.SEED,
) -> EditMatrix:
    """Apply the keep lists, the per-user doc limit and k-core filtering, then split by user.

    Anonymous edits count towards a doc's minimum and are dropped afterwards. A `test_fraction` of 0
    leaves the test matrix empty.
    """
    sampling.validate_test_fraction(test_fraction)
    output = ArtifactStore(revisions.sparkSession, output_dir)
    core_cells = build_core_cells(
        revisions, keep_users, keep_docs, minimums, max_user_docs
    )
    return _write_edit_matrix(
        core_cells,
        output,
        test_fraction,
        seed,
        asdict(minimums) | {"max_user_docs": max_user_docs},
    )


def build_core_cells(
    revisions: DataFrame,
    keep_users: DataFrame | None = None,
    keep_docs: DataFrame | None = None,
    minimums: ActivityThresholds = ActivityThresholds(),
    max_user_docs: int | None = defaults.MAX_USER_DOCS,
) -> DataFrame:
    """Build the k-core filtered cells that `build_edit_matrix` splits into train and test sets."""
    cells = cleaning.interaction_matrix(revisions, keep_anonymous=True)
    for keep_list, key in (keep_docs, "doc_id"), (keep_users, "user_id"):
        if keep_list is not None:
            cells = semi_join_ids(cells, keep_list, key)
    cells = materialize(cells)
    if max_user_docs is not None:
        cells = thresholds.filter_max_activity(cells, "user_id", max_user_docs)
    return cleaning.drop_anonymous(thresholds.filter_k_core(cells, minimums))


def build_split_tables(
    cells: DataFrame,
    test_fraction: float = defaults.TEST_FRACTION,
    seed: int = defaults.SEED,
) -> dict[str, DataFrame]:
    """Build the `train`, `test` and `doc_index` tables of an `EditMatrix` from materialized cells."""
    split, doc_index = run_concurrently(
        cells.sparkSession,
        lambda: sampling.split_users(cells, test_fraction, seed),
        lambda: dense_index(cells, "doc_id", "doc_idx"),
    )
    indexed = matrix.encode_ids(split, doc_index).select(
        *USER_DOC_KEYS, "doc_idx", "edits", "split"
    )
    return {"doc_index": doc_index} | {
        name: sampling.select_split(indexed, name) for name in (TRAIN, TEST)
    }


@temporary_tables()
def build_edit_matrix_one_pass(
    revisions: DataFrame,
    output_dir: str,
    *,
    articles: DataFrame | None = None,
    bot_names: DataFrame | None = None,
    rules: PageRules = PageRules(),
    discard_docs: DataFrame | None = None,
    discard_users: DataFrame | None = None,
    minimums: ActivityThresholds = ActivityThresholds(),
    doc_percentile: float | None = None,
    test_fraction: float = 0,
    seed: int = defaults.SEED,
) -> EditMatrix:
    """Clean the edit log, then apply the doc and user activity thresholds once each.

    Cheaper than `build_edit_matrix`, but a doc may end up below its threshold. `doc_percentile` replaces the
    doc threshold with a percentile filter that keeps the most active docs. A `user_min` of 0 keeps all users.
    """
    sampling.validate_test_fraction(test_fraction)
    output = ArtifactStore(revisions.sparkSession, output_dir)
    discard_lists = {"discard_docs": discard_docs, "discard_users": discard_users}
    cleaned = cleaning.clean_edits(
        revisions, articles=articles, bot_names=bot_names, rules=rules, **discard_lists
    )
    cells = materialize(cleaned)
    if doc_percentile is not None:
        cells = semi_join_ids(
            cells,
            thresholds.get_top_percentile_docs(doc_activity(cells), doc_percentile),
            "doc_id",
        )
    elif minimums.doc_min:
        cells = thresholds.filter_min_activity(
            cells, "doc_id", minimums.doc_min, distinct=minimums.doc_distinct
        )
    if minimums.user_min:
        cells = thresholds.filter_min_activity(
            cells, "user_id", minimums.user_min, distinct=minimums.user_distinct
        )
    settings = asdict(minimums) | {"doc_percentile": doc_percentile}
    return _write_edit_matrix(
        cleaning.drop_anonymous(cells), output, test_fraction, seed, settings
    )


def _write_edit_matrix(
    cells: DataFrame,
    output: ArtifactStore,
    test_fraction: float,
    seed: int,
    settings: dict[str, Any],
) -> EditMatrix:
    cells = materialize(cells)
    tables, info = run_concurrently(
        output.spark,
        lambda: output.write_all(**build_split_tables(cells, test_fraction, seed)),
        matrix.matrix_info(matrix.as_matrix(cells, *USER_DOC_KEYS, "edits")).first,
    )
    output.write("test_users", tables[TEST].select("user_id").distinct())
    output.write_record(
        "info",
        {**info.asDict(), "test_fraction": test_fraction, "seed": seed, **settings},
    )
    return EditMatrix.read(output.spark, output.folder)


@temporary_tables()
def make_holdout(
    spark: SparkSession,
    matrix_dir: str,
    output_dir: str,
    *,
    size: int = defaults.HOLDOUT_SIZE,
    negatives: bool = False,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Write and return a holdout (`user_id`, `label`, `slot`, `doc_id`) for the test users of a stored matrix.

    Held-out docs have label 1. With `negatives`, an equal number of docs the user never edited are added with label 0.
    """
    edit_matrix = EditMatrix.read(spark, matrix_dir)
    if negatives:
        pairs = sampling.holdout_with_negatives(
            edit_matrix.test, edit_matrix.doc_index, size, seed
        )
    else:
        pairs = sampling.sample_holdout_positives(
            edit_matrix.test, size, seed=seed
        ).withColumn("label", lit(1))
    return ArtifactStore(spark, output_dir).write(
        "holdout", pairs.select("user_id", "label", "slot", "doc_id")
    )


def read_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Read the positive (`user_id`, `doc_id`) pairs written by `make_holdout`."""
    pairs = ArtifactStore(spark, folder).read(
        "holdout", "user_id long, doc_id long, label int"
    )
    return pairs.filter(col("label") == 1).drop("label")


@temporary_tables()
def store_split(
    cells: DataFrame,
    output_dir: str,
    test_fraction: float = defaults.TEST_FRACTION,
    seed: int = defaults.SEED,
) -> EditMatrix:
    """Split `cells` by user and store them as an edit matrix without filtering."""
    return _write_edit_matrix(
        cells, ArtifactStore(cells.sparkSession, output_dir), test_fraction, seed, {}
    )


@temporary_tables()
def build_tf_idf(
    term_counts: DataFrame,
    output_dir: str,
    *,
    concept_docs: DataFrame | None = None,
    doc_index: DataFrame | None = None,
    band: FrequencyBand = FrequencyBand(),
) -> TermMatrix:
    """Compute and store the TF-IDF matrix, first mapping concepts to docs if `concept_docs` is given.

    Pass an edit matrix's `doc_index` to align the rows exactly with its columns. Otherwise, all docs are kept.
    """
    output = ArtifactStore(term_counts.sparkSession, output_dir)
    if concept_docs is not None:
        term_counts = terms.map_concepts(term_counts, concept_docs)
    weights = terms.tf_idf(term_counts, doc_index, band=band)
    row_index, col_index = run_concurrently(
        output.spark,
        lambda: (
            dense_index(weights.docs, "doc_id", "doc_idx")
            if doc_index is None
            else doc_index
        ),
        lambda: global_rank(weights.terms, ["term_id"], "term_idx").select(
            "term_id", "term_idx", "df"
        ),
    )
    scores = matrix.encode_ids(weights.scores.drop("df"), row_index, col_index).select(
        "doc_idx", "term_idx", "score"
    )
    _, (n_cols, n_values) = run_concurrently(
        output.spark,
        lambda: output.write_all(
            scores=scores, doc_index=row_index, term_index=col_index
        ),
        col_index.agg(count("*"), zeroifnull(F.sum("df"))).first,
    )
    df_above, df_below = map(float, band.bounds(weights.n_docs))
    shape = {"n_rows": weights.n_docs, "n_cols": n_cols, "n_values": n_values}
    output.write_record("info", shape | {"df_above": df_above, "df_below": df_below})
    return TermMatrix.read(output.spark, output.folder)


def encode_matrix(cells: DataFrame, factors: DataFrame, output_dir: str) -> DataFrame:
    """Index users and docs in id order so that the matrix columns align with the rows of `factors`.

    Writes both index tables, and returns the cells with `user_idx`, `doc_idx` and a binary `edited` column.
    """
    output = ArtifactStore(cells.sparkSession, output_dir)
    cells = materialize(semi_join_ids(cells, factors, "doc_id"))
    user_index, doc_index = run_concurrently(
        output.spark,
        lambda: output.write("user_index", dense_index(cells, "user_id", "user_idx")),
        lambda: output.write("doc_index", dense_index(factors, "doc_id", "doc_idx")),
    )
    encoded = matrix.encode_ids(cells, user_index, doc_index)
    return encoded.select(
        "user_idx", "doc_idx", *USER_DOC_KEYS, "edits", lit(1).alias("edited")
    )


@temporary_tables()
def save_sparse_rows(cells: DataFrame, output_dir: str) -> None:
    """Store a (`row_id`, `col_id`, `value`) matrix as sparse rows, a column index and shape metadata."""
    output = ArtifactStore(cells.sparkSession, output_dir)
    cells = materialize(cells)
    col_index, info = run_concurrently(
        output.spark,
        lambda: dense_index(cells, "col_id", "col_idx"),
        matrix.matrix_info(cells).first,
    )
    row_segments = matrix.cells_to_row_segments(
        matrix.as_matrix(
            matrix.encode_ids(cells, col_index), "row_id", "col_idx", "value"
        )
    )
    tables = output.write_all(rows=row_segments, columns=col_index)
    schemas = {name: table.schema.toDDL() for name, table in tables.items()}
    output.write_record("shape", {**info.asDict(), "schemas": schemas})


def load_sparse_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Load the matrix written by `save_sparse_rows` as (`row_id`, `n_cols`, `indices`, `values`)."""
    store = ArtifactStore(spark, folder)
    shape = store.read_record("shape")
    rows = matrix.merge_row_segments(store.read("rows", shape["schemas"]["rows"]))
    return rows.select(
        "row_id", lit(shape["n_cols"]).cast("long").alias("n_cols"), "indices", "values"
    )


def load_sparse_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Load the original cells passed to `save_sparse_rows` without assembling full matrix rows in memory."""
    store = ArtifactStore(spark, folder)
    row_segments, col_index = (
        store.read(name, schema)
        for name, schema in store.read_record("shape")["schemas"].items()
    )
    cells = matrix.rows_to_cells(row_segments).withColumnRenamed("col_id", "col_idx")
    return matrix.decode_ids(cells, col_index).select("row_id", "col_id", "value")
