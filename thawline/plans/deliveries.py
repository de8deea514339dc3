"""Incrementally update the stored edit log, matrix, articles, term counts and embeddings from raw feed deliveries.

The `load_*` functions perform each table's initial load. Applying a delivery commits its changes and
its quarantined lines atomically, and is idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, isnull, lit, struct, when

from thawline import defaults
from thawline.operators.activity import (
    DOC,
    USER,
    activity_profile,
    keep_lists,
    filter_by_kind,
)
from thawline.operators.cleaning import (
    clean_edits,
    drop_anonymous,
    edit_id,
    interaction_matrix,
    titles,
)
from thawline.operators.content_space import ContentSpace
from thawline.operators.decomposition import truncated_svd
from thawline.operators.joins import (
    flag_ids,
    join_by_key,
    semi_join_ids,
    split_by_bloom_filter,
)
from thawline.operators.matrix import as_matrix, matrix_add
from thawline.operators.sampling import USER_DOC_KEYS
from thawline.operators.terms import FrequencyBand, document_frequency, tf_idf
from thawline.plans.matrices import EditMatrix, build_split_tables, build_core_cells
from thawline.sources import feeds
from thawline.sources.scratch import materialize, temporary_tables
from thawline.sources.store import KeyedStore
from thawline.sources.tables import Inputs, create_local_dataframe

_EDIT_VALUE_COLUMNS = ("doc_id", "user_id", "user_name")
_TABLE_KEYS = {
    "edits": ["rev_id"],
    "matrix": USER_DOC_KEYS,
    "articles": ["doc_id"],
    "term_counts": ["doc_id"],
    "frequencies": ["term_id"],
    "space": ["rank"],
    "space_terms": ["term_id"],
    "embeddings": ["doc_id"],
    "train": USER_DOC_KEYS,
    "test": USER_DOC_KEYS,
    "doc_index": ["doc_id"],
    "quarantine": ["feed", "file_name", "line_id"],
}


def open_store(spark: SparkSession, folder: str) -> KeyedStore:
    """Open the target store for deliveries. The store is empty if the folder is new."""
    return KeyedStore(spark, folder, _TABLE_KEYS, deleted={"matrix": "edits = 0"})


def load_edits(store: KeyedStore, revisions: DataFrame) -> None:
    """Deduplicate and store the edit log. Assumes that rows sharing an edit id are exact duplicates."""
    store.commit(
        replace={"edits": revisions.select(edit_id(), *_EDIT_VALUE_COLUMNS).distinct()}
    )


def load_matrix(store: KeyedStore) -> None:
    """Aggregate the stored edits into an interaction matrix, which `merge_revisions` then updates incrementally."""
    store.commit(replace={"matrix": interaction_matrix(store.read("edits"))})


def load_articles(store: KeyedStore, articles: DataFrame) -> None:
    """Store the article catalogue with cleaned titles."""
    store.commit(replace={"articles": titles(articles).select("doc_id", "ns", "title")})


def load_term_counts(store: KeyedStore, term_counts: DataFrame) -> None:
    """Store term counts and their document frequencies."""
    store.commit(
        replace={
            "term_counts": term_counts,
            "frequencies": _get_document_frequencies(term_counts),
        }
    )


@temporary_tables()
def load_content_space(
    store: KeyedStore,
    term_counts: DataFrame,
    *,
    rank: int = defaults.SVD_RANK,
    band: FrequencyBand = FrequencyBand(),
) -> None:
    """Fit a truncated SVD to the TF-IDF matrix of `term_counts`, and store the model and all doc `embeddings`."""
    if rank < 2:
        raise ValueError(
            "the first component is left out, so the rank must be at least 2"
        )
    weights = tf_idf(term_counts, band=band)
    svd = truncated_svd(
        materialize(as_matrix(weights.scores, "doc_id", "term_id", "score")), rank
    )
    terms = materialize(
        weights.terms.join(svd.vectors.toDF("term_id", "vec"), "term_id")
    )
    shape = create_local_dataframe(
        term_counts.sparkSession, [(weights.n_docs, rank)], "n_docs long, rank int"
    )
    embeddings = ContentSpace(terms, weights.n_docs, rank).embed(term_counts)
    store.commit(
        replace={"space": shape, "space_terms": terms, "embeddings": embeddings}
    )


def content_space(store: KeyedStore) -> ContentSpace:
    """Read the model stored by `load_content_space`."""
    return ContentSpace(store.read("space_terms"), *store.read("space").first())


def merge_revisions(store: KeyedStore, lines: DataFrame) -> DataFrame:
    """Upsert log lines by edit id, and return the changed edits with their `status` and `old` values."""
    parsed = feeds.parse_revisions(lines, feeds.KEYED_LAYOUT)
    changes = _get_changed_rows(
        store.read("edits"),
        feeds.get_latest_valid_records(parsed, "rev_id"),
        "rev_id",
        _EDIT_VALUE_COLUMNS,
    )
    upserts = {
        "edits": changes.drop("status", "old"),
        "quarantine": _get_quarantine_rows(parsed, "revisions"),
    }
    if store.has("matrix"):
        upserts["matrix"] = _get_updated_cells(
            store.read("matrix"), compute_matrix_delta(changes)
        )
    store.commit(upsert=upserts)
    return changes


def compute_matrix_delta(changes: DataFrame) -> DataFrame:
    """Compute the net change per matrix cell: +1 for each changed edit's new cell and -1 for its old cell."""
    increments = changes.select(*USER_DOC_KEYS, lit(1).alias("edits"))
    decrements = changes.select("old.user_id", "old.doc_id", lit(-1).alias("edits"))
    return _sum_cells(drop_anonymous(increments), drop_anonymous(decrements))


def upsert_articles(store: KeyedStore, lines: DataFrame) -> DataFrame:
    """Upsert catalogue lines by `doc_id`, and return the changed pages with their `status` and `old` values."""
    parsed = feeds.parse_articles(lines)
    changes = _get_changed_rows(
        store.read("articles"),
        feeds.get_latest_valid_records(parsed, "doc_id"),
        "doc_id",
        ("ns", "title"),
    )
    store.commit(
        upsert={
            "articles": changes.drop("status", "old"),
            "quarantine": _get_quarantine_rows(parsed, "articles"),
        }
    )
    return changes


def refresh_document_frequency(store: KeyedStore, lines: DataFrame) -> DataFrame:
    """Replace all term counts of the incoming docs, and return (`term_id`, `df_before`, `df_after`).

    Only the old and new term counts of those docs are aggregated; the rest of the corpus is not shuffled.
    """
    parsed = feeds.parse_term_counts(lines, allow_zero=False)
    new_counts = materialize(feeds.get_valid_records(parsed).drop("line_id"))
    candidates, _ = split_by_bloom_filter(
        store.read("term_counts"), new_counts, ["doc_id"]
    )
    old_counts = semi_join_ids(candidates, new_counts, "doc_id")
    doc_freq = col("df")
    entries = (
        store.read("frequencies")
        .select("term_id", doc_freq.alias("df_before"), doc_freq.alias("df_after"))
        .union(
            _get_document_frequencies(old_counts).select("term_id", lit(0), -doc_freq)
        )
        .union(
            _get_document_frequencies(new_counts).select("term_id", lit(0), doc_freq)
        )
    )
    frequencies = materialize(
        entries.groupBy("term_id").sum("df_before", "df_after").toDF(*entries.columns)
    )
    store.commit(
        upsert={
            "term_counts": new_counts,
            "quarantine": _get_quarantine_rows(parsed, "term_counts"),
        },
        replace={
            "frequencies": frequencies.select(
                "term_id", col("df_after").alias("df")
            ).filter(doc_freq > 0)
        },
    )
    return frequencies


def embed_delivered_docs(store: KeyedStore, lines: DataFrame) -> DataFrame:
    """Project the incoming docs' term counts into the stored content space without refitting it.

    Upserts their `embeddings`. Returns each incoming `doc_id`, flagged `rewritten` if it already had an embedding.
    """
    parsed = feeds.parse_term_counts(lines, allow_zero=False)
    embeddings = materialize(
        content_space(store).embed(
            materialize(feeds.get_valid_records(parsed).drop("line_id"))
        )
    )
    existing = semi_join_ids(store.read("embeddings"), embeddings, "doc_id")
    store.commit(
        upsert={
            "embeddings": embeddings,
            "quarantine": _get_quarantine_rows(parsed, "term_counts"),
        }
    )
    return flag_ids(embeddings.select("doc_id"), existing, "doc_id", "rewritten")


@temporary_tables()
def load_inputs(store: KeyedStore, inputs: Inputs) -> None:
    """Store the edits, articles and term counts, and build the train and test matrices from them."""
    load_edits(store, inputs["revisions"])
    load_articles(store, inputs["articles"])
    load_term_counts(store, inputs["term_counts"])
    rebuild_matrices(store, inputs["bot_names"])


@temporary_tables()
def apply_delivery(
    store: KeyedStore, lines: DataFrame, bot_names: DataFrame
) -> DataFrame:
    """Apply lines from all three feeds, routed by the `feed` column, and rebuild the train and test matrices.

    Returns every cell in the old or new matrices, with its edit count and split before and after the update.
    Each feed is committed separately, so reapply the delivery to recover from an interrupted run.
    """
    before = _read_split_cells(store, "before")
    handlers = {
        "revisions": merge_revisions,
        "articles": upsert_articles,
        "term_counts": refresh_document_frequency,
    }
    for feed, handler in handlers.items():
        handler(store, lines.filter(col("feed") == feed).drop("feed"))
    if store.has("embeddings"):
        embed_delivered_docs(
            store, lines.filter(col("feed") == "term_counts").drop("feed")
        )
    rebuild_matrices(store, bot_names)
    joined = before.join(
        _read_split_cells(store, "after"), USER_DOC_KEYS, "full"
    ).fillna(0, ["edits_before", "edits_after"])
    return joined.select(
        *USER_DOC_KEYS, "edits_before", "edits_after", "split_before", "split_after"
    )


@temporary_tables()
def rebuild_matrices(store: KeyedStore, bot_names: DataFrame) -> None:
    """Overwrite `train`, `test` and `doc_index` with the k-core filtered matrix of the stored inputs.

    A full rebuild is needed because one changed title can move any user or doc across a threshold and alter the split.
    """
    edits = store.read("edits")
    # Stored titles are already clean. Quote them so that a second cleaning pass leaves them unchanged.
    articles = store.read("articles").withColumn(
        "title", concat(lit('"'), "title", lit('"'))
    )
    cleaned = clean_edits(edits, articles=articles, bot_names=bot_names)
    eligible = materialize(
        keep_lists(activity_profile(cleaned, store.read("term_counts")))
    )
    cells = materialize(
        build_core_cells(
            edits,
            keep_users=filter_by_kind(eligible, USER),
            keep_docs=filter_by_kind(eligible, DOC),
        )
    )
    store.commit(replace=build_split_tables(cells))


def with_merge_status(table: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Add a `status` column to a merged table: 'inserted', 'updated' or 'unchanged'."""
    return table.join(changes.select(key, "status"), key, "left").fillna(
        {"status": "unchanged"}
    )


def _get_changed_rows(
    existing: DataFrame, incoming: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return new or changed incoming rows, filtering the existing table to the incoming keys before comparing."""
    incoming = materialize(incoming)
    candidates, _ = split_by_bloom_filter(existing, incoming, [key])
    old_values = join_by_key(candidates, incoming, key, "semi").select(
        key, struct(*value_cols).alias("old")
    )
    status = when(isnull("old"), "inserted").otherwise("updated")
    changed = incoming.join(old_values, key, "left").filter(
        ~struct(*value_cols).eqNullSafe(col("old"))
    )
    return materialize(changed.select(key, *value_cols, status.alias("status"), "old"))


def _sum_cells(*matrices: DataFrame) -> DataFrame:
    return matrix_add(
        *(as_matrix(cells, *USER_DOC_KEYS, "edits") for cells in matrices)
    ).toDF(*USER_DOC_KEYS, "edits")


def _get_updated_cells(matrix: DataFrame, delta: DataFrame) -> DataFrame:
    """Return the updated edit count for each cell in `delta`. A count of 0 is a tombstone."""
    delta = materialize(delta)
    return (
        matrix.join(delta, USER_DOC_KEYS, "semi")
        .unionByName(delta)
        .groupBy(USER_DOC_KEYS)
        .agg(F.sum("edits").alias("edits"))
    )


def _read_split_cells(store: KeyedStore, suffix: str) -> DataFrame:
    cells = EditMatrix(*map(store.read, ("train", "test", "doc_index"))).cells()
    return cells.select(
        *USER_DOC_KEYS,
        col("edits").alias(f"edits_{suffix}"),
        col("split").alias(f"split_{suffix}"),
    )


def _get_document_frequencies(term_counts: DataFrame) -> DataFrame:
    return document_frequency(term_counts).select("term_id", "df")


def _get_quarantine_rows(parsed: DataFrame, feed: str) -> DataFrame:
    return feeds.rejected(parsed).withColumns(
        {"feed": lit(feed), "line_id": col("line_id").cast("string")}
    )
