"""Queries that audit the input tables and apply the next incremental delivery to them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from thawline.operators import audit
from thawline.operators.factors import explode_topics
from thawline.operators.sampling import USER_DOC_KEYS
from thawline.plans import deliveries, ingest
from thawline.sources.scratch import frees_unread_tables, new_scratch_path
from thawline.sources.tables import Inputs


def audit_inputs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the violations of each data quality check within and across the input tables."""
    inputs = Inputs(spark, input_dir)
    table_names = (
        "revisions",
        "articles",
        "term_counts",
        "vocabulary",
        "doc_vectors",
        "concept_terms",
        "concept_docs",
    )
    return audit.audit_inputs(**{name: inputs[name] for name in table_names})


def read_page_views(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ranked titles from each snapshot of the most-viewed pages."""
    return ingest.flatten_page_views(
        Inputs(spark, input_dir)["page_views"], new_scratch_path(spark, "views")
    )


@frees_unread_tables
def merge_revisions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Merge the delivered revisions and return the edit table with each row's merge status."""
    inputs = Inputs(spark, input_dir)
    store = deliveries.open_store(spark, new_scratch_path(spark, "store"))
    deliveries.load_edits(store, inputs["revisions"])
    changes = deliveries.merge_revisions(store, inputs.feed("revisions"))
    return deliveries.with_merge_status(store.read("edits"), changes, "rev_id")


@frees_unread_tables
def matrix_add_delivery(spark: SparkSession, input_dir: str) -> DataFrame:
    """Merge the delivered revisions and return the edit matrix with each cell's delta."""
    inputs = Inputs(spark, input_dir)
    store = deliveries.open_store(spark, new_scratch_path(spark, "store"))
    deliveries.load_edits(store, inputs["revisions"])
    deliveries.load_matrix(store)
    delta = deliveries.compute_matrix_delta(
        deliveries.merge_revisions(store, inputs.feed("revisions"))
    )
    return (
        store.read("matrix")
        .join(delta.withColumnRenamed("edits", "delta"), USER_DOC_KEYS, "left")
        .fillna({"delta": 0})
    )


@frees_unread_tables
def upsert_articles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Upsert the delivered articles and return the catalogue with each row's merge status."""
    inputs = Inputs(spark, input_dir)
    store = deliveries.open_store(spark, new_scratch_path(spark, "store"))
    deliveries.load_articles(store, inputs["articles"])
    changes = deliveries.upsert_articles(store, inputs.feed("articles"))
    return deliveries.with_merge_status(store.read("articles"), changes, "doc_id")


@frees_unread_tables
def refresh_document_frequency(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each term's document frequency before and after replacing the delivered documents' term counts."""
    inputs = Inputs(spark, input_dir)
    store = deliveries.open_store(spark, new_scratch_path(spark, "store"))
    deliveries.load_term_counts(store, inputs["term_counts"])
    return deliveries.refresh_document_frequency(store, inputs.feed("term_counts"))


@frees_unread_tables
def embed_delivered_docs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the content embeddings of terms and of all documents (new, rewritten or unchanged) after the delivery."""
    inputs = Inputs(spark, input_dir)
    store = deliveries.open_store(spark, new_scratch_path(spark, "store"))
    deliveries.load_content_space(store, inputs["term_counts"])
    delivered_docs = deliveries.embed_delivered_docs(store, inputs.feed("term_counts"))
    change_type = (
        when(isnull("rewritten"), "unchanged")
        .when(col("rewritten"), "rewritten")
        .otherwise("new")
    )
    doc_vectors = (
        store.read("embeddings")
        .join(delivered_docs, "doc_id", "left")
        .select(change_type, "doc_id", "vec")
    )
    space = deliveries.content_space(store)
    term_vectors = space.terms.select(
        lit("term"), "term_id", F.slice("vec", 2, space.rank - 1)
    )
    components = explode_topics(
        doc_vectors.union(term_vectors).toDF("kind", "id", "vec"), "component"
    )
    return components.withColumn("component", col("component") + 1)


def delivery_to_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each cell of the k-core edit matrix with its edit count and split before and after the full delivery."""
    inputs = Inputs(spark, input_dir)
    store = deliveries.open_store(spark, new_scratch_path(spark, "store"))
    deliveries.load_inputs(store, inputs)
    return deliveries.apply_delivery(store, inputs["dump_lines"], inputs["bot_names"])
