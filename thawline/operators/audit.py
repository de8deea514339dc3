"""Data quality and referential integrity checks to run on the input tables before downstream processing."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    when,
    zeroifnull,
)

from thawline import defaults
from thawline.operators.cleaning import drop_anonymous
from thawline.operators.joins import flag_ids


def audit_inputs(
    *,
    revisions: DataFrame,
    articles: DataFrame,
    term_counts: DataFrame,
    vocabulary: DataFrame,
    doc_vectors: DataFrame,
    concept_terms: DataFrame,
    concept_docs: DataFrame,
) -> DataFrame:
    """Return one (`check_name`, `n`) row per check with its violation count, including zero counts."""
    checks = [
        *_audit_edit_log(revisions, articles),
        _audit_catalogue(articles, term_counts, doc_vectors),
        _audit_terms(term_counts, vocabulary),
        _audit_concepts(concept_terms, concept_docs),
    ]
    return reduce(DataFrame.unionByName, checks)


def _totals(df: DataFrame, **metrics: Column) -> DataFrame:
    """Sum each metric over `df` and return one row per metric. A true condition counts as 1."""
    sums = df.agg(
        *(
            zeroifnull(F.sum(metric.cast("long"))).alias(name)
            for name, metric in metrics.items()
        )
    )
    return sums.unpivot([], list(metrics), "check_name", "n")


def _audit_edit_log(revisions: DataFrame, articles: DataFrame) -> list[DataFrame]:
    edit_counts = revisions.groupBy("doc_id").agg(
        count("*").alias("rows"), count("user_id").alias("signed")
    )
    name_counts = (
        drop_anonymous(revisions)
        .groupBy("user_id")
        .agg(count_distinct("user_name").alias("names"))
    )
    return [
        _totals(revisions.groupBy("rev_id").count(), repeated_edits=col("count") - 1),
        _totals(
            flag_ids(edit_counts, articles, "doc_id", "catalogued"),
            hidden_user_edits=col("rows") - col("signed"),
            uncatalogued_edits=when(~col("catalogued"), col("rows")),
        ),
        _totals(name_counts, renamed_users=col("names") > 1),
    ]


def _audit_catalogue(
    articles: DataFrame, term_counts: DataFrame, doc_vectors: DataFrame
) -> DataFrame:
    embedded_docs = doc_vectors.select("doc_id", lit(True).alias("embedded"))
    docs = flag_ids(articles, term_counts, "doc_id", "has_terms").join(
        embedded_docs, "doc_id", "full"
    )
    is_article = col("ns") == defaults.ARTICLE_NAMESPACE
    return _totals(
        docs,
        articles_without_terms=is_article & ~col("has_terms"),
        articles_without_vector=is_article & isnull("embedded"),
        vectors_without_article=isnull("ns"),
    )


def _audit_terms(term_counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    pair_counts = term_counts.groupBy("doc_id", "term_id").count()
    terms = pair_counts.groupBy("term_id").agg(
        count_if(col("count") > 1).alias("repeated")
    )
    return _totals(
        flag_ids(terms, vocabulary, "term_id", "listed"),
        repeated_term_pairs=col("repeated"),
        unknown_terms=~col("listed"),
    )


def _audit_concepts(concept_terms: DataFrame, concept_docs: DataFrame) -> DataFrame:
    doc_counts = (
        concept_docs.dropna()
        .groupBy("concept_id")
        .agg(count_distinct("doc_id").alias("docs"))
    )
    concepts = (
        concept_terms.select("concept_id")
        .distinct()
        .join(doc_counts, "concept_id", "full")
    )
    return _totals(
        concepts, unmapped_concepts=isnull("docs"), ambiguous_concepts=col("docs") > 1
    )
