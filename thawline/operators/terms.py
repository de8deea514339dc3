"""Build the TF-IDF matrix from term counts."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    isnotnull,
    lit,
    log,
    log1p,
    octet_length,
    when,
)

from thawline import defaults
from thawline.operators.joins import (
    join_by_key,
    join_with_hot_key_broadcast,
    semi_join_ids,
)
from thawline.operators.ordering import exact, global_rank
from thawline.sources.scratch import materialize

_DOC_BATCH_SIZE = 500
_MOST_BROADCAST_TERMS = 500_000
_LONGEST_BROADCAST_TERM = 32


@dataclass(frozen=True)
class FrequencyBand:
    """Document frequency bounds: keep terms that occur in more than `min_docs` docs and under `max_share` of all docs.

    In a small corpus the lower bound is capped at half the upper bound, so that the band is never empty.
    """

    min_docs: int = defaults.MIN_TERM_DOCS
    max_share: float = defaults.MAX_TERM_SHARE

    def __post_init__(self) -> None:
        if self.min_docs < 0 or not 0 < self.max_share <= 1:
            raise ValueError(
                f"the band needs min_docs >= 0 and 0 < max_share <= 1: {self}"
            )

    def bounds(self, n_docs: int) -> tuple[Fraction, Fraction]:
        """Return the exclusive lower and upper bounds on a term's document frequency."""
        upper = exact(self.max_share) * n_docs
        return min(Fraction(self.min_docs), upper / 2), upper

    def classify(self, doc_freq: Column, n_docs: int) -> Column:
        """Classify a document frequency as 'rare', 'common' or 'kept'."""
        lower, upper = self.bounds(n_docs)
        return (
            when(doc_freq <= float(lower), "rare")
            .when(doc_freq >= float(upper), "common")
            .otherwise("kept")
        )


@dataclass(frozen=True)
class TfIdf:
    """TF-IDF `scores` (`doc_id`, `term_id`, `df`, `score`), with the `docs` and `terms` that index the matrix."""

    scores: DataFrame
    docs: DataFrame
    terms: DataFrame
    n_docs: int


def map_concepts(concept_terms: DataFrame, concept_docs: DataFrame) -> DataFrame:
    """Re-key term counts from concept to doc, using each concept's lowest `doc_id`. Unmapped concepts are dropped."""
    mapping = (
        concept_docs.filter(isnotnull("doc_id"))
        .groupBy("concept_id")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    return join_by_key(concept_terms, mapping, "concept_id").select(
        "doc_id", "term_id", "n"
    )


def sum_term_counts(term_counts: DataFrame) -> DataFrame:
    """Return one row per doc and term, summing the counts of duplicate pairs."""
    return term_counts.groupBy("doc_id", "term_id").agg(F.sum("n").alias("n"))


def document_frequency(term_counts: DataFrame) -> DataFrame:
    """Count each term's distinct docs (`df`) and total `occurrences`, ignoring zero counts."""
    per_term = sum_term_counts(term_counts).filter(col("n") > 0).groupBy("term_id")
    return per_term.agg(count("*").alias("df"), F.sum("n").alias("occurrences"))


def with_words(rows: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add the `term` for each `term_id`; null if it is not in the vocabulary."""
    return join_by_key(rows, vocabulary.select("term_id", "term"), "term_id", "left")


def assign_frequency_bands(
    term_counts: DataFrame, band: FrequencyBand = FrequencyBand()
) -> DataFrame:
    """Return `document_frequency` with each term's frequency `band` added."""
    n_docs = term_counts.select("doc_id").distinct().count()
    return document_frequency(term_counts).withColumn(
        "band", band.classify(col("df"), n_docs)
    )


def prune_vocabulary(
    frequencies: DataFrame, n_docs: int, band: FrequencyBand = FrequencyBand()
) -> DataFrame:
    """Keep the terms whose `df` lies inside the band."""
    return frequencies.filter(band.classify(col("df"), n_docs) == "kept")


def tf_idf(
    term_counts: DataFrame,
    docs: DataFrame | None = None,
    *,
    band: FrequencyBand = FrequencyBand(),
    floor_ratio: bool = False,
) -> TfIdf:
    """Score the terms inside `band` as ln(1 + n) * ln(N / df), without smoothing or normalisation.

    With `docs`, only those docs are scored and N is their count, including docs with no terms.
    `floor_ratio` rounds N / df down, to reproduce scores computed with integer division.
    Zero counts are ignored, and only positive scores are returned.
    """
    pairs = sum_term_counts(term_counts)
    if docs is None:
        pairs = materialize(pairs)
        docs = pairs.select("doc_id").distinct()
    else:
        docs = materialize(docs.select("doc_id").dropna().distinct())
        pairs = materialize(semi_join_ids(pairs, docs, "doc_id"))
    n_docs = docs.count()
    pairs = pairs.filter(col("n") > 0)
    frequencies = materialize(pairs.groupBy("term_id").agg(count("*").alias("df")))
    # Prune overly common terms after the join: their pairs only avoid the shuffle if they are broadcast as hot keys.
    joined = join_with_hot_key_broadcast(
        pairs, frequencies, "term_id", col("df"), _MOST_BROADCAST_TERMS
    )
    terms, filtered_pairs = (
        prune_vocabulary(rows, n_docs, band) for rows in (frequencies, joined)
    )
    ratio = lit(n_docs) / col("df")
    score = log1p("n") * log(floor(ratio) if floor_ratio else ratio)
    scores = filtered_pairs.select("doc_id", "term_id", "df", score.alias("score"))
    return TfIdf(scores.filter(col("score") > 0), docs, terms, n_docs)


def count_vectorize(documents: DataFrame) -> DataFrame:
    """Convert (`doc_id`, `tokens`) to (`doc_id`, `term`, `term_idx`, `n`), with terms indexed in sorted order."""
    counts = _count_tokens(documents.select("doc_id", "tokens"))
    vocabulary = global_rank(counts.groupBy("term").count(), ["term"], "term_idx")
    frequency = when(octet_length("term") <= _LONGEST_BROADCAST_TERM, col("count"))
    indexed = join_with_hot_key_broadcast(
        counts, vocabulary, "term", frequency, _MOST_BROADCAST_TERMS
    )
    return indexed.select("doc_id", "term", "term_idx", "n")


def _count_tokens(documents: DataFrame) -> DataFrame:
    """Count tokens map-side into (`doc_id`, `term`, `n`). Only docs that span multiple rows need a shuffle."""

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for docs in (
            batch.slice(start, _DOC_BATCH_SIZE)
            for batch in batches
            for start in range(0, len(batch), _DOC_BATCH_SIZE)
        ):
            tokens = pa.table(
                {
                    "row": docs["tokens"].value_parent_indices(),
                    "term": docs["tokens"].flatten(),
                }
            )
            grouped = (
                tokens.drop_null()
                .group_by(["row", "term"], use_threads=False)
                .aggregate([([], "count_all")])
            )
            columns = {
                "doc_id": docs["doc_id"].take(grouped["row"]),
                "term": grouped["term"],
                "n": grouped["count_all"],
            }
            yield from pa.table(columns).to_batches()

    schema = f"{documents.select('doc_id').schema.toDDL()}, term string, n long"
    counts = materialize(documents.mapInArrow(count_batch_tokens, schema))
    duplicate_ids = materialize(
        documents.groupBy(col("doc_id").alias("repeated"))
        .count()
        .filter(col("count") > 1)
    )
    if duplicate_ids.isEmpty():
        return counts
    is_duplicate = col("doc_id").eqNullSafe(col("repeated"))
    summed = (
        counts.join(duplicate_ids, is_duplicate, "semi")
        .groupBy("doc_id", "term")
        .agg(F.sum("n").alias("n"))
    )
    return counts.join(duplicate_ids, is_duplicate, "anti").union(summed)
