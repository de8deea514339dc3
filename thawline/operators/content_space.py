"""A fitted model for embedding new docs in the vector space of the content prior."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, log, log1p

from thawline.operators.factors import fill_missing_vectors
from thawline.operators.joins import join_with_hot_key_broadcast
from thawline.operators.terms import sum_term_counts

# Term contributions are rounded to multiples of 1 / _GRID so that a doc's sum is independent of summation order.
_GRID = 2**36

_COUNTS_PER_TASK = 1_000_000
_BROADCAST_BYTES, _BYTES_PER_TERM = 64 << 20, 96


@dataclass(frozen=True)
class ContentSpace:
    """The vocabulary `terms` (`term_id`, `df`, `vec`) of a corpus of `n_docs` docs, with `rank` singular vectors."""

    terms: DataFrame
    n_docs: int
    rank: int

    def embed(self, term_counts: DataFrame) -> DataFrame:
        """Project each doc's TF-IDF row onto all singular vectors except the first, returning (`doc_id`, `vec`).

        Terms are weighted by the model's document frequencies, so topics keep their meaning. Out-of-vocabulary
        terms are ignored, and a doc with no known terms gets a zero vector. Identical counts give identical vectors.
        """
        tf_idf = log1p("n") * log(lit(self.n_docs) / col("df"))
        # Repartition by doc so each task holds partial aggregates for its own docs rather than for nearly all docs.
        n_partitions = max(
            term_counts.sparkSession.sparkContext.defaultParallelism,
            term_counts.count() // _COUNTS_PER_TASK,
        )
        counts = sum_term_counts(term_counts.repartition(n_partitions, "doc_id"))
        max_hot_keys = _BROADCAST_BYTES // (_BYTES_PER_TERM + 8 * self.rank)
        doc_terms = join_with_hot_key_broadcast(
            counts, self.terms, "term_id", col("df"), max_hot_keys
        ).withColumn("score", tf_idf)
        sum_exprs = (
            f"sum(rint(score * vec[{component}] * {_GRID})) / {_GRID}"
            for component in range(1, self.rank)
        )
        vectors = doc_terms.groupBy("doc_id").agg(
            expr(f"array({', '.join(sum_exprs)})").alias("vec")
        )
        return fill_missing_vectors(
            term_counts.select("doc_id").distinct(), vectors, "doc_id", self.rank - 1
        )
