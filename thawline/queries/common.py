"""Base tables shared by multiple queries."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from thawline.operators import sampling
from thawline.operators.cleaning import interaction_matrix
from thawline.operators.joins import join_by_key
from thawline.operators.matrix import as_matrix
from thawline.operators.terms import sum_term_counts
from thawline.sources.scratch import materialize
from thawline.sources.tables import Inputs


class EvaluationSplit(NamedTuple):
    """Train and test cells, split by user, and the test users' held-out pairs."""

    train: DataFrame
    test: DataFrame
    holdout: DataFrame

    def docs(self) -> DataFrame:
        """Return the distinct document ids across the train and test sets."""
        return self.train.union(self.test).select("doc_id").distinct()

    def trial(self) -> DataFrame:
        """Return the evaluated users' cells with a `held_out` flag."""
        return sampling.build_evaluation_cells(self.test, self.holdout)


def build_raw_cells(inputs: Inputs) -> DataFrame:
    """Build the uncleaned edit matrix for registered editors."""
    return interaction_matrix(inputs["revisions"])


def build_embedded_cells(inputs: Inputs) -> DataFrame:
    """Filter the output of `build_raw_cells` to documents that have an embedding."""
    return join_by_key(build_raw_cells(inputs), inputs["doc_vectors"], "doc_id", "semi")


def edit_matrix(inputs: Inputs) -> DataFrame:
    """Return the output of `build_raw_cells` as a user-document matrix."""
    return as_matrix(build_raw_cells(inputs), "user_id", "doc_id", "edits")


def build_doc_term_matrix(term_counts: DataFrame) -> DataFrame:
    """Aggregate term counts into a document-term matrix."""
    return as_matrix(sum_term_counts(term_counts), "doc_id", "term_id", "n")


def split_for_evaluation(cells: DataFrame) -> EvaluationSplit:
    """Split cells into train and test sets by user, and sample the holdout from the test set."""
    split = sampling.split_users(materialize(cells))
    test = materialize(sampling.select_split(split, sampling.TEST))
    return EvaluationSplit(
        sampling.select_split(split, sampling.TRAIN),
        test,
        materialize(sampling.sample_holdout_positives(test)),
    )
