"""Build questions from topics. Each question contrasts a topic's poles: its highest- and lowest-weighted docs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count_distinct,
    format_string,
    sort_array,
    struct,
    when,
)

from thawline import defaults
from thawline.functions.arrow import to_matrix
from thawline.functions.selection import best_per_row
from thawline.operators.cleaning import with_titles
from thawline.operators.factors import (
    get_vector_size,
    fill_missing_vectors,
    round_factors,
    weighted_sums,
)
from thawline.operators.joins import semi_join_ids
from thawline.operators.ordering import top_per_group
from thawline.operators.terms import TfIdf
from thawline.sources.scratch import materialize

TOP, BOTTOM = "top", "bottom"


def topic_poles(
    factors: DataFrame, width: int = defaults.POLE_WIDTH, *, key: str = "doc_id"
) -> DataFrame:
    """Return each topic's top and bottom rows by weight as (`topic`, `side`, 1-based `pole_rank`, `key`, `weight`).

    Ties are broken by lowest id. Each partition emits only its own top and bottom rows, so vectors are never
    exploded or sorted, and shuffle size depends on the partition count rather than the row count.
    """
    if width < 1:
        raise ValueError(f"a pole needs at least one entry, not {width}")

    def select_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        candidate_batches = []
        for batch in batches:
            table = pa.Table.from_batches([*candidate_batches, batch])
            ids = table[key].to_numpy()
            dims = len(table["vec"][0])
            weights = to_matrix(table["vec"], dims).T
            pole_idx, row_idx, _ = best_per_row(
                np.ascontiguousarray(np.vstack([weights, -weights])), ids, width
            )
            candidate_batches = table.take(np.unique(row_idx)).to_batches()
        if candidate_batches:
            topics = (pole_idx % dims).astype(np.int32)
            sides = np.where(pole_idx < dims, TOP, BOTTOM)
            columns = [topics, sides, ids[row_idx], weights[topics, row_idx]]
            yield pa.record_batch(columns, names=["topic", "side", key, "weight"])

    candidates = factors.select(key, "vec").mapInArrow(
        select_candidates, f"topic int, side string, {key} long, weight double"
    )
    sort_key = when(col("side") == TOP, -col("weight")).otherwise(col("weight"))
    poles = top_per_group(
        candidates, ["topic", "side"], [sort_key, key], width, "pole_rank"
    )
    return materialize(poles.select("topic", "side", "pole_rank", key, "weight"))


def with_pole_titles(poles: DataFrame, articles: DataFrame) -> DataFrame:
    """Add each pole doc's `title`, filtering `articles` to those docs before the join."""
    return with_titles(poles, semi_join_ids(articles, poles, "doc_id")).select(
        *poles.columns, "title"
    )


def pole_vectors(poles: DataFrame, factors: DataFrame) -> DataFrame:
    """Return (`topic`, `side`, `vec`) for each pole doc present in `factors`."""
    return factors.join(poles, "doc_id").select("topic", "side", "vec")


def build_questionnaire(titled_poles: DataFrame) -> DataFrame:
    """Build one question per topic from `with_pole_titles` output, with each side's ids and titles in rank order."""
    questions = titled_poles.groupBy("topic").agg(
        *(_collect_pole_entries(side, "doc_id", "title") for side in (TOP, BOTTOM))
    )
    return questions.select(
        "topic",
        col("top.doc_id").alias("top_ids"),
        col("top.title").alias("top_titles"),
        col("bottom.doc_id").alias("bottom_ids"),
        col("bottom.title").alias("bottom_titles"),
    )


def format_questions(titled_poles: DataFrame) -> DataFrame:
    """Format `with_pole_titles` output as human-readable questions with weights, returning (`topic`, `text`)."""
    display_name = coalesce("title", format_string("[doc %d]", "doc_id"))
    lines = titled_poles.withColumn(
        "line", format_string("    %+.6f  %s", "weight", display_name)
    )
    questions = lines.groupBy("topic").agg(
        *(_collect_pole_entries(side, "line") for side in (TOP, BOTTOM))
    )
    blocks = (array_join(f"{side}.line", "\n") for side in (TOP, BOTTOM))
    text = format_string("Question %d\n  Top:\n%s\n  Bottom:\n%s\n", "topic", *blocks)
    return questions.select("topic", text.alias("text"))


def _collect_pole_entries(side: str, *fields: str) -> Column:
    return sort_array(
        collect_list(when(col("side") == side, struct("pole_rank", *fields)))
    ).alias(side)


def build_exclusion_list(titled_poles: DataFrame) -> DataFrame:
    """Return the distinct docs in `with_pole_titles` output, to avoid recommending docs a newcomer was just shown."""
    return titled_poles.groupBy("doc_id", "title").agg(
        count_distinct("topic").cast("int").alias("n_questions"),
        F.min("topic").alias("first_topic"),
    )


def topic_keywords(
    tfidf: TfIdf, factors: DataFrame, width: int = defaults.POLE_WIDTH
) -> DataFrame:
    """Return the terms most associated with each pole as (`topic`, `side`, `term_rank`, `term_id`, `score`)."""
    dims = get_vector_size(factors)
    projected = weighted_sums(
        tfidf.scores, factors, on="doc_id", by="term_id", weight="score", dims=dims
    )
    terms = round_factors(fill_missing_vectors(tfidf.terms, projected, "term_id", dims))
    return topic_poles(terms, width, key="term_id").withColumnsRenamed(
        {"pole_rank": "term_rank", "weight": "score"}
    )
