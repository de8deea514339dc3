"""Language identification using one character n-gram model per language.

Each text is assigned the language whose model gives the lowest cross-entropy (bits per character). The
prediction is rejected if it exceeds that language's holdout cross-entropy, allowing for noise in short texts.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    create_map,
    explode,
    greatest,
    lit,
    percentile_approx,
    pmod,
    sha2,
    sqrt,
    struct,
    try_divide,
    unhex,
    xxhash64,
    zeroifnull,
)

from thawline.functions.arrow import to_matrix, to_vectors
from thawline.functions.vectors import vector_sum, zeros
from thawline.llm.batches import iter_values
from thawline.llm.documents import text_or_empty
from thawline.llm.kneser_ney import CharacterModel, iter_ngrams, symbol_table
from thawline.llm.stored_models import StoredModels, compute_surprisals
from thawline.operators.joins import join_by_key
from thawline.sources.scratch import frees_unread_tables, materialize

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "lang string, score double, bits double, n_chars long"
_NGRAMS_PER_BLOCK = 1 << 20
_CALIBRATION_FOLDS = 10

# Texts vary in topic and style, so the standard error never drops below that of a text with this many characters.
_STYLE_CHARS = 200
# Minimum threshold, in standard deviations. Applies when a language has too few texts for a reliable quantile.
_MIN_REJECTION_THRESHOLD = 4.0


@dataclass(frozen=True)
class LanguageModels:
    """Fitted models and per-language calibration: (holdout cross-entropy, character count, rejection threshold)."""

    models: dict[str, CharacterModel] | StoredModels
    calibration: dict[str, tuple[float, float, float]]

    def inputFiles(self) -> list[str]:
        """Return the files backing the models. Mirrors the DataFrame method so `frees_unread_tables` retains them."""
        return (
            self.models.weights.inputFiles()
            if isinstance(self.models, StoredModels)
            else []
        )


@frees_unread_tables
def fit_languages(
    docs: DataFrame, *, max_grams: int = 2_000_000, false_rejections: float = 0.001
) -> LanguageModels:
    """Fit language models on all rows with non-null `text` and `lang`, without deduplicating.

    The models include every n-gram in the training texts. Up to `max_grams` n-grams across all languages
    are held in memory, at about 25 bytes each. Larger models are materialized and queried with joins, which
    is slower but gives the same results. Rejection thresholds are calibrated on a 10% holdout set, scored by
    models trained without it, so that its false rejection rate is at most `false_rejections`.
    """
    is_holdout = pmod(xxhash64("text"), _CALIBRATION_FOLDS) == 0
    labelled = docs.select("text", "lang", is_holdout.alias("set_aside")).dropna()
    counts = materialize(_count_ngrams(labelled))

    predictions = _with_prediction(
        labelled.filter("set_aside"),
        _estimate_models(counts, "n_kept", max_grams),
        "lang",
    )
    predictions = materialize(
        predictions.select((col("lang") == col("fit.lang")).alias("right"), "fit.*")
    ).filter("right")
    baselines = predictions.groupBy("lang").agg(
        F.sum(col("bits") * col("n_chars")) / F.sum("n_chars"), F.sum("n_chars")
    )
    calibration = {
        lang: (bits, n, _MIN_REJECTION_THRESHOLD)
        for lang, bits, n in baselines.collect()
    }
    fitted = LanguageModels(_estimate_models(counts, "n", max_grams), calibration)
    z_score = _cost_deviation(struct("lang", "bits", "n_chars"), fitted)
    quantile = percentile_approx(
        z_score, 1 - false_rejections, round(10 / false_rejections)
    )
    thresholds = (
        predictions.groupBy("lang")
        .agg(greatest(quantile, lit(_MIN_REJECTION_THRESHOLD)))
        .collect()
    )
    return replace(
        fitted,
        calibration={
            lang: (*fitted.calibration[lang][:2], threshold)
            for lang, threshold in thresholds
        },
    )


def identify_languages(docs: DataFrame, languages: LanguageModels) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score`, `bits` (per character) and `rejected` for each row of `docs`.

    Predictions depend only on the text. `score` is the predicted language's normalized, temperature-scaled
    likelihood, from 0 to 1. Ties are broken by language name. Rejected texts still report their best match.
    Null texts and texts without letters are rejected as `und` with score 0, as are all texts if no models
    were fitted. A language with no holdout texts never rejects. Texts are never truncated, duplicate rows
    get the same result, and empty input returns no rows.
    """
    predictions = _with_prediction(docs, languages.models, "doc_id")
    rejected = _is_rejected(col("fit"), languages).alias("rejected")
    return predictions.select(
        "doc_id", col("fit.lang").alias("lang_pred"), "fit.score", "fit.bits", rejected
    )


def drop_rejected(docs: DataFrame, languages: LanguageModels) -> DataFrame:
    """Filter out the rows of `docs` that `identify_languages` rejects, preserving all columns."""
    predictions = _with_prediction(
        docs.select("text", struct("*").alias("row")), languages.models, "row"
    )
    return predictions.filter(~_is_rejected(col("fit"), languages)).select("row.*")


def _count_ngrams(labelled: DataFrame) -> DataFrame:
    """Count n-grams per language, over all texts (`n`) and excluding the holdout set (`n_kept`)."""
    symbol_lookup = symbol_table()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_by_group = defaultdict(list)
            for row, group in enumerate(
                zip(batch["lang"].to_pylist(), batch["set_aside"].to_pylist())
            ):
                rows_by_group[group].append(row)
            for (lang, is_holdout), rows in rows_by_group.items():
                for _, _, ngrams in _iter_ngram_blocks(
                    batch["text"].take(rows), symbol_lookup
                ):
                    distinct, n = pc.value_counts(ngrams.view(np.int64)).flatten()
                    columns = (
                        pa.repeat(lang, len(n)),
                        distinct,
                        n,
                        pc.multiply(n, int(not is_holdout)),
                    )
                    yield pa.record_batch(
                        list(columns), names=["lang", "gram", "n", "n_kept"]
                    )

    partial_counts = labelled.mapInArrow(
        count_partition, "lang string, gram long, n long, n_kept long"
    )
    return partial_counts.groupBy("lang", "gram").agg(
        F.sum("n").alias("n"), F.sum("n_kept").alias("n_kept")
    )


def _estimate_models(
    counts: DataFrame, count_col: str, max_grams: int
) -> dict[str, CharacterModel] | StoredModels:
    observed = counts.select("lang", "gram", col(count_col).alias("n")).filter("n > 0")
    if observed.count() > max_grams:
        return StoredModels.fit(observed, max_grams)
    table, models = observed.toArrow(), {}
    for lang in sorted(table["lang"].unique().to_pylist()):
        lang_counts = table.filter(pc.field("lang") == lang)
        models[lang] = CharacterModel.fit(
            lang_counts["gram"].to_numpy().view(np.uint64), lang_counts["n"].to_numpy()
        )
    return models


def _with_prediction(
    docs: DataFrame,
    models: dict[str, CharacterModel] | StoredModels,
    passthrough_col: str,
) -> DataFrame:
    """Return `passthrough_col` and the prediction struct `fit` for each row of `docs`."""
    if not isinstance(models, StoredModels):
        return docs.select(
            passthrough_col, _make_language_predictor(models)("text").alias("fit")
        )
    labels = models.names
    digest = unhex(sha2(text_or_empty(), 256)).alias("digest")

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(costs: pa.Array, n_chars: pa.Array) -> pa.Array:
        return _select_best_language(
            labels, to_matrix(costs, len(labels)).T, n_chars.to_numpy()
        )

    scored = join_by_key(
        docs.select(passthrough_col, digest),
        _score_with_stored_models(docs.select(digest, "text"), models),
        "digest",
        "left",
    )
    return scored.select(
        passthrough_col,
        predict(coalesce("costs", zeros(len(labels))), zeroifnull("n_chars")).alias(
            "fit"
        ),
    )


@frees_unread_tables
def _score_with_stored_models(texts: DataFrame, models: StoredModels) -> DataFrame:
    """Return `costs` (total bits under each model) and `n_chars` per `digest`, skipping texts without letters."""
    symbol_lookup = symbol_table()
    common_ngrams = models.common
    bits = models.bits
    n_models = len(models.names)

    def score_common_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, lengths, ngrams in _iter_ngram_blocks(
                batch["text"], symbol_lookup
            ):
                ngrams, starts = ngrams.view(np.int64), lengths.cumsum() - lengths
                encoded = pc.dictionary_encode(ngrams)
                indices = np.searchsorted(
                    common_ngrams[:-1], encoded.dictionary.to_numpy()
                )[encoded.indices.to_numpy()]
                is_common = common_ngrams[indices] == ngrams
                costs = np.column_stack(
                    [
                        np.add.reduceat(cost[indices] * is_common, starts)
                        for cost in bits.T
                    ]
                )
                rare_indices = np.flatnonzero(~is_common)
                rare_lists = pa.ListArray.from_arrays(
                    np.append(np.searchsorted(rare_indices, starts), len(rare_indices)),
                    ngrams[rare_indices],
                )
                columns = (
                    batch["digest"].take(rows),
                    to_vectors(costs),
                    lengths,
                    rare_lists,
                )
                yield pa.record_batch(
                    list(columns), names=["digest", "bits", "n_chars", "rare"]
                )

    schema = "digest binary, bits array<double>, n_chars long, rare array<long>"
    chunk_scores = materialize(texts.distinct().mapInArrow(score_common_ngrams, schema))
    rare_ngrams = chunk_scores.select("digest", explode("rare").alias("gram"))
    rare_scores = join_by_key(
        rare_ngrams,
        materialize(compute_surprisals(rare_ngrams, models.weights, n_models)),
        "gram",
    )
    partial_scores = chunk_scores.drop("rare").unionByName(
        rare_scores.drop("gram"), allowMissingColumns=True
    )
    aggregations = vector_sum("bits", n_models).alias("costs"), F.sum("n_chars").alias(
        "n_chars"
    )
    return materialize(partial_scores.groupBy("digest").agg(*aggregations))


def _make_language_predictor(models: dict[str, CharacterModel]):
    """Build a UDF that maps a text column to a struct of the predicted `lang`, `score`, `bits` and `n_chars`."""
    symbol_lookup = symbol_table()
    labels = list(models)

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        costs = np.zeros((max(len(models), 1), len(texts)))
        n_chars = np.zeros(len(texts), np.int64)
        for rows, lengths, ngrams in (
            _iter_ngram_blocks(texts, symbol_lookup) if models else ()
        ):
            # Dictionary-encode so each distinct n-gram is looked up only once per language.
            encoded = pc.dictionary_encode(ngrams)
            distinct = encoded.dictionary.to_numpy()
            codes = encoded.indices.to_numpy().astype(np.intp)
            for cost, model in zip(costs, models.values()):
                np.add.at(
                    cost,
                    rows,
                    np.add.reduceat(
                        model.surprisal(distinct)[codes], lengths.cumsum() - lengths
                    ),
                )
            np.add.at(n_chars, rows, lengths)
        return _select_best_language(labels, costs, n_chars)

    return predict


def _select_best_language(
    labels: list[str], costs: np.ndarray, n_chars: np.ndarray
) -> pa.Array:
    """Return a prediction struct for each text, given `costs` of shape (languages, texts)."""
    is_undetermined = n_chars == 0
    bits = costs / np.maximum(n_chars, 1)
    predicted_langs = np.array([*labels, UNDETERMINED], object)[
        np.where(is_undetermined, -1, bits.argmin(axis=0))
    ]
    # Apply temperature scaling to the likelihoods because adjacent characters are not independent.
    score = 1 / np.exp2((bits.min(axis=0) - bits) * np.sqrt(n_chars)).sum(axis=0)
    fields = {
        "lang": pa.array(predicted_langs, pa.string()),
        "score": pa.array(np.where(is_undetermined, 0.0, score)),
        "bits": pa.array(bits.min(axis=0), mask=is_undetermined),
        "n_chars": pa.array(n_chars),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _iter_ngram_blocks(
    texts: pa.Array, symbol_lookup: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield size-bounded blocks of (chunk row indices, chunk lengths, n-grams), skipping texts without letters."""
    rows, chunks, size = [], [], 0
    for row, text in enumerate(iter_values(texts)):
        for ngrams in (
            iter_ngrams(text, symbol_lookup)
            if text and any(map(str.isalpha, text))
            else ()
        ):
            rows.append(row)
            chunks.append(ngrams)
            size += len(ngrams)
            if size >= _NGRAMS_PER_BLOCK:
                yield np.array(rows), np.array([*map(len, chunks)]), np.concatenate(
                    chunks
                )
                rows, chunks, size = [], [], 0
    if rows:
        yield np.array(rows), np.array([*map(len, chunks)]), np.concatenate(chunks)


def _get_calibration(lang: Column, languages: LanguageModels) -> Column:
    map_args = [
        lit(arg)
        for label, stats in languages.calibration.items()
        for arg in (label, [*map(float, stats)])
    ]
    return create_map(*map_args).cast("map<string, array<double>>")[lang]


def _cost_deviation(prediction: Column, languages: LanguageModels) -> Column:
    """Return the cross-entropy z-score, approximating the per-character standard deviation by the holdout mean."""
    baseline = _get_calibration(prediction["lang"], languages)
    std_error = baseline[0] * sqrt(
        1 / greatest(prediction["n_chars"], lit(1)) + 1 / baseline[1] + 1 / _STYLE_CHARS
    )
    return try_divide(prediction["bits"] - baseline[0], std_error)


def _is_rejected(prediction: Column, languages: LanguageModels) -> Column:
    is_outlier = (
        _cost_deviation(prediction, languages)
        > _get_calibration(prediction["lang"], languages)[2]
    )
    return (prediction["n_chars"] == 0) | coalesce(is_outlier, lit(False))
