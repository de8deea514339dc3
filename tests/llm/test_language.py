"""Test character models against the Kneser-Ney formula, and language identification by held-out accuracy."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pytest import approx

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCS_SCHEMA,
    LABELLED_DOCS_SCHEMA,
    generate_text,
    run_duckdb_query,
    with_conflicting_columns,
    write_document_rows,
)
from tests.support import assert_rows_equal, data_dir, collect_sorted_rows
from thawline.llm import kneser_ney, queries
from thawline.llm.kneser_ney import CharacterModel, iter_ngrams, symbol_table
from thawline.llm.language import drop_rejected, fit_languages, identify_languages

TRAINED_LANGUAGES = ("east", "north", "south")


def packed(ngrams):
    return np.array(
        [int.from_bytes(ngram.encode("utf-16-be")) for ngram in ngrams], np.uint64
    )


def extract_all_ngrams(text):
    return np.concatenate(list(iter_ngrams(text, symbol_table())))


def reference_probability(counts, ngram):
    if not ngram:
        return 2.0**-16
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    frequencies = Counter(counts.values())
    discount = (frequencies[1] + 1) / (frequencies[1] + 2 * frequencies[2] + 2)
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


@pytest.fixture(scope="module")
def training(table):
    rows = [
        (None, generate_text(n, 3 + n % 90, lang), lang, None)
        for lang in TRAINED_LANGUAGES
        for n in range(150)
    ]
    edge_cases = [
        rows[0],
        (1, None, "north", None),
        (2, "123", "digits", None),
        (3, generate_text(0, 500, "west"), None, None),
    ]
    return with_conflicting_columns(table(LABELLED_DOCS_SCHEMA, rows + edge_cases))


@pytest.fixture(scope="module")
def languages(training):
    return fit_languages(training)


def test_ngrams_normalize_case_and_non_letters_for_any_window_size(monkeypatch):
    expected = packed(["\0\0 é", "\0 éb", " éb ", "éb c", "b c "]).tolist()
    for window_size in 1, 2, 3, 11, 1_000:
        monkeypatch.setattr(kneser_ney, "_WINDOW_CHARS", window_size)
        assert extract_all_ngrams("1. Éb, 42\nC").tolist() == expected


def test_probabilities_match_reference_and_sum_to_one():
    text = generate_text(0, 60)
    padded = f"\0\0 {text} "
    counts = Counter(padded[start : start + 4] for start in range(len(padded) - 3))
    model = CharacterModel.fit(*np.unique(extract_all_ngrams(text), return_counts=True))
    ngrams = [*list(counts)[:30], "tiox", "xion", "zzzz", "zz t"]
    assert 2 ** -model.surprisal(packed(ngrams)) == approx(
        [reference_probability(counts, g) for g in ngrams], rel=1e-5
    )
    for context in packed(["tio\0", "zzt\0", "zzz\0"]):
        assert (
            2 ** -model.surprisal(context + np.arange(2**16, dtype=np.uint64))
        ).sum() == approx(1, rel=1e-5)


def test_identifies_unseen_texts_and_rejects_unknown_language(table, languages):
    cases = [
        (lang, generate_text(f"new {n}", 5 + 3 * n, lang))
        for lang in (*TRAINED_LANGUAGES, "west")
        for n in range(60)
    ]
    # This text starts in a different language, so scoring only a prefix would misclassify it.
    cases.append(
        (
            "south",
            f"{generate_text(0, 300, 'north')} {generate_text(0, 250_000, 'south').upper()}",
        )
    )
    docs = with_conflicting_columns(
        table(DOCS_SCHEMA, enumerate(text for _, text in cases))
    )
    actual = collect_sorted_rows(
        identify_languages(docs, languages), "doc_id", "lang_pred", "score", "rejected"
    )
    assert tuple(languages.models) == TRAINED_LANGUAGES
    for (lang, _), (_, predicted, score, rejected) in zip(cases, actual, strict=True):
        assert (
            predicted in TRAINED_LANGUAGES
            and rejected == (lang == "west")
            and 0 < score <= 1
        )
        assert rejected or (predicted == lang and score > 0.99)
    accepted_df = drop_rejected(docs, languages)
    assert (
        accepted_df.columns[2:] == list(CONFLICTING_COLUMNS)
        and accepted_df.count() == 181
    )


def test_texts_without_letters_are_undetermined(table, languages):
    docs = table(
        DOCS_SCHEMA, [(None, text) for text in (None, "", "12 + 3 😀", "́", "")]
    )
    assert (
        collect_sorted_rows(identify_languages(docs, languages))
        == [(None, "und", 0.0, None, True)] * 5
    )


def test_max_grams_bounds_model_memory_without_changing_results(table, training):
    # Synthetic texts: the large alphabet makes most n-grams rare, and the high code points set the sign bit.
    wide_texts = [
        "".join(map(chr, row))
        for row in np.random.default_rng(0).integers(0x8000, 0x8100, (40, 60))
    ]
    labelled_df = training.select("text", "lang").union(
        table("text string, lang string", [(t, "wide") for t in wide_texts[1:]])
    )
    full_models = fit_languages(labelled_df)
    bounded_models = fit_languages(labelled_df, max_grams=300)
    assert bounded_models.calibration == {
        lang: approx(row) for lang, row in full_models.calibration.items()
    }
    assert bounded_models.models.bits.size == 300

    texts = [
        *(generate_text("new", 40, lang) for lang in TRAINED_LANGUAGES),
        wide_texts[0],
        generate_text(0, 40, "west"),
        generate_text(1, 200_000),
        None,
        "1",
    ]
    docs = with_conflicting_columns(
        table(DOCS_SCHEMA, [*enumerate(texts), (7, "1"), (8, texts[0]), (8, texts[0])])
    )
    expected = collect_sorted_rows(identify_languages(docs, full_models))
    assert [row[:2] for row in expected[:4]] == list(
        enumerate([*TRAINED_LANGUAGES, "wide"])
    )
    assert_rows_equal(
        identify_languages(docs, bounded_models), expected, tolerance=1e-9
    )
    accepted_df = drop_rejected(docs, bounded_models)
    assert accepted_df.columns == docs.columns and collect_sorted_rows(
        accepted_df
    ) == collect_sorted_rows(drop_rejected(docs, full_models))


def test_rare_labels_do_not_reduce_ngram_budget_of_large_language(table):
    text = generate_text(0, 2_000)
    ngrams = np.unique(extract_all_ngrams(text))
    labelled_df = table(
        "text string, lang string",
        [(text, "north"), *(("a", f"stray {n}") for n in range(20))],
    )
    assert len(
        fit_languages(labelled_df, max_grams=len(ngrams) + 40)
        .models["north"]
        .direct[-1]
        .hashes
    ) == len(ngrams)


def test_language_is_undetermined_without_training_labels(table):
    unlabelled_df = table(LABELLED_DOCS_SCHEMA, [(1, "text", None, None)])
    assert collect_sorted_rows(
        identify_languages(unlabelled_df, fit_languages(unlabelled_df))
    ) == [(1, "und", 0.0, None, True)]


def test_query_is_accurate_on_held_out_split(spark):
    input_dir = data_dir("sf0.01")
    labels = dict(
        run_duckdb_query(input_dir, "documents", "SELECT doc_id, lang FROM documents")
    )
    actual = collect_sorted_rows(
        queries.language_report(spark, input_dir),
        "doc_id",
        "held_out",
        "lang_pred",
        "rejected",
    )
    assert [row[:2] for row in actual] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in sorted(labels)
    ]
    assert (
        np.mean(
            [
                lang == labels[doc_id] and not rejected
                for doc_id, held_out, lang, rejected in actual
                if held_out
            ]
        )
        > 0.98
    )


def test_query_matches_reference_models_and_breaks_ties_alphabetically(spark, tmp_path):
    def extract_ngrams(text):
        padded = f"\0\0 {text} "
        return [padded[start : start + 4] for start in range(len(padded) - 3)]

    def compute_cross_entropy(text, lang):
        return np.mean(
            [
                -math.log2(reference_probability(counts[lang], ngram))
                for ngram in extract_ngrams(text)
            ]
        )

    # Two labels have the same text, so their models tie. The held-out rows have a label that must not leak into training.
    train_texts = {lang: generate_text(0, 60, lang) for lang in TRAINED_LANGUAGES} | {
        "southern": generate_text(0, 60, "south")
    }
    counts = {lang: Counter(extract_ngrams(text)) for lang, text in train_texts.items()}
    train_ids, held_out_ids = (
        [
            doc_id
            for doc_id in range(60)
            if (zlib.crc32(b"%d" % doc_id) % 4 == 2) == held_out
        ]
        for held_out in (False, True)
    )
    held_out_rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 2, TRAINED_LANGUAGES[doc_id % 3])} {generate_text(doc_id, 2, TRAINED_LANGUAGES[doc_id % 2])}",
            "leak",
        )
        for doc_id in held_out_ids
    ]
    report_df = queries.language_report(
        spark,
        write_document_rows(
            tmp_path,
            [*zip(train_ids, train_texts.values(), train_texts), *held_out_rows],
        ),
    )
    expected = [
        (
            doc_id,
            *min((compute_cross_entropy(text, lang), lang) for lang in train_texts),
        )
        for doc_id, text, _ in held_out_rows
    ]
    assert {lang for *_, lang in expected} == set(TRAINED_LANGUAGES)
    assert_rows_equal(
        report_df.filter("held_out").select("doc_id", "bits", "lang_pred"),
        expected,
        tolerance=1e-5,
    )
