"""Tests for cleaning rules, keep lists and activity thresholds."""

import numpy as np
import pytest

from tests.support import collect_sorted_rows
from thawline.operators import cleaning, thresholds
from thawline.operators.thresholds import ActivityThresholds
from thawline.plans import matrices, profiling
from thawline.queries.catalogue import discover_queries
from thawline.sources import files
from thawline.sources.artifacts import ArtifactStore
from thawline.sources.scratch import get_scratch_root

DENSE_2X2_CELLS = [(1, 1, 1), (1, 2, 1), (2, 1, 1), (2, 2, 1)]


def test_classifies_list_like_and_dated_titles(table):
    list_titles = [
        "List of rivers",
        "LISTS OF x",
        "Specialist of bees",
        "Rosters of y",
        "Index of z",
    ]
    list_titles += ["A discography", "Line-ups"]
    dated_titles = [
        "3D printing",
        ' "1999 fair"',
        "Why?2",
        "Deaths May 7",
        "Sep\t11",
        "Fair at the 2014 Games",
        "Vote, 1996",
    ]
    regular_titles = ["List_of_rivers", "Timeline of glass", "Lİst of x", None]
    regular_titles += ["Apollo 11", "Sept 11", "may 7", "Born in 987", "٣D"]
    expected = {
        **dict.fromkeys(regular_titles, (False, False)),
        **dict.fromkeys(list_titles, (True, False)),
    }
    expected |= {
        **dict.fromkeys(dated_titles, (False, True)),
        "2001 line-up": (True, True),
    }
    articles_df = table(
        "articles", [(doc_id, 0, title) for doc_id, title in enumerate(expected)]
    )
    flags = collect_sorted_rows(
        cleaning.classify_titles(articles_df), "doc_id", "list_like", "dated"
    )
    assert dict(zip(expected, (row[1:] for row in flags))) == expected


def test_drop_bots_requires_exact_name_match(table):
    names = ["Tidy Bot", "tidy bot", "Tidy", " Tidy Bot", None]
    log_df = table("log", [(user_id, 1, name) for user_id, name in enumerate(names)])
    filtered_df = cleaning.drop_bots(
        log_df, table("bot_names", [("\tTidy Bot \r",)] * 2)
    )
    assert collect_sorted_rows(filtered_df, "user_id") == [(1,), (2,), (3,), (4,)]


def test_profile_and_keep_lists_with_concept_map_and_title_rules_disabled(
    spark, table, tmp_path
):
    log_df = table(
        "log",
        [
            (0, 1, "x"),
            (5, 1, "A"),
            (5, 1, "A"),
            (6, 2, "B"),
            (7, 3, "C"),
            (8, 4, "D"),
            (None, 1, None),
        ],
    )
    articles_df = table(
        "articles",
        [(1, 0, "List of kilns"), (2, 0, "Stub"), (3, 0, "No words"), (4, 1, "Talk")],
    )
    concept_terms_df = table(
        "concept_terms", [(11, 1, 60), (12, 1, 40), (22, 1, 99), (33, 1, 500)]
    )
    concept_docs_df = table(
        "concept_docs", [(11, 1), (11, 3), (12, 1), (22, 2), (33, None)]
    )
    rules = cleaning.PageRules(drop_lists=False, drop_dated=False)
    profile_df = profiling.profile_activity(
        log_df,
        articles_df,
        table("bot_names", []),
        concept_terms_df,
        tmp_path / "counts",
        concept_docs=concept_docs_df,
        rules=rules,
    )
    assert collect_sorted_rows(
        profiling.read_profile(spark, tmp_path / "counts")
    ) == collect_sorted_rows(profile_df)
    summary = ArtifactStore(spark, tmp_path / "counts").read_record("summary")
    assert (
        summary["mean_doc_lengths"],
        summary["mean_user_edits"],
        summary["list_like_titles"],
    ) == (99.5, 1.25, 1)

    keep_lists = profiling.make_keep_lists(
        spark, tmp_path / "counts", tmp_path / "lists"
    )
    assert (
        collect_sorted_rows(keep_lists.users),
        collect_sorted_rows(keep_lists.docs),
    ) == ([(0,), (5,), (6,), (7,)], [(1,)])
    assert ArtifactStore(spark, tmp_path / "lists").read_record("summary") == {
        "min_words": 100,
        "n_users": 4,
        "n_docs": 1,
        "mean_doc_edits": 3,
        "mean_doc_editors": 2,
    }


def test_k_core_filter_handles_cascading_removals(table):
    chain_cells = [(3, 2, 1), (3, 3, 1), (4, 3, 1), (4, 4, 1), (5, 1, 1)]
    assert (
        collect_sorted_rows(
            thresholds.filter_k_core(
                table("cells", DENSE_2X2_CELLS + chain_cells), ActivityThresholds(2, 2)
            )
        )
        == DENSE_2X2_CELLS
    )


def test_multiple_k_cores_match_brute_force(table):
    counts = np.random.default_rng(3).geometric(0.75, (30, 25)) - 1
    configs = [
        ActivityThresholds(5, 6),
        ActivityThresholds(4, 4, True, True),
        ActivityThresholds(0, 8),
        ActivityThresholds(4, 6, True),
        ActivityThresholds(99, 1),
    ]
    expected = []
    for config_index, config in enumerate(configs):
        core, previous = counts, None
        while not np.array_equal(core, previous):
            user_mask = (core > 0 if config.user_distinct else core).sum(
                axis=1
            ) >= config.user_min
            doc_mask = (core > 0 if config.doc_distinct else core).sum(
                axis=0
            ) >= config.doc_min
            core, previous = core * np.outer(user_mask, doc_mask), core
        for kind, rows in ("user", core), ("doc", core.T):
            expected += [
                (config_index, kind, key, row.sum(), (row > 0).sum())
                for key, row in enumerate(rows)
                if row.any()
            ]
    cells_df = table(
        "cells", [(*pair, edits) for pair, edits in np.ndenumerate(counts) if edits]
    )
    assert {row[0] for row in expected} == {0, 1, 2, 3}
    assert collect_sorted_rows(thresholds.core_members(cells_df, configs)) == sorted(
        expected
    )


def test_max_activity_limit_counts_distinct_docs_and_is_inclusive(table):
    cells = [(1, 1, 500), (1, 2, 1), (2, 1, 1), (2, 2, 1), (2, 3, 1)]
    assert (
        collect_sorted_rows(
            thresholds.filter_max_activity(table("cells", cells), "user_id", 2)
        )
        == cells[:2]
    )


@pytest.mark.parametrize(
    ("n_docs", "kept"), [(5, []), (10, [(9, 9)]), (30, [(27, 27), (28, 28), (29, 29)])]
)
def test_percentile_cutoff_uses_rank_when_edit_counts_tie(table, n_docs, kept):
    doc_edits_df = table(
        "doc_id long, edits long", [(doc_id, 4) for doc_id in range(n_docs)]
    )
    assert collect_sorted_rows(thresholds.get_top_percentile_docs(doc_edits_df)) == kept


def test_anonymous_edits_count_toward_doc_threshold_but_are_excluded_from_matrix(
    spark, table, tmp_path
):
    pairs = [
        (1, 1),
        (1, 2),
        (2, 1),
        (2, 3),
        (0, 2),
        (0, 3),
        *((9, doc_id) for doc_id in (1, 2, 3)),
    ]
    log_df = table("log", [(*pair, None) for pair in pairs])
    matrix = matrices.build_edit_matrix(
        log_df,
        tmp_path,
        minimums=ActivityThresholds(2, 2),
        max_user_docs=2,
        test_fraction=0.5,
    )
    assert collect_sorted_rows(matrix.cells(), "user_id", "doc_id") == pairs[:4]
    assert collect_sorted_rows(matrix.doc_index) == [(1, 0), (2, 1), (3, 2)]
    store = ArtifactStore(spark, tmp_path)
    assert collect_sorted_rows(
        store.read("test_users", "user_id long")
    ) * 2 == collect_sorted_rows(matrix.test, "user_id")
    assert (
        store.read_record("info").items()
        >= {"n_rows": 2, "n_cols": 3, "test_fraction": 0.5, "doc_min": 2}.items()
    )


def test_funnel_writes_retained_edits_and_removes_scratch_tables(
    spark, table, tmp_path
):
    log_df = table(
        "log",
        [
            (1, 1, "A"),
            (1, 1, "A"),
            (0, 1, "x"),
            (None, 1, "Tidy Bot"),
            (2, 9, "Tidy Bot"),
            (3, 9, "C"),
        ],
    )
    lookup_dfs = (
        table("articles", [(1, 0, None)]),
        table("bot_names", [("Tidy Bot",)]),
        *[table("id_lists", [])] * 2,
    )
    tables_before = files.list_directory(spark, get_scratch_root(spark))
    funnel_df = profiling.cleaning_funnel(log_df, *lookup_dfs, tmp_path)
    expected = [
        ("anonymous", 1),
        ("bot", 1),
        ("hidden_user", 1),
        ("kept", 2),
        ("not_article", 1),
    ]
    assert collect_sorted_rows(funnel_df, "outcome", "edits") == expected
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "kept_edits"))) == [
        (1, 1),
        (1, 1),
    ]
    assert files.list_directory(spark, get_scratch_root(spark)) == tables_before


def test_one_pass_matrix_filters_by_percentile_without_lookup_tables(table, tmp_path):
    log_df = table("log", [(1, 1, None), (1, 2, None), (2, 2, None), (0, 2, None)])
    matrix = matrices.build_edit_matrix_one_pass(
        log_df, tmp_path, minimums=ActivityThresholds(user_min=0), doc_percentile=0.5
    )
    assert collect_sorted_rows(matrix.cells()) == [
        (1, 2, 1, "train"),
        (2, 2, 1, "train"),
    ]


@pytest.mark.parametrize("fraction", [-0.1, 1, float("nan")])
def test_rejects_invalid_test_fraction_before_writing(table, tmp_path, fraction):
    with pytest.raises(ValueError):
        matrices.build_edit_matrix(table("log", []), tmp_path, test_fraction=fraction)
    assert not any(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("rules", "kept"),
    [
        (cleaning.PageRules(), [1, 5]),
        (cleaning.PageRules(drop_lists=False), [1, 2, 5]),
        (cleaning.PageRules(drop_dated=False), [1, 3, 5]),
        (cleaning.PageRules(catalogue="listed"), [1, 4, 5]),
        (cleaning.PageRules(catalogue="off"), [1, 4, 5, 6]),
    ],
)
def test_page_rules_are_independently_configurable(table, rules, kept):
    pages = [
        (1, 0, "Kiln"),
        (2, 0, "List of kilns"),
        (3, 0, "1999 in pottery"),
        (4, 1, "Talk"),
        (5, 0, None),
    ]
    log_df = table("log", [(7, doc_id, "Ada") for doc_id in range(1, 7)])
    assert collect_sorted_rows(
        cleaning.clean_edits(log_df, articles=table("articles", pages), rules=rules),
        "doc_id",
    ) == [*zip(kept)]


def test_one_pass_matrix_applies_page_rules(table, tmp_path):
    log_df = table("log", [(7, 1, "Ada"), (7, 2, "Ada")])
    articles_df = table("articles", [(1, 4, "List of kilns")])
    options = {
        "rules": cleaning.PageRules("listed", drop_lists=False),
        "minimums": ActivityThresholds(0, 0),
    }
    matrix = matrices.build_edit_matrix_one_pass(
        log_df, tmp_path, articles=articles_df, **options
    )
    assert collect_sorted_rows(matrix.train) == [(7, 1, 1)]


def test_bot_list_handles_blank_lines_and_special_characters(spark, table, tmp_path):
    (tmp_path / "bots.txt").write_bytes(b' "Tidy", Bot\\\t\r\n\n')
    log_df = table(
        "log",
        [
            (1, 10, '"Tidy", Bot\\'),
            (1, 11, "Ada"),
            (2, 12, ""),
            (0, 13, None),
            (None, 14, "Bo"),
        ],
    )
    accounts_df = profiling.apply_bot_list(
        str(tmp_path / "bots.txt"), log_df, tmp_path / "out"
    )
    assert collect_sorted_rows(accounts_df) == [
        (0, 0, 1, "kept"),
        (1, 1, 1, "partial"),
        (2, 1, 0, "removed"),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out/kept_edits"))
    ) == [(0, 13), (1, 11)]


@pytest.mark.parametrize(
    "query", ["row_gram", "approx_activity", "stream_monthly_popularity"]
)
def test_monthly_queries_reject_null_timestamps(spark, table, tmp_path, query):
    table("revisions", [(1, 10, None, 7, "Ada", None)]).write.parquet(
        str(tmp_path / "revisions.parquet")
    )
    with pytest.raises(Exception, match="needs a rev_ts"):
        discover_queries()[query](spark, str(tmp_path)).collect()
