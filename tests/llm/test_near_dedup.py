"""Test the Chosen Path similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, zeroifnull

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCS_SCHEMA,
    generate_text,
    run_duckdb_query,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, data_dir, collect_sorted_rows
from thawline.llm import near_dedup, queries, queries_sql, shingles
from thawline.llm.chosen_path import ChosenPathForest
from thawline.llm.components import label_connected_components
from thawline.llm.near_dedup import drop_near_duplicates, near_duplicates
from thawline.llm.prefix_filter import group_by_rare_shingles
from thawline.llm.tiles import assign_tiles
from thawline.operators.components import connected_components


def shingles_of(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_dedup(texts):
    shingle_sets, component_ids = [*map(shingles_of, texts)], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if (
            overlap
            and 100 * overlap
            >= 85 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
            and component_ids[a] != component_ids[b]
        ):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [low if label == high else label for label in component_ids]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(component_ids)
    ]


def make_numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


@pytest.fixture(scope="module")
def texts():
    """Return a near-duplicate cluster with outliers, a shared passage, a transitive chain, borderline pairs and edge cases."""
    rng = random.Random(0)
    base_words = generate_text("crowd", 150).split()

    def make_variant(n_edits):
        replacements = dict.fromkeys(
            rng.sample(range(len(base_words)), n_edits), str(rng.random())
        )
        return " ".join(
            replacements.get(index, word) for index, word in enumerate(base_words)
        )

    texts = [make_variant(rng.choice([0, 1, 1, 1, 2, 2, 3, 4])) for _ in range(200)]
    texts += [
        f"{generate_text('passage', 60)} {generate_text(seed, 45)}"
        for seed in range(100)
    ]
    texts += [
        make_numbered_words("chain", start, start + 104) for start in range(0, 200, 7)
    ]
    for pair in range(40):
        texts += [
            make_numbered_words(f"p{pair}x", 0, 104),
            make_numbered_words(f"p{pair}x", 0, 88 + pair % 2),
        ]
    texts += [
        None,
        "",
        " \n",
        "one",
        "ONE\t",
        "one two",
        "one  Two",
        "É",
        "é",
        "a b",
        "a b",
        "x " * 9,
        "x " * 5,
    ]
    texts += [
        generate_text("long", 30_000),
        generate_text("long", 29_000),
        generate_text("long", 20_000),
    ]
    rng.shuffle(texts)
    return texts


def test_components_match_brute_force(table, texts):
    docs = with_conflicting_columns(table(DOCS_SCHEMA, enumerate(texts)))
    assert_rows_equal(
        near_duplicates(docs, ChosenPathForest(0.85)), brute_force_dedup(texts)
    )


def test_components_match_brute_force_when_nodes_and_groups_exceed_task_size(
    table, texts
):
    forest = ChosenPathForest(0.85, leaf_size=4, task_size=90)
    assert_rows_equal(
        near_duplicates(
            table(DOCS_SCHEMA, enumerate(texts)), forest, block_weight=6_000
        ),
        brute_force_dedup(texts),
    )


def test_comparison_count_is_linear_for_templated_pages(table, monkeypatch):
    # Any two pages have a Jaccard similarity of 0.75. Every tenth has one variant at exactly 0.85 and one just below.
    template = make_numbered_words("t", 0, 124)
    texts = []
    component_ids = []
    for page in range(1_500):
        page_text = f"{template} {make_numbered_words(f'p{page}x', 0, 20)}"
        variants = [
            f"{make_numbered_words('t', 21, 124)} {make_numbered_words(f'p{page}x', 0, 20)}",
            f"{page_text} {make_numbered_words(f'q{page}x', 0, 25)}",
        ]
        component_ids += [len(texts)] + [len(texts), len(texts) + 2] * (page % 10 == 0)
        texts += [page_text] + variants * (page % 10 == 0)
    comparison_counts = []
    original_map_tiles = near_dedup.map_tiles

    def spy_map_tiles(tiled_df, *args):
        pair_counts_df = tiled_df.groupBy("tile").agg(
            (count_if("left") * count_if("right")).alias("n")
        )
        comparison_counts.append(pair_counts_df.agg(zeroifnull(F.sum("n"))).first()[0])
        return original_map_tiles(tiled_df, *args)

    monkeypatch.setattr(near_dedup, "map_tiles", spy_map_tiles)
    result_df = near_duplicates(
        table(DOCS_SCHEMA, enumerate(texts)),
        ChosenPathForest(0.85),
        block_weight=20_000,
    )
    assert collect_sorted_rows(result_df, "doc_id", "component_id") == list(
        enumerate(component_ids)
    )
    assert comparison_counts[1] < 2 * len(texts)


def test_empty_input_returns_no_rows(table):
    assert collect_sorted_rows(near_duplicates(table(DOCS_SCHEMA, []))) == []


def test_deduplication_preserves_null_ids_duplicate_ids_and_all_columns(table):
    text = generate_text(1, 100)
    rows = [
        (2, text),
        (2, text),
        (3, text + " more"),
        (None, text),
        (4, None),
        (5, None),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(table(DOCS_SCHEMA, rows))
    )
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (None,),
        (2,),
        (2,),
        (4,),
        (5,),
    ]


def test_heavily_duplicated_row_does_not_cause_join_explosion(table):
    text = generate_text(1, 30)
    docs = table(
        DOCS_SCHEMA,
        [
            *[(2, text)] * 20_000,
            (3, text + " more"),
            (4, text),
            (5, generate_text(2, 30)),
        ],
    )
    counts_df = near_duplicates(docs).groupBy("doc_id", "component_id").count()
    assert collect_sorted_rows(counts_df) == [
        (2, 2, 20_000),
        (3, 2, 1),
        (4, 2, 1),
        (5, 5, 1),
    ]


def test_query_matches_sql(spark):
    input_dir = data_dir("sf0.001")
    expected = run_duckdb_query(
        input_dir, "documents", queries_sql.NEAR_DUPLICATE_GROUPS
    )
    assert not all(is_kept for *_, is_kept in expected)
    assert_rows_equal(queries.near_duplicate_groups(spark, input_dir), expected)


def test_minhash_estimates_jaccard_similarity_regardless_of_set_size():
    multipliers = (
        np.random.default_rng(0).integers(2**32, size=2_000, dtype=np.uint32) | 1
    )
    for size in 50, 5_000:
        shingle_sets = [
            shingles.hash_shingles(make_numbered_words("w", 0, n).encode(), 1)
            for n in (size, size * 4 // 5)
        ]
        signature_a, signature_b = (
            shingles.compute_minhash_tokens(shingle_set, multipliers)
            for shingle_set in shingle_sets
        )
        assert (signature_a == signature_b).mean() == pytest.approx(0.8, abs=0.03)


def test_prefix_filter_groups_every_similar_pair_with_at_least_one_active_member(table):
    rng = random.Random(0)
    shingle_sets = [
        {
            *rng.sample(range(20), rng.randint(16, 20)),
            *rng.sample(range(20, 900), n % 7),
        }
        for n in range(300)
    ]
    entries = [
        (n, 0, len(shingle_set), shingle)
        for n, shingle_set in enumerate(shingle_sets)
        for shingle in shingle_set
    ]
    members_df = group_by_rare_shingles(
        table("id long, variant long, size int, shingle long", entries), 0.8
    )
    rows = collect_sorted_rows(members_df, "group", "id", "passive")
    candidate_pairs = {
        (a[1], b[1])
        for a, b in combinations(rows, 2)
        if a[0] == b[0] and not (a[2] and b[2])
    }
    similar_pairs = {
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if 5 * len(x & y) >= 4 * len(x | y)
    }
    assert (
        1_000 < len(similar_pairs)
        and similar_pairs <= candidate_pairs
        and len(candidate_pairs) < 300 * 299 / 4
    )


def test_higher_recall_or_lower_threshold_requires_more_trees():
    assert (
        ChosenPathForest(0.85, recall=0.9).n_trees
        < ChosenPathForest(0.85).n_trees
        < ChosenPathForest(0.8).n_trees
    )
    with pytest.raises(ValueError):
        ChosenPathForest(0.85, recall=1)


def test_tiles_cover_cross_label_pairs_once_and_skip_pairs_within_largest_class(table):
    labels = [0] * 60 + [1, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11]
    members = [(7, member_id, label, 1) for member_id, label in enumerate(labels)] + [
        (8, 1, 0, 1),
        (8, 2, 0, 1),
    ]
    tiled_df = assign_tiles(
        table("group long, id long, label long, weight long", members), block_weight=5
    )
    rows = collect_sorted_rows(tiled_df, "tile", "id", "left", "right")
    candidate_pairs = [
        (a[1], b[1])
        for a, b in combinations(rows, 2)
        if a[0] == b[0] and ((a[2] and b[3]) or (a[3] and b[2]))
    ]
    assert sorted(candidate_pairs) == [
        (a, b) for a, b in combinations(range(len(labels)), 2) if labels[b]
    ]


def test_connected_components_of_shuffled_path_and_star_graphs(table):
    path = np.random.default_rng(0).permutation(100)
    edges = [
        *zip(path.tolist(), path[1:].tolist()),
        *((199, leaf) for leaf in range(100, 199)),
        (7, 7),
    ]
    expected = [0] * 100 + [100] * 100
    assert label_connected_components(200, *np.array(edges).T).tolist() == expected
    result_df = connected_components(table("a long, b long", [*edges, (None, 3)]))
    assert collect_sorted_rows(result_df) == [
        (node, root) for node, root in enumerate(expected) if node != root
    ]
