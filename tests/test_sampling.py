"""Tests for dataset splits, holdouts and training batches."""

from collections import Counter

import pytest
from pyspark.sql.functions import rand

from tests.support import collect_sorted_rows
from thawline.operators import sampling
from thawline.operators.joint.batches import sample_training_cells
from thawline.operators.joint.objective import init_user_factors
from thawline.operators.joint.settings import Schedule

DOC_INDEX_SCHEMA = "doc_id long, doc_idx long"


def test_split_size_is_exact_despite_float_rounding(table):
    split = sampling.split_users(
        table("cells", [(user, doc, 1) for user in range(100) for doc in (1, 2)]), 0.29
    )
    assert Counter(
        split for _, split in set(collect_sorted_rows(split, "user_id", "split"))
    ) == {"test": 29, "train": 71}


def test_holdout_requires_at_least_twice_the_holdout_size_per_user(table):
    cells = table(
        "cells", [(size, doc, 5) for size in (39, 40, 300) for doc in range(size)]
    )
    slots = collect_sorted_rows(
        sampling.sample_holdout_positives(cells), "user_id", "slot"
    )
    assert slots == [(user, slot) for user in (40, 300) for slot in range(1, 21)]


def test_negative_sampling_returns_all_unedited_docs_when_few_remain(table):
    cells = [(1, doc, 1) for doc in range(30) if doc not in (0, 13, 29)] + [(1, 777, 1)]
    cells += [(2, doc, 1) for doc in range(30)]
    negatives = collect_sorted_rows(
        sampling.sample_unedited(
            table("cells", cells), table(DOC_INDEX_SCHEMA, enumerate(range(30)))
        )
    )
    assert [row[:2] for row in negatives] == [(1, 1), (1, 2), (1, 3)] and {
        row[2] for row in negatives
    } == {0, 13, 29}


def test_negatives_are_uniform_in_every_slot(table):
    cells = table(
        "cells", [(user, doc, 1) for user in range(3_000) for doc in (0, 3, 4, 9)]
    )
    negatives = sampling.sample_unedited(
        cells, table(DOC_INDEX_SCHEMA, enumerate(range(10))), 2
    )
    counts = Counter(collect_sorted_rows(negatives, "slot", "doc_id"))
    assert counts == {
        (slot, doc): pytest.approx(500, abs=75)
        for slot in (1, 2)
        for doc in (1, 2, 5, 6, 7, 8)
    }


def test_validation_stride_does_not_reset_between_users(table):
    cells = table("cells", [(user, doc, 1) for user in range(20) for doc in range(7)])

    def collect_masked_cells(fraction):
        return collect_sorted_rows(
            sampling.validation_split(cells, fraction).filter("masked"),
            "user_id",
            "doc_id",
        )

    assert collect_masked_cells(0) == []
    assert collect_masked_cells(0.05) == [(19, 0), (19, 5)]
    assert collect_masked_cells(0.1) == [(18, 0), (18, 5), (19, 3)]


@pytest.mark.parametrize(("share", "stride"), [(-0.1, 5), (1.1, 5), (0.05, 0)])
def test_validation_split_rejects_invalid_settings(table, share, stride):
    with pytest.raises(ValueError):
        sampling.validation_split(table("cells", []), share, stride)


@pytest.mark.parametrize("draw", ["batch", "start", "negatives"])
def test_sampling_depends_on_seed_but_not_row_order(table, draw):
    doc_index = table(DOC_INDEX_SCHEMA, enumerate(range(40)))
    sizes = {"steps": 2, "batch_cells": 50, "batch_pairs": 9}
    samplers = {
        "batch": lambda cells, seed: sample_training_cells(
            cells, Schedule(**sizes, seed=seed)
        ),
        "start": lambda cells, seed: init_user_factors(cells, 3, seed),
        "negatives": lambda cells, seed: sampling.sample_unedited(
            cells, doc_index, 3, seed
        ),
    }
    cells = table(
        "cells",
        [(user, doc, 1 + doc) for user in range(30) for doc in range(user % 3, 40, 3)],
    )
    baseline = collect_sorted_rows(samplers[draw](cells, 1))
    assert baseline == collect_sorted_rows(
        samplers[draw](cells.orderBy(rand(5)).repartition(3), 1)
    )
    assert baseline != collect_sorted_rows(samplers[draw](cells, 2))
