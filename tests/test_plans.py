"""Tests for the physical plan properties that let jobs scale to large, skewed data."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    spark_partition_id,
)
from tests.support import assert_rows_equal, collect_sorted_rows
from thawline.functions.workers import ArrayAccumulator
from thawline.operators import (
    cleaning,
    matrix,
    metrics,
    recommenders,
    sampling,
    subspace,
    thresholds,
)
from thawline.operators.answers import project_edits
from thawline.operators.blocks import CellBlocks, Side
from thawline.operators.joint import batches, coverage
from thawline.operators.joint.settings import Schedule
from thawline.sources.scratch import materialize
from thawline.sources.tables import Inputs
from thawline.streaming.edits import TopicAnswersStream


@pytest.fixture
def plan_of(capsys):
    """Provide a helper that executes a DataFrame and returns its final adaptive (AQE) plan."""

    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def skewed_cells(spark, spark_settings):
    """Return cells where one doc accounts for a third of the rows, with automatic broadcast joins disabled."""
    spark_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    ids = spark.range(60_000, numPartitions=8)
    return materialize(
        ids.selectExpr(
            "id AS user_id", "IF(id % 3 = 0, 0, id % 5000) AS doc_id", "1L AS edits"
        )
    )


def test_filter_min_activity_uses_skew_join(skewed_cells, plan_of):
    assert "skew=true" in plan_of(
        thresholds.filter_min_activity(skewed_cells, "doc_id", 5)
    )


def test_project_edits_uses_skew_join_with_derived_vectors(skewed_cells, plan_of):
    vectors = skewed_cells.groupBy("doc_id").agg(array(avg("edits")).alias("vec"))
    assert "skew=true" in plan_of(project_edits(skewed_cells, vectors))


def test_holdout_sampling_limits_docs_per_user_before_shuffle(skewed_cells, plan_of):
    before_shuffle = plan_of(sampling.sample_holdout_positives(skewed_cells)).partition(
        "Exchange"
    )[2]
    assert "WindowGroupLimit" in before_shuffle


def test_revisions_are_pruned_filtered_and_partially_aggregated_before_shuffle(
    spark, built_inputs, plan_of
):
    cells = cleaning.interaction_matrix(Inputs(spark, built_inputs)["revisions"])
    before_shuffle = plan_of(cells).partition("Exchange")[2]
    for fragment in (
        "partial_count",
        "Not(EqualTo(user_id,0))",
        "ReadSchema: struct<doc_id:bigint,user_id:bigint>",
    ):
        assert fragment in before_shuffle


def test_later_core_filter_passes_do_not_shuffle_cells(
    spark, spark_settings, plan_of, monkeypatch
):
    # Every node in the cycle has two neighbours. The attached chain is pruned one node per pass.
    cycle = spark.range(40_000).selectExpr(
        "xxhash64(id div 2) AS user_id", "xxhash64((id + 1) div 2 % 20000) AS doc_id"
    )
    chain = spark.sql("VALUES (1L, xxhash64(0L)), (1L, 1L), (2L, 1L)")
    cells = materialize(cycle.union(chain).withColumn("edits", lit(1)))
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "50k"})
    plans = []
    partner_losses = thresholds.partner_losses

    def record_plan(*dfs):
        plans.append(plan_of(partner_losses(*dfs)))
        return partner_losses(*dfs)

    monkeypatch.setattr(thresholds, "partner_losses", record_plan)
    assert (
        thresholds.core_members(cells, [thresholds.ActivityThresholds(2, 2)]).count()
        == 40_000
    )
    assert len(plans) == 3 and all(
        "BroadcastHashJoin" in plan and "hashpartitioning" not in plan for plan in plans
    )


def test_candidate_count_is_proportional_to_sample_size(skewed_cells):
    schedule = Schedule(steps=2, batch_cells=500, batch_pairs=0)
    assert (
        1_000
        < batches.sample_batches(*[skewed_cells] * 3, schedule).candidates.count()
        < 2_400
    )
    by_step = batches.sample_training_cells(skewed_cells, schedule).groupBy("step")
    for _, n_users, n_hot_rows in by_step.agg(
        count_distinct("user_id"), count_if(col("doc_id") == 0)
    ).collect():
        assert n_users == 500 and n_hot_rows == pytest.approx(500 / 3, abs=40)


def test_steps_sample_independently_when_most_cells_are_never_sampled(skewed_cells):
    sampled = batches.sample_training_cells(
        skewed_cells, Schedule(steps=10, batch_cells=500, batch_pairs=0)
    )
    histogram = dict(
        sampled.groupBy("user_id")
        .agg(count("*").alias("times"))
        .groupBy("times")
        .count()
        .collect()
    )
    sample_prob = 500 / 60_000
    assert histogram[1] == pytest.approx(
        60_000 * 10 * sample_prob * (1 - sample_prob) ** 9, abs=90
    )
    assert histogram[2] == pytest.approx(
        60_000 * 45 * sample_prob**2 * (1 - sample_prob) ** 8, abs=45
    )


def test_short_schedule_coverage_matches_sampled_cells(skewed_cells):
    schedule = Schedule(steps=10, batch_cells=500, batch_pairs=50, report_steps=4)
    sampled = (
        batches.sample_training_cells(skewed_cells, schedule)
        .where("source = 'nonzero'")
        .toPandas()
    )
    kinds = {
        "cell": (["user_id", "doc_id"], 60_000),
        "user": (["user_id"], 60_000),
        "doc": (["doc_id"], 5_000),
    }
    expected = [
        (kind, steps, n_total, len(sampled[sampled.step < steps].drop_duplicates(keys)))
        for kind, (keys, n_total) in kinds.items()
        for steps in (1, 4, 8, 10)
    ]
    assert_rows_equal(
        coverage.training_coverage(skewed_cells, schedule).drop("share"), expected
    )
    assert (
        collect_sorted_rows(coverage.training_coverage(skewed_cells.limit(0), schedule))
        == []
    )


def test_keys_are_routed_to_required_blocks_when_both_sides_are_skewed(table):
    pairs = (
        {(0, n) for n in range(90)}
        | {(n, 0) for n in range(70)}
        | {(n % 23, n % 31) for n in range(100)}
    )
    sides = Side.both(table("cells", [(*pair, 1) for pair in pairs]), 2, share_cells=20)
    assert all(side.is_split for side in sides)
    for sender, receiver in sides, sides[::-1]:
        routes = (
            sender.shares().select("key", explode("targets").alias("block")).distinct()
        )
        expected_counts = receiver.blocks.select("block", array_max("slots") + 1)
        assert collect_sorted_rows(
            routes.groupBy("block").count()
        ) == collect_sorted_rows(expected_counts)


def test_array_accumulator_preserves_small_values_when_large_values_cancel(
    spark, table
):
    accumulator = ArrayAccumulator(spark, (2,))

    def accumulate(record_batches):
        for batch in record_batches:
            for value in batch["value"].to_pylist():
                accumulator.add(np.array([value, 0.5]))
            yield batch

    assert accumulator.value().tolist() == [0, 0]
    materialize(
        table("value double", [(1e20,), (0.1,), (-1e20,)])
        .repartition(3)
        .mapInArrow(accumulate, "value double")
    )
    assert accumulator.value().tolist() == [0.1, 1.5]


def test_vectors_are_sent_once_per_block_and_split_hot_keys_sum_correctly(skewed_cells):
    vectors = [
        skewed_cells.selectExpr(key, f"array(double({key}), 1D)").distinct()
        for key in ("user_id", "doc_id")
    ]
    by_user = CellBlocks.of(skewed_cells, 2)
    routed = by_user.deliveries(vectors[1])
    assert (
        routed.where("partner = 0").count() == by_user.blocks.count()
        and routed.count() == routed.distinct().count()
    )

    by_doc = CellBlocks.of(
        skewed_cells.select("doc_id", "user_id", "edits"), 2, share_cells=5_000
    )
    expected_sums = skewed_cells.groupBy("doc_id").agg(
        array(F.sum("user_id"), count("*"))
    )
    assert by_doc.is_split and not by_user.is_split
    assert_rows_equal(by_doc.times(vectors[0], 2), collect_sorted_rows(expected_sums))


def test_subspace_iteration_with_large_basis_does_not_shuffle_cells(
    spark, plan_of, monkeypatch
):
    cells = materialize(
        spark.range(300).selectExpr(
            "string(id % 43) AS row_id", "id % 7 AS col_id", "1 AS value"
        )
    )
    plans = []
    original_replace = subspace.LoopState.replace

    def record_plan(state, df):
        plans.append(plan_of(df))
        return original_replace(state, df)

    monkeypatch.setattr(subspace.LoopState, "replace", record_plan)
    subspace.leading_eigenpairs(
        cells, 1, solver=subspace.SolverConfig(max_broadcast_bytes=0)
    )
    product_plans = plans[-1].split("FlatMapCoGroupsInArrow")[1:]
    assert len(product_plans) == 2 and "row_id" not in plans[-1]
    for product_plan in product_plans:
        above_scan, scan, _ = product_plan.partition("Scan ExistingRDD")
        assert scan and "Exchange" not in above_scan and "Sort" not in above_scan


@pytest.mark.parametrize(
    ("n_left", "n_right"), [(1, 40_000), (40_000, 1), (200, 200), (8, 5_000)]
)
def test_cell_products_are_balanced_across_tasks_with_skew_on_either_side(
    spark, spark_settings, n_left, n_right
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    left = spark.range(n_left).selectExpr("id AS row_id", "7 AS col_id", "2 AS value")
    right = spark.range(n_right).selectExpr("7 AS row_id", "id AS col_id", "3 AS value")
    products = (
        matrix.cell_products(left, right, 2_500)
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert len(products) == len(
        products.drop_duplicates(["row_id", "col_id"])
    ) == 40_000 and set(products.value) == {6}
    assert products.task.value_counts().max() < 1.5 * 2_500


def test_core_filter_prunes_long_chain_in_few_passes(table, monkeypatch):
    # Two chains are attached to a 4-cycle. The first is dangling; the second reconnects to the cycle.
    cycle = [(user, doc, 20) for user in (-1, -2) for doc in (-1, -2)]
    dangling_chain = [
        (edge // 2, (edge - 1) // 2, 10 + edge % 7) for edge in range(200)
    ]
    closed_chain = [(500, -2, 10), (500, 500, 10), (501, 500, 10), (501, -1, 10)]
    passes = []
    partner_losses = thresholds.partner_losses
    monkeypatch.setattr(
        thresholds,
        "partner_losses",
        lambda *dfs: passes.append(1) or partner_losses(*dfs),
    )
    settings = [
        thresholds.ActivityThresholds(20, 20),
        thresholds.ActivityThresholds(2, 2, True, True),
        thresholds.ActivityThresholds(10, 10),
    ]
    members = thresholds.core_members(
        table("cells", cycle + dangling_chain + closed_chain), settings
    )
    core = [("doc", -2, 50, 3), ("doc", -1, 50, 3), ("doc", 500, 20, 2)]
    core += [
        ("user", -2, 40, 2),
        ("user", -1, 40, 2),
        ("user", 500, 20, 2),
        ("user", 501, 20, 2),
    ]
    assert collect_sorted_rows(members.where("setting < 2")) == [
        (setting, *member) for setting in (0, 1) for member in core
    ]
    assert members.where("setting = 2").count() == 207 and len(passes) == 4


def test_stream_join_balances_hot_doc_without_shuffling_vectors(
    spark, skewed_cells, spark_settings, tmp_path
):
    spark_settings({"spark.sql.adaptive.enabled": "false"})
    edits = skewed_cells.withColumn("rev_id", col("user_id"))
    vectors = spark.range(5_000).selectExpr("id AS doc_id", "array(1D) AS vec")
    joined = TopicAnswersStream(spark, tmp_path, vectors, edits).with_vectors(edits)
    partition_sizes = [
        size for _, size in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 4_000
    assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_recommendations_are_not_broadcast_even_with_few_users(
    spark, spark_settings, plan_of
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "200k"})
    cells = materialize(spark.range(1_000).selectExpr("id AS user_id", "id AS doc_id"))
    recall = metrics.recall_of_edits(
        recommenders.recommend_popular(cells, list(range(300))), cells, [300]
    )
    assert "Broadcast" not in plan_of(recall)
    assert collect_sorted_rows(recall, "user_id", "hits") == [
        (user, int(user < 300)) for user in range(1_000)
    ]


def test_matrix_multiply_sums_unskewed_rows_without_shuffling_products(spark, plan_of):
    left = spark.range(600).selectExpr(
        "id div 20 AS row_id", "id % 20 AS col_id", "2 AS value"
    )
    product = matrix.matrix_multiply(left, matrix.transpose(left))
    assert "Generate" in plan_of(product).partition("Exchange")[0]
    assert collect_sorted_rows(product) == [
        (row, column, 80) for row in range(30) for column in range(30)
    ]


@pytest.mark.parametrize("products_per_task", [8, 1_000])
def test_matrix_multiply_handles_nulls_and_duplicates_in_light_and_heavy_rows(
    table, products_per_task
):
    left = table(
        "matrix",
        [
            (None, 1, 2.0),
            (None, 2, 1.0),
            (1, 2, 3.0),
            (1, 2, 1.0),
            (2, 2, None),
            (3, None, 1.0),
        ],
    )
    right = table(
        "matrix",
        [(1, column, 1.0) for column in range(6)]
        + [(2, 0, 5.0), (2, None, 7.0), (None, 0, 1.0)],
    )
    expected = [(None, column, 2.0) for column in range(1, 6)] + [
        (None, 0, 7.0),
        (None, None, 7.0),
    ]
    expected += [(1, 0, 20.0), (1, None, 28.0), (2, 0, None), (2, None, None)]
    assert_rows_equal(matrix.matrix_multiply(left, right, products_per_task), expected)


def test_matrix_multiply_preserves_integers_at_downcast_boundaries(table):
    schema = "row_id long, col_id long, value long"
    right = table(schema, [(1, 2**31, 128), (1, -129, -128)])
    product = matrix.matrix_multiply(table(schema, [(0, 1, 2**40)]), right)
    assert product.dtypes == right.dtypes and collect_sorted_rows(product) == [
        (0, -129, -(2**47)),
        (0, 2**31, 2**47),
    ]


def test_partner_losses_does_not_explode_cells(table, plan_of):
    cells = table("cells", [(1, 1, 3), (1, 2, 4), (2, 2, 5)])
    removed_members = table(
        "setting int, kind string, id long", [(0, "user", 2), (1, "doc", 2)]
    )
    losses = thresholds.partner_losses(cells, removed_members)
    assert "Generate" not in plan_of(losses)
    assert collect_sorted_rows(losses) == [
        (0, "doc", 2, -5, -1),
        (1, "user", 1, -4, -1),
        (1, "user", 2, -5, -1),
    ]
