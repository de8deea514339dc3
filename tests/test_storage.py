"""Tests for scratch tables, output directories and the versioned store."""

import os
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, raise_error

from tests.support import collect_sorted_rows
from thawline.session import run_concurrently
from thawline.sources.artifacts import ArtifactStore
from thawline.sources.scratch import (
    LoopState,
    LoopTable,
    frees_unread_tables,
    materialize_with_partitioning,
    materialize,
    get_scratch_root,
    temporary_tables,
)
from thawline.sources.store import KeyedStore, Versions
from thawline.sources.tables import Inputs

KEY_VALUE_SCHEMA = "key long, value string"


def get_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        path.is_relative_to(checkpoint_dir)
        for path in get_input_files(materialize(spark.range(3)))
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_loop_state_deletes_only_superseded_tables(spark):
    state = LoopState(spark, depth=2)
    written_files = [
        get_input_files(state.replace(spark.range(size, numPartitions=1)))
        for size in (1, 2, 3)
    ]
    assert [path.exists() for [path] in written_files] == [False, True, True]


def test_temporary_tables_deletes_only_in_scope_tables_across_threads(spark):
    outer_files = get_input_files(materialize(spark.range(1, numPartitions=1)))
    with temporary_tables():
        [inner_files] = run_concurrently(
            spark, lambda: get_input_files(materialize(spark.range(2, numPartitions=1)))
        )
    assert [path.exists() for path in outer_files + inner_files] == [True, False]


def test_artifacts_round_trip_and_are_never_overwritten(spark, table, tmp_path):
    artifacts = ArtifactStore(spark, tmp_path)
    rows = [(1, 'a "quoted"\n東京\\'), (2**62, None)]
    assert (
        collect_sorted_rows(artifacts.write("plain", table(KEY_VALUE_SCHEMA, rows)))
        == rows
    )
    assert (
        collect_sorted_rows(
            artifacts.write_json("lines", table(KEY_VALUE_SCHEMA, rows))
        )
        == rows
    )
    artifacts.write_record("info", {"rows": 2, "mean": None})
    with pytest.raises(AnalysisException):
        artifacts.write("plain", table(KEY_VALUE_SCHEMA, []))
    with pytest.raises(FileExistsError):
        artifacts.write_record("info", {})
    assert collect_sorted_rows(
        artifacts.read("plain", KEY_VALUE_SCHEMA)
    ) == rows and artifacts.read_record("info") == {"rows": 2, "mean": None}


def test_upserts_replace_all_rows_for_a_key_before_and_after_compaction(
    spark, table, tmp_path
):
    store = KeyedStore(spark, tmp_path, {"lists": ["key"]}, max_layers=3)
    expected = {key: [f"first {key}"] for key in range(2_000)}
    store.commit(
        replace={
            "lists": table(
                KEY_VALUE_SCHEMA, [(key, values[0]) for key, values in expected.items()]
            )
        }
    )
    for updates in (
        {1: ["a", "b"], 2: ["c"]},
        {1: ["d"], -1: ["e"]},
        {},
        {2: ["f", "f"]},
    ):
        rows = [(key, value) for key, values in updates.items() for value in values]
        store.commit(upsert={"lists": table(KEY_VALUE_SCHEMA, rows).coalesce(1)})
        expected |= updates
        assert collect_sorted_rows(store.read("lists")) == sorted(
            (key, value) for key in expected for value in expected[key]
        )
    layers = {path.parent for path in get_input_files(store.read("lists"))}
    assert len(layers) <= 3 and tmp_path / "v000001/lists" in layers


def test_read_rejects_partial_aggregate_layers(spark, tmp_path):
    table_metadata = {"schema": "key long, n long", "layers": [], "totals": True}
    Versions.finish(
        Versions(spark, tmp_path).begin(), {"tables": {"counts": table_metadata}}
    )
    with pytest.raises(ValueError, match="totals"):
        KeyedStore(spark, tmp_path, {"counts": ["key"]}).read("counts")


def test_failed_commit_leaves_all_tables_unchanged(spark, table, tmp_path):
    store = KeyedStore(spark, tmp_path, {"one": ["key"], "other": ["key"]})
    old_df = table(KEY_VALUE_SCHEMA, [(1, "old")])
    new_df = table(KEY_VALUE_SCHEMA, [(1, "new")])
    store.commit(replace={"one": old_df, "other": old_df})
    failing_df = spark.range(1).select(
        col("id").alias("key"), raise_error("stopped").cast("string").alias("value")
    )
    with pytest.raises(Exception, match="stopped"):
        store.commit(upsert={"one": new_df, "other": failing_df})
    assert (
        collect_sorted_rows(store.read("one"))
        == collect_sorted_rows(store.read("other"))
        == [(1, "old")]
    )
    store.commit(upsert={"one": new_df})
    assert collect_sorted_rows(store.read("one")) + collect_sorted_rows(
        store.read("other")
    ) == [(1, "new"), (1, "old")]


def test_operator_keeps_only_tables_referenced_by_its_result(spark):
    materialized_dfs = []

    @frees_unread_tables
    def operator():
        materialized_dfs.append(materialize(spark.range(3, numPartitions=1)))
        materialized_dfs.append(materialize(materialized_dfs[0].filter("id > 0")))
        return materialized_dfs[1].groupBy().count()

    with temporary_tables():
        assert collect_sorted_rows(operator()) == [(2,)]
        assert [get_input_files(df)[0].exists() for df in materialized_dfs] == [
            False,
            True,
        ]
    assert not get_input_files(materialized_dfs[1])[0].exists()


def test_store_deletes_only_its_own_superseded_layers(spark, table, tmp_path):
    KeyedStore(spark, tmp_path, {"one": ["key"]}).commit(
        replace={"one": table(KEY_VALUE_SCHEMA, [(0, "earlier run")])}
    )
    store = KeyedStore(spark, tmp_path, {"one": ["key"]}, keep_versions=2)
    for key in 1, 2, 3:
        store.commit(replace={"one": table(KEY_VALUE_SCHEMA, [(key, "new")])})
    assert [path.parent.name for path in sorted(tmp_path.glob("*/one"))] == [
        "v000001",
        "v000003",
        "v000004",
    ]
    assert collect_sorted_rows(store.read("one")) == [(3, "new")]


def test_fingerprint_changes_when_table_is_rewritten_with_same_size(spark, tmp_path):
    (tmp_path / "bot_names.parquet").mkdir()
    part_file = tmp_path / "bot_names.parquet/part-0"
    fingerprints = []
    for content, mtime in ("one", 1_000), ("one", 1_000), ("two", 2_000):
        part_file.write_text(content)
        os.utime(part_file, (mtime, mtime))
        fingerprints.append(Inputs(spark, tmp_path).fingerprint("bot_names"))
    assert fingerprints[0] == fingerprints[1] != fingerprints[2]


def test_loop_table_reuses_plan_across_iterations_and_cleans_up(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_files = set(checkpoint_dir.rglob("part-*"))
    snapshots = []
    with temporary_tables():
        numbers = LoopTable(materialize_with_partitioning(spark.range(1, 3)))
        doubled_df = numbers.frame.selectExpr("2 * id AS id")
        for _ in range(3):
            numbers.replace(
                doubled_df,
                lambda: snapshots.append(collect_sorted_rows(numbers.frame, "id")),
            )
        assert snapshots == [
            [(1,), (2,)],
            [(2,), (4,)],
            [(4,), (8,)],
        ] and collect_sorted_rows(numbers.frame, "id") == [(8,), (16,)]
    assert set(checkpoint_dir.rglob("part-*")) == initial_files
