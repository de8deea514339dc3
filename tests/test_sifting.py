"""Tests for Bloom filter joins that avoid shuffling a large table."""

import pytest

from tests.support import collect_sorted_rows
from thawline.operators import joins
from thawline.sources import store


@pytest.mark.parametrize(
    ("words", "key_type", "most"),
    [(1 << 19, "long", 52), (1, "long", 900), (1, "int", 1_001)],
)
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(
    table, monkeypatch, words, key_type, most
):
    monkeypatch.setattr(joins, "_SIEVE_WORDS", words)
    df = table("key long", zip([None, *range(1, 1_001)]))
    filter_keys = range(1, 1_001, 20)
    splits = joins.split_by_bloom_filter(
        df, table(f"key {key_type}", zip(filter_keys)), ["key"]
    )
    candidates, unmatched = (
        [key for (key,) in collect_sorted_rows(split_df.fillna(0))]
        for split_df in splits
    )
    assert (
        sorted(candidates + unmatched) == list(range(1_001))
        and set(filter_keys) <= set(candidates)
        and len(candidates) <= most
    )


def test_upserts_merge_into_large_base_with_bloom_filter(
    spark, table, spark_settings, tmp_path, monkeypatch, capsys
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(store, "_SIFTED_BYTES", 0)
    keyed_store = store.KeyedStore(spark, tmp_path, {"lists": ["key"]})
    schema = "key long, value string"
    expected = {key: f"first {key}" for key in range(5_000)}
    keyed_store.commit(replace={"lists": table(schema, expected.items())})
    for updates in {1: "a", 2: "b"}, {1: "c", -1: "d"}:
        keyed_store.commit(upsert={"lists": table(schema, updates.items()).coalesce(1)})
        expected |= updates
        keyed_store.read("lists").explain()
        assert "BroadcastHashJoin" in capsys.readouterr().out
        assert collect_sorted_rows(keyed_store.read("lists")) == sorted(
            expected.items()
        )
