"""Joins between a large, possibly skewed table and a lookup table with one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    greatest,
    isnotnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

_SIEVE_WORDS = 1 << 19


def join_by_key(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table so that adaptive query execution can split a hot key across tasks.

    Spark splits a skewed partition only when both sides come directly from a shuffle. An aggregate
    on the join key is already partitioned by it and would be joined in place, leaving the hot key
    in one task. `greatest(key, key)` has the same value but hides that partitioning. Spark still
    decides from the measured size of `lookup` whether to broadcast it instead.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return rows.join(
        lookup.withColumns({key: greatest(key, key) for key in join_keys}),
        join_keys,
        how,
    )


def join_with_hot_key_broadcast(
    rows: DataFrame, lookup: DataFrame, on: str, frequency: Column, max_hot_keys: int
) -> DataFrame:
    """Inner join to a materialized lookup table, broadcasting hot keys and shuffling only the remaining rows.

    A key is hot if it exceeds 1 / `max_hot_keys` of the total `frequency`, so fewer than `max_hot_keys` are broadcast.
    """
    hot_lookup = lookup.filter(
        frequency > lookup.agg(zeroifnull(F.sum(frequency))).first()[0] / max_hot_keys
    )
    cold_rows = rows.join(broadcast(hot_lookup.select(on)), on, "anti")
    return rows.join(broadcast(hot_lookup), on).unionByName(
        join_by_key(cold_rows, lookup, on)
    )


def split_by_bloom_filter(
    rows: DataFrame, build_side: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches against `build_side`, without shuffling `rows`.

    Each key in `build_side` sets one bit in a broadcast Bloom filter of bounded size, so the false positive
    rate grows with the number of keys.
    """
    if rows.select(*on).dtypes != build_side.select(*on).dtypes:
        # Equal keys of different types hash differently, so treat every row as a possible match.
        return rows, rows.limit(0)
    key_hash = xxhash64(*on)
    word_idx = pmod(shiftright(key_hash, 6), lit(_SIEVE_WORDS))
    bit_idx = pmod(key_hash, lit(64)).cast("int")
    mask = call_function("shiftleft", lit(1).cast("long"), bit_idx)
    bloom_filter = broadcast(
        build_side.groupBy(word_idx.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    is_bit_set = (word_idx == col("_word")) & (getbit("_bits", bit_idx) == 1)
    return rows.join(bloom_filter, is_bit_set, "semi"), rows.join(
        bloom_filter, is_bit_set, "anti"
    )


def semi_join_ids(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` appears in `ids`. Duplicates and nulls in `ids` have no effect."""
    return join_by_key(rows, ids.select(key).distinct(), key, "semi").select(
        rows.columns
    )


def anti_join_ids(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` does not appear in `ids`. Rows with a null key are kept."""
    return join_by_key(rows, ids.select(key).distinct(), key, "anti").select(
        rows.columns
    )


def flag_ids(rows: DataFrame, ids: DataFrame, key: str, flag_col: str) -> DataFrame:
    """Add a boolean column `flag_col` indicating whether the row's `key` appears in `ids`."""
    flagged_ids = ids.select(key).distinct().withColumn(flag_col, lit(True))
    return join_by_key(rows, flagged_ids, key, "left").select(
        *rows.columns, isnotnull(flag_col).alias(flag_col)
    )
