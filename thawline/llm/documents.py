"""Column expressions and joins shared by the document operators."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    least,
    lit,
    regexp_count,
    sequence,
    xxhash64,
)

WHITE_SPACE = r"\x20\x09-\x0D"

# Row limit for broadcasting a table of ids, equivalent to a few tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000

DOCUMENT_KEY = ("doc_id", "text_key")

_REPEATS_PER_CHUNK = 1024


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text, replacing null with an empty string."""
    return coalesce(text, lit(""))


def text_key(text: Column | str = "text") -> Column:
    """Hash the text to distinguish rows with duplicate or null ids."""
    return xxhash64(text_or_empty(text)).alias("text_key")


def word_count(text: Column | str = "text") -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(text_or_empty(text), lit(f"[^{WHITE_SPACE}]+")).cast("long")


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Count a narrow, materialized table and broadcast it if small, to avoid shuffling text in a join."""
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= MAX_BROADCAST_ROWS
        else materialized_df
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row `count_col` times, adding a 1-based `repeat` index. Large counts are split across tasks."""
    chunk_starts = sequence(lit(1), count_col, lit(_REPEATS_PER_CHUNK))
    chunks = df.filter(col(count_col) > 0).withColumn("repeat", explode(chunk_starts))
    repartitioned = chunks.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    chunk_end = least(col("repeat") + _REPEATS_PER_CHUNK - 1, count_col)
    return repartitioned.withColumn("repeat", explode(sequence("repeat", chunk_end)))


def join_findings(docs: DataFrame, findings: DataFrame, column: str) -> DataFrame:
    """Left join `findings` on `DOCUMENT_KEY`, returning `doc_id` and the array `column` for each row of `docs`.

    A document without findings gets an empty array.
    """
    doc_keys = docs.select("doc_id", text_key())
    findings = findings.withColumnsRenamed(
        {name: f"found_{name}" for name in DOCUMENT_KEY}
    )
    join_condition = reduce(
        lambda a, b: a & b,
        (col(name).eqNullSafe(col(f"found_{name}")) for name in DOCUMENT_KEY),
    )
    return doc_keys.join(findings, join_condition, "left").select(
        "doc_id", coalesce(column, array()).alias(column)
    )
