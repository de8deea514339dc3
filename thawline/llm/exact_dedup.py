"""Exact deduplication by a tree merge of sorted digest runs.

Every partition starts with a sorted run of digests. In each round, groups of `fan_in` partitions
exchange their runs and merge them, keeping one entry per text with its smallest id. A single
binomial tree would end in one task, so there is one tree per slice of the digest space, each rooted
at a different partition. Load stays balanced across partitions, and no merge processes more than
`fan_in` entries for a text, regardless of how many duplicates it has.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    lower,
    md5,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_replace,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from thawline.llm.documents import (
    WHITE_SPACE,
    broadcast_if_small,
    text_key,
    text_or_empty,
)
from thawline.operators.joins import join_by_key
from thawline.sources.scratch import frees_unread_tables, materialize

# To guard against digest collisions, the text length and an independent hash must also match.
_DEDUP_KEY = ["digest", "length", "witness"]


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to a single space, treating null as empty."""
    # Skip single spaces, which make up most whitespace and need no replacement.
    return regexp_replace(
        text_or_empty(text), f"[{WHITE_SPACE}](?:[{WHITE_SPACE}]+|(?<! ))", " "
    )


def sha256(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the text."""
    return unhex(sha2(text, 256))


@frees_unread_tables
def exact_copies(
    docs: DataFrame, *, fan_in: int = 4, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Group documents whose texts are equal after `normalize_whitespace`.

    Returns one row per row of `docs`: `doc_id`, `keep_id` (the smallest id in its group),
    `group_size`, `kept` and the hex `digest`. Null and empty texts form one group. Duplicate rows
    are each counted. Null ids sort last when choosing `keep_id`. Texts of any length are hashed in full,
    and empty input returns no rows. `fan_in` must be a power of two.
    """
    return _find_duplicate_groups(docs, fan_in, digest).drop("text_key")


@frees_unread_tables
def drop_exact_copies(docs: DataFrame, *, fan_in: int = 4) -> DataFrame:
    """Return the rows of `docs` that `exact_copies` keeps, with all columns. Repeated rows are deduplicated."""
    duplicates = _find_duplicate_groups(docs, fan_in, sha256).filter(
        col("group_size") > 1
    )
    decisions = materialize(
        duplicates.groupBy("doc_id", "text_key", "digest", "kept").count()
    )
    drop_keys = broadcast_if_small(
        decisions.filter(~col("kept")).select("doc_id", "text_key")
    )
    join_condition = docs["doc_id"].eqNullSafe(drop_keys["doc_id"]) & (
        text_key(docs["text"]) == drop_keys["text_key"]
    )
    retained_docs = docs.join(drop_keys, join_condition, "anti")
    retained_counts = (
        decisions.filter("kept")
        .groupBy("doc_id", "digest")
        .agg(F.sum("count").alias("n"))
    )
    tied_ids = retained_counts.filter(col("n") > 1).select("doc_id")
    return (
        retained_docs
        if tied_ids.isEmpty()
        else _break_ties(
            retained_docs, broadcast_if_small(materialize(tied_ids.distinct()))
        )
    )


def merge_runs(entries: DataFrame, fan_in: int) -> DataFrame:
    """Reduce entries (`doc_id`, `digest`, `length`, `witness`) to one per text, with `keep_id` and `group_size`.

    Entries are assigned to the initial runs by row position, so a frequent id or digest cannot cause
    skew. Pass a materialized table so that row positions stay stable when a task is retried.
    """
    if fan_in < 2 or fan_in.bit_count() != 1:
        raise ValueError("fan_in must be a power of two, at least 2")
    partition_bits = (
        int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions")) - 1
    ).bit_length()
    n_runs = 1 << partition_bits
    bits_per_round = fan_in.bit_length() - 1

    def shuffle_and_merge(runs: DataFrame, target_partition: Column) -> DataFrame:
        shuffled = runs.withColumn("run", target_partition.cast("int")).repartitionById(
            n_runs, "run"
        )
        # The minimum of a struct makes this a sort aggregate: one pass over the merged runs.
        min_id = F.min(struct(isnull("keep_id"), "keep_id"))["keep_id"]
        grouped = shuffled.sortWithinPartitions("run", *_DEDUP_KEY).groupBy(
            "run", *_DEDUP_KEY
        )
        return grouped.agg(
            min_id.alias("keep_id"), F.sum("group_size").alias("group_size")
        )

    singleton_groups = entries.select(
        *_DEDUP_KEY, col("doc_id").alias("keep_id"), lit(1).alias("group_size")
    )
    runs = shuffle_and_merge(
        singleton_groups, pmod(xxhash64(monotonically_increasing_id()), n_runs)
    )
    root_partition = pmod(xxhash64("digest"), n_runs)
    for bit_offset in range(0, partition_bits, bits_per_round):
        # Partitions merged in a round differ in one base-`fan_in` digit; each entry takes that digit from its root.
        digit_mask = (fan_in - 1) << bit_offset
        runs = shuffle_and_merge(
            runs,
            col("run")
            .bitwiseAND(~digit_mask)
            .bitwiseOR(root_partition.bitwiseAND(digit_mask)),
        )
    return runs.drop("run")


def _break_ties(docs: DataFrame, tied_ids: DataFrame) -> DataFrame:
    """Keep one row per id and digest for the ids in `tied_ids`. Only those rows are compared and shuffled."""
    is_tied = docs["doc_id"].eqNullSafe(tied_ids["doc_id"])
    digest = sha256(normalize_whitespace("text")).alias("digest")
    row = struct("*").alias("row")
    duplicate_groups = (
        docs.join(tied_ids, is_tied, "semi")
        .select("doc_id", digest, row)
        .groupBy("doc_id", "digest")
    )
    deduplicated = duplicate_groups.agg(
        min_by("row", md5(to_json("row"))).alias("row")
    ).select("row.*")
    return docs.join(tied_ids, is_tied, "anti").union(deduplicated)


def _find_duplicate_groups(
    docs: DataFrame, fan_in: int, digest: Callable[[Column], Column]
) -> DataFrame:
    normalized_docs = docs.select(
        "doc_id", text_key(), normalize_whitespace("text").alias("plain")
    )
    key_exprs = digest(col("plain")), octet_length("plain"), xxhash64("plain")
    entries = materialize(
        normalized_docs.withColumns(dict(zip(_DEDUP_KEY, key_exprs))).drop("plain")
    )
    duplicate_groups = materialize(
        merge_runs(entries, fan_in).filter(col("group_size") > 1)
    )
    keep_id = coalesce("keep_id", "doc_id")
    return join_by_key(entries, duplicate_groups, _DEDUP_KEY, "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        col("doc_id").eqNullSafe(keep_id).alias("kept"),
        lower(F.hex("digest")).alias("digest"),
        "text_key",
    )
