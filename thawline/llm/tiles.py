"""All-pairs comparison within candidate groups, partitioned into tiles of bounded size.

Members that share a label are already known to be duplicates. The largest such class in a group, its
core, is never compared with itself. The cost of a huge near-duplicate group is therefore its size times
its small number of non-core members, and that work is distributed across many tasks.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from thawline.llm.batches import iter_groups
from thawline.operators.joins import join_by_key

_RESULT_BATCH_SIZE = 256


def assign_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Replicate each member (`group`, `id`, `label`, `weight`) to every `tile` it is compared in.

    A member is on the tile's `left` side, its `right` side or both. Each side's total weight is roughly bounded
    by `block_weight`. Any two members of a group with different labels are paired in exactly one tile.
    """
    label_weights = members.groupBy("group", "label").agg(
        F.sum("weight").alias("weight")
    )
    group_stats = label_weights.groupBy("group").agg(
        F.max(struct("weight", "label")).alias("core"),
        F.sum("weight").alias("total"),
        count("*").alias("n_classes"),
    )
    candidates = join_by_key(members, group_stats.filter(col("n_classes") > 1), "group")

    # Non-core blocks come first, then core blocks. A small group is treated as a single non-core block.
    is_split = col("total") > block_weight
    core_weight = when(is_split, col("core.weight")).otherwise(0)
    n_noncore, n_core = (
        ceil(weight / block_weight)
        for weight in (col("total") - core_weight, core_weight)
    )
    in_core = is_split & (col("label") == col("core.label"))
    id_hash = xxhash64("id")
    block = when(in_core, n_noncore + pmod(id_hash, n_core)).otherwise(
        pmod(id_hash, n_noncore)
    )
    paired_blocks = sequence(
        lit(0).cast("long"), n_noncore + when(in_core, 0).otherwise(n_core) - 1
    )
    replicated = candidates.select(
        *members.columns, block.alias("block"), explode(paired_blocks).alias("facing")
    )
    return replicated.select(
        *members.columns,
        xxhash64("group", least("block", "facing"), greatest("block", "facing")).alias(
            "tile"
        ),
        (col("block") <= col("facing")).alias("left"),
        (col("block") >= col("facing")).alias("right"),
    )


def map_tiles(
    tiled: DataFrame, compare: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `compare` to the rows of each `tile`."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = []
        for tile in iter_groups(batches, "tile"):
            results.append(compare(tile))
            if len(results) == _RESULT_BATCH_SIZE:
                yield pa.concat_batches(results)
                results = []
        yield from results

    return repartition_and_sort(tiled, "tile").mapInArrow(compare_tiles, schema)


def repartition_and_sort(df: DataFrame, key: Column | str) -> DataFrame:
    """Repartition by `key` and sort within partitions.

    Data size does not reflect the compute cost, so an explicit partition count stops AQE from coalescing
    small partitions.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n_partitions, key).sortWithinPartitions(key)
