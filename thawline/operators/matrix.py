"""Sparse matrix operations on DataFrames in coordinate (COO) format: (`row_id`, `col_id`, `value`)."""

import math
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    log,
    pmod,
    posexplode,
    posexplode_outer,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import LongType

from thawline.operators.joins import join_by_key
from thawline.session import run_concurrently
from thawline.sources.scratch import materialize

# Stored rows are split into segments of this many columns to spread skewed rows across tasks.
SEGMENT_COLUMNS = 65_536

_MAX_PRODUCT_TASKS = 200_000

# An output row is computed in a single task if this many rows of its size fit in the task's budget.
_ROWS_PER_TASK = 2
_INTEGER_BITS = {"byte": 8, "short": 16, "int": 32, "long": 64}


def as_matrix(df: DataFrame, row_key: str, col_key: str, value_col: str) -> DataFrame:
    """Select three columns and rename them to (`row_id`, `col_id`, `value`)."""
    return df.select(row_key, col_key, value_col).toDF("row_id", "col_id", "value")


def transpose(matrix: DataFrame) -> DataFrame:
    """Swap rows and columns."""
    return as_matrix(matrix, "col_id", "row_id", "value")


def binarize(matrix: DataFrame) -> DataFrame:
    """Set every non-zero value to 1 and drop the zeros."""
    return matrix.filter(col("value") != 0).withColumn("value", lit(1))


def matrix_info(matrix: DataFrame) -> DataFrame:
    """Return one row with the number of non-empty rows, non-empty columns and stored values."""
    return matrix.agg(
        count_distinct("row_id").alias("n_rows"),
        count_distinct("col_id").alias("n_cols"),
        count("*").alias("n_values"),
    )


def matrix_add(*matrices: DataFrame) -> DataFrame:
    """Add matrices element-wise, dropping cells that sum to zero."""
    total = (
        reduce(DataFrame.unionByName, matrices)
        .groupBy("row_id", "col_id")
        .agg(F.sum("value").alias("value"))
    )
    return total.filter(col("value") != 0)


def matrix_scale(matrix: DataFrame, factor: float | DataFrame) -> DataFrame:
    """Multiply by a scalar or by a (`col_id`, `factor`) table, dropping columns missing from that table."""
    if not isinstance(factor, DataFrame):
        return matrix.withColumn("value", col("value") * factor)
    scaled = join_by_key(matrix, factor, "col_id").withColumn(
        "value", col("value") * col("factor")
    )
    return scaled.select(matrix.columns)


def matrix_multiply(
    left: DataFrame, right: DataFrame, products_per_task: int = 5_000_000
) -> DataFrame:
    """Multiply two matrices, returning a cell for every row and column that share an inner index.

    Each output row is aggregated in one task to avoid shuffling its partial products. Each row of `right` is packed
    into arrays and sent once to every task that needs it. Skewed rows with too many products use `cell_products`.
    """
    spark = left.sparkSession
    max_row_products = products_per_task // _ROWS_PER_TASK
    left, right = run_concurrently(
        spark,
        partial(
            materialize,
            left.select("row_id", "col_id", "value").toDF("row_id", "inner", "left"),
        ),
        partial(
            materialize,
            right.select("row_id", "col_id", "value").toDF("inner", "col_id", "right"),
        ),
    )
    row_lengths = materialize(right.groupBy("inner").agg(count("*").alias("length")))
    loads = materialize(
        join_by_key(left, row_lengths, "inner")
        .groupBy("row_id")
        .agg(F.sum("length").alias("load"))
    )
    is_small = col("load") <= max_row_products
    n_products, n_skewed = loads.agg(
        zeroifnull(F.sum(when(is_small, col("load")))), count_if(~is_small)
    ).first()
    n_tasks = _count_tasks(spark, n_products / products_per_task)
    if not n_skewed:
        return _multiply_by_rows(left, right, n_tasks)

    skewed_ids = materialize(
        loads.filter(~is_small).select(col("row_id").alias("heavy"))
    )
    is_skewed = col("row_id").eqNullSafe(col("heavy"))
    # Rows of `right` that are too long to pack can be excluded: every output row that uses them counts as skewed.
    short_rows = join_by_key(
        right,
        materialize(row_lengths.filter(col("length") > max_row_products)),
        "inner",
        "anti",
    )
    skewed_inputs = left.join(skewed_ids, is_skewed, "semi"), right
    products = cell_products(
        *(side.toDF("row_id", "col_id", "value") for side in skewed_inputs),
        products_per_task,
    )
    skewed_sums = products.groupBy("row_id", "col_id").agg(
        F.sum("value").alias("value")
    )
    return _multiply_by_rows(
        left.join(skewed_ids, is_skewed, "anti"), short_rows, n_tasks
    ).union(skewed_sums)


def _multiply_by_rows(left: DataFrame, right: DataFrame, n_tasks: int) -> DataFrame:
    """Multiply (`row_id`, `inner`, `left`) by (`inner`, `col_id`, `right`), hash-partitioning on `row_id`."""
    left = left.withColumn("task", pmod(xxhash64("row_id"), lit(n_tasks)).cast("int"))
    cells = right.groupBy("inner").agg(
        collect_list(struct(*_downcast_integers(right, "col_id", "right"))).alias(
            "cells"
        )
    )
    packed_right = cells.select(
        "inner",
        col("cells.col_id").alias("columns"),
        col("cells.right").alias("rights"),
    )
    packed_left = left.groupBy("inner", "task").agg(
        collect_list(struct("row_id", "left")).alias("rows")
    )
    partitioned = (
        join_by_key(packed_left, packed_right, "inner")
        .drop("inner")
        .repartitionById(n_tasks, "task")
    )
    rows = partitioned.select("task", "columns", "rights", inline_outer("rows"))
    terms = rows.select(
        "task",
        "row_id",
        "left",
        "rights",
        posexplode_outer("columns").alias("place", "col_id"),
    )
    dot_product = F.sum(
        col("left") * col("rights")[col("place")].cast(right.schema["right"].dataType)
    )
    sums = terms.groupBy("task", "row_id", "col_id").agg(dot_product.alias("value"))
    return sums.select(
        "row_id", col("col_id").cast(right.schema["col_id"].dataType), "value"
    )


def _downcast_integers(df: DataFrame, *col_names: str) -> list[Column]:
    """Return the given columns, casting 64-bit integers to the narrowest type that fits all their values."""
    long_cols = [name for name in col_names if df.schema[name].dataType == LongType()]
    magnitudes = (
        zeroifnull(F.max(greatest(name, bitwise_not(name)))) for name in long_cols
    )
    columns = {name: col(name) for name in col_names}
    for name, magnitude in zip(
        long_cols, df.agg(*magnitudes).first() if long_cols else []
    ):
        dtype = next(
            dtype
            for dtype, bits in _INTEGER_BITS.items()
            if magnitude.bit_length() < bits
        )
        columns[name] = col(name).cast(dtype).alias(name)
    return list(columns.values())


def _count_tasks(spark: SparkSession, load: float) -> int:
    return min(
        max(spark.sparkContext.defaultParallelism, math.ceil(load)), _MAX_PRODUCT_TASKS
    )


def cell_products(
    left: DataFrame, right: DataFrame, products_per_task: int = 5_000_000
) -> DataFrame:
    """Return the partial products (`row_id`, `col_id`, `value`) of two matrices, for map-side aggregation.

    Each inner index yields its left count times its right count in products, which Spark cannot estimate
    from the join's input size. Tasks are therefore sized by product count, and a skewed index that would
    overload one task is salted into a grid of tiles. Its left cells are hashed to grid rows and its right
    cells to grid columns. Tiles are as square as the counts allow, which minimises replication.
    """
    spark = left.sparkSession
    left, right = run_concurrently(
        spark,
        partial(
            materialize,
            left.select("row_id", "col_id", "value").toDF("row_id", "inner", "left"),
        ),
        partial(
            materialize,
            right.select("row_id", "col_id", "value").toDF("inner", "col_id", "right"),
        ),
    )
    left_counts, right_counts = (
        side.groupBy("inner").count() for side in (left, right)
    )
    load = (left_counts["count"] / products_per_task * right_counts["count"]).alias(
        "load"
    )
    aspect_ratio = (left_counts["count"] / right_counts["count"]).alias("aspect")
    loads = materialize(
        left_counts.join(right_counts, "inner").select("inner", load, aspect_ratio)
    )
    skewed_keys, (total_load,) = run_concurrently(
        spark,
        partial(materialize, loads.filter(col("load") > 1)),
        loads.agg(zeroifnull(F.sum("load"))).first,
    )
    n_tasks = _count_tasks(spark, total_load)

    height = coalesce(ceil(least(sqrt(col("load") * col("aspect")), "load")), lit(1))
    width = coalesce(ceil(col("load") / height), lit(1))
    row_start = pmod(xxhash64("row_id"), height) * width
    col_start = pmod(xxhash64("col_id"), width)

    def replicate_to_tiles(df: DataFrame, tiles: Column) -> DataFrame:
        replicated = join_by_key(df, skewed_keys, "inner", "left").select(
            *df.columns, explode(tiles).alias("tile")
        )
        # Assign each index's tiles to consecutive partitions, since hashing them could cause collisions.
        partition_id = pmod(F.hash("inner") + col("tile"), lit(n_tasks)).cast("int")
        return replicated.withColumn("task", partition_id).repartitionById(
            n_tasks, "task"
        )

    tiled_left = replicate_to_tiles(left, sequence(row_start, row_start + width - 1))
    tiled_right = replicate_to_tiles(
        right, sequence(col_start, height * width - 1, width)
    )
    terms = tiled_left.join(tiled_right, ["task", "inner", "tile"])
    return terms.select("row_id", "col_id", (col("left") * col("right")).alias("value"))


def inverse_frequency_weight(matrix: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Scale each column by ln(N / (1 + column sum)), which is negative for very frequent columns.

    Pass `n_rows` as N if the matrix has empty rows. The input is scanned three times, so materialize it first.
    """
    n_rows = matrix.select("row_id").distinct().count() if n_rows is None else n_rows
    weights = matrix.groupBy("col_id").agg(
        log(lit(n_rows) / (1 + F.sum("value"))).alias("factor")
    )
    return matrix_scale(matrix, weights)


def encode_ids(df: DataFrame, *lookups: DataFrame) -> DataFrame:
    """Add the index from each (id, index) lookup table, dropping rows with unmatched ids."""
    for lookup in lookups:
        df = join_by_key(df, lookup, lookup.columns[0])
    return df


def decode_ids(df: DataFrame, *lookups: DataFrame) -> DataFrame:
    """Replace indices with their ids using each (id, index) lookup table."""
    for lookup in lookups:
        df = join_by_key(df, lookup, lookup.columns[1]).drop(lookup.columns[1])
    return df


def cells_to_row_segments(
    matrix: DataFrame, segment_columns: int = SEGMENT_COLUMNS
) -> DataFrame:
    """Pack a matrix with dense column indices as (`row_id`, `segment`, ascending `indices`, `values`)."""
    segment = expr(f"col_id div {segment_columns:d}").alias("segment")
    cells = sort_array(collect_list(struct("col_id", "value")))
    packed = (
        matrix.filter(col("value") != 0)
        .groupBy("row_id", segment)
        .agg(cells.alias("cells"))
    )
    return packed.withColumns(
        {"indices": col("cells.col_id"), "values": col("cells.value")}
    ).drop("cells")


def merge_row_segments(segments: DataFrame) -> DataFrame:
    """Concatenate each row's segments into (`row_id`, `indices`, `values`), for tools that need whole rows."""
    sorted_segments = sort_array(collect_list(struct("segment", "indices", "values")))
    rows = segments.groupBy("row_id").agg(sorted_segments.alias("parts"))
    return rows.select(
        "row_id",
        flatten("parts.indices").alias("indices"),
        flatten("parts.values").alias("values"),
    )


def rows_to_cells(rows: DataFrame) -> DataFrame:
    """Explode dense rows (`row_id`, `vec`) or sparse rows (`indices`, `values`) into non-zero cells."""
    entries = (
        posexplode("vec")
        if "vec" in rows.columns
        else inline(arrays_zip("indices", "values"))
    )
    return rows.select("row_id", entries.alias("col_id", "value")).filter(
        col("value") != 0
    )
