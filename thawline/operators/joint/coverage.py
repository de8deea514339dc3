"""Measure how much of an edit matrix a training schedule covers."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from thawline.functions.vectors import array_literal
from thawline.operators.activity import DOC, USER
from thawline.operators.joint.batches import sample_batches
from thawline.operators.joint.settings import Schedule
from thawline.operators.sampling import USER_DOC_KEYS
from thawline.sources.scratch import materialize

CELL = "cell"


def training_coverage(cells: DataFrame, schedule: Schedule = Schedule()) -> DataFrame:
    """Return the cumulative coverage of cells, users and docs as (`kind`, `steps`, `n_all`, `n_drawn`, `share`).

    A schedule's sample count does not scale with the matrix, and a user or doc with no sampled cells learns
    nothing from its edits. The samples match those of a fit on the same cells, so this shows before training
    whether the schedule has enough steps. The result has rows for the first step and for each step that
    reports the loss, and is empty for an empty matrix. `cells` should be materialized.
    """
    sampled = (
        sample_batches(cells, cells, cells, replace(schedule, batch_pairs=0))
        .samples()
        .select(*USER_DOC_KEYS, "step")
    )
    sentinel_rows = cells.select(*USER_DOC_KEYS, lit(schedule.steps))
    first_step = F.min("step").alias("step")
    by_cell = materialize(
        sampled.union(sentinel_rows).groupBy(*USER_DOC_KEYS).agg(first_step)
    )
    first_seen = {CELL: by_cell} | {
        kind: by_cell.groupBy(f"{kind}_id").agg(first_step) for kind in (USER, DOC)
    }
    first_seen_counts = (
        df.groupBy(lit(kind).alias("kind"), "step").count()
        for kind, df in first_seen.items()
    )

    report_steps = [
        n_steps
        for n_steps in range(1, schedule.steps + 1)
        if n_steps == 1 or schedule.reports_after(n_steps)
    ]
    counts = reduce(DataFrame.union, first_seen_counts).withColumn(
        "steps", explode(array_literal(report_steps, "int"))
    )
    n_total = F.sum("count")
    n_sampled = F.sum(when(col("step") < col("steps"), col("count")).otherwise(0))
    metrics = (
        n_total.alias("n_all"),
        n_sampled.alias("n_drawn"),
        (n_sampled / n_total).alias("share"),
    )
    return counts.groupBy("kind", "steps").agg(*metrics)
