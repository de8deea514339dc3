"""Sample the training batches for all steps up front.

Each step independently samples positions in the set of all cells. The mapping from position to cell
is arbitrary, so it is assigned after sampling: within a block, the k-th distinct sampled position
maps to the cell with the k-th lowest hash. Only cells with a low hash are ever needed, so the
shuffle scales with the number of samples rather than the size of the matrix.

Sampling depends on the seed and the data, not on row order or partitioning.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, expr, lit, pmod, posexplode, xxhash64

from thawline.functions.hashing import random_below
from thawline.operators.joint.settings import Objective, Schedule
from thawline.operators.matrix import decode_ids
from thawline.operators.ordering import dense_index
from thawline.operators.sampling import USER_DOC_KEYS
from thawline.session import run_concurrently
from thawline.sources.scratch import materialize

_SAMPLE_FIELDS = ("user_id", "doc_id", "edits")

_SAMPLES_PER_BLOCK = 1_250_000
_MIN_BLOCKS = 4
_HASH_RANGE = 2**62

# Oversampling margin per block, in standard deviations plus extra cells. A block runs short with probability 1e-16.
_SPARE_DEVIATIONS, _SPARE_CELLS = 12, 100


@dataclass(frozen=True)
class Batches:
    """The samples for each step: distinct edited cells, followed by uniformly sampled pairs.

    `places` lists the sampled positions per step and block, and `candidates` holds the cells they can
    map to. `pairs` has the columns `step`, `slot`, `user_id`, `doc_id` and `edits`.
    """

    places: DataFrame
    n_blocks: int
    candidates: DataFrame
    pairs: DataFrame

    def edited(self) -> DataFrame:
        """Return sampled cells in chunks: `step`, the first `slot`, and parallel `user_id`, `doc_id`, `edits` arrays."""

        def look_up_cells(requests: pa.Table, block: pa.Table) -> pa.Table:
            positions = requests["places"].combine_chunks()
            offsets = np.append(
                0, np.cumsum(positions.value_lengths().to_numpy())
            ).astype(np.int32)
            encoded = positions.flatten().dictionary_encode()
            ranks = (
                encoded.dictionary.to_numpy()
                .argsort()
                .argsort()[encoded.indices.to_numpy()]
            )
            cells = (
                block.sort_by([(key, "ascending") for key in ("hash", *USER_DOC_KEYS)])
                .select(_SAMPLE_FIELDS)
                .take(ranks)
            )
            samples = {
                name: pa.ListArray.from_arrays(offsets, cells[name].to_numpy())
                for name in _SAMPLE_FIELDS
            }
            return pa.table(
                {"step": requests["step"], "slot": requests["slot"], **samples}
            )

        inputs = self.places, self.candidates
        requests, blocks = (
            df.repartitionById(self.n_blocks, "block").groupBy("block") for df in inputs
        )
        schema = "step int, slot int, user_id array<long>, doc_id array<long>, edits array<long>"
        return requests.cogroup(blocks).applyInArrow(look_up_cells, schema)

    def samples(self) -> DataFrame:
        """Return one row per sample: `step`, `slot`, `user_id`, `doc_id`, `edits` and `source`."""
        exploded = self.edited().select(
            "step", "slot", posexplode(arrays_zip(*_SAMPLE_FIELDS))
        )
        edited = exploded.select(
            "step", (col("slot") + col("pos")).alias("slot"), "col.*"
        )
        uniform = self.pairs.withColumn("source", lit("uniform"))
        return edited.withColumn("source", lit("nonzero")).unionByName(uniform)


def sample_batches(
    cells: DataFrame, users: DataFrame, docs: DataFrame, schedule: Schedule
) -> Batches:
    """Sample edited cells and uniform pairs of `users` and `docs`. `cells` should be materialized."""
    spark, n_cells = cells.sparkSession, cells.count()
    cells_per_step = min(schedule.batch_cells, n_cells)
    n_samples = cells_per_step * schedule.steps
    n_blocks = max(_MIN_BLOCKS, math.ceil(n_samples / _SAMPLES_PER_BLOCK))
    hashed = cells.select(
        *_SAMPLE_FIELDS,
        pmod(xxhash64(*USER_DOC_KEYS), lit(n_blocks)).cast("int").alias("block"),
        random_below(_HASH_RANGE, schedule.seed, "cell_order", *USER_DOC_KEYS).alias(
            "hash"
        ),
    )
    n_candidates = (
        n_samples
        + _SPARE_DEVIATIONS * math.isqrt(n_samples * n_blocks)
        + _SPARE_CELLS * n_blocks
    )
    candidates, block_sizes, user_index, doc_index = run_concurrently(
        spark,
        lambda: materialize(
            hashed.filter(
                col("hash") < _HASH_RANGE * n_candidates // max(n_cells, n_candidates)
            )
        ),
        lambda: dict(hashed.groupBy("block").count().collect()),
        lambda: dense_index(users, "user_id", "user_idx"),
        lambda: dense_index(docs, "doc_id", "doc_idx"),
    )
    block_offsets = np.cumsum(
        [0, *(block_sizes.get(block, 0) for block in range(n_blocks))]
    )
    positions = _sample_cell_positions(
        spark.range(schedule.steps), block_offsets, cells_per_step, schedule.seed
    )
    return Batches(
        positions,
        n_blocks,
        candidates,
        _sample_uniform_pairs(cells, user_index, doc_index, cells_per_step, schedule),
    )


def sample_training_cells(
    cells: DataFrame,
    schedule: Schedule = Schedule(steps=1),
    objective: Objective = Objective(),
) -> DataFrame:
    """Return the samples from `sample_batches` with `preference` and `confidence` columns added."""
    edits = col("edits")
    samples = (
        sample_batches(cells, cells, cells, schedule)
        .samples()
        .select("step", "slot", "source", *_SAMPLE_FIELDS)
    )
    return samples.withColumns(
        {
            "preference": (edits > 0).cast("int"),
            "confidence": objective.confidence(edits),
        }
    )


def _sample_cell_positions(
    steps: DataFrame, block_offsets: np.ndarray, cells_per_step: int, seed: int
) -> DataFrame:
    """Sample cell positions without replacement for each step and group them by block."""

    def sample_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in (step for batch in batches for step in batch["id"].to_pylist()):
            rng = np.random.default_rng([seed, step])
            positions = np.sort(
                rng.choice(
                    block_offsets[-1], cells_per_step, replace=False, shuffle=False
                )
            )
            bounds = np.searchsorted(positions, block_offsets)
            blocks = np.flatnonzero(np.diff(bounds))
            local_pos = positions - np.repeat(block_offsets[:-1], np.diff(bounds))
            yield pa.record_batch(
                {
                    "step": np.full(len(blocks), step, np.int32),
                    "block": blocks.astype(np.int32),
                    "slot": bounds[blocks].astype(np.int32),
                    "places": pa.ListArray.from_arrays(
                        np.append(bounds[blocks], cells_per_step).astype(np.int32),
                        local_pos,
                    ),
                }
            )

    return steps.mapInArrow(
        sample_positions, "step int, block int, slot int, places array<long>"
    )


def _sample_uniform_pairs(
    cells: DataFrame,
    user_index: DataFrame,
    doc_index: DataFrame,
    first_slot: int,
    schedule: Schedule,
) -> DataFrame:
    """Sample users and docs independently, with replacement. A pair that matches a cell gets its edit count."""
    spark = cells.sparkSession
    n_users, n_docs = run_concurrently(spark, user_index.count, doc_index.count)
    samples = spark.range(
        schedule.steps * schedule.batch_pairs if n_users and n_docs else 0
    ).select(
        expr(f"id div {schedule.batch_pairs:d}").cast("int").alias("step"),
        (first_slot + col("id") % schedule.batch_pairs).cast("int").alias("slot"),
        random_below(n_users, schedule.seed, "pair_user", "id").alias("user_idx"),
        random_below(n_docs, schedule.seed, "pair_doc", "id").alias("doc_idx"),
    )
    # Materialize the pairs so Spark knows their size and can semi-join the cells without a shuffle.
    pairs = materialize(decode_ids(samples, user_index, doc_index))
    return pairs.join(
        materialize(cells.join(pairs, USER_DOC_KEYS, "semi")), USER_DOC_KEYS, "left"
    ).fillna({"edits": 0})
