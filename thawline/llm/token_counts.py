"""Map-side token counting with a two-tier lookup.

A text's token count is the sum of its pre-tokens' lengths in tokens. The first tier is a compact broadcast
hash table of the lengths of frequent pre-tokens. The second is a cached encoder on each worker, which
handles table misses. Pre-tokens are never shuffled, and counts are exact regardless of the table's contents.
"""

import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from thawline.functions.arrow import get_string_buffers
from thawline.functions.workers import broadcast, get_worker_cache
from thawline.llm.batches import split_batches_by_bytes
from thawline.llm.documents import text_or_empty
from thawline.llm.shingles import mix64
from thawline.llm.tokenizations import Encoder, TokenizerSpec
from thawline.session import get_max_tasks

# A key holds a pre-token's bytes, with their count in the last byte. Longer pre-tokens are excluded from the table.
_KEY_BYTES = 24
_CACHED_PRETOKENS, _LONGEST_CACHED = 1 << 18, 128
_MAX_REPORTED_PRETOKENS = 2_000_000
_BYTES_AT_ONCE = 1 << 21


class LengthTable:
    """An open-addressing hash table that maps pre-tokens to their lengths in tokens, backed by two arrays."""

    def __init__(self, pretokens: pa.Array, lengths: np.ndarray) -> None:
        n_slots = 2 << len(pretokens).bit_length()
        keys = _keys(pretokens)
        self._keys = np.zeros((n_slots, keys.shape[1]), np.uint64)
        self._lengths = np.zeros(n_slots, np.uint8)
        pending = np.flatnonzero(
            (pc.binary_length(pretokens).to_numpy() < _KEY_BYTES) & (lengths > 0)
        )
        slots = self._first_slots(keys[pending])
        while len(pending):
            free = np.flatnonzero(self._lengths[slots] == 0)
            inserts = free[np.unique(slots[free], return_index=True)[1]]
            self._keys[slots[inserts]], self._lengths[slots[inserts]] = (
                keys[pending[inserts]],
                lengths[pending[inserts]],
            )
            pending = np.delete(pending, inserts)
            slots = (np.delete(slots, inserts) + 1) % n_slots

    def __len__(self) -> int:
        return int(np.count_nonzero(self._lengths))

    def look_up(self, pretokens: pa.Array) -> np.ndarray:
        """Return each pre-token's length in tokens, or 0 if it is not in the table."""
        keys = _keys(pretokens)
        lengths = np.zeros(len(pretokens), np.int64)
        pending = np.arange(len(keys))
        slots = self._first_slots(keys)
        while len(pending):
            is_found = (self._keys[slots] == keys[pending]).all(axis=1)
            lengths[pending[is_found]] = self._lengths[slots[is_found]]
            is_collision = ~is_found & (self._lengths[slots] > 0)
            pending = pending[is_collision]
            slots = (slots[is_collision] + 1) % len(self._lengths)
        return lengths

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(keys), np.uint64)
        for word in keys.T:
            hashes = mix64(hashes + word)
        return (hashes & np.uint64(len(self._lengths) - 1)).astype(np.intp)


def build_length_table(
    docs: DataFrame,
    tokenizer_spec: TokenizerSpec,
    *,
    size: int = 250_000,
    sample_docs: int = 20_000,
    seed: int = 0,
) -> LengthTable:
    """Build a table of up to `size` frequent pre-tokens from a random sample of about `sample_docs` documents.

    The selection only affects the hit rate, never the token counts. Each task emits a bounded number
    of its most frequent pre-tokens, so the data collected to the driver does not grow with the corpus.
    """
    n_tasks = get_max_tasks(docs.sparkSession)
    splitter = tokenizer_spec.splitter
    max_per_task = min(size, _MAX_REPORTED_PRETOKENS // n_tasks)

    def count_top_pretokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = pa.schema({"values": pa.binary(), "counts": pa.int64()}).empty_table()
        for batch in split_batches_by_bytes(batches, "text", _BYTES_AT_ONCE):
            batch_counts = pa.Table.from_struct_array(
                splitter.split(batch["text"])[0].value_counts()
            )
            eligible_counts = batch_counts.filter(
                pc.less(pc.binary_length(batch_counts["values"]), _KEY_BYTES)
            )
            counts = _top_by_count(pa.concat_tables([counts, eligible_counts]), size)
        yield from counts[:max_per_task].to_batches()

    sample = docs.select(text_or_empty().alias("text")).sample(
        min(1.0, sample_docs / max(docs.count(), 1)), seed
    )
    partial_counts = (
        sample.coalesce(n_tasks)
        .mapInArrow(count_top_pretokens, "values binary, counts long")
        .toArrow()
    )
    top_pretokens = _top_by_count(partial_counts, size)["values"].combine_chunks()
    return LengthTable(
        top_pretokens,
        np.fromiter(
            map(tokenizer_spec.new_encoder(), top_pretokens.to_pylist()), np.uint8
        ),
    )


def count_tokens(
    docs: DataFrame,
    tokenizer_spec: TokenizerSpec,
    *,
    limit: int = 1024,
    frequent: LengthTable | None = None,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8), `n_tokens` and `over_limit` for each row of `docs`.

    Counts match the tokenizer's own library without added special tokens. A special token's string in a
    text counts as one token for `.json` tokenizers and as plain text for other formats. `over_limit` is true
    only if the count is strictly greater than `limit`. `frequent` is a table from `build_length_table` for
    the same tokenizer; by default it is built from `docs`.

    Null and empty texts count as 0, and texts are never truncated. Rows are processed independently, so
    duplicate rows and null IDs need no special handling. Empty input returns no rows.
    """
    frequent = (
        build_length_table(docs, tokenizer_spec) if frequent is None else frequent
    )
    broadcast_state = broadcast(docs.sparkSession, (frequent, tokenizer_spec))
    run_id = uuid.uuid4()

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        length_table, spec = broadcast_state.value
        if get_worker_cache().get("token_run") != run_id:
            get_worker_cache().update(
                token_run=run_id, token_cache=_cache_encoder(spec.new_encoder())
            )
        cached_encoder = get_worker_cache()["token_cache"]
        for batch in split_batches_by_bytes(batches, "text", _BYTES_AT_ONCE):
            pretokens, offsets = spec.splitter.split(batch["text"])
            dict_encoded = pretokens.dictionary_encode()
            lengths = length_table.look_up(dict_encoded.dictionary)
            misses = np.flatnonzero(lengths == 0)
            lengths[misses] = [
                *map(cached_encoder, dict_encoded.dictionary.take(misses).to_pylist())
            ]
            n_tokens = np.diff(
                np.append(0, lengths.take(dict_encoded.indices.to_numpy()).cumsum())[
                    offsets
                ]
            )
            n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_bytes": n_bytes, "n_tokens": n_tokens}
            )

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    counts = texts.mapInArrow(
        count_partition_tokens, "doc_id long, n_bytes long, n_tokens long"
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def _cache_encoder(encoder: Encoder) -> Encoder:
    cached_encoder = lru_cache(_CACHED_PRETOKENS)(encoder)
    return lambda pretoken: (
        cached_encoder(pretoken)
        if len(pretoken) <= _LONGEST_CACHED
        else encoder(pretoken)
    )


def _top_by_count(counts: pa.Table, size: int) -> pa.Table:
    totals = counts.group_by("values", use_threads=False).aggregate([("counts", "sum")])
    return totals.rename_columns(counts.column_names).sort_by(
        [("counts", "descending")]
    )[:size]


def _keys(pretokens: pa.Array) -> np.ndarray:
    """Pack each pre-token's key into a row of 64-bit words. Oversized pre-tokens never collide with ones that fit."""
    data, offsets = get_string_buffers(pretokens)
    sizes = np.minimum(np.diff(offsets), _KEY_BYTES).astype(np.uint8)
    windows = np.lib.stride_tricks.sliding_window_view(
        np.append(data, np.zeros(_KEY_BYTES, np.uint8)), _KEY_BYTES
    )
    keys = (
        windows[offsets[:-1]] * np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8)[sizes]
    )
    keys[:, -1] = sizes
    return keys.view(np.uint64)
