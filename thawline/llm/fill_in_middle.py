"""The fill-in-the-middle transformation (Bavarian et al., 2022), implemented as a vectorized scatter.

Each text is split into prefix, middle and suffix segments, each preceded by a sentinel, and the middle moves
to the end. All bytes in a segment shift by the same offset, so a batch needs no per-text loop: a difference
array holds the change in offset at each split point, its cumulative sum gives every byte's output position,
and a single scatter writes the bytes. Gathering from the same positions restores the texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import permutations, product
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, conv, lit, sha2, substring, when

from thawline.functions.arrow import get_string_buffers, to_binary_array
from thawline.llm.batches import split_batches_by_bytes
from thawline.llm.documents import text_or_empty

PLAIN, PSM, SPM = "plain", "psm", "spm"

_BYTES_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class InfillingSettings:
    """The percentage of texts to transform, the percentage of those in suffix-first order, and the sentinels."""

    rate_percent: int = 90
    spm_percent: int = 20
    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"
    seed: int = 1

    def __post_init__(self) -> None:
        if not (0 <= self.rate_percent <= 100 and 0 <= self.spm_percent <= 100):
            raise ValueError(f"percentages must lie between 0 and 100: {self}")
        # Nested or overlapping sentinels could produce a false match at the boundary between a sentinel and text.
        has_nested = any(a in b for a, b in permutations(self.sentinels, 2))
        pairs = product(self.sentinels, repeat=2)
        if has_nested or any(
            b.startswith(a[offset:]) for a, b in pairs for offset in range(1, len(a))
        ):
            raise ValueError(
                f"sentinels must neither contain nor overlap each other or themselves: {self.sentinels}"
            )

    @property
    def sentinels(self) -> tuple[str, str, str]:
        """The sentinels in original text order: prefix, middle, suffix."""
        return self.prefix, self.middle, self.suffix


def fill_in_middle(
    docs: DataFrame,
    settings: InfillingSettings = InfillingSettings(),
    *,
    round_trip: bool = False,
) -> DataFrame:
    """Transform each row of `docs` into `doc_id`, `n` (code points), `form`, `prefix_chars`, `middle_chars`, `output`.

    The 'psm' form is prefix, suffix and middle, each preceded by its sentinel; 'spm' puts the suffix
    first. A 'plain' text is unchanged and has null segment lengths. That form is used for null or empty
    texts (both give an empty output), texts that contain a sentinel, and texts that are not sampled.
    `round_trip` adds a `restored` column with the result of `restore`.

    The form and split points are derived from the SHA-256 of the seed and the id, with a null id treated as
    empty, so reruns and duplicate rows give the same result. Equal split points give an empty middle. Texts
    of any length are transformed without chunking, and empty input returns no rows.
    """
    text = text_or_empty()
    hash_key = concat(
        lit(f"{settings.seed}:"), text_or_empty(col("doc_id").cast("string"))
    )
    draws = [
        conv(substring(sha2(hash_key, 256), 8 * i + 1, 8), 16, 10).cast("long")
        for i in range(4)
    ]
    is_ineligible = reduce(or_, map(text.contains, settings.sentinels), text == "")
    form = when(is_ineligible | (draws[2] % 100 >= settings.rate_percent), PLAIN)
    form = form.when(draws[3] % 100 < settings.spm_percent, SPM).otherwise(PSM)

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _BYTES_AT_ONCE):
            transformed = _transform_batch(batch, settings)
            yield (
                _with_restored_text(transformed, settings)
                if round_trip
                else transformed
            )

    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    input_df = docs.select(col("doc_id").cast("long"), text, form, *draws[:2]).toDF(
        "doc_id", "text", "form", "a", "b"
    )
    return input_df.mapInArrow(
        transform_partition, schema + ", restored string" * round_trip
    )


def restore(
    transformed: DataFrame, settings: InfillingSettings = InfillingSettings()
) -> DataFrame:
    """Return `doc_id` and the original `text`, reconstructed from `form` and `output` alone.

    The text is null if the output is null, the form is unknown, or the sentinel layout does not match the form.
    """

    def restore_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "output", _BYTES_AT_ONCE):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": _with_restored_text(batch, settings)["restored"],
                }
            )

    input_df = transformed.select(col("doc_id").cast("long"), "form", "output")
    return input_df.mapInArrow(restore_partition, "doc_id long, text string")


def _transform_batch(
    batch: pa.RecordBatch, settings: InfillingSettings
) -> pa.RecordBatch:
    data, offsets = get_string_buffers(batch["text"])
    is_plain, is_spm = (_has_form(batch, form) for form in (PLAIN, SPM))

    # Byte and code point offsets differ by the number of preceding UTF-8 continuation bytes.
    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    char_offsets = offsets - np.searchsorted(continuations, offsets)
    n_chars = np.diff(char_offsets)
    split_points = np.sort(
        [batch[draw].to_numpy() % (n_chars + 1) for draw in "ab"], axis=0
    )
    char_splits = char_offsets[:-1] + np.where(is_plain, n_chars, split_points)
    byte_splits = char_splits + np.searchsorted(
        continuations - np.arange(len(continuations)), char_splits, "right"
    )
    sizes = np.diff([offsets[:-1], *byte_splits, offsets[1:]], axis=0)

    sentinel_sizes = _sentinel_sizes(settings) * ~is_plain
    prefix_size, _, suffix_size = output_sizes = sentinel_sizes + sizes
    output_offsets = np.append(0, output_sizes.sum(axis=0).cumsum())
    target_offsets = (
        output_offsets[:-1]
        + [suffix_size * is_spm, prefix_size + suffix_size, prefix_size * ~is_spm]
        + sentinel_sizes
    )
    output = np.empty(output_offsets[-1], np.uint8)
    output[_compute_output_positions(sizes, target_offsets)] = data
    for sentinel, segment_starts in zip(
        map(str.encode, settings.sentinels), target_offsets[:, ~is_plain]
    ):
        output[segment_starts[:, None] + np.arange(-len(sentinel), 0)] = np.frombuffer(
            sentinel, np.uint8
        )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n": n_chars,
            "form": batch["form"],
            "prefix_chars": pa.array(split_points[0], mask=is_plain),
            "middle_chars": pa.array(split_points[1] - split_points[0], mask=is_plain),
            "output": to_binary_array(output, output_offsets).view(pa.string()),
        }
    )


def _with_restored_text(
    batch: pa.RecordBatch, settings: InfillingSettings
) -> pa.RecordBatch:
    data, offsets = get_string_buffers(batch["output"])
    is_plain, is_psm, is_spm = (_has_form(batch, form) for form in (PLAIN, PSM, SPM))
    sentinel_positions = [
        pc.find_substring(batch["output"], sentinel).fill_null(-1).to_numpy()
        for sentinel in settings.sentinels
    ]
    prefix_pos, middle_pos, suffix_pos = sentinel_positions
    first_pos, second_pos = np.where(
        is_spm, [suffix_pos, prefix_pos], [prefix_pos, suffix_pos]
    )
    is_transformed = (
        (is_psm | is_spm)
        & (first_pos == 0)
        & (first_pos < second_pos)
        & (second_pos < middle_pos)
    )

    starts = (sentinel_positions + _sentinel_sizes(settings)) * is_transformed
    lengths = np.diff(offsets)
    ends = (
        np.array(
            [
                np.where(is_spm, middle_pos, suffix_pos),
                lengths,
                np.where(is_spm, prefix_pos, middle_pos),
            ]
        )
        * is_transformed
    )
    ends[0, is_plain] = lengths[is_plain]
    sizes = ends - starts
    texts = to_binary_array(
        data[_compute_output_positions(sizes, offsets[:-1] + starts)],
        np.append(0, sizes.sum(axis=0).cumsum()),
    )
    is_valid = pc.and_(is_plain | is_transformed, batch["output"].is_valid())
    return batch.append_column(
        "restored", pc.if_else(is_valid, texts.view(pa.string()), None)
    )


def _compute_output_positions(
    sizes: np.ndarray, target_offsets: np.ndarray
) -> np.ndarray:
    """Compute each text byte's output position from sizes and target offsets indexed by (segment, text)."""
    sizes, target_offsets = sizes.T[sizes.T > 0], target_offsets.T[sizes.T > 0]
    starts = sizes.cumsum() - sizes
    shifts = np.zeros(sizes.sum(), np.int32)
    shifts[starts] = np.diff(target_offsets - starts, prepend=0)
    np.cumsum(shifts, out=shifts)
    return np.add(shifts, np.arange(len(shifts), dtype=np.int32), out=shifts)


def _has_form(batch: pa.RecordBatch, form: str) -> np.ndarray:
    return pc.equal(batch["form"], form).fill_null(False).to_numpy(zero_copy_only=False)


def _sentinel_sizes(settings: InfillingSettings) -> np.ndarray:
    return np.array([[len(sentinel.encode())] for sentinel in settings.sentinels])
