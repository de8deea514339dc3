"""Vectorized pre-tokenization of text batches.

The byte-level pattern depends only on neighbouring characters, so token boundaries can be computed
with array operations, and the pre-tokens are zero-copy views of the batch's buffer.
"""

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from thawline.functions.arrow import get_string_buffers, to_binary_array
from thawline.functions.workers import get_worker_cache

# SentencePiece's space marker. It is treated as a space when it appears in a text.
SPACE_MARKER = "▁"

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = b"s", b"t", b"re", b"ve", b"m", b"ll", b"d"

# Letters, numbers and whitespace all lie in the first four Unicode planes.
_NUM_CLASSIFIED_CODE_POINTS = 0x40000
_MAX_UTF8_CHAR_BYTES = 4


class PreTokenizer:
    """Splits texts using byte-level tokenizer rules. Each of `special_tokens` becomes a separate pre-token."""

    def __init__(self, special_tokens: Iterable[str]) -> None:
        longest_first = sorted(map(str.encode, special_tokens), key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._classes = _get_character_classes()

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all pre-tokens as a binary array, and each text's start offset in it plus the final end offset."""
        content, text_offsets = get_string_buffers(texts)
        padded = np.append(content, np.zeros(_MAX_UTF8_CHAR_BYTES, np.uint8))
        text_spans = (
            zip(text_offsets.tolist(), text_offsets[1:].tolist())
            if self._special.search(padded)
            else []
        )
        special_spans = [
            match.span()
            for text_span in text_spans
            for match in self._special.finditer(padded, *text_span)
        ]

        is_boundary = np.zeros(len(padded), bool)
        is_boundary[text_offsets] = is_boundary[np.array(special_spans, np.intp)] = True
        is_start = self._starts(padded, is_boundary)
        for start, end in special_spans:
            is_start[start + 1 : end] = False
        token_offsets = np.flatnonzero(is_start[: len(content) + 1])
        return to_binary_array(content, token_offsets), np.searchsorted(
            token_offsets, text_offsets
        )

    def _starts(self, content: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that start a pre-token. Pre-tokens never cross a boundary in `is_boundary`."""
        lead_offsets, widths, code_points = _find_multibyte_characters(content)
        classes = self._classes[:256].take(content)
        multibyte_classes = self._classes.take(code_points, mode="clip")
        for offset in range(_MAX_UTF8_CHAR_BYTES):
            classes[lead_offsets[widths > offset] + offset] = multibyte_classes[
                widths > offset
            ]
        is_start = is_boundary.copy()
        is_space = classes == _SPACE
        is_start[1:] |= classes[1:] != classes[:-1]

        # Split off the last whitespace character before a word. If it is a space, attach it to the word.
        before_word = is_space[:-1] & ~is_space[1:] & ~is_boundary[1:]
        is_start[:-1] |= before_word & (content[:-1] < 0x80)
        is_start[lead_offsets] |= before_word[lead_offsets + widths - 1]
        is_start[1:] &= ~(before_word & (content[:-1] == ord(" ")))

        # An apostrophe that starts a pre-token is merged with a following contraction suffix, which ends the pre-token.
        apostrophes = np.flatnonzero(is_start & (content == ord("'")))
        for suffix in _CONTRACTIONS:
            suffix_offsets = apostrophes[:, None] + np.arange(1, len(suffix) + 1)
            match_starts = apostrophes[
                (
                    (content[suffix_offsets] == list(suffix))
                    & ~is_boundary[suffix_offsets]
                ).all(axis=1)
            ]
            is_start[match_starts + 1], is_start[match_starts + 1 + len(suffix)] = (
                False,
                True,
            )
        return is_start


class WordPreTokenizer:
    """Splits texts before each space not preceded by whitespace. `leading_blank` prepends a space to non-empty texts."""

    def __init__(self, *, leading_blank: bool = False) -> None:
        spaces = [
            *map(chr, np.flatnonzero(_get_character_classes() == _SPACE)),
            SPACE_MARKER,
        ]
        self._spaces = [int.from_bytes(space.encode(), "big") for space in spaces]
        self._leading_blank = leading_blank

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all words as a binary array, and each text's start offset in it plus the final end offset."""
        if self._leading_blank:
            texts = pc.if_else(
                pc.equal(pc.binary_length(texts), 0),
                texts,
                pc.binary_replace_slice(texts, 0, 0, " "),
            )
        content, text_offsets = get_string_buffers(texts)
        space_offsets = np.flatnonzero(content == ord(" "))

        # A whitespace character is at most three bytes long, so look back that far from each space.
        preceding_bytes = np.zeros(len(space_offsets), np.int32)
        follows_space = np.zeros(len(space_offsets), bool)
        for offset in range(3):
            preceding_bytes |= (
                content.take(space_offsets - offset - 1, mode="clip").astype(np.int32)
                << 8 * offset
            )
            follows_space |= np.isin(preceding_bytes, self._spaces, kind="sort")
        is_start = np.zeros(len(content) + 1, bool)
        is_start[text_offsets] = is_start[space_offsets[~follows_space]] = True
        token_offsets = np.flatnonzero(is_start)
        return to_binary_array(content, token_offsets), np.searchsorted(
            token_offsets, text_offsets
        )


def _find_multibyte_characters(
    content: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the lead byte offsets, byte widths and code points of the non-ASCII characters in a UTF-8 buffer."""
    lead_offsets = np.flatnonzero(content >= 0xC0)
    lead_bytes = content[lead_offsets].astype(np.int32)
    widths = 2 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0)
    code_points = lead_bytes & (0x7F >> widths)
    for offset in range(1, _MAX_UTF8_CHAR_BYTES):
        code_points = np.where(
            widths > offset,
            code_points << 6 | content[lead_offsets + offset] & 0x3F,
            code_points,
        )
    return lead_offsets, widths, code_points


def _get_character_classes() -> np.ndarray:
    """Return the character classes, cached per process. A `functools.cache` function would be sent to executors by name only."""
    if "character_classes" not in get_worker_cache():
        get_worker_cache()["character_classes"] = _classify_characters()
    return get_worker_cache()["character_classes"]


def _classify_characters() -> np.ndarray:
    """Classify each code point using the Unicode version of the tokenizer's regex engine."""
    characters = "".join(
        "!" if 0xD800 <= code_point < 0xE000 else chr(code_point)
        for code_point in range(_NUM_CLASSIFIED_CODE_POINTS)
    )
    classes = np.full(len(characters), _OTHER, np.uint8)
    for char_class, pattern in {
        _LETTER: r"\p{L}",
        _NUMBER: r"\p{N}",
        _SPACE: r"\s",
    }.items():
        for _, (start, end) in Split(
            Regex(f"[^{pattern}]+"), "removed"
        ).pre_tokenize_str(characters):
            classes[start:end] = char_class
    return classes
