"""Interpolated Kneser-Ney models of character 4-grams, stored in sorted hash arrays.

Each n-gram packs four 16-bit symbols into one 64-bit word, with the earliest in the high bits. Its context
and shorter suffixes are extracted with shifts and masks, and its hash is a bijection, so lookups never collide.
"""

import unicodedata
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np

ORDER = 4
SYMBOL_BITS = 16

_SPACE_CODE_POINT = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WINDOW_CHARS = 1 << 20


class HashArray(NamedTuple):
    """A lookup table sorted by key hash for binary search."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "HashArray":
        hashes = keys * _HASH_MULTIPLIER
        order = np.argsort(hashes)
        return cls(hashes[order], values[order].astype(np.float32))

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        hashes = keys * _HASH_MULTIPLIER
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


class CharacterModel(NamedTuple):
    """Discounted n-gram probabilities (`direct`) and context backoff weights (`passed_down`), by order from 1."""

    direct: list[HashArray]
    passed_down: list[HashArray]

    @classmethod
    def fit(cls, ngrams: np.ndarray, counts: np.ndarray) -> "CharacterModel":
        """Fit the model from distinct highest-order n-grams. Lower orders use continuation counts."""
        discounted_probs, backoff_weights = [], []
        for order in range(ORDER, 0, -1):
            n_singletons = np.count_nonzero(counts == 1)
            n_doubletons = np.count_nonzero(counts == 2)
            discount = (n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2)
            contexts, context_indices, n_successors = np.unique(
                ngrams >> SYMBOL_BITS, return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_indices, counts)
            discounted_probs.insert(
                0, HashArray.of(ngrams, (counts - discount) / totals[context_indices])
            )
            backoff_weights.insert(
                0, HashArray.of(contexts, discount * n_successors / totals)
            )
            ngrams, counts = np.unique(
                _ngram_suffix(ngrams, order - 1), return_counts=True
            )
        return cls(discounted_probs, backoff_weights)

    def surprisal(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the surprisal, in bits, of each n-gram's last symbol given its context."""
        probability = np.full(len(ngrams), 2.0**-SYMBOL_BITS)
        for order, (discounted_probs, backoff_weights) in enumerate(
            zip(self.direct, self.passed_down), start=1
        ):
            suffix = _ngram_suffix(ngrams, order)
            probability = (
                discounted_probs.get(suffix, 0.0)
                + backoff_weights.get(suffix >> SYMBOL_BITS, 1.0) * probability
            )
        return -np.log2(probability)


@cache
def symbol_table() -> np.ndarray:
    """Map each code point to a symbol: letters and marks are lowercased, and everything else becomes a space.

    Letters outside the Basic Multilingual Plane share the 2,048 otherwise unused symbols in the surrogate range.
    """
    table = np.full(0x110000, _SPACE_CODE_POINT, np.uint16)
    for code_point in range(len(table)):
        if unicodedata.category(chr(code_point))[0] in "LM":
            lower = ord(chr(code_point).lower()[0])
            table[code_point] = lower if lower < 0x10000 else 0xD800 + lower % 0x800
    return table


def iter_ngrams(text: str, symbol_lookup: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the n-grams ending at each letter and after each word, processing the text in bounded windows."""
    history = np.array([0] * (ORDER - 2) + [_SPACE_CODE_POINT], np.uint16)
    for start in range(0, len(text) + 1, _WINDOW_CHARS):
        window = text[start : start + _WINDOW_CHARS]
        window += " " * (len(window) < _WINDOW_CHARS)
        symbols = np.concatenate(
            [
                history,
                symbol_lookup.take(np.frombuffer(window.encode("utf-32-le"), "<u4")),
            ]
        )
        keep_mask = symbols != _SPACE_CODE_POINT
        keep_mask[1:] |= keep_mask[:-1].copy()
        keep_mask[: ORDER - 1] = True
        symbols = symbols[keep_mask]
        history = symbols[1 - ORDER :]
        if len(symbols) >= ORDER:
            # Read the packed n-grams as a strided view of overlapping big-endian 64-bit words.
            yield np.ndarray(
                len(symbols) - ORDER + 1, ">u8", symbols.astype(">u2"), strides=2
            ).astype(np.uint64)


def _ngram_suffix(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & np.uint64((1 << SYMBOL_BITS * order) - 1)
