"""Byte-level BPE encoding using a word trie, and decoding.

Dropping the last token of a word's encoding gives the encoding of a shorter prefix, so storing the
last token of each prefix determines all encodings. The distinct words in each batch are inserted into
a trie, which is traversed depth-first to derive each node's last token from those of its ancestors.
Shared prefixes are encoded only once. No shuffle is required.
"""

import json
import re
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, lru_cache, partial
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from thawline.llm.batches import iter_values
from thawline.llm.documents import text_or_empty

# The byte-level pre-tokenization pattern. L, N and S are placeholders for letters, numbers and whitespace.
_WORD_PATTERN_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)

_WORDS_PER_TRIE = 250_000
_PAIR_CACHE_SIZE = 100_000
_ROWS_PER_BATCH = 256
_NO_TOKEN = -1


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE tokenizer stored as lookup tables indexed by token id."""

    spellings: list[bytes]
    merges: list[tuple[int, int]]
    merge_of: list[int]
    special: dict[str, int]
    basic_words: str
    any_words: str


def read_vocabulary(path: str | Path) -> Vocabulary:
    """Load a `tokenizer.json`, rejecting unsupported tokenizer types. Executors do not need access to the file."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    _validate_byte_level_spec(spec)
    ids = spec["model"]["vocab"]
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    token_bytes = [b""] * (max((ids | special).values()) + 1)
    char_to_byte = _build_byte_alphabet()
    for token, token_id in (ids | special).items():
        token_bytes[token_id] = (
            token.encode()
            if token in special
            else bytes(map(char_to_byte.__getitem__, token))
        )
    pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in spec["model"]["merges"]
    ]
    merge_ranks = [_NO_TOKEN] * len(token_bytes)
    for rank, (left, right) in enumerate(pairs):
        has_undefined_part = any(
            len(part) > 1 and merge_ranks[ids[part]] == _NO_TOKEN
            for part in (left, right)
        )
        if has_undefined_part or merge_ranks[ids[left + right]] != _NO_TOKEN:
            raise ValueError(
                "each token must come from exactly one merge of earlier tokens"
            )
        merge_ranks[ids[left + right]] = rank
    merges = [(ids[left], ids[right]) for left, right in pairs]
    return Vocabulary(
        token_bytes, merges, merge_ranks, special, *_build_word_patterns()
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row of `docs` into `doc_id`, `n_tokens` and `ids`, exactly matching the `tokenizers` library.

    `ids` is an array, or a binary value of little-endian 32-bit integers if `packed` is set. `round_trip`
    adds a `decoded` column with the ids decoded back to text. Special token strings map to their ids, and
    null text is treated as empty. Rows are encoded independently, so duplicates and null doc ids pass
    through. Texts are never truncated, and empty input produces no rows.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TrieEncoder(vocabulary)
        token_bytes = pa.array(vocabulary.spellings)
        for batch in batches:
            for start, ids in encoder.encode_texts(batch["text"]):
                columns = {
                    "doc_id": batch["doc_id"].slice(start, len(ids)),
                    "n_tokens": ids.value_lengths().cast(pa.int64()),
                    "ids": _pack_ids(ids) if packed else ids,
                }
                yield pa.record_batch(
                    columns
                    | ({"decoded": _decode_ids(ids, token_bytes)} if round_trip else {})
                )

    schema = (
        f"doc_id long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
        + ", decoded string" * round_trip
    )
    return docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    ).mapInArrow(encode_batches, schema)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode packed or unpacked `ids`, returning `doc_id` and `text`.

    Special tokens are included in the output. Unknown and null ids are skipped, and invalid UTF-8
    is replaced with U+FFFD. A null list is treated as empty.
    """
    vocab_bytes = vocabulary.spellings

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token_bytes = pa.array(vocab_bytes)
        for ids in batches:
            chunks = (
                ids.slice(start, _ROWS_PER_BATCH)
                for start in range(0, len(ids), _ROWS_PER_BATCH)
            )
            yield pa.concat_arrays(
                [_decode_ids(_unpack_ids(chunk), token_bytes) for chunk in chunks]
            )

    return encoded.select("doc_id", decode_batches("ids").alias("text"))


class TrieEncoder:
    """Encodes batches of texts inside a task."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._rank = {pair: rank for rank, pair in enumerate(vocabulary.merges)}
        self._length = [len(raw_bytes) for raw_bytes in vocabulary.spellings]
        self._token = {
            raw_bytes: token
            for token, raw_bytes in enumerate(vocabulary.spellings)
            if len(raw_bytes) == 1 or vocabulary.merge_of[token] != _NO_TOKEN
        }
        longest_first = sorted(vocabulary.special, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._basic_words = re.compile(vocabulary.basic_words)
        self._any_words = re.compile(vocabulary.any_words)
        self._reached: dict[int, bool] = {}

    def encode_texts(self, texts: pa.Array) -> Iterator[tuple[int, pa.ListArray]]:
        """Encode texts in batches, yielding each batch's first row index and its token ids."""
        offset = 0
        while offset < len(texts):
            words, occurrences, row_ends = self._read_words(texts.slice(offset))
            encodings = self._encode_words(words)
            words.clear()
            for start in range(0, len(row_ends) - 1, _ROWS_PER_BATCH):
                ends = row_ends[start : start + _ROWS_PER_BATCH + 1]
                per_word = encodings.take(occurrences[ends[0] : ends[-1]])
                yield offset + start, pa.ListArray.from_arrays(
                    per_word.offsets.take(ends - ends[0]), per_word.values
                )
            offset += len(row_ends) - 1

    def _read_words(
        self, texts: pa.Array
    ) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Pre-tokenize whole texts until a trie is full. Return distinct words, word ids in order, and row offsets."""
        # Special tokens get the first word ids. They are split out of the texts first, so no word collides with one.
        word_ids = defaultdict(
            count(len(self._vocabulary.special)).__next__,
            zip(self._vocabulary.special, count()),
        )
        occurrences, row_ends = array("i"), [0]
        for text in iter_values(texts):
            for i, part in enumerate(self._special.split(text)):
                occurrences.extend(
                    map(word_ids.__getitem__, [part] if i % 2 else self._split(part))
                )
            row_ends.append(len(occurrences))
            if len(word_ids) >= _WORDS_PER_TRIE:
                break
        return (
            [word.encode() for word in word_ids],
            np.asarray(occurrences),
            np.array(row_ends),
        )

    def _split(self, text: str) -> list[str]:
        has_non_bmp_chars = len(text.encode("utf-16-le")) > 2 * len(text)
        return (self._any_words if has_non_bmp_chars else self._basic_words).findall(
            text
        )

    def _encode_words(self, words: list[bytes]) -> pa.ListArray:
        """Return each word's token ids. The trie is built and traversed one subtree at a time to bound memory."""
        special = list(self._vocabulary.special.values())
        tokens = array("i", special)
        ends = array("i", range(len(special) + 1))
        order = array("i", range(len(special)))
        is_compatible = lru_cache(_PAIR_CACHE_SIZE)(self._compatible)
        subtrees = defaultdict(partial(array, "i"))
        for word_id in range(len(special), len(words)):
            subtrees[words[word_id][:3]].append(word_id)
        for subtree in subtrees.values():
            for word_id, encoding in self._walk(
                _build_trie(words, subtree), words, is_compatible
            ):
                tokens.extend(encoding)
                ends.append(len(tokens))
                order.append(word_id)
        return pa.ListArray.from_arrays(np.asarray(ends), np.asarray(tokens)).take(
            np.argsort(order)
        )

    def _walk(
        self, trie: dict, words: list[bytes], is_compatible: Callable
    ) -> Iterator[tuple[int, list[int]]]:
        """Yield (word id, token ids) depth-first. `last_tokens[n]` is the last token of the path's first n bytes."""
        get_token = self._token.get
        token_lengths = self._length
        last_tokens, stack = [_NO_TOKEN], [(trie, b"", 0)]
        while stack:
            node, path, depth = stack.pop()
            del last_tokens[depth + 1 :]
            for end in range(depth + 1, len(path) + 1):
                # Exactly one token ending here is compatible with its prefix. It usually extends the previous token.
                start = end - 1 - token_lengths[last_tokens[-1]] if end > 1 else 0
                attempts = 0
                while (
                    token := get_token(path[start:end])
                ) is None or not is_compatible(last_tokens[start], token):
                    attempts += 1
                    start = end - attempts
                last_tokens.append(token)
            if isinstance(node, dict):
                stack += [
                    (
                        child,
                        path + edge if isinstance(child, dict) else words[child],
                        len(path),
                    )
                    for edge, child in node.items()
                ]
            else:
                encoding, end = [], len(path)
                while end:
                    encoding.append(token := last_tokens[end])
                    end -= token_lengths[token]
                yield node, encoding[::-1]

    def _compatible(self, left: int, right: int) -> bool:
        """Check whether BPE can produce `right` directly after `left`, or at the start of a word."""
        return self._reachable(right) and (
            left == _NO_TOKEN or self._stay_apart(left, right, len(self._rank))
        )

    def _reachable(self, token: int) -> bool:
        """Check whether a token's bytes encode to that token. Always true unless the trained vocabulary was edited."""
        rank = self._vocabulary.merge_of[token]
        if rank == _NO_TOKEN:
            return True
        if token not in self._reached:
            parts = self._vocabulary.merges[rank]
            self._reached[token] = all(
                map(self._reachable, parts)
            ) and self._stay_apart(*parts, rank)
        return self._reached[token]

    def _stay_apart(self, left: int, right: int, rank_limit: int) -> bool:
        """Check that no merge across the token boundary takes priority, by undoing adjacent merges latest first."""
        merges = self._vocabulary.merges
        merge_ranks = self._vocabulary.merge_of
        while self._rank.get((left, right), rank_limit) >= rank_limit:
            if merge_ranks[left] > merge_ranks[right]:
                rank_limit = merge_ranks[left]
                left = merges[merge_ranks[left]][1]
            elif merge_ranks[right] != _NO_TOKEN:
                # Merges of equal rank apply left to right, and the boundary is to the left of this one.
                rank_limit = merge_ranks[right] + 1
                right = merges[merge_ranks[right]][0]
            else:
                return True
        return False


def _build_trie(words: list[bytes], numbers: Iterator[int]) -> dict:
    """Build a trie of dicts keyed by byte. An empty key ends a word; a unique suffix is stored as just its word id."""
    root: dict = {}
    for word_id in numbers:
        node, word, depth = root, words[word_id], 0
        while (
            child := node.setdefault(edge := word[depth : depth + 1], word_id)
        ) is not word_id:
            depth += 1
            if not isinstance(child, dict):
                child = node[edge] = {words[child][depth : depth + 1]: child}
            node = child
    return root


def _pack_ids(ids: pa.ListArray) -> pa.Array:
    offsets = ids.offsets.to_numpy() * np.int32(4)
    values = ids.values.to_numpy().astype("<u4")
    return pa.Array.from_buffers(
        pa.binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def _unpack_ids(ids: pa.Array) -> pa.ListArray:
    if pa.types.is_list(ids.type):
        return ids
    return pa.array(
        [np.frombuffer(packed or b"", "<i4") for packed in ids.to_pylist()],
        pa.list_(pa.int32()),
    )


def _decode_ids(ids: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    tokens = ids.flatten()
    valid_ids = pc.if_else(
        pc.and_(pc.greater_equal(tokens, 0), pc.less(tokens, len(token_bytes))),
        tokens,
        None,
    )
    offsets = np.concatenate(
        [[0], ids.value_lengths().fill_null(0).to_numpy().cumsum()]
    )
    joined = pc.binary_join(
        pa.ListArray.from_arrays(offsets, token_bytes.take(valid_ids).fill_null(b"")),
        b"",
    )
    return pa.array(
        [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
    )


def _validate_byte_level_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in spec["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
    if not _build_byte_alphabet().keys() <= model["vocab"].keys():
        raise ValueError("the vocabulary lacks a token for some byte")


def _build_byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable bytes represent themselves; others use code points from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = (byte for byte in range(256) if byte not in printable)
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + i): byte for i, byte in enumerate(non_printable)
    }


@cache
def _build_word_patterns() -> tuple[str, str]:
    """Build pre-tokenization patterns for the Basic Multilingual Plane (much faster) and for arbitrary text.

    Regex engines follow different Unicode versions, so the three character classes are derived from
    the `tokenizers` library's engine. All of their members are in the first four planes.
    """
    characters = "".join(
        "!" if 0xD800 <= code_point < 0xE000 else chr(code_point)
        for code_point in range(0x40000)
    )
    ranges = {
        name: [
            span
            for _, span in Split(
                Regex(f"[^{char_class}]+"), "removed"
            ).pre_tokenize_str(characters)
        ]
        for name, char_class in {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}.items()
    }

    def build_pattern(code_point_limit: int) -> str:
        char_classes = {
            name: "".join(
                f"\\U{start:08x}-\\U{end - 1:08x}"
                for start, end in spans
                if start < code_point_limit
            )
            for name, spans in ranges.items()
        }
        return _WORD_PATTERN_TEMPLATE.format(**char_classes)

    return build_pattern(0x10000), build_pattern(len(characters))
