"""Tokenizer adapters for counting: split text at boundaries that no token crosses, then count tokens per pre-token.

Byte-level tokenizers split on their own pre-tokenization pattern. Other tokenizers split on word boundaries,
and a tokenizer file is rejected if that would change its token counts.
"""

import base64
import json
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import product
from pathlib import Path

import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer
from tokenizers.models import BPE

from thawline.llm.bpe import Vocabulary, read_vocabulary
from thawline.llm.pretokens import SPACE_MARKER, PreTokenizer, WordPreTokenizer

Encoder = Callable[[bytes], int]

# The byte-level pre-tokenization pattern. tiktoken rank files do not specify a pattern, so this one is assumed.
RANK_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# One character from each class that a normalizer or split pattern may handle differently.
_PROBE_CHARACTERS = "aZ7.' \n語Σ\u0301"


@dataclass(frozen=True)
class TokenizerSpec:
    """A pre-tokenizer (`splitter`) and a factory that workers call to create a per-pre-token token counter."""

    splitter: PreTokenizer | WordPreTokenizer
    new_encoder: Callable[[], Encoder]


def read_tokenizer_spec(path: str | Path) -> TokenizerSpec:
    """Read a tokenizer file. Executors do not need access to it.

    Supports Hugging Face tokenizers `.json` (byte-level BPE, or BPE with an end-of-word suffix), SentencePiece
    BPE `.model` without text normalization, and `.tiktoken` ranks that use `RANK_PATTERN`.
    """
    readers = {
        ".json": _read_tokenizer_json,
        ".model": _read_sentencepiece_model,
        ".tiktoken": _read_tiktoken_ranks,
    }
    path = Path(path)
    if path.suffix not in readers:
        raise ValueError(
            f"a tokenizer's file must end in one of {list(readers)}: {path}"
        )
    return readers[path.suffix](path)


def _read_tokenizer_json(path: Path) -> TokenizerSpec:
    config = json.loads(path.read_text(encoding="utf-8"))
    if not config["model"].get("end_of_word_suffix"):
        vocabulary = read_vocabulary(path)
        return TokenizerSpec(
            PreTokenizer(vocabulary.special), partial(_make_byte_encoder, vocabulary)
        )
    config_json = json.dumps(config | {"truncation": None, "padding": None})
    word_spec = TokenizerSpec(
        WordPreTokenizer(), partial(_make_word_encoder, config_json)
    )
    has_multiword_tokens = any(
        " " in token["content"] for token in config["added_tokens"]
    )
    if (
        config["model"].get("dropout")
        or has_multiword_tokens
        or not _is_token_count_additive(word_spec)
    ):
        raise ValueError(
            "a tokenizer with word ends must encode each word on its own, and always alike"
        )
    return word_spec


def _read_sentencepiece_model(path: Path) -> TokenizerSpec:
    model = path.read_bytes()
    processor = SentencePieceProcessor(model_proto=model)
    probe_text = f"  {''.join(map(chr, range(0xD800)))}  "
    preserves_text = processor.normalize(probe_text) == f" {probe_text}".replace(
        " ", SPACE_MARKER
    )
    pieces = map(processor.id_to_piece, range(len(processor)))
    has_multiword_tokens = any(
        re.search(f"[^{SPACE_MARKER}]{SPACE_MARKER}", piece) for piece in pieces
    )
    if has_multiword_tokens or not preserves_text or _is_unigram(processor):
        raise ValueError(
            "a piece model must be BPE, only add a leading blank, and have no piece that spans two words"
        )
    return TokenizerSpec(
        WordPreTokenizer(leading_blank=True),
        partial(_make_sentencepiece_encoder, model),
    )


def _read_tiktoken_ranks(path: Path) -> TokenizerSpec:
    lines = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    return TokenizerSpec(WordPreTokenizer(), partial(_make_tiktoken_encoder, ranks))


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Check for a unigram model, the only type that supports n-best encoding.

    Unigram scores accumulate over the text, so earlier words can affect how ties are broken.
    """
    try:
        processor.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return False
    return True


def _is_token_count_additive(tokenizer_spec: TokenizerSpec) -> bool:
    """Check that pre-token counts sum to the full text's count for every pair of probe characters around a space."""
    count_tokens = tokenizer_spec.new_encoder()
    for left, right in product(_PROBE_CHARACTERS, repeat=2):
        pretokens = tokenizer_spec.splitter.split(pa.array([f"a{left} {right}s"]))[
            0
        ].to_pylist()
        if sum(map(count_tokens, pretokens)) != count_tokens(b"".join(pretokens)):
            return False
    return True


def _make_byte_encoder(vocabulary: Vocabulary) -> Encoder:
    """Create a byte-level BPE token counter that represents bytes as Latin-1 characters."""
    tokens = [token_bytes.decode("latin-1") for token_bytes in vocabulary.spellings]
    merges = [(tokens[left], tokens[right]) for left, right in vocabulary.merges]
    model = BPE(
        {token: token_id for token_id, token in enumerate(tokens)},
        merges,
        cache_capacity=0,
    )
    special_tokens = set(map(str.encode, vocabulary.special))
    return lambda pretoken: (
        1
        if pretoken in special_tokens
        else len(model.tokenize(pretoken.decode("latin-1")))
    )


def _make_word_encoder(spec: str) -> Encoder:
    tokenizer = Tokenizer.from_str(spec)
    return lambda pretoken: len(
        tokenizer.encode(pretoken.decode(), add_special_tokens=False)
    )


def _make_sentencepiece_encoder(model: bytes) -> Encoder:
    """Create a SentencePiece token counter.

    Each pre-token's leading space is stripped because SentencePiece adds it back, unless the remainder is empty.
    """
    processor = SentencePieceProcessor(model_proto=model)
    return lambda pretoken: len(processor.encode(pretoken[1:].decode())) or 1


def _make_tiktoken_encoder(ranks: dict[bytes, int]) -> Encoder:
    encoding = Encoding(
        "ranks", pat_str=RANK_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda pretoken: len(encoding.encode_ordinary(pretoken.decode()))
