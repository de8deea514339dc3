"""Test token counts for each tokenizer type against its reference library on full texts. All texts are synthetic."""

import base64
import json
import os
import subprocess
import sys
from functools import partial
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from tests.llm.corpus import (
    DOCS_SCHEMA,
    SYLLABLES,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_sorted_rows
from thawline.llm.pretokens import WordPreTokenizer
from thawline.llm.token_counts import count_tokens
from thawline.llm.tokenizations import RANK_PATTERN, read_tokenizer_spec

TOKENIZER_FILES = [
    "byte_bpe_50k.json",
    "word_bpe_49k.json",
    "piece_bpe_32k.model",
    "byte_bpe_multi_50k.tiktoken",
]
TEXT_FRAGMENTS = [
    *"'sA1 \n\t\r.é語🙂Σс▁\x00\x1c\x85\xa0\u0301\u2003\u3000",
    " ",
    "  ",
    " the",
    "'ll",
    "<s>",
    "<|endoftext|>",
]
ROWS = [
    *enumerate(
        [
            None,
            "",
            " ",
            "a ",
            "  a  ",
            "a▁ b ▁▁c",
            "a \n \n b",
            "a <|endoftext|> b</s>",
            "x" * 23,
            "語" * 900,
        ]
    ),
    *enumerate(
        (
            generate_text(n, 40, language) + " "
            for n in range(5)
            for language in SYLLABLES
        ),
        100,
    ),
    *((doc_id, "one row, several times") for doc_id in (200, 200, None)),
    (300, generate_text("long", 30_000) + " " * 500),
]


def get_tokenizer_path(filename):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return Path(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module", params=TOKENIZER_FILES)
def path(request):
    return get_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def tokenization(path):
    return read_tokenizer_spec(path)


@pytest.fixture(scope="module")
def length(tokenization):
    return tokenization.new_encoder()


@pytest.fixture(scope="module")
def encode(path):
    if path.suffix == ".json":
        return partial(Tokenizer.from_file(str(path)).encode, add_special_tokens=False)
    if path.suffix == ".model":
        return SentencePieceProcessor(model_file=str(path)).encode
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    return Encoding(
        "whole", pat_str=RANK_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_counts_match_reference_on_edge_cases_without_shuffle(
    table, tokenization, encode
):
    counts_df = count_tokens(
        with_conflicting_columns(table(DOCS_SCHEMA, ROWS)).coalesce(2), tokenization
    )
    assert_rows_equal(
        counts_df.select("doc_id", "n_tokens"),
        [(doc_id, len(encode(text or ""))) for doc_id, text in ROWS],
    )
    assert "Exchange" not in get_physical_plan(counts_df)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_tokens_do_not_cross_pretoken_boundaries(tokenization, length, encode, texts):
    pretokens, offsets = tokenization.splitter.split(pa.array(texts))
    counts = [
        sum(map(length, pretokens[start:end].to_pylist()))
        for start, end in pairwise(offsets)
    ]
    assert counts == [len(encode(text)) for text in texts]


def test_pickled_tokenizer_runs_on_worker_without_thawline(tokenization):
    def count_sample_tokens():
        return sum(
            map(
                tokenization.new_encoder(),
                tokenization.splitter.split(pa.array(["a b"]))[0].to_pylist(),
            )
        )

    worker_script = "import pickle, sys; sys.modules['thawline'] = None; print(pickle.load(sys.stdin.buffer)())"
    assert (
        int(
            subprocess.check_output(
                [sys.executable, "-c", worker_script],
                input=cloudpickle.dumps(count_sample_tokens),
            )
        )
        == 2
    )


def test_word_pretokenizer_preserves_leading_whitespace():
    words, offsets = WordPreTokenizer(leading_blank=True).split(
        pa.array(["skipped", "ab  с d\xa0 e", "", " "])[1:]
    )
    assert [*map(bytes.decode, words.to_pylist())] == [" ab", "  с", " d\xa0 e", "  "]
    assert offsets.tolist() == [0, 3, 3, 4]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_prefix_space_is_not_added_to_null_or_empty_text(table, rows):
    counts_df = count_tokens(
        table(DOCS_SCHEMA, rows),
        read_tokenizer_spec(get_tokenizer_path("piece_bpe_32k.model")),
    )
    assert collect_sorted_rows(counts_df) == [
        (doc_id, 0, 0, False) for doc_id, _ in rows
    ]


def test_rejects_non_additive_tokenizers_and_unknown_file_types(tmp_path):
    spec = json.loads(
        get_tokenizer_path("word_bpe_49k.json").read_text(encoding="utf-8")
    )
    (tmp_path / "unsplit.json").write_text(json.dumps(spec | {"pre_tokenizer": None}))
    # The appended protobuf bytes enable the normaliser's remove_extra_whitespaces field.
    (tmp_path / "squeezing.model").write_bytes(
        get_tokenizer_path("piece_bpe_32k.model").read_bytes() + b"\x1a\x02\x20\x01"
    )
    for filename, error_pattern in (
        ("unsplit.json", "each word"),
        ("squeezing.model", "leading blank"),
        ("words.txt", "must end"),
    ):
        with pytest.raises(ValueError, match=error_pattern):
            read_tokenizer_spec(tmp_path / filename)
