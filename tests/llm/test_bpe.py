"""Test the BPE trie encoder and the decoder against the reference `tokenizers` library."""

import hashlib
import json
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    DOCS_SCHEMA,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
    write_table,
)
from tests.support import assert_rows_equal, collect_sorted_rows
from thawline.llm import bpe, queries

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer folder"
)

TEXTS = [
    None,
    "",
    " ",
    "It's 12 °C.\n\n  Hello<|endoftext|> 世界 😀 \x00\x1c x  ",
    "a" * 30_001,
    generate_text(0, 50_000),
]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.TrieEncoder(vocabulary)


def assert_same_ids(encoder, reference_tokenizer, texts):
    actual = [
        ids
        for _, rows in encoder.encode_texts(pa.array(texts, pa.string()))
        for ids in rows.to_pylist()
    ]
    assert actual == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_all_tokens_and_sampled_pairs_match_reference(encoder, library, vocabulary):
    tokens = [
        token_bytes.decode(errors="ignore") for token_bytes in vocabulary.spellings
    ]
    pairs = map("".join, zip(tokens[::3], random.Random(0).sample(tokens, len(tokens))))
    assert_same_ids(encoder, library, [*tokens, *pairs])


def test_tokenization_matches_reference_across_unicode_planes(encoder, library):
    code_points = [
        code_point
        for code_point in range(1, 0x110000, 53)
        if not 0xD800 <= code_point < 0xE000
    ]
    assert_same_ids(
        encoder,
        library,
        [f"{chr(code_point)}'s {chr(code_point)}" for code_point in code_points],
    )


def test_encodes_batch_exceeding_trie_word_limit(encoder, library, monkeypatch):
    monkeypatch.setattr(bpe, "_WORDS_PER_TRIE", 50)
    assert_same_ids(encoder, library, [generate_text(n, n) for n in range(100)])


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("ab-=. 01é\n's") | st.text(), max_size=8))
def test_arbitrary_texts_match_reference(encoder, library, texts):
    assert_same_ids(encoder, library, texts)


@pytest.mark.parametrize("packed", [False, True])
def test_encode_decode_round_trips_without_shuffle(table, vocabulary, packed):
    rows = [*enumerate(TEXTS), (3, TEXTS[3]), (None, "x")]
    decoded_df = bpe.decode(
        bpe.encode(
            with_conflicting_columns(table(DOCS_SCHEMA, rows)),
            vocabulary,
            packed=packed,
        ),
        vocabulary,
    )
    assert "Exchange" not in get_physical_plan(decoded_df)
    assert_rows_equal(decoded_df, [(doc_id, text or "") for doc_id, text in rows])
    assert (
        collect_sorted_rows(
            bpe.decode(
                bpe.encode(table(DOCS_SCHEMA, []), vocabulary, packed=packed),
                vocabulary,
            )
        )
        == []
    )


def test_decoding_malformed_sequences_matches_reference(table, vocabulary, library):
    rng = random.Random(0)
    sequences = [rng.choices([*range(300), 50_256, 99_999], k=12) for _ in range(300)]
    encoded_df = table(
        "doc_id long, ids array<int>",
        [*enumerate(sequences), (-1, None), (-2, [None, -5, 64])],
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in sequences]
    assert_rows_equal(
        bpe.decode(encoded_df, vocabulary), [*enumerate(expected), (-1, ""), (-2, "a")]
    )


def test_token_report_hashes_token_ids_and_texts(spark, library, tmp_path):
    expected = []
    for doc_id, text in enumerate(TEXTS):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids, "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                *(
                    hashlib.sha256(data).hexdigest()
                    for data in (ids, (text or "").encode())
                ),
            )
        )
    folder = write_table(tmp_path, "documents", doc_id=range(len(TEXTS)), text=TEXTS)
    assert_rows_equal(queries.token_report(spark, folder), expected)


def test_token_unreachable_by_merges_is_not_emitted(library, tmp_path):
    spec = json.loads(library.to_str())
    byte_vocab = {
        token: token_id
        for token, token_id in spec["model"]["vocab"].items()
        if token_id < 256
    }
    spec["model"] |= {
        "vocab": byte_vocab | {"bc": 256, "ab": 257, "abc": 258},
        "merges": ["b c", "a b", "ab c"],
    }
    (tmp_path / "edited.json").write_text(json.dumps(spec | {"added_tokens": []}))
    custom_encoder = bpe.TrieEncoder(bpe.read_vocabulary(tmp_path / "edited.json"))
    assert_same_ids(
        custom_encoder,
        Tokenizer.from_file(str(tmp_path / "edited.json")),
        ["abc", "ab", "ababcbc"],
    )


def test_rejects_unsupported_tokenizer(library, tmp_path):
    spec = json.loads(library.to_str()) | {"normalizer": {"type": "Lowercase"}}
    (tmp_path / "lower.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError):
        bpe.read_vocabulary(tmp_path / "lower.json")
