"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import os
import random
from itertools import pairwise

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from paysieve.llm.arrays import flatten_to_bytes
from paysieve.llm.bpe import Encoder, decode_ids, read_ranks, build_vocabulary_tables
from paysieve.llm.jobs import MULTILINGUAL_RANKS, load_multilingual_codec
from paysieve.llm.pretokenizer import Pretokenizer
from tests.llm.corpus import make_documents_df, random_text

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_CHARS = "'''   stmdrevllS\n\t\r\x1c\x85 　é字😀́\x001²Ⅷ.!"
PRETOKENIZER = Pretokenizer.build()


@pytest.fixture(scope="module")
def ranks(spark):
    return read_ranks(
        spark, os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS)
    )


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "multilingual", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def encoder(ranks):
    return Encoder(*build_vocabulary_tables(ranks), PRETOKENIZER)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=12), min_size=1, max_size=8))
def test_pretokenizer_matches_reference_regex(texts):
    data, bounds = flatten_to_bytes(pa.array(texts))
    piece_offsets = [*PRETOKENIZER.piece_starts(data, bounds), len(data)]
    pieces = [
        data[start:end].tobytes().decode() for start, end in pairwise(piece_offsets)
    ]
    assert pieces == [piece for text in texts for piece in regex.findall(PATTERN, text)]


def test_token_ids_match_tiktoken_across_cache_evictions(encoder, library, monkeypatch):
    monkeypatch.setattr("paysieve.llm.bpe.CACHE_BYTES", 0)
    rng = random.Random(1)
    unicode_chars = [
        chr(codepoint)
        for codepoint in range(0x20000)
        if not 0xD800 <= codepoint < 0xE000
    ]
    for alphabet in (EDGE_CASE_CHARS, "ab", "etaoinshrü", "01", " \n", unicode_chars):
        texts = [
            "".join(rng.choices(alphabet, k=rng.randrange(150))) for _ in range(400)
        ]
        assert encoder.encode(pa.array(texts)).field("ids").to_pylist() == list(
            map(library.encode_ordinary, texts)
        )


def test_rejects_unknown_token_id_and_incomplete_vocabulary(ranks):
    with pytest.raises(ValueError, match="no token"):
        decode_ids(pa.array([[1, None]]), pa.array([b"a", b"b"]))
    with pytest.raises(ValueError, match="256 bytes"):
        build_vocabulary_tables({b"a": 0})


def test_round_trip_preserves_text_and_offsets_match_token_boundaries(spark, library):
    texts = [
        None,
        "",
        " ",
        "it's <|endoftext|>  we'll\n\n字😀",
        "same",
        "same",
        "a" * 20_000,
        random_text(1, 200_000),
    ]
    codec = load_multilingual_codec(spark)
    encoded_df = make_documents_df(spark, [(None, text) for text in texts]).select(
        "text", codec.encode("text").alias("tokens")
    )
    rows = encoded_df.select(
        "text", "tokens.*", codec.decode("tokens.ids").alias("decoded")
    ).collect()
    assert len(rows) == len(texts)
    for text, ids, offsets, decoded in rows:
        assert ids == library.encode_ordinary(text or "")
        assert decoded == (text or "").encode()
        assert [
            decoded[start:end] for start, end in pairwise([*offsets, None])
        ] == library.decode_tokens_bytes(ids)
    assert make_documents_df(spark, []).select(codec.encode("text")).collect() == []
