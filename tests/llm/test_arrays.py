"""Tests for word splitting, hashing, chunking, and kernel behavior on null or near-empty input."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paysieve.llm import line_dedup, substring_dedup
from paysieve.llm.arrays import WHITESPACE_CHARS, Words, iter_chunks
from paysieve.llm.bpe import Encoder, build_vocabulary_tables
from paysieve.llm.domains import TRIGRAM_BITS, DomainClassifier
from paysieve.llm.minhash import MinMaxHasher
from paysieve.llm.pretokenizer import Pretokenizer
from paysieve.llm.toxicity import ToxicityModel

BYTE_ENCODER = Encoder(
    *build_vocabulary_tables({bytes([byte]): byte for byte in range(256)}),
    Pretokenizer.build(),
)
KERNELS = {
    "sketch": MinMaxHasher().sketch,
    "anchors": lambda texts: substring_dedup._anchor_runs(texts, 13, 7),
    "line_keys": lambda texts: line_dedup._line_keys(texts, 20),
    "encode": BYTE_ENCODER.encode_and_verify,
    "toxicity": ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 0.0)._scores,
    "domains": DomainClassifier(
        ("a", "b"), np.zeros((2**TRIGRAM_BITS + 1, 2))
    ).describe_chunk,
    "no_domains": DomainClassifier(
        (), np.zeros((2**TRIGRAM_BITS + 1, 0))
    ).describe_chunk,
}


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.none()
        | st.text(f"{WHITESPACE_CHARS}\x00\x1c\x85é" + "ab" * 20, max_size=60),
        max_size=6,
    )
)
def test_words_split_on_whitespace_and_hashes_match_iff_words_are_equal(texts):
    words = Words.of(pa.array(["left out", *texts])[1:])
    expected = [(text or "").encode().split() for text in texts]
    actual = [
        words.data[start:end].tobytes() for start, end in zip(words.starts, words.ends)
    ]
    assert (actual, words.counts().tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )
    assert (
        len(set(zip(actual, words.hashes())))
        == len(set(actual))
        == len(set(words.hashes()))
    )


def test_chunking_preserves_row_boundaries_and_order(monkeypatch):
    monkeypatch.setattr("paysieve.llm.arrays.CHUNK_SIZE", 200)
    texts = ["a" * 1000, None, "", "b", "c" * 150, "d"]
    chunks = [chunk.to_pylist() for chunk in iter_chunks(pa.array(texts))]
    assert sum(chunks, []) == texts and chunks[0] == texts[:1] and len(chunks) > 2


@pytest.mark.parametrize("kernel", KERNELS)
def test_kernel_returns_non_null_result_per_row_for_near_empty_input(kernel):
    for texts in ([None], [""], [" \n"], ["'"], [None, "", None], ["", "x", ""]):
        result = KERNELS[kernel](pa.array(texts, pa.string()))
        result.validate(full=True)
        assert len(result) == len(texts) and not result.null_count
