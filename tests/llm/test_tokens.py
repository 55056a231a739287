from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from stewardry.llm import tokens
from stewardry.llm.tokens import Encoder, vocabulary_file
from tests.llm.documents import generate_text

_TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0   　́'~.,7éΣİ漢😀\0",
    "  ",
    " ",
    "'s",
    "the",
    "<|endoftext|>",
]


@cache
def encoder_of(name: str) -> Encoder:
    return Encoder(Path(vocabulary_file(name).removeprefix("file://")).read_text())


def encode_to_ids(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    return [
        np.frombuffer(ids, encoder.dtype).tolist()
        for ids in encoder.encode(pa.array(texts, pa.binary()), 0)
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(plain_ids, name):
    encoder = encoder_of(name)
    reference_encode = plain_ids(name)

    @settings(deadline=None, max_examples=400)
    @given(
        st.lists(
            st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=20).map("".join)
            | st.text(),
            max_size=4,
        )
    )
    def assert_matches_reference(texts):
        assert encode_to_ids(encoder, texts) == [
            [*reference_encode(text), 0] for text in texts
        ]

    assert encoder.goes_by_word
    assert_matches_reference()


def test_full_word_cache_does_not_change_token_ids(plain_ids, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 0)
    text = generate_text(1, 2000)
    vocab_name = "byte_bpe_50k.json"
    assert (
        encode_to_ids(encoder_of(vocab_name), [text, text])
        == [[*plain_ids(vocab_name)(text), 0]] * 2
    )


def test_cross_word_merges_fall_back_to_full_text_encoding():
    # Synthetic vocabulary in which 'e' merges with the following space.
    encoder = Encoder(
        Tokenizer(models.BPE({"~": 0, "e": 1, " ": 2, "e ": 3}, [("e", " ")])).to_str()
    )
    assert not encoder.goes_by_word and encode_to_ids(encoder, ["e e"]) == [[3, 1, 0]]
