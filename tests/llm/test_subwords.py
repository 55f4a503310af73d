import base64
import os

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from doseline.llm.subwords import (
    DEFAULT_VOCABULARY,
    SPLIT_PATTERN,
    VOCABULARY_DIR_ENV_VAR,
)
from doseline.llm.texts import WHITE_SPACE, Words, build_translation_table
from tests.llm.corpus import EDGE_CASE_TEXTS

AWKWARD_TEXTS = st.lists(
    st.text(" \n\t\r\0\x1f\x85  　'stéà€1.😀"), min_size=1, max_size=4
)


@pytest.fixture(scope="module")
def plain_encoder():
    with open(
        os.path.join(os.environ[VOCABULARY_DIR_ENV_VAR], DEFAULT_VOCABULARY), "rb"
    ) as vocab_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, vocab_file)
        }
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@given(AWKWARD_TEXTS)
@settings(max_examples=500, deadline=None, database=None)
def test_encoding_with_word_deduplication_matches_tiktoken(
    vocabulary, plain_encoder, texts
):
    token_ids, offsets = vocabulary.encode([text.encode() for text in texts])
    actual = [token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        [*plain_encoder.encode_ordinary(text), vocabulary.end_id] for text in texts
    ]


@pytest.mark.parametrize(
    "text", [*EDGE_CASE_TEXTS[1:], " " * 50_000, "a😀" * 5_000], ids=len
)
def test_encode_decode_round_trip(vocabulary, text):
    token_ids, _ = vocabulary.encode([text.encode()])
    assert vocabulary.decode(token_ids) == text
    assert token_ids.tolist().index(vocabulary.end_id) == len(token_ids) - 1


def test_word_hashes_distinguish_single_byte_differences():
    words = {b"a" * length for length in range(1, 90)} | {
        b"a" * position + b"\0" + b"a" * 9 for position in range(80)
    }
    hashes = (
        Words(
            [b" ".join(words), b"\n".join(words).upper()],
            build_translation_table(WHITE_SPACE),
        )
        .hashes()
        .tolist()
    )
    assert len(set(hashes)) == len(words)
    assert hashes[: len(words)] == hashes[len(words) :]
