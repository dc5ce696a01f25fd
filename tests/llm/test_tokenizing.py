from base64 import b64decode
from collections import Counter
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, stored_rows
from tests.support import collect_sorted_rows
from tierflow.llm import queries
from tierflow.llm.byte_bpe import ByteBpe, Codec, decode, encode
from tierflow.llm.tokenizing import GPT2_PATTERN, JsonTokenizer, tokenizer_file

RANKS = tokenizer_file(queries.MULTILINGUAL_RANKS)

EDGE_CASE_TEXT = st.text(" \n\t\r\x0b\x1c\x85  　'sltdAé漢1².!ÿ")
TEXTS = st.lists(EDGE_CASE_TEXT | st.text(), min_size=1, max_size=6)


def build_tiktoken_encoding(ranks, pattern=GPT2_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def expected_ids():
    lines = map(bytes.split, Path(RANKS).read_bytes().splitlines())
    encoding = build_tiktoken_encoding(
        {b64decode(token): int(rank) for token, rank in lines}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def vocabulary():
    return ByteBpe.load(RANKS)


def test_codec_matches_tiktoken_and_round_trips_arbitrary_text(
    vocabulary, expected_ids
):
    codec = Codec(vocabulary)

    @settings(max_examples=500, deadline=None)
    @given(TEXTS)
    def check(texts):
        ids = codec.encode(pa.array(texts))
        assert ids.to_pylist() == list(map(expected_ids, texts))
        assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]

    check()


def test_unicode_character_classes_match_tiktoken(vocabulary, expected_ids):
    code_points = [*range(0x3400), *range(0xA000, 0xAC00), *range(0xF900, 0x20000)]
    texts = [f"a{chr(code_point)}'s  {chr(code_point)}" for code_point in code_points]
    assert Codec(vocabulary).encode(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_supports_non_contiguous_ranks_and_custom_pattern():
    ranks = {bytes([byte]): byte for byte in range(256)}
    ranks |= {b"aa": 300, b"a ": 301, b"aa a": 305, b" a": 302, b"a\xff": 299}
    texts = ["aaaaa aa a,aaa", ""]
    pattern = r"[^,]+|,"
    ids = Codec(ByteBpe.from_ranks(ranks, pattern)).encode(pa.array(texts))
    assert ids.to_pylist() == build_tiktoken_encoding(
        ranks, pattern
    ).encode_ordinary_batch(texts)
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpe.from_ranks({b"a": 0})


def test_edge_case_rows_round_trip(spark, vocabulary, expected_ids):
    encoded_df = encode(documents(spark, EDGE_CASE_DOCUMENTS), vocabulary)
    assert Counter((doc_id, *ids) for doc_id, ids in encoded_df.collect()) == Counter(
        (doc_id, *expected_ids(text)) for doc_id, text in EDGE_CASE_DOCUMENTS
    )
    assert Counter(collect_sorted_rows(decode(encoded_df, vocabulary))) == Counter(
        (doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_DOCUMENTS
    )
    assert decode(encode(documents(spark, []), vocabulary), vocabulary).isEmpty()


def test_unknown_ids_decode_to_replacement_character(spark, vocabulary):
    ids_df = spark.createDataFrame(
        [(1, None), (2, [-1, None, 10**6])], "doc_id long, ids array<int>"
    )
    assert collect_sorted_rows(decode(ids_df, vocabulary)) == [
        (1, b""),
        (2, "�".encode() * 3),
    ]


def test_query_hashes_token_ids_and_decoded_bytes(spark, recording, expected_ids):
    expected = set()
    for doc_id, text in stored_rows(recording, "documents", "doc_id", "text"):
        ids = expected_ids(text)
        digests = (
            sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), text)
        )
        expected.add((doc_id, len(ids), *digests))
    assert (
        set(collect_sorted_rows(queries.token_round_trip(spark, recording))) == expected
    )


def test_per_word_encoding_matches_full_text_encoding(tokenizer, library_ids):
    encoder = tokenizer.encoder()

    @settings(max_examples=500, deadline=None)
    @given(TEXTS)
    def check(texts):
        ids, offsets = encoder(pa.array(texts))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == list(map(library_ids, texts))

    assert tokenizer.is_gpt2_like
    check()


def test_non_gpt2_tokenizer_encodes_full_text():
    path = tokenizer_file("word_bpe_49k.json")
    text = "Two  Words, and\nmore"
    ids, _ = JsonTokenizer.load(path).encoder()(pa.array([text]))
    assert (
        ids.tolist()
        == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    )
