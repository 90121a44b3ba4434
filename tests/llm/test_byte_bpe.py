"""Test chunked byte-level BPE encoding against tiktoken run on the full text."""

from base64 import b64decode
from hashlib import sha256

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import plan_of
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, documents
from zenithal.llm.blobs import read_vocabulary
from zenithal.llm.byte_bpe import (
    DEFAULT_RANK_FILE,
    SPLIT_PATTERN,
    ByteBpe,
    _Codec,
    split_into_chunks,
)


@pytest.fixture(scope="module")
def library() -> tiktoken.Encoding:
    lines = map(bytes.split, read_vocabulary(None, DEFAULT_RANK_FILE).splitlines())
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "all", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("options", [{}, {"piece_characters": 2}])
def test_encoding_matches_tiktoken_and_round_trips(spark, odd_docs, library, options):
    def build_expected_row(doc_id, text):
        ids = library.encode_ordinary(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        )
        return doc_id, len(ids), *digests, ids

    encoded_df = ByteBpe(spark, **options).encode_with_digests(odd_docs)
    assert to_multiset(encoded_df.collect()) == to_multiset(
        build_expected_row(row[0], row[1] or "") for row in EDGE_CASE_ROWS
    )
    assert "Exchange" not in plan_of(encoded_df)


def test_text_is_encoded_once_and_digests_use_single_udf(spark, odd_docs):
    codec = ByteBpe(spark)
    assert plan_of(codec.decode(codec.encode(odd_docs))).count("apply(") == 2
    assert plan_of(codec.encode_with_digests(odd_docs)).count("apply(") == 1


def test_worker_output_size_is_constant_apart_from_token_ids():
    codec = _Codec(read_vocabulary(None, DEFAULT_RANK_FILE), piece_characters=1000)
    short, long = (codec.there_and_back(pa.array(["word " * n])) for n in (1, 20_000))
    id_bytes = long.field("token_ids").nbytes - short.field("token_ids").nbytes
    assert long.nbytes - short.nbytes == id_bytes > 0


@settings(database=None, deadline=None, max_examples=500)
@given(st.text("ast'l1.;é日 \n\x1c\x85　"), st.integers(1, 5))
def test_chunking_preserves_pretokenization(text, chunk_size):
    matches = [
        m
        for chunk in split_into_chunks(text, chunk_size)
        for m in regex.findall(SPLIT_PATTERN, chunk)
    ]
    assert matches == regex.findall(SPLIT_PATTERN, text)


def test_whitespace_run_exceeding_pretokenizer_limit_round_trips(spark):
    codec = ByteBpe(spark)
    text = "a" + " " * 1_500_000 + "b"
    encoded_df = codec.encode(documents(spark, [(1, text)]))
    assert codec.decode(encoded_df).first().decoded == text.encode()


def test_decode_returns_raw_bytes_for_partial_characters(spark, library):
    first, *rest = library.encode_ordinary("😀")
    tokens_df = spark.createDataFrame(
        [([first],), (rest,), ([],), (None,)], "token_ids ARRAY<INT>"
    )
    decoded = [row.decoded for row in ByteBpe(spark).decode(tokens_df).collect()]
    assert (
        decoded[0] + decoded[1] == "😀".encode()
        and decoded[1]
        and decoded[2:] == [b"", b""]
    )


def test_decode_raises_on_unknown_token_id(spark):
    with pytest.raises(Exception, match="Invalid token"):
        ByteBpe(spark).decode(spark.sql("SELECT array(60000) AS token_ids")).collect()


def test_empty_input_returns_no_rows(spark, no_docs):
    assert ByteBpe(spark).encode_with_digests(no_docs).collect() == []
