"""Test the vectorised tokenisation, hashing and counting used by the operators."""

import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.corpus import EDGE_CASE_ROWS, split_words
from zenithal.llm import vocabulary, words
from zenithal.llm.tasks import slice_by_size

TEXTS = st.lists(
    st.text(st.characters(codec="utf-8") | st.sampled_from("ab \n")), min_size=2
)


@settings(database=None, deadline=None)
@given(TEXTS)
def test_tokens_do_not_cross_text_boundaries(texts):
    tokens = words.spaced_words(pa.array(texts)[1:])
    strings = tokens.strings().to_pylist()
    assert strings == [word for text in texts[1:] for word in split_words(text)]
    assert tokens.counts().tolist() == [len(split_words(text)) for text in texts[1:]]
    assert (
        len(set(zip(strings, tokens.hashes)))
        == len(set(strings))
        == len(set(tokens.hashes))
    )


@settings(database=None, deadline=None)
@given(TEXTS)
def test_characters_are_counted_by_kind(texts):
    for text, counts in zip(texts, words.TextBytes(pa.array(texts)).kind_counts()):
        assert +Counter(dict(enumerate(counts))) == Counter(map(words.kind_of, text))


@settings(database=None, deadline=None)
@given(TEXTS)
def test_chunked_tokenisation_matches_unchunked(texts):
    long_text = pa.array(["", " ".join(texts)])[1:]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(words, "SLICE_BYTES", 3)
        assert (
            "".join(chunk[0].as_py() for chunk in words.pieces(long_text))
            == long_text[0].as_py()
        )
        assert (
            words.kind_counts(long_text) == words.TextBytes(long_text).kind_counts()
        ).all()
        for tokenise in (words.spaced_words, words.terms):
            assert (
                words.hash_words(long_text, tokenise).hashes.tolist()
                == tokenise(long_text).hashes.tolist()
            )


def test_peak_memory_for_long_text_is_proportional_to_hash_array_size():
    long_text = pa.array(["Zwölf Boxkämpfer jagen Viktor. " * 200_000])
    tracemalloc.start()
    tokens = words.hash_words(long_text, words.terms)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 3 * tokens.hashes.nbytes


def test_hash_depends_on_every_byte_and_its_position():
    similar_words = ["a" * n for n in range(1, 40)] + [
        "a" * n + "b" + "a" * (30 - n) for n in range(31)
    ]
    similar_words += [
        "a\0",
        "a\0\0",
        "a" * 8 + "b" * 8 + "c" * 8,
        "a" * 8 + "c" * 8 + "b" * 8,
    ]
    assert len(set(words.spaced_words(pa.array(similar_words)).hashes)) == len(
        similar_words
    )


def test_terms_ignore_case_and_punctuation_and_split_ideographs():
    tokens = words.terms(pa.array(["“Straße”—STRASSE, ﬁn x2; 日本abc"]))
    assert tokens.strings().to_pylist() == [
        "strasse",
        "strasse",
        "fin",
        "x2",
        "日",
        "本",
        "abc",
    ]


@settings(database=None, deadline=None)
@given(*[st.lists(st.integers(0, 2**64 - 1), unique=True)] * 2)
def test_hash_index_finds_exactly_the_indexed_hashes(indexed, others):
    positions = words.HashIndex(np.array(indexed, np.uint64)).find(
        np.array(indexed + others, np.uint64)
    )
    assert positions.tolist() == [
        indexed.index(h) if h in indexed else -1 for h in indexed + others
    ]


def test_row_larger_than_slice_is_not_split():
    parts = slice_by_size(np.array([2, 2, 9, 0, 1, 4]), 4)
    assert [(part.start, part.stop) for part in parts] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


def test_term_counts_are_exact_with_frequent_flushes(odd_docs, monkeypatch):
    monkeypatch.setattr(vocabulary, "HELD_ROWS", 50)
    expected = Counter(
        (source, term)
        for _, text, _, source in EDGE_CASE_ROWS
        for term in words.terms(pa.array([text or ""])).strings().to_pylist()
    )
    term_counts = vocabulary.count_terms(odd_docs, col("source")).collect()
    assert {(row.part, row.term): row.n for row in term_counts} == expected
