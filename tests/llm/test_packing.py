"""Test packed sequences against the tokenizer, and document selection against reference BM25."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import groupby, pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, documents, prose
from zenithal.llm import queries
from zenithal.llm.packing import (
    SERIAL_BITS,
    PackingConfig,
    assemble_sequences,
    pack_documents,
)

TOPIC_WORDS = [
    "star planet comet orbit galaxy telescope moon eclipse nebula meteor".split(),
    "flour butter sugar oven dough yeast bread cream whisk pastry".split(),
    "goal striker referee pitch league penalty keeper match corner tackle".split(),
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def collect_sorted_pieces(pieces_df) -> list:
    return sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )


def unpack(token_ids: bytes) -> list[int]:
    return np.frombuffer(token_ids, "<u4").tolist()


def shard_of(piece) -> int:
    return piece.sequence_id >> SERIAL_BITS


def sequence_lengths(pieces: list) -> Counter:
    lengths = Counter()
    for piece in pieces:
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return lengths


@pytest.mark.parametrize(
    "packing", [PackingConfig(), PackingConfig(window=100, shard_tokens=3000)]
)
def test_each_token_of_edge_case_rows_is_packed_exactly_once(odd_docs, ids_of, packing):
    pieces = collect_sorted_pieces(pack_documents(odd_docs, packing))
    rebuilt = []
    for piece in pieces:
        if piece.start == 0:
            rebuilt.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.doc_id, piece.start) == (rebuilt[-1][0], len(rebuilt[-1][2]))
        rebuilt[-1][2].extend(unpack(piece.token_ids))
    expected = ((row[0], ids_of(row[1])) for row in EDGE_CASE_ROWS)
    assert to_multiset(rebuilt) == to_multiset(
        (doc_id, len(ids), ids) for doc_id, ids in expected
    )
    assert max(sequence_lengths(pieces).values()) == packing.window
    assert pieces == collect_sorted_pieces(
        pack_documents(odd_docs.repartition(7), packing)
    )


@pytest.mark.parametrize("shard_tokens", [10**6, 15_000])
def test_selects_highest_scoring_unused_document_in_shard(spark, ids_of, shard_tokens):
    texts = [prose(n, 2 + n * 7 % 50, ("en", "de")[n % 2]) for n in range(240)]
    docs = [Counter(ids_of(text)) for text in texts]
    doc_freq = Counter(t for doc in docs for t in doc)
    avg_length = np.mean([doc.total() for doc in docs])

    def bm25(query: Counter, doc: Counter) -> float:
        return sum(
            math.log(1 + (len(docs) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5))
            * (
                doc[term]
                * 2.2
                / (doc[term] + 1.2 * (0.25 + 0.75 * doc.total() / avg_length))
            )
            for term in query.keys() & doc.keys()
        )

    config = PackingConfig(window=256, shard_tokens=shard_tokens)
    pieces = collect_sorted_pieces(
        pack_documents(documents(spark, enumerate(texts)), config)
    )
    shards = [list(group) for _, group in groupby(pieces, shard_of)]
    assert (len(shards) > 1) == (shard_tokens < 10**6)
    for shard in shards:
        unused_ids = {piece.doc_id for piece in shard}
        for piece in shard:
            if piece.offset == 0:
                seed_doc = docs[piece.doc_id]
                assert piece.score is None and (
                    piece.start or piece.doc_id == min(unused_ids)
                )
            else:
                scores = {doc_id: bm25(seed_doc, docs[doc_id]) for doc_id in unused_ids}
                best_score = pytest.approx(max(scores.values()), rel=1e-5)
                assert piece.score == best_score and scores[piece.doc_id] == best_score
            unused_ids.discard(piece.doc_id)
        assert set(list(sequence_lengths(shard).values())[:-1]) == {256}


def test_shards_and_sequences_are_clustered_by_topic(spark):
    rng = random.Random(0)
    rows = [(n, " ".join(rng.choices(TOPIC_WORDS[n % 3], k=30))) for n in range(900)]
    config = PackingConfig(window=128, shard_tokens=5000)
    pieces = collect_sorted_pieces(pack_documents(documents(spark, rows), config))
    for key_fn, min_purity in (
        (shard_of, 0.7),
        (lambda piece: piece.sequence_id, 0.95),
    ):
        topics_by_group = [
            {piece.doc_id % 3 for piece in group}
            for _, group in groupby(pieces, key_fn)
        ]
        assert np.mean([len(topics) == 1 for topics in topics_by_group]) >= min_purity


def test_duplicate_texts_are_balanced_across_shards_and_ties_break_by_lowest_id(spark):
    duplicates_df = documents(spark, [(n, "the very same text") for n in range(3000)])
    pieces = collect_sorted_pieces(
        pack_documents(duplicates_df, PackingConfig(window=64, shard_tokens=40_000))
    )
    shards = [
        [p.doc_id for p in group if p.start == 0]
        for _, group in groupby(pieces, shard_of)
    ]
    assert len(shards) == 10 and all(
        240 < len(shard) < 360 and shard == sorted(shard) for shard in shards
    )


def test_oversized_shard_of_duplicate_rows_is_packed_in_batches(spark):
    duplicates_df = documents(spark, [(7, "the very same row")] * 500)
    pieces = collect_sorted_pieces(
        pack_documents(duplicates_df, PackingConfig(window=64, shard_tokens=5000))
    )
    assert sequence_lengths(pieces).total() == 500 * 5


@pytest.mark.parametrize(
    ("n_words", "n_ids"), [(20, [16, 16]), (19, [16, 4]), (15, [16])]
)
def test_sequences_are_padded_unless_length_is_power_of_two(
    spark, ids_of, n_words, n_ids
):
    pieces_df = pack_documents(
        documents(spark, [(1, "star " * n_words)]), PackingConfig(window=16)
    )
    sequences = sorted(assemble_sequences(pieces_df, 16, pad_id=300).collect())
    actual = [unpack(row.token_ids) for row in sequences]
    expected = ids_of("star " * n_words)
    assert list(map(len, actual)) == n_ids
    assert sum(actual, []) == expected + [300] * (sum(n_ids) - len(expected))
    assert all((row.doc_ids, row.offsets) == ([1], [0]) for row in sequences)


def test_empty_input_returns_no_pieces(no_docs):
    assert pack_documents(no_docs).collect() == []


def test_query_packs_all_sample_documents_with_minimal_padding(
    spark, sample_dir, ids_of
):
    pieces = collect_sorted_pieces(queries.retrieval_packing(spark, sample_dir))
    pieces_by_doc = defaultdict(list)
    for piece in pieces:
        pieces_by_doc[piece.doc_id].append(piece)
    for row in spark.read.parquet(f"{sample_dir}/documents.parquet").collect():
        ids, doc_pieces = np.array(ids_of(row.text), "<u4"), pieces_by_doc.pop(
            row.doc_id
        )
        spans = pairwise([0, *(piece.start for piece in doc_pieces[1:]), len(ids)])
        expected = [
            (start, end - start, zlib.crc32(ids[start:end]), len(ids))
            for start, end in spans
        ]
        assert [piece[1:5] for piece in doc_pieces] == expected
    assert not pieces_by_doc
    assert sum(length != 2048 for length in sequence_lengths(pieces).values()) <= 1
