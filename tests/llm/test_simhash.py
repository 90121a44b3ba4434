"""Test SimHash grouping against a brute-force pairwise comparison."""

import random

import pytest
from xxhash import xxh64_intdigest

from tests.brute_force.model import connected_components
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    lower_ascii,
    prose,
    split_words,
)
from zenithal.llm import queries, simhash


def fingerprint(text: str | None) -> int:
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(1, len(words) - 2)) if words
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def cluster_fingerprints(
    fingerprints: set[int], max_distance: int = 3
) -> list[set[int]]:
    def is_within_hamming_distance(a: int, b: int) -> bool:
        return ((a ^ b) % 2**64).bit_count() <= max_distance

    return connected_components(
        {
            a: {b for b in fingerprints if is_within_hamming_distance(a, b)}
            for a in fingerprints
        }
    )


def test_query_returns_fingerprint_and_min_doc_id_of_group_for_each_row(
    spark, tmp_path
):
    near_duplicates = [(200 + n, f"{prose(70, 2000)} {prose(n, n)}") for n in range(12)]
    rows = [*EDGE_CASE_ROWS, *near_duplicates]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = [(row[0], fingerprint(row[1])) for row in rows]
    expected = []
    for group in cluster_fingerprints({fp for _, fp in fingerprints}):
        members = [(doc_id, f"{fp:016x}") for doc_id, fp in fingerprints if fp in group]
        min_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected += [(*member, min_id) for member in members]
    assert len({row[1] for row in expected if row[2] == 200}) > 1
    assert to_multiset(
        queries.simhash_groups(spark, str(tmp_path)).collect()
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(3, 512), (3, 16), (1, 4), (4, 64)]
)
def test_components_are_complete_for_chains_and_oversized_buckets(
    spark, distance, bucket_size
):
    rng = random.Random(distance)

    def flip_bits(value: int, n_bits: int, positions: range = range(64)) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(positions, n_bits))

    centre, fingerprints = rng.getrandbits(64), [rng.getrandbits(64)]
    for _ in range(200):
        fingerprints.append(
            flip_bits(fingerprints[-1], distance + (rng.random() < 0.2))
        )
    fingerprints += [
        flip_bits(centre, rng.randrange(8), range(40, 64)) for _ in range(500)
    ]
    signed = {value - 2**64 * (value >> 63) for value in fingerprints}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed], "fingerprint BIGINT"
    )
    components = [
        group for group in cluster_fingerprints(signed, distance) if len(group) > 1
    ]
    actual = simhash.close_components(fingerprints_df, distance, bucket_size).collect()
    assert sorted(actual) == sorted(
        (value, min(group)) for group in components for value in group
    )


def test_deduplication_keeps_one_full_row_per_group(odd_docs, nothing_fits_a_broadcast):
    # Drops the duplicate of document 3, and all texts without words except the one with the lowest id.
    dropped = {
        (2**62, prose(3)),
        (None, None),
        *(row[:2] for row in EDGE_CASE_ROWS[1:3]),
    }
    expected = {row for row in odd_docs.collect() if row[:2] not in dropped}
    assert to_multiset(simhash.drop_near_duplicates(odd_docs).collect()) == to_multiset(
        expected
    )


def test_empty_input_returns_no_rows(no_docs):
    assert simhash.near_duplicate_groups(no_docs).collect() == []
