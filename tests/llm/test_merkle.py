"""Test Merkle manifests built by butterfly exchange against a level-by-level reference."""

import pytest
from pyspark.sql import functions as F

from tests.llm import merkle_by_hand as by_hand
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, documents
from zenithal.llm.merkle import Manifest, TreeShape, build_manifest
from zenithal.workspace import stage

# Sizes around powers of two and three, with source names that would sort differently in UTF-16.
SIZES = {
    "": 1,
    "A": 2,
    "a": 3,
    "b": 4,
    "c": 9,
    "d": 10,
    "é": 27,
    "￿": 28,
    "😀": 83,
    "+": 16,
}
ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (1000 * size + n, f"text {n}", "en", s)
        for s, size in SIZES.items()
        for n in range(size)
    ),
]


@pytest.fixture(scope="module")
def docs(spark):
    return stage(documents(spark, ROWS))


@pytest.fixture(scope="module")
def manifest(docs):
    return build_manifest(docs, TreeShape(local_levels=1))


def collect_manifest_entries(manifest: Manifest) -> list[tuple]:
    return [
        (*row[:-1], list(map(tuple, row.proof))) for row in manifest.entries().collect()
    ]


def test_proofs_match_reference_for_unbalanced_trees(docs, manifest):
    expected = by_hand.entries(docs.collect())
    assert (
        to_multiset(collect_manifest_entries(manifest)) == to_multiset(expected)
        and manifest.root() == expected[0][4]
    )
    assert manifest.partitions.agg(F.max(F.size("doc_ids"))).first()[0] == 3


@pytest.mark.parametrize("shape", [TreeShape(), TreeShape(fanout=2, local_levels=2)])
def test_other_tree_shapes_match_reference_without_broadcast(
    docs, shape, nothing_fits_a_broadcast
):
    actual = collect_manifest_entries(build_manifest(docs.repartition(5), shape))
    assert to_multiset(actual) == to_multiset(
        by_hand.entries(docs.collect(), shape.fanout)
    )


def test_reloaded_manifest_verifies_all_rows_despite_duplicate_and_null_ids(
    spark, docs, manifest, tmp_path, nothing_fits_a_broadcast
):
    manifest.partitions.write.parquet(f"{tmp_path}/manifest")
    reloaded = Manifest(spark.read.parquet(f"{tmp_path}/manifest"), manifest.shape)
    actual = reloaded.verify(docs).select("doc_id", "verified").collect()
    assert to_multiset(actual) == to_multiset((row[0], True) for row in ROWS)


def test_verify_detects_tampering_in_any_field(spark, manifest):
    # One valid row, followed by deliberately tampered copies of manifest rows.
    rows = [
        (9000, "text 0", "en", "c"),
        (9001, "text 2", "en", "c"),
        (9002, "text 2", "de", "c"),
        (9003, "text 3", "en", "d"),
        (100, "", "en", "odd"),
        (101, None, "en", "odd"),
        (123456, "text 0", "en", "c"),
    ]
    tampered_df = documents(spark, rows)
    results_by_id = {row.doc_id: row for row in manifest.verify(tampered_df).collect()}
    assert [results_by_id[row[0]].verified for row in rows] == [True] + [False] * 6
    assert results_by_id.pop(123456)[1:-1] == (None,) * 5
    for row in tampered_df.collect()[:-1]:
        result = results_by_id[row.doc_id]
        assert result.folded_root == by_hand.fold(by_hand.leaf_of(row), result.proof)
        assert result.root == by_hand.fold(result.leaf, result.proof)


def test_single_leaf_is_root_and_empty_manifest_has_no_root(spark, no_docs):
    single_doc_df = documents(spark, [(1, "only")])
    (entry,) = build_manifest(single_doc_df).entries().collect()
    assert entry.leaf == entry.subroot == entry.root and entry.proof == []
    empty_manifest = build_manifest(no_docs)
    assert empty_manifest.root() is None and empty_manifest.entries().collect() == []
    assert [row.verified for row in empty_manifest.verify(single_doc_df).collect()] == [
        False
    ]
