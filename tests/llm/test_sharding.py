"""Test stratified sharding against a reference implementation that uses a global sort."""

import zlib
from collections import Counter
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from tests.comparing import NO_BROADCASTS, settings_of
from tests.llm.corpus import to_multiset
from zenithal.llm import queries
from zenithal.llm.sharding import interleave, write_shards


@pytest.fixture(scope="module")
def mixture(spark):
    """Build a skewed corpus: one source has half the rows, one is null, and some have one row."""
    source = "CASE WHEN id < 9 THEN id WHEN id % 2 = 0 THEN -1 WHEN id % 7 > 0 THEN -2 - id % 3 END"
    return spark.range(3001).selectExpr("id AS doc_id", f"string({source}) AS source")


def expected_shard_assignments(docs, n_shards: int, seed: int = 0) -> dict:
    keys = docs.selectExpr(
        f"xxhash64({seed}, source)", f"xxhash64({seed}, doc_id)", "doc_id"
    )
    rows = sorted(keys.collect())
    sizes = Counter(row[0] for row in rows)
    ranks = Counter()
    fractions = []
    for stratum, _, doc_id in rows:
        fractions.append(
            (Fraction(2 * ranks[stratum] + 1, 2 * sizes[stratum]), stratum, doc_id)
        )
        ranks[stratum] += 1
    shard_sizes, assignments = Counter(), {}
    for position, (*_, doc_id) in enumerate(sorted(fractions)):
        shard = position * n_shards // len(rows)
        assignments[doc_id] = shard, shard_sizes[shard]
        shard_sizes[shard] += 1
    return assignments


def get_shard_assignments(rows: list) -> dict:
    return {row.document.doc_id: (row.shard, row.slot) for row in rows}


def test_shards_are_balanced_and_match_source_distribution(mixture):
    rows = interleave(mixture, 7).collect()
    assert len(rows) == 3001 and get_shard_assignments(
        rows
    ) == expected_shard_assignments(mixture, 7)
    assert set(Counter(row.shard for row in rows).values()) == {428, 429}
    counts = Counter((row.document.source, row.shard) for row in rows)
    for source, total in Counter(row.document.source for row in rows).items():
        assert all(abs(counts[source, shard] - total / 7) <= 5 for shard in range(7))


def test_shard_files_are_sorted_by_slot_without_broadcast_joins(
    mixture, tmp_path, nothing_fits_a_broadcast
):
    written_df = write_shards(mixture.repartition(5), str(tmp_path / "out"), 2, seed=8)
    assert (
        get_shard_assignments(written_df.collect())
        == expected_shard_assignments(mixture, 2, 8)
        != expected_shard_assignments(mixture, 2)
    )
    files = sorted((tmp_path / "out/shard=1").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) > 1 and slots == list(range(1500))


def test_edge_case_rows_are_preserved_with_unique_assignments(odd_docs, tmp_path):
    rows = write_shards(odd_docs, str(tmp_path / "out"), 50).collect()
    assert to_multiset(row.document for row in rows) == to_multiset(odd_docs.collect())
    assert {row.slot for row in rows} == {0}
    assert len({row.shard for row in rows}) == len(rows)


@pytest.mark.parametrize("settings", [{}, NO_BROADCASTS])
def test_shards_stay_balanced_and_stratified_with_duplicates_and_null_ids(
    spark, settings
):
    docs = spark.range(900).selectExpr(
        "CASE id % 3 WHEN 0 THEN id WHEN 1 THEN 7 END AS doc_id",
        "string(id % 3) AS source",
        "IF(id % 3 = 1, 'same', string(id)) AS text",
    )
    with settings_of(spark, settings):
        rows = interleave(docs, 6).collect()
    assert to_multiset(row.document for row in rows) == to_multiset(docs.collect())
    assert sorted(row[1:] for row in rows) == [
        (s, n) for s in range(6) for n in range(150)
    ]
    assert set(Counter((row.document.source, row.shard) for row in rows).values()) == {
        50
    }
    assert to_multiset(rows) == to_multiset(
        interleave(docs.repartition(5, "text"), 6).collect()
    )


def test_empty_input_returns_no_rows(no_docs, tmp_path):
    assert write_shards(no_docs, str(tmp_path / "out"), 3).collect() == []


def test_query_produces_forty_shards_with_contiguous_slots(spark, sample_dir):
    rows = queries.interleave_shards(spark, sample_dir).collect()
    source_rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    texts = {row["doc_id"]: row["text"].encode() for row in source_rows}
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert to_multiset(row[:3] for row in rows) == to_multiset(expected)
    sizes = Counter(row.shard for row in rows)
    assert (
        set(sizes) == set(range(40)) and max(sizes.values()) - min(sizes.values()) <= 1
    )
    assert {(r.shard, r.slot) for r in rows} == {
        (s, n) for s in sizes for n in range(sizes[s])
    }
