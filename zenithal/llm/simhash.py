"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

When split into blocks, two fingerprints within Hamming distance d agree on all but at most d blocks.
Each combination of all but d blocks is used as a blocking key, so close fingerprints share at
least one key (Manku, Jain & Das Sarma 2007, "Detecting near-duplicates for web crawling").
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    expr,
    isnull,
    lit,
    row_number,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from zenithal.functions.formulas import select_columns, derive_columns
from zenithal.llm.tasks import (
    ROW_KEY,
    doc_id,
    lengths_of,
    offsets_of,
    apply_kernel,
    row_key,
    sanitize_text,
)
from zenithal.operators.components import BATCH_LINKS, connected_components, merge_links
from zenithal.operators.joins import LookupTable
from zenithal.workspace import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# Blocks per key. At distance 3 this gives 20 keys of 32 bits, which rarely collide even across
# billions of unrelated documents; single 16-bit blocks would make the comparisons quadratic.
KEY_BLOCKS = 3

# A bucket with more distinct fingerprints than this is split again before pairwise comparison.
BUCKET_SIZE = 512

_SHINGLE_BATCH_SIZE = 2**15


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return each row's `doc_id`, 64-bit `fingerprint` and `component_id`.

    Fingerprints within Hamming distance `max_distance` are linked, and `component_id` is the
    smallest id in the connected component. No link is missed at any scale, and no text is shuffled.

    Texts without words have fingerprint 0 and so form a group. A group in which every id is null
    has a null `component_id`.
    """
    fingerprints = stage(docs.select(doc_id(), fingerprint(docs, shingle_words)))
    grouped = _with_representatives(
        fingerprints, struct("doc_id"), max_distance, bucket_size
    )
    return select_columns(
        grouped, "doc_id", "fingerprint", component_id="coalesce(leader.doc_id, doc_id)"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Keep the row with the smallest id in each group from `near_duplicate_groups`.

    Null ids sort last, ties are broken by a row hash, and identical rows are deduplicated.
    """
    fingerprints = stage(
        docs.select(doc_id(), *row_key(), fingerprint(docs, shingle_words))
    )
    grouped = _with_representatives(
        fingerprints, struct("doc_id", *ROW_KEY), max_distance, bucket_size
    )
    is_representative = "leader.id_hash = id_hash AND leader.text_hash = text_hash"
    members = select_columns(
        grouped.filter("leader IS NOT NULL"), *ROW_KEY, leads=is_representative
    )
    duplicate_keys = (
        members.groupBy(*ROW_KEY, "leads").count().filter("count > 1 OR NOT leads")
    )
    duplicate_lookup = LookupTable(duplicate_keys.drop("count"), ROW_KEY)
    rows = duplicate_lookup.join(
        docs.select(struct("*").alias("row"), *row_key()), "id_hash", "left"
    )
    unique = rows.filter("leads IS NULL").select("row.*")
    if duplicate_lookup.table.filter("leads").isEmpty():
        return unique
    dedup_window = Window.partitionBy(*ROW_KEY).orderBy(
        xxhash64(col("row").cast("string"))
    )
    deduplicated = (
        rows.filter("leads")
        .withColumn("nth", row_number().over(dedup_window))
        .filter("nth = 1")
    )
    return unique.union(deduplicated.select("row.*"))


def fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute each text's SimHash: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lower-cased. Repeated shingles count each time,
    and a text shorter than `shingle_words` words is treated as a single shingle.
    """

    def kernel(texts: pa.Array) -> pa.Array:
        contents = texts.cast(pa.large_binary()).to_pylist()
        fingerprints = b"".join(
            _compute_fingerprint(content, shingle_words) for content in contents
        )
        return pa.array(np.frombuffer(fingerprints, np.int64))

    return apply_kernel(kernel, "long", sanitize_text(docs)).alias("fingerprint")


def close_components(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return the `component` of each distinct `fingerprint` within `max_distance` of another.

    An oversized bucket, such as a huge cluster of near-duplicates, is never collected. Instead, the
    bits that vary within it are recursively split into pigeonhole blocks until every bucket fits.
    """
    n_blocks = max_distance + KEY_BLOCKS
    if not KEY_BLOCKS <= n_blocks <= 64 or bucket_size < 2**max_distance:
        raise ValueError(
            "Need 0 <= max_distance <= 61 and bucket_size >= 2 ** max_distance."
        )
    masks = [
        sum(blocks) for blocks in combinations(_split_mask(-1, n_blocks), KEY_BLOCKS)
    ]
    entries = _assign_buckets(
        fingerprints.withColumns({"bucket": lit(0), "masks": lit(masks)})
    )
    links = []
    while (
        oversized := _find_oversized_buckets(entries, max_distance, bucket_size)
    ).size:
        links.append(
            _verify(oversized.join(entries, "fingerprint", "left_anti"), max_distance)
        )
        entries = stage(
            _assign_buckets(oversized.join(entries, "fingerprint")).distinct()
        )
    links.append(_verify(entries, max_distance))
    edges = select_columns(
        reduce(DataFrame.union, links).distinct(), a="node", b="component", block="node"
    )
    return connected_components(edges).toDF("fingerprint", "component")


def _compute_fingerprint(content: bytes, shingle_words: int) -> bytes:
    words = content.lower().split()
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1 if words else 0
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = np.fromiter(
        (xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64, n_shingles
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _with_representatives(
    fingerprints: DataFrame, candidate: Column, max_distance: int, bucket_size: int
) -> DataFrame:
    """Add `leader`, the minimum `candidate` in the row's group, or null for a singleton group.

    Identical fingerprints are aggregated before any shuffle, so exact duplicates add no cost.
    """
    sort_key = struct(isnull("doc_id").alias("is_unnamed"), candidate.alias("leader"))
    distinct = stage(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("best"), count("*").alias("n_rows")
        )
    )
    components = close_components(
        distinct.select("fingerprint"), max_distance, bucket_size
    )
    joined = distinct.join(components, "fingerprint", "left")
    duplicates = joined.filter("n_rows > 1 OR component IS NOT NULL")
    duplicates = stage(
        derive_columns(duplicates, component="coalesce(component, fingerprint)")
    )
    leaders = duplicates.groupBy("component").agg(
        F.min("best")["leader"].alias("leader")
    )
    assignments = (
        LookupTable(leaders, ["component"])
        .join(duplicates, "fingerprint")
        .select("fingerprint", "leader")
    )
    return LookupTable(assignments, ["fingerprint"]).join(
        fingerprints, "doc_id", "left"
    )


def _split_mask(mask: int, n_blocks: int) -> list[int]:
    """Distribute the set bits of a signed 64-bit mask round-robin across `n_blocks` masks."""
    bits = [
        -(2**63) if position == 63 else 2**position
        for position in range(64)
        if mask >> position & 1
    ]
    return [sum(bits[block::n_blocks]) for block in range(n_blocks)]


def _assign_buckets(entries: DataFrame) -> DataFrame:
    """Assign each fingerprint one bucket per mask in `masks`. Hash collisions only add comparisons."""
    exploded = select_columns(entries, "fingerprint", "bucket", mask="explode(masks)")
    return select_columns(
        exploded, "fingerprint", bucket="xxhash64(bucket, mask, fingerprint & mask)"
    )


def _find_oversized_buckets(
    entries: DataFrame, max_distance: int, bucket_size: int
) -> LookupTable:
    """Return the buckets larger than `bucket_size`, each with the `masks` for its next split."""

    @arrow_udf("array<long>")
    def split_masks(varying_bits: pa.Array) -> pa.Array:
        block_masks = [
            _split_mask(mask, max_distance + 1) for mask in varying_bits.to_pylist()
        ]
        return pa.array(block_masks, pa.list_(pa.int64()))

    varying_bits = expr("bit_or(fingerprint) ^ bit_and(fingerprint)").alias("varying")
    bucket_stats = entries.groupBy("bucket").agg(count("*").alias("size"), varying_bits)
    oversized = bucket_stats.filter(col("size") > bucket_size)
    return LookupTable(
        oversized.select("bucket", split_masks("varying").alias("masks")), ["bucket"]
    )


def _verify(entries: DataFrame, max_distance: int) -> DataFrame:
    """Compare fingerprints within buckets. Tasks emit one link per fingerprint, not every pair."""
    buckets = entries.repartition("bucket").groupBy("bucket")
    members = buckets.agg(collect_list("fingerprint").alias("members")).filter(
        "size(members) > 1"
    )
    find_pairs = partial(_find_close_pairs, max_distance)
    local_components = members.select("members").mapInArrow(
        lambda batches: merge_links(BATCH_LINKS, find_pairs(batches)),
        "node BIGINT, component BIGINT",
    )
    return local_components.filter("node != component")


def _find_close_pairs(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["members"].flatten().to_numpy()
        sizes = lengths_of(batch["members"])
        left_indices = np.arange(len(fingerprints))
        bucket_ends = np.repeat(offsets_of(sizes)[1:], sizes)
        for offset in range(1, sizes.max()):
            left_indices = left_indices[
                left_indices + offset < bucket_ends[left_indices]
            ]
            a = fingerprints[left_indices]
            b = fingerprints[left_indices + offset]
            is_close = np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
            yield pa.record_batch({"a": a[is_close], "b": b[is_close]})
