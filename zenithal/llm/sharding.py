"""Build training shards that preserve the corpus's source mixture, using stratified interleaving.

Rows are shuffled within their source by a seeded hash. Row r of a source of n rows gets the
fractional rank (r + 1/2) / n. Sorting by this rank spreads every source evenly over one global
sequence, so any contiguous range, and therefore any shard, matches the mixture.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dense_rank, expr, lit, struct, xxhash64

from zenithal.functions.formulas import select_columns, derive_columns
from zenithal.llm.tasks import doc_id
from zenithal.operators.joins import LookupTable
from zenithal.operators.ordering import number_rows
from zenithal.session import get_task_count

_KEY = ["stratum", "draw"]
_RANK_FRACTION = "(rank + 0.5D) / n_in_source"


def interleave(
    docs: DataFrame, n_shards: int, seed: int = 0, by: str = "source"
) -> DataFrame:
    """Return each row as a `document` struct with its `shard` and `slot` in it, both 0-based.

    Every row gets a unique slot, and shard sizes differ by at most one. The result depends on
    the rows and the seed, not on input order or partitioning.

    All ranking uses range-partitioned sorts on 16-byte keys, so it tolerates any source skew.
    Ranking determines which hash range of each source belongs to each partition (`piece`) of the
    sequence. The documents themselves are then shuffled only once, directly to their partition.

    Null is treated as a separate source. Rows with the same source and `doc_id`, including null
    ids, are disambiguated by an extra sort and then assigned independently like any other rows.
    Ties in fractional rank are broken by a hash of the source.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    n_partitions = n_shards * math.ceil(get_task_count(docs.sparkSession) / n_shards)
    keyed = docs.select(
        struct("*").alias("document"),
        xxhash64(lit(seed), by).alias("stratum"),
        xxhash64(lit(seed), doc_id()).alias("draw"),
    )
    keyed = _resolve_key_collisions(keyed)
    sequence = _assign_positions(keyed.select(*_KEY))
    n_slots = max(1, sequence.count())
    partitioned = _assign_pieces(
        keyed, sequence, n_partitions, n_slots
    ).repartitionById(n_partitions, "piece")

    source_window = Window.partitionBy("piece", "stratum").orderBy("draw")
    partition_window = Window.partitionBy("piece").orderBy(
        expr(_RANK_FRACTION), "stratum"
    )
    ranked = partitioned.withColumn(
        "rank", col("first_rank") + dense_rank().over(source_window) - 1
    )
    partition_start = _part_offset("piece", n_partitions, n_slots)
    return select_columns(
        ranked.withColumn("step", dense_rank().over(partition_window) - 1),
        "document",
        shard=f"int(piece DIV {n_partitions // n_shards})",
        slot=f"{partition_start} + step - {_part_offset('shard', n_shards, n_slots)}",
    )


def write_shards(
    docs: DataFrame, folder: str, n_shards: int, seed: int = 0, by: str = "source"
) -> DataFrame:
    """Write the output of `interleave` to `<folder>/shard=<n>/` and read it back.

    Reading a shard's files in name order yields its rows in slot order. The folder must not exist.
    """
    sharded = interleave(docs, n_shards, seed, by)
    writer = sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard")
    writer.parquet(folder, compression="zstd")
    return (
        docs.sparkSession.read.schema(sharded.schema)
        .parquet(folder)
        .select(*sharded.columns)
    )


def _resolve_key_collisions(keyed: DataFrame) -> DataFrame:
    """Rehash `draw` for rows with duplicate keys until every key is unique.

    Colliding rows are numbered by content hash. The salt only breaks ties between identical rows,
    which lets the sort distribute any number of them across tasks.
    """
    while (
        duplicate_keys := LookupTable(
            keyed.groupBy(*_KEY).count().filter("count > 1"), _KEY
        )
    ).size:
        salted = derive_columns(keyed, salt="monotonically_increasing_id()")
        unique, colliding = (
            duplicate_keys.join(salted, "salt", how)
            for how in ("left_anti", "left_semi")
        )
        colliding = derive_columns(
            colliding, content="xxhash64(to_json(document), string(document))"
        )
        numbered = number_rows(colliding, [*_KEY, "content", "salt"], "copy")
        rehashed = numbered.withColumn("draw", xxhash64("draw", "copy"))
        keyed = unique.select(*keyed.columns).union(rehashed.select(*keyed.columns))
    return keyed


def _assign_positions(keys: DataFrame) -> DataFrame:
    """Add each key's 0-based `rank` within its source and 1-based `position` in the sequence."""
    numbered = number_rows(keys, _KEY, "serial")
    source_stats = numbered.groupBy("stratum").agg(
        F.min("serial").alias("first_serial"), count("*").alias("n_in_source")
    )
    with_stats = LookupTable(source_stats, ["stratum"]).join(numbered, "draw")
    columns = "stratum", "draw", "n_in_source"
    ranked = select_columns(
        with_stats, *columns, rank="serial - first_serial", fraction=_RANK_FRACTION
    )
    return number_rows(ranked, ["fraction", "stratum"], "position")


def _assign_pieces(
    keyed: DataFrame, sequence: DataFrame, n_partitions: int, n_slots: int
) -> DataFrame:
    """Add each row's partition id, `piece`, and the first rank of its source in that partition.

    The hash range table has a few rows per source and partition. Bucketing on a hash's top bits,
    its `band`, turns the range join into an equi-join.
    """
    shift = 64 - n_partitions.bit_length()
    assignments = derive_columns(
        sequence, piece=f"int((position - 1) * {n_partitions} DIV {n_slots})"
    )
    hash_ranges = assignments.groupBy("stratum", "n_in_source", "piece").agg(
        F.min("draw").alias("low"),
        F.max("draw").alias("high"),
        F.min("rank").alias("first_rank"),
    )
    banded_ranges = derive_columns(
        hash_ranges, band=f"explode(sequence(low >> {shift}, high >> {shift}))"
    )
    rows = derive_columns(keyed, band=f"draw >> {shift}")
    range_lookup = LookupTable(banded_ranges, ["stratum", "band"])
    return range_lookup.join(rows, "draw", condition="draw BETWEEN low AND high")


def _part_offset(part_column: str, n_parts: int, n_slots: int) -> str:
    """Return SQL for the start offset of one of `n_parts` near-equal parts of the sequence."""
    return f"((bigint({part_column}) * {n_slots} + {n_parts - 1}) DIV {n_parts})"
