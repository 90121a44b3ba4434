"""Corpus-wide term counts, with map-side aggregation before the shuffle."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from zenithal.llm.tasks import SLICE_BYTES, lengths_of, slice_by_size, sanitize_text
from zenithal.llm.words import Words, pieces, terms

# A task buffers about this many rows of partial counts before aggregating them.
HELD_ROWS = 2**20

_BATCH_ROWS = 2**16


def count_terms(
    docs: DataFrame,
    by: Column | None = None,
    split: Callable[[pa.Array], Words] = terms,
) -> DataFrame:
    """Count the occurrences (`n`) of each `term` per `part`, the `by` column cast to a string."""
    part = (lit("") if by is None else by).cast("string").alias("part")
    partial_counts = docs.select(part, sanitize_text(docs).alias("text")).mapInArrow(
        lambda batches: aggregate_counts(_count_batch_terms(batches, split)),
        "part STRING, term STRING, n BIGINT",
    )
    return partial_counts.groupBy("part", "term").agg(F.sum("n").alias("n"))


def aggregate_counts(counts: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Sum the last column grouped by the others, flushing partial sums to bound task memory."""
    buffer = []
    for table in counts:
        buffer.append(table)
        if sum(map(len, buffer)) >= HELD_ROWS:
            buffer = [_sum_by_key(buffer)]
            if len(buffer[0]) >= HELD_ROWS // 2:
                yield from buffer.pop().to_batches(_BATCH_ROWS)
    if buffer:
        yield from _sum_by_key(buffer).to_batches(_BATCH_ROWS)
    # The worker is reused and would otherwise retain the hash tables' memory in later stages.
    pa.default_memory_pool().release_unused()


def _sum_by_key(tables: list[pa.Table]) -> pa.Table:
    *keys, count_col = tables[0].column_names
    sums = (
        pa.concat_tables(tables)
        .group_by(keys, use_threads=False)
        .aggregate([(count_col, "sum")])
    )
    return sums.select([*keys, f"{count_col}_sum"]).rename_columns([*keys, count_col])


def _count_batch_terms(
    batches: Iterator[pa.RecordBatch], split: Callable
) -> Iterator[pa.Table]:
    for batch in batches:
        for rows in slice_by_size(lengths_of(batch["text"]), 4 * SLICE_BYTES):
            parts = batch["part"][rows].dictionary_encode(null_encoding="encode")
            yield from (
                _count_terms_by_part(split(chunk), parts)
                for chunk in pieces(batch["text"][rows])
            )


def _count_terms_by_part(found: Words, parts: pa.DictionaryArray) -> pa.Table:
    words = found.strings().dictionary_encode()
    n_parts = len(parts.dictionary)
    part_indices = np.repeat(parts.indices.to_numpy(), found.counts())
    composite_keys = words.indices.to_numpy().astype(np.int64) * n_parts + part_indices
    composite_keys, counts = np.unique(composite_keys, return_counts=True)
    term = words.dictionary.take(composite_keys // n_parts).cast(pa.string())
    part = parts.dictionary.take(composite_keys % n_parts).cast(pa.string())
    return pa.table({"part": part, "term": term, "n": counts})
