"""Pack documents into training sequences so that adjacent documents are topically related.

Each context window starts with a seed document, which is used to query a BM25 inverted index. The
highest-scoring unused documents fill the window, and the one that overflows it seeds the next
(based on Zhao et al. 2024, "Analysing the impact of sequence composition on language model
pre-training").

Selecting documents without replacement is sequential, so the index is sharded by document and each
shard is packed independently. Documents are sharded by MinHashes of their terms to co-locate
similar ones. The terms are token ids, and BM25 statistics are computed over the whole corpus.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr
from tokenizers import Tokenizer

from zenithal.functions.formulas import select_columns, derive_columns
from zenithal.llm.blobs import read_vocabulary
from zenithal.llm.bm25 import K1, B
from zenithal.llm.tasks import (
    to_binary_array,
    doc_id,
    offsets_of,
    concat_ranges,
    share,
    slice_by_size,
    sanitize_text,
)
from zenithal.llm.token_shards import DEFAULT_TOKENIZER_FILE
from zenithal.llm.word_encoder import WordEncoder
from zenithal.llm.words import mix64
from zenithal.operators.ordering import with_window_measures, running_sum
from zenithal.session import get_task_count
from zenithal.workspace import stage

PIECES_SCHEMA = """doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, sequence_id BIGINT,
    offset BIGINT, score DOUBLE, token_ids BINARY"""

# A sequence id is the shard number followed by a per-shard counter of this many bits.
SERIAL_BITS = 32

# A document's load is its token count plus this overhead, which bounds the documents per shard.
DOCUMENT_OVERHEAD = 128

# A topic key takes this many bits from each of two MinHashes, giving at most 2 ** 18 topics.
_TOPIC_BITS = 9

# Postings are stored as a dense row for terms that occur in more than 1 in this many documents.
_DENSE_TERM_DIVISOR = 16

_SORT_BATCH_SIZE = 2**16

# Each task emits document rows followed by its document frequencies, so texts are read only once.
_DOCUMENT_FIELDS = {
    "doc_id": pa.int64(),
    "n_tokens": pa.int64(),
    "topic": pa.int64(),
    "ids": pa.binary(),
}
_ENCODED_SCHEMA = pa.schema(_DOCUMENT_FIELDS | {"term": pa.int64(), "df": pa.int64()})
_ENCODED_DDL = (
    "doc_id BIGINT, n_tokens BIGINT, topic BIGINT, ids BINARY, term BIGINT, df BIGINT"
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length, end-of-document token id, and shard size for the neighbour search."""

    window: int = 2048
    end_id: int = 1
    shard_tokens: int = 2**21
    """Maximum average shard load. Larger shards offer more candidates but make queries slower."""

    def __post_init__(self):
        if self.window < 1 or self.shard_tokens < 1 or self.end_id < 0:
            raise ValueError(
                "Windows and shards must hold tokens, and no id is negative."
            )


DEFAULT_PACKING_CONFIG = PackingConfig()


@dataclass(frozen=True)
class CorpusStats:
    """Corpus-wide BM25 statistics: the `idf` of each token id and the mean document length."""

    idf: np.ndarray
    mean_length: float


class ShardIndex:
    """BM25 inverted index over a shard's documents, built from their concatenated token `ids`."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, corpus: CorpusStats):
        n_docs, n_terms = len(lengths), len(corpus.idf)
        n_distinct, terms, tf = _term_frequencies(ids, lengths)
        doc_indices = np.repeat(np.arange(n_docs), n_distinct)
        length_norm = np.repeat(
            np.float32(K1 * (1 - B + B * lengths / corpus.mean_length)), n_distinct
        )
        weights = corpus.idf.take(terms) * (K1 + 1) * tf / (tf + length_norm)
        self._terms = terms
        self._term_offsets = offsets_of(n_distinct).tolist()

        doc_freq = np.bincount(terms, minlength=n_terms)
        is_dense = doc_freq * _DENSE_TERM_DIVISOR > max(n_docs, _DENSE_TERM_DIVISOR)
        # Row 0 receives the weights of all sparse terms and is never read.
        self._rows = np.cumsum(is_dense) * is_dense
        rows = self._rows.take(terms)
        self._dense = np.zeros((is_dense.sum() + 1, n_docs), np.float32)
        self._dense.put(rows * n_docs + doc_indices, weights)

        sparse_idx = np.flatnonzero(rows == 0)
        sparse_idx = sparse_idx[
            np.argsort(terms[sparse_idx].astype(ids.dtype), kind="stable")
        ]
        self._docs = doc_indices[sparse_idx]
        self._weights = weights[sparse_idx].astype(np.float64)
        self._sizes = np.where(is_dense, 0, doc_freq)
        self._starts = offsets_of(self._sizes)

    def scores(self, seed: int) -> np.ndarray:
        """Score every document, using the distinct terms of document `seed` as the query."""
        terms = self._terms[self._term_offsets[seed] : self._term_offsets[seed + 1]]
        rows = self._rows.take(terms)
        sparse_idx = concat_ranges(self._starts[terms], self._sizes[terms])
        dense_scores = self._dense.take(rows[rows > 0], axis=0).sum(axis=0)
        return dense_scores + np.bincount(
            self._docs[sparse_idx], self._weights[sparse_idx], len(dense_scores)
        )


def pack_documents(
    docs: DataFrame,
    packing: PackingConfig = DEFAULT_PACKING_CONFIG,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenise each text, append the end id, and pack the tokens into `PIECES_SCHEMA` rows.

    A piece is a slice of a document's `doc_tokens` ids, given by `start` and `length` and placed at
    `offset` in a sequence. `token_ids` stores them as little-endian uint32, and `score` is the
    document's BM25 score against the window's seed, or null for the seed itself. All sequences are
    full except the last in each shard. By default the tokenizer is loaded from `$TOKENIZER_DIR`.

    Token ids are shuffled once, and the result is independent of the input partitioning.
    A null or empty text produces only the end id, and a long text spans as many sequences as
    needed. Ties are broken by the smallest `doc_id`, nulls first. Duplicate rows are all packed.
    """
    spark = docs.sparkSession
    tokenizer_json = read_vocabulary(tokenizer_path, DEFAULT_TOKENIZER_FILE)
    n_terms = 1 + max(
        packing.end_id, *Tokenizer.from_buffer(tokenizer_json).get_vocab().values()
    )
    encoder = share(spark, WordEncoder(tokenizer_json))
    texts = docs.select(doc_id(), sanitize_text(docs).alias("text"))
    encode = partial(_encode_batches, encoder, packing.end_id, n_terms)
    encoded = stage(texts.mapInArrow(encode, _ENCODED_DDL))
    encoder.unpersist()

    n_docs, n_tokens = encoded.selectExpr(
        "count(n_tokens)", "coalesce(sum(n_tokens), 0)"
    ).first()
    frequencies = (
        encoded.filter("df > 0").groupBy("term").agg(F.sum("df").alias("df")).toArrow()
    )
    doc_freq = np.bincount(
        frequencies["term"].to_numpy(), frequencies["df"].to_numpy(), n_terms
    )
    idf = np.log1p((n_docs - doc_freq + 0.5) / (doc_freq + 0.5)).astype(np.float32)
    corpus = share(spark, CorpusStats(idf, n_tokens / max(1, n_docs)))

    total_load = max(1, n_tokens + DOCUMENT_OVERHEAD * n_docs)
    shard_load = math.ceil(total_load / math.ceil(total_load / packing.shard_tokens))
    sharded = _assign_shards(
        encoded.filter("n_tokens > 0").select(*_DOCUMENT_FIELDS), shard_load
    )
    repartitioned = sharded.repartitionById(get_task_count(spark), "shard")
    sorted_docs = repartitioned.sortWithinPartitions("shard", "doc_id", "ids")
    return sorted_docs.mapInArrow(partial(_pack_shards, corpus, packing), PIECES_SCHEMA)


def assemble_sequences(pieces: DataFrame, window: int, pad_id: int = 0) -> DataFrame:
    """Return one row per `sequence_id` with `n_tokens`, `doc_ids`, `offsets` and `token_ids`.

    Sequences are padded to the window size unless their length is a power of two, in which case
    they can be batched without padding.
    """
    sorted_pieces = expr(
        "sort_array(collect_list(struct(offset, doc_id, token_ids))) AS held"
    )
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    ids = "aggregate(held.token_ids, X'', (so_far, more) -> concat(so_far, more))"
    n_bytes = f"4 * int(IF(bit_count(n_tokens) = 1, n_tokens, {window:d}))"
    padded = f"rpad({ids}, {n_bytes}, X'{pad_id.to_bytes(4, 'little').hex()}')"
    output_columns = {
        "doc_ids": "held.doc_id",
        "offsets": "held.offset",
        "token_ids": padded,
    }
    return select_columns(grouped, "sequence_id", "n_tokens", **output_columns)


def _id_type(n_terms: int) -> np.dtype:
    return np.dtype("<u2" if n_terms <= 2**16 else "<u4")


def _term_frequencies(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each document's distinct term count, plus flat arrays of terms and frequencies."""
    offsets = offsets_of(lengths)
    bits = 8 * ids.itemsize
    results = []
    for chunk in slice_by_size(lengths, _SORT_BATCH_SIZE):
        doc_prefixes = (
            np.arange(chunk.stop - chunk.start, dtype=f"u{2 * ids.itemsize}") << bits
        )
        keys = (
            np.repeat(doc_prefixes, lengths[chunk])
            | ids[offsets[chunk.start] : offsets[chunk.stop]]
        )
        keys.sort()
        boundaries = np.flatnonzero(
            np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        )
        n_distinct = np.diff(np.searchsorted(boundaries, offsets_of(lengths[chunk])))
        terms = keys.take(boundaries[:-1]).astype(ids.dtype).astype(np.intp)
        results.append((n_distinct, terms, np.diff(boundaries).astype(np.float32)))
    return tuple(map(np.concatenate, zip(*results)))


def _encode_batches(
    encoder: Broadcast, end_id: int, n_terms: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_batch(n_rows: int, **columns) -> pa.RecordBatch:
        arrays = [
            columns.get(field.name, pa.nulls(n_rows, field.type))
            for field in _ENCODED_SCHEMA
        ]
        return pa.record_batch(arrays, schema=_ENCODED_SCHEMA)

    doc_freq = np.zeros(n_terms, np.int64)
    permutations = (
        mix64(1 + np.arange(2 * n_terms, dtype=np.uint64))
        .astype(np.uint32)
        .reshape(2, -1)
    )
    for batch in batches:
        ids, counts = encoder.value.encode(batch["text"])
        ids = np.insert(
            ids.astype(_id_type(n_terms), copy=False), np.cumsum(counts), end_id
        )
        n_distinct, terms, _ = _term_frequencies(ids, counts + 1)
        doc_freq += np.bincount(terms, minlength=n_terms)
        topics = np.zeros(len(batch), np.int64)
        for permutation in permutations:
            minhashes = np.minimum.reduceat(
                permutation.take(terms), offsets_of(n_distinct)[:-1]
            )
            topics = topics << _TOPIC_BITS | minhashes % 2**_TOPIC_BITS
        token_columns = {
            "n_tokens": counts + 1,
            "ids": to_binary_array(ids, offsets_of(counts + 1)),
        }
        yield build_batch(
            len(batch), doc_id=batch["doc_id"], topic=topics, **token_columns
        )
    yield build_batch(
        np.count_nonzero(doc_freq),
        term=np.flatnonzero(doc_freq),
        df=doc_freq[doc_freq > 0],
    )


def _assign_shards(docs: DataFrame, shard_load: int) -> DataFrame:
    """Assign documents to shards by range-partitioning the cumulative topic load.

    Each document is hashed to a position in its topic's range, so a topic skewed by duplicates is
    spread over many shards.
    """
    loads = docs.groupBy("topic").agg(
        expr(f"sum(n_tokens + {DOCUMENT_OVERHEAD}) AS load")
    )
    topics = with_window_measures(stage(loads), [], "topic", reach=running_sum("load"))
    position_expr = "reach - 1 - pmod(xxhash64(doc_id, ids), load)"
    positioned = derive_columns(
        docs.join(broadcast(topics), "topic"), place=position_expr
    )
    return select_columns(
        positioned, "doc_id", "n_tokens", "ids", shard=f"int(place DIV {shard_load})"
    )


def _iter_shard_batches(
    batches: Iterator[pa.RecordBatch], max_load: int
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per shard, splitting a shard only if it exceeds `max_load`."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        boundaries = np.flatnonzero(
            np.diff(rows["shard"].to_numpy(), prepend=-1, append=-1)
        )
        loads = rows["n_tokens"].to_numpy() + DOCUMENT_OVERHEAD
        *completed, pending = [
            rows[start:end][chunk]
            for start, end in pairwise(boundaries)
            for chunk in slice_by_size(loads[start:end], max_load)
        ]
        yield from completed
    if pending is not None:
        yield pending


def _pack_shards(
    corpus: Broadcast, packing: PackingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    next_id = 0
    for batch in _iter_shard_batches(batches, 2 * packing.shard_tokens):
        lengths = batch["n_tokens"].to_numpy()
        ids = np.frombuffer(
            b"".join(batch["ids"].to_pylist()), _id_type(len(corpus.value.idf))
        )
        pieces = _fill_windows(
            ShardIndex(ids, lengths, corpus.value), lengths, packing.window
        )
        doc_indices, starts, counts, scores = map(np.array, zip(*pieces))
        sequence_indices, offsets = np.divmod(offsets_of(counts)[:-1], packing.window)
        sequence_ids = (
            max(next_id, batch["shard"][0].as_py() << SERIAL_BITS) + sequence_indices
        )
        next_id = sequence_ids[-1] + 1
        spans = zip(
            (offsets_of(lengths)[doc_indices] + starts).tolist(), counts.tolist()
        )
        packed = np.concatenate(
            [ids[start : start + n] for start, n in spans], dtype="<u4"
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": counts,
                "doc_tokens": lengths[doc_indices],
                "sequence_id": sequence_ids,
                "offset": offsets,
                "score": pa.array(scores, mask=offsets == 0),
                "token_ids": to_binary_array(packed, offsets_of(counts)),
            }
        )


def _fill_windows(
    index: ShardIndex, lengths: np.ndarray, window: int
) -> Iterator[tuple]:
    """Fill windows greedily, yielding (document index, start, length, score) in packing order."""
    used_mask = np.zeros(len(lengths))
    seed, scores, remaining = 0, None, window
    for _ in lengths:
        if remaining == window:
            doc_idx, score = int(used_mask.argmax()), 0.0
        else:
            scores = index.scores(seed) + used_mask if scores is None else scores
            doc_idx = int(scores.argmax())
            score, scores[doc_idx] = scores[doc_idx], -np.inf
        used_mask[doc_idx], start, end = -np.inf, 0, int(lengths[doc_idx])
        while start < end:
            if remaining == window:
                seed, scores = doc_idx, None
            length = min(remaining, end - start)
            yield doc_idx, start, length, score
            start = start + length
            remaining = remaining - length or window
