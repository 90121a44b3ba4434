"""Store a tokenised corpus as wavelet-matrix shards that support reads, counts and searches.

A store is a folder with `shards/*.wm` and the Parquet table `manifest`, which is committed last.
Each shard is one file: a wavelet matrix of whole documents' token ids, then a document index.
Together, the shards form a single token sequence ordered by ascending `doc_id`.
"""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession

from zenithal.functions.formulas import select_columns
from zenithal.llm.blobs import (
    BlobFolder,
    resolve_blob_folder,
    new_blob_folder,
    read_vocabulary,
)
from zenithal.llm.tasks import (
    doc_id,
    to_list_array,
    offsets_of,
    share,
    slice_by_size,
    sanitize_text,
)
from zenithal.llm.wavelet import WaveletMatrix, encode_matrix
from zenithal.llm.word_encoder import WordEncoder
from zenithal.operators.joins import repartition_evenly
from zenithal.operators.ordering import with_window_measures, running_sum
from zenithal.workspace import stage, temporary_staging

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"
SHARD_TOKENS = 2**24

MANIFEST_SCHEMA = (
    "shard STRING, start BIGINT, n_tokens BIGINT, n_documents BIGINT, n_bytes BIGINT"
)

# Number of token ids, or per-token rows, returned to Spark in each batch.
_BATCH_TOKENS = 2**20


class TokenStore:
    """Reader for an existing token store. Positions are token offsets from the start of the corpus."""

    def __init__(self, spark: SparkSession, folder: str):
        self.manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
        self._shards = resolve_blob_folder(spark, f"{folder}/shards")

    def documents(self, packed: bool = False) -> DataFrame:
        """Return each document's `doc_id`, `start`, `n_tokens` and `token_ids`, including the end id.

        Token ids are an array or, if `packed`, a binary of little-endian unsigned 32-bit integers.
        """
        ids_type = "BINARY" if packed else "ARRAY<INT>"
        schema = f"doc_id BIGINT, start BIGINT, n_tokens BIGINT, token_ids {ids_type}"
        return self._ask(self.manifest, partial(_read_documents, packed), schema)

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return the `token_id` at each `position` in `[start, stop)`, reading only overlapping shards."""
        overlapping = self.manifest.filter(
            f"start < {stop:d} AND start + n_tokens > {start:d}"
        )
        query = partial(_read_range, start, stop)
        return self._ask(overlapping, query, "position BIGINT, token_id BIGINT")

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return `n_occurrences` for each `token_id`, using only rank queries."""
        query = partial(_count_tokens, sorted(set(token_ids)))
        shard_counts = self._ask(self.manifest, query, "token_id BIGINT, n BIGINT")
        return (
            shard_counts.groupBy("token_id").sum("n").toDF("token_id", "n_occurrences")
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return every `position` of a token, with its `doc_id` and `offset` in that document."""
        schema = "position BIGINT, doc_id BIGINT, offset BIGINT"
        return self._ask(self.manifest, partial(_locate_token, token_id), schema)

    def _ask(self, shards: DataFrame, question: Callable, schema: str) -> DataFrame:
        return repartition_evenly(shards, "shard").mapInArrow(
            partial(_scan_shards, self._shards, question), schema
        )


@temporary_staging()
def write_token_store(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_path: str | None = None,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenStore:
    """Tokenise every text, append `end_id` to each, and write the token ids to a new folder.

    By default the tokenizer is loaded from `$TOKENIZER_DIR`. A shard holds at most `shard_tokens`
    tokens, or a single longer document. Texts are shuffled once, to range-partition by `doc_id`.

    A null or empty text is encoded as just `end_id`. Null document ids sort first, and rows with
    the same id are all stored, ordered by text. Empty input produces a store with no shards.
    """
    spark = docs.sparkSession
    shards = new_blob_folder(spark, f"{folder}/shards")
    encoder = share(
        spark, WordEncoder(read_vocabulary(tokenizer_path, DEFAULT_TOKENIZER_FILE))
    )
    texts = docs.select(doc_id(), sanitize_text(docs).alias("text"))
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    write_partition = partial(_write_shards, shards, encoder, end_id, shard_tokens)
    shard_metadata = stage(
        sorted_texts.mapInArrow(
            write_partition, MANIFEST_SCHEMA.replace("start", "serial")
        )
    )
    with_offsets = with_window_measures(
        shard_metadata, [], "serial", stop=running_sum("n_tokens")
    )
    columns = "shard", "n_tokens", "n_documents", "n_bytes"
    select_columns(with_offsets, *columns, start="stop - n_tokens").write.parquet(
        f"{folder}/manifest"
    )
    encoder.unpersist()
    return TokenStore(spark, folder)


def _write_shards(
    shards: BlobFolder,
    encoder: Broadcast,
    end_id: int,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    encoded = (_encode_batch(encoder.value, end_id, batch) for batch in batches)
    for shard_index, (listing, ids) in enumerate(_fill_shards(encoded, shard_tokens)):
        content = encode_matrix(ids) + _serialize_listing(listing)
        name = f"{partition_id:06}-{shard_index:05}-{hashlib.sha1(content).hexdigest()[:16]}.wm"
        shards.write(name, content)
        sizes = {
            "n_tokens": len(ids),
            "n_documents": len(listing),
            "n_bytes": len(content),
        }
        yield pa.RecordBatch.from_pylist(
            [{"shard": name, "serial": partition_id << 32 | shard_index, **sizes}]
        )


def _encode_batch(encoder: WordEncoder, end_id: int, batch: pa.RecordBatch) -> tuple:
    ids, counts = encoder.encode(batch["text"])
    upcast_ids = ids.astype(
        np.promote_types(ids.dtype, np.min_scalar_type(end_id)), copy=False
    )
    # Copy the document ids so they do not keep the batch's texts in memory.
    doc_ids = pa.concat_arrays([batch["doc_id"]])
    listing = pa.record_batch({"doc_id": doc_ids, "n_tokens": counts + 1})
    return listing, np.insert(upcast_ids, np.cumsum(counts), end_id)


def _fill_shards(encoded: Iterator[tuple], shard_tokens: int) -> Iterator[tuple]:
    """Rebatch (listing, token ids) pairs so each holds as many whole documents as fit in a shard."""
    pending = None
    for listing, ids in encoded:
        if pending:
            listing, ids = pa.concat_batches([pending[0], listing]), np.concatenate(
                [pending[1], ids]
            )
        counts = listing["n_tokens"].to_numpy()
        offsets = offsets_of(counts)
        chunks = slice_by_size(counts, shard_tokens)
        *full_shards, pending = [
            (listing[c], ids[offsets[c.start] : offsets[c.stop]]) for c in chunks
        ]
        yield from full_shards
    if pending:
        yield pending


def _serialize_listing(listing: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, listing.schema, options=options) as stream:
        stream.write_batch(listing)
    return sink.getvalue().to_pybytes()


class _Shard:
    def __init__(self, file: pa.NativeFile, start: int):
        self._file = file
        self.start = start
        self.matrix = WaveletMatrix(file)

    def listing(self) -> tuple[pa.Array, np.ndarray]:
        """Return the shard's document ids and the token offsets of their boundaries in the shard."""
        serialized = self._file.read_at(
            self._file.size() - self.matrix.n_bytes, self.matrix.n_bytes
        )
        listing = pa.ipc.open_stream(serialized).read_next_batch()
        return listing["doc_id"], offsets_of(listing["n_tokens"].to_numpy())


def _scan_shards(
    shards: BlobFolder, question: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with shards.open(entry["shard"]) as file:
            yield from map(pa.record_batch, question(_Shard(file, entry["start"])))


def _read_documents(packed: bool, shard: _Shard) -> Iterator[dict]:
    (doc_ids, offsets), all_ids = shard.listing(), shard.matrix.decode()
    counts = np.diff(offsets)
    for chunk in slice_by_size(counts, _BATCH_TOKENS):
        ids = all_ids[offsets[chunk.start] : offsets[chunk.stop]].astype("<i4")
        chunk_offsets = offsets_of(counts[chunk])
        if packed:
            buffers = (
                None,
                pa.py_buffer((4 * chunk_offsets).astype(np.int32)),
                pa.py_buffer(ids),
            )
            token_ids = pa.Array.from_buffers(
                pa.binary(), len(chunk_offsets) - 1, buffers
            )
        else:
            token_ids = to_list_array(ids, chunk_offsets)
        locations = {"doc_id": doc_ids[chunk], "start": shard.start + offsets[chunk]}
        yield locations | {"n_tokens": counts[chunk], "token_ids": token_ids}


def _read_range(start: int, stop: int, shard: _Shard) -> Iterator[dict]:
    local_start = max(0, start - shard.start)
    local_stop = min(shard.matrix.size, stop - shard.start)
    for batch_start in range(local_start, local_stop, _BATCH_TOKENS):
        positions = np.arange(batch_start, min(local_stop, batch_start + _BATCH_TOKENS))
        yield {
            "position": shard.start + positions,
            "token_id": shard.matrix.access(positions),
        }


def _count_tokens(token_ids: list[int], shard: _Shard) -> Iterator[dict]:
    counts = [shard.matrix.count(token_id) for token_id in token_ids]
    yield {"token_id": np.array(token_ids, np.int64), "n": np.array(counts, np.int64)}


def _locate_token(token_id: int, shard: _Shard) -> Iterator[dict]:
    (doc_ids, offsets), occurrences = shard.listing(), shard.matrix.occurrences(
        token_id
    )
    for batch_start in range(0, len(occurrences), _BATCH_TOKENS):
        positions = occurrences[batch_start : batch_start + _BATCH_TOKENS]
        doc_indices = np.searchsorted(offsets, positions, "right") - 1
        locations = {
            "doc_id": doc_ids.take(doc_indices),
            "offset": positions - offsets[doc_indices],
        }
        yield {"position": shard.start + positions} | locations
