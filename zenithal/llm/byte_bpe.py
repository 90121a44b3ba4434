"""Byte-level BPE encoding and decoding with the tiktoken library and a local rank file."""

import re
from base64 import b64decode
from collections.abc import Iterator
from functools import cached_property
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, inline

from zenithal.llm.blobs import read_vocabulary
from zenithal.llm.tasks import (
    doc_id,
    lengths_of,
    to_list_array,
    offsets_of,
    apply_kernel,
    share,
    to_struct_array,
    sanitize_text,
)

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern applied before BPE merges; each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

CHUNK_CHARACTERS = 2**15

# Unicode whitespace, excluding the four separator control characters that Python's \s also matches.
_SPACE = r"[^\S\x1c-\x1f]"

# Safe chunk boundaries: no match of the split pattern crosses or looks ahead past these positions.
_CHUNK_BOUNDARY = re.compile(
    rf"(?<=\S)(?={_SPACE})|(?<=[A-Za-z])(?=[0-9.,;])|(?<=[0-9])(?=[A-Za-z.,;])"
)


class ByteBpe:
    """A byte-level BPE tokenizer whose rank file is broadcast once to every executor.

    If `rank_path` is omitted, the default rank file is read from `$TOKENIZER_DIR`.
    """

    def __init__(
        self,
        spark: SparkSession,
        rank_path: str | None = None,
        piece_characters: int = CHUNK_CHARACTERS,
    ):
        rank_file = read_vocabulary(rank_path, DEFAULT_RANK_FILE)
        self._codec = share(spark, _Codec(rank_file, piece_characters))

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and `token_ids`. Null or empty text produces an empty array.

        Special token strings are encoded as ordinary text. Long texts are encoded in chunks, split
        only at boundaries that cannot change the token ids. Requires no shuffle.
        """
        codec, text = self._codec, sanitize_text(docs)
        token_ids = apply_kernel(
            lambda texts: codec.value.encode(texts), "array<int>", text
        )
        # The explode stops Spark from re-evaluating the encoder for each downstream Python UDF.
        return docs.select(doc_id(), explode(array(token_ids)).alias("token_ids"))

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Add or replace `decoded` with the raw bytes of `token_ids`, which may not be valid UTF-8.

        A null array decodes to empty bytes. A null or unknown id within an array fails the job.
        """
        codec = self._codec
        decoded = apply_kernel(
            lambda ids: codec.value.decode(ids), "binary", col("token_ids")
        )
        return encoded.withColumn("decoded", decoded)

    def encode_with_digests(self, docs: DataFrame) -> DataFrame:
        """Like `encode`, but also return `n_tokens` and two SHA-256 digests for verifying a copy.

        `ids_sha256` hashes the space-separated decimal ids. `decoded_sha256` hashes the decoded
        bytes, so it equals the digest of the text. Encoding and decoding share one UDF, since a
        second would double the Python workers on every executor. The decoded bytes are hashed in
        that UDF, a few texts at a time, so no batch holds two copies of its texts.
        """
        codec = self._codec
        return_type = "struct<token_ids: array<int>, decoded_sha256: string>"
        round_trip = apply_kernel(
            lambda texts: codec.value.there_and_back(texts),
            return_type,
            sanitize_text(docs),
        )
        return docs.select(doc_id(), inline(array(round_trip))).selectExpr(
            "doc_id",
            "bigint(size(token_ids)) AS n_tokens",
            "sha2(concat_ws(' ', cast(token_ids AS array<string>)), 256) AS ids_sha256",
            "decoded_sha256",
            "token_ids",
        )


def split_into_chunks(text: str, chunk_size: int) -> Iterator[str]:
    """Split a text at the first safe boundary after every `chunk_size` characters."""
    start = 0
    while boundary := _CHUNK_BOUNDARY.search(text, start + chunk_size):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


class _Codec:
    def __init__(self, rank_file: bytes, piece_characters: int):
        self._rank_file = rank_file
        self._piece_characters = piece_characters
        # Captures the part of a long whitespace run that the split pattern treats as one match.
        self._long_gap = re.compile(
            rf"(?<!{_SPACE})({_SPACE}{{{piece_characters},}}(?={_SPACE}|\Z))"
        )

    @cached_property
    def _splitting(self) -> tiktoken.Encoding:
        return self._encoding(SPLIT_PATTERN)

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s).+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        fields = self._rank_file.split()
        ranks = dict(
            zip(map(b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
        )
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        encoded = [
            np.concatenate(list(self._encode_pieces(text)))
            for text in texts.to_pylist()
        ]
        offsets = offsets_of([len(ids) for ids in encoded])
        return to_list_array(np.concatenate(encoded).view(np.int32), offsets)

    def there_and_back(self, texts: pa.Array) -> pa.StructArray:
        token_ids = self.encode(texts)
        digests = [
            sha256(decoded).hexdigest()
            for decoded in self.decode(token_ids).to_pylist()
        ]
        return to_struct_array(
            token_ids=token_ids, decoded_sha256=pa.array(digests, pa.string())
        )

    def _encode_pieces(self, text: str) -> Iterator[np.ndarray]:
        """Yield the token ids of a text, chunk by chunk.

        Very long whitespace runs skip pre-tokenization, as they would overflow the stack of
        tiktoken's regex engine.
        """
        for chunk in split_into_chunks(text, self._piece_characters):
            is_oversized = len(chunk) > 2 * self._piece_characters
            for index, part in enumerate(
                self._long_gap.split(chunk) if is_oversized else [chunk]
            ):
                encoding = self._unsplit if index % 2 else self._splitting
                yield encoding.encode_to_numpy(part, disallowed_special=())

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        ids = pc.list_flatten(token_ids).to_numpy()
        offsets = offsets_of(lengths_of(token_ids))
        documents = np.split(ids, offsets[1:-1])
        return pa.array(
            [self._splitting.decode_bytes(d.tolist()) for d in documents], pa.binary()
        )
