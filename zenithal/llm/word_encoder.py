"""Encode texts with the tokenizers library, caching the token ids of each distinct word."""

import json
import os
import re
from functools import cached_property
from itertools import chain
from string import ascii_letters, ascii_lowercase, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from zenithal.llm import words
from zenithal.llm.tasks import (
    SLICE_BYTES,
    lengths_of,
    offsets_of,
    concat_ranges,
    segment_sums,
    slice_by_size,
)

# A worker clears its cache once the cached words exceed this many bytes.
CACHE_BYTES = 32 * 2**20

# The pipeline of a word-level tokenizer that drops whitespace and splits letters from punctuation.
# With this configuration, a word's token ids do not depend on its context.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Words made of these letters only need lowercasing, so they can skip normalization and splitting.
_PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"

# Printable bytes map to themselves; the rest map to consecutive code points starting at U+0100.
_NON_PRINTABLE_BYTES = sorted(set(range(256)) - set(map(ord, ByteLevel.alphabet())))
_BYTE_ALPHABET = [
    chr(256 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
]

_CALL_BYTES = 2**14

# Per-byte lookup tables. Underscores and pipes can occur in special tokens, so never split on them.
_BYTES = np.arange(256)
_IS_LETTER = np.isin(_BYTES, list(ascii_letters.encode()))
_IS_LOWERCASE = np.isin(_BYTES, list(ascii_lowercase.encode()))
_IS_PUNCTUATION = np.isin(_BYTES, list(punctuation.encode().translate(None, b"_|")))
_IS_ACCENTED_TRAIL_BYTE = ~np.isin(_BYTES, list("×÷".encode()))


class WordEncoder:
    """Produces the same token ids as a `tokenizer.json` tokenizer, without adding special tokens.

    Tokenizers that do not match the word-level pipeline above fall back to encoding whole texts.
    """

    def __init__(self, definition: bytes):
        self._definition = definition
        config = json.loads(definition)
        self._is_word_level = (
            config["model"].get("end_of_word_suffix")
            and (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_SPLITTERS
            and all(
                re.fullmatch(r"<\|\w+\|>", t["content"]) for t in config["added_tokens"]
            )
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of one or more texts and the token count per text."""
        if not self._is_word_level:
            return self._ask(texts)
        chunks, chunk_offsets = [], []
        for rows in slice_by_size(lengths_of(texts), SLICE_BYTES):
            pre_tokens = _pre_tokenize(texts[rows])
            chunks.append(pre_tokens.strings())
            chunk_offsets.append(pre_tokens.offsets)
        dict_encoded = pa.concat_arrays(chunks).dictionary_encode()
        cache_indices = self._entries(dict_encoded.dictionary)
        starts = self._offsets[cache_indices]
        sizes = self._offsets[cache_indices + 1] - self._offsets[cache_indices]
        chunk_indices = np.split(
            dict_encoded.indices.to_numpy(),
            offsets_of([len(chunk) for chunk in chunks])[1:-1],
        )
        ids, counts = [], []
        for indices, offsets in zip(chunk_indices, chunk_offsets):
            n_ids = sizes.take(indices)
            ids.append(self._ids.take(concat_ranges(starts.take(indices), n_ids)))
            counts.append(segment_sums(n_ids, offsets))
        return np.concatenate(ids), np.concatenate(counts)

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids, self._offsets = np.zeros(0, np.uint8), np.zeros(1, np.int64)

    def _entries(self, unique_words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, tokenizing and caching any misses."""
        if self._words.nbytes > CACHE_BYTES:
            self._forget()
        input_indices = pc.index_in(self._words, unique_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = np.asarray(
            pc.match_substring_regex(unique_words.take(misses), _PLAIN_WORD), bool
        )
        for indices, tokenize in (
            (misses[is_plain], self._ask_plain),
            (misses[~is_plain], self._ask),
        ):
            cache_indices[indices] = len(self._words) + np.arange(len(indices))
            ids, counts = tokenize(unique_words.take(indices))
            self._words = pa.concat_arrays([self._words, unique_words.take(indices)])
            self._offsets = np.append(self._offsets, len(self._ids) + np.cumsum(counts))
            self._ids = np.append(
                self._ids, ids.astype(np.min_scalar_type(ids.max(initial=0)))
            )
        return cache_indices

    def _ask_plain(self, plain_words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Lowercase plain words, map them to the byte alphabet and call the model directly."""
        tokenize = self._tokenizer.model.tokenize
        ids = []
        counts = []
        lowercased = " ".join(pc.utf8_lower(plain_words).to_numpy(zero_copy_only=False))
        byte_encoded = lowercased.encode().decode("latin-1").translate(_BYTE_ALPHABET)
        for word in (
            byte_encoded.split(_BYTE_ALPHABET[ord(" ")]) if byte_encoded else ()
        ):
            tokens = tokenize(word)
            ids += [token.id for token in tokens]
            counts.append(len(tokens))
        return np.array(ids, np.uint32), np.array(counts, np.int64)

    def _ask(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [np.zeros(0, np.uint32)], []
        for rows in slice_by_size(lengths_of(texts), _CALL_BYTES):
            batch = texts[rows].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            batch_ids = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(batch_ids), np.uint32))
            counts += map(len, batch_ids)
        return np.concatenate(ids), np.array(counts, np.int64)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _pre_tokenize(texts: pa.Array) -> words.Words:
    """Split on whitespace, and between a Latin letter and ASCII punctuation.

    An initial capital followed by a lowercase letter is lowercased, so both forms share a cache entry.
    """
    content = words.TextBytes(texts)
    data = content.data
    is_word_byte = words.is_not_space(data)
    candidates = np.flatnonzero((is_word_byte & (data < ord("a")))[2:-1]) + 2
    prev_bytes = data[candidates - 1]
    curr_bytes = data[candidates]
    next_bytes = data[candidates + 1]
    follows_letter = (
        _IS_LETTER[prev_bytes]
        | (data[candidates - 2] == 0xC3) & _IS_ACCENTED_TRAIL_BYTE[prev_bytes]
    )
    data[
        candidates[
            _IS_LETTER[curr_bytes]
            & _IS_LOWERCASE[next_bytes]
            & ~is_word_byte[candidates - 1]
        ]
    ] |= 0x20
    return words.find_byte_runs(
        content, is_word_byte, candidates[follows_letter & _IS_PUNCTUATION[curr_bytes]]
    )
