"""Vectorised tokenisation and hashing of text batches, without a Python object per word."""

import re
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from zenithal.llm.tasks import SLICE_BYTES, offsets_of, concat_ranges, segment_sums

# Character classes. Those up to IDEOGRAPH make up terms; STOP is a full stop or a comma.
LOWER, UPPER, CASELESS, DIGIT, IDEOGRAPH, SPACE, STOP, PUNCTUATION, SYMBOL, CONTROL = (
    range(10)
)
N_KINDS = 10

FAMILY_WORDS = 5

_STOPS = ".,\u3001\u3002\uff0c"
# Word separators in Tibetan, Ethiopic, and Khmer or Thai (zero-width space).
_SEPARATORS = "\u0f0b\u1361\u200b"
_WHITE_SPACE = re.compile(rb"[\x09-\x0d ]")
_KIND_OF_CATEGORY = {
    "Ll": LOWER,
    "Lu": UPPER,
    "L": CASELESS,
    "M": CASELESS,
    "N": DIGIT,
    "P": PUNCTUATION,
    "S": SYMBOL,
}

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def kind_of(character: str) -> int:
    """Return the character's class, one of the `N_KINDS` constants."""
    category = unicodedata.category(character)
    if character.isspace() or character in _SEPARATORS:
        return SPACE
    if character in _STOPS:
        return STOP
    if category == "Lo" and unicodedata.east_asian_width(character) == "W":
        return IDEOGRAPH
    return _KIND_OF_CATEGORY.get(category, _KIND_OF_CATEGORY.get(category[0], CONTROL))


_ASCII_KINDS = bytes(kind_of(chr(code)) for code in range(128)).ljust(256)


class TextBytes:
    """The UTF-8 bytes of a batch of non-null texts; text i is `offsets[i]:offsets[i + 1]`."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_binary())
        _, offsets, content = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        self.offsets = offsets - offsets[0]
        self._padded = bytearray(
            memoryview(content or b"")[offsets[0] : offsets[-1]]
        ) + bytes(8)
        self.data = np.frombuffer(self._padded, np.uint8)[:-8]

    def packed(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Pack up to eight bytes from each start offset into a uint64."""
        windows = np.ndarray(len(self.data) + 1, "<u8", self._padded, strides=(1,))
        return windows[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")

    def opens_character(self) -> np.ndarray:
        """Return a mask of the bytes that start a UTF-8 character."""
        return (self.data & 0xC0) != 0x80

    def kinds(self) -> np.ndarray:
        """Return the class of the character that each byte belongs to."""
        kinds = np.frombuffer(self._padded.translate(_ASCII_KINDS), np.uint8)[:-8]
        lead_idx = np.flatnonzero(self.data >= 0xC0)
        widths = 2 + (self.data[lead_idx] >= 0xE0) + (self.data[lead_idx] >= 0xF0)
        unique_chars, inverse = np.unique(
            self.packed(lead_idx, widths), return_inverse=True
        )
        char_kinds = [
            kind_of(character.decode())
            for character in unique_chars.view("S8").tolist()
        ]
        kinds[self.data >= 0x80] = np.repeat(
            np.array(char_kinds, np.uint8)[inverse], widths
        )
        return kinds

    def kind_counts(self) -> np.ndarray:
        """Count characters by class, returning one row per text."""
        kinds = np.where(self.opens_character(), self.kinds(), N_KINDS)
        texts = np.split(kinds, self.offsets[1:-1])
        return np.array(
            [np.bincount(text, minlength=N_KINDS)[:N_KINDS] for text in texts]
        )


class HashedWords:
    """The word hashes of a batch of texts; text i has `hashes[offsets[i]:offsets[i + 1]]`."""

    def __init__(self, hashes: np.ndarray, offsets: np.ndarray):
        self.hashes, self.offsets = hashes, offsets

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every n-gram of `width` words within a text."""
        starts = concat_ranges(
            self.offsets[:-1], np.maximum(self.counts() - width + 1, 0)
        )
        return starts, window_hashes(self.hashes, width)[starts]

    def families(self) -> np.ndarray:
        """Return a MinHash per text, shared by its exact duplicates and most near-duplicates."""
        starts, hashes = self.windows(FAMILY_WORDS)
        min_hashes = segment_sums(self.hashes, self.offsets, np.uint64)
        np.minimum.at(min_hashes, self.owners()[starts], hashes)
        return min_hashes.view(np.int64)


@dataclass(frozen=True)
class Words(HashedWords):
    """The words of a batch of texts, stored as byte spans."""

    texts: TextBytes
    is_inside: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        buffers = offsets_of(self.lengths), self.texts.data.compress(self.is_inside)
        return pa.LargeStringArray.from_buffers(
            len(self.starts), *map(pa.py_buffer, buffers)
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of all the bytes of each word."""
        prefixes = self.texts.packed(self.starts, self.lengths)
        hashes = mix64(prefixes + self.lengths.view(np.uint64) * _GOLDEN_RATIO_64)
        long_idx = np.flatnonzero(self.lengths > 8)
        n_extra = (self.lengths[long_idx] - 1) >> 3
        word_idx = np.repeat(long_idx, n_extra)
        offsets = 8 * concat_ranges(np.ones_like(long_idx), n_extra)
        chunks = self.texts.packed(
            self.starts[word_idx] + offsets, self.lengths[word_idx] - offsets
        )
        np.add.at(hashes, word_idx, combine_hashes(mix64(chunks), offsets))
        return hashes


def pieces(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield a single text in chunks of about `SLICE_BYTES`, or any other batch unchanged.

    Tokenising takes many bytes of memory per byte of text. Chunks are split before ASCII
    whitespace, so they contain the same words and terms as the full text.
    """
    if len(texts) != 1:
        yield texts
        return
    content = memoryview(texts[0].as_buffer())
    start = 0
    while boundary := _WHITE_SPACE.search(content, start + SLICE_BYTES):
        yield pa.array([bytes(content[start : boundary.start()])], texts.type)
        start = boundary.start()
    yield pa.array([bytes(content[start:])], texts.type)


def hash_words(texts: pa.Array, split: Callable[[pa.Array], Words]) -> HashedWords:
    """Tokenise with `split` and keep only the word hashes, chunking a long text with `pieces`."""
    hashes, counts = zip(
        *((words.hashes, words.counts()) for words in map(split, pieces(texts)))
    )
    return HashedWords(np.concatenate(hashes), offsets_of(sum(counts)))


def kind_counts(texts: pa.Array) -> np.ndarray:
    """Count each text's characters by class, chunking a long text with `pieces`."""
    return sum(TextBytes(chunk).kind_counts() for chunk in pieces(texts))


def spaced_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace."""
    content = TextBytes(texts)
    return find_byte_runs(content, is_not_space(content.data))


def is_not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (0x09 to 0x0D, and 0x20)."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def terms(texts: pa.Array) -> Words:
    """Tokenise texts into alphanumeric runs after NFKC normalisation and case folding.

    In scripts written without spaces, each ideograph is a separate term.
    """
    normalised = [
        unicodedata.normalize("NFKC", text).casefold() for text in texts.to_pylist()
    ]
    content = TextBytes(pa.array(normalised, pa.large_string()))
    kinds = content.kinds()
    is_ideograph = kinds == IDEOGRAPH
    is_ideograph_boundary = (
        is_ideograph | np.roll(is_ideograph, 1)
    ) & content.opens_character()
    return find_byte_runs(
        content, kinds <= IDEOGRAPH, np.flatnonzero(is_ideograph_boundary)
    )


def find_byte_runs(
    texts: TextBytes, word_mask: np.ndarray, breaks: np.ndarray | None = None
) -> Words:
    """Find the runs of bytes in `word_mask`, split before each of `breaks` and between texts."""
    continues_run = np.zeros(len(word_mask) + 1, bool)
    continues_run[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_run[texts.offsets] = False
    if breaks is not None:
        continues_run[breaks] = False
    starts = np.flatnonzero(word_mask & ~continues_run[:-1])
    lengths = np.flatnonzero(word_mask & ~continues_run[1:]) + 1 - starts
    return Words(
        texts, word_mask, starts, lengths, np.searchsorted(starts, texts.offsets)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def combine_hashes(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Extend each sequence hash with one more 64-bit value."""
    return mix64(hashes * _GOLDEN_RATIO_64 + next_values.view(np.uint64))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every n-gram of `width` words; the result is empty if there are fewer words."""
    ngram_hashes = hashes
    for offset in range(1, width):
        ngram_hashes = combine_hashes(ngram_hashes[:-1], hashes[offset:])
    return ngram_hashes


class HashIndex:
    """An index of distinct hashes for vectorised lookups, typically one or two probes each."""

    def __init__(self, hashes: np.ndarray):
        order = np.argsort(hashes)
        bits = len(hashes).bit_length() + 1
        self._shift = 64 - bits
        self._keys = np.append(hashes[order], _LOW_BYTE_MASKS[8])
        self._places = np.append(order, -1).astype(np.int32)
        prefixes = np.arange(2**bits, dtype=np.uint64) << self._shift
        self._firsts = np.searchsorted(self._keys, prefixes).astype(np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the position of each hash in the indexed array, or -1 if it is absent."""
        probes = self._firsts.take((hashes >> self._shift).view(np.int64)).astype(
            np.int64
        )
        pending = np.flatnonzero(self._keys.take(probes) < hashes)
        while len(pending):
            probes[pending] += 1
            pending = pending[self._keys[probes[pending]] < hashes[pending]]
        return np.where(
            self._keys.take(probes) == hashes, self._places.take(probes), -1
        )
