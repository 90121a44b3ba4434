"""Fill-in-the-middle (FIM) transformation for training causal language models.

Each text is split into a prefix, middle and suffix, delimited by sentinel tokens, and the middle is
moved to the end (Bavarian et al. 2022, "Efficient training of language models to fill in the
middle"). Texts are never decoded: a sparse index of multibyte characters converts between code
point offsets and byte offsets.
"""

from dataclasses import dataclass
from functools import partial
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    conv,
    lit,
    sha2,
    substring,
    substring_index,
    when,
)

from zenithal.llm.tasks import (
    doc_id,
    offsets_of,
    apply_kernel,
    to_struct_array,
    sanitize_text,
)
from zenithal.llm.words import TextBytes

UNITS = ("line", "character")

_EXAMPLE_SCHEMA = "struct<n: long, form: string, prefix_chars: long, middle_chars: long, output: string>"


@dataclass(frozen=True)
class InfillingConfig:
    """Settings for FIM splitting and output format."""

    unit: str = "line"
    """Split granularity: a line (including its line feed) or a character (code point)."""
    seed: int = 7
    percent: int = 100
    """Percentage of texts to transform (the FIM rate)."""
    spm_percent: int = 50
    """Percentage of transformed texts that use suffix-prefix-middle (SPM) order."""
    sentinels: tuple[str, str, str] = ("<P>", "<S>", "<M>")
    """Sentinel tokens that precede the prefix, suffix and middle, respectively."""

    def __post_init__(self):
        if self.unit not in UNITS:
            raise ValueError(f"There is no unit {self.unit!r}; choose among {UNITS}.")
        pairs = product(self.sentinels, repeat=2)
        has_overlap = any(
            b.startswith(a[offset:]) for a, b in pairs for offset in range(1, len(a))
        )
        if has_overlap or any(a in b for a, b in permutations(self.sentinels, 2)):
            raise ValueError(
                "Sentinels must not overlap, or texts could not be restored."
            )


DEFAULT_INFILLING_CONFIG = InfillingConfig()


class MultibyteIndex:
    """Sparse index of multibyte character positions and cumulative extra bytes in UTF-8 `data`.

    All other characters are one byte long, so ASCII text needs no entries.
    """

    def __init__(self, data: np.ndarray):
        self._at_byte = np.flatnonzero(data >= 0xC0)
        lead_bytes = data[self._at_byte]
        self._excess = offsets_of(1 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0))
        self._at_code_point = self._at_byte - self._excess[:-1]

    def __len__(self) -> int:
        return len(self._at_byte)

    def code_points(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets, which must fall on character boundaries, to code point offsets."""
        return byte_offsets - self._excess[np.searchsorted(self._at_byte, byte_offsets)]

    def bytes(self, char_offsets: np.ndarray) -> np.ndarray:
        """Convert code point offsets to byte offsets."""
        return (
            char_offsets
            + self._excess[np.searchsorted(self._at_code_point, char_offsets)]
        )


def apply_fim(
    docs: DataFrame, infilling: InfillingConfig = DEFAULT_INFILLING_CONFIG
) -> DataFrame:
    """Apply the FIM transformation to each document, without a shuffle.

    Returns `doc_id`, `n` (the unit count), `form`, `prefix_chars`, `middle_chars` and `output`.
    `form` is "psm" (prefix, suffix, middle), "spm" (suffix, prefix, middle) or "plain" (text
    unchanged, both lengths null). Split points and form are derived from the SHA-256 of
    `<seed>:<doc_id>`, so results are deterministic across reruns and task retries.

    Null or empty texts produce empty plain output, and texts containing a sentinel stay plain.
    Equal split points produce an empty middle. Rows with the same ID share their random draws, and
    a null ID is hashed as `<seed>:`.
    """
    digest = sha2(
        concat_ws("", lit(f"{infilling.seed}:"), doc_id().cast("string")), 256
    )
    draws = (
        conv(substring(digest, 1 + 8 * n, 8), 16, 10).cast("long") for n in range(4)
    )
    example = apply_kernel(
        partial(_apply_fim_batch, infilling),
        _EXAMPLE_SCHEMA,
        sanitize_text(docs),
        *draws,
    )
    return docs.select(doc_id(), example.alias("example")).select("doc_id", "example.*")


def restored_text(infilling: InfillingConfig = DEFAULT_INFILLING_CONFIG) -> Column:
    """Return a column that reconstructs the text before `apply_fim` from `output` and `form`."""
    before = partial(substring_index, count=1)
    after = partial(substring_index, count=-1)
    prefix_token, suffix_token, middle_token = infilling.sentinels
    context = before("output", middle_token)
    middle = after("output", middle_token)
    psm = (
        after(before(context, suffix_token), prefix_token),
        middle,
        after(context, suffix_token),
    )
    spm = (
        after(context, prefix_token),
        middle,
        after(before(context, prefix_token), suffix_token),
    )
    return (
        when(col("form") == "psm", concat(*psm))
        .when(col("form") == "spm", concat(*spm))
        .otherwise(col("output"))
    )


def _apply_fim_batch(
    infilling: InfillingConfig, texts: pa.Array, *draws: pa.Array
) -> pa.Array:
    text_bytes, draws = TextBytes(texts), np.array([draw.to_numpy() for draw in draws])
    index = MultibyteIndex(text_bytes.data)
    char_offsets = index.code_points(text_bytes.offsets)
    if infilling.unit == "line":
        line_starts = np.union1d(
            np.flatnonzero(text_bytes.data == ord("\n")) + 1, text_bytes.offsets
        )
        n_units, line_splits = _sample_split_points(
            np.searchsorted(line_starts, text_bytes.offsets), draws[:2]
        )
        byte_splits = line_starts[line_splits]
        char_splits = index.code_points(byte_splits)
    else:
        n_units, char_splits = _sample_split_points(char_offsets, draws[:2])
        byte_splits = index.bytes(char_splits)

    is_spm = draws[3] % 100 < infilling.spm_percent
    is_plain = (n_units == 0) | (draws[2] % 100 >= infilling.percent)
    for sentinel in infilling.sentinels:
        is_plain |= np.asarray(pc.match_substring(texts, sentinel))
    fim_texts = _format_fim_output(text_bytes, byte_splits, is_spm, infilling.sentinels)
    return to_struct_array(
        n=n_units,
        form=pa.array(np.select([is_plain, is_spm], ["plain", "spm"], "psm")),
        prefix_chars=pa.array(char_splits[0] - char_offsets[:-1], mask=is_plain),
        middle_chars=pa.array(char_splits[1] - char_splits[0], mask=is_plain),
        output=pc.if_else(is_plain, texts, fim_texts),
    )


def _sample_split_points(
    offsets: np.ndarray, draws: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit count and two sorted split points for each text delimited by `offsets`."""
    n_units = np.diff(offsets)
    return n_units, offsets[:-1] + np.sort(draws % (n_units + 1), axis=0)


def _format_fim_output(
    text_bytes: TextBytes,
    byte_splits: np.ndarray,
    is_spm: np.ndarray,
    sentinels: tuple[str, ...],
) -> pa.Array:
    """Concatenate each text's parts and sentinel tokens in PSM or SPM order.

    The parts of all texts are held in a single Arrow array backed by the original bytes.
    """
    offsets = np.append(
        np.column_stack([text_bytes.offsets[:-1], *byte_splits]), text_bytes.offsets[-1]
    )
    buffers = map(pa.py_buffer, (offsets.astype(np.int32), text_bytes.data))
    parts = pa.StringArray.from_buffers(len(offsets) - 1, *buffers)
    prefix_indices, (prefix_token, suffix_token, middle_token) = (
        3 * np.arange(len(is_spm)),
        sentinels,
    )
    first = pc.if_else(is_spm, suffix_token, prefix_token), parts.take(
        prefix_indices + 2 * is_spm
    )
    second = pc.if_else(is_spm, prefix_token, suffix_token), parts.take(
        prefix_indices + 2 * ~is_spm
    )
    return pc.binary_join_element_wise(
        *first, *second, middle_token, parts.take(prefix_indices + 1), ""
    )
