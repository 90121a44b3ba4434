"""A BM25 inverted index that uses block-max WAND to find all matches above a score threshold.

Blocks are fixed ranges of units, so that blocks are aligned across terms (Ding & Suel 2011,
"Faster top-k document retrieval using block-max indexes"; Dimopoulos, Nepomnyachiy & Suel 2013,
"A candidate filtering mechanism for fast top-k query processing on modern CPUs"). Block maxima are
first summed for a whole batch of queries, which prunes nearly all blocks. WAND cursors then
traverse the remaining blocks, and score only units whose upper bound reaches the threshold.
"""

from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, count_distinct, size

from zenithal.functions.formulas import select_columns, derive_columns, double
from zenithal.llm.tasks import concat_ranges
from zenithal.llm.words import HashIndex
from zenithal.operators.joins import LookupTable

K1, B = 1.2, 0.75
BLOCK_UNITS = 8

# Block pruning assumes that every query contains each unit's most common terms, up to this fraction
# of the threshold. Pruning therefore never scans the long posting lists of stop words.
ASSUMED_SHARE = 0.3

_ROUNDING_TOLERANCE = 1e-9


def build_weighted_postings(units: DataFrame, owner: str = "unit") -> DataFrame:
    """Return one posting per distinct `term` in each `unit`, with `tf`, `df`, `idf` and `weight`.

    Terms are read from the `terms` array. Units with the same `owner` count as one document for
    `df`. BM25 weights are normalized by the unit's score against itself, so a query containing all
    of a unit's terms scores 1 regardless of the unit's length. Other columns are preserved.
    """
    n_owners, mean_length = units.agg(count_distinct(owner), avg(size("terms"))).first()
    keys = units.drop("terms").columns
    occurrences = select_columns(
        units, *keys, length="size(terms)", term="explode(terms)"
    )
    postings = occurrences.groupBy(*keys, "length", "term").agg(count("*").alias("tf"))
    doc_frequencies = occurrences.groupBy("term").agg(count_distinct(owner).alias("df"))
    length_norm = (
        f"{double(K1)} * ({double(1 - B)} + {double(B / (mean_length or 1))} * length)"
    )
    scored = derive_columns(
        LookupTable(doc_frequencies, ["term"]).join(postings, "unit"),
        idf=f"ln(1 + ({n_owners} - df + 0.5D) / (df + 0.5D))",
        bm25=f"idf * tf / (tf + {length_norm})",
    )
    weight = "bm25 / sum(bm25) OVER (PARTITION BY unit)"
    return select_columns(scored, *keys, "term", "tf", "df", "idf", weight=weight)


class Bm25Index:
    """An inverted index over postings from `build_weighted_postings`, for threshold search.

    `threshold` must be positive. It is either a scalar or one value per unit, ordered by unit key.
    """

    def __init__(self, postings: pa.Table, threshold: float | np.ndarray):
        columns = {
            name: postings[name].to_numpy() for name in ("unit", "term", "df", "weight")
        }
        self.unit_keys, units = np.unique(columns["unit"], return_inverse=True)
        hashes, terms = np.unique(columns["term"].view(np.uint64), return_inverse=True)
        self._lexicon = HashIndex(hashes)
        self._n_terms = max(1, len(hashes))
        self._n_blocks = len(self.unit_keys) // BLOCK_UNITS + 1
        # Normalize weights by their unit's threshold, so that a single bound applies to all units.
        self._scales = np.full(len(self.unit_keys), threshold)
        self._threshold = 1 - _ROUNDING_TOLERANCE
        self._assumed = ASSUMED_SHARE

        order = np.lexsort((units, terms))
        self._units, self._weights = (
            units[order],
            (columns["weight"] / self._scales[units])[order],
        )
        self._cells = terms[order] * self._n_blocks + self._units // BLOCK_UNITS
        cells, starts, sizes = np.unique(
            self._cells, return_index=True, return_counts=True
        )
        self._block_maxima = np.repeat(
            np.maximum.reduceat(self._weights, starts), sizes
        )

        pruning_weights = np.where(
            self._is_assumed(columns["df"][order]), 0, self._weights
        )
        maxima = np.maximum.reduceat(pruning_weights, starts)
        cells = cells[maxima > 0]
        self._bounds = maxima[maxima > 0]
        self._bound_blocks = cells % self._n_blocks
        self._bound_offsets = np.searchsorted(
            cells, np.arange(self._n_terms + 1) * self._n_blocks
        )

    def search(
        self, hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield every (query, unit, score) whose score reaches the threshold.

        Query i consists of the distinct terms in `hashes[starts[i]:stops[i]]`. Each unit is an
        index into `unit_keys`.
        """
        term_ids = self._lexicon.find(hashes)
        hits = np.flatnonzero(term_ids >= 0)
        lows, highs = np.searchsorted(hits, [starts, stops])
        queries = np.repeat(np.arange(len(starts)), highs - lows)
        pairs = np.sort(
            queries * self._n_terms + term_ids[hits][concat_ranges(lows, highs - lows)]
        )
        queries, terms = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], self._n_terms)
        for query, block in zip(*self._live_blocks(queries, terms)):
            query_terms = terms[slice(*np.searchsorted(queries, [query, query + 1]))]
            for unit, score in self._wand(query_terms, block):
                yield query, unit, score * self._scales[unit]

    def _is_assumed(self, doc_frequencies: np.ndarray) -> np.ndarray:
        order = np.lexsort((-doc_frequencies, self._units))
        units = self._units[order]
        cumulative_weights = np.cumsum(self._weights[order])
        weight_before_unit = np.append(0, cumulative_weights)[
            np.searchsorted(units, units)
        ]
        is_assumed = np.empty(len(order), bool)
        is_assumed[order] = (
            cumulative_weights - weight_before_unit
            <= self._assumed - _ROUNDING_TOLERANCE
        )
        return is_assumed

    def _live_blocks(
        self, queries: np.ndarray, terms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate (queries, blocks) whose score upper bound reaches the threshold."""
        n_bounds = self._bound_offsets[terms + 1] - self._bound_offsets[terms]
        bound_indices = concat_ranges(self._bound_offsets[terms], n_bounds)
        pairs = (
            np.repeat(queries, n_bounds) * self._n_blocks
            + self._bound_blocks[bound_indices]
        )
        unique_pairs, inverse = np.unique(pairs, return_inverse=True)
        upper_bounds = (
            np.bincount(inverse, self._bounds[bound_indices], len(unique_pairs))
            + self._assumed
        )
        return np.divmod(unique_pairs[upper_bounds >= self._threshold], self._n_blocks)

    def _wand(self, terms: np.ndarray, block: int) -> Iterator[tuple[int, float]]:
        units, weights, maxima = map(
            memoryview, (self._units, self._weights, self._block_maxima)
        )
        cells = terms * self._n_blocks + block
        spans = list(zip(*np.searchsorted(self._cells, [cells, cells + 1]).tolist()))
        while cursors := sorted(
            (units[pos], pos, end) for pos, end in spans if pos < end
        ):
            upper_bounds = list(accumulate(maxima[pos] for _, pos, _ in cursors))
            if upper_bounds[-1] < self._threshold:
                return
            pivot = cursors[bisect_left(upper_bounds, self._threshold)][0]
            if cursors[0][0] == pivot:
                score = sum(weights[pos] for unit, pos, _ in cursors if unit == pivot)
                if score >= self._threshold:
                    yield pivot, score
                pivot += 1
            spans = [
                (bisect_left(units, pivot, pos, end), end) for _, pos, end in cursors
            ]
