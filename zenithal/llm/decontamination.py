"""Benchmark decontamination: detect training documents that leak test items.

Questions and answers are indexed separately with BM25, using their n-grams as index terms. Each
passage of each document is run as a query. Items that score above their threshold become
candidates, which are then verified by their question and answer overlap with that passage.

Overlap is weighted by how rare a phrase is across items, so boilerplate instructions shared by many
items neither trigger retrieval nor count as a leak. An item's threshold is a lower bound on the
score of any passage with sufficient overlap, so retrieval never misses a match that verification
would accept. Matching ignores case, punctuation and whitespace.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, posexplode, struct

from zenithal.functions.formulas import select_columns, derive_columns
from zenithal.llm import words
from zenithal.llm.bm25 import Bm25Index, build_weighted_postings
from zenithal.llm.tasks import (
    ROW_KEY,
    SLICE_BYTES,
    doc_id,
    lengths_of,
    to_list_array,
    offsets_of,
    apply_kernel,
    concat_ranges,
    row_key,
    segment_sums,
    share,
    slice_by_size,
    to_struct_array,
    sanitize_text,
)
from zenithal.operators.joins import LookupTable
from zenithal.operators.ordering import with_window_measures, running_sum
from zenithal.workspace import stage

# Passages are sliding windows that start at every multiple of the stride and span several strides.
# An item's stride is the minimum stride, doubled until it is at least the item's length.
SHORTEST_STRIDE, PASSAGE_STRIDES = 64, 4

_ANSWER_START = re.compile(r"(?is)(.*)(?:\banswer\s*:|\nA:|\?)(?=.*\w)")

_TERMS_PER_BATCH = 2**18
_ROUNDING_TOLERANCE = 1e-10

_METRIC_COLUMNS = ["bm25_score", "question_overlap", "answer_overlap"]
_LEAKS_SCHEMA = ", ".join(
    [f"{name} BIGINT" for name in ("doc_id", *ROW_KEY, "item_id")]
    + [f"{name} DOUBLE" for name in _METRIC_COLUMNS]
)


@dataclass(frozen=True)
class LeakRules:
    """Thresholds and settings for leak detection.

    An item's term is covered if it belongs to an n-gram that also occurs in the passage. Its
    document frequency `df` is the number of distinct items containing its most frequent n-gram.
    Its effective count is `min(1, sibling_items / df)`, and its weight is that count times the IDF.
    """

    least_overlap: float = 0.5
    """Minimum fraction of a question's or answer's weight that must be covered."""
    ngram_terms: int = 4
    telling_terms: int = 13
    """Both question and answer must overlap, unless one overlaps with this many covered terms."""
    sibling_items: int = 3
    """Number of items (e.g. question variants) that can share a phrase without downweighting it."""
    verbatim_terms: int = 6
    """Items with fewer terms match only if they appear in full and in order."""
    phrase_terms: int = 3
    """Items with fewer terms are treated as common phrases and must match the entire document."""
    shard_terms: int = 1_000_000
    """Target number of terms per broadcast index shard, accurate to within one item."""

    def counted(self, doc_freq: np.ndarray) -> np.ndarray:
        """Return the effective count of a term shared by `doc_freq` items."""
        return np.minimum(1, self.sibling_items / doc_freq)


DEFAULT_RULES = LeakRules()


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per (document row, leaked item) pair, with the best passage's metrics.

    `benchmark` needs an integer `item_id` and either `text` or both `question` and `answer`. A text
    is split at its last "Answer:" or question mark; if it has neither, its last third is the answer.
    An item missing its question or answer is evaluated on the remaining part.

    The best passage has the highest total overlap, with ties broken by question overlap and then by
    score. The corpus is scanned once per index shard and is never shuffled. Texts and items that
    are null or have no alphanumeric characters never match. Duplicate items are counted once, but
    the same text under different IDs is reported for each ID.
    """
    return _search_index_shards(docs, benchmark, rules).drop(*ROW_KEY)


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = DEFAULT_RULES
) -> DataFrame:
    """Return the rows of `docs` that are not flagged by `find_leaks`."""
    contaminated_keys = LookupTable(
        _search_index_shards(docs, benchmark, rules).select(*ROW_KEY).distinct(),
        ROW_KEY,
    )
    keyed_docs = docs.select(struct("*").alias("row"), *row_key())
    return contaminated_keys.join(keyed_docs, "id_hash", "left_anti").select("row.*")


def iter_index_shards(
    benchmark: DataFrame, rules: LeakRules = DEFAULT_RULES
) -> Iterator["LeakFinder"]:
    """Yield the benchmark index one shard at a time, using global term statistics."""
    items = _shard_benchmark_items(benchmark, rules)
    part_ngrams = apply_kernel(
        partial(_item_ngrams, rules),
        "array<array<long>>",
        *map(col, _ItemParts.COLUMNS),
    )
    parts = items.select(
        "shard", "item", "wording", posexplode(part_ngrams).alias("nth", "terms")
    )
    units = stage(
        derive_columns(parts.filter("size(terms) > 0"), unit="xxhash64(item, nth)")
    )
    postings = stage(
        build_weighted_postings(units, owner="wording").drop("unit", "wording")
    )
    for (shard,) in items.select("shard").distinct().collect() or [(0,)]:
        shard_tables = (
            df.filter(col("shard") == shard).toArrow() for df in (items, postings)
        )
        yield LeakFinder(*shard_tables, rules)


def _search_index_shards(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules
) -> DataFrame:
    texts = docs.select(doc_id(), *row_key(), sanitize_text(docs).alias("text"))
    shard_results, broadcast_finder = [], None
    for finder in iter_index_shards(benchmark, rules):
        # Materialize results for all but the last shard, so executors hold one shard at a time.
        if broadcast_finder is not None:
            shard_results[-1] = stage(shard_results[-1])
            broadcast_finder.destroy()
        broadcast_finder = share(docs.sparkSession, finder)
        shard_results.append(
            texts.mapInArrow(partial(_scan, broadcast_finder), _LEAKS_SCHEMA)
        )
    return reduce(DataFrame.union, shard_results)


def _shard_benchmark_items(benchmark: DataFrame, rules: LeakRules) -> DataFrame:
    """Tokenize, deduplicate and shard items. The first `n_question` of `terms` are the question."""
    fields = ["text"] if "text" in benchmark.columns else ["question", "answer"]
    columns = (sanitize_text(benchmark, name) for name in fields)
    parsed = apply_kernel(
        _parse_items, "struct<terms: array<long>, n_question: long>", *columns
    )
    items = benchmark.select(
        col("item_id").cast("long"), inline(array(parsed))
    ).distinct()
    key_exprs = {
        "wording": "xxhash64(terms)",
        "item": "xxhash64(item_id, n_question, terms)",
    }
    keyed_items = stage(
        select_columns(items.filter("size(terms) > 0"), "*", **key_exprs)
    )
    with_running_total = with_window_measures(
        keyed_items, [], "item", n_terms=running_sum("size(terms)")
    )
    return stage(
        derive_columns(
            with_running_total, shard=f"(n_terms - 1) DIV {rules.shard_terms}"
        )
    )


def _parse_items(texts: pa.Array, answers: pa.Array | None = None) -> pa.Array:
    if answers is None:
        pairs = [_split_question_and_answer(text) for text in texts.to_pylist()]
    else:
        pairs = zip(texts.to_pylist(), answers.to_pylist())
    tokens = words.terms(
        pa.array([part for pair in pairs for part in pair], pa.large_string())
    )
    n_question, n_answer = tokens.counts().reshape(-1, 2).T
    if answers is None:
        n_question = np.where(n_answer == 0, n_question - n_question // 3, n_question)
    terms = to_list_array(tokens.hashes.view(np.int64), tokens.offsets[::2])
    return to_struct_array(terms=terms, n_question=n_question)


def _split_question_and_answer(text: str) -> tuple[str, str]:
    match = _ANSWER_START.match(text)
    return (match[1], text[match.end() :]) if match else (text, "")


class _ItemParts:
    """Flattened item terms, where part 2i is item i's question and part 2i + 1 is its answer.

    `ngrams` holds the hash of the n-gram starting at each position where `opens_ngram` is true. An
    item that requires a verbatim match is stored as a single question n-gram with no answer.
    """

    COLUMNS = ("terms", "n_question")

    def __init__(self, rules: LeakRules, terms: pa.Array, n_question: pa.Array):
        sizes = lengths_of(terms)
        hashes = terms.flatten().to_numpy().view(np.uint64)
        is_verbatim = sizes < max(rules.verbatim_terms, rules.phrase_terms)
        question_sizes = np.where(is_verbatim, sizes, n_question.to_numpy())
        self.item_sizes = sizes
        self.sizes = np.column_stack([question_sizes, sizes - question_sizes]).ravel()
        self.offsets = offsets_of(self.sizes)
        max_widths = np.repeat(np.where(is_verbatim, sizes, rules.ngram_terms), 2)
        self.widths = np.minimum(self.sizes, max_widths)
        self.term_widths = np.repeat(self.widths, self.sizes)
        stops = np.arange(len(hashes)) + self.term_widths
        self.opens_ngram = stops <= np.repeat(self.offsets[1:], self.sizes)
        self.ngrams = np.zeros_like(hashes)
        for width in np.unique(self.term_widths):
            positions = np.flatnonzero(self.opens_ngram & (self.term_widths == width))
            self.ngrams[positions] = words.window_hashes(hashes, width)[positions]

    def least_around(self, ngram_values: np.ndarray) -> np.ndarray:
        """Return, for each term, the minimum value over the n-grams that contain it."""
        starts = np.flatnonzero(self.opens_ngram)
        min_values = np.full(len(self.ngrams), np.inf)
        widths = self.term_widths[starts]
        np.minimum.at(
            min_values, concat_ranges(starts, widths), np.repeat(ngram_values, widths)
        )
        return min_values


def _item_ngrams(rules: LeakRules, terms: pa.Array, n_question: pa.Array) -> pa.Array:
    parts = _ItemParts(rules, terms, n_question)
    offsets = offsets_of(parts.opens_ngram)[parts.offsets]
    part_ngrams = to_list_array(parts.ngrams[parts.opens_ngram].view(np.int64), offsets)
    return to_list_array(part_ngrams, 2 * np.arange(len(terms) + 1))


class LeakFinder:
    """A single index shard, with the item data needed to verify retrieved candidates."""

    def __init__(self, items: pa.Table, postings: pa.Table, rules: LeakRules):
        items = items.sort_by("item")
        self.item_ids = items["item_id"].combine_chunks()
        self._rules = rules
        self._parts = parts = _ItemParts(
            rules, *(items[c].combine_chunks() for c in _ItemParts.COLUMNS)
        )
        columns = {name: postings[name].to_numpy() for name in postings.column_names}
        effective_counts = rules.counted(columns["df"])
        idf_weights = effective_counts * columns["idf"]
        unique_ngrams, first_indices = np.unique(
            columns["term"].view(np.uint64), return_index=True
        )
        posting_indices = first_indices[
            np.searchsorted(unique_ngrams, parts.ngrams[parts.opens_ngram])
        ]
        self._counts, self._weights = (
            parts.least_around(v[posting_indices])
            for v in (effective_counts, idf_weights)
        )
        self._totals = segment_sums(self._weights, parts.offsets, np.float64)

        # Downweight shared phrases in BM25 by the same factor as in the overlap calculation.
        part_indices = (
            2 * np.searchsorted(items["item"].to_numpy(), columns["item"])
            + columns["nth"]
        )
        scores = columns["weight"] * effective_counts
        scores /= np.bincount(part_indices, scores)[part_indices]
        max_covered_weights = columns["tf"] * parts.widths[part_indices] * idf_weights
        min_score_ratios = np.full(len(parts.sizes), np.inf)
        np.minimum.at(min_score_ratios, part_indices, scores / max_covered_weights)
        min_score_ratios[parts.sizes == 0] = 0
        weighted_postings = pa.table(
            {
                "unit": part_indices,
                "term": columns["term"],
                "df": columns["df"],
                "weight": scores,
            }
        )
        self._indexes = dict(
            self._index(
                weighted_postings, rules.least_overlap * self._totals * min_score_ratios
            )
        )

    def _index(self, postings: pa.Table, thresholds: np.ndarray) -> Iterator[tuple]:
        """Yield one BM25 index per (stride, width).

        Only each item's higher-weighted part and parts that can be a leak on their own are indexed.
        """
        parts = self._parts
        rules = self._rules
        part_indices = postings["unit"].to_numpy()
        effective_sizes = segment_sums(self._counts, parts.offsets, np.float64)
        should_index = effective_sizes >= rules.telling_terms - _ROUNDING_TOLERANCE
        should_index[
            np.arange(0, len(should_index), 2) + self._totals.reshape(-1, 2).argmax(1)
        ] = True
        doublings = np.ceil(
            np.log2(np.maximum(1, parts.item_sizes / SHORTEST_STRIDE))
        ).astype(int)
        strides = np.where(
            parts.item_sizes < rules.phrase_terms, 0, SHORTEST_STRIDE << doublings
        )
        group_keys = np.column_stack([np.repeat(strides, 2), parts.widths])
        for group_key in np.unique(
            group_keys[should_index & (parts.sizes > 0)], axis=0
        ):
            in_group = should_index & (group_keys == group_key).all(axis=1)
            group_postings = postings.filter(in_group[part_indices])
            yield tuple(group_key.tolist()), Bm25Index(
                group_postings, thresholds[in_group]
            )

    def retrieve(self, tokens: words.HashedWords) -> dict[tuple[int, int, int], float]:
        """Return scores that meet their threshold, keyed by (passage start, passage stop, item)."""
        scores = {}
        for (stride, width), index in self._indexes.items():
            all_starts, all_stops = _passage_bounds(tokens, stride, width)
            for chunk in slice_by_size(all_stops - all_starts, _TERMS_PER_BATCH):
                starts = all_starts[chunk]
                stops = all_stops[chunk]
                ngrams = words.window_hashes(
                    tokens.hashes[starts[0] : stops[-1]], width
                )
                spans = starts - starts[0], stops - starts[0] - width + 1
                for passage, unit, score in index.search(ngrams, *spans):
                    key = starts[passage], stops[passage], index.unit_keys[unit] // 2
                    scores[key] = max(min(1.0, score), scores.get(key, 0))
        return scores

    def leaks(self, texts: pa.Array) -> dict[tuple[int, int], tuple]:
        """Return the best passage's `_METRIC_COLUMNS` values for each (text, item) leak."""
        tokens = words.hash_words(texts, words.terms)
        best_matches = {}
        candidates = self.retrieve(tokens)
        starts, stops, items = np.array(list(candidates), np.int64).reshape(-1, 3).T
        scores = np.array(list(candidates.values()))
        text_indices = np.searchsorted(tokens.offsets, starts, "right") - 1
        for chunk in slice_by_size(
            stops - starts + self._parts.item_sizes[items], _TERMS_PER_BATCH
        ):
            is_leak, overlaps = self._verify(
                tokens.hashes, starts[chunk], stops[chunk], items[chunk]
            )
            leaks = (
                column[is_leak]
                for column in (
                    text_indices[chunk],
                    items[chunk],
                    scores[chunk],
                    overlaps,
                )
            )
            for text, item, score, (q_overlap, a_overlap) in zip(*leaks):
                rank_key = q_overlap + a_overlap, q_overlap, score, a_overlap
                best_matches[text, item] = max(
                    rank_key, best_matches.get((text, item), rank_key)
                )
        return {
            key: (score, q_overlap, a_overlap)
            for key, (_, q_overlap, score, a_overlap) in best_matches.items()
        }

    def _verify(
        self,
        hashes: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        items: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a leak flag and the question and answer overlaps for each (passage, item) pair."""
        parts = self._parts
        rules = self._rules
        pair_indices = np.arange(len(items))
        lengths = stops - starts
        passages = words.HashedWords(
            hashes[concat_ranges(starts, lengths)], offsets_of(lengths)
        )
        positions = concat_ranges(parts.offsets[2 * items], parts.item_sizes[items])
        lookup_keys = words.combine_hashes(
            parts.ngrams[positions], np.repeat(pair_indices, parts.item_sizes[items])
        )
        widths = parts.term_widths[positions] * parts.opens_ngram[positions]
        match_stops = np.zeros_like(positions)
        for width in np.unique(widths[widths > 0]):
            (window_starts, ngrams), candidate_starts = passages.windows(
                width
            ), np.flatnonzero(widths == width)
            match_starts = candidate_starts[
                np.isin(
                    lookup_keys[candidate_starts],
                    words.combine_hashes(ngrams, passages.owners()[window_starts]),
                )
            ]
            match_stops[match_starts] = match_starts + width
        is_covered = np.maximum.accumulate(match_stops) > np.arange(len(positions))

        part_indices = 2 * items[:, np.newaxis] + [0, 1]
        offsets = offsets_of(parts.sizes[part_indices].ravel())
        totals = self._totals[part_indices]
        weights, counts = (
            segment_sums(values[positions] * is_covered, offsets, np.float64).reshape(
                -1, 2
            )
            for values in (self._weights, self._counts)
        )
        overlaps = np.divide(
            weights, totals, out=np.ones_like(totals), where=totals > 0
        )
        meets_min_overlap = overlaps >= rules.least_overlap - _ROUNDING_TOLERANCE
        is_standalone_leak = meets_min_overlap & (
            counts >= rules.telling_terms - _ROUNDING_TOLERANCE
        )
        return meets_min_overlap.all(axis=1) | is_standalone_leak.any(axis=1), overlaps


def _passage_bounds(
    tokens: words.HashedWords, stride: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return passage start and stop offsets. Stride 0 selects texts of exactly `width` terms."""
    counts = tokens.counts()
    if stride == 0:
        return tokens.offsets[:-1][counts == width], tokens.offsets[1:][counts == width]
    n_passages = np.maximum(1, -(-counts // stride) - PASSAGE_STRIDES + 1) * (
        counts >= width
    )
    text_indices = np.repeat(np.arange(len(counts)), n_passages)
    starts = tokens.offsets[text_indices] + stride * concat_ranges(
        np.zeros_like(n_passages), n_passages
    )
    return starts, np.minimum(
        starts + PASSAGE_STRIDES * stride, tokens.offsets[text_indices + 1]
    )


def _scan(
    finder: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_size(lengths_of(batch["text"]), SLICE_BYTES):
            if best_matches := finder.value.leaks(batch["text"][chunk]):
                rows, items = np.array(list(best_matches)).T
                keys = {
                    name: batch[name][chunk].take(rows) for name in ("doc_id", *ROW_KEY)
                }
                metrics = dict(
                    zip(_METRIC_COLUMNS, np.array(list(best_matches.values())).T)
                )
                item_ids = finder.value.item_ids.take(items)
                yield pa.record_batch(keys | {"item_id": item_ids} | metrics)
