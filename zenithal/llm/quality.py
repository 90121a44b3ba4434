"""Filter low-quality documents by comparing their histograms with per-language references.

Two histograms are compared by Jensen-Shannon distance. The character class histogram detects
markup, tables and all-caps text; the histogram of the language's most frequent words detects word
lists and text in another language. Basic length and repetition rules are applied first.

A text is never compared with another language's reference. If its language has too few documents
to fit one, a language-agnostic prose baseline is used: mostly letters, with recurring words.
"""

import math
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    inline,
    median,
    row_number,
    sort_array,
    struct,
)

from zenithal.llm import words
from zenithal.llm.tasks import (
    doc_id,
    lengths_of,
    to_list_array,
    offsets_of,
    apply_kernel,
    concat_ranges,
    segment_sums,
    to_struct_array,
    sanitize_text,
)
from zenithal.operators.joins import LookupTable
from zenithal.workspace import stage

# Digits are grouped with lowercase letters: dates and identifiers are normal in prose, and numeric
# tables are detected by their lack of common words.
CHARACTER_CLASSES = {
    "small": [words.LOWER, words.DIGIT],
    "capital": [words.UPPER],
    "caseless": [words.CASELESS, words.IDEOGRAPH],
    "space": [words.SPACE],
    "stop": [words.STOP],
    "punctuation": [words.PUNCTUATION],
    "symbol": [words.SYMBOL],
    "control": [words.CONTROL],
}
N_COMMON_TERMS = 16
MARKUP_SYMBOLS = b"#*$%&|<>"
REPEAT_NGRAM_SIZE = 3

# Approximate upper bounds on the share of each of these character kinds in prose, in any script.
PROSE_SHARES = {
    words.UPPER: 0.08,
    words.DIGIT: 0.10,
    words.STOP: 0.12,
    words.PUNCTUATION: 0.04,
    words.SYMBOL: 0.005,
    words.CONTROL: 0.01,
}

# Approximate lower bound on the share of terms that repeat a text's top terms, in any language.
PROSE_RECURRENCE = 0.2

# Shares are quantised to this many steps so that an exact median needs little memory.
SHARE_STEPS = 2000

_N_SHARES = len(CHARACTER_CLASSES) + 1 + N_COMMON_TERMS

_REPORT_SCHEMA = """struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long,
    n_repeat_words: long, base_failed: boolean, kept: boolean,
    character_distance: double, word_distance: double>"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document. Distances range from 0 (identical histograms) to 1."""

    least_words: int = 50
    most_repeat_percent: int = 50
    most_character_distance: float = 0.16
    most_distance_from_prose: float = 0.12
    """Character distance limit with no reference; lower, as only excess over `PROSE_SHARES` counts."""
    most_word_distance: float = 0.25
    """Word distance limit for long texts; shorter texts get extra tolerance for sampling noise."""
    least_characters: int = 100
    least_terms: int = 50
    """Histograms with fewer characters or terms are unreliable and are not compared."""
    least_terms_to_recur: int = 100
    """Minimum term count with no reference; shorter texts may legitimately repeat no words."""


DEFAULT_RULES = QualityRules()


def fit_references(
    docs: DataFrame, rules: QualityRules = DEFAULT_RULES, min_documents: int = 10
) -> DataFrame:
    """Fit `common_terms` and `shares` for each `lang` with at least `min_documents` examples.

    Examples are the texts that pass the language-agnostic prose check, with near-duplicates counted
    once, so neither low-quality text nor a large duplicate cluster can skew a reference. Common
    terms (stored as hashes) are those that rank among the top terms of the most examples, with ties
    broken by the smaller hash. Each share is the median over the examples. Rows with a null `lang`
    are ignored.
    """
    texts = docs.select(*_input_columns()).where("lang IS NOT NULL")
    candidates = stage(
        _extract_examples(
            texts, partial(_extract_candidate_terms, rules), "array<long>"
        )
    )
    eligible_langs = (
        candidates.groupBy("lang").count().where(col("count") >= min_documents)
    )
    term_counts = (
        candidates.selectExpr("lang", "explode(found) AS term")
        .groupBy("lang", "term")
        .count()
    )
    rank_window = Window.partitionBy("lang").orderBy(desc("count"), "term")
    ranked = term_counts.withColumn("rank", row_number().over(rank_window)).where(
        f"rank <= {N_COMMON_TERMS}"
    )
    top_terms = ranked.groupBy("lang").agg(
        _collect_sorted("rank", "term").alias("common_terms")
    )
    terms_lookup = LookupTable(
        top_terms.join(eligible_langs, "lang", "left_semi"),
        ["lang"],
        "size(common_terms)",
    )

    matched_texts = terms_lookup.join(texts, "doc_id")
    profiles = _extract_examples(
        matched_texts, partial(_profile_texts, rules), "array<short>", "common_terms"
    )
    by_bin = profiles.selectExpr("lang", "posexplode(found) AS (bin, share)").groupBy(
        "lang", "bin"
    )
    medians = by_bin.agg((median("share") / SHARE_STEPS).alias("share"))
    reference_shares = medians.groupBy("lang").agg(
        _collect_sorted("bin", "share").alias("shares")
    )
    return stage(terms_lookup.table.join(reference_shares, "lang"))


def quality_report(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each row's quality counts, character and word distances, and `kept` flag.

    Words are split on ASCII whitespace. `word_chars` counts their code points, `n_symbols` the
    `MARKUP_SYMBOLS`, `n_dup_lines` the non-blank lines that duplicate an earlier line, and
    `n_repeat_words` the words in repeated trigrams. `base_failed` flags texts that are too short
    (including null or empty) or too repetitive. Duplicate rows get the same result.

    References are fitted on `docs` unless provided. A text whose `lang` is null or has no reference
    is compared with the nearest histograms within the language-agnostic prose bounds. If a text is
    too short for a distance, that distance is null and does not cause rejection.
    """
    evaluated = _with_quality_results(docs, doc_id(), references, rules)
    return evaluated.select(col("own").alias("doc_id"), "verdict.*")


def filter_by_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the rows that pass `quality_report`. Text is not shuffled if `references` is small."""
    return (
        _with_quality_results(docs, struct("*"), references, rules)
        .where("verdict.kept")
        .select("own.*")
    )


def jensen_shannon_distance(counts: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Return the row-wise distance between histograms, from 0 to 1, or NaN if either is empty."""
    with np.errstate(invalid="ignore", divide="ignore"):
        p, q = (hist / hist.sum(axis=1, keepdims=True) for hist in (counts, references))
        kl_terms = sum(
            np.where(probs == 0, 0, probs * np.log2(2 * probs / (p + q)))
            for probs in (p, q)
        )
    return np.sqrt(np.clip(kl_terms.sum(axis=1) / 2, 0, 1))


def _input_columns() -> tuple[Column, ...]:
    return doc_id(), col("text"), col("lang").cast("string").alias("lang")


def _collect_sorted(order_col: str, value_col: str) -> Column:
    return sort_array(collect_list(struct(order_col, value_col)))[value_col]


def _extract_examples(
    texts: DataFrame, kernel: partial, result_type: str, *extra_cols: str
) -> DataFrame:
    """Apply `kernel` to prose, keeping the minimum `found` per language and near-duplicate group."""
    schema = f"is_prose BOOLEAN, family BIGINT, found {result_type}"
    kernel_result = apply_kernel(
        kernel, schema, sanitize_text(texts), *map(col, extra_cols)
    )
    # The generator blocks predicate pushdown, which would evaluate the kernel twice.
    prose = texts.select("lang", inline(array(kernel_result))).where("is_prose")
    return prose.groupBy("lang", "family").agg(F.min("found").alias("found"))


def _with_quality_results(
    docs: DataFrame,
    passthrough_col: Column,
    references: DataFrame | None,
    rules: QualityRules,
) -> DataFrame:
    references = fit_references(docs, rules) if references is None else references
    df = docs.select(passthrough_col.alias("own"), *_input_columns())
    df = LookupTable(references, ["lang"], "size(shares)").join(df, "doc_id", "left")
    columns = sanitize_text(df), col("common_terms"), col("shares")
    return df.select(
        "own",
        apply_kernel(partial(_evaluate_quality, rules), _REPORT_SCHEMA, *columns).alias(
            "verdict"
        ),
    )


class _Histograms:
    """Character and term histograms for a batch of texts, and their distances from references."""

    def __init__(self, texts: pa.Array, rules: QualityRules):
        self.terms = words.hash_words(texts, words.terms)
        self._kinds = words.kind_counts(texts)
        self._rules, self._owners = rules, self.terms.owners()
        self._keys = words.combine_hashes(self.terms.hashes, self._owners)

    def of_characters(self) -> np.ndarray:
        """Return character class counts, one row per text."""
        return np.column_stack(
            [self._kinds[:, kinds].sum(1) for kinds in CHARACTER_CLASSES.values()]
        )

    def of_terms(self, common_terms: pa.ListArray) -> np.ndarray:
        """Return term counts per text: one bin for all other terms, then one per common term."""
        rows, bins = _cells(common_terms)
        index = words.HashIndex(
            words.combine_hashes(common_terms.flatten().to_numpy().view("u8"), rows)
        )
        counts = np.zeros((len(common_terms), 1 + N_COMMON_TERMS), np.int64)
        counts[rows, 1 + bins] = np.bincount(
            index.find(self._keys) + 1, None, len(rows) + 1
        )[1:]
        counts[:, 0] = self.terms.counts() - counts.sum(axis=1)
        return counts

    @cached_property
    def favourites(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes, counts and offsets of each text's most repeated terms, up to `N_COMMON_TERMS`."""
        order = np.argsort(self._keys)
        run_starts = np.flatnonzero(
            np.diff(self._keys[order], prepend=~self._keys[order[:1]])
        )
        counts = np.diff(run_starts, append=len(order))
        positions = order[run_starts[counts > 1]]
        counts = counts[counts > 1]
        hashes = self.terms.hashes[positions].view(np.int64)
        doc_indices = self._owners[positions]
        sizes = np.bincount(doc_indices, minlength=len(self._kinds))
        n_top = np.minimum(sizes, N_COMMON_TERMS)
        top_indices = np.lexsort((hashes, -counts, doc_indices))[
            concat_ranges(offsets_of(sizes)[:-1], n_top)
        ]
        return hashes[top_indices], counts[top_indices], offsets_of(n_top)

    def against(
        self, common_terms: pa.ListArray, shares: pa.ListArray
    ) -> tuple[np.ndarray, ...]:
        """Return both distances from each text's reference, and whether either exceeds its limit."""
        reference_shares = np.zeros((len(shares), _N_SHARES))
        reference_shares[_cells(shares)] = shares.flatten().to_numpy()
        char_shares, term_shares = np.split(
            reference_shares, [len(CHARACTER_CLASSES)], axis=1
        )
        char_distance = jensen_shannon_distance(self.of_characters(), char_shares)
        word_distance = jensen_shannon_distance(
            self.of_terms(common_terms), term_shares
        )
        word_distance[self.terms.counts() < self._rules.least_terms] = np.nan
        return self._verdict(
            char_distance,
            self._rules.most_character_distance,
            word_distance,
            N_COMMON_TERMS,
        )

    def against_any_prose(self) -> tuple[np.ndarray, ...]:
        """Like `against`, but use the nearest histograms within language-agnostic prose bounds."""
        n_terms, (_, counts, offsets) = self.terms.counts(), self.favourites
        char_shares = (
            self._kinds[:, list(PROSE_SHARES)]
            / np.maximum(1, self._kinds.sum(1))[:, None]
        )
        recurrence = (segment_sums(counts - 1, offsets) / np.maximum(1, n_terms))[
            :, None
        ]
        clipped_shares = np.minimum(char_shares, list(PROSE_SHARES.values()))
        char_distance = jensen_shannon_distance(
            _append_remainder(char_shares), _append_remainder(clipped_shares)
        )
        expected = np.maximum(recurrence, PROSE_RECURRENCE)
        word_distance = jensen_shannon_distance(
            _append_remainder(recurrence), _append_remainder(expected)
        )
        word_distance[n_terms < self._rules.least_terms_to_recur] = np.nan
        return self._verdict(
            char_distance, self._rules.most_distance_from_prose, word_distance, 1
        )

    def as_examples(self, features: pa.Array) -> pa.Array:
        """Return a struct per text with its prose flag, near-duplicate group key and `features`."""
        is_prose = (
            self.terms.counts() >= self._rules.least_terms
        ) & ~self.against_any_prose()[2]
        return to_struct_array(
            is_prose=is_prose, family=self.terms.families(), found=features
        )

    def _verdict(
        self,
        char_distance: np.ndarray,
        max_char_distance: float,
        word_distance: np.ndarray,
        n_common: int,
    ) -> tuple[np.ndarray, ...]:
        char_distance[self._kinds.sum(axis=1) < self._rules.least_characters] = np.nan
        # Allow 1.5 times the divergence expected from sampling noise alone.
        tolerance = (
            1.5 * n_common / (8 * math.log(2) * np.maximum(1, self.terms.counts()))
        )
        exceeds_word_limit = (
            word_distance**2 > self._rules.most_word_distance**2 + tolerance
        )
        return (
            char_distance,
            word_distance,
            (char_distance > max_char_distance) | exceeds_word_limit,
        )


def _cells(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    sizes = lengths_of(list_array)
    return np.repeat(np.arange(len(list_array)), sizes), concat_ranges(
        np.zeros_like(sizes), sizes
    )


def _append_remainder(shares: np.ndarray) -> np.ndarray:
    return np.column_stack([shares, np.maximum(0, 1 - shares.sum(axis=1))])


def _extract_candidate_terms(rules: QualityRules, texts: pa.Array) -> pa.Array:
    histograms = _Histograms(texts, rules)
    hashes, _, offsets = histograms.favourites
    return histograms.as_examples(to_list_array(hashes, offsets))


def _profile_texts(
    rules: QualityRules, texts: pa.Array, common_terms: pa.Array
) -> pa.Array:
    histograms = _Histograms(texts, rules)
    counts = histograms.of_characters(), histograms.of_terms(common_terms)
    shares = np.hstack(
        [c / np.maximum(1, c.sum(axis=1, keepdims=True)) for c in counts]
    )
    quantised = np.rint(SHARE_STEPS * shares).astype(np.int16)
    return histograms.as_examples(
        to_list_array(quantised.ravel(), _N_SHARES * np.arange(len(quantised) + 1))
    )


def _evaluate_quality(
    rules: QualityRules, texts: pa.Array, common_terms: pa.Array, shares: pa.Array
) -> pa.Array:
    counts = _base_counts(texts)
    histograms = _Histograms(texts, rules)
    is_repetitive = (
        100 * counts["n_repeat_words"] > rules.most_repeat_percent * counts["n_words"]
    )
    base_failed = (counts["n_words"] < rules.least_words) | is_repetitive
    metrics = histograms.against(common_terms, shares)
    if shares.null_count:
        metric_pairs = zip(metrics, histograms.against_any_prose())
        metrics = [
            np.where(shares.is_valid(), per_lang, fallback)
            for per_lang, fallback in metric_pairs
        ]
    char_distance, word_distance, diverges = metrics
    return to_struct_array(
        **counts,
        base_failed=base_failed,
        kept=~(base_failed | diverges),
        character_distance=pa.array(char_distance, from_pandas=True),
        word_distance=pa.array(word_distance, from_pandas=True),
    )


def _base_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    hashed_words = words.hash_words(texts, words.spaced_words)
    contents = texts.cast(pa.large_binary()).to_pylist()
    lines_per_doc = (
        [line for line in content.split(b"\n") if line.strip()] for content in contents
    )
    # Count the code points in words by excluding whitespace and UTF-8 continuation bytes.
    excluded_bytes = b"\t\n\x0b\x0c\r " + bytes(range(0x80, 0xC0))
    return {
        "n_words": hashed_words.counts(),
        "word_chars": np.array(
            [len(c.translate(None, excluded_bytes)) for c in contents]
        ),
        "n_symbols": np.array(
            [len(c) - len(c.translate(None, MARKUP_SYMBOLS)) for c in contents]
        ),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_per_doc]
        ),
        "n_repeat_words": segment_sums(
            _is_in_repeated_ngram(hashed_words), hashed_words.offsets
        ),
    }


def _is_in_repeated_ngram(hashed_words: words.HashedWords) -> np.ndarray:
    ngram_starts, hashes = hashed_words.windows(REPEAT_NGRAM_SIZE)
    keys = words.combine_hashes(hashes, hashed_words.owners()[ngram_starts])
    sorted_keys = np.sort(keys)
    repeated = words.HashIndex(
        np.unique(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    )
    repeat_starts = ngram_starts[repeated.find(keys) >= 0]
    mask = np.zeros(len(hashed_words.hashes), bool)
    for offset in range(REPEAT_NGRAM_SIZE):
        mask[repeat_starts + offset] = True
    return mask
