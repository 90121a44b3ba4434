"""Test quality metrics against plain Python, and filtering on synthetic and labelled text."""

import math
import re
import statistics
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, documents, prose, split_words
from zenithal.llm import quality, queries
from zenithal.llm.words import kind_of, spaced_words


def make_low_quality_texts(lang: str) -> list[str]:
    """Generate deliberately low-quality texts for the given language."""
    words = prose(7, 300, lang).split()
    return [
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(words),
        " ".join(f"{word}###" for word in words),
        " ".join(word for word in words if len(word) > 5),
        " ".join(str(n * 7919) for n in range(300)),
    ]


LOW_QUALITY_TEXTS = [*make_low_quality_texts("en"), prose(8, 300, "de")]


@pytest.fixture(scope="module")
def references(spark):
    """Fit references on a corpus dominated by near-duplicates of one low-quality text."""
    rows = [(n, prose(n, 250, lang), lang) for lang in ("en", "de") for n in range(30)]
    rows += [(n, f"{LOW_QUALITY_TEXTS[0]} {n}", "en") for n in range(100)] + [
        (0, prose(0), "rare")
    ]
    return quality.fit_references(documents(spark, rows))


def base_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    n_chars = sum(map(len, words))
    n_dup_lines = len(lines) - len(set(lines))
    return len(words), n_chars, n_symbols, n_dup_lines, len(repeated), failed


def collect_quality_report(spark, references, rows: list[tuple]) -> list:
    docs = documents(spark, [(n, *row) for n, row in enumerate(rows)])
    return sorted(quality.quality_report(docs, references).collect())


def test_edge_case_counts_are_exact_and_filter_preserves_full_rows(odd_docs):
    references = quality.fit_references(odd_docs)
    report = quality.quality_report(odd_docs, references).collect()
    assert to_multiset(row[:7] for row in report) == to_multiset(
        (r[0], *base_counts(r[1])) for r in EDGE_CASE_ROWS
    )
    assert all(row.kept != row.base_failed for row in report)
    expected = [row for row in odd_docs.collect() if not base_counts(row.text)[-1]]
    assert to_multiset(
        quality.filter_by_quality(odd_docs, references).collect()
    ) == to_multiset(expected)


def test_length_and_repetition_thresholds_are_exact(spark, no_docs):
    references = quality.fit_references(no_docs)
    distinct = ["w" * (1 + n) for n in range(50)]
    texts = [distinct[:49], distinct, distinct + ["x"] * 50, distinct + ["x"] * 51]
    report = collect_quality_report(
        spark, references, [(" ".join(words), "rare") for words in texts]
    )
    assert [row.kept for row in report] == [False, True, True, False]


def test_divergence_rejects_low_quality_text_missed_by_base_rules_and_keeps_prose(
    spark, references
):
    assert not any(
        r.base_failed or r.kept
        for r in collect_quality_report(spark, references, [*zip(LOW_QUALITY_TEXTS)])
    )
    clean_rows = [
        (prose(n, n, lang), lang) for lang in ("en", "de") for n in range(50, 3000, 97)
    ]
    assert all(
        row.kept for row in collect_quality_report(spark, references, clean_rows)
    )


def test_null_language_uses_fallback_rules_and_short_text_is_not_scored(
    spark, references
):
    rows = [
        (LOW_QUALITY_TEXTS[5], "unseen"),
        (LOW_QUALITY_TEXTS[5], None),
        (LOW_QUALITY_TEXTS[3], None),
        ("#!#!", "en"),
        ("#!#!", None),
    ]
    unseen_lang, null_lang, word_list, *short_rows = collect_quality_report(
        spark, references, rows
    )
    assert null_lang[1:] == unseen_lang[1:] and null_lang.kept and not word_list.kept
    assert {row[-2:] for row in short_rows} == {(None, None)}


def test_keeps_prose_and_rejects_low_quality_text_at_any_language_sample_size(spark):
    good = [(prose(n), "en") for n in range(300)] + [
        (prose(0, lang="de"), "copied")
    ] * 20
    sizes = (1, 9, 10, 40)
    good += [
        (prose(n, 60 + 9 * n, "de"), f"de{size}") for size in sizes for n in range(size)
    ]
    bad = [
        (text, lang)
        for lang in {lang for _, lang in good}
        for text in make_low_quality_texts("de")
    ]
    report = collect_quality_report(spark, None, good + bad)
    assert [row.kept for row in report] == [True] * len(good) + [False] * len(bad)


def test_non_latin_scripts_pass_without_a_reference(spark, references):
    latin = "abcdefghijklmnopqrstuvwxyz"

    def make_prose_in_script(first_code_point: int, **punctuation: str) -> str:
        letters = {letter: chr(first_code_point + n) for n, letter in enumerate(latin)}
        separators = {
            " ": punctuation.get("space", " "),
            ".": punctuation.get("stop", "."),
        }
        return prose(1, 300).lower().translate(str.maketrans(letters | separators))

    # Synthetic prose in Cyrillic, Devanagari, Chinese and Tibetan scripts.
    texts = [
        make_prose_in_script(0x430),
        make_prose_in_script(0x915),
        make_prose_in_script(0x4E00, space="", stop="。"),
    ]
    texts.append(make_prose_in_script(0xF49, space="\u0f0b"))
    docs = documents(spark, [(0, text, "rare") for text in texts])
    unsegmented_rules = quality.QualityRules(least_words=1)
    assert quality.filter_by_quality(docs, references, unsegmented_rules).count() == 4


def test_fits_one_reference_per_language_at_high_cardinality(
    spark, nothing_fits_a_broadcast
):
    samples = {lang: [prose(n, 120, lang) for n in range(10)] for lang in ("en", "de")}
    rows = [
        (text, f"l{n}")
        for n in range(1100)
        for text in samples["de" if n % 7 else "en"]
    ]
    references = quality.fit_references(documents(spark, [(0, *row) for row in rows]))
    test_rows = [
        (text, "l1098")
        for text in (
            prose(50, 300, "de"),
            prose(50, 300),
            *make_low_quality_texts("de"),
        )
    ]
    assert references.count() == 1100
    assert [
        row.kept for row in collect_quality_report(spark, references, test_rows)
    ] == [True] + [False] * 6


def distance(counts: list, reference: list) -> float:
    p, q = (
        [value / sum(histogram) for value in histogram]
        for histogram in (counts, reference)
    )
    pairs = [*zip(p, q), *zip(q, p)]
    return math.sqrt(
        max(0, sum(a * math.log2(2 * a / (a + b)) for a, b in pairs if a) / 2)
    )


class NaiveTextStats:
    """Character and term histograms for one text, counted without vectorisation."""

    def __init__(self, text: str):
        self.text = text
        self.kinds = Counter(map(kind_of, text))
        tokens = re.findall(r"[^\W_]+", text.casefold())
        self.terms = Counter(
            spaced_words(pa.array(tokens)).hashes.view(np.int64).tolist()
        )
        repeated = sorted((-n, term) for term, n in self.terms.items() if n > 1)
        self.favourites = [term for _, term in repeated[:16]]

    def histograms(self, common_terms: list) -> tuple[list, list]:
        class_counts = [
            sum(self.kinds[k] for k in kinds)
            for kinds in quality.CHARACTER_CLASSES.values()
        ]
        counts = [self.terms[term] for term in common_terms]
        return class_counts, [self.terms.total() - sum(counts), *counts]

    def judged(self, reference: tuple | None) -> tuple:
        n_terms = self.terms.total()
        if reference:
            char_distance, word_distance = map(
                distance, self.histograms(reference[0]), reference[1]
            )
            max_char_distance = 0.16
            n_common = 16
            min_terms = 50
        else:
            shares = [
                self.kinds[kind] / len(self.text) for kind in quality.PROSE_SHARES
            ]
            capped = list(map(min, shares, quality.PROSE_SHARES.values()))
            char_distance = distance(
                [*shares, 1 - sum(shares)], [*capped, 1 - sum(capped)]
            )
            repeat_rate = (
                sum(self.terms[term] - 1 for term in self.favourites) / n_terms
            )
            word_distance = distance(
                [repeat_rate, 1 - repeat_rate],
                [max(repeat_rate, 0.2), 1 - max(repeat_rate, 0.2)],
            )
            max_char_distance = 0.12
            n_common = 1
            min_terms = 100
        word_distance = word_distance if n_terms >= min_terms else None
        max_word_distance = math.sqrt(
            0.25**2 + 1.5 * n_common / (8 * math.log(2) * n_terms)
        )
        return (
            char_distance <= max_char_distance
            and (word_distance or 0) <= max_word_distance,
            char_distance,
            word_distance,
        )


def build_naive_reference(texts: set[str]) -> tuple | None:
    examples = [
        t
        for t in map(NaiveTextStats, texts)
        if t.terms.total() >= 50 and t.judged(None)[0]
    ]
    if len(examples) < 10:
        return None
    doc_freq = Counter(term for example in examples for term in example.favourites)
    common_terms = sorted(doc_freq, key=lambda term: (-doc_freq[term], term))[:16]
    median_shares = []
    for histograms in zip(*(example.histograms(common_terms) for example in examples)):
        quantised = [
            [round(2000 * (n / sum(counts))) for n in counts] for counts in histograms
        ]
        median_shares.append(
            [statistics.median(column) / 2000 for column in zip(*quantised)]
        )
    return common_terms, median_shares


def test_references_distances_and_filter_decisions_match_plain_python(spark):
    rows = [
        (prose(20 + n, 40 + 23 * n, lang), lang)
        for lang in ("en", "de")
        for n in range(15)
    ]
    rows += [
        (text, lang) for lang in ("en", "de", "rare") for text in LOW_QUALITY_TEXTS
    ] + rows[3:5] * 9
    expected = {
        lang: build_naive_reference({t for t, row_lang in rows if row_lang == lang})
        for _, lang in rows
    }
    references = quality.fit_references(documents(spark, [(0, *row) for row in rows]))
    assert (
        sorted(row.lang for row in references.collect()) == ["de", "en"]
        and not expected["rare"]
    )
    for lang, common_terms, shares in references.collect():
        assert common_terms == expected[lang][0] and shares == pytest.approx(
            sum(expected[lang][1], [])
        )
    for (text, lang), row in zip(rows, collect_quality_report(spark, references, rows)):
        within_thresholds, *distances = NaiveTextStats(text).judged(expected[lang])
        assert row.kept == (within_thresholds and not base_counts(text)[-1])
        assert list(row[-2:]) == pytest.approx(distances, abs=1e-7)


def test_jensen_shannon_distance_matches_known_values():
    counts = np.array([[2, 2], [1, 0], [1, 0], [0, 0]])
    actual = quality.jensen_shannon_distance(
        counts, np.array([[1, 1], [0, 1], [1, 1], [1, 1]])
    )
    expected = [0, 1, math.sqrt(1.5 - 0.75 * math.log2(3)), math.nan]
    assert actual.tolist() == pytest.approx(expected, nan_ok=True)


def test_empty_input_returns_no_rows(no_docs):
    assert quality.quality_report(no_docs).collect() == []


def test_filter_decisions_agree_with_sample_labels(spark, larger_sample_dir):
    labels = spark.read.parquet(f"{larger_sample_dir}/labels.parquet")
    report = (
        queries.quality_divergence(spark, larger_sample_dir)
        .join(labels, "doc_id")
        .collect()
    )
    confusion = Counter(
        (row.quality, row.kept) for row in report if not row.base_failed
    )
    assert confusion[1, False] <= 0.005 * confusion[1, True]
    assert confusion[0, True] <= 0.02 * confusion[0, False] and confusion[0, False]
