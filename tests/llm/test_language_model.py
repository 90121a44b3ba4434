"""Test unigram and maximum-entropy scores against Python references, and check model invariants."""

import math
import random
import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tests.comparing import plan_of
from tests.llm.corpus import EDGE_CASE_ROWS, documents, lower_ascii, split_words
from zenithal.llm import queries, words
from zenithal.llm.language_model import (
    TrainingConfig,
    fit_language_model,
    score_documents,
)
from zenithal.llm.maxent import (
    END_KEY,
    ClassTree,
    MaxEnt,
    compute_band_edges,
    hash_features,
    get_histories,
)
from zenithal.operators import joins

SMALL_TRAINING_CONFIG = TrainingConfig(hash_bits=12, n_steps=2, cached_words=40)


def tokenize(text: str | None) -> list:
    return [*split_words(lower_ascii(text)), None]


def make_untrained_model(n_words: int, hash_bits: int) -> MaxEnt:
    """Build an untrained model over a Zipf-distributed vocabulary."""
    edges = compute_band_edges(n_words)
    masses = np.add.reduceat(1 / np.arange(1, n_words + 1), edges[:-1])
    return MaxEnt(ClassTree(edges, masses.tolist()), hash_bits)


def ranks_and_histories(*texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word ranks of the texts and the history of each word."""
    keys = np.concatenate(
        [np.append(np.add(text, 1), END_KEY) for text in texts]
    ).astype("u4")
    positions = np.flatnonzero(keys)
    return keys[positions].astype(int) - 1, get_histories(keys, positions)


def unigram_scores(train_rows: list, rows: list) -> list[tuple]:
    """Return the expected (doc_id, n_tokens, n_known, base_score) for each row."""
    counts = Counter(token for row in train_rows for token in tokenize(row[1]))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    freqs_by_doc = [
        (row[0], [counts[token] for token in tokenize(row[1])]) for row in rows
    ]
    return [
        (
            doc_id,
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((n + 0.1) / smoothed_total) for n in freqs),
        )
        for doc_id, freqs in freqs_by_doc
    ]


def assert_same_scores(rows: list, expected: list) -> None:
    actual = [(row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in rows]
    assert len(actual) == len(expected)
    for a, b in zip(
        *(
            sorted(scores, key=lambda r: (str(r[0]), r[3]))
            for scores in (actual, expected)
        )
    ):
        assert a[:3] == b[:3] and a[3] == pytest.approx(b[3], rel=1e-10)


class ReferenceModel:
    """Word-by-word reference model using nested lists for classes and a dict instead of hashing."""

    def __init__(self, rows: list[tuple], n_steps: int):
        counts = Counter(token for _, text in rows for token in tokenize(text))
        vocab = [word for word in counts if word]
        hashes = dict(
            zip(vocab, words.spaced_words(pa.array(vocab)).hashes.view(np.int64))
        )
        ranked = sorted(counts, key=lambda word: (-counts[word], hashes.get(word, 0)))
        bands = [
            ranked[start:end]
            for start, end in pairwise(compute_band_edges(len(ranked)))
        ]
        nodes = [
            (sum(map(counts.get, band)) + 0.1 * len(band), self._even(band))
            for band in bands
        ]
        nodes.append((0.1, "<unknown>"))
        while len(nodes) > 1:
            nodes.sort(key=lambda node: node[0])
            n = 2 + (len(nodes) - 2) % 7
            nodes = [*nodes[n:], (sum(mass for mass, _ in nodes[:n]), nodes[:n])]
        self._paths = dict(self._walk(nodes[0][1], []))
        self._weights = defaultdict(float)
        curvature = defaultdict(float)
        for step in range(n_steps):
            gradient = defaultdict(float)
            for doc_id, text in rows:
                if xxh64_intdigest(doc_id.to_bytes(8, "little"), 42) % n_steps == step:
                    for features, probs, child_idx in self._softmaxes(text):
                        for feature in features:
                            gradient[feature] += np.eye(len(probs))[child_idx] - probs
                            curvature[feature] += probs @ probs
            for feature, grad in gradient.items():
                self._weights[feature] += (
                    0.5 * grad / (8 + curvature[feature] + abs(grad) / 2)
                )

    def score(self, text: str) -> float:
        return sum(
            math.log10(probs[child_idx])
            for _, probs, child_idx in self._softmaxes(text)
        )

    def _even(self, band: list):
        size = len(band) // 8
        return (
            [(1, self._even(band[n * size :][:size])) for n in range(8)]
            if size
            else band[0]
        )

    def _walk(self, node, path: list):
        if not isinstance(node, list):
            yield node, path
            return
        node_id = tuple(step[2] for step in path)
        masses = np.array([mass for mass, _ in node])
        for child_idx, (_, child) in enumerate(node):
            yield from self._walk(child, [*path, (node_id, masses, child_idx)])

    def _softmaxes(self, text: str):
        padded = [None] * 3 + tokenize(text)
        for prev3, prev2, prev1, word in zip(
            padded, padded[1:], padded[2:], padded[3:]
        ):
            for node_id, masses, child_idx in self._paths.get(
                word, self._paths["<unknown>"]
            ):
                features = [
                    (node_id, *history)
                    for history in enumerate([prev1, (prev1, prev2), prev2, prev3])
                ]
                unnormalized = masses * np.exp(
                    sum(self._weights[feature] for feature in features)
                )
                yield features, unnormalized / unnormalized.sum(), child_idx


@pytest.mark.parametrize("cached_words", [2**20, 5])
def test_scores_match_reference_model_regardless_of_cache_size(spark, cached_words):
    rng = random.Random(1)
    rows = [(n, " ".join(f"w{k}" for k in range(8 * n, 8 * n + 8))) for n in range(10)]
    rows += [
        (n, " ".join(rng.choices(["the", "cat", "sat"], k=3))) for n in range(10, 40)
    ]
    rows += [(n, rows[n % 3][1]) for n in range(40, 60)]
    config = TrainingConfig(hash_bits=21, n_steps=2, cached_words=cached_words)
    model = fit_language_model(documents(spark, rows), config)
    reference = ReferenceModel(rows, 2)
    eval_rows = [*rows, (60, "the dog sat w3 w4"), (61, "")]
    actual = sorted(score_documents(documents(spark, eval_rows), model).collect())
    expected = [reference.score(text) for _, text in eval_rows]
    assert [row.score for row in actual] == pytest.approx(expected, rel=1e-4)
    assert sum(row.score - row.base_score for row in actual) > 100


def test_uncached_words_are_scored_exactly(odd_docs, nothing_fits_a_broadcast):
    model = fit_language_model(
        odd_docs.filter("source != 'source1'"), SMALL_TRAINING_CONFIG
    )
    train_rows = [row for row in EDGE_CASE_ROWS if row[3] not in (None, "source1")]
    rows = score_documents(odd_docs, model).collect()
    assert_same_scores(rows, unigram_scores(train_rows, EDGE_CASE_ROWS))
    assert all(-math.inf < row.score < 0 for row in rows)


def test_query_trains_on_90_percent_and_beats_unigram_on_holdout(spark, sample_dir):
    source_rows = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    train_rows = [
        row for row in source_rows if zlib.crc32(str(row.doc_id).encode()) % 10
    ]
    rows = queries.language_model_scores(spark, sample_dir).collect()
    assert_same_scores(rows, unigram_scores(train_rows, source_rows))
    assert {row.train_tokens for row in rows} == {
        sum(len(tokenize(r.text)) for r in train_rows)
    }
    assert {row.doc_id for row in rows if not row.held_out} == {
        row.doc_id for row in train_rows
    }
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


@pytest.mark.parametrize("n_words", [1, 2, 5, 16, 17, 200, 5001])
def test_word_probabilities_are_distinct_and_sum_to_one(n_words):
    model = make_untrained_model(n_words, hash_bits=12)
    events = ranks_and_histories(
        *([0, n_words // 2, 0, last] for last in range(n_words))
    )
    unigram = 1 / np.arange(1, n_words + 1)
    initial_probs = 10 ** model.log_chances(*events)[3::4]
    assert initial_probs == pytest.approx(unigram / unigram.sum(), rel=0.07)
    model.weights += np.random.default_rng(0).normal(size=model.weights.shape)
    probs = 10 ** model.log_chances(*events)[3::4]
    assert (
        probs.sum() == pytest.approx(1, abs=1e-5) and len(set(probs)) > 0.999 * n_words
    )


def test_trillion_word_vocabulary_has_few_bands_and_distinct_paths():
    edges = compute_band_edges(10**12)
    tree = ClassTree(edges, np.diff(np.log1p(edges)).tolist())
    ranks = np.array([0, 1, 10**6, 10**6 + 1, 10**12 - 2, 10**12 - 1])
    word_idx, classes, child_idx = tree.choices(ranks)
    paths = {
        frozenset(zip(classes[word_idx == n], child_idx[word_idx == n]))
        for n in range(6)
    }
    assert len(edges) < 800 and len(paths) == 6 and max(map(len, paths)) < 20


def test_batched_scores_match_individual_scores():
    rng = np.random.default_rng(3)
    model = make_untrained_model(300, hash_bits=9)
    model.weights += rng.normal(size=model.weights.shape)
    texts = [rng.integers(0, 300, size) for size in (1, 0, 2, 3, 29_990, 40, 1, 0)]
    expected = np.concatenate(
        [model.log_chances(*ranks_and_histories(text)) for text in texts]
    )
    assert model.log_chances(*ranks_and_histories(*texts)) == pytest.approx(
        expected, abs=1e-6
    )


def test_feature_hashes_are_uniformly_distributed():
    _, histories = ranks_and_histories(
        np.random.default_rng(4).integers(0, 2**16, 100_000)
    )
    for hashes in hash_features(histories):
        assert np.bincount(hashes % 2**7) == pytest.approx(100_000 / 2**7, rel=0.25)


def test_log_likelihood_gradient_matches_finite_difference():
    rng = np.random.default_rng(1)
    model = make_untrained_model(90, hash_bits=3)
    events = ranks_and_histories(rng.integers(0, 90, 20), rng.integers(0, 90, 30))
    gradient = model.gradient([events])[0]
    direction = rng.normal(size=model.weights.shape)
    log_likelihoods = []
    for sign in (1, -1):
        model.weights = (sign * 0.003 * direction).astype(np.float32)
        log_likelihoods.append(model.log_chances(*events).sum() * math.log(10))
    assert (log_likelihoods[0] - log_likelihoods[1]) / 0.006 == pytest.approx(
        (gradient * direction).sum(), rel=0.01
    )


def test_learns_skip_gram_features_and_scores_are_independent_of_task_count(spark):
    pairs = [("left", "right"), ("open", "shut")]
    texts = [f"{pairs[n % 2][0]} a{n} b{n} {pairs[n % 2][1]}" for n in range(600)]
    eval_df = documents(spark, enumerate(["open x y shut", "open x y right"]))
    scores = []
    for n_tasks, tokens_per_task in ((1, 10**9), (3, 1)):
        config = replace(SMALL_TRAINING_CONFIG, tokens_per_task=tokens_per_task)
        model = fit_language_model(
            documents(spark, enumerate(texts)).coalesce(n_tasks), config
        )
        scores.append(
            [row.score for row in sorted(score_documents(eval_df, model).collect())]
        )
    assert scores[0][0] > scores[0][1] + 0.3
    assert scores[0] == pytest.approx(scores[1], rel=1e-5)


@pytest.mark.parametrize("cached_words", [2**20, 40])
def test_learns_rare_word_bigrams_in_large_vocabulary(spark, cached_words):
    filler = [
        " ".join(f"w{n}" for n in range(start, 70_000, 50)) for start in range(50)
    ] * 9
    pairs = [f"cue{n} reply{n}" for n in range(20)]
    train_df = documents(spark, enumerate(filler + pairs * 8))
    model = fit_language_model(
        train_df, TrainingConfig(n_steps=2, cached_words=cached_words)
    )
    unseen_pairs = [f"cue{n} reply{(n + 1) % 20}" for n in range(20)]
    rows = sorted(
        score_documents(
            documents(spark, enumerate(pairs + unseen_pairs)), model
        ).collect()
    )
    seen_scores, unseen_scores = np.reshape([row.score for row in rows], (2, -1))
    assert (seen_scores - unseen_scores).mean() > 0.05
    assert len(model.maxent.value.weights) == 2**19
    assert len(model.vocabulary.common.value.keys) <= cached_words + 1


def test_join_is_salted_for_skewed_unknown_word(spark, monkeypatch):
    monkeypatch.setattr(joins, "SAMPLE_ONE_IN", 2)
    monkeypatch.setattr(joins, "LANE_ROWS", 10)
    train_rows = [(0, "a few known words")]
    rows = [(n, "known " + "hot " * 9) for n in range(60)]
    model = fit_language_model(
        documents(spark, train_rows), replace(SMALL_TRAINING_CONFIG, cached_words=0)
    )
    scored_df = score_documents(documents(spark, rows), model)
    assert_same_scores(scored_df.collect(), unigram_scores(train_rows, rows))
    assert "_lane" in plan_of(scored_df)


def test_empty_training_set_treats_all_tokens_as_unknown(odd_docs, no_docs):
    model = fit_language_model(no_docs)
    assert score_documents(no_docs, model).collect() == []
    assert len(model.maxent.value.weights) == 2**19
    for row in score_documents(odd_docs, model).collect():
        assert (row.n_known, row.base_score, row.score) == pytest.approx((0, 0, 0))
