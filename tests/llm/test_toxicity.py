"""Test classifier chains on held-out documents. The offensive words here are made up."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from zenithal.llm import queries, words
from zenithal.llm.logistic import DesignMatrix, fit_logistic, sigmoid
from zenithal.llm.toxicity import TrainingConfig, classify, fit_chain

CUES = {"insult": ["blorg", "snarvik", "dufflemit"], "threat": ["krazzle", "vorpax"]}
CATEGORIES = ["insult", "threat", "severe"]


@pytest.fixture(scope="module")
def labelled(spark):
    """Return documents and labels; `severe` documents contain both an insult and a threat."""
    rng, rows, labels = random.Random(1), [], []
    for doc_id in range(900):
        cues = [rng.choice(CUES[c]) if rng.random() < 0.35 else "" for c in CUES]
        rows.append(
            (doc_id, " ".join([prose(doc_id, 30), *cues, prose(doc_id + 900, 30)]))
        )
        labels.append((doc_id, *map(bool, cues), all(cues), rng.random() < 0.5))
    return documents(spark, rows), spark.createDataFrame(
        labels, ["doc_id", *CATEGORIES, "noise"]
    )


@pytest.fixture(scope="module")
def chain(labelled):
    docs, labels = labelled
    return fit_chain(
        docs,
        labels.filter("doc_id < 700"),
        CATEGORIES,
        TrainingConfig(most_examples=600),
    )


def test_predicts_all_categories_correctly_on_held_out_documents(labelled, chain):
    docs, labels = (df.filter("doc_id >= 700") for df in labelled)
    predictions = classify(docs, chain).select("doc_id", *CATEGORIES)
    assert sorted(predictions.collect()) == sorted(labels.drop("noise").collect())
    assert chain.held_out["severe"] == {"n_examples": 600, "precision": 1, "recall": 1}


def plain_features(text: str) -> tuple[list[float], set[str]]:
    """Return the dense features and sparse features (terms and prefixes) of an ASCII text."""
    terms = re.findall("[a-z0-9]+", text.lower())
    sparse = {*terms, *(term[:7] + "-" for term in terms if len(term) >= 7)}
    kinds = Counter(map(words.kind_of, text))
    shares = (5 * math.sqrt(kinds[kind] / len(text)) for kind in range(words.N_KINDS))
    return [
        5,
        math.log1p(len(terms)),
        math.log((1 + len(sparse)) / (1 + len(terms))),
        *shares,
    ], sparse


def reference_probabilities(
    features: list, earlier_probs: list, targets: np.ndarray, train_idx: np.ndarray
):
    """Fit logistic regression on `train_idx` with dense Newton steps and score every row."""
    n, positives = (
        Counter(c for r in rows for c in features[r][1])
        for rows in (train_idx, train_idx[targets])
    )

    def compute_g_statistic(term: str) -> float:
        cells = (positives[term], targets.mean()), (
            n[term] - positives[term],
            1 - targets.mean(),
        )
        return sum(
            2 * observed * math.log(observed / n[term] / prior)
            for observed, prior in cells
            if observed
        )

    selected = [
        term
        for term in positives
        if positives[term] > n[term] * targets.mean()
        and compute_g_statistic(term) >= 12
    ]
    rows = [
        [*dense, *(term in sparse for term in selected)] for dense, sparse in features
    ]
    design = np.column_stack([rows, *earlier_probs])
    weights = np.zeros(design.shape[1])
    x_train = design[train_idx]
    for _ in range(40):
        probs = 1 / (1 + np.exp(-x_train @ weights))
        hessian = x_train.T * (probs * (1 - probs)) @ x_train + 0.3 * np.eye(
            len(weights)
        )
        weights -= np.linalg.solve(
            hessian, x_train.T @ (probs - targets) + 0.3 * weights
        )
    return 1 / (1 + np.exp(-design @ weights))


def test_chain_matches_plain_python_fit_on_out_of_fold_inputs(labelled):
    docs, labels = labelled
    texts = [row.text for row in sorted(docs.collect())]
    label_rows = sorted(labels.collect())[:400]
    seed = xxh64_intdigest(bytes(4), 42)
    families = words.terms(pa.array(texts[:400])).families()
    folds = np.array(
        [xxh64_intdigest(family.tobytes(), seed) % 4 for family in families]
    )
    features = list(map(plain_features, texts))
    earlier_probs = []
    expected = {}
    for category in CATEGORIES:
        targets = np.array([row[category] for row in label_rows])
        # Training rows get out-of-fold predictions; all other rows are scored by the final model.
        probs = reference_probabilities(
            features, earlier_probs, targets, np.arange(400)
        )
        for fold in range(4):
            train_idx = np.flatnonzero(folds != fold)
            val_idx = np.flatnonzero(folds == fold)
            probs[val_idx] = reference_probabilities(
                features, earlier_probs, targets[train_idx], train_idx
            )[val_idx]
        earlier_probs.append(probs)
        expected[f"{category}_probability"] = probs[400:]
    fitted = fit_chain(docs, labels.filter("doc_id < 400"), CATEGORIES)
    actual = sorted(classify(docs.filter("doc_id >= 400"), fitted).collect())
    for name, probs in expected.items():
        assert [row[name] for row in actual] == pytest.approx(probs, abs=0.005)


def get_earlier_category_weights(chain, category: str) -> np.ndarray:
    model = chain.links[category]
    n_earlier = list(chain.links).index(category)
    return model.weights[: len(model.weights) - len(model.cues)][-n_earlier:]


def test_later_model_uses_earlier_probabilities(chain):
    assert (get_earlier_category_weights(chain, "severe") > 1).all()


def test_overfitted_earlier_model_gets_no_positive_weight(labelled):
    docs, labels = labelled
    noise_labels = labels.selectExpr("doc_id", "noise", "noise AS echo")
    chain = fit_chain(
        docs,
        noise_labels,
        ["noise", "echo"],
        TrainingConfig(least_evidence=0, most_cues=5000),
    )
    in_sample = (
        classify(docs, chain)
        .select("doc_id", "noise")
        .intersect(noise_labels.drop("echo"))
    )
    assert in_sample.count() > 0.95 * 900
    assert chain.held_out["noise"]["precision"] < 0.6
    # In-sample probabilities would leak the label and get a large positive weight.
    assert get_earlier_category_weights(chain, "echo")[0] <= 0


def test_scores_all_edge_case_rows(odd_docs, no_docs, chain):
    rows = classify(odd_docs, chain).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert all(0 <= row.severe_probability <= 1 for row in rows)
    assert not any(row.insult or row.threat or row.severe for row in rows)
    assert {row.insult_probability for row in rows if row.doc_id in (100, 101)} == {0}
    assert classify(no_docs, chain).collect() == []


@pytest.mark.parametrize(
    ("labels", "n_examples"),
    [([], 0), ([(None, 1), (1, None), (2, 0), (2, 1), (50, 1), (100, 0), (999, 1)], 3)],
)
def test_training_handles_missing_null_and_conflicting_labels(
    spark, odd_docs, labels, n_examples
):
    chain = fit_chain(
        odd_docs, spark.createDataFrame(labels, "doc_id INT, toxic INT"), ["toxic"]
    )
    assert chain.held_out["toxic"]["n_examples"] == n_examples
    assert n_examples or not any(
        row.toxic for row in classify(odd_docs, chain).collect()
    )


@pytest.mark.parametrize("label", [0, 1])
def test_near_duplicates_collapse_to_one_example_with_label_of_min_id(spark, label):
    near_duplicates = documents(spark, [(n, f"{prose(1, 900)} {n}") for n in (3, 1, 2)])
    labels = [(1, label), (2, 1 - label), (3, 1 - label)]
    chain = fit_chain(
        near_duplicates, spark.createDataFrame(labels, ["doc_id", "toxic"]), ["toxic"]
    )
    assert chain.held_out["toxic"]["n_examples"] == 1
    assert {row.toxic for row in classify(near_duplicates, chain).collect()} == {
        bool(label)
    }


def test_solver_recovers_true_weights():
    rng = np.random.default_rng(0)
    true_weights = np.array([-1, 0.5, 2, -2, 0])
    dense = np.column_stack([np.ones(40_000), rng.normal(size=40_000)])
    design = DesignMatrix(dense, *np.nonzero(rng.random((40_000, 3)) < 0.2), 3)
    targets = rng.random(40_000) < sigmoid(design.times(true_weights))
    fitted_weights = fit_logistic(design, targets, np.ones(40_000, bool), penalty=0.1)
    assert fitted_weights == pytest.approx(true_weights, abs=0.1)


def test_query_is_accurate_on_held_out_labels(spark, larger_sample_dir, tmp_path):
    labels = spark.read.parquet(f"{larger_sample_dir}/labels.parquet")
    labels.filter("doc_id % 5 != 0").write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        f"{larger_sample_dir}/documents.parquet"
    )
    predictions = dict(
        queries.score_toxicity(spark, str(tmp_path)).select("doc_id", "toxic").collect()
    )
    confusion = Counter(
        (r.toxic, predictions[r.doc_id])
        for r in labels.filter("doc_id % 5 = 0").collect()
    )
    assert confusion[1, True] >= 0.85 * (confusion[1, True] + confusion[1, False])
    assert confusion[0, True] <= 0.005 * confusion[0, False]
