"""Multi-label toxicity classification with a chain of linear classifiers.

Each category's model uses the text features and the predicted probabilities of the preceding
categories (Read, Pfahringer, Holmes & Frank 2011, "Classifier chains for multi-label
classification"). Training uses out-of-fold probabilities, so later models weight earlier
predictions according to their accuracy on unseen text.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    inline,
    lit,
    row_number,
    struct,
    xxhash64,
)

from zenithal.functions.formulas import (
    select_columns,
    derive_columns,
    double,
    struct_expr,
)
from zenithal.llm import words
from zenithal.llm.logistic import DesignMatrix, fit_logistic, sigmoid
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
from zenithal.operators.joins import LookupTable
from zenithal.workspace import stage, temporary_staging

# A term's prefix is used as an additional feature, so inflected forms share a weight.
STEM_BYTES = 7
FEATURE_HASH_BITS = 31

# Intercept, text length, lexical diversity and the proportion of each character class.
_N_DENSE_FEATURES = 3 + words.N_KINDS
_FEATURES_SCHEMA = "struct<family: long, traits: array<double>, cues: array<int>>"


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. At most `most_examples` feature rows are collected to the driver."""

    most_examples: int = 50_000
    """Maximum number of labelled rows to use; larger inputs are sampled by a hash of the id."""
    most_cues: int = 1000
    """Maximum number of term and stem features per model, ranked by association with its category."""
    least_evidence: float = 12.0
    """Minimum G-test statistic for a feature to be selected."""
    n_folds: int = 4
    penalty: float = 0.3
    seed: int = 0


DEFAULT_TRAINING_CONFIG = TrainingConfig()


@dataclass(frozen=True)
class CategoryClassifier:
    """One category's weights for dense features, preceding probabilities and sparse features (`cues`)."""

    cues: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class ClassifierChain:
    """An ordered chain of per-category classifiers and their out-of-fold metrics."""

    links: dict[str, CategoryClassifier]
    held_out: dict[str, dict[str, float]]

    def probabilities(self, features: pa.StructArray) -> dict[str, np.ndarray]:
        """Predict each category's probability for every row, in chain order."""
        predictions = {}
        for category, classifier in self.links.items():
            design = _build_design_matrix(
                features, classifier.cues, list(predictions.values())
            )
            predictions[category] = sigmoid(design.times(classifier.weights))
        return predictions


@temporary_staging()
def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    training: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> ClassifierChain:
    """Fit a classifier chain. `labels` has `doc_id` and a 0/1 or boolean column per category.

    Feature extraction and selection run in Spark. Sparse features are selected separately for each
    fold to prevent leakage, and only the selected ones are collected to the driver for fitting.

    Label rows containing nulls are dropped, and conflicting labels for an id resolve to positive.
    Near-duplicates are reduced to one example with the labels of the smallest id. Feature selection
    ties go to the smaller hash. With no training examples, every probability is 0.5.
    """
    examples = stage(_build_training_examples(docs, labels, categories, training))
    selected = _select_sparse_features(examples, len(categories), training)
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.int32), *selected.values()]))
    filtered = apply_kernel(
        lambda feature_ids: _filter_sparse_features(feature_ids, vocabulary),
        "array<int>",
        col("cues"),
    )
    table = examples.withColumn("cues", filtered).toArrow().sort_by("family")
    features = to_struct_array(
        **{name: table[name].combine_chunks() for name in ("traits", "cues")}
    )
    folds = table["fold"].to_numpy()

    classifiers, metrics, previous_probs = {}, {}, []
    for category_idx, category in enumerate(categories):
        targets = table[f"label{category_idx}"].to_numpy()
        out_of_fold = np.zeros(len(table))
        # The last iteration holds out no rows, so it fits the final model on all examples.
        for fold in range(training.n_folds + 1):
            feature_ids = np.array(sorted(selected[category_idx, fold]), np.int32)
            design = _build_design_matrix(features, feature_ids, previous_probs)
            weights = fit_logistic(design, targets, folds != fold, training.penalty)
            out_of_fold[folds == fold] = sigmoid(design.times(weights))[folds == fold]
        classifiers[category], metrics[category] = CategoryClassifier(
            feature_ids, weights
        ), _compute_metrics(out_of_fold, targets)
        previous_probs.append(out_of_fold)
    return ClassifierChain(classifiers, metrics)


def classify(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Return `doc_id` with a `<category>_probability` column and `<category>` flag per category.

    The flag is true above the threshold. Null or empty texts get probability 0 in every category.
    """
    broadcast_chain = share(docs.sparkSession, chain)
    text = sanitize_text(docs)

    def predict_batch(texts: pa.Array) -> pa.Array:
        probs = np.column_stack(
            list(broadcast_chain.value.probabilities(_extract_features(texts)).values())
        )
        probs[lengths_of(texts) == 0] = 0
        return to_list_array(probs.ravel(), probs.shape[1] * np.arange(len(texts) + 1))

    scored = docs.select(
        doc_id(), apply_kernel(predict_batch, "array<double>", text).alias("chances")
    )
    columns = []
    for category_idx, category in enumerate(chain.links):
        prob = col("chances")[category_idx]
        columns += [
            prob.alias(f"{category}_probability"),
            (prob > threshold).alias(category),
        ]
    return scored.select("doc_id", *columns)


def _build_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    training: TrainingConfig,
) -> DataFrame:
    label_cols = [f"label{i}" for i in range(len(categories))]
    flags = (col(category).cast("boolean").cast("int") for category in categories)
    valid_labels = labels.select(doc_id(), *flags).toDF("doc_id", *label_cols).dropna()
    merged_labels = valid_labels.groupBy("doc_id").agg(
        *(F.max(name).alias(name) for name in label_cols)
    )
    # Downsample to about twice the limit first, so the sort stays small for any number of labels.
    fraction = min(
        1.0, (2 * training.most_examples + 100) / max(1, merged_labels.count())
    )
    sample_hash = xxhash64(lit(training.seed), "doc_id")
    downsampled = merged_labels.filter(sample_hash <= int(fraction * 2**64) - 2**63 - 1)
    sample = downsampled.orderBy(sample_hash).limit(training.most_examples)
    texts = docs.select(doc_id(), sanitize_text(docs).alias("text"))
    features = inline(
        array(apply_kernel(_extract_features, _FEATURES_SCHEMA, col("text")))
    )
    examples = (
        LookupTable(sample, ["doc_id"])
        .join(texts, "doc_id")
        .select("doc_id", *label_cols, features)
    )
    first_example = F.min(struct("doc_id", *label_cols, "traits", "cues")).alias(
        "first"
    )
    deduplicated = (
        examples.groupBy("family").agg(first_example).select("family", "first.*")
    )
    return derive_columns(
        deduplicated,
        fold=f"pmod(xxhash64({training.seed}, family), {training.n_folds})",
    )


def _select_sparse_features(
    examples: DataFrame, n_categories: int, training: TrainingConfig
) -> dict[tuple[int, int], list[int]]:
    """Select the top features per (category, held-out fold) by a G-test on the remaining folds."""
    category_folds = [
        (i, fold) for i in range(n_categories) for fold in range(training.n_folds + 1)
    ]
    count_exprs = {
        f"{prefix}{category_idx}_{fold}": f"count_if(fold != {fold} AND label{category_idx} >= {min_label})"
        for category_idx, fold in category_folds
        for prefix, min_label in (("n", 0), ("hits", 1))
    }
    totals = select_columns(examples, **count_exprs).first()
    if not any(totals):
        return defaultdict(list)
    by_feature = derive_columns(examples, cue="explode(cues)").groupBy("cue")
    counts = by_feature.agg(
        *(F.expr(expr).alias(name) for name, expr in count_exprs.items())
    )

    def build_counts_struct(category_idx: int, fold: int) -> str:
        n_col = f"n{category_idx}_{fold}"
        positives_col = f"hits{category_idx}_{fold}"
        expected = f"{n_col} * {double(totals[positives_col] / max(1, totals[n_col]))}"
        return struct_expr(
            category=str(category_idx),
            fold=str(fold),
            n=n_col,
            hits=positives_col,
            expected=expected,
        )

    unpivoted = counts.selectExpr(
        "cue",
        f"inline(array({', '.join(build_counts_struct(*pair) for pair in category_folds)}))",
    )
    g_statistic = """2 * hits * ln(try_divide(hits, expected))
        + IF(n = hits, 0, 2 * (n - hits) * ln(try_divide(n - hits, n - expected)))"""
    scored = derive_columns(unpivoted.filter("hits > expected"), evidence=g_statistic)
    significant = scored.filter(col("evidence") >= training.least_evidence)
    rank_window = Window.partitionBy("category", "fold").orderBy(
        desc("evidence"), "cue"
    )
    ranked = significant.withColumn("rank", row_number().over(rank_window))
    selected = defaultdict(list)
    for row in ranked.filter(col("rank") <= training.most_cues).collect():
        selected[row.category, row.fold].append(row.cue)
    return selected


def _extract_features(texts: pa.Array) -> pa.StructArray:
    """Extract dense features (`traits`) and distinct term and stem hashes (`cues`) per text."""
    hashes, counts, keys = zip(*map(_extract_terms_and_features, words.pieces(texts)))
    n_terms = sum(counts)
    keys = np.sort(np.concatenate(keys))
    terms = words.HashedWords(np.concatenate(hashes), offsets_of(n_terms))
    keys = keys[np.diff(keys, prepend=-1) > 0]
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << FEATURE_HASH_BITS)

    char_counts = words.kind_counts(texts)
    char_features = np.sqrt(
        char_counts / np.maximum(1, char_counts.sum(axis=1, keepdims=True))
    )
    diversity = np.log((1 + np.diff(offsets)) / (1 + n_terms))
    dense_features = np.column_stack(
        [np.full(len(texts), 5.0), np.log1p(n_terms), diversity, 5 * char_features]
    )
    return to_struct_array(
        family=terms.families(),
        traits=to_list_array(
            dense_features.ravel(), _N_DENSE_FEATURES * np.arange(len(texts) + 1)
        ),
        cues=to_list_array(
            (keys & (2**FEATURE_HASH_BITS - 1)).astype(np.int32), offsets
        ),
    )


def _extract_terms_and_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return term hashes, term counts per text, and bit-packed (text index, feature hash) keys."""
    terms = words.terms(texts)
    text_indices = terms.owners()
    long_terms = np.flatnonzero(terms.lengths >= STEM_BYTES)
    stems = words.mix64(
        terms.texts.packed(
            terms.starts[long_terms], np.full(len(long_terms), STEM_BYTES)
        )
    )
    feature_ids = (np.append(terms.hashes, stems) >> (64 - FEATURE_HASH_BITS)).view(
        np.int64
    )
    return (
        terms.hashes,
        terms.counts(),
        np.append(text_indices, text_indices[long_terms]) << FEATURE_HASH_BITS
        | feature_ids,
    )


def _locate_features(
    feature_ids: pa.ListArray, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and vocabulary index of each feature found in `vocabulary`."""
    indices = words.HashIndex(_features_to_hashes(vocabulary)).find(
        _features_to_hashes(feature_ids.flatten().to_numpy())
    )
    return (
        np.repeat(np.arange(len(feature_ids)), lengths_of(feature_ids))[indices >= 0],
        indices[indices >= 0],
    )


def _features_to_hashes(feature_ids: np.ndarray) -> np.ndarray:
    return feature_ids.astype(np.uint64) << (64 - FEATURE_HASH_BITS)


def _filter_sparse_features(
    feature_ids: pa.ListArray, vocabulary: np.ndarray
) -> pa.ListArray:
    rows, indices = _locate_features(feature_ids, vocabulary)
    return to_list_array(
        vocabulary[indices].astype(np.int32),
        np.searchsorted(rows, np.arange(len(feature_ids) + 1)),
    )


def _build_design_matrix(
    features: pa.StructArray, vocabulary: np.ndarray, previous_probs: list[np.ndarray]
) -> DesignMatrix:
    dense_features = (
        features.field("traits").flatten().to_numpy().reshape(-1, _N_DENSE_FEATURES)
    )
    rows, columns = _locate_features(features.field("cues"), vocabulary)
    return DesignMatrix(
        np.column_stack([dense_features, *previous_probs]),
        rows,
        columns.astype(np.int64),
        len(vocabulary),
    )


def _compute_metrics(probs: np.ndarray, targets: np.ndarray) -> dict[str, float]:
    predicted_positive = probs > 0.5
    actual_positive = targets == 1
    n_true_positives = int((predicted_positive & actual_positive).sum())
    return {
        "n_examples": len(targets),
        "precision": n_true_positives / max(1, int(predicted_positive.sum())),
        "recall": n_true_positives / max(1, int(actual_positive.sum())),
    }
