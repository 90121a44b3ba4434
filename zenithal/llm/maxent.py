"""A hashed maximum-entropy model for next-word prediction, with a class-factored softmax.

    P(word | history) = P(class | history) * P(subclass | class, history) * ... * P(word | ...)

Classes form a tree with one word per leaf. Each softmax looks up weights by hashing n-gram and
skip-gram features of the history, and adds them to the log unigram priors of the class's children
(Goodman 2001, "Classes for fast maximum entropy training"; Mikolov et al. 2011, "Strategies for
training large scale neural network language models").

Words are identified by frequency rank, and their classes are computed from that rank. The model
therefore stores no vocabulary, and its size is independent of the number of words.
"""

import heapq
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property, reduce
from itertools import chain, starmap

import numpy as np

from zenithal.llm.tasks import offsets_of, concat_ranges

# Token lags for each feature: bigram, trigram, and two skip-grams.
FEATURES = [(1,), (1, 2), (2,), (3,)]
MAX_CONTEXT_LENGTH = max(map(max, FEATURES))

# Key of the end-of-text token. Also pads the history before the start of a text.
END_KEY = 0

# Number of children per class.
CLASS_BITS = 3
BRANCHING_FACTOR = 2**CLASS_BITS

# Correlated features are updated simultaneously, so scale down each one's step.
LEARNING_RATE = 2 / len(FEATURES)

# Initial curvature of every row; regularizes rare histories toward the unigram model.
PRIOR_CURVATURE = 8.0

# Weights are clipped to this magnitude to keep the odds within float32 range.
MAX_WEIGHT = 6

# Tokens per softmax batch, sized to fit in the CPU cache.
_BATCH_TOKENS = 2000

# Bands are precomputed for this many ranks, which avoids a binary search for most words.
_LISTED_RANKS = 2**16

# A prime close to 2 ** 32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_ONES = np.ones(BRANCHING_FACTOR, np.float32)


def compute_band_edges(n_words: int) -> list[int]:
    """Split the ranks into bands of words with similar frequency.

    A band's size is the largest power of `BRANCHING_FACTOR` (at least 1) that exceeds neither its
    first rank divided by `BRANCHING_FACTOR` nor the number of remaining words. A trillion words
    need fewer than 800 bands.
    """
    edges = [0]
    while (first_rank := edges[-1]) < n_words:
        max_size = min(max(1, first_rank // BRANCHING_FACTOR), n_words - first_rank)
        edges.append(
            first_rank + BRANCHING_FACTOR ** ((max_size.bit_length() - 1) // CLASS_BITS)
        )
    return edges


class ClassTree:
    """A class hierarchy over word ranks, built from band `edges` and each band's mass.

    Bands are the leaves of a Huffman tree, so frequent words need few softmaxes. Within a band,
    the digits of a word's offset select its subclasses, whose children have uniform priors.
    """

    def __init__(self, edges: Sequence[int], masses: Sequence[float]):
        priors, parents = _build_huffman_classes(masses)
        self._shares = np.float32([*priors, [1 / BRANCHING_FACTOR] * BRANCHING_FACTOR])
        # A path step is (base class, fixed child index, right shift of the offset within the band).
        n_classes, paths = len(priors), []
        for band, size in enumerate(np.diff(edges).tolist()):
            path, node = [], band
            while node in parents:
                path.append((*parents[node], size.bit_length()))
                node = len(masses) + parents[node][0]
            for shift in reversed(range(0, size.bit_length() - 1, CLASS_BITS)):
                path.append((n_classes, 0, shift))
                n_classes += size >> shift >> CLASS_BITS
            paths.append(path)
        self._firsts = np.array(edges[:-1])
        self._depths = np.array(list(map(len, paths)))
        self._starts = offsets_of(self._depths)
        self._steps = np.array(sum(paths, []), np.int64).reshape(-1, 3).T.copy()

    @cached_property
    def _bands(self) -> np.ndarray:
        return np.searchsorted(self._firsts, np.arange(_LISTED_RANKS), "right") - 1

    def choices(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word index, class and target child of every softmax on each word's path."""
        bands = self._bands.take(ranks, mode="clip")
        rare = np.flatnonzero(ranks >= _LISTED_RANKS)
        bands[rare] = np.searchsorted(self._firsts, ranks[rare], "right") - 1
        depths = self._depths.take(bands)
        word_indices = np.repeat(np.arange(len(ranks)), depths)
        classes, children, shifts = self._steps.take(
            concat_ranges(self._starts.take(bands), depths), 1
        )
        offsets = (ranks - self._firsts.take(bands)).take(word_indices) >> shifts
        return (
            word_indices,
            classes + (offsets >> CLASS_BITS),
            children + (offsets & BRANCHING_FACTOR - 1),
        )

    def shares(self, classes: np.ndarray) -> np.ndarray:
        """Return the unigram priors of each class's children."""
        return self._shares.take(classes, axis=0, mode="clip")


def _build_huffman_classes(
    masses: Sequence[float],
) -> tuple[list[list], dict[int, tuple[int, int]]]:
    """Return each class's child priors and a mapping from node to (parent class, child index).

    Nodes are numbered with bands first, followed by classes.
    """
    heap = sorted(zip(masses, range(len(masses))))
    priors = []
    parents = {}
    n_children = 2 + (len(masses) - 2) % (BRANCHING_FACTOR - 1)
    while len(heap) > 1:
        weights, children = zip(*(heapq.heappop(heap) for _ in range(n_children)))
        parents |= {child: (len(priors), index) for index, child in enumerate(children)}
        heapq.heappush(heap, (sum(weights), len(masses) + len(priors)))
        priors.append(
            [weight / sum(weights) for weight in weights]
            + [0] * (BRANCHING_FACTOR - n_children)
        )
        n_children = BRANCHING_FACTOR
    return priors, parents


class MaxEnt:
    """A maximum-entropy model that hashes each (history feature, class) to a row of `weights`."""

    def __init__(self, tree: ClassTree, hash_bits: int):
        self.tree = tree
        self.weights = np.zeros((2**hash_bits, BRANCHING_FACTOR), np.float32)
        self.curvature = np.zeros(2**hash_bits, np.float32)

    def log_chances(self, ranks: np.ndarray, histories: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each word given its history."""
        log_probs = np.zeros(len(ranks))
        for batch_slice, word_indices, _, odds, target_indices in self._softmaxes(
            ranks, histories
        ):
            step_log_probs = np.log10(odds.take(target_indices) / (odds @ _ONES))
            log_probs[batch_slice] = np.bincount(
                word_indices, step_log_probs, len(log_probs[batch_slice])
            )
        return log_probs

    def gradient(self, events: Iterable[tuple]) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradient and per-row curvature for (ranks, histories) batches.

        Scatter-adds dominate the runtime, so pairs of values are packed into one complex number.
        Each gradient row sums to zero, so its last entry is reused to accumulate the curvature.
        """
        sums = np.zeros(self.weights.shape, np.float32)
        for _, _, rows, odds, target_indices in chain.from_iterable(
            starmap(self._softmaxes, events)
        ):
            flat_gradient = odds.reshape(-1)
            flat_gradient *= np.repeat(-1 / (odds @ _ONES), BRANCHING_FACTOR)
            batch_curvature = np.square(odds) @ _ONES
            flat_gradient[target_indices] += 1
            odds[:, -1] = batch_curvature
            for feature_rows in rows:
                for totals, updates in zip(
                    sums.view(np.complex64).T, odds.view(np.complex64).T
                ):
                    np.add.at(totals, feature_rows, updates)
        curvature, sums[:, -1] = sums[:, -1].copy(), 0
        sums[:, -1] = -(sums @ _ONES)
        return sums, curvature

    def climbed(
        self, rows: slice, gradient: np.ndarray, curvature: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the weights and curvature of `rows` after one gradient ascent step.

        The step is damped by the accumulated curvature.
        """
        total_curvature = self.curvature[rows] + curvature
        damping = (
            PRIOR_CURVATURE + total_curvature[:, np.newaxis] + np.abs(gradient) / 2
        )
        weights = self.weights[rows] + LEARNING_RATE * gradient / damping
        return np.float32(weights.clip(-MAX_WEIGHT, MAX_WEIGHT)), np.float32(
            total_curvature
        )

    def _softmaxes(self, ranks: np.ndarray, histories: np.ndarray) -> Iterator[tuple]:
        """Yield (slice, word indices, weight rows, odds, flat target indices) per softmax batch."""
        hashes = hash_features(histories)
        for start in range(0, len(ranks), _BATCH_TOKENS):
            batch_slice = slice(start, start + _BATCH_TOKENS)
            word_indices, classes, children = self.tree.choices(ranks[batch_slice])
            rows = hashes[:, batch_slice].astype(np.int64).take(word_indices, axis=1)
            rows += classes
            rows &= len(self.weights) - 1
            odds = self.weights.take(rows[0], axis=0)
            for feature_rows in rows[1:]:
                odds += self.weights.take(feature_rows, axis=0)
            np.exp(odds, out=odds)
            odds *= self.tree.shares(classes)
            yield batch_slice, word_indices, rows, odds, np.arange(
                0, odds.size, BRANCHING_FACTOR
            ) + children


def get_histories(keys: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the `MAX_CONTEXT_LENGTH` keys preceding each of `positions`, one row per lag.

    `keys` must hold the 32-bit token keys of complete texts.
    """
    histories = [keys.take(positions - 1)]
    for lag in range(2, MAX_CONTEXT_LENGTH + 1):
        in_text = histories[-1] != END_KEY
        histories.append(
            np.where(in_text, keys.take(positions - lag, mode="wrap"), END_KEY)
        )
    return np.array(histories)


def hash_features(histories: np.ndarray) -> np.ndarray:
    """Return one row of hashes per feature in `FEATURES`."""
    feature_keys = ([histories[lag - 1] for lag in feature] for feature in FEATURES)
    return np.array(
        [
            reduce(_extend_hashes, keys, np.uint32(seed))
            for seed, keys in enumerate(feature_keys, 1)
        ]
    )


def _extend_hashes(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    mixed = (hashes + following) * _HASH_MULTIPLIER
    mixed = (mixed ^ (mixed >> 15)) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> 15)
