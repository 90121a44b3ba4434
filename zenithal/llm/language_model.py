"""Train a maximum-entropy language model on a full corpus and score documents with it.

Text is split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended. Tokens
are identified by 64-bit hashes. Every token seen in training has its own output, and all
out-of-vocabulary tokens share one.

The model has a fixed size and identifies words by frequency rank. The vocabulary that maps words
to ranks is a Spark table. Tasks cache the most frequent words and look up the rest with a join;
this affects where a token is processed, but not the result.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    crc32,
    expr,
    lit,
    pmod,
    xxhash64,
)

from zenithal.functions.formulas import select_columns, derive_columns, double
from zenithal.llm import words
from zenithal.llm.blobs import StoredModel, store_model
from zenithal.llm.maxent import (
    END_KEY,
    BRANCHING_FACTOR,
    ClassTree,
    MaxEnt,
    compute_band_edges,
    get_histories,
)
from zenithal.llm.tasks import (
    SLICE_BYTES,
    to_binary_array,
    doc_id,
    lengths_of,
    to_list_array,
    apply_kernel,
    segment_sums,
    slice_by_size,
    to_struct_array,
    sanitize_text,
)
from zenithal.llm.vocabulary import aggregate_counts
from zenithal.operators.joins import skew_join
from zenithal.operators.ordering import with_window_measures, running_sum
from zenithal.session import eager_shuffle_cleanup, get_task_count
from zenithal.sources.storage import read_folders, remove_owned_folder
from zenithal.workspace import stage, temporary_staging

SMOOTHING = 0.1

# Gradients are shuffled and summed in blocks of this many weight rows.
_BLOCK_ROWS = 2**11

# Quantization step for a row's gradient-to-curvature ratio, which the branching factor bounds.
_GRADIENT_STEP = BRANCHING_FACTOR / 32_000

_TOKENS_PER_BATCH = 2**16

# Each lookup in `visits` is one occurrence of an uncached word, with the keys of the three
# preceding tokens. Packing the nearest two into one column makes a shuffled row a third smaller.
_HISTORY_COLUMNS = ["near", "far"]
_LOOKUPS_SCHEMA = "array<struct<token: long, near: long, far: int>>"
_SCORES_SCHEMA = f"""struct<n_tokens: long, n_known: long, log_counts: double, score: double,
    visits: {_LOOKUPS_SCHEMA}>"""
_GRADIENT_SCHEMA = "block INT, touched BINARY, slopes BINARY, curvature BINARY"
_WEIGHTS_SCHEMA = "block INT, weights BINARY, curvature BINARY"


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and batching settings for training."""

    hash_bits: int = 19
    """The model has 2 ** hash_bits rows of 36 bytes for any corpus. More rows reduce collisions."""
    n_steps: int = 4
    """Number of mini-batches the corpus is split into, with one gradient update for each."""
    cached_words: int = 2**18
    """Number of most frequent words cached by every task, at about 40 bytes each."""
    tokens_per_task: int = 2_000_000
    """Minimum number of tokens a task processes per gradient, once all cores are in use."""


DEFAULT_TRAINING_CONFIG = TrainingConfig()


class CommonWords:
    """Cache of the most frequent words: a rank `index`, plus `keys` and `log_counts` by rank.

    Uncached tokens get rank -1, which points to a zero sentinel at the end of both arrays.
    """

    def __init__(self, top: pa.Table):
        tokens = np.zeros(len(top) + 1, np.uint64)
        self.log_counts = np.zeros(len(top) + 1)
        ranks = top["rank"].to_numpy()
        tokens[ranks] = top["token"].to_numpy().view(np.uint64)
        self.log_counts[ranks] = np.log10(top["n"].to_numpy() + SMOOTHING)
        self.index = words.HashIndex(tokens[:-1])
        self.keys = _keys(tokens)


@dataclass(frozen=True)
class Vocabulary:
    """The `n_words` distinct words among `n_tokens` tokens. Unknown words have rank `n_words`."""

    n_tokens: int
    n_words: int
    classes: ClassTree
    common: StoredModel
    """The stored `CommonWords` cache."""
    rare: DataFrame
    """The `token`, `rank` and count `n` of all uncached words."""


@dataclass(frozen=True)
class LanguageModel:
    """A vocabulary and the `MaxEnt` model that predicts its word ranks."""

    vocabulary: Vocabulary
    maxent: StoredModel


def fit_language_model(
    docs: DataFrame, training: TrainingConfig = DEFAULT_TRAINING_CONFIG
) -> LanguageModel:
    """Build a vocabulary from all tokens in `docs` and train the model for one epoch.

    In each step, tasks emit sparse gradients. These are shuffled and summed by block, and the
    updated weights are stored for the next step. Document text is never shuffled.

    Frequency ties are broken by token hash, and duplicate rows are counted each time. For an
    empty corpus, the vocabulary has only the unknown token, with probability 1.
    """
    step = pmod(xxhash64(doc_id()), lit(training.n_steps)).cast("int")
    texts = docs.select(sanitize_text(docs).alias("text"), step.alias("step"))
    with eager_shuffle_cleanup(docs.sparkSession):
        vocabulary = _build_vocabulary(texts.select("text"), training.cached_words)
        return LanguageModel(vocabulary, _train(vocabulary, texts, training))


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, `n_known` (in-vocabulary tokens) and two scores.

    `score` is the log10 probability of the text. `base_score` is the same under a unigram model:
    a token seen c times has probability (c + 0.1) / (N + 0.1 (V + 1)), for N training tokens and
    vocabulary size V. Null or empty text is scored as a single end-of-text token.
    """
    vocabulary = model.vocabulary
    maxent = model.maxent
    scores = apply_kernel(
        partial(_score_common_tokens, vocabulary.common, maxent),
        _SCORES_SCHEMA,
        sanitize_text(docs),
    )
    common_scores = docs.select(doc_id(), scores.alias("scores")).select(
        "doc_id", "scores.*"
    )
    common_scores = stage(
        derive_columns(common_scores, row_no="monotonically_increasing_id()")
    )

    lookups = common_scores.selectExpr("row_no", "inline(visits)")
    joined = skew_join(lookups, "row_no", vocabulary.rare, ["token"], "left")
    rank = coalesce("rank", lit(vocabulary.n_words))
    log_prob_udf = arrow_udf(
        lambda *columns: _score_rare_tokens(maxent, *columns), "double"
    )
    token_scores = joined.select(
        "row_no", "n", log_prob_udf(rank, *_HISTORY_COLUMNS).alias("score")
    )
    rare_scores = token_scores.groupBy("row_no").agg(
        count("n").alias("more_n_known"),
        expr(f"sum(log10(coalesce(n, 0) + {double(SMOOTHING)})) AS more_log_counts"),
        F.sum("score").alias("more_score"),
    )
    log_normalizer = double(
        math.log10(vocabulary.n_tokens + SMOOTHING * (vocabulary.n_words + 1))
    )
    return select_columns(
        common_scores.join(rare_scores, "row_no", "left"),
        "doc_id",
        "n_tokens",
        n_known="n_known + coalesce(more_n_known, 0)",
        base_score=f"log_counts + coalesce(more_log_counts, 0) - n_tokens * {log_normalizer}",
        score="score + coalesce(more_score, 0)",
    )


def is_held_out(n_folds: int = 10) -> Column:
    """Return whether a row is in the held-out fold, one of `n_folds`. False for a null id."""
    return coalesce(crc32(doc_id().cast("string")) % n_folds == 0, lit(False))


def _tokenise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes of `texts` and the offsets that delimit each text."""
    hashed_words = words.hash_words(
        texts, lambda chunk: words.spaced_words(pc.ascii_lower(chunk))
    )
    tokens = np.insert(hashed_words.hashes, hashed_words.offsets[1:], END_KEY)
    return tokens, hashed_words.offsets + np.arange(len(hashed_words.offsets))


def _keys(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> 33).astype(np.uint32)


def _count_tokens(batch: pa.RecordBatch) -> pa.Table:
    chunks = slice_by_size(lengths_of(batch["text"]), SLICE_BYTES)
    tokens = np.concatenate([_tokenise(batch["text"][chunk])[0] for chunk in chunks])
    unique_tokens, counts = np.unique(tokens.view(np.int64), return_counts=True)
    return pa.table({"token": unique_tokens, "n": counts})


def _build_vocabulary(texts: DataFrame, n_common: int) -> Vocabulary:
    """Assign global frequency ranks by ranking words within buckets and adding bucket offsets.

    Words are bucketed by count and hash range (`lane`), so no bucket exceeds one task's share.
    """
    partial_counts = texts.mapInArrow(
        lambda batches: aggregate_counts(map(_count_tokens, batches)),
        "token BIGINT, n BIGINT",
    )
    counts = stage(partial_counts.groupBy("token").agg(F.sum("n").alias("n")))
    n_tasks = get_task_count(texts.sparkSession)
    prefix_bits = n_tasks.bit_length() + 1
    counts = derive_columns(counts, lane=f"shiftright(token, {64 - prefix_bits})")
    buckets = stage(counts.groupBy("n", "lane").agg(count("*").alias("size")))
    running_totals = {
        "words_so_far": running_sum("size"),
        "tokens_so_far": running_sum("size * n"),
    }
    buckets = stage(
        with_window_measures(
            buckets, [], f"lane - n * {2**prefix_bits}", **running_totals
        )
    )
    n_words, n_tokens = (
        total or 0 for total in buckets.select(*map(F.max, running_totals)).first()
    )

    bucketed = counts.repartition(n_tasks, "n", "lane").join(
        buckets.hint("merge"), ["n", "lane"]
    )
    numbered = derive_columns(
        bucketed, place="row_number() OVER (PARTITION BY n, lane ORDER BY token)"
    )
    ranked = stage(
        select_columns(numbered, "token", "n", rank="words_so_far - size + place - 1")
    )
    is_common = col("rank") < n_common
    classes = _build_class_tree(buckets, n_words)
    common = store_model(ranked.filter(is_common).hint("rebalance"), CommonWords)
    return Vocabulary(n_tokens, n_words, classes, common, ranked.filter(~is_common))


def _build_class_tree(buckets: DataFrame, n_words: int) -> ClassTree:
    edges = compute_band_edges(n_words)
    all_edges = f"array({', '.join(f'{edge}L' for edge in edges)})"
    bucket_edges = (
        f"filter({all_edges}, at -> words_so_far - at BETWEEN 0 AND size - 1)"
    )
    edges_df = derive_columns(buckets, edge=f"explode({bucket_edges})")
    cumulative_counts = edges_df.selectExpr(
        "tokens_so_far - (words_so_far - edge) * n"
    ).collect()
    masses = np.diff(
        [0, *sorted(total for (total,) in cumulative_counts)]
    ) + SMOOTHING * np.diff(edges)
    return ClassTree([*edges, n_words + 1], [*masses.tolist(), SMOOTHING])


@temporary_staging()
def _train(
    vocabulary: Vocabulary, texts: DataFrame, training: TrainingConfig
) -> StoredModel:
    spark = texts.sparkSession
    common = vocabulary.common
    encoded = apply_kernel(
        partial(_encode, common), f"codes BINARY, visits {_LOOKUPS_SCHEMA}", col("text")
    )
    encoded = stage(
        texts.select("step", encoded.alias("coded")).select("coded.*", "step"), ["step"]
    )
    # This join has no hot keys, because the most frequent words are cached and never reach it.
    lookups = encoded.selectExpr("step", "inline(visits)").join(
        vocabulary.rare, "token"
    )
    lookups = stage(lookups.select("rank", *_HISTORY_COLUMNS, "step"), ["step"])

    def estimate_task_count(n_tokens: int) -> int:
        target_tasks = math.ceil(n_tokens / training.n_steps / training.tokens_per_task)
        return min(max(1, target_tasks), get_task_count(spark))

    n_text_tasks = max(
        estimate_task_count(vocabulary.n_tokens), spark.sparkContext.defaultParallelism
    )
    n_lookup_tasks = estimate_task_count(lookups.count())
    load_model = partial(_load_maxent, vocabulary.classes, training.hash_bits)
    current = store_model(read_folders(spark, [], _WEIGHTS_SCHEMA), load_model)
    # Add an empty gradient for every block so that blocks without updates are carried forward.
    blocks = spark.range(0, math.ceil(2**training.hash_bits / _BLOCK_ROWS), 1, 1)
    empty_gradients = blocks.selectExpr("int(id)", "X''", "X''", "X''")
    for step in range(training.n_steps):
        step_texts = (
            encoded.filter(col("step") == step).select("codes").coalesce(n_text_tasks)
        )
        step_lookups = (
            lookups.filter(col("step") == step).drop("step").coalesce(n_lookup_tasks)
        )
        common_gradients = _compute_gradients(
            step_texts, current, partial(_common_events, common)
        )
        rare_gradients = _compute_gradients(
            step_lookups, current, lambda batch: [_unpack_events(*batch.columns)]
        )
        gradients = (
            common_gradients.union(rare_gradients)
            .union(empty_gradients)
            .repartition("block")
        )
        updated = store_model(
            gradients.mapInArrow(partial(_apply_gradients, current), _WEIGHTS_SCHEMA),
            load_model,
        )
        remove_owned_folder(spark, current.path)
        current = updated
    return current


def _load_maxent(classes: ClassTree, hash_bits: int, blocks: pa.Table) -> MaxEnt:
    maxent = MaxEnt(classes, hash_bits)
    for block, weights, curvature in zip(
        *(column.to_pylist() for column in blocks.columns)
    ):
        maxent.weights[_block_slice(block)] = np.frombuffer(
            weights, np.float32
        ).reshape(-1, BRANCHING_FACTOR)
        maxent.curvature[_block_slice(block)] = np.frombuffer(curvature, np.float32)
    return maxent


def _encode(common: StoredModel, texts: pa.Array) -> pa.Array:
    """Encode cached tokens as ranks, and others as their key's bitwise complement plus a lookup."""
    tokens, offsets = _tokenise(texts)
    ranks = common.value.index.find(tokens)
    codes = np.where(ranks < 0, ~_keys(tokens).view(np.int32), ranks)
    return to_struct_array(
        codes=to_binary_array(codes, offsets),
        visits=_rare_token_lookups(tokens, offsets, ranks),
    )


def _rare_token_lookups(
    tokens: np.ndarray, offsets: np.ndarray, ranks: np.ndarray
) -> pa.Array:
    rare_positions = np.flatnonzero(ranks < 0)
    prev1, prev2, prev3 = get_histories(_keys(tokens), rare_positions).astype(np.int64)
    history = {"near": prev1 << 32 | prev2, "far": np.int32(prev3)}
    lookups = to_struct_array(token=tokens[rare_positions].view(np.int64), **history)
    return to_list_array(lookups, np.searchsorted(rare_positions, offsets))


def _unpack_events(*columns: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    ranks, near, far = (column.to_numpy() for column in columns)
    return ranks, np.array([near >> 32, near, far]).astype(np.uint32)


def _common_token_positions(ranks: np.ndarray) -> Iterator[np.ndarray]:
    for start in range(0, len(ranks), _TOKENS_PER_BATCH):
        yield start + np.flatnonzero(ranks[start : start + _TOKENS_PER_BATCH] >= 0)


def _common_events(common: StoredModel, batch: pa.RecordBatch) -> Iterator[tuple]:
    codes = np.frombuffer(b"".join(batch["codes"].to_pylist()), np.int32)
    keys = np.where(
        codes < 0, ~codes.view(np.uint32), common.value.keys.take(codes, mode="clip")
    )
    return (
        (codes[positions], get_histories(keys, positions))
        for positions in _common_token_positions(codes)
    )


def _compute_gradients(
    df: DataFrame, current: StoredModel, extract_events: Callable
) -> DataFrame:
    """Return per-task `_GRADIENT_SCHEMA` rows for the (ranks, histories) from `extract_events`."""

    def compute_partition_gradient(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gradient, curvature = current.value.gradient(
            e for batch in batches for e in extract_events(batch)
        )
        for block in np.unique(np.flatnonzero(curvature) // _BLOCK_ROWS):
            is_active = curvature[_block_slice(block)] > 0
            active_curvature = curvature[_block_slice(block)][is_active]
            scaled = gradient[_block_slice(block)][is_active] / (
                _GRADIENT_STEP * active_curvature[:, np.newaxis]
            )
            quantized = np.rint(scaled).astype(np.int16)
            yield _block_row(
                block,
                touched=np.packbits(is_active),
                slopes=quantized,
                curvature=active_curvature,
            )

    return df.mapInArrow(compute_partition_gradient, _GRADIENT_SCHEMA)


def _apply_gradients(
    current: StoredModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block_totals = {}
    for row in (row for batch in batches for row in batch.to_pylist()):
        if row["block"] not in block_totals:
            shape = current.value.weights[_block_slice(row["block"])].shape
            block_totals[row["block"]] = np.zeros(shape), np.zeros(shape[0])
        gradient, curvature = block_totals[row["block"]]
        active_rows = np.flatnonzero(
            np.unpackbits(np.frombuffer(row["touched"], np.uint8))
        )
        active_curvature = np.frombuffer(row["curvature"], np.float32)
        quantized = np.frombuffer(row["slopes"], np.int16).reshape(-1, BRANCHING_FACTOR)
        gradient[active_rows] += quantized * (
            _GRADIENT_STEP * active_curvature[:, np.newaxis]
        )
        curvature[active_rows] += active_curvature
    for block, totals in block_totals.items():
        weights, curvature = current.value.climbed(_block_slice(block), *totals)
        yield _block_row(block, weights=weights, curvature=curvature)


def _block_row(block: int, **arrays: np.ndarray) -> pa.RecordBatch:
    serialized = {name: [values.tobytes()] for name, values in arrays.items()}
    return pa.record_batch({"block": np.int32([block])} | serialized)


def _block_slice(block: int) -> slice:
    return slice(block * _BLOCK_ROWS, (block + 1) * _BLOCK_ROWS)


def _score_common_tokens(
    common: StoredModel, maxent: StoredModel, texts: pa.Array
) -> pa.Array:
    """Return each text's totals over cached words, and lookups for the tokens left to score."""
    tokens, offsets = _tokenise(texts)
    ranks = common.value.index.find(tokens)
    keys = _keys(tokens)
    log_probs = np.zeros(len(tokens))
    for positions in _common_token_positions(ranks):
        log_probs[positions] = maxent.value.log_chances(
            ranks[positions], get_histories(keys, positions)
        )
    return to_struct_array(
        n_tokens=np.diff(offsets),
        n_known=segment_sums(ranks >= 0, offsets),
        log_counts=segment_sums(
            common.value.log_counts.take(ranks), offsets, np.float64
        ),
        score=segment_sums(log_probs, offsets, np.float64),
        visits=_rare_token_lookups(tokens, offsets, ranks),
    )


def _score_rare_tokens(maxent: StoredModel, *columns: pa.Array) -> pa.Array:
    return pa.array(maxent.value.log_chances(*_unpack_events(*columns)))
