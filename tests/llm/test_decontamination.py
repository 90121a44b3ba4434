"""Test block-max WAND against brute force, and leak detection on contaminated and clean text."""

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import plan_of
from tests.llm.corpus import to_multiset, documents, prose
from zenithal.llm import queries, words
from zenithal.llm.bm25 import Bm25Index, build_weighted_postings
from zenithal.llm.decontamination import (
    DEFAULT_RULES,
    drop_leaks,
    find_leaks,
    iter_index_shards,
)

ITEM_SCHEMA = "item_id BIGINT, text STRING"

# Synthetic benchmark items.
ITEMS = {n: prose(1000 + n, 15 + 3 * n, "de" if n % 2 else "en") for n in range(16)}
ITEMS[16] = prose(1016, 700)


@pytest.fixture(scope="module")
def items(spark):
    edge_cases = [
        (0, ITEMS[0]),
        (90, None),
        (91, ""),
        (92, "the"),
        (None, prose(1099, 30)),
    ]
    conflicting_cols = (
        f"'own' AS {name}" for name in ("question", "answer", "terms", "item", "shard")
    )
    return spark.createDataFrame([*ITEMS.items(), *edge_cases], ITEM_SCHEMA).selectExpr(
        "*", *conflicting_cols
    )


def test_search_matches_brute_force_bm25(spark):
    rng = np.random.default_rng(1)

    def sample_terms(n_terms: int) -> list[int]:
        return (
            words.mix64(rng.zipf(1.2, n_terms).astype(np.uint64) % 300)
            .view(np.int64)
            .tolist()
        )

    units = [sample_terms(n) for n in rng.integers(1, 40, 150)]
    passages = [sample_terms(n) for n in rng.integers(0, 200, 80)] + units[:20]
    doc_freq = Counter(t for unit in units for t in set(unit))
    avg_length = np.mean(list(map(len, units)))

    def bm25(query: set, unit: list) -> float:
        return sum(
            math.log(1 + (len(units) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5))
            * (tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(unit) / avg_length)))
            for term, tf in Counter(unit).items()
            if term in query
        )

    scores = {
        (q, u): bm25(set(passage), unit) / bm25(set(unit), unit)
        for q, passage in enumerate(passages)
        for u, unit in enumerate(units)
    }
    units_df = spark.createDataFrame(
        list(enumerate(units)), "unit BIGINT, terms ARRAY<BIGINT>"
    )
    postings = build_weighted_postings(units_df).toArrow()
    offsets = np.cumsum([0, *map(len, passages)])
    hashes = np.array(sum(passages, [])).view(np.uint64)
    for threshold in (0.1, 0.5, 0.8, 1.0):
        actual = list(
            Bm25Index(postings, threshold).search(hashes, offsets[:-1], offsets[1:])
        )
        expected = {pair: score for pair, score in scores.items() if score >= threshold}
        assert len(actual) == len(expected) >= 20
        assert {(q, u): score for q, u, score in actual} == pytest.approx(expected)


@pytest.mark.parametrize("shard_terms", [10**6, 500])
def test_detects_exact_and_modified_leaks_at_any_position(spark, items, shard_terms):
    item_words = ITEMS[15].split()
    leaks = [
        (15, f"{prose(n, n)} {ITEMS[15]} {prose(n + 1, n % 3 * 70)}")
        for n in range(140)
    ]
    leaks += [
        (0, f"{prose(1, 50_000)} {ITEMS[0]}"),
        (2, " ".join([ITEMS[2]] * 40)),
        (3, f"{prose(2)} {ITEMS[3].upper()}"),
        (4, "\n| ".join(ITEMS[4].replace(".", "").split())),
        (
            15,
            " ".join(
                "changed" if n % 15 == 7 else word for n, word in enumerate(item_words)
            ),
        ),
        (15, " ".join(item_words[:44])),
        (16, f"{prose(3, 33)} {ITEMS[16]} {prose(4)}"),
        (None, prose(1099, 30)),
        (92, "The."),
    ]
    clean_texts = [
        *map(prose, range(40)),
        " ".join(sorted(item_words)),
        " ".join(item_words[:9]),
        "the end",
    ]
    docs_df = documents(spark, enumerate([text for _, text in leaks] + clean_texts))
    leaks_df = find_leaks(
        docs_df, items, replace(DEFAULT_RULES, shard_terms=shard_terms)
    )
    rows = leaks_df.collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (n, item_id) for n, (item_id, _) in enumerate(leaks)
    )
    assert all(row[2:] == pytest.approx((1, 1, 1)) for row in rows if row.doc_id < 144)
    assert "Exchange" not in plan_of(leaks_df)


def ngrams_of(terms: list, width: int) -> list[tuple]:
    return list(zip(*(terms[offset:] for offset in range(width))))


def overlaps_by_brute_force(
    tokens: list, parts: tuple, doc_freq: Counter, n_items: int
) -> tuple | None:
    """Scan all passages and return the overlaps of the best one that leaks the item, or None."""
    leaks = []
    stride = 64 * 2 ** max(0, math.ceil(math.log2(sum(map(len, parts)) / 64)))
    for start in range(0, max(1, len(tokens)), stride):
        passage, overlaps, counts = tokens[start : start + 4 * stride], [], []
        for part in parts:
            width = min(4, len(part))
            part_ngrams, passage_ngrams = ngrams_of(part, width), set(
                ngrams_of(passage, width)
            )
            ngrams_by_token = [
                part_ngrams[max(0, n - width + 1) : n + 1] for n in range(len(part))
            ]
            is_covered = np.array(
                [
                    bool(passage_ngrams.intersection(ngrams))
                    for ngrams in ngrams_by_token
                ],
                bool,
            )
            max_freqs = np.array(
                [max(map(doc_freq.get, ngrams)) for ngrams in ngrams_by_token]
            )
            discounted_counts = np.minimum(1, 3 / max_freqs)
            weights = discounted_counts * np.log(
                1 + (n_items - max_freqs + 0.5) / (max_freqs + 0.5)
            )
            overlaps.append(
                round(weights[is_covered].sum() / weights.sum(), 11) if part else 1.0
            )
            counts.append(round(discounted_counts[is_covered].sum(), 11))
        if min(overlaps) >= 0.5 or any(
            overlap >= 0.5 and n >= 13 for overlap, n in zip(overlaps, counts)
        ):
            leaks.append((sum(overlaps), *overlaps))
    return max(leaks)[1:] if leaks else None


def test_find_leaks_matches_brute_force_verification(spark):
    rng, texts = np.random.default_rng(5), []
    sizes = [
        (30, 15),
        (26, 13),
        (40, 1),
        (3, 3),
        (5, 30),
        (0, 20),
        (20, 0),
        (12, 12),
        (200, 90),
    ]
    # Synthetic items, embedded in synthetic text in full, in part, and as scattered fragments.
    qa_pairs = [
        (
            [f"q{item_id}x{n}" for n in range(question_len)],
            [f"a{item_id}x{n % 17}" for n in range(answer_len)],
        )
        for item_id, (question_len, answer_len) in enumerate(sizes)
    ]
    instruction = [f"i{n}" for n in range(15)]
    shared_question = [f"v{n}" for n in range(20)]
    qa_pairs += [
        (instruction + [f"t{item_id}x{n}" for n in range(item_id)], ["yes"])
        for item_id in range(7)
    ]
    qa_pairs += [(shared_question, [f"b{item_id}", "c"]) for item_id in range(2)]
    doc_freq = Counter(
        g
        for p in qa_pairs
        for g in {g for t in p for g in ngrams_of(t, min(4, len(t)))}
    )

    def sample_filler(length_limit: int) -> list[str]:
        return [f"w{n}" for n in rng.integers(0, 500, rng.integers(0, length_limit))]

    for question, answer in qa_pairs:
        excerpts = [
            answer,
            question[: len(question) // 2],
            question[:12],
            question + answer,
        ]
        for part in [question, answer, question + answer] * 8:
            fragments = [
                part[n : n + 4] for n in range(0, len(part), 4) if rng.random() < 0.7
            ]
            gap_limit = rng.integers(1, 70)
            excerpts.append(
                [
                    word
                    for fragment in fragments
                    for word in fragment + sample_filler(gap_limit)
                ]
            )
        texts += [
            sample_filler(200) + excerpt + sample_filler(200) for excerpt in excerpts
        ]
    expected = {
        (doc_id, item_id): overlaps
        for doc_id, text in enumerate(texts)
        for item_id, parts in enumerate(qa_pairs)
        if set(text) & {*parts[0], *parts[1]}
        and (overlaps := overlaps_by_brute_force(text, parts, doc_freq, len(qa_pairs)))
    }
    assert (expected[0, 0], expected[1, 0]) == ((0, 1), (0.5, 0)) and (
        2,
        0,
    ) not in expected
    rows = [(item_id, *map(" ".join, parts)) for item_id, parts in enumerate(qa_pairs)]
    items_df = spark.createDataFrame(rows, ["item_id", "question", "answer"])
    actual = find_leaks(
        documents(spark, enumerate(map(" ".join, texts))), items_df
    ).collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(expected)
    assert all(row[3:] == pytest.approx(expected[row[:2]], abs=1e-10) for row in actual)


def test_short_item_requires_complete_in_order_match(spark):
    short_items = [
        (1, "Who discovered penicillin? Alexander Fleming"),
        (2, "2 + 2? 4"),
        (3, "No way"),
    ]
    texts = [
        f"{prose(1)} WHO discovered penicillin - Alexander Fleming! {prose(2)}",
        f"{prose(3)} 2+2=4",
        "No way!",
        "Alexander Fleming, who discovered penicillin, was born in Scotland.",
        "There is no way of knowing who discovered penicillin. Alexander, 2 or 4?",
    ]
    items_df = spark.createDataFrame(short_items, ITEM_SCHEMA)
    leaks_df = find_leaks(documents(spark, enumerate(texts)), items_df)
    assert sorted(row[:2] for row in leaks_df.collect()) == [(0, 1), (1, 2), (2, 3)]


@pytest.mark.parametrize(("n_own_words", "n_others"), [(5, 0), (12, 0), (6, 1500)])
def test_instruction_shared_by_many_items_is_not_flagged(spark, n_own_words, n_others):
    instruction = prose(7000, 15)
    texts = [f"{instruction} {prose(7001 + n, n_own_words)}" for n in range(50)]
    texts += [prose(8000 + n, 20) for n in range(n_others)]
    docs_df = documents(
        spark, [(0, f"{prose(1)} {instruction} {prose(2)}"), (1, texts[7])]
    )
    leaks_df = find_leaks(docs_df, spark.createDataFrame(enumerate(texts), ITEM_SCHEMA))
    assert [row[:2] for row in leaks_df.collect()] == [(1, 7)]


def test_overlap_tie_prefers_passage_containing_question(spark):
    question, answer = prose(11, 20), prose(12, 20)
    items_df = spark.createDataFrame(
        [(1, question, answer)], ["item_id", "question", "answer"]
    )
    texts = [
        f"{a} {prose(13, 900)} {b}" for a, b in [(question, answer), (answer, question)]
    ]
    leaks = find_leaks(documents(spark, enumerate(texts)), items_df).collect()
    assert [row[3:] for row in leaks] == [(1, 0)] * 2


def test_duplicate_items_are_not_treated_as_shared_instruction(spark):
    items_df = spark.createDataFrame([(n, ITEMS[15]) for n in range(50)], ITEM_SCHEMA)
    question_only_df = documents(spark, [(0, " ".join(ITEMS[15].split()[:30]))])
    assert find_leaks(question_only_df, items_df).count() == 50


def test_retrieval_prunes_common_phrases_and_isolated_ngrams(spark):
    texts = [f"Which of the following {prose(n, 30)}" for n in range(2000)]
    (index_shard,) = iter_index_shards(
        spark.createDataFrame(enumerate(texts), ITEM_SCHEMA)
    )

    def count_candidates(text: str) -> int:
        hashed_words = words.hash_words(
            pa.array([f"{prose(5000)} {text} {prose(5001)}"] * 20), words.terms
        )
        return len({item for _, _, item in index_shard.retrieve(hashed_words)})

    fragment = " ".join(texts[9].split()[8:13])
    assert [
        count_candidates(text)
        for text in ("Which of the following", fragment, texts[9])
    ] == [0, 0, 1]


@pytest.mark.parametrize("as_text", [False, True])
def test_short_question_is_flagged_only_with_its_answer(spark, as_text):
    question = "Which river runs through the town of Quellbach?"
    answer = "The Amsel"
    items_df = spark.createDataFrame(
        [(1, question, answer)], ["item_id", "question", "answer"]
    )
    if as_text:
        items_df = items_df.selectExpr(
            "item_id", "concat(question, ' Answer: ', answer) AS text"
        )
    texts = [
        f"{question} It is the Amsel.",
        f"{question} Nobody knows.",
        "The Amsel is a river.",
    ]
    (leak,) = find_leaks(documents(spark, enumerate(texts)), items_df).collect()
    assert (leak.doc_id, leak.answer_overlap) == (0, 1)


def test_drops_only_contaminated_rows_despite_duplicate_and_null_ids(spark, odd_docs):
    contaminated_texts = [prose(50), prose(52), prose(54)]
    items_df = spark.createDataFrame(
        [(1, text[200:500]) for text in contaminated_texts], ITEM_SCHEMA
    )
    expected = [row for row in odd_docs.collect() if row.text not in contaminated_texts]
    assert to_multiset(drop_leaks(odd_docs, items_df).collect()) == to_multiset(
        expected
    )


def test_empty_documents_or_items_return_no_leaks(no_docs, odd_docs, items):
    assert find_leaks(no_docs, items).collect() == []
    assert find_leaks(odd_docs, items.limit(0)).collect() == []


def test_query_finds_benchmark_items_in_sample_documents(spark, sample_dir):
    def read_casefolded(table: str) -> list:
        rows = spark.read.parquet(f"{sample_dir}/{table}.parquet").collect()
        return [(row[0], row.text.casefold()) for row in rows]

    items = read_casefolded("benchmark")
    actual = queries.find_benchmark_leaks(spark, sample_dir).collect()
    expected = {
        (d, i)
        for d, text in read_casefolded("documents")
        for i, item in items
        if item in text
    }
    assert expected and {row[:2] for row in actual} == expected
