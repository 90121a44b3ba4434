"""Test that fill-in-the-middle (FIM) examples match string slicing and round-trip exactly."""

import re
from hashlib import sha256

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import plan_of
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, documents, prose
from zenithal.llm import queries
from zenithal.llm.infilling import (
    MultibyteIndex,
    InfillingConfig,
    apply_fim,
    restored_text,
)

TEXTS = [
    "é\n日本語\n😀😀\nplain\n\n\nß",
    "\n",
    "ends with a line feed\r\nonly\rline\x85feeds count\n",
    "has a <M> sentinel\nin it",
    "<\nP>\n<S\n>\n<M",
    prose(1, 90, "de").replace(". ", ".\n"),
]
ROWS = [*EDGE_CASE_ROWS, *enumerate(TEXTS * 25, 1000)]


def example(doc_id: int | None, text: str | None, config: InfillingConfig) -> tuple:
    text, (p, s, m) = text or "", config.sentinels
    units = (
        re.findall(r"[^\n]*\n|[^\n]+", text) if config.unit == "line" else list(text)
    )
    digest = sha256(
        f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    draws = [int(digest[8 * n : 8 * n + 8], 16) for n in range(4)]
    if (
        not text
        or any(sentinel in text for sentinel in (p, s, m))
        or draws[2] % 100 >= config.percent
    ):
        return doc_id, len(units), "plain", None, None, text, text
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    fim_format = "spm" if draws[3] % 100 < config.spm_percent else "psm"
    context = (
        s + suffix + p + prefix if fim_format == "spm" else p + prefix + s + suffix
    )
    return (
        doc_id,
        len(units),
        fim_format,
        len(prefix),
        len(middle),
        context + m + middle,
        text,
    )


@settings(database=None, deadline=None)
@given(st.text())
def test_index_stores_only_multibyte_characters_and_converts_all_offsets(text):
    index = MultibyteIndex(np.frombuffer(text.encode(), np.uint8))
    char_offsets = np.arange(len(text) + 1)
    byte_offsets = np.array([len(text[:offset].encode()) for offset in char_offsets])
    assert len(index) == sum(not character.isascii() for character in text)
    assert (index.bytes(char_offsets) == byte_offsets).all() and (
        index.code_points(byte_offsets) == char_offsets
    ).all()


@pytest.mark.parametrize(
    "rules",
    [
        InfillingConfig(),
        InfillingConfig(unit="character"),
        InfillingConfig(
            "character", 3, percent=60, spm_percent=20, sentinels=("«p»", "«s»", "«m»")
        ),
    ],
)
def test_examples_match_string_slicing_and_round_trip(spark, rules):
    examples_df = apply_fim(documents(spark, ROWS), rules).select(
        "*", restored_text(rules)
    )
    actual = examples_df.collect()
    assert to_multiset(actual) == to_multiset(example(*row[:2], rules) for row in ROWS)
    assert {row.form for row in actual} == {"plain", "psm", "spm"}
    assert "Exchange" not in plan_of(examples_df)


@pytest.mark.parametrize(
    "sentinels",
    [("<P>", "<P>", "<M>"), ("", "b", "c"), ("##", "b", "c"), ("ab", "bc", "d")],
)
def test_rejects_ambiguous_sentinels(sentinels):
    with pytest.raises(ValueError, match="overlap"):
        InfillingConfig(sentinels=sentinels)


def test_empty_input_returns_no_rows(no_docs):
    assert apply_fim(no_docs).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = conn.sql(queries.INFILLED_TEXTS_SQL)
    actual_df = queries.fill_in_middle(spark, sample_dir)
    assert actual_df.columns == expected.columns and to_multiset(
        actual_df.collect()
    ) == to_multiset(expected.fetchall())
