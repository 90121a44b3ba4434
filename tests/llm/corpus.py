"""Synthetic test documents: generated text in two pseudo-languages, and edge-case rows."""

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"

# Column names that operators use internally, and names that need quoting.
CLASHING_COLUMNS = """row document id_hash text_hash fingerprint leader shard slot piece draw
    verdict kept spans part term n token_ids step score content toxic family a.b""".split()

_LANGUAGES = {
    "en": (
        "the of and to a in is that it was for on",
        "th er an re ing nd ou st ha ble ly wh",
    ),
    "de": (
        "der die und in den von zu das mit sich des auf",
        "sch ein ung keit ber ä ö ß pf ge",
    ),
}


def prose(seed: int, n_words: int = 200, lang: str = "en") -> str:
    """Generate random sentences in which about a third of the words are stopwords of `lang`."""
    rng, (stopwords, syllables) = random.Random(seed), map(str.split, _LANGUAGES[lang])
    words = []
    for _ in range(n_words):
        is_stopword = rng.random() < 1 / 3
        word = (
            rng.choice(stopwords)
            if is_stopword
            else "".join(rng.choices(syllables, k=4))
        )
        word = word.capitalize() if not words or words[-1].endswith(".") else word
        words.append(word + rng.choices(["", ",", "."], [16, 1, 2])[0])
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  words",
    "ÉTÉ İstanbul ΟΔΟΣ straße ﬁn é ́x 😀😀 日本語のテキスト。中文，字",
    "no break em\x1cfile\x85next\x00nul​zero",
    "it's they'RE 'll 'd. x.'s 3.14,15 a1b2 <|endoftext|> <|ENDOFTEXT|> --- \r\n\r\n  end ",
    "same line\nsame line\n\n\n \n \nsame line \nsame line",
    "x" * 150_000,
    " " * 80_000 + "gap" + "\n" * 70_000,
    prose(99, 60_000),
]

# (doc_id, text, lang, source), including a duplicate row, ID and text, and nulls in every column.
EDGE_CASE_ROWS = [
    *((100 + n, text, "en", "odd") for n, text in enumerate(EDGE_CASE_TEXTS)),
    *((n, prose(n), "en", f"source{n % 2}") for n in range(20)),
    *[(50, prose(50), "en", "source0")] * 2,
    (51, prose(51), "en", "source0"),
    (51, prose(52), "en", "source1"),
    (2**62, prose(3), "en", "source1"),
    (-7, prose(53), None, None),
    (None, prose(54), "en", "source0"),
    (None, None, None, None),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang[, source]]) rows, adding `CLASHING_COLUMNS`."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    df = spark.createDataFrame(
        [(*row, len(row[1] or "")) for row in padded_rows], SCHEMA
    )
    return df.select(
        "*", *(lit(f"own {name}").alias(name) for name in CLASHING_COLUMNS)
    )


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def to_multiset(rows: Iterable) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(repr(tuple(row)) for row in rows)
