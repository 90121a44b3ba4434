"""Finding and redacting secrets: by their shape, and by how hard a credential is to guess.

Three shapes are secrets whatever they say: long assignments to a credential's name (`assign`),
cloud access key ids (`access`) and long hexadecimal strings (`hex`). Beyond those, any value that
stands where a credential would is a `password` if it is costly to guess. That tells real ones from
placeholders and ordinary words, at any length and in any alphabet. Where the context may be mere
prose, as after "the token is", the value must also be quoted or be spelt unlike a word.

The attacker knows the words of the whole corpus, by frequency. Tasks hold the commonest; the others
stay in a table, which is joined only to the few values that still look like passwords.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    inline,
    length,
    lit,
    struct,
)

from zenithal.functions.formulas import select_columns, derive_columns
from zenithal.llm import words
from zenithal.llm.guess_cost import (
    COMMON_PASSWORDS,
    LONGEST_WORD,
    MAX_COST,
    SHORTEST_WORD,
    GuessCostEstimator,
)
from zenithal.llm.tasks import doc_id, apply_kernel, row_key, share, sanitize_text
from zenithal.llm.vocabulary import count_terms
from zenithal.operators.joins import LookupTable, repartition_evenly, skew_join
from zenithal.operators.ordering import number_rows
from zenithal.workspace import stage

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "password")
REDACTION = "[SECRET]"

# Each shape's pattern, the group that must be long enough, and that length.
_SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}

_CREDENTIAL_NAMES = r"pass(?:word|wd|phrase|code)|pwd|secret|token|(?:api|access|private|secret)[_-]?key"
_MAX_NAME_LENGTH = 16
_VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|["']?([^\s"']*[^\s"'.,;]))"""

# Where a credential stands: after its name, after an option, in a header, or in a URL. Prose says
# "the secret is" and "bearer" too, so these are `loose`.
_CONTEXT_PATTERN = re.compile(
    rf"""(?aix) (?: (?:{_CREDENTIAL_NAMES}) ["']? [ \t]*+ (?: := | => | [:=] | is: | (?P<loose_name> is\b) )
                  | --(?:{_CREDENTIAL_NAMES}) (?=[ ])
                  | authorization ["':=, \t]++ bearer (?=[ ])
                  | (?P<loose_bearer> bearer) (?=[ ])
                ) [ \t]*+ {_VALUE_PATTERN}
              | :// [^\s/:@]*+ : ([^\s/@]++) @"""
)

# A word as prose spells it: perhaps capitalised or compound, with the punctuation around it.
_WORD_PART_PATTERN = r"(?:[A-Z]?[a-z\x80-\U0010ffff]++|[A-Z]++)"
_PROSE_WORD_PATTERN = re.compile(
    rf"[(\[]?{_WORD_PART_PATTERN}(?:(?:[-/]++|(?<=[\u2010-\u201f])){_WORD_PART_PATTERN})*+[)\]!?:.,;]*+"
)
_PLACEHOLDER_PATTERN = re.compile(r"<.*>|\$\{.*\}|\{\{.*\}\}|\$[A-Z_]+")

# A text without any of these holds no secret, which a fast scan settles for most texts.
_CREDENTIAL_PREFILTER = rf"(?i:{_CREDENTIAL_NAMES}|bearer)|://[^\s/@]*:"
_SECRET_PREFILTER = rf"{_CREDENTIAL_PREFILTER}|AKIA|[0-9a-f]{{16}}"

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "guess_cost": pa.float64(),
    }
)
_SPANS_DDL = "array<struct<kind: string, start: long, end: long, guess_cost: double>>"
_CANDIDATE_TYPE = pa.struct({"start": pa.int64(), "value": pa.string()})


class SecretSpan(NamedTuple):
    """A secret's place in code points, end exclusive; a password's with log10 of its guesses."""

    kind: str
    start: int
    end: int
    guess_cost: float | None = None


@dataclass(frozen=True)
class SecretScanner:
    """Finds the secrets of one text. A password takes `10 ** least_cost` guesses or more."""

    guesser: GuessCostEstimator
    least_cost: float = 8.0
    rare_words: DataFrame | None = None
    """Each `term` that is tried after the guesser's own, with its `rank` among them from 1."""

    def spans(
        self, text: str, costs: Mapping[int, float] | None = None
    ) -> list[SecretSpan]:
        """All spans by start, then in the order of `KINDS`. Different kinds may overlap.

        `costs` are those of the values that `rare_words` make cheaper, by their start.
        """
        found = [*self._shapes(text), *self.passwords(text, costs or {})]
        return sorted(found, key=lambda span: (span.start, KINDS.index(span.kind)))

    def redact(self, text: str, costs: Mapping[int, float] | None = None) -> str:
        """The text with one `REDACTION` in place of each group of overlapping spans."""
        pieces, done = [], 0
        for span in self.spans(text, costs):
            if span.start >= done:
                pieces += [text[done : span.start], REDACTION]
            done = max(done, span.end)
        return "".join([*pieces, text[done:]])

    def _shapes(self, text: str) -> Iterator[SecretSpan]:
        for kind, (pattern, group, least) in _SECRET_PATTERNS.items():
            matches = re.finditer(pattern, text)
            yield from (
                SecretSpan(kind, *m.span()) for m in matches if len(m[group]) >= least
            )

    def passwords(self, text: str, costs: Mapping[int, float]) -> Iterator[SecretSpan]:
        """The costly values that stand where a credential would; no two share a start."""
        position = 0
        while context := _CONTEXT_PATTERN.search(text, position):
            start, end = context.span(context.lastindex)
            is_loose = context["loose_name"] or context["loose_bearer"]
            may_be_prose = is_loose and text[start - 1] not in "\"'"
            is_prose = may_be_prose and _PROSE_WORD_PATTERN.fullmatch(text, start, end)
            is_harmless = is_prose or _PLACEHOLDER_PATTERN.fullmatch(text, start, end)
            cost = 0 if is_harmless else self.guesser.cheapest(text[start:end])[0]
            if (cost := costs.get(start, cost)) >= self.least_cost:
                yield SecretSpan("password", start, end, cost)
            # A value may end in the next credential's name, as in "token=secret: ...".
            position = max(start, end - _MAX_NAME_LENGTH)


def fit_scanner(
    docs: DataFrame, n_words: int = 30_000, least_count: int = 3
) -> SecretScanner:
    """A scanner whose attacker knows every word that the corpus has `least_count` times or more.

    Tasks hold the `n_words` commonest, which changes no result of `find_secrets` or of redaction.
    What follows a credential's name on its line is not counted, or a password would become a
    common word by being copied often. Words of equal count are ranked by their code points.
    """
    counts = count_terms(docs, split=_terms_outside_credentials)
    term = col("term")
    is_word = term.rlike(rf"^\p{{L}}{{{SHORTEST_WORD},{LONGEST_WORD}}}$")
    known = counts.filter(col("n") >= least_count).filter(
        is_word & ~term.isin(COMMON_PASSWORDS)
    )
    ranked = number_rows(
        stage(select_columns(known, "term", rarity="-n")), ["rarity", "term"], "rank"
    )
    held = (
        ranked.filter(col("rank") <= n_words)
        .toArrow()
        .sort_by("rank")["term"]
        .to_pylist()
    )
    rare = select_columns(
        ranked.filter(col("rank") > n_words), "term", rank=f"rank - {n_words:d}"
    )
    return SecretScanner(
        GuessCostEstimator(held), rare_words=rare if len(held) == n_words else None
    )


def find_secrets(docs: DataFrame, scanner: SecretScanner | None = None) -> DataFrame:
    """Each row's `doc_id` and its `spans`, an array of `Span`; empty for a null or empty text.

    The scanner is fitted to `docs` unless given. Repeated rows each get their spans.
    """
    scanner = scanner or fit_scanner(docs)
    shared = share(docs.sparkSession, replace(scanner, rare_words=None))

    def kernel(texts: pa.Array, costs: pa.Array) -> pa.Array:
        spans = [[]] * len(texts)
        for row in np.flatnonzero(pc.match_substring_regex(texts, _SECRET_PREFILTER)):
            found = shared.value.spans(
                texts[row].as_py(), dict(costs[row].as_py() or ())
            )
            spans[row] = [span._asdict() for span in found]
        return pa.array(spans, pa.list_(_SPAN_TYPE))

    rows = _with_rare_word_costs(
        docs.select("doc_id", "text"), shared, scanner.rare_words, MAX_COST
    )
    spans = apply_kernel(
        kernel, _SPANS_DDL, sanitize_text(rows, "row.text"), col("costs")
    )
    return rows.select("row.doc_id", spans.alias("spans")).select(doc_id(), "spans")


def redact_secrets(docs: DataFrame, scanner: SecretScanner | None = None) -> DataFrame:
    """All rows, with the spans of `find_secrets` replaced in `text`.

    `n_chars`, if there is such a column, follows a text that changed. Null texts stay null.
    """
    scanner = scanner or fit_scanner(docs)
    shared = share(docs.sparkSession, replace(scanner, rare_words=None))

    def kernel(texts: pa.Array, costs: pa.Array) -> pa.Array:
        changed = [None] * len(texts)
        for row in np.flatnonzero(pc.match_substring_regex(texts, _SECRET_PREFILTER)):
            text = texts[row].as_py()
            if (
                redacted := shared.value.redact(text, dict(costs[row].as_py() or ()))
            ) != text:
                changed[row] = redacted
        return pa.array(changed, pa.string())

    rows = _with_rare_word_costs(docs, shared, scanner.rare_words, scanner.least_cost)
    redacted = apply_kernel(
        kernel, "string", sanitize_text(rows, "row.text"), col("costs")
    )
    row = col("row").withField("text", coalesce("redacted", "row.text"))
    if kind := dict(docs.dtypes).get("n_chars"):
        row = row.withField(
            "n_chars", coalesce(length("redacted").cast(kind), "row.n_chars")
        )
    return (
        rows.withColumn("redacted", redacted).select(row.alias("row")).select("row.*")
    )


def _with_rare_word_costs(
    docs: DataFrame, scanner: Broadcast, rare_words: DataFrame | None, below: float
) -> DataFrame:
    """Each `row`, with the `costs` of its values that rare words lower to under `below`.

    A value is costed once however many texts hold it. Texts are shuffled only if those with such
    a value are too many to broadcast.
    """
    rows = docs.select(struct("*").alias("row"), *row_key())
    unchanged = rows.withColumn("costs", lit(None).cast("map<long, double>"))
    if rare_words is None:
        return unchanged
    passwords = stage(
        derive_columns(
            _find_password_candidates(docs, scanner), value_hash="xxhash64(value)"
        )
    )
    values = repartition_evenly(
        passwords.select("value_hash", "value").distinct(), "value_hash"
    )
    lowered = LookupTable(
        _compute_rare_word_costs(values, scanner, rare_words, below), ["value_hash"]
    )
    if not lowered.size:
        return unchanged
    places = lowered.join(passwords.drop("value").distinct(), "text_hash")
    by_start = expr("sort_array(collect_list(struct(start, cost))) AS costs")
    costs = LookupTable(
        places.groupBy("text_hash").agg(by_start), ["text_hash"], "size(costs)"
    )
    return derive_columns(
        costs.join(rows, "id_hash", "left"), costs="map_from_entries(costs)"
    )


def _find_password_candidates(docs: DataFrame, scanner: Broadcast) -> DataFrame:
    """The `text_hash`, `start` and `value` of all that is costly without the rare words."""

    def kernel(texts: pa.Array) -> pa.Array:
        values = [[]] * len(texts)
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, _CREDENTIAL_PREFILTER)
        ):
            spans = scanner.value.passwords(text := texts[row].as_py(), {})
            values[row] = [(span.start, text[span.start : span.end]) for span in spans]
        return pa.array(values, pa.list_(_CANDIDATE_TYPE))

    found = apply_kernel(
        kernel, "array<struct<start: long, value: string>>", sanitize_text(docs)
    )
    # Given a named column, the generator would add a filter that runs the kernel in a second
    # Python worker. Executors keep their workers, and each loads the models of all later steps.
    return docs.select(*row_key(), inline(found)).drop("id_hash")


def _compute_rare_word_costs(
    values: DataFrame, scanner: Broadcast, rare_words: DataFrame, below: float
) -> DataFrame:
    """The `value_hash` and new `cost` of each value that rare words lower to under `below`."""

    def ask(values: pa.Array) -> pa.Array:
        asked = [
            scanner.value.guesser.unknown_words(value, below)
            for value in values.to_pylist()
        ]
        return pa.array(asked, pa.list_(pa.string()))

    def cost_again(values: pa.Array, ranks: pa.Array) -> pa.Array:
        guesser, costs = scanner.value.guesser, []
        for value, ranked in zip(values.to_pylist(), ranks.to_pylist()):
            cost = guesser.extended(dict(ranked).get).cheapest(value)[0]
            costs.append(
                cost if cost < min(below, guesser.cheapest(value)[0]) else None
            )
        return pa.array(costs, pa.float64())

    terms = explode(apply_kernel(ask, "array<string>", col("value"))).alias("term")
    known = skew_join(
        stage(values.select("value_hash", terms)), "value_hash", rare_words, ["term"]
    )
    ranks = expr("map_from_entries(collect_set(struct(term, rank))) AS ranks")
    helped = values.join(
        known.groupBy("value_hash").agg(ranks).hint("merge"), "value_hash"
    )
    cost = apply_kernel(cost_again, "double", col("value"), col("ranks")).alias("cost")
    return stage(helped.select("value_hash", cost)).filter("cost IS NOT NULL")


def _terms_outside_credentials(texts: pa.Array) -> words.Words:
    return words.terms(
        pc.replace_substring_regex(texts, f"(?:{_CREDENTIAL_PREFILTER}).*", " ")
    )
