"""Estimate the number of guesses a pattern-aware attacker needs to crack a password.

Each substring that matches a word, date, repeat or keyboard walk is assigned a cost. Dynamic
programming then finds the minimum-cost segmentation of the value into pattern matches and
brute-force segments (based on Wheeler 2016, "zxcvbn: low-budget password strength estimation").
Costs are log10 of the guess count. Positions whose prefix cost reaches `MAX_COST` are pruned, so
a long value takes little more than a scan for repeats and keyboard walks.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from copy import copy
from functools import cache
from heapq import merge
from itertools import chain, pairwise
from math import lgamma, log, log10
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple, Self

# Passwords and placeholders that are tried before any other word.
COMMON_PASSWORDS = """password 123456 secret admin test example changeme letmein welcome default
    your my here key token api user root guest none null true false redacted hidden required
    placeholder sample dummy insert enter iloveyou monkey dragon football master login""".split()

# US keyboard rows as (indent in half-key widths, unshifted keys, shifted keys).
KEYBOARD_ROWS = [
    (0, "`1234567890-=", "~!@#$%^&*()_+"),
    (3, "qwertyuiop[]\\", "QWERTYUIOP{}|"),
    (4, "asdfghjkl;'", 'ASDFGHJKL:"'),
    (5, "zxcvbnm,./", "ZXCVBNM<>?"),
]

# Leetspeak characters mapped to the letters they replace.
LEET_SUBSTITUTIONS = {
    "4": "a",
    "@": "a",
    "3": "e",
    "1": "i",
    "0": "o",
    "$": "s",
    "5": "s",
    "7": "t",
}

BRUTE_FORCE_COST = 1.0
JOIN_COST = log10(5)
MAX_COST = 100.0
SHORTEST_WORD, LONGEST_WORD = 2, 20
SEPARATORS = ("-", "_", " ")
YEARS = range(1920, 2040)

_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)
_UNLEET_TABLE = str.maketrans(LEET_SUBSTITUTIONS)
_KEY_POSITIONS = {
    key: (row, indent + 2 * column, is_shifted)
    for row, (indent, *layers) in enumerate(KEYBOARD_ROWS)
    for is_shifted, keys in enumerate(layers)
    for column, key in enumerate(keys)
}
_ADJACENT_KEY_OFFSETS = {(0, -2), (0, 2), (-1, -1), (-1, 1), (1, -1), (1, 1)}
_OFFSET_BY_KEY_PAIR = {
    (a, b): move
    for a, (row, column, _) in _KEY_POSITIONS.items()
    for b, (next_row, next_column, _) in _KEY_POSITIONS.items()
    if (move := (next_row - row, next_column - column)) in _ADJACENT_KEY_OFFSETS
}
_REPEAT_PATTERNS = re.compile(r"(.{1,32}?)\1++", re.DOTALL), re.compile(
    r"(.{2,32})\1++", re.DOTALL
)

_DAY = r"(?:[12]\d|3[01]|0?[1-9])"
_MONTH = r"(?:1[0-2]|0?[1-9])"
_YEAR = r"(?:19[2-9]\d|20[0-3]\d)"
_YEAR_PATTERN = re.compile(_YEAR, re.ASCII)
_DATE_PATTERNS = [
    re.compile(rf"{first}([-./_]?){second}\1{third}", re.ASCII)
    for year in (_YEAR, r"\d\d")
    for first, second, third in [
        (year, _MONTH, _DAY),
        (_DAY, _MONTH, year),
        (_MONTH, _DAY, year),
    ]
]


class Segment(NamedTuple):
    """A span of a value with its matched pattern and guess cost."""

    pattern: str
    start: int
    end: int
    cost: float


class GuessCostEstimator:
    """Estimate guess costs for an attacker who tries `COMMON_PASSWORDS`, then `ranked_words`."""

    def __init__(self, ranked_words: Iterable[str] = ()):
        vocabulary = dict.fromkeys(chain(COMMON_PASSWORDS, ranked_words))
        self._word_costs = {
            word: log10(rank) for rank, word in enumerate(vocabulary, start=2)
        }
        self._later_rank = {}.get

    def extended(self, fallback_rank: Callable[[str], int | None]) -> Self:
        """Return a copy that looks up out-of-vocabulary words with `fallback_rank`.

        The fallback ranks alphabetic words from 1. They are tried after the base vocabulary.
        """
        estimator = copy(self)
        estimator._later_rank = fallback_rank
        return estimator

    def unknown_words(self, value: str, cost_threshold: float = MAX_COST) -> list[str]:
        """Return the unknown words that could bring an `extended` estimate below `cost_threshold`.

        These are the words looked up when each is assumed to have fallback rank 1. That gives a
        lower bound on the cost at every position, so no real ranking searches further into the value.
        """
        candidates = set()
        min_word_cost = self._later_cost(1)

        @cache
        def may_beat_brute_force(word: str) -> bool:
            saving = BRUTE_FORCE_COST * len(word) - min_word_cost
            has_separator = (word + separator in value for separator in SEPARATORS)
            return saving > 0 or (saving + BRUTE_FORCE_COST > 0 and any(has_separator))

        def record_candidate(word: str) -> int | None:
            if not (word.isalpha() and may_beat_brute_force(word)):
                return None
            candidates.add(word)
            return 1

        return (
            sorted(candidates)
            if self.extended(record_candidate).cheapest(value)[0] < cost_threshold
            else []
        )

    def cheapest(self, value: str) -> tuple[float, list[Segment]]:
        """Return the minimum cost and its segmentation, adding `JOIN_COST` between segments.

        If the cost is `MAX_COST` or more, return `MAX_COST` and no segments.
        """
        runs = _find_repeats_and_walks(value)
        segments_by_end = defaultdict(list)
        run = next(runs, None)
        costs = {0: -JOIN_COST}
        backpointers = {}
        pos = brute_start = 0
        while pos < len(value):
            if costs[pos] < MAX_COST:
                for segment in chain(self._words(value, pos), _match_dates(value, pos)):
                    segments_by_end[segment.end].append(segment)
                while run and run[0] <= pos:
                    if run[0] == pos:
                        segments_by_end[run[1]].append(self._run_segment(value, *run))
                    run = next(runs, None)
            # Brute force has a constant cost per character, so only track its best start position.
            brute_cost = costs[brute_start] + BRUTE_FORCE_COST * (pos - brute_start)
            brute_start = pos if costs[pos] < brute_cost else brute_start
            can_step = min(costs[pos], brute_cost) < MAX_COST
            pos = pos + 1 if can_step else min(segments_by_end, default=len(value))
            brute_segment = Segment(
                "brute_force", brute_start, pos, BRUTE_FORCE_COST * (pos - brute_start)
            )
            backpointers[pos] = min(
                [brute_segment, *segments_by_end.pop(pos, ())],
                key=lambda s: costs[s.start] + s.cost,
            )
            costs[pos] = (
                costs[backpointers[pos].start] + JOIN_COST + backpointers[pos].cost
            )
        if (cost := costs[pos]) >= MAX_COST:
            return MAX_COST, []
        segments = []
        while pos:
            segments.append(backpointers[pos])
            pos = backpointers[pos].start
        return max(0.0, cost), segments[::-1]

    def matches(self, value: str) -> Iterator[Segment]:
        """Yield every pattern match in the value."""
        for start in range(len(value)):
            yield from chain(self._words(value, start), _match_dates(value, start))
        yield from (
            self._run_segment(value, *run) for run in _find_repeats_and_walks(value)
        )

    def _words(self, value: str, start: int) -> Iterator[Segment]:
        """Yield dictionary matches at `start`, allowing leetspeak and a trailing separator."""
        lowered = value[start : start + LONGEST_WORD].translate(_LOWERCASE_TABLE)
        for spelling, leet_cost in {
            lowered.translate(_UNLEET_TABLE): log10(4),
            lowered: 0.0,
        }.items():
            for end in range(start + SHORTEST_WORD, start + len(spelling) + 1):
                if (cost := self._word_cost(spelling[: end - start])) is not None:
                    cost += leet_cost + _capitalization_cost(value[start:end])
                    yield Segment("word", start, end, cost)
                    if value[end : end + 1] in SEPARATORS:
                        yield Segment("word", start, end + 1, cost + log10(3))

    def _word_cost(self, word: str) -> float | None:
        if word in self._word_costs:
            return self._word_costs[word]
        return self._later_cost(rank) if (rank := self._later_rank(word)) else None

    def _later_cost(self, rank: int) -> float:
        return log10(1 + len(self._word_costs) + rank)

    def _run_segment(self, value: str, start: int, end: int, period: int) -> Segment:
        if not period:
            return Segment(
                "keyboard_walk", start, end, _keyboard_walk_cost(value[start:end])
            )
        base_cost = self.cheapest(value[start : start + period])[0]
        return Segment("repeat", start, end, base_cost + log10((end - start) / period))


def _match_dates(value: str, start: int) -> Iterator[Segment]:
    if value[start].isdigit():
        if year := _YEAR_PATTERN.match(value, start):
            yield Segment("date", *year.span(), log10(len(YEARS)))
        for date in filter(
            None, (pattern.match(value, start) for pattern in _DATE_PATTERNS)
        ):
            yield Segment(
                "date", *date.span(), log10(365 * len(YEARS) * (4 if date[1] else 1))
            )


def _find_repeats_and_walks(value: str) -> Iterator[tuple[int, int, int]]:
    """Return sorted (start, end, period) tuples for repeats and keyboard walks.

    Keyboard walks span at least three keys and have a period of 0.
    """
    adjacency_mask = bytes(map(_OFFSET_BY_KEY_PAIR.__contains__, pairwise(value)))
    walks = (
        (walk.start(), walk.end() + 1, 0)
        for walk in re.finditer(b"\x01{2,}", adjacency_mask)
    )
    repeats = (
        ((*match.span(), len(match[1])) for match in r.finditer(value))
        for r in _REPEAT_PATTERNS
    )
    return merge(walks, *repeats)


def _keyboard_walk_cost(keys: str) -> float:
    """Return the cost of guessing a walk's starting key, length, turns and shifted keys."""
    steps = [_OFFSET_BY_KEY_PAIR[pair] for pair in pairwise(keys)]
    n_turns = sum(a != b for a, b in pairwise(steps))
    turn_cost = _log10_binomial(len(steps) - 1, n_turns) + n_turns * log10(
        len(_ADJACENT_KEY_OFFSETS) - 1
    )
    shift_cost = _shift_variants_cost(
        sum(_KEY_POSITIONS[key][2] for key in keys), len(keys)
    )
    return (
        log10(len(_KEY_POSITIONS) / 2 * len(_ADJACENT_KEY_OFFSETS) * len(steps))
        + turn_cost
        + shift_cost
    )


def _capitalization_cost(word: str) -> float:
    n_capitals = sum(character in ascii_uppercase for character in word)
    if n_capitals == 1 and word[0] in ascii_uppercase:
        return log10(2)
    return _shift_variants_cost(n_capitals, len(word))


def _shift_variants_cost(n_shifted: int, length: int) -> float:
    """Return the cost of guessing which characters were typed with the shift key."""
    return log10(2) + _log10_binomial(length, n_shifted) if n_shifted else 0.0


def _log10_binomial(n: int, k: int) -> float:
    return (lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1)) / log(10)
