"""Estimate password strength in bits (log2 of the guess count) against a pattern-aware attacker.

Based on Wheeler, "zxcvbn: Low-Budget Password Strength Estimation". Each substring that matches a
dictionary word, date, repeat or keyboard walk is assigned a cost, with brute force as the fallback
for any character. Dynamic programming then finds the minimum-cost segmentation of the value.
"""

import math
import re
import string
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

MAX_WORD_LENGTH = 24

# Added to each pattern match to account for guessing the pattern type.
SEGMENT_PENALTY_BITS = 2.0

# Rows of a US keyboard, each about half a key to the right of the one above.
KEYBOARD_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")

# Map leetspeak digits and symbols back to letters.
_LEET_TABLE = str.maketrans("013457@$!", "oieastasi")
_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

_KEY_POSITIONS = {
    key: (y, x + y / 2)
    for y, row in enumerate(KEYBOARD_ROWS)
    for x, key in enumerate(row)
}
_YEAR = r"(?:19|20)\d\d"
_MONTH = r"(?:0[1-9]|1[0-2])"
_DAY = r"(?:0[1-9]|[12]\d|3[01])"
_DATE_ORDERS = ((_YEAR, _MONTH, _DAY), (_DAY, _MONTH, _YEAR), (_MONTH, _DAY, _YEAR))
_DATE_PATTERNS = {
    re.compile(f"(?=({_YEAR}))"): 200,
    **{
        re.compile(f"(?=({'[-./_]?'.join(order)}))"): 200 * 366 * 3
        for order in _DATE_ORDERS
    },
}
_REPEAT_PATTERN = re.compile(rf"(.{{1,{MAX_WORD_LENGTH}}}?)\1+")


class Segment(NamedTuple):
    """The span ``[start, end)`` of a value, with its pattern type and cost in bits."""

    start: int
    end: int
    kind: str
    bits: float


def guess_bits(value: str, ranks: Mapping[str, int]) -> float:
    """Return the minimum segmentation cost. ``ranks`` maps lowercase words to 1-based ranks."""
    return sum(
        (segment.bits for segment in find_min_cost_segmentation(value, ranks)), 0.0
    )


def find_min_cost_segmentation(value: str, ranks: Mapping[str, int]) -> list[Segment]:
    """Split the value into the segments with the lowest total cost."""
    segments_by_end = defaultdict(list)
    for segment in pieces(value, ranks):
        segments_by_end[segment.end].append(segment)
    costs, backpointers = [0.0], [None]
    for end in range(1, len(value) + 1):
        best = min(
            segments_by_end[end],
            key=lambda segment: costs[segment.start] + segment.bits,
        )
        costs.append(costs[best.start] + best.bits)
        backpointers.append(best)
    path, end = [], len(value)
    while end:
        path.append(backpointers[end])
        end = path[-1].start
    return path[::-1]


def pieces(value: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    """Yield all candidate segments. Brute-force cost is additive, so it is emitted per character."""
    bits_per_char = math.log2(_alphabet_size(value))
    yield from (
        Segment(i, i + 1, "brute_force", bits_per_char) for i in range(len(value))
    )
    for kind, matches in (
        ("word", _words(value, ranks)),
        ("date", _match_dates(value)),
        ("repeat", _match_repeats(value, ranks)),
        ("walk", _match_sequences(value.translate(_LOWERCASE_TABLE))),
    ):
        yield from (
            Segment(start, end, kind, bits + SEGMENT_PENALTY_BITS)
            for start, end, bits in matches
        )


def _alphabet_size(value: str) -> int:
    sizes = {"[a-z]": 26, "[A-Z]": 26, "[0-9]": 10, "[^a-zA-Z0-9]": 33}
    return max(
        sum(size for pattern, size in sizes.items() if re.search(pattern, value)), 1
    )


def _words(value: str, ranks: Mapping[str, int]) -> Iterator[tuple[int, int, float]]:
    lowered = value.translate(_LOWERCASE_TABLE)
    for variant in dict.fromkeys([lowered, lowered.translate(_LEET_TABLE)]):
        for start in range(len(value)):
            for end in range(start + 3, min(start + MAX_WORD_LENGTH, len(value)) + 1):
                if rank := ranks.get(variant[start:end]):
                    token = value[start:end]
                    n_substitutions = sum(
                        a != b for a, b in zip(token, variant[start:end])
                    )
                    is_all_caps = token.isupper() and token.isalpha()
                    yield start, end, math.log2(rank) + (
                        1 if is_all_caps else n_substitutions
                    )


def _match_dates(value: str) -> Iterator[tuple[int, int, float]]:
    for pattern, n_dates in _DATE_PATTERNS.items():
        yield from (
            (*match.span(1), math.log2(n_dates)) for match in pattern.finditer(value)
        )


def _match_repeats(
    value: str, ranks: Mapping[str, int]
) -> Iterator[tuple[int, int, float]]:
    for match in _REPEAT_PATTERN.finditer(value):
        yield *match.span(), guess_bits(match[1], ranks) + math.log2(
            len(match[0]) / len(match[1])
        )


def _match_sequences(value: str) -> Iterator[tuple[int, int, float]]:
    """Match keyboard walks and alphabetical sequences, penalising each change of direction."""
    for step_fn in (_keyboard_step, _alphabet_step):
        steps = [step_fn(a, b) for a, b in zip(value, value[1:])]
        start = 0
        for last, step in enumerate([*steps, None]):
            if step is None:
                run = steps[start:last]
                if len(run) >= 2:
                    turns = 1 + sum(a != b for a, b in zip(run, run[1:]))
                    yield start, last + 1, math.log2(
                        len(_KEY_POSITIONS) * len(run)
                    ) + 2 * turns
                start = last + 1


def _keyboard_step(a: str, b: str) -> tuple[float, float] | None:
    if a == b or a not in _KEY_POSITIONS or b not in _KEY_POSITIONS:
        return None
    step = (
        _KEY_POSITIONS[b][0] - _KEY_POSITIONS[a][0],
        _KEY_POSITIONS[b][1] - _KEY_POSITIONS[a][1],
    )
    return step if max(map(abs, step)) <= 1 else None


def _alphabet_step(a: str, b: str) -> int | None:
    return ord(b) - ord(a) if abs(ord(b) - ord(a)) == 1 else None
