"""Brute-force reference implementations of the corpus operators."""

import re
import string
from collections import Counter, defaultdict
from fractions import Fraction

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER))


def find_similar_pairs(sets: list[set], similarity: float) -> list[tuple[int, int]]:
    """Return all (later, earlier) index pairs whose exact Jaccard similarity meets the threshold."""
    threshold = Fraction(str(similarity))
    inverted_index = defaultdict(list)
    pairs = []
    for later, items in enumerate(sets):
        overlap_counts = Counter(
            earlier for item in items for earlier in inverted_index[item]
        )
        for earlier, overlap in overlap_counts.items():
            union_size = len(items) + len(sets[earlier]) - overlap
            if overlap * threshold.denominator >= union_size * threshold.numerator:
                pairs.append((later, earlier))
        for item in items:
            inverted_index[item].append(later)
    return pairs


def removed_lines(
    texts: dict[int, str | None], similarity: float
) -> dict[int, list[int]]:
    word_sets = {
        (doc_id, line_no): set(words(line))
        for doc_id in sorted(texts)
        for line_no, line in enumerate((texts[doc_id] or "").split("\n"))
    }
    line_keys = list(word_sets)
    removed = {doc_id: [] for doc_id in texts}
    for later in sorted(
        {later for later, _ in find_similar_pairs(list(word_sets.values()), similarity)}
    ):
        removed[line_keys[later][0]].append(line_keys[later][1])
    return removed


def shingles(text: str | None, width: int) -> set[tuple]:
    tokens = words(text)
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def components(ids: list[int], edges: list[tuple[int, int]]) -> dict[int, int]:
    parent = {node: node for node in ids}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in ids}


def find_near_duplicates(
    texts: dict[int, str | None], width: int, similarity: float
) -> list[tuple]:
    ids = list(texts)
    shingle_sets = [shingles(text, width) for text in texts.values()]
    component_ids = components(
        ids, [(ids[a], ids[b]) for a, b in find_similar_pairs(shingle_sets, similarity)]
    )
    return [
        (i, len(items), component_ids[i], component_ids[i] == i)
        for i, items in zip(ids, shingle_sets)
    ]


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]
