"""Brute-force reference implementations of the text operations."""

import re
import unicodedata


def normalize_text(text: str) -> str:
    base_chars = [
        c
        for c in unicodedata.normalize("NFD", text)
        if not unicodedata.category(c).startswith("M")
    ]
    return "".join(base_chars).lower().strip(" ")


def words(text: str | None) -> list[str]:
    return re.findall("[a-z0-9]+", normalize_text(text or ""))


def edit_distance(source: str, target: str, max_distance: int) -> int | None:
    """Return the Levenshtein distance, or None if it exceeds `max_distance`."""
    if abs(len(source) - len(target)) > max_distance:
        return None
    costs = list(range(len(target) + 1))
    for row, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [row]
        for column, target_char in enumerate(target, 1):
            costs.append(
                min(
                    prev_costs[column] + 1,
                    costs[-1] + 1,
                    prev_costs[column - 1] + (source_char != target_char),
                )
            )
        if min(costs) > max_distance:
            return None
    return costs[-1] if costs[-1] <= max_distance else None


def find_nearest_match(
    text: str, candidates: list[tuple[str, str]], max_distance: int
) -> tuple[int, str] | None:
    """Return the distance and label of the nearest (text, label) candidate within `max_distance`, or None."""
    matches = [
        (edit_distance(text, candidate, max_distance), label)
        for candidate, label in candidates
    ]
    return min((match for match in matches if match[0] is not None), default=None)
