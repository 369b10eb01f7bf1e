"""Edit distance by Myers' bit-parallel method: one column of the table is one integer."""

from __future__ import annotations


def _masks(pattern: str) -> dict[str, int]:
    masks: dict[str, int] = {}
    for i, char in enumerate(pattern):
        masks[char] = masks.get(char, 0) | 1 << i
    return masks


def distance(a: str, b: str) -> int:
    """Least insertions, deletions and substitutions that turn `a` into `b`."""
    if not a or not b:
        return len(a) + len(b)
    masks, top, full = _masks(a), 1 << (len(a) - 1), (1 << len(a)) - 1
    plus, minus, score = full, 0, len(a)
    for char in b:
        match = masks.get(char, 0)
        diagonal = (((match & plus) + plus) ^ plus) | match | minus
        up = minus | ~(diagonal | plus) & full
        down = plus & diagonal
        if up & top:
            score += 1
        elif down & top:
            score -= 1
        up = up << 1 | 1
        down <<= 1
        plus = (down | ~(diagonal | up)) & full
        minus = up & diagonal & full
    return score


def search(pattern: str, text: str, masks: dict[str, int] | None = None) -> tuple[int, int]:
    """(distance, end) of the place in `text` nearest to `pattern`; the first end of several."""
    masks = _masks(pattern) if masks is None else masks
    if not pattern:
        return 0, 0
    top, full = 1 << (len(pattern) - 1), (1 << len(pattern)) - 1
    plus, minus, score = full, 0, len(pattern)
    best = (score, 0)
    for end, char in enumerate(text, 1):
        match = masks.get(char, 0)
        diagonal = (((match & plus) + plus) ^ plus) | match | minus
        up = minus | ~(diagonal | plus) & full
        down = plus & diagonal
        if up & top:
            score += 1
        elif down & top:
            score -= 1
            if score < best[0]:
                best = (score, end)
        up <<= 1
        down <<= 1
        plus = (down | ~(diagonal | up)) & full
        minus = up & diagonal & full
    return best
