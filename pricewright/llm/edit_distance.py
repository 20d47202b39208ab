"""Bounded Levenshtein distance using a banded bit-parallel algorithm.

See Hyyrö, "A Bit-Vector Algorithm for Computing Levenshtein and Damerau Edit Distances" (2003).
"""


def is_within_edit_distance(first: str, second: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two strings is at most ``max_edits``."""
    if abs(len(first) - len(second)) > max_edits:
        return False
    common_length = _common_prefix_length(first, second)
    first = first[common_length:][::-1]
    second = second[common_length:][::-1]
    common_length = _common_prefix_length(first, second)
    shorter, longer = sorted((first[common_length:], second[common_length:]), key=len)

    # Bit b of a vector maps to row (column - max_edits + b) of the DP matrix, so the band moves
    # down one row per column. The distance is tracked along the diagonal ending in the last cell.
    # As in the paper, vp/vn and hp/hn mark positive/negative vertical and horizontal deltas, and
    # d0 marks zero diagonal deltas.
    band_mask = (1 << 2 * max_edits + 1) - 1
    distance = len(longer) - len(shorter)
    diagonal_bit = 1 << max_edits + distance
    vp, vn = band_mask >> max_edits << max_edits, 0
    char_masks: dict[str, tuple[int, int]] = {}
    for column in range(-max_edits, len(shorter)):
        if column + max_edits < len(longer):
            next_char = longer[column + max_edits]
            char_mask, last_column = char_masks.get(next_char, (0, column))
            char_masks[next_char] = (char_mask >> column - last_column) | (
                1 << 2 * max_edits
            ), column
        if column < 0:
            continue
        char_mask, last_column = char_masks.get(shorter[column], (0, column))
        match_mask = char_mask >> column - last_column
        d0 = ((((match_mask & vp) + vp) ^ vp) | match_mask | vn) & band_mask
        if not d0 & diagonal_bit:
            distance += 1
            if distance > max_edits:
                return False
        hp, hn = vn | ~(d0 | vp), d0 & vp
        vp = (hn | ~((d0 >> 1) | hp)) & band_mask
        vn = (d0 >> 1) & hp
    return True


def _common_prefix_length(first: str, second: str) -> int:
    low, high = 0, min(len(first), len(second))
    while low < high:
        middle = (low + high + 1) // 2
        if first[low:middle] == second[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low
