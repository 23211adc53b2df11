"""Depth-limited radix sort for finding suffixes that share a prefix."""

import numpy as np

from claimloom.llm.batches import run_start_mask


def find_repeated_suffixes(
    data: np.ndarray, starts: np.ndarray, group_ids: np.ndarray, depth: int
) -> np.ndarray:
    """Return the ``starts`` whose next ``depth`` bytes in ``data`` equal those of an earlier entry in ``starts``.

    ``group_ids`` is the initial partitioning: suffixes in different groups are known to differ. This is a
    most-significant-digit radix sort. Each pass sorts every group by its next digit (as many bytes as fit in a 64-bit
    key alongside the group id), splits it where the digit changes, and drops singleton groups. At ``depth``, the
    remaining groups are exactly the duplicate windows. The sort is stable, so each starts with its first occurrence.
    """
    uint64_view = np.ndarray(
        len(data), ">u8", np.append(data, np.zeros(7, np.uint8)), strides=1
    )
    sorted_depth = 0
    is_group_start = np.ones(len(starts), bool)
    while sorted_depth < depth and len(starts):
        digit_bits = 8 * min(
            (64 - int(group_ids.max() + 1).bit_length()) // 8, depth - sorted_depth
        )
        digits = uint64_view[starts + sorted_depth] >> (64 - digit_bits)
        keys = group_ids.astype(np.uint64) << digit_bits | digits
        order = keys.argsort(kind="stable")
        is_group_start = run_start_mask(keys[order])
        is_tied = non_singleton_mask(is_group_start)
        starts = starts[order[is_tied]]
        is_group_start = is_group_start[is_tied]
        group_ids = is_group_start.cumsum()
        sorted_depth += digit_bits // 8
    return starts[~is_group_start]


def non_singleton_mask(is_group_start: np.ndarray) -> np.ndarray:
    """Given a mask of group starts, return a mask of the elements in groups of two or more."""
    return ~(is_group_start & np.roll(is_group_start, -1))
