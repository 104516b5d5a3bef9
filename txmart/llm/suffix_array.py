"""Suffix array and longest common prefix (LCP) array construction for a single text shard."""

import numpy as np

from txmart.llm.arrays import run_start_mask
from txmart.llm.words import read_uint64_windows

# Two ranks and a position pack into one 64-bit integer, so each refinement pass is a plain integer sort.
_BITS = 21
MAX_BYTES = 2**_BITS - 2

_INITIAL_DEPTH = 5
_LANE = 64


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Build the suffix array of a byte array by prefix doubling (Larsson and Sadakane, 2007).

    Suffixes that match up to the current depth form a group, ranked by its position in the array. Each pass doubles
    the depth by sorting each group on the ranks `depth` bytes ahead, skipping groups that contain a single suffix.
    """
    size = len(data)
    if size > MAX_BYTES:
        raise ValueError(f"a shard holds at most {MAX_BYTES} bytes")
    suffix_array = np.empty(size, np.int32)
    rank = np.zeros(size + 1, np.int32)
    indices = suffixes = np.arange(size)
    prefixes = (
        read_uint64_windows(data)[:size].byteswap() >> 8 * (8 - _INITIAL_DEPTH)
    ).view(np.int64)
    keys = prefixes << 2 | np.minimum(size - 1 - suffixes, 3)
    depth = _INITIAL_DEPTH
    while len(indices):
        keys = keys << _BITS | suffixes
        keys.sort()
        suffixes = keys & (2**_BITS - 1)
        is_group_start = run_start_mask(keys >> _BITS)
        suffix_array[indices] = suffixes
        rank[suffixes] = np.maximum.accumulate(indices * is_group_start) + 1
        unsorted = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        indices = indices[unsorted]
        suffixes = suffixes[unsorted]
        next_rank = rank.take(suffixes + depth, mode="clip") + (
            suffixes + depth <= size
        )
        keys = rank[suffixes].astype(np.int64) << _BITS | next_rank
        depth = 2 * depth
    return suffix_array


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return each suffix's common prefix length with its predecessor, capped at `limit` (Kasai et al., 2001).

    In text order the LCP drops by at most one per position, so each comparison resumes where the last one stopped.
    To vectorize the scan, the text is split into short lanes that advance in lockstep, comparing eight bytes at a time.
    """
    size = len(data)
    blocks = read_uint64_windows(data)
    predecessors = np.empty(size, np.int32)
    permuted_lcp = np.empty(size, np.int32)
    predecessors[suffix_array[1:]], predecessors[suffix_array[:1]] = (
        suffix_array[:-1],
        size,
    )
    lcp = np.zeros(-(-size // _LANE), np.int64)
    for step in range(min(_LANE, size)):
        current = np.arange(step, size, _LANE)
        previous = predecessors[step::_LANE].astype(np.int64)
        max_lcp = np.minimum(size - np.maximum(current, previous), limit)
        lcp = np.minimum(np.maximum(lcp[: len(current)] - 1, 0), max_lcp)
        matched_bytes = _count_matching_bytes(blocks, current + lcp, previous + lcp)
        lcp += matched_bytes
        active = np.flatnonzero((matched_bytes == 8) & (lcp < max_lcp))
        while len(active):
            matched_bytes = _count_matching_bytes(
                blocks, current[active] + lcp[active], previous[active] + lcp[active]
            )
            lcp[active] += matched_bytes
            active = active[(matched_bytes == 8) & (lcp[active] < max_lcp[active])]
        permuted_lcp[step::_LANE] = lcp = np.minimum(lcp, max_lcp)
    return permuted_lcp[suffix_array]


def _count_matching_bytes(
    blocks: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the matching leading bytes, up to eight, at each pair of positions."""
    difference = blocks[left] ^ blocks[right]
    return np.bitwise_count(~difference & (difference - np.uint64(1))) >> 3
