"""Suffix array and longest common prefix (LCP) array construction for a single shard of text."""

import numpy as np

from tilth.llm.arrays import sliding_byte_view, in_duplicate_run, run_starts

# Two ranks and a position have to fit into one 64-bit sort key.
POSITION_BITS = 21
LANE_BYTES = 128


def build_suffix_array(text: bytes) -> np.ndarray:
    """Return suffix start positions in lexicographic order, using prefix doubling (Larsson and Sadakane, 2007).

    Suffixes that share their first ``depth`` bytes form a group. Sorting a group by the ranks of the suffixes
    ``depth`` bytes ahead doubles its depth. Singleton groups are final and are skipped in later passes.
    """
    size = len(text)
    if size >> POSITION_BITS:
        raise ValueError(f"a shard has to be shorter than {1 << POSITION_BITS} bytes")
    suffix_array = np.empty(size, np.int64)
    rank = np.zeros(size + 1, np.int32)
    keys, depth = _pack_prefix_keys(text)
    unsorted_indices = starts = np.arange(size)
    while len(unsorted_indices):
        packed = keys << POSITION_BITS | starts
        packed.sort()
        suffix_array[unsorted_indices] = starts = packed & (1 << POSITION_BITS) - 1
        is_group_start = run_starts(packed >> POSITION_BITS)
        rank[starts] = group_ranks = (
            np.maximum.accumulate(unsorted_indices * is_group_start) + 1
        )
        tied = np.flatnonzero(in_duplicate_run(is_group_start))
        unsorted_indices = unsorted_indices[tied]
        starts = starts[tied]
        keys = group_ranks[tied] << POSITION_BITS | rank[starts + depth]
        depth *= 2
    return suffix_array


def _pack_prefix_keys(text: bytes) -> tuple[np.ndarray, int]:
    """Pack each suffix's leading bytes as digits over the shard's alphabet. Return the keys and the prefix length."""
    data = np.frombuffer(text, np.uint8)
    digits = np.cumsum(np.bincount(data, minlength=256) > 0)
    symbols = digits[data]
    base = max(2, int(digits[-1]) + 1)
    keys, depth = symbols.copy(), 1
    while base ** (depth + 1) <= 1 << 2 * POSITION_BITS:
        keys *= base
        keys[:-depth] += symbols[depth:]
        depth += 1
    return keys, depth


def build_lcp_array(
    text: bytes, suffix_array: np.ndarray, max_length: int
) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``max_length`` (Kasai et al., 2001).

    In text order, the LCP decreases by at most one per position, so each comparison resumes where the last one
    ended. The text is split into lanes that are processed in vectorised steps, comparing eight bytes at a time.
    """
    size = len(text)
    previous = np.full(size, size)
    previous[suffix_array[1:]] = suffix_array[:-1]
    limit = np.minimum(max_length, size - np.maximum(np.arange(size), previous))
    words = sliding_byte_view(text + bytes(8), "<u8").copy()
    lengths = np.zeros(size, np.int32)
    pos = np.arange(0, size, LANE_BYTES)
    lane_end = np.minimum(pos + LANE_BYTES, size)
    lcp = np.zeros(len(pos), np.int64)
    while len(pos):
        difference = words[pos + lcp] ^ words[previous[pos] + lcp]
        equal_bytes = np.bitwise_count(~difference & difference - np.uint64(1)) >> 3
        lane_limit = limit[pos]
        lengths[pos] = lcp = np.minimum(lcp + equal_bytes, lane_limit)
        is_final = (equal_bytes < 8) | (lcp == lane_limit)
        pos = pos + is_final
        lcp = np.maximum(lcp - is_final, 0)
        if not (is_active := pos < lane_end).all():
            pos = pos[is_active]
            lane_end = lane_end[is_active]
            lcp = lcp[is_active]
    return lengths[suffix_array]
