"""Suffix array search for long substrings shared by multiple token streams."""

import numpy as np

from tallydesk.llm.ragged import Ragged, run_offsets


def sort_suffixes(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` tokens using prefix doubling (Manber and Myers, 1993).

    Returns the suffix array and a rank for each entry. Suffixes with the same prefix share a rank
    and are ordered by position.
    """
    ranks = tokens.astype(np.int64) + 1
    prefix_length = 1
    while prefix_length < depth:
        step = min(prefix_length, depth - prefix_length)
        rank_pairs = ranks * (ranks.max(initial=0) + 1)
        rank_pairs[:-step] += ranks[step:]
        ranks = np.unique(rank_pairs, return_inverse=True)[1] + 1
        prefix_length += step
    ranks, suffixes = np.divmod(
        np.sort(ranks * len(ranks) + np.arange(len(ranks))), len(ranks)
    )
    return suffixes, ranks


def repeat_support(streams: Ragged, length: int) -> np.ndarray:
    """Return, per token, the maximum stream count of any ``length``-token substring covering it."""
    return covering_support(support_by_start(streams, length), length)


def support_by_start(streams: Ragged, length: int) -> np.ndarray:
    """Count the streams that contain the ``length``-token substring starting at each position.

    Streams are concatenated with a unique sentinel after each, so no repeat spans two streams. Any
    longer repeat is covered by its ``length``-token substrings, so sorting stops at that depth.
    """
    concatenated = streams.padded(1, 0)
    sentinel_idx = concatenated.offsets[1:] - 1
    concatenated.values[sentinel_idx] = (
        streams.values.max(initial=0) + 1 + np.arange(len(streams))
    )
    suffixes, ranks = sort_suffixes(concatenated.values, length)
    stream_ids = np.repeat(np.arange(len(streams)), concatenated.lengths)[suffixes]
    first_per_stream = run_offsets(ranks * len(streams) + stream_ids)[:-1]
    start_support = np.empty(len(suffixes), dtype=np.int32)
    start_support[suffixes] = np.bincount(ranks[first_per_stream])[ranks]
    return np.delete(start_support, sentinel_idx)


def covering_support(start_support: np.ndarray, length: int) -> np.ndarray:
    """Return, per token, the maximum support of any ``length``-token substring covering it."""
    max_support = start_support.copy()
    for offset in range(1, length):
        np.maximum(
            max_support[offset:], start_support[:-offset], out=max_support[offset:]
        )
    return max_support
