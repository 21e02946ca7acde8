"""Suffix arrays by induced sorting (SA-IS; Nong, Zhang and Chan, 2009), and their LCP arrays.

The standard algorithm induces one suffix at a time. This vectorized version reads all suffixes up
to the next empty slot as one block and inserts their predecessors together. The resulting order
is the same, and each slot is still read once per scan.
"""

import numpy as np

from tallydesk.llm.ragged import lengths_to_offsets, concat_ranges, run_offsets


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic suffix order."""
    text = np.zeros(len(data) + 1, dtype=np.uint16)
    np.add(data, 1, out=text[:-1], dtype=np.uint16)
    return _sort_suffixes(text)[1:]


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text terminated by a unique zero sentinel."""
    if len(text) == 1:
        return np.zeros(1, dtype=np.int32)
    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    buckets = _Buckets(text, is_s_type)
    by_substring = buckets.induce(
        lms_positions[text[lms_positions].argsort(kind="stable")]
    )
    sorted_lms = by_substring[is_lms.take(by_substring)]
    names = _name_lms_substrings(
        text, lms_positions, np.cumsum(is_lms, dtype=np.int32)[sorted_lms] - 1
    )
    if int(names.max()) + 1 < len(names):
        sorted_lms = lms_positions[_sort_suffixes(names)]
    return buckets.induce(sorted_lms)


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next). A run of equal symbols shares one type."""
    runs = run_offsets(text)
    symbols = text[runs[:-1]]
    return np.repeat(np.append(symbols[:-1] < symbols[1:], True), np.diff(runs))


def _name_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Assign integer names to the LMS (leftmost S-type) substrings, given their sorted ``order``.

    Equal substrings share a name. In text order, the names form the reduced text for recursion.
    """
    starts = lms_positions[order]
    lengths = (np.diff(lms_positions, append=len(text) - 1) + 1)[order]
    same_length = np.flatnonzero(lengths[1:] == lengths[:-1])
    is_new = np.ones(len(order) - 1, dtype=bool)
    if len(same_length):
        left, right = (
            text[concat_ranges(starts[same_length + n], lengths[same_length])]
            for n in (0, 1)
        )
        is_new[same_length] = np.logical_or.reduceat(
            left != right, lengths_to_offsets(lengths[same_length])[:-1]
        )
    names = np.empty(len(order), dtype=np.min_scalar_type(np.count_nonzero(is_new)))
    names[order] = lengths_to_offsets(is_new)
    return names


class _Buckets:
    """Suffix array buckets, one per symbol, with L-type suffixes before S-type suffixes."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray):
        alphabet_size = int(text.max()) + 1
        sizes = np.bincount(
            2 * text.astype(np.int64) + is_s_type, minlength=2 * alphabet_size
        )
        self._text = text
        self._edges = lengths_to_offsets(sizes)[::2]
        self._holds_smaller = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
        # Each suffix's preceding symbol if that position is L-type (respectively S-type), else 0.
        self._larger_before = np.roll(text * ~is_s_type, 1)
        self._smaller_before = np.roll(text * is_s_type, 1)

    def induce(self, sorted_lms: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from an ordering of the LMS suffixes."""
        sentinel_index = len(self._text) - 1
        slots = np.zeros(len(self._text), dtype=np.int32)
        counts = np.bincount(self._text[sorted_lms], minlength=len(self._edges) - 1)
        slots[concat_ranges(self._edges[1:] - counts, counts)] = sorted_lms
        _scan(slots, ~self._holds_smaller, self._edges[:-1].copy(), self._larger_before)
        # Repeat the scan from right to left. The sentinel is never induced, so exclude it.
        reversed_slots = slots[:0:-1].copy()
        tails = sentinel_index + 1 - self._edges[1:]
        _scan(reversed_slots, self._holds_smaller[:0:-1], tails, self._smaller_before)
        return np.append(np.int32(sentinel_index), reversed_slots[::-1])


def _scan(
    slots: np.ndarray, is_empty: np.ndarray, heads: np.ndarray, prev_symbols: np.ndarray
) -> None:
    """Scan ``slots`` left to right, inserting each suffix's predecessor at its bucket's head."""
    flags = bytearray(is_empty.tobytes() + b"\x01")
    is_empty = np.frombuffer(flags, dtype=bool)
    start = 0
    while start < len(slots):
        block = slots[start : flags.index(1, start)]
        start += len(block)
        symbols = prev_symbols.take(block)
        order = symbols.argsort(kind="stable")[len(block) - np.count_nonzero(symbols) :]
        symbols = symbols.take(order).astype(np.int64)
        # An index in the sorted block minus the start of its symbol's run is its offset in the run.
        indices = np.arange(len(order))
        next_free = heads.take(symbols)
        heads[symbols[::-1]] = (next_free - indices)[::-1]
        targets = heads.take(symbols) + indices
        heads[symbols] = targets + 1
        slots[targets] = block.take(order) - 1
        is_empty[targets] = False


def permuted_lcp_array(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return each suffix's common prefix length with its sorted predecessor, in text order.

    If the same byte precedes both suffixes, the length is one less than at the previous text
    position. Only the remaining (irreducible) values are computed by direct comparison
    (Kärkkäinen, Manzini and Puglisi, 2009), eight bytes at a time.
    """
    size = len(data)
    predecessors = np.empty(size, dtype=np.int32)
    predecessors[suffixes] = np.append(size, suffixes)[:-1]
    prev_bytes = np.append(np.int16(-1), data)
    pending = np.flatnonzero(prev_bytes[:-1] != prev_bytes.take(predecessors))
    words = np.ndarray(size + 1, "<u8", data.tobytes() + bytes(8), strides=1)
    match_ends = np.zeros(size, dtype=np.int32)
    left, right = pending, predecessors[pending]
    while len(pending):
        diff_bits = words[left] ^ words[right]
        matched_bytes = np.bitwise_count((diff_bits - 1) & ~diff_bits) >> 3
        matched_bytes = np.minimum(matched_bytes, size - np.maximum(left, right))
        match_ends[pending] = left + matched_bytes
        full_matches = np.flatnonzero(matched_bytes == 8)
        pending = pending[full_matches]
        left = left[full_matches] + 8
        right = right[full_matches] + 8
    return np.maximum.accumulate(match_ends) - np.arange(size, dtype=np.int32)
