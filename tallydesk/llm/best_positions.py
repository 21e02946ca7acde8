"""Top-k retrieval over impact lists using the Best Position Algorithm (Akbarinia et al., 2007).

Scoring a document marks its position in each of the query's lists as seen. A list's best position
is the end of its contiguous prefix of seen positions, which often extends far beyond the last
sorted access. The impacts just after the best positions sum to an upper bound on the score of any
unseen document. Scanning resumes from there, so no position is visited twice.
"""

from typing import NamedTuple

import numpy as np

from tallydesk.llm.ragged import Ragged, lengths_to_offsets, concat_ranges


class Hits(NamedTuple):
    """Documents and scores in descending score order, plus the number of documents ``visited``."""

    docs: np.ndarray
    scores: np.ndarray
    visited: int


class ImpactLists:
    """Posting lists sorted by descending impact, with an index from document to list positions.

    Each row of ``docs`` holds one list's document ids, ascending and less than ``doc_count``.
    ``impacts`` holds each posting's score contribution, which must be non-negative.
    """

    def __init__(self, docs: Ragged, impacts: np.ndarray, doc_count: int):
        list_ids = np.repeat(np.arange(len(docs)), docs.lengths)
        by_impact = np.lexsort((-impacts, list_ids))
        self._offsets = docs.offsets
        self._docs = docs.values[by_impact]
        self._impacts = impacts[by_impact]
        by_doc = np.argsort(
            self._docs.astype(np.min_scalar_type(doc_count)), kind="stable"
        )
        self._positions = Ragged(
            by_doc, lengths_to_offsets(np.bincount(self._docs, minlength=doc_count))
        )
        self._position_lists = list_ids[by_doc]

    def best(self, list_ids: np.ndarray, k: int, external_scores: np.ndarray) -> Hits:
        """Return the top ``k`` documents by positive total impact over ``list_ids``.

        Ties go to the lowest document id. ``external_scores`` also compete for the top ``k``: a
        document outranked by ``k`` others, local or external, is excluded. The search stops only
        when the threshold is strictly below the k-th score, so all tied documents are visited.
        Time and memory scale with the number of postings, regardless of the number of query lists.
        """
        flags = bytearray(len(self._docs) + 1)
        is_seen = np.frombuffer(flags, dtype=bool)
        is_queried = np.zeros(len(self._offsets), bool)
        is_queried[list_ids] = True
        cursors, ends = self._offsets[list_ids], self._offsets[list_ids + 1]
        top_scores = np.sort(np.append(np.ones(k, dtype=np.int64), external_scores))[
            -k:
        ]
        docs = scores = np.zeros(0, dtype=np.int64)
        stride = 1
        while self._impacts[cursors[cursors < ends]].sum() >= top_scores[0]:
            # Drop exhausted lists, which contain no unseen documents.
            cursors, ends = cursors[cursors < ends], ends[cursors < ends]
            scanned = concat_ranges(cursors, np.minimum(ends - cursors, stride))
            new_docs = np.unique(self._docs[scanned[~is_seen[scanned]]])
            positions = self._look_up(new_docs, is_queried)
            is_seen[positions.values] = True
            new_scores = Ragged(
                self._impacts[positions.values], positions.offsets
            ).sums()
            docs = np.append(docs, new_docs)
            scores = np.append(scores, new_scores)
            top_scores = np.sort(np.append(top_scores, new_scores))[-k:]
            cursors = np.array(
                [flags.index(0, position) for position in cursors.tolist()]
            )
            stride *= 2
        top_indices = np.flatnonzero(scores >= top_scores[0])
        top_indices = top_indices[
            np.lexsort((docs[top_indices], -scores[top_indices]))[:k]
        ]
        return Hits(docs[top_indices], scores[top_indices], len(docs))

    def _look_up(self, docs: np.ndarray, is_queried: np.ndarray) -> Ragged:
        """Return each document's positions in the queried lists that contain it."""
        starts = self._positions.offsets[docs]
        sizes = self._positions.offsets[docs + 1] - starts
        entries = concat_ranges(starts, sizes)
        matches = np.flatnonzero(is_queried[self._position_lists[entries]])
        return Ragged(
            self._positions.values[entries[matches]],
            matches.searchsorted(lengths_to_offsets(sizes)),
        )
