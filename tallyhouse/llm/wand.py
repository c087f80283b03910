"""Block-max WAND: find all entries of an inverted index whose query score meets a threshold.

The algorithm follows Ding and Suel, "Faster top-k document retrieval using block-max indexes"
(2011). Blocks cover ranges of entry IDs, so an entry's block is found with a bit shift
(Dimopoulos, Nepomnyachiy and Suel, 2013). Thousands of queries advance in lockstep, so cursor
moves are vectorised as array operations.
"""

import numpy as np

from tallyhouse.llm.arrays import lengths_to_offsets

# A cursor packs the entry ID into the high bits and the posting position into the low bits, so
# sorting cursors orders them by entry.
_ENTRY_SHIFT = 32
_POSITION_MASK = (1 << _ENTRY_SHIFT) - 1

# Blocks are sized so that about half of them contain a posting, but span at least four entries.
_MIN_BLOCK_SHIFT = 2

# Scores are quantised to integer multiples of this, so their sums are exact in any order.
_IMPACT_QUANTUM = 2.0**-30


class BlockMaxIndex:
    """Posting lists with score upper bounds per list and per block.

    Built from the parallel arrays ``term_ids``, ``entry_ids`` and ``impacts``, with one element per
    posting and zero-based IDs. An entry's score is the sum of its impacts for the query's terms.
    """

    def __init__(
        self, term_ids: np.ndarray, entry_ids: np.ndarray, impacts: np.ndarray
    ):
        self.no_term = int(term_ids.max()) + 1
        self._end = int(entry_ids.max()) + 1
        # Each list ends with a sentinel posting past the last entry; ``no_term`` has only the sentinel.
        all_terms = np.arange(self.no_term + 1)
        term_ids = np.concatenate([term_ids, all_terms])
        entry_ids = np.concatenate([entry_ids, np.full(len(all_terms), self._end)])
        impacts = np.concatenate(
            [np.ceil(impacts / _IMPACT_QUANTUM), np.zeros(len(all_terms))]
        ).astype(np.int64)
        order = np.lexsort((entry_ids, term_ids))
        term_ids = term_ids[order]
        self._entries = entry_ids[order]
        self._impacts = impacts[order]
        self._cursors = (self._entries << _ENTRY_SHIFT) | np.arange(len(order))

        lengths = np.bincount(term_ids)
        self._heads = lengths_to_offsets(lengths)[:-1]
        self._list_bounds = np.maximum.reduceat(self._impacts, self._heads)[term_ids]
        self._list_bounds[self._entries == self._end] = 0

        shifts = (
            np.log2(self._end / lengths / 2).clip(_MIN_BLOCK_SHIFT).astype(np.int64)
        )
        block_offsets = lengths_to_offsets((self._end >> shifts) + 1)
        self._shifts = shifts[term_ids]
        self._first_blocks = block_offsets[term_ids]
        block_ids = self._first_blocks + (self._entries >> self._shifts)
        self._block_heads = np.searchsorted(block_ids, np.arange(block_offsets[-1]))
        self._block_bounds = np.zeros(block_offsets[-1], np.int64)
        np.maximum.at(self._block_bounds, block_ids, self._impacts)

    def search(self, queries: np.ndarray, threshold: float) -> tuple[np.ndarray, ...]:
        """Return the query index, entry ID and score of every match.

        ``queries`` has one row of terms per query, padded with ``no_term``. Duplicate terms count once.
        """
        min_score = max(int(np.ceil(threshold / _IMPACT_QUANTUM)), 1)
        terms = np.sort(
            np.column_stack([queries, np.full(len(queries), self.no_term)]), axis=1
        )
        terms[:, 1:][terms[:, 1:] == terms[:, :-1]] = self.no_term
        cursors = self._cursors.take(self._heads.take(terms))
        query_ids = np.arange(len(queries))

        matches = [(query_ids[:0], query_ids[:0], np.zeros(0))]
        while len(query_ids):
            cursors.sort(axis=1)
            num_active_lists = np.searchsorted(
                cursors.min(axis=0), self._end << _ENTRY_SHIFT
            )
            cursors = cursors[:, : num_active_lists + 1]
            # No entry before the pivot appears in enough lists to reach the threshold.
            meets_threshold = (
                self._list_bounds.take(cursors & _POSITION_MASK).cumsum(axis=1)
                >= min_score
            )
            pivots = (
                cursors[np.arange(len(query_ids)), meets_threshold.argmax(axis=1)]
                >> _ENTRY_SHIFT
            )
            has_pivot = meets_threshold[:, -1]
            cursors = cursors[has_pivot]
            query_ids = query_ids[has_pivot]
            pivots = pivots[has_pivot]
            if len(query_ids):
                scores = self._pass_pivots(cursors, pivots, min_score)
                is_match = scores >= min_score
                matches.append(
                    (
                        query_ids[is_match],
                        pivots[is_match],
                        scores[is_match] * _IMPACT_QUANTUM,
                    )
                )
        return tuple(np.concatenate(column) for column in zip(*matches, strict=True))

    def _pass_pivots(
        self, cursors: np.ndarray, pivots: np.ndarray, min_score: int
    ) -> np.ndarray:
        """Advance each query's cursors past its pivot, scoring it unless the block bounds prune it."""
        up_to_pivot = cursors < ((pivots + 1) << _ENTRY_SHIFT)[:, None]
        counts = up_to_pivot.argmin(axis=1)
        query_starts = lengths_to_offsets(counts)[:-1]
        positions = cursors[up_to_pivot] & _POSITION_MASK
        cursor_pivots = np.repeat(pivots, counts)
        shifts = self._shifts.take(positions)
        first_blocks = self._first_blocks.take(positions)

        blocks = cursor_pivots >> shifts
        is_candidate = (
            np.add.reduceat(
                self._block_bounds.take(first_blocks + blocks), query_starts
            )
            >= min_score
        )
        # A pruned query's bound stays too low until one of these blocks ends or another list contributes.
        next_list_entries = cursors[np.arange(len(pivots)), counts] >> _ENTRY_SHIFT
        skip_targets = np.minimum(
            np.minimum.reduceat((blocks + 1) << shifts, query_starts), next_list_entries
        )

        targets = np.repeat(np.where(is_candidate, pivots, skip_targets), counts)
        block_starts = self._block_heads.take(first_blocks + (targets >> shifts))
        positions = np.maximum(positions, block_starts)
        lagging = np.flatnonzero(self._entries.take(positions) < targets)
        while len(lagging):
            positions[lagging] += 1
            lagging = lagging[self._entries.take(positions[lagging]) < targets[lagging]]

        on_pivot = self._entries.take(positions) == cursor_pivots
        cursors[up_to_pivot] = self._cursors.take(positions + on_pivot)
        return np.add.reduceat(self._impacts.take(positions) * on_pivot, query_starts)
