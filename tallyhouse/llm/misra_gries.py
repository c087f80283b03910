"""Mergeable Misra-Gries summaries for finding frequent keys (heavy hitters) in a stream.

See Misra and Gries, "Finding repeated elements", 1982, and for the merge algorithm Agarwal et al.,
"Mergeable summaries", 2012.
"""

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.arrays import run_starts


def required_capacity(total_count: int, threshold: int) -> int:
    """Return the number of counters needed to retain every key seen at least ``threshold`` times."""
    return total_count // threshold + 1


@dataclass(frozen=True)
class Summary:
    """Approximate counts for a subset of ``keys``, sorted by key in ascending order.

    Each count is a lower bound that underestimates the true count by at most ``error``. After any
    number of merges at the same capacity, the error is at most ``total_count / (capacity + 1)``.
    """

    keys: np.ndarray
    counts: np.ndarray
    error: int = 0

    @classmethod
    def of(cls, keys: np.ndarray, weights: np.ndarray | None = None) -> "Summary":
        """Build an exact summary of ``keys``, counting each entry once or by its weight."""
        if weights is None:
            keys = np.sort(keys)
            starts = run_starts(keys)
            return cls(keys[starts], np.diff(starts, append=len(keys)))
        order = np.argsort(keys)
        keys = keys.take(order)
        starts = run_starts(keys)
        return cls(
            keys[starts], np.add.reduceat(weights.take(order), starts, dtype=np.int64)
        )

    def merge(self, other: "Summary", capacity: int) -> "Summary":
        """Sum the counters, then decrement them all equally until at most ``capacity`` remain."""
        combined = Summary.of(
            np.append(self.keys, other.keys), np.append(self.counts, other.counts)
        )
        excess = len(combined.keys) - capacity
        decrement = (
            int(np.partition(combined.counts, excess - 1)[excess - 1])
            if excess > 0
            else 0
        )
        keep_mask = combined.counts > decrement
        return Summary(
            combined.keys[keep_mask],
            combined.counts[keep_mask] - decrement,
            self.error + other.error + decrement,
        )

    def survivors(self, threshold: int) -> np.ndarray:
        """Return every key seen at least ``threshold`` times, possibly with false positives."""
        if self.error >= threshold:
            raise ValueError(
                f"a summary with error {self.error} may have lost a frequent key"
            )
        return self.keys[self.counts + self.error >= threshold]
