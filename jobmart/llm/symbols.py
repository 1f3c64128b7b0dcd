"""Encode a batch of texts as one integer sequence, so string algorithms can process them all in a single pass."""

import numpy as np

from jobmart.llm.batches import start_offsets
from jobmart.llm.words import Words

# Maximum symbol comparisons per iteration of ``common_lengths``, unless there are more active pairs than this.
_COMPARISONS_PER_STEP = 1 << 20


class SymbolSequence:
    """Texts encoded as ``values``, one symbol per word. Symbols are equal only for equal words in the same text.

    A unique separator precedes each text and follows the last one, so matches never cross text boundaries.
    ``starts`` holds the position of each text's first word, and ``word_places`` the position of every word.
    """

    def __init__(self, words: Words):
        self.texts = len(words.counts)
        self._alphabet = len(words.distinct) + 1
        self.starts = start_offsets(words.counts + 1) + 1
        self.word_places = np.arange(len(words.codes)) + words.owners() + 1
        self.values = np.repeat(
            np.arange(self.texts + 1) * self._alphabet, np.append(words.counts + 1, 1)
        )
        self.values[self.word_places] += words.codes + 1

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return self.values[positions] // self._alphabet

    def word_number(self, positions: np.ndarray) -> np.ndarray:
        """Convert sequence positions to zero-based word offsets within their texts."""
        return positions - self.starts[self.text_at(positions)]

    def per_text(self, positions: np.ndarray) -> np.ndarray:
        """Count how many of the given positions fall in each text."""
        return np.bincount(self.text_at(positions), minlength=self.texts)

    def within(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a mask of the positions covered by any ``[start, end)`` span."""
        start_counts, end_counts = (
            np.bincount(bounds, minlength=len(self.values)) for bounds in (starts, ends)
        )
        return np.cumsum(start_counts - end_counts) > 0

    def common_lengths(
        self,
        left: np.ndarray,
        right: np.ndarray,
        limit: np.ndarray | None = None,
        step: int = 1,
    ) -> np.ndarray:
        """Return the match length for each pair of distinct positions, scanning backwards if ``step`` is -1.

        Each pair is compared in windows of doubling width, so its cost is roughly proportional to its match length.
        """
        limit = np.full(len(left), len(self.values)) if limit is None else limit
        lengths, active, width = (
            np.zeros(len(left), np.int64),
            np.flatnonzero(limit > 0),
            1,
        )
        while len(active):
            offsets = step * (lengths[active, None] + np.arange(width))
            left_window, right_window = (
                self.values.take(positions[active, None] + offsets, mode="clip")
                for positions in (left, right)
            )
            mismatches = left_window != right_window
            has_mismatch = mismatches.any(axis=1)
            lengths[active] += np.where(has_mismatch, mismatches.argmax(axis=1), width)
            active = active[~has_mismatch & (lengths[active] < limit[active])]
            width = min(2 * width, _COMPARISONS_PER_STEP // (len(active) + 1) + 1)
        return np.minimum(lengths, limit)
