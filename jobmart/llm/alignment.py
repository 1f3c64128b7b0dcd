"""Smith-Waterman alignment of word sequences: full scoring of one pair, or batched threshold checks with early exit.

Each word is a 64-bit token whose upper 32 bits identify its stem.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from jobmart.llm.batches import concat_ranges, slice_by_size, start_offsets

# Alignment scores for an exact match, a shared stem, a mismatch, and an insertion or deletion.
MATCH, SAME_STEM, MISMATCH, GAP = 2, 1, -1, -1

# Total scoring-matrix columns per batch, and the number of rows computed between early-exit checks.
_COLUMNS_AT_A_TIME, _ROWS_AT_A_TIME = 1 << 15, 8
_SENTINEL_TOKEN = np.iinfo(np.uint64).max


class Stretches(NamedTuple):
    """Non-empty, possibly overlapping spans of a shared ``tokens`` array."""

    tokens: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "Stretches":
        return self._replace(starts=self.starts[indices], lengths=self.lengths[indices])

    def at(self, offset: int) -> np.ndarray:
        """Return each span's token at ``offset``, or a sentinel that matches nothing if out of range."""
        return np.where(
            offset < self.lengths,
            self.tokens.take(self.starts + offset, mode="clip"),
            _SENTINEL_TOKEN,
        )


def next_row(passage: bytes, above: bytes, token: int) -> tuple[bytes, int, int]:
    """Return the scoring-matrix row for the item's next token, the row's best score and that score's column."""
    passage_tokens = np.frombuffer(passage, np.uint64)
    row = np.frombuffer(above, np.int32).copy()
    row[1:] = _score_from_previous_row(row, passage_tokens ^ np.uint64(token))
    row = _apply_passage_gaps(row, np.arange(0, GAP * len(row), GAP, np.int32))
    end = int(row.argmax())
    return row.tobytes(), int(row[end]), end


def smith_waterman(
    item: np.ndarray, passage: np.ndarray, next_row: Callable = next_row
) -> tuple[int, int, int]:
    """Return the best local alignment's score and its end positions in the item and the passage.

    Only one matrix row is held at a time. Rows are bytes so that ``next_row`` can be memoized: items that share a run
    of words then reuse its rows.
    """
    best = (0, 0, 0)
    passage_bytes = passage.tobytes()
    row = np.zeros(len(passage) + 1, np.int32).tobytes()
    for position, token in enumerate(item.tolist(), 1):
        row, score, end = next_row(passage_bytes, row, token)
        if score > best[0]:
            best = (score, position, end)
    return best


def meets_alignment_threshold(
    items: Stretches, passages: Stretches, min_scores: np.ndarray
) -> np.ndarray:
    """Return whether each item-passage pair reaches its threshold in ``min_scores``, which must be positive.

    A pair exits early once it reaches the threshold, or could not even if all the item's remaining words matched.
    """
    meets_threshold = np.zeros(len(min_scores), bool)
    for batch in slice_by_size(passages.lengths + 1, _COLUMNS_AT_A_TIME):
        meets_threshold[batch] = _align_batch(
            items.take(batch), passages.take(batch), min_scores[batch]
        )
    return meets_threshold


def _align_batch(
    items: Stretches, passages: Stretches, min_scores: np.ndarray
) -> np.ndarray:
    """Check a batch of pairs, concatenating their matrix rows into one array with a zero boundary cell before each."""
    meets_threshold = np.zeros(len(min_scores), bool)
    pair_ids = np.arange(len(min_scores))
    widths = passages.lengths + 1
    passage_tokens = passages.tokens[concat_ranges(passages.starts - 1, widths)]
    row = np.zeros(len(passage_tokens), np.int32)
    rows_done = 0
    while len(pair_ids):
        boundaries = start_offsets(widths)
        best = np.zeros_like(row)
        # Crossing a boundary costs more than a matrix can score, so scores cannot leak into the next pair.
        gap_penalties = (
            GAP * np.arange(len(row)) - np.repeat(MATCH * boundaries, widths)
        ).astype(np.int32)
        for position in range(rows_done, rows_done := rows_done + _ROWS_AT_A_TIME):
            row[1:] = _score_from_previous_row(
                row, (passage_tokens ^ np.repeat(items.at(position), widths))[1:]
            )
            row[boundaries] = 0
            row = _apply_passage_gaps(row, gap_penalties)
            np.maximum(best, row, out=best)
        meets_threshold[pair_ids] = np.maximum.reduceat(best, boundaries) >= min_scores
        upper_bounds = np.maximum.reduceat(row, boundaries) + MATCH * (
            items.lengths - rows_done
        )
        active = ~meets_threshold[pair_ids] & (upper_bounds >= min_scores)
        active_cells = np.repeat(active, widths)
        pair_ids = pair_ids[active]
        widths = widths[active]
        min_scores = min_scores[active]
        items = items.take(active)
        passage_tokens = passage_tokens[active_cells]
        row = row[active_cells]
    return meets_threshold


def _score_from_previous_row(above: np.ndarray, token_xor: np.ndarray) -> np.ndarray:
    """Return the best score from aligning or skipping the item's token, given its XOR with each passage token."""
    is_match = (token_xor == 0).view(np.int8)
    same_stem = (token_xor < 1 << 32).view(np.int8)
    substitution_scores = (
        MISMATCH + same_stem * (SAME_STEM - MISMATCH) + is_match * (MATCH - SAME_STEM)
    )
    return np.maximum(np.maximum(above[:-1] + substitution_scores, above[1:] + GAP), 0)


def _apply_passage_gaps(row: np.ndarray, gap_penalties: np.ndarray) -> np.ndarray:
    """Account for skipped passage words. With a linear gap penalty, this is a running maximum along the row."""
    return np.maximum.accumulate(row - gap_penalties) + gap_penalties
