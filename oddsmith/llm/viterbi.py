"""Batched Viterbi decoding with a constant penalty for switching labels."""

import numpy as np

from oddsmith.llm.ragged import time_major_layout


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each item's label on the path that maximizes total score minus switch penalties.

    ``scores`` has shape ``(n_labels, n_items)``, and ``offsets`` gives the sequence boundaries.
    Ties prefer keeping the current label over switching, and the lowest label index at the end of
    a sequence.
    """
    lengths = np.diff(offsets)
    positions, step_offsets = time_major_layout(lengths)
    path_scores = np.empty_like(scores)
    path_scores[:, positions] = scores
    step_offsets = step_offsets.tolist()
    for prev_start, start, stop in zip(
        step_offsets, step_offsets[1:], step_offsets[2:]
    ):
        prev_scores = path_scores[:, prev_start : prev_start + stop - start]
        path_scores[:, start:stop] += np.maximum(
            prev_scores - prev_scores.max(axis=0), -penalty
        )
    path_scores = path_scores[:, positions]

    # A span takes the best label at its last item, and starts just after that label last trailed
    # the best by more than the penalty. Backtracking thus takes one step per span, not per item.
    must_switch = path_scores - path_scores.max(axis=0) < -penalty
    item_indices = np.arange(len(positions), dtype=np.int32)
    last_switch = np.maximum.accumulate(np.where(must_switch, item_indices, -1), axis=1)
    is_span_end = np.zeros(len(positions), bool)
    cursors = offsets[1:] - 1
    seq_starts = offsets[:-1]
    while (is_active := cursors >= seq_starts).any():
        cursors = cursors[is_active]
        seq_starts = seq_starts[is_active]
        is_span_end[cursors] = True
        cursors = last_switch[path_scores[:, cursors].argmax(axis=0), cursors]
    span_ends = np.flatnonzero(is_span_end)
    return np.repeat(
        path_scores[:, span_ends].argmax(axis=0), np.diff(span_ends, prepend=-1)
    )
