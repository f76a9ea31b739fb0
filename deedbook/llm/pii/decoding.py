"""Batched Viterbi decoding of CRF tags for sequences of any length."""

import numpy as np


def viterbi(
    scores: np.ndarray, transitions: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Decode the highest-scoring tags for a batch of sequences delimited by ``bounds``."""
    longest_first = np.argsort(-np.diff(bounds))
    starts = bounds[longest_first]
    lengths = np.diff(bounds)[longest_first]
    n_active = np.searchsorted(-lengths, -np.arange(lengths[0]))
    best_scores = scores[starts].astype(np.float64)
    backpointers = np.zeros(scores.shape, np.uint8)
    for step in range(1, lengths[0]):
        positions = starts[: n_active[step]] + step
        path_scores = best_scores[: len(positions), :, None] + transitions
        backpointers[positions] = path_scores.argmax(axis=1)
        best_scores[: len(positions)] = path_scores.max(axis=1) + scores[positions]
    tags = np.zeros(len(scores), np.uint8)
    tags[starts + lengths - 1] = best_scores.argmax(axis=1)
    for step in range(lengths[0] - 1, 0, -1):
        positions = starts[: n_active[step]] + step
        tags[positions - 1] = backpointers[positions, tags[positions]]
    return tags


def reconcile_windows(
    scores: np.ndarray, transitions: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Decode sequences split into windows, given ``scores`` of shape (window, step, tag).

    Consecutive window indices in ``bounds`` delimit each sequence. The result matches running
    :func:`viterbi` on each whole sequence, which would take one step per character. Instead, all
    windows are scored as a batch, one step per window determines the boundary tags, and each
    window is then decoded with its first and last tags fixed.
    """
    n_windows, n_steps, n_tags = scores.shape
    first_tags, last_tags = _decode_boundary_tags(
        _score_window_paths(scores, transitions), transitions, bounds
    )
    masked = scores.copy()
    masked[:, 0][np.arange(n_tags) != first_tags[:, None]] = -np.inf
    masked[:, -1][np.arange(n_tags) != last_tags[:, None]] = -np.inf
    return viterbi(
        masked.reshape(-1, n_tags), transitions, np.arange(n_windows + 1) * n_steps
    )


def _score_window_paths(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the best path scores through each window, with shape (window, first tag, last tag)."""
    by_step = np.ascontiguousarray(scores.transpose(1, 2, 0))
    best_scores = (
        by_step[0] + np.where(np.eye(len(transitions)), 0, -np.inf)[:, :, None]
    )
    for step_scores in by_step[1:]:
        best_scores = (best_scores[:, :, None] + transitions[:, :, None]).max(
            axis=1
        ) + step_scores
    return best_scores.transpose(2, 0, 1)


def _decode_boundary_tags(
    window_scores: np.ndarray, transitions: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's first and last tags on the best path through its sequence."""
    is_sequence_start = np.isin(np.arange(len(window_scores) + 1), bounds)
    path_scores = window_scores.copy()
    for window in np.flatnonzero(~is_sequence_start):
        entry_scores = path_scores[window - 1].max(axis=0)[:, None] + transitions
        path_scores[window] += entry_scores.max(axis=0)[:, None]
    first, last = np.zeros((2, len(window_scores)), np.int64)
    for window in reversed(range(len(window_scores))):
        exit_scores = (
            0 if is_sequence_start[window + 1] else transitions[:, first[window + 1]]
        )
        first[window], last[window] = divmod(
            (path_scores[window] + exit_scores).argmax(), len(transitions)
        )
    return first, last
