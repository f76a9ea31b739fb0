"""A character-level bidirectional LSTM with CRF transitions, applied to texts of any length.

Every character is scored, using overlapping windows that are decoded in batches. When a window has
a detection, its core scores are concatenated with those of its neighbours and decoded again as one
sequence, so spans are never split or duplicated at window boundaries.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from deedbook.llm.batches import sizes_to_offsets
from deedbook.llm.pii.decoding import reconcile_windows
from deedbook.llm.pii.patterns import KINDS, Span

# Tag 0 is non-PII text, and tag n is the n-th kind.
N_TAGS = 1 + len(KINDS)
# The ASCII characters, plus one out-of-vocabulary symbol.
N_SYMBOLS = 129

CORE_CHARS = 256
MARGIN_CHARS = 24

_WINDOW_BATCH_SIZE = 640
_SYMBOLS = np.array(
    [ord("0") if chr(code).isdigit() else code for code in range(N_SYMBOLS)], "u1"
)


def encode_symbols(text: str) -> np.ndarray:
    """Encode text as one symbol per code point, mapping all ASCII digits to the same symbol."""
    return _SYMBOLS.take(np.frombuffer(text.encode("utf-32-le"), "<u4"), mode="clip")


@dataclass(frozen=True)
class Tagger:
    """The model weights. ``gates`` and ``output`` have one matrix per direction.

    A gate matrix maps (hidden state, embedding, 1) to the input, forget and output gates and the
    cell candidate. ``transitions[a, b]`` scores tag ``b`` after tag ``a``.
    """

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    transitions: np.ndarray

    def states(self, symbols: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Return each step's gate inputs in both directions, for symbols of shape (step, window).

        Entry ``t + 1`` starts with the hidden state after step ``t``. If given, ``cache`` collects
        the activations needed for backpropagation.
        """
        n_steps, n_windows = symbols.shape
        n_hidden = self.output.shape[2]
        states = np.empty(
            (n_steps + 1, 2, self.gates.shape[2], n_windows), self.gates.dtype
        )
        embedded = self.embedding.T.take(symbols, axis=1).swapaxes(0, 1)
        states[:-1, 0, n_hidden:-1], states[:-1, 1, n_hidden:-1] = (
            embedded,
            embedded[::-1],
        )
        states[0, :, :n_hidden], states[:, :, -1] = 0, 1
        cell = np.zeros_like(states[0, :, :n_hidden])
        for step in range(n_steps):
            gates = np.tanh(self.gates @ states[step]).reshape(
                2, 4, n_hidden, n_windows
            )
            # Rescale tanh to a sigmoid: (tanh(x) + 1) / 2 = sigmoid(2x).
            gates[:, :3] += 1
            gates[:, :3] *= 0.5
            prev_cell = cell
            cell = gates[:, 1] * cell + gates[:, 0] * gates[:, 3]
            tanh_cell = np.tanh(cell)
            np.multiply(gates[:, 2], tanh_cell, out=states[step + 1, :, :n_hidden])
            if cache is not None:
                cache.append((gates, prev_cell, tanh_cell))
        return states

    def scores(self, states: np.ndarray) -> np.ndarray:
        """Return the emission scores, of shape (step, tag, window)."""
        hidden = states[1:, :, : self.output.shape[2]]
        return self.output[0] @ hidden[:, 0] + (self.output[1] @ hidden[:, 1])[::-1]

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Predict the PII spans of each text, independently of the other texts in the batch."""
        n_windows = np.array(
            [-(-(len(text) + MARGIN_CHARS) // CORE_CHARS) for text in texts]
        )
        margin = "\n" * MARGIN_CHARS
        padded = (text.ljust(n * CORE_CHARS, "\n") for text, n in zip(texts, n_windows))
        symbols = encode_symbols("".join([margin, *padded, margin]))
        windows = sliding_window_view(symbols, CORE_CHARS + 2 * MARGIN_CHARS)[
            ::CORE_CHARS
        ]
        text_ids = np.repeat(np.arange(len(texts)), n_windows)

        has_detection = np.concatenate(
            [self._finds_something(s) for s in self._core_scores(windows)]
        )
        same_text = text_ids[1:] == text_ids[:-1]
        needs_decoding = has_detection.copy()
        needs_decoding[1:] |= has_detection[:-1] & same_text
        needs_decoding[:-1] |= has_detection[1:] & same_text
        selected = np.flatnonzero(needs_decoding)
        spans_by_text = [[] for _ in texts]
        if not len(selected):
            return spans_by_text

        scores = np.concatenate(
            [s.transpose(2, 0, 1) for s in self._core_scores(windows[selected])]
        )
        breaks = (
            np.flatnonzero((np.diff(selected) > 1) | (np.diff(text_ids[selected]) > 0))
            + 1
        )
        run_offsets = np.concatenate([[0], breaks, [len(selected)]])
        tags = reconcile_windows(scores, self.transitions, run_offsets)
        bounds = run_offsets * CORE_CHARS
        window_offsets = sizes_to_offsets(n_windows)
        for start, stop in pairwise(
            np.union1d(bounds, np.flatnonzero(np.diff(tags)) + 1).tolist()
        ):
            window = selected[start // CORE_CHARS]
            text_id = text_ids[window]
            span_start = (
                int(window - window_offsets[text_id]) * CORE_CHARS + start % CORE_CHARS
            )
            span_end = min(span_start + stop - start, len(texts[text_id]))
            if tags[start] and span_start < span_end:
                spans_by_text[text_id].append(
                    Span(KINDS[tags[start] - 1], span_start, span_end)
                )
        return spans_by_text

    def _core_scores(self, windows: np.ndarray):
        for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
            states = self.states(windows[start : start + _WINDOW_BATCH_SIZE].T)
            yield self.scores(states)[MARGIN_CHARS:-MARGIN_CHARS]

    def _finds_something(self, scores: np.ndarray) -> np.ndarray:
        """Return whether each window's Viterbi path scores higher than the path with no PII tags."""
        transitions = (self.transitions - self.transitions[0, 0])[:, :, None]
        relative_scores = scores - scores[:, :1]
        best_scores = relative_scores[0]
        for step_scores in relative_scores[1:]:
            best_scores = (best_scores[:, None] + transitions).max(axis=0) + step_scores
        return best_scores.max(axis=0) > 0
