"""Train the tagger on labelled spans using a CRF loss, backpropagation through time and Adam."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from deedbook.llm.pii.patterns import KINDS, Span
from deedbook.llm.pii.tagger import N_SYMBOLS, N_TAGS, Tagger, encode_symbols

_EMBEDDING_SIZE = 7
_WINDOW_CHARS = 96
_WINDOWS_PER_STEP = 40
_LEARNING_RATE = 0.03


class Example(NamedTuple):
    """A training text with all of its PII spans labelled."""

    text: str
    spans: Sequence[Span]


def train_tagger(
    examples: Sequence[Example], n_steps: int = 400, n_hidden: int = 8, seed: int = 0
) -> Tagger:
    """Fit a tagger on random windows of the examples. Training is deterministic for a given seed."""
    texts = [example.text + "\n" for example in examples] + ["\n" * _WINDOW_CHARS]
    symbols = encode_symbols("".join(texts))
    tags, offset = np.zeros(len(symbols), np.uint8), 0
    for example in examples:
        for span in example.spans:
            tags[offset + span.start : offset + span.end] = 1 + KINDS.index(span.kind)
        offset += len(example.text) + 1

    rng = np.random.default_rng(seed)
    tagger = init_tagger(n_hidden, rng)
    weights = vars(tagger)
    first_moments, second_moments = (
        {name: np.zeros_like(w) for name, w in weights.items()} for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        window_starts = rng.integers(
            0, len(symbols) - _WINDOW_CHARS + 1, _WINDOWS_PER_STEP
        )
        indices = window_starts + np.arange(_WINDOW_CHARS)[:, None]
        _, grads = loss_and_gradient(tagger, symbols[indices], tags[indices])
        grad_norm = np.sqrt(sum(np.square(grad).sum() for grad in grads.values()))
        learning_rate = _LEARNING_RATE * min(1, 2.5 * (1 - step / (n_steps + 1)))
        for name, grad in grads.items():
            grad = grad / max(1, 4 * grad_norm)
            first_moments[name] += 0.1 * (grad - first_moments[name])
            second_moments[name] += 0.02 * (grad**2 - second_moments[name])
            denominator = np.sqrt(second_moments[name] / (1 - 0.98**step)) + 1e-7
            weights[name] -= (
                learning_rate * first_moments[name] / (1 - 0.9**step) / denominator
            )
    return tagger


def init_tagger(n_hidden: int, rng: np.random.Generator) -> Tagger:
    """Initialise a tagger with random weights.

    Letters of the same case get similar embeddings, and transitions favour keeping the same tag.
    """
    char_classes = [
        (
            0
            if char.islower() or not char.isascii()
            else 1 if char.isupper() else ord(char)
        )
        for char in map(chr, range(N_SYMBOLS))
    ]
    class_embedding, symbol_noise = rng.normal(size=(2, N_SYMBOLS, _EMBEDDING_SIZE))
    gates = rng.normal(0, 0.15, (2, 4 * n_hidden, n_hidden + _EMBEDDING_SIZE + 1))
    gates[:, n_hidden : 2 * n_hidden, -1] = 0.7
    output = rng.normal(0, 0.1, (2, N_TAGS, n_hidden))
    weights = (
        class_embedding[char_classes] + 0.2 * symbol_noise,
        gates,
        output,
        5 * (np.eye(N_TAGS) - 1),
    )
    return Tagger(*(values.astype(np.float32) for values in weights))


def loss_and_gradient(
    tagger: Tagger, symbols: np.ndarray, tags: np.ndarray
) -> tuple[float, dict[str, np.ndarray]]:
    """Return the tags' negative log-likelihood per character and its gradients by weight name."""
    cache = []
    states = tagger.states(symbols, cache)
    loss, d_scores, d_transitions = _crf_loss(
        tagger.scores(states), tagger.transitions, tags
    )

    n_hidden = tagger.output.shape[2]
    d_scores = np.stack([d_scores, d_scores[::-1]], axis=1).astype(states.dtype)
    d_output = (d_scores @ states[1:, :, :n_hidden].swapaxes(2, 3)).sum(axis=0)
    d_gates = _backpropagate_through_time(
        tagger, cache, tagger.output.swapaxes(1, 2) @ d_scores
    )
    d_embedded = tagger.gates[:, :, n_hidden:-1].swapaxes(1, 2) @ d_gates
    grads_by_dim = (d_embedded[:, 0] + d_embedded[::-1, 1]).swapaxes(0, 1)
    d_embedding = [
        np.bincount(symbols.ravel(), d.ravel(), N_SYMBOLS) for d in grads_by_dim
    ]
    grads = {
        "embedding": np.transpose(d_embedding),
        "gates": (d_gates @ states[:-1].swapaxes(2, 3)).sum(axis=0),
        "output": d_output,
        "transitions": d_transitions,
    }
    return loss / tags.size, {name: grad / tags.size for name, grad in grads.items()}


def _crf_loss(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and gradients (expected minus observed counts) by forward-backward."""
    scores = scores.astype(np.float64) - scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores)
    exp_transitions = np.exp(transitions, dtype=np.float64)
    forward = np.empty_like(scores)
    backward = np.ones_like(scores)
    log_partition = 0.0
    for step, emission in enumerate(exp_scores):
        unnormalised = emission * (exp_transitions.T @ forward[step - 1] if step else 1)
        scale = unnormalised.sum(axis=0)
        forward[step] = unnormalised / scale
        emission /= scale
        log_partition += np.log(scale).sum()
    for step in range(len(scores) - 1, 0, -1):
        backward[step - 1] = exp_transitions @ (exp_scores[step] * backward[step])

    observed = (tags[:, None] == np.arange(N_TAGS)[:, None]).astype(np.float64)
    observed_transitions = (observed[:-1] @ observed[1:].swapaxes(1, 2)).sum(axis=0)
    expected_transitions = exp_transitions * (
        forward[:-1] @ (exp_scores * backward)[1:].swapaxes(1, 2)
    ).sum(axis=0)
    loss = (
        log_partition
        - (scores * observed).sum()
        - (transitions * observed_transitions).sum()
    )
    return (
        loss,
        forward * backward - observed,
        expected_transitions - observed_transitions,
    )


def _backpropagate_through_time(
    tagger: Tagger, cache: list, d_hidden: np.ndarray
) -> np.ndarray:
    """Backpropagate the hidden-state gradients to each step's gate pre-activations."""
    gates, prev_cell, tanh_cell = map(np.stack, zip(*cache))
    input_gate, forget_gate, output_gate, candidate = np.moveaxis(gates, 2, 0)
    # Multiplied below by the hidden-state gradient (output gate) or the cell gradient (all others).
    local_grads = (
        2
        * gates
        * (1 - gates)
        * np.stack([candidate, prev_cell, tanh_cell, input_gate], axis=2)
    )
    local_grads[:, :, 3] = input_gate * (1 - candidate**2)
    d_hidden_d_cell = output_gate * (1 - tanh_cell**2)

    n_steps, _, n_hidden, n_windows = d_hidden.shape
    recurrent_weights = tagger.gates[:, :, :n_hidden].swapaxes(1, 2).copy()
    d_gates = local_grads.reshape(n_steps, 2, 4 * n_hidden, n_windows)
    d_hidden_next = np.zeros_like(d_hidden[0])
    d_cell = np.zeros_like(d_hidden[0])
    for step in reversed(range(n_steps)):
        d_state = d_hidden[step] + d_hidden_next
        d_cell += d_state * d_hidden_d_cell[step]
        d_gates[step] *= np.concatenate([d_cell, d_cell, d_state, d_cell], axis=1)
        d_cell *= forget_gate[step]
        d_hidden_next = recurrent_weights @ d_gates[step]
    return d_gates
