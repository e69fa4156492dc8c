"""A character-level bidirectional LSTM with CRF transitions (Huang, Xu and Yu, 2015), implemented in NumPy.

Windows are batched along the last axis, and both directions advance in one matrix multiplication. Softsign
replaces tanh, whose speed varies severalfold between processors. Tag 0 is ordinary text.
"""

import math
from dataclasses import dataclass

import numpy as np

from phreatic.llm.texts import map_characters, lengths_to_offsets
from phreatic.llm.training import Adam

WINDOW_CHARS = 512
MARGIN_CHARS = 32
"""Sliding windows overlap by twice the margin. Each window contributes only the tags between its margins."""

PAD_CHAR = "\0"

_STRIDE_CHARS = WINDOW_CHARS - 2 * MARGIN_CHARS
_WINDOW_BATCH_SIZE = 768
_OTHER_LETTER, _OTHER = 128, 129


def encode(text: str) -> np.ndarray:
    return map_characters(
        text,
        lambda c: ord(c) if c.isascii() else _OTHER_LETTER if c.isalpha() else _OTHER,
        np.uint8,
    )


@dataclass(frozen=True)
class Tagger:
    """BiLSTM-CRF tagger. ``gates`` and ``output`` hold one matrix per direction, with the bias in the last column."""

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(
        cls, num_tags: int, hidden_size: int, rng: np.random.Generator
    ) -> "Tagger":
        """Initialize a tagger. Embeddings start from character classes so that they generalize to unseen characters."""
        char_groups = ("@", ".", "+", "()[]{}", "-", "0", "1", ",/:")
        char_classes = (
            str.isalpha,
            str.isdigit,
            str.isspace,
            *(group.__contains__ for group in char_groups),
        )
        characters = [*map(chr, range(128)), "é", "€"]
        embedding = np.array(
            [
                [2.0 * in_class(character) for character in characters]
                for in_class in char_classes
            ]
        )
        gates = rng.normal(
            0, 0.3, (2, 4 * hidden_size, len(char_classes) + hidden_size + 1)
        )
        gates[:, hidden_size : 2 * hidden_size, -1] += 2
        output = rng.normal(0, 0.3, (2, num_tags, hidden_size + 1))
        return cls(
            *(
                values.astype(np.float32)
                for values in (embedding, gates, output, 3 * np.eye(num_tags))
            )
        )

    @property
    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, self.gates, self.output, self.transitions]

    def fit(
        self,
        symbols: np.ndarray,
        tags: np.ndarray,
        steps: int,
        batch_size: int,
        rng: np.random.Generator,
    ) -> None:
        """Train in place to maximize the likelihood of ``tags`` given ``symbols`` of shape ``[positions, windows]``."""
        optimizer = Adam(self.parameters, rate=0.03, steps=steps)
        for _ in range(steps):
            batch_indices = rng.integers(symbols.shape[1], size=batch_size)
            gradients = self.gradients(
                symbols[:, batch_indices], tags[:, batch_indices]
            )
            # Clip by global norm: a single exploding gradient would dominate many subsequent steps.
            global_norm = math.sqrt(
                sum(np.square(gradient, dtype=float).sum() for gradient in gradients)
            )
            optimizer.step([gradient / max(global_norm, 1.0) for gradient in gradients])

    def tag(self, texts: list[str]) -> list[np.ndarray]:
        """Predict a tag for every character of each text.

        Windows are decoded independently. Where adjacent windows disagree at their boundary, their emissions
        (excluding margins) are concatenated and decoded as one sequence, which can span any number of windows.
        """
        window_counts = [math.ceil(len(text) / _STRIDE_CHARS) for text in texts]
        padded = [
            PAD_CHAR * MARGIN_CHARS
            + text.ljust(n * _STRIDE_CHARS + MARGIN_CHARS, PAD_CHAR)
            for text, n in zip(texts, window_counts, strict=True)
        ]
        windows = [
            text[start : start + WINDOW_CHARS]
            for text in padded
            for start in range(0, len(text) - 2 * MARGIN_CHARS, _STRIDE_CHARS)
        ]
        symbols = encode("".join(windows)).reshape(-1, WINDOW_CHARS).T
        tags = np.zeros(symbols.shape, np.uint8)
        emissions = []
        for first in range(0, len(windows), _WINDOW_BATCH_SIZE):
            batch_slice = slice(first, first + _WINDOW_BATCH_SIZE)
            scores = self.emissions(np.ascontiguousarray(symbols[:, batch_slice]))
            tags[:, batch_slice] = self.decode(scores)
            emissions.extend(np.moveaxis(scores[MARGIN_CHARS:-MARGIN_CHARS], 2, 0))
        flat_tags = tags[MARGIN_CHARS:-MARGIN_CHARS].T.ravel()
        is_same_text = np.diff(np.repeat(np.arange(len(texts)), window_counts)) == 0
        has_conflict = is_same_text & (
            tags[-MARGIN_CHARS, :-1] != tags[MARGIN_CHARS, 1:]
        )
        for first, last in np.flatnonzero(
            np.diff(has_conflict, prepend=False, append=False)
        ).reshape(-1, 2):
            span_emissions = np.concatenate(emissions[first : last + 1])
            flat_tags[first * _STRIDE_CHARS : (last + 1) * _STRIDE_CHARS] = self.decode(
                span_emissions[:, :, None]
            )[:, 0]
        offsets = lengths_to_offsets(window_counts) * _STRIDE_CHARS
        return [
            flat_tags[start : start + len(text)]
            for start, text in zip(offsets, texts, strict=False)
        ]

    def emissions(self, symbols: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Return scores of shape ``[positions, tags, windows]``. Padding resets the LSTM state, ending the text."""
        seq_len, num_windows = symbols.shape
        embedding_size = len(self.embedding)
        hidden_size = self.output.shape[2] - 1
        embedded = self.embedding.take(symbols, axis=1)
        text_mask = (
            np.stack([symbols, symbols[::-1]], axis=1)[:, :, None] != ord(PAD_CHAR)
        ).astype(embedded.dtype)
        state = np.zeros(
            (2, embedding_size + hidden_size + 1, num_windows), embedded.dtype
        )
        state[:, -1] = 1
        cell = np.zeros((2, hidden_size, num_windows), embedded.dtype)
        scores = np.zeros((seq_len, len(self.transitions), num_windows), embedded.dtype)
        for step in range(seq_len):
            state[0, :embedding_size], state[1, :embedding_size] = (
                embedded[:, step],
                embedded[:, -1 - step],
            )
            activations = _softsign(self.gates @ state)
            input_gate, forget_gate, output_gate, candidate = _split_gates(activations)
            prev_cell = cell
            cell = (forget_gate * cell + input_gate * candidate) * text_mask[step]
            cell_activation = _softsign(cell)
            if cache is not None:
                cache.append(
                    (
                        state.copy(),
                        activations,
                        prev_cell,
                        cell_activation,
                        text_mask[step],
                    )
                )
            np.multiply(output_gate, cell_activation, out=state[:, embedding_size:-1])
            forward_scores, backward_scores = self.output @ state[:, embedding_size:]
            scores[step] += forward_scores
            scores[-1 - step] += backward_scores
        return scores

    def decode(self, emissions: np.ndarray) -> np.ndarray:
        """Return the most likely tags, of shape ``[positions, windows]``, using the Viterbi algorithm."""
        # Scores are relative to the path with all tags 0, so only windows that outscore it need backtracking.
        transitions = (self.transitions - self.transitions[0, 0])[:, :, None]
        path_scores = emissions - emissions[:, :1]
        for step in range(1, len(path_scores)):
            path_scores[step] += (path_scores[step - 1][:, None] + transitions).max(
                axis=0
            )
        tags = np.zeros(path_scores[:, 0].shape, np.uint8)
        tagged_windows = np.flatnonzero(path_scores[-1].max(axis=0) > 0)
        next_transition = 0
        for step in reversed(range(len(path_scores) if len(tagged_windows) else 0)):
            tags[step, tagged_windows] = best_tags = (
                path_scores[step][:, tagged_windows] + next_transition
            ).argmax(axis=0)
            next_transition = transitions[:, best_tags, 0]
        return tags

    def gradients(self, symbols: np.ndarray, tags: np.ndarray) -> list[np.ndarray]:
        """Compute the negative log-likelihood gradient for each of ``parameters`` by backpropagation through time."""
        cache = []
        d_scores, d_transitions = self._chain_gradients(
            self.emissions(symbols, cache), tags
        )
        embedding_size = len(self.embedding)
        d_embedded = np.zeros((embedding_size, *symbols.shape), self.embedding.dtype)
        d_gates = np.zeros_like(self.gates)
        d_output = np.zeros_like(self.output)
        d_output[:, :, -1] = d_scores.sum(axis=(0, 2))
        d_hidden = d_cell = 0
        for step, (
            state,
            activations,
            prev_cell,
            cell_activation,
            text_mask,
        ) in reversed(list(enumerate(cache))):
            input_gate, forget_gate, output_gate, candidate = _split_gates(activations)
            d_score = d_scores[[step, -1 - step]]
            d_output[:, :, :-1] += d_score @ (output_gate * cell_activation).mT
            d_hidden = d_hidden + self.output[:, :, :-1].mT @ d_score
            d_cell = (
                d_cell + d_hidden * output_gate * _softsign_derivative(cell_activation)
            ) * text_mask
            d_activations = [
                d_cell * candidate / 2,
                d_cell * prev_cell / 2,
                d_hidden * cell_activation / 2,
                d_cell * input_gate,
            ]
            d_preactivations = np.concatenate(
                d_activations, axis=1
            ) * _softsign_derivative(activations)
            d_gates += d_preactivations @ state.mT
            d_state = self.gates.mT @ d_preactivations
            d_embedded[:, step] += d_state[0, :embedding_size]
            d_embedded[:, -1 - step] += d_state[1, :embedding_size]
            d_hidden = d_state[:, embedding_size:-1]
            d_cell = d_cell * forget_gate
        d_embedding = [
            np.bincount(symbols.ravel(), row.ravel(), self.embedding.shape[1])
            for row in d_embedded
        ]
        return [
            np.array(d_embedding, self.embedding.dtype),
            d_gates,
            d_output,
            d_transitions,
        ]

    def _chain_gradients(
        self, emissions: np.ndarray, tags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute CRF gradients (expected minus observed tag and transition counts) by scaled forward-backward."""
        potentials = np.exp(emissions - emissions.max(axis=1, keepdims=True))
        transition_potentials = np.exp(self.transitions)
        forward = np.ones_like(potentials)
        backward = np.ones_like(potentials)
        for step in range(len(potentials)):
            incoming = transition_potentials.T @ forward[step - 1] if step else 1
            potentials[step] /= (potentials[step] * incoming).sum(axis=0)
            forward[step] = potentials[step] * incoming
        for step in range(len(potentials) - 1, 0, -1):
            backward[step - 1] = transition_potentials @ (
                potentials[step] * backward[step]
            )
        observed = (
            tags[:, None] == np.arange(len(transition_potentials))[:, None]
        ).astype(potentials.dtype)
        expected_transitions = transition_potentials * (
            forward[:-1] @ (potentials * backward)[1:].mT
        ).sum(axis=0)
        return forward * backward - observed, expected_transitions - (
            observed[:-1] @ observed[1:].mT
        ).sum(axis=0)


def _softsign(values: np.ndarray) -> np.ndarray:
    divisor = np.abs(values)
    divisor += 1
    return np.divide(values, divisor, out=divisor)


def _softsign_derivative(activations: np.ndarray) -> np.ndarray:
    return (1 - np.abs(activations)) ** 2


def _split_gates(activations: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the input, forget and output gates, rescaled to [0, 1], and the candidate cell state."""
    parts = activations.reshape(2, 4, -1, activations.shape[2])
    gates = parts[:, :3] * 0.5
    gates += 0.5
    return gates[:, 0], gates[:, 1], gates[:, 2], parts[:, 3]
