"""An Aho-Corasick automaton over word ids, stored in flat arrays and vectorized across chunks of text."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np

from phreatic.llm.texts import lengths_to_offsets

LANE_WORDS = 64


@dataclass(frozen=True)
class Automaton:
    """Matches every ``width``-word n-gram of a set of passages. Shorter passages are matched in full.

    Each state is a word sequence that occurs in a passage. State 0 is the root, and a word's id is also its
    single-word state. ``edges`` is sorted, and entry ``s - 1`` packs the (state, word) transition into state ``s``.
    """

    width: int
    word_ids: dict[bytes, int]
    edges: np.ndarray
    fallbacks: np.ndarray
    """Failure link of each state: the same sequence without its first word."""
    longest: np.ndarray
    """Length in words of the longest match ending at each state, or 0."""
    windows: np.ndarray
    owners: np.ndarray
    """Parallel arrays: sorted match states (``windows``) and the indices of their passages (``owners``)."""

    @classmethod
    def build(cls, passages: Iterable[list[bytes]], width: int) -> "Automaton":
        """Build the states breadth-first: all unigrams, then all bigrams, and so on."""
        word_ids = {}
        encoded = [
            np.array(
                [word_ids.setdefault(word, len(word_ids) + 1) for word in p], np.int32
            )
            for p in passages
        ]
        words = np.concatenate([np.zeros(0, np.int32), *encoded])
        lengths = np.array(list(map(len, encoded)), np.int64)
        passage_ids = np.repeat(np.arange(len(encoded), dtype=np.int32), lengths)
        remaining_words = lengths_to_offsets(lengths)[1:][passage_ids] - np.arange(
            len(words)
        )

        state_at = np.zeros(len(words) + 1, np.int32)
        edges = []
        fallbacks = [np.zeros(1, np.int32)]
        longest = np.zeros(1, np.min_scalar_type(width))
        outputs = []
        for depth in range(1, width + 1):
            starts = np.flatnonzero(remaining_words >= depth)
            transitions = _pack_int64(state_at[starts], words[starts + depth - 1])
            level_edges, first_idx, inverse_idx = np.unique(
                transitions, return_index=True, return_inverse=True
            )
            edges.append(level_edges)
            fallbacks.append(state_at[starts[first_idx] + 1])
            state_at[starts] = len(longest) + inverse_idx
            longest = np.append(longest, longest[fallbacks[-1]])
            match_starts = starts[
                np.minimum(lengths[passage_ids[starts]], width) == depth
            ]
            longest[state_at[match_starts]] = depth
            outputs.append(
                np.unique(
                    _pack_int64(state_at[match_starts], passage_ids[match_starts])
                )
            )
        windows, owners = (
            part.astype(np.int32)
            for part in np.divmod(np.concatenate(outputs), 1 << 32)
        )
        return cls(
            width,
            word_ids,
            np.concatenate(edges),
            np.concatenate(fallbacks),
            longest,
            windows,
            owners,
        )

    @property
    def nbytes(self) -> int:
        return sum(
            array.nbytes
            for array in (
                self.edges,
                self.fallbacks,
                self.longest,
                self.windows,
                self.owners,
            )
        )

    def run(self, words: list[bytes]) -> np.ndarray:
        """Return the automaton state after each word.

        A state depends on at most the last ``width`` words, so the text is split into overlapping chunks (lanes)
        that are processed in lockstep, one word per vectorized step.
        """
        overlap = self.width - 1
        ids = np.fromiter(
            map(self.word_ids.get, words, repeat(0)), np.int32, len(words)
        )
        padded = np.pad(ids, (overlap, LANE_WORDS))
        lanes = np.lib.stride_tricks.sliding_window_view(padded, overlap + LANE_WORDS)[
            ::LANE_WORDS
        ]
        states = [np.zeros(len(lanes), np.int32)]
        for column in lanes.T:
            states.append(self._step(states[-1], column))
        return np.stack(states[1 + overlap :], axis=1).ravel()[: len(words)]

    def passages_at(self, states: np.ndarray) -> Iterator[int]:
        """Yield the indices of passages with a match ending at any of ``states``. May yield duplicates."""
        while len(states := np.unique(states[self.longest[states] > 0])):
            for start, end in np.searchsorted(
                self.windows, np.stack([states, states + 1], axis=1)
            ).tolist():
                yield from self.owners[start:end].tolist()
            states = self.fallbacks[states]

    def _step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        next_states = words.copy()
        active_lanes = np.flatnonzero((states > 0) & (words > 0))
        states = states[active_lanes]
        while len(active_lanes):
            transitions = _pack_int64(states, words[active_lanes])
            edge_idx = np.minimum(
                np.searchsorted(self.edges, transitions), len(self.edges) - 1
            )
            found = self.edges[edge_idx] == transitions
            next_states[active_lanes[found]] = edge_idx[found] + 1
            states = self.fallbacks[states]
            needs_fallback = ~found & (states > 0)
            active_lanes = active_lanes[needs_fallback]
            states = states[needs_fallback]
        return next_states


def _pack_int64(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high.astype(np.int64) << 32 | low
