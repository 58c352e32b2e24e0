"""Vectorized, array-backed Aho-Corasick automaton over an alphabet of word ids.

States are numbered in breadth-first order, so their incoming edges form one sorted array and each
transition is a binary search. The current state depends on at most as many words as the longest
pattern has. A text can therefore be split into overlapping *lanes* that are processed in lockstep.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Maximum memory per pattern word: an edge, a failure link and an output flag.
STATE_BYTES = 13

_WORDS_PER_LANE = 64
_STATE_BATCH_SIZE = 1 << 16
_IN_SUFFIX, _HERE = 1, 2


class WordAutomaton:
    """Matches the patterns ``words[start:start + size]``. Word ids start at 1; 0 never matches.

    ``final_states`` holds the accepting state of each pattern.
    """

    def __init__(self, words: np.ndarray, starts: np.ndarray, sizes: np.ndarray):
        capacity = 1 + int(sizes.sum())
        self.final_states = np.zeros(len(starts), np.int32)
        self._alphabet = np.int64(words.max(initial=0) + 1)
        self._from_root = np.zeros(self._alphabet, np.int32)
        # Each state's incoming edge, encoded as parent * alphabet size + word.
        self._edges = np.zeros(capacity, np.int64)
        # Failure links: the state for each state's longest proper suffix.
        self._fallback = np.zeros(capacity, np.int32)
        # Output flags: a pattern ends in this state, only along its failure links, or neither (0).
        self._ending = np.zeros(capacity, np.uint8)
        self._level_starts = [0, 1]
        for depth in range(sizes.max(initial=0)):
            is_active = sizes > depth
            next_states = self._add_level(
                self.final_states[is_active], words[starts[is_active] + depth]
            )
            self.final_states[is_active] = next_states
            self._ending[next_states[sizes[is_active] == depth + 1]] = _HERE

    def matches(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and accepting state of each match, sorted by end position."""
        states = self._states(text)
        positions = np.flatnonzero(self._ending[states])
        states = states[positions]
        hits = [np.empty((2, 0), np.int64)]
        while len(positions):
            hits.append(
                np.stack([positions + 1, states])[:, self._ending[states] == _HERE]
            )
            states = self._fallback[states]
            has_more = self._ending[states] > 0
            positions = positions[has_more]
            states = states[has_more]
        hits = np.hstack(hits)
        ends, states = hits[:, np.argsort(hits[0], kind="stable")]
        return (
            ends + 1 - np.searchsorted(self._level_starts, states, side="right"),
            ends,
            states,
        )

    def _add_level(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Append a trie level and return the child state for each (parent, word) pair."""
        edges = parents * self._alphabet + words
        order = np.argsort(edges)
        edges = edges[order]
        is_new = np.append(True, edges[1:] != edges[:-1])
        level_start = self._level_starts[-1]
        level_end = level_start + int(is_new.sum())
        self._edges[level_start:level_end] = edges[is_new]
        for start in range(level_start, level_end, _STATE_BATCH_SIZE):
            self._link(np.arange(start, min(start + _STATE_BATCH_SIZE, level_end)))
        self._level_starts.append(level_end)
        children = np.empty_like(parents)
        children[order] = np.cumsum(is_new, dtype=np.int32) + (level_start - 1)
        return children

    def _link(self, new_states: np.ndarray) -> None:
        """Set the failure links for a batch of new states. All links point to shallower levels."""
        parents, words = np.divmod(self._edges[new_states], self._alphabet)
        self._fallback[new_states] = self._advance(self._fallback[parents], words)
        self._ending[new_states] = np.minimum(
            self._ending[self._fallback[new_states]], _IN_SUFFIX
        )
        self._from_root[words[parents == 0]] = new_states[parents == 0]

    def _advance(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Transition each state on its word, following failure links until an edge exists."""
        edges = self._edges[: self._level_starts[-1]]
        next_states = self._from_root[words]
        pending = np.flatnonzero((states > 0) & (words > 0))
        states = states[pending]
        while len(pending):
            edge_keys = states * self._alphabet + words[pending]
            candidates = np.searchsorted(edges, edge_keys, side="right") - 1
            has_edge = edges[candidates] == edge_keys
            next_states[pending[has_edge]] = candidates[has_edge]
            states = self._fallback[states]
            should_retry = ~has_edge & (states > 0)
            pending = pending[should_retry]
            states = states[should_retry]
        return next_states

    def _states(self, text: np.ndarray) -> np.ndarray:
        """Run the automaton over ``text`` and return the state after each word."""
        overlap = len(self._level_starts) - 2
        width = max(_WORDS_PER_LANE, 4 * overlap)
        lanes = sliding_window_view(np.pad(text, (overlap, width)), overlap + width)[
            ::width
        ]
        states = np.zeros((overlap + width + 1, len(lanes)), np.int32)
        for step, words in enumerate(np.ascontiguousarray(lanes.T)):
            states[step + 1] = self._advance(states[step], words)
        return states[-width:].T.ravel()[: len(text)]
