"""Aho-Corasick automaton for vocabulary-sized alphabets, stored in flat arrays at 16 bytes per state.

See Aho and Corasick, "Efficient String Matching: An Aid to Bibliographic Search" (1975). A state
depends on at most as many symbols as the longest pattern has, so the input is split into lanes that
overlap by that length and are scanned in lockstep with vectorised operations.
"""

from collections.abc import Iterator

import numpy as np

_SYMBOL_BITS = 32
_LANE_SYMBOLS = 128


class Automaton:
    """Matches the patterns ``symbols[start : start + length]``, whose symbols are positive 32-bit integers.

    States are numbered breadth-first from the root, 0. Each is keyed by its incoming *edge*, which packs the
    parent state and symbol into one integer. The edges are therefore sorted, and a transition is a binary search.
    """

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self._edges = np.array([-1])
        self._first_of_level = []
        self._failure = self._longest_match = np.zeros(1, np.int32)
        states = np.zeros(len(starts), np.int64)
        for depth in range(lengths.max(initial=0)):
            is_active = lengths > depth
            starts = starts[is_active]
            lengths = lengths[is_active]
            states = states[is_active]
            edges, edge_indices = np.unique(
                states << _SYMBOL_BITS | symbols[starts + depth], return_inverse=True
            )
            parents, edge_symbols = np.divmod(edges, 2**_SYMBOL_BITS)
            failure_links = self._advance(self._failure[parents], edge_symbols)

            self._first_of_level.append(len(self._edges))
            states = len(self._edges) + edge_indices
            self._edges, self._failure = np.append(self._edges, edges), np.append(
                self._failure, failure_links
            )
            self._longest_match = np.append(
                self._longest_match, self._longest_match[failure_links]
            )
            terminal_states = states[lengths == depth + 1]
            self._longest_match[terminal_states] = terminal_states

    def matches(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the exclusive end offsets and lengths of all matches, in batches with at most one match per offset."""
        overlap = len(self._first_of_level)
        n_lanes = -(-len(symbols) // _LANE_SYMBOLS)
        padded = np.pad(symbols, (overlap, _LANE_SYMBOLS))
        states = np.zeros((1 + overlap + _LANE_SYMBOLS, n_lanes), np.int32)
        for step in range(overlap + _LANE_SYMBOLS):
            states[step + 1] = self._advance(
                states[step], padded[step::_LANE_SYMBOLS][:n_lanes]
            )
        match_states = self._longest_match[states[1 + overlap :].T.ravel()]
        ends = np.arange(1, len(match_states) + 1)
        while match_states.any():
            ends = ends[match_states > 0]
            match_states = match_states[match_states > 0]
            yield ends, np.searchsorted(self._first_of_level, match_states, "right")
            match_states = self._longest_match[self._failure[match_states]]

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the next state for each state and symbol pair, following failure links as needed."""
        next_states = np.zeros(len(states), np.int32)
        lanes = np.arange(len(states))
        while len(lanes):
            edge_keys = states.astype(np.int64) << _SYMBOL_BITS | symbols
            candidates = np.searchsorted(self._edges, edge_keys, "right") - 1
            has_edge = self._edges[candidates] == edge_keys
            next_states[lanes[has_edge]] = candidates[has_edge]
            unresolved = np.flatnonzero(~has_edge & (states > 0))
            lanes = lanes[unresolved]
            states = self._failure[states[unresolved]]
            symbols = symbols[unresolved]
        return next_states
