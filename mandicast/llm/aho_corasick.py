"""An Aho-Corasick automaton (1975) over integer symbols, stored in three flat arrays."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Reserved symbol that appears in no pattern and always transitions to the root.
UNKNOWN_SYMBOL = 0
# Bytes per state: incoming edge, failure link and output link.
STATE_BYTES = 16

_STRETCH = 64


class Automaton:
    """Multi-pattern matcher for the patterns ``symbols[start : start + length]``, which must be non-empty.

    States are numbered breadth-first from the root, 0. ``edges`` encodes each state's parent and symbol, and is
    therefore sorted. ``ends`` holds each pattern's terminal state; identical patterns share one.
    """

    def __init__(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        self.width = np.int64(symbols.max(initial=UNKNOWN_SYMBOL)) + 1
        self.ends = np.zeros(len(starts), np.int64)
        edges = np.empty(lengths.sum() + 1, np.int64)
        self.levels = [1]
        edges[0] = -1
        for depth in range(lengths.max(initial=1)):
            active = np.flatnonzero(lengths > depth)
            level_start = self.levels[-1]
            keys = self.ends[active] * self.width + symbols[starts[active] + depth]
            keys, inverse = np.unique(keys, return_inverse=True)
            self.ends[active], edges[level_start : level_start + len(keys)] = (
                level_start + inverse,
                keys,
            )
            self.levels.append(level_start + len(keys))
        self.edges = edges[: self.levels[-1]]
        self.from_root = np.zeros(self.width, np.int32)
        self.from_root[self.edges[1 : self.levels[1]]] = np.arange(1, self.levels[1])

        self.failures, self.outputs = np.zeros((2, len(self.edges)), np.int32)
        self.outputs[self.ends] = self.ends
        for low, high in pairwise(self.levels[1:]):
            parents, edge_symbols = np.divmod(self.edges[low:high], self.width)
            self.failures[low:high] = self._step(self.failures[parents], edge_symbols)
            non_terminal = low + np.flatnonzero(self.outputs[low:high] == 0)
            self.outputs[non_terminal] = self.outputs[self.failures[non_terminal]]

    def matches(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, stop offset and terminal state of every match, sorted by stop offset."""
        states = self._walk(text)
        stops = np.arange(1, len(text) + 1)
        results = [np.zeros((2, 0), np.int64)]
        while len(matched := np.flatnonzero(self.outputs[states])):
            stops = stops[matched]
            terminal_states = self.outputs[states[matched]]
            results.append(np.array([stops, terminal_states]))
            states = self.failures[terminal_states]
        results = np.hstack(results)
        stops, terminal_states = results[:, np.argsort(results[0], kind="stable")]
        return (
            stops - np.searchsorted(self.levels, terminal_states, "right"),
            stops,
            terminal_states,
        )

    def _walk(self, text: np.ndarray) -> np.ndarray:
        """Return the state after each input symbol.

        A state depends on at most as many symbols as the longest pattern has, so the scan is vectorized across
        chunks of the text that overlap by that length.
        """
        overlap = len(self.levels) - 2
        padded = np.pad(
            text,
            (overlap, _STRETCH - len(text) % _STRETCH),
            constant_values=UNKNOWN_SYMBOL,
        )
        symbols_by_step = sliding_window_view(padded, overlap + _STRETCH)[
            ::_STRETCH
        ].T.copy()
        states = np.zeros(
            (len(symbols_by_step) + 1, symbols_by_step.shape[1]), np.int32
        )
        for step, symbols in enumerate(symbols_by_step):
            states[step + 1] = self._step(states[step], symbols)
        return states[overlap + 1 :].T.ravel()[: len(text)]

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Advance each state by its symbol, following failure links until a matching edge is found."""
        next_states = self.from_root[symbols]
        pending = np.flatnonzero((states > 0) & (symbols != UNKNOWN_SYMBOL))
        states = states[pending]
        while len(pending):
            keys = states * self.width + symbols[pending]
            targets = self.edges[:-1].searchsorted(keys)
            has_edge = self.edges[targets] == keys
            states = self.failures[states]
            next_states[pending[has_edge]] = targets[has_edge]
            unresolved = ~has_edge & (states > 0)
            pending = pending[unresolved]
            states = states[unresolved]
        return next_states
