"""Suffix automata for counting phrases in the greedy parse of many texts against one reference text.

Parsing is sequential, but NumPy is fast only when vectorised. Texts are therefore split into fixed-width *lanes*, each
parsed speculatively as if it started a new phrase. Each lane is then reparsed from the previous lane's actual end state
until the two parses converge, which usually happens quickly. The result is identical to a sequential parse of each text.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from mandicast.llm.arrays import split_ranges

_LANE = 256
# Reserved symbols. A language's characters take the subsequent ids in descending order of frequency.
_PADDING, _UNSEEN = 0, 1
# Number of symbols in the dense transition table. Transitions on rarer symbols are looked up in a sorted array.
_TABLE_SYMBOLS = 48


def build_suffix_automaton(symbols: Sequence[int]) -> list[dict[int, int]]:
    """Return the suffix automaton's transitions. Paths from state 0 match exactly the substrings of ``symbols``."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0
    for symbol in symbols:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol], state = last, suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][symbol]
        if lengths[target] > lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol], state = clone, suffix_links[state]
    return transitions


def build_packed_automaton(code_points: Sequence[int]) -> tuple[list[int], bytes, int]:
    """Return the alphabet, the compressed automaton transitions, and the estimated ``CrossParser`` size in bytes."""
    symbols = {
        code_point: _UNSEEN + rank
        for rank, (code_point, _) in enumerate(Counter(code_points).most_common(), 1)
    }
    transitions = build_suffix_automaton(
        [symbols[code_point] for code_point in code_points]
    )
    edges = np.fromiter(
        (
            (state, *edge)
            for state, outgoing in enumerate(transitions)
            for edge in outgoing.items()
        ),
        ("<i4", 3),
    )
    memory_bytes = (
        4 * len(transitions) * min(len(symbols) + 2, _TABLE_SYMBOLS)
        + edges.nbytes
        + 4 * sys.maxunicode
    )
    return (
        list(symbols),
        pa.compress(edges.tobytes(), "zstd", asbytes=True),
        memory_bytes,
    )


class Lanes(NamedTuple):
    """A zero-padded matrix of code points with one lane per column, and the index of each lane's source text."""

    points: np.ndarray
    owners: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, code_points: np.ndarray, bounds: np.ndarray) -> Lanes:
        """Split concatenated texts into lanes."""
        text_indices, _, sizes = split_ranges(bounds[:-1], np.diff(bounds), _LANE)
        lanes = np.zeros((len(sizes), _LANE), np.int32)
        lanes[np.arange(_LANE) < sizes[:, None]] = code_points
        return cls(
            np.ascontiguousarray(lanes.T, np.intp), text_indices, len(bounds) - 1
        )


class CrossParser:
    """Greedy parser over the output of ``build_packed_automaton``. A failed transition starts the next phrase directly.

    An *entry* is twice the offset of a state's table row, plus one if the transition into that state started a phrase.
    """

    def __init__(self, alphabet: Sequence[int], transitions: bytes) -> None:
        decompressed = pa.input_stream(
            pa.py_buffer(transitions), compression="zstd"
        ).read()
        states, symbols, targets = (
            np.frombuffer(decompressed, "<i4").astype(np.int64).reshape(-1, 3).T
        )
        self._n_symbols = len(alphabet) + 2
        n_states = int(targets.max(initial=0)) + 1
        self._width = min(self._n_symbols, _TABLE_SYMBOLS)
        self._symbols = np.full(
            sys.maxunicode + 1, _UNSEEN, np.uint8 if self._n_symbols < 256 else np.int32
        )
        self._symbols[[0, *alphabet]] = [_PADDING, *range(_UNSEEN + 1, self._n_symbols)]

        entries = 2 * self._width * targets + (states == 0)
        in_table = symbols < self._width
        self._restarts = np.ones(
            self._n_symbols, np.int32 if self._width * n_states < 2**30 else np.int64
        )
        self._restarts[symbols[states == 0]] = entries[states == 0]
        table = np.tile(self._restarts[: self._width], (n_states, 1))
        table[:, _PADDING] = 0
        table[states[in_table], symbols[in_table]] = entries[in_table]
        keys = self._key(self._width * states[~in_table], symbols[~in_table])
        order = np.argsort(keys)
        self._table = table.ravel()
        self._rare_keys = keys[order]
        self._rare_entries = entries[~in_table][order]

    def count(self, lanes: Lanes) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's phrase count and how many of those phrases are a single out-of-alphabet character."""
        symbols = self._symbols.take(lanes.points)
        history = np.empty(symbols.shape, self._table.dtype)
        entries = np.zeros(len(lanes.owners), self._table.dtype)
        for position, step_symbols in enumerate(symbols):
            entries = history[position] = self._step(entries, step_symbols)

        continues_text = np.diff(lanes.owners, prepend=-1) == 0
        start_entries = np.zeros_like(entries)
        is_first_repair = True
        while (
            is_stale := (
                incoming_entries := np.roll(history[-1] & ~1, 1) * continues_text
            )
            != start_entries
        ).any():
            # After the first pass, defer lanes whose predecessor is still stale to avoid redundant reparsing.
            ready_lanes = np.flatnonzero(
                is_stale if is_first_repair else is_stale & ~np.roll(is_stale, 1)
            )
            start_entries[ready_lanes], is_first_repair = (
                incoming_entries[ready_lanes],
                False,
            )
            self._repair(history, symbols, ready_lanes, incoming_entries[ready_lanes])

        n_phrases = (history & 1).sum(axis=0, dtype=np.int32)
        n_unseen = (symbols == _UNSEEN).sum(axis=0, dtype=np.int16)
        return tuple(
            np.bincount(lanes.owners, counts, lanes.n_texts)
            for counts in (n_phrases, n_unseen)
        )

    def _repair(
        self,
        history: np.ndarray,
        symbols: np.ndarray,
        lane_indices: np.ndarray,
        entries: np.ndarray,
    ) -> None:
        for stored_entries, step_symbols in zip(history, symbols):
            entries = self._step(entries, step_symbols.take(lane_indices))
            has_changed = entries != stored_entries.take(lane_indices)
            lane_indices = lane_indices[has_changed]
            entries = entries[has_changed]
            if not len(lane_indices):
                return
            stored_entries[lane_indices] = entries

    def _step(self, entries: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        next_entries = self._table.take((entries >> 1) + symbols, mode="clip")
        if len(self._rare_keys) and len(
            rare_lanes := np.flatnonzero(symbols >= self._width)
        ):
            keys = self._key(entries[rare_lanes] >> 1, symbols[rare_lanes])
            indices = np.searchsorted(self._rare_keys[:-1], keys)
            exists = self._rare_keys[indices] == keys
            next_entries[rare_lanes] = np.where(
                exists, self._rare_entries[indices], self._restarts[symbols[rare_lanes]]
            )
        return next_entries

    def _key(self, row_offsets: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        return row_offsets.astype(np.int64) * self._n_symbols + symbols
