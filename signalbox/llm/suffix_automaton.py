"""Suffix automata stored as flat transition tables, with vectorized greedy parsing of texts.

The suffix automaton of a sample accepts exactly the sample's substrings, with fewer than two states
and three transitions per byte (Blumer et al., 1985). Traversing it from the start state until a
transition is missing therefore finds the longest match.
"""

from __future__ import annotations

import numpy as np

from signalbox.llm.arrays import lengths_to_offsets

# Texts are parsed in blocks of this size, which caps the phrase length. The last block is padded.
BLOCK_BYTES = 256
_PAD_BYTE = b"\0"

# Row offsets of the dead state (no transitions; follows a byte not in the sample) and start state.
_DEAD_ROW, _START_ROW = 0, 1
_FREE_SLOT = 0xFF


def build_automaton(sample: bytes) -> np.ndarray:
    """Build the suffix automaton of UTF-8 text without NUL bytes, as a flat array.

    The table uses row displacement: each state's 256-slot row has its own offset and overlaps other
    rows. The slot at ``row + byte`` holds ``next_row << 8 | byte``, so a slot with any other low
    byte is not a transition of this state.
    """
    states = _build_transitions(sample)
    row_offsets = _assign_row_offsets(states)
    table = np.full(max(row_offsets) + 256, _FREE_SLOT, np.int64)
    for row, transitions in zip(row_offsets, states, strict=True):
        for byte, target in transitions.items():
            table[row + byte] = row_offsets[target] << 8 | byte
    return table


class TextBlocks:
    """UTF-8 texts without NUL bytes, split into fixed-size blocks for vectorized parsing."""

    def __init__(self, texts: list[bytes]):
        self.lengths = np.array([len(text) for text in texts], np.int64)
        self._filled = -self.lengths % BLOCK_BYTES
        self._bounds = lengths_to_offsets((self.lengths + self._filled) // BLOCK_BYTES)
        padded = b"".join(
            text + _PAD_BYTE * (-len(text) % BLOCK_BYTES) for text in texts
        )
        self._steps = np.frombuffer(padded, np.uint8).reshape(-1, BLOCK_BYTES).T.copy()

    def count_phrases(self, table: np.ndarray) -> np.ndarray:
        """Count the greedy longest matches covering each text. An unmatched byte counts as one."""
        start_slots = table[_START_ROW : _START_ROW + 256]
        restart_rows = np.where(
            start_slots & 0xFF == np.arange(256), start_slots >> 8, _DEAD_ROW
        )
        current_rows = np.full(self._bounds[-1], _DEAD_ROW, np.int64)
        phrase_counts = np.zeros(self._bounds[-1], np.int16)
        for input_bytes in self._steps:
            symbols = input_bytes.astype(np.int64)
            slots = table.take(current_rows + symbols)
            is_mismatch = slots.astype(np.uint8) != input_bytes
            current_rows = np.where(is_mismatch, restart_rows.take(symbols), slots >> 8)
            phrase_counts += is_mismatch
        return np.diff(lengths_to_offsets(phrase_counts)[self._bounds]) - self._filled


def _build_transitions(sample: bytes) -> list[dict[int, int]]:
    """Build each state's transitions using the online construction. State 0 is the start state."""
    states: list[dict[int, int]] = [{}]
    suffix_links, lengths, last = [-1], [0], 0
    for byte in sample:
        state, last = last, len(states)
        states.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and byte not in states[state]:
            states[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = states[state][byte]
        if lengths[target] > lengths[state] + 1:
            clone = len(states)
            states.append(dict(states[target]))
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and states[state][byte] == target:
                states[state][byte] = clone
                state = suffix_links[state]
    return states


def _assign_row_offsets(states: list[dict[int, int]]) -> list[int]:
    """Assign increasing row offsets, from the start state on, so that no transitions collide."""
    row_offsets, occupied_mask, row = [], 0, _DEAD_ROW
    for transitions in states:
        required_mask = sum(1 << byte for byte in transitions)
        row, occupied_mask = row + 1, occupied_mask >> 1
        while occupied_mask & required_mask:
            row, occupied_mask = row + 1, occupied_mask >> 1
        row_offsets.append(row)
        occupied_mask |= required_mask
    return row_offsets
