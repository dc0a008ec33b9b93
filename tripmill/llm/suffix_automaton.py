"""Greedy longest-match parsing of texts against a reference text, using its suffix automaton."""

from __future__ import annotations

import numpy as np

from tripmill.llm.alphabet import PADDING

_LANE = 1024
_RUN_UP = 128
_COST_BITS = 2
_COST_MASK = (1 << _COST_BITS) - 1
# A symbol missing from the reference text ends the phrase and must also be encoded as a literal.
_CONTINUES, _NEW_PHRASE, _LITERAL = range(3)


class Lanes:
    """Concatenated ``PADDING``-terminated texts, split into equal-length lanes for vectorized parsing."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray) -> None:
        stream = np.insert(symbols, offsets[1:], PADDING)
        stream = np.pad(stream, (0, -len(stream) % _LANE), constant_values=PADDING)
        self.steps = np.ascontiguousarray(stream.reshape(-1, _LANE).T)
        self.text_starts = offsets[:-1] + np.arange(len(offsets) - 1)


class PhraseParser:
    """Suffix automaton of the reference text ``known``, stored as a transition table that also handles mismatches."""

    def __init__(self, known: np.ndarray, alphabet_size: int) -> None:
        transitions = _build_suffix_automaton(known.tolist())
        targets = np.zeros((len(transitions), alphabet_size), np.int32)
        for state, outgoing in enumerate(transitions):
            for symbol, target in outgoing.items():
                targets[state, symbol] = target
        # No transition leads to the initial state, so 0 means no transition. The symbol then starts the next phrase.
        costs = np.where(
            targets > 0,
            _CONTINUES,
            np.where(targets[0] > 0, _NEW_PHRASE, _LITERAL).astype(np.int8),
        )
        targets = np.where(targets > 0, targets, targets[0])
        costs[:, PADDING] = _CONTINUES
        self._table = (targets * alphabet_size << _COST_BITS | costs).ravel()

    def count_phrases(self, lanes: Lanes) -> np.ndarray:
        """Count the phrases in each text, with exactly the same result as a sequential parse.

        Parses that start at different offsets converge quickly, so a warm-up over the end of the previous
        lane almost always predicts a lane's start state. Mispredicted lanes are parsed again.
        """
        predicted_states = np.zeros(lanes.steps.shape[1], np.int32)
        _, predicted_states[1:] = self._parse_together(
            lanes.steps[-_RUN_UP:, :-1], predicted_states[1:]
        )
        costs, end_states = self._parse_together(lanes.steps, predicted_states)
        for lane in range(1, len(predicted_states)):
            if predicted_states[lane] != end_states[lane - 1]:
                costs[:, lane], end_states[lane] = self._parse_alone(
                    lanes.steps[:, lane].tolist(), int(end_states[lane - 1])
                )
        return 1 + np.add.reduceat(costs.T.ravel(), lanes.text_starts, dtype=np.int64)

    def _parse_together(
        self, steps: np.ndarray, row_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Parse all columns of ``steps`` at once and return the per-symbol costs and final table row offsets."""
        costs = np.empty_like(steps)
        for step, symbols in enumerate(steps):
            entries = self._table.take(row_offsets + symbols)
            costs[step], row_offsets = entries & _COST_MASK, entries >> _COST_BITS
        return costs, row_offsets

    def _parse_alone(
        self, symbols: list[int], row_offset: int
    ) -> tuple[list[int], int]:
        costs, table = [], memoryview(self._table)
        for symbol in symbols:
            entry = table[row_offset + symbol]
            costs.append(entry & _COST_MASK)
            row_offset = entry >> _COST_BITS
        return costs, row_offset


def _build_suffix_automaton(text: list[int]) -> list[dict[int, int]]:
    """Return each state's transitions. Paths from state 0 match exactly the substrings (Blumer et al., 1985)."""
    transitions = [{}]
    max_lengths = [0]
    suffix_links = [-1]
    last = 0
    for symbol in text:
        state, last = last, len(transitions)
        transitions.append({})
        max_lengths.append(max_lengths[state] + 1)
        suffix_links.append(0)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][symbol]
        if max_lengths[target] > max_lengths[state] + 1:
            # Only the target state's shorter strings also end at this position, so split them into a clone.
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            max_lengths.append(max_lengths[state] + 1)
            suffix_links.append(suffix_links[target])
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions
