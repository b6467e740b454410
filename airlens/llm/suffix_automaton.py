"""Greedy parsing of bytes into the longest phrases that occur in a sample text."""

import numpy as np

# This byte never occurs in UTF-8. It terminates a phrase, so texts joined with it are parsed independently.
SEPARATOR = b"\xff"
_LANE_SIZE = 256
_VECTORIZED_PASSES = 2


class PhraseParser:
    """Suffix automaton of a sample (Blumer et al., 1985), stored as a complete transition table.

    A missing transition in the automaton ends the longest match, so the table maps it to the *phrase-start* state
    of the byte that begins the next phrase. Phrase-start states have the lowest ids, so the state reached after
    a byte indicates whether that byte started a phrase.
    """

    def __init__(self, sample: bytes):
        alphabet = sorted(set(sample))
        # Symbol 0 represents all bytes that do not occur in the sample.
        self._symbols = np.zeros(256, np.uint8)
        self._symbols[alphabet] = np.arange(1, len(alphabet) + 1)
        self._width = width = len(alphabet) + 1

        transitions = _build_suffix_automaton(
            self._symbols[np.frombuffer(sample, np.uint8)].tolist()
        )
        table = np.tile(
            np.arange(width, dtype=np.min_scalar_type(width + len(transitions))),
            (width + len(transitions), 1),
        )
        for state, outgoing in enumerate(transitions, width):
            for symbol, target in outgoing.items():
                table[state, symbol] = width + target
        for symbol, target in transitions[0].items():
            table[symbol] = table[width + target]
        self._table = table.ravel()

    def phrase_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the bytes that start a phrase.

        The data is split into lanes that are parsed in lockstep from a speculative start state. A lane is reparsed
        if the previous lane ends in a different state. Greedy parses synchronise quickly, so after two passes only
        periodic regions differ from a sequential parse. Those regions are then parsed sequentially.
        """
        symbols = np.pad(self._symbols[data], (0, -len(data) % _LANE_SIZE)).reshape(
            -1, _LANE_SIZE
        )
        is_start = np.empty(symbols.shape, bool)
        start_states = np.zeros(len(symbols), self._table.dtype)
        end_states = np.zeros_like(start_states)
        stale_lanes = np.arange(len(symbols))
        for _ in range(_VECTORIZED_PASSES):
            is_start[stale_lanes], end_states[stale_lanes] = self._run(
                symbols[stale_lanes], start_states[stale_lanes]
            )
            stale_lanes = np.flatnonzero(start_states[1:] != end_states[:-1]) + 1
            start_states[stale_lanes] = end_states[stale_lanes - 1]
        for lane in stale_lanes.tolist():
            while lane < len(symbols):
                speculative_end = end_states[lane]
                is_start[lane], end_states[lane] = self._run_alone(
                    symbols[lane], int(end_states[lane - 1])
                )
                if end_states[lane] == speculative_end:
                    break
                lane += 1
        return is_start.ravel()[: len(data)]

    def _run(
        self, lanes: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_start = np.empty((_LANE_SIZE, len(lanes)), bool)
        for step, symbols in enumerate(np.ascontiguousarray(lanes.T)):
            table_indices = np.multiply(states, self._width, dtype=np.intp)
            table_indices += symbols
            states = self._table.take(table_indices)
            np.less(states, self._width, out=is_start[step])
        return is_start.T, states

    def _run_alone(self, lane: np.ndarray, state: int) -> tuple[np.ndarray, int]:
        table = memoryview(self._table)
        width = self._width
        states = [state := table[state * width + symbol] for symbol in lane.tolist()]
        return np.less(states, width), state


def _build_suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Return each state's transitions. Paths from state 0 correspond exactly to the substrings of ``symbols``."""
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
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = transitions[state][symbol]
        if lengths[target] == lengths[state] + 1:
            suffix_links[last] = target
            continue
        clone = len(transitions)
        transitions.append(dict(transitions[target]))
        suffix_links.append(suffix_links[target])
        lengths.append(lengths[state] + 1)
        suffix_links[target] = suffix_links[last] = clone
        while state >= 0 and transitions[state].get(symbol) == target:
            transitions[state][symbol] = clone
            state = suffix_links[state]
    return transitions
