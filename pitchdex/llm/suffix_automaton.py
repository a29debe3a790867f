"""Build a text's suffix automaton and greedily parse other texts into its substrings."""

from __future__ import annotations

import numpy as np

# Never occurs in valid UTF-8. Pads the last lane of a text and is excluded from phrase counts.
PADDING = 0xFF


def build_suffix_automaton(text: bytes) -> np.ndarray:
    """Build the suffix automaton of `text` as transition rows (state, byte, next state).

    Paths from state 0 correspond exactly to the text's substrings. Uses the online construction of
    Blumer et al. (1985), which produces fewer than three transitions per byte.
    """
    transitions: list[dict[int, int]] = [{}]
    suffix_links, lengths, last = [-1], [0], 0
    for byte in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = transitions[state][byte]
        if lengths[target] == lengths[state] + 1:
            suffix_links[last] = target
            continue
        clone = len(transitions)
        transitions.append(dict(transitions[target]))
        suffix_links.append(suffix_links[target])
        lengths.append(lengths[state] + 1)
        suffix_links[target] = suffix_links[last] = clone
        while state >= 0 and transitions[state][byte] == target:
            transitions[state][byte] = clone
            state = suffix_links[state]
    rows = [
        (state, *edge)
        for state, outgoing in enumerate(transitions)
        for edge in outgoing.items()
    ]
    return np.array(rows, np.int32).reshape(-1, 3)


def count_phrases(automaton: np.ndarray, lanes: np.ndarray) -> np.ndarray:
    """Count the phrases in a greedy longest-match parse of each lane (column) of a byte matrix.

    A byte with no transition ends the current phrase and starts the next. An unknown byte is a
    phrase by itself. All lanes advance together with one table lookup per byte: a missing
    transition leads to a marked copy of the state that the byte reaches from the initial state.
    """
    states, symbols, targets = automaton.T
    alphabet = np.flatnonzero(np.bincount(symbols))
    unknown_code = len(alphabet)
    padding_code = len(alphabet) + 1
    width = len(alphabet) + 2
    codes = np.full(256, unknown_code, np.uint8)
    codes[alphabet], codes[PADDING] = np.arange(len(alphabet)), padding_code
    n_states = targets.max(initial=0) + 1
    transitions = np.empty((n_states + width, width), np.int32)
    transitions[:] = np.append(n_states + np.arange(padding_code), 0) * width
    transitions[states, codes[symbols]] = targets * width
    transitions[n_states + codes[symbols[states == 0]]] = transitions[
        targets[states == 0]
    ]

    encoded = np.frombuffer(lanes.tobytes().translate(codes.tobytes()), np.uint8)
    state = np.full(lanes.shape[1], (n_states + unknown_code) * width, np.int32)
    phrase_counts = np.zeros(lanes.shape[1], np.int32)
    for step_codes in encoded.reshape(lanes.shape):
        state = transitions.take(state + step_codes)
        phrase_counts += state >= n_states * width
    return phrase_counts
