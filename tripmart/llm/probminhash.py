"""ProbMinHash signatures of weighted sets.

Every element of a weighted set emits a Poisson process of arrivals at a
rate equal to its weight, each arrival aimed at a random register; a
register keeps the element that arrives first.  Two sets agree in a register
with probability equal to their probability Jaccard similarity.  An element
stops as soon as its next arrival is later than the slowest register.
"""

from __future__ import annotations

import numpy as np

from tripmart.llm.words import mix

_STEP = np.uint64(0x9E3779B97F4A7C15)


def signatures(hashes: np.ndarray, rows: np.ndarray, weights: np.ndarray, n_rows: int, registers: int) -> np.ndarray:
    """An ``n_rows x registers`` array of winning element hashes; rows without elements are zero."""
    first = np.full(n_rows * registers, np.inf)
    winner = np.zeros(n_rows * registers, np.uint64)
    state, clock, rate = hashes.copy(), np.zeros(len(hashes)), weights.astype(float)
    element, row = hashes, rows
    while len(state):
        state = state + _STEP
        draw = mix(state)
        clock = clock - np.log(((draw >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / rate
        cell = row * registers + ((mix(draw + _STEP) >> np.uint64(32)) * np.uint64(registers) >> np.uint64(32)).astype(np.int64)
        early = np.flatnonzero(clock < first[cell])
        np.minimum.at(first, cell[early], clock[early])
        won = early[clock[early] == first[cell[early]]]
        winner[cell[won]] = element[won]
        slowest = first.reshape(n_rows, registers).max(axis=1)
        on = np.flatnonzero(clock < slowest[row])
        state, clock, rate, element, row = state[on], clock[on], rate[on], element[on], row[on]
    return winner.reshape(n_rows, registers)
