"""Viterbi decoding of the highest-scoring state sequence."""

from collections.abc import Iterable

import numpy as np


def best_path(scores: np.ndarray, transitions: Iterable[np.ndarray]) -> list[int]:
    """Return the state sequence maximizing the sum of `scores[step, state]` and transition scores.

    `transitions` has one [from, to] matrix for each step after the first. Ties are broken by the
    lowest state index.
    """
    if not len(scores):
        return []
    best_scores, backpointers = scores[0], []
    for score, transition in zip(scores[1:], transitions):
        candidate_scores = best_scores[:, None] + transition
        backpointers.append(candidate_scores.argmax(axis=0).tolist())
        best_scores = candidate_scores.max(axis=0) + score
    path = [int(best_scores.argmax())]
    for prev_states in reversed(backpointers):
        path.append(prev_states[path[-1]])
    return path[::-1]
