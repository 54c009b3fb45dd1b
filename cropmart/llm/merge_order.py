"""Check which pieces of a BPE vocabulary can be adjacent in a valid encoding.

BPE repeatedly merges the highest-scoring adjacent pair, choosing the leftmost on ties. A sequence of pieces is a valid
encoding if and only if every adjacent pair is the encoding of its concatenated text (van Antwerpen and Neubeck, 2024).
This turns merge order into a constraint on path transitions, which a left-to-right search can enforce.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import pairwise

MAX_CACHED_PAIRS = 200_000

# One stage in a piece's merge history: the next merge's score, and the first and last symbols before that merge.
Stage = tuple[float, str, str]


class AdjacencyCache(dict):
    """``cache[left, right]`` returns whether ``right`` can follow ``left``, which is None at the sequence start."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        super().__init__()
        self.scores = scores
        self.histories: dict[str, list[Stage]] = {}

    def _history(self, piece: str) -> list[Stage]:
        if piece not in self.histories:
            symbols, stages = list(piece), []
            while not stages or stages[-1][0] > -math.inf:
                merge_scores = [
                    self.scores.get(left + right, -math.inf)
                    for left, right in pairwise(symbols)
                ] + [-math.inf]
                stages.append((max(merge_scores), symbols[0], symbols[-1]))
                index = merge_scores.index(max(merge_scores))
                symbols[index : index + 2] = ["".join(symbols[index : index + 2])]
            self.histories[piece] = stages
        return self.histories[piece]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Replay both pieces' merge histories and return True if no merge across their boundary takes priority."""
        left_stages = iter(self._history(left))
        right_stages = iter(self._history(right))
        (left_score, _, last), (right_score, first, _) = next(left_stages), next(
            right_stages
        )
        while not left_score < self.scores.get(last + first, -math.inf) >= right_score:
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                left_score, _, last = next(left_stages)
            else:
                right_score, first, _ = next(right_stages)
        return False

    def __missing__(self, pair: tuple[str | None, str]) -> bool:
        left, right = pair
        if len(self) >= MAX_CACHED_PAIRS:
            self.clear()
        is_reachable = self._history(right)[-1][1] == right
        self[pair] = allowed = is_reachable and (
            left is None or self._stay_apart(left, right)
        )
        return allowed
