"""Segment a character stream into vocabulary pieces using online Viterbi decoding."""

from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache
from itertools import pairwise
from math import inf

# Subtracted from a unigram model's lowest piece score to score unknown characters, as in SentencePiece.
UNKNOWN_PENALTY = 10
_MAX_CACHED_STEPS = 1 << 16
_MAX_CACHED_PAIRS = 1 << 18


class StreamingViterbi:
    """Finds the best path through the piece lattice. Out-of-vocabulary characters are emitted as individual pieces.

    For a unigram model, ``scores`` are log-probabilities and the best path maximizes their sum. For a BPE model
    (``merges=True``), they only rank the merges, so their sum is meaningless. However, a piece sequence is a valid
    BPE encoding if and only if each adjacent pair is the BPE encoding of its concatenated text. In that mode every
    piece scores 0 and all other transitions are disallowed, which leaves the BPE encoding as the only path.
    """

    def __init__(self, scores: Mapping[str, float], merges: bool) -> None:
        self._scores, self._merges = scores, merges
        self._unknown_score = min(scores.values(), default=0) - UNKNOWN_PENALTY
        self._longest = max(map(len, scores), default=1)
        self._unfinished = {
            piece[:length] for piece in scores for length in range(1, len(piece))
        }
        self._step = lru_cache(_MAX_CACHED_STEPS)(self._step)
        self._may_follow = lru_cache(_MAX_CACHED_PAIRS)(self._may_follow)

    def segment(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield pieces incrementally, once further input can no longer change them.

        The search keeps a *window*, the longest input suffix that is a proper prefix of some piece, and one
        backpointer per boundary since the last commit. A path survives only if it ends at a boundary where such a
        prefix starts. Whenever the pending input exceeds the maximum piece length, all surviving paths are traced
        back until they converge, and everything up to that point is committed.
        """
        step = self._step
        may_follow = self._may_follow
        merges = self._merges
        window = ""
        backpointers = [""]
        path_scores = [0.0]
        max_pending = self._longest
        for character in characters:
            window, candidates, survivor_mask = step(window + character)
            best_score = -inf
            for piece, length, score in candidates:
                if merges:
                    if may_follow(backpointers[-length], piece):
                        best_score, best_piece = 0.0, piece
                        break
                elif path_scores[-length] + score > best_score:
                    best_score = path_scores[-length] + score
                    best_piece = piece
            backpointers.append(best_piece)
            path_scores.append(best_score)
            if len(path_scores) <= max_pending:
                continue

            # Bit k marks the boundary k characters back. Follow the lowest bit's backpointer until one bit remains.
            while survivor_mask & (survivor_mask - 1):
                lowest_bit = survivor_mask & -survivor_mask
                survivor_mask = survivor_mask ^ lowest_bit | lowest_bit << len(
                    backpointers[-lowest_bit.bit_length()]
                )
            if convergence_point := len(path_scores) - survivor_mask.bit_length():
                yield from _backtrack(convergence_point, backpointers)
                del backpointers[:convergence_point], path_scores[:convergence_point]
            # Paths may not converge in a long run of one character; exponential backoff keeps the runtime linear.
            max_pending = (
                2 * len(path_scores)
                if len(path_scores) > 4 * self._longest
                else self._longest
            )
        yield from _backtrack(len(path_scores) - 1, backpointers)

    def _step(self, text: str) -> tuple[str, list[tuple[str, int, float]], int]:
        """Given the window plus one character, return the new window, the pieces ending here and the survivor bitmask."""
        suffixes = [text[start:] for start in range(len(text))]
        candidates = [
            (piece, len(piece), self._scores.get(piece, self._unknown_score))
            for piece in suffixes
            if piece in self._scores or len(piece) == 1
        ]
        partial_matches = [
            suffix for suffix in suffixes if suffix in self._unfinished
        ] + [""]
        return (
            partial_matches[0],
            candidates,
            sum(1 << len(suffix) for suffix in partial_matches),
        )

    def _may_follow(self, left: str, right: str) -> bool:
        """Return whether BPE encodes ``left + right`` as those same pieces. ``left`` is empty at the start of input."""
        symbols = list(left + right)
        while True:
            merge_scores = [
                self._scores.get(first + second, -inf)
                for first, second in pairwise(symbols)
            ]
            if (best_score := max(merge_scores, default=-inf)) == -inf:
                return symbols == ([left, right] if left else [right])
            i = merge_scores.index(best_score)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]


def _backtrack(boundary: int, backpointers: list[str]) -> list[str]:
    pieces = []
    while boundary:
        pieces.append(backpointers[boundary])
        boundary -= len(pieces[-1])
    return pieces[::-1]
