"""Vectorized 64-bit hashing of substrings, words and shingles over batches of texts."""

import re
import sys
from collections.abc import Sequence
from functools import cache

import numpy as np

WORD = re.compile(r"[^\W_]+")

# The golden-ratio constant, and the multipliers of the SplitMix64 finalizer.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_CONSTANTS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    for multiplier in _MIX_CONSTANTS:
        values = (values ^ (values >> 30)) * np.uint64(multiplier)
    return values ^ (values >> 31)


class SubstringHashes:
    """Constant-time polynomial hashes for any substring of a sequence. Equal substrings have equal hashes."""

    def __init__(self, symbols: np.ndarray) -> None:
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(
            np.full(len(symbols), _HASH_BASE, np.uint64).cumprod() * symbols,
            out=self._sums[1:],
        )
        self._inverse_powers = np.full(
            len(symbols) + 1, pow(_HASH_BASE, -1, 2**64), np.uint64
        ).cumprod()

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return the hash of each substring ``[start, end)``."""
        return mix(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )

    def of_width(self, width: int) -> np.ndarray:
        """Return the hash of every sliding window of ``width`` symbols."""
        return self.between(slice(None, -width), slice(width, None))


def split_words(text: str) -> list[str]:
    """Split text into lowercase alphanumeric tokens, using the same tokenization as :class:`Words`."""
    return WORD.findall(text.lower())


class Words:
    """The words of a batch of texts, in order. ``owners`` holds the index of each word's source text."""

    def __init__(self, texts: Sequence[str]) -> None:
        lowercased = [text.lower() for text in texts]
        code_points = np.frombuffer(" ".join(lowercased).encode("utf-32-le"), np.uint32)
        boundaries = np.flatnonzero(
            np.diff(_build_word_char_table()[code_points], prepend=False, append=False)
        )
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        self._substrings = SubstringHashes(code_points)
        self.owners = np.searchsorted(
            np.cumsum([len(text) + 1 for text in lowercased]),
            self._starts,
            side="right",
        )

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return self._substrings.between(self._starts, self._ends)

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return text indices and hashes for the ``length``-character prefixes of words longer than ``length``.

        The hashes are bitwise inverted so that a stem does not collide with the identical whole word.
        """
        is_long = self._ends - self._starts > length
        return self.owners[is_long], ~self._substrings.between(
            self._starts[is_long], self._starts[is_long] + length
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return text indices and hashes for all ``width``-word shingles that do not cross a text boundary."""
        word_hashes = self.hashes()
        n_windows = max(len(self.owners) - width + 1, 0)
        shingle_hashes = np.zeros(n_windows, np.uint64)
        for offset in range(width):
            shingle_hashes = (
                shingle_hashes * np.uint64(_HASH_BASE)
                + word_hashes[offset : offset + n_windows]
            )
        in_same_text = self.owners[:n_windows] == self.owners[width - 1 :]
        return self.owners[:n_windows][in_same_text], mix(shingle_hashes[in_same_text])


@cache
def _build_word_char_table() -> np.ndarray:
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    table = np.zeros(len(all_chars), bool)
    for match in WORD.finditer(all_chars):
        table[match.start() : match.end()] = True
    return table
