"""Encode Arrow string arrays to token IDs using a ``tokenizers`` definition file."""

import json
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from claimloom.llm.batches import get_bytes_and_offsets, lengths_to_offsets
from claimloom.llm.word_cache import TOKEN_IDS_TYPE, WordCache

# The tokenizers library is fastest on strings of about 1 KB.
_WORDS_PER_STRING = 128
# Bytes that cannot start a whitespace character in UTF-8.
_IS_NON_SPACE_BYTE = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)
_IS_LETTER_BYTE = np.array([bytes([byte]).isalpha() for byte in range(256)])


class TextEncoder:
    """Produces the same IDs as ``Tokenizer.encode(text, add_special_tokens=False)``, without padding or truncation.

    Special token strings in the input are encoded as ordinary text. A plain byte-level tokenizer never merges across
    word boundaries, so IDs are cached per word and the library is called only on cache misses. Any other tokenizer
    encodes the full texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._cache = (
            WordCache(_word_starts, self._encode_words)
            if _is_plain_byte_level(tokenizer)
            else None
        )
        self._token_bytes = np.array(
            [
                len(tokenizer.id_to_token(i) or "")
                for i in range(tokenizer.get_vocab_size())
            ]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs for each text. Texts must be non-null."""
        return (
            self._cache.encode(texts)
            if self._cache
            else pa.array(self._ask(texts.to_pylist()), TOKEN_IDS_TYPE)
        )

    def _ask(self, strings: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated chunks, then split the IDs back per word using each token's byte length."""
        data, offsets = get_bytes_and_offsets(words)
        can_concat = _find_leading_spaces(data)[offsets[:-1]] & (np.diff(offsets) > 1)
        can_concat[::_WORDS_PER_STRING] = False
        bounds = [*offsets[:-1][~can_concat].tolist(), len(data)]
        raw = data.tobytes()
        ids = np.fromiter(
            chain.from_iterable(
                self._ask([raw[a:b].decode() for a, b in pairwise(bounds)])
            ),
            np.int32,
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(self._token_bytes[ids]).searchsorted(offsets), ids
        )


def _find_leading_spaces(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces followed by a visible character. These start a token regardless of preceding text."""
    return (data == ord(" ")) & _IS_NON_SPACE_BYTE[np.roll(data, -1)]


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of word starts: leading spaces, ends of letter runs and visible characters after one newline."""
    is_letter = _IS_LETTER_BYTE[data]
    is_ascii = data < 0x80
    is_visible = is_ascii & (data > ord(" "))
    is_line_start = np.roll(is_visible, 2) & np.roll(data == ord("\n"), 1) & is_visible
    return (
        _find_leading_spaces(data)
        | np.roll(is_letter, 1) & ~is_letter & is_ascii
        | is_line_start
    )


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer_config = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    return (
        {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}.items()
        <= pre_tokenizer_config.items()
        and tokenizer.normalizer is None
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
