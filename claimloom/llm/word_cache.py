"""Cache token ids per distinct word, which avoids most tokenizer work on natural-language text."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimloom.llm.batches import SLICE_BYTES, get_bytes_and_offsets, iter_slices

CAPACITY_BYTES = 32 << 20
TOKEN_IDS_TYPE = pa.list_(pa.int32())


class WordCache:
    """Encodes texts by concatenating the cached token ids of their words.

    ``word_starts`` returns a mask over UTF-8 bytes that marks boundaries which no token spans and where the tokenizer
    resets. ``encode_words`` returns a list of token ids per word. The cache holds roughly ``capacity`` bytes. When it
    exceeds that, the most recently added half is evicted, because frequent words tend to be seen early.
    """

    def __init__(
        self,
        word_starts: Callable[[np.ndarray], np.ndarray],
        encode_words: Callable[[pa.Array], pa.Array],
        capacity: int = CAPACITY_BYTES,
    ) -> None:
        self._word_starts = word_starts
        self._encode_words = encode_words
        self._capacity = capacity
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return a list of token ids for each text. Texts must not be null."""
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = np.append(self._word_starts(data), True)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        dict_encoded = words.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(word_offsets.searchsorted(offsets)), ids.values
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > self._capacity:
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        # Use the batch's words as the build side and probe with the larger cache to keep the hash table small.
        batch_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )

        misses = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        new_ids = [
            self._encode_words(misses[rows])
            for rows in iter_slices(get_bytes_and_offsets(misses)[1], SLICE_BYTES)
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, misses]
        ), pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_indices)
