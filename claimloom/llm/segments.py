"""Split texts into overlapping segments, so identical windows reach the same task without being shuffled individually.

A window's *anchor* is its minimizer (Roberts et al., 2004): the minimum hash of its short substrings. Identical
windows have the same anchor, and adjacent windows usually do too. A *segment* is the text of a run of windows anchored
on the same substring occurrence. The anchor has a different offset in each window, so a segment's windows are distinct.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

from claimloom.llm.batches import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    run_start_mask,
)
from claimloom.llm.hashing import SubstringHashes, mix

# Each hash is shifted left to store its position in the low bits, so ties resolve to the leftmost position.
_POSITION_BITS = 24
_LOCATION_DTYPE = np.dtype(
    [("anchor", "<u4"), ("doc_id", "<i8"), ("start", "<i4"), ("length", "<i4")]
)


@dataclass(frozen=True, eq=False)
class Segments:
    """A columnar batch of segments: document ids, start offsets within each document, binary texts and anchors."""

    doc_ids: np.ndarray
    starts: np.ndarray
    texts: pa.Array
    anchors: np.ndarray

    @classmethod
    def concat(cls, parts: Sequence["Segments"]) -> "Segments":
        return cls(
            np.concatenate([part.doc_ids for part in parts]),
            np.concatenate([part.starts for part in parts]),
            pa.concat_arrays([part.texts for part in parts]),
            np.concatenate([part.anchors for part in parts]),
        )

    def take(self, indices: np.ndarray) -> "Segments":
        return Segments(
            self.doc_ids[indices],
            self.starts[indices],
            self.texts.take(indices),
            self.anchors[indices],
        )

    def lengths(self) -> np.ndarray:
        return np.diff(get_bytes_and_offsets(self.texts)[1])

    def cut(self, window: int, anchor_bytes: int) -> "Segments":
        """Re-segment the windows using anchors of length ``anchor_bytes``. Each text must be at least a window long."""
        if not len(self.texts):
            return self
        data, offsets = get_bytes_and_offsets(self.texts)
        hashes = SubstringHashes(data).of_width(anchor_bytes)
        ranks = hashes << _POSITION_BITS | np.arange(len(hashes), dtype=np.uint64)
        anchor_positions = _sliding_minimum(ranks, window - anchor_bytes + 1) & (
            2**_POSITION_BITS - 1
        )
        is_boundary = run_start_mask(anchor_positions)
        is_boundary[offsets[:-1]] = True

        begins = np.flatnonzero(is_boundary)
        text_indices = np.searchsorted(offsets, begins, side="right") - 1
        ends = np.minimum(
            np.append(begins[1:], len(is_boundary)) + window - 1,
            offsets[text_indices + 1],
        )
        has_window = ends - begins >= window
        begins, ends, text_indices, raw = (
            begins[has_window],
            ends[has_window],
            text_indices[has_window],
            data.tobytes(),
        )
        texts = pa.array(
            [raw[begin:end] for begin, end in zip(begins.tolist(), ends.tolist())],
            pa.large_binary(),
        )
        starts = self.starts[text_indices] + begins - offsets[text_indices]
        return Segments(
            self.doc_ids[text_indices],
            starts,
            texts,
            mix(hashes[anchor_positions[begins]]),
        )

    def split_off_copies(self) -> tuple["Segments", "Segments"]:
        """Return the first occurrence of each text and its duplicates at later locations, both in corpus order."""
        order = np.lexsort([self.starts, self.doc_ids])
        text_codes = self.texts.dictionary_encode().indices.to_numpy()[order]
        earliest = order[np.unique(text_codes, return_index=True)[1]][text_codes]
        is_duplicate = (self.doc_ids[order] != self.doc_ids[earliest]) | (
            self.starts[order] != self.starts[earliest]
        )
        return self.take(order[order == earliest]), self.take(order[is_duplicate])

    def packed_places(self) -> bytes:
        """Serialize and compress everything but the texts for a shuffle. Anchors keep only their upper 32 bits."""
        locations = np.rec.fromarrays(
            [self.anchors >> 32, self.doc_ids, self.starts, self.lengths()],
            dtype=_LOCATION_DTYPE,
        )
        byte_planes = (
            np.frombuffer(locations.tobytes(), np.uint8)
            .reshape(-1, _LOCATION_DTYPE.itemsize)
            .T
        )
        return zstandard.compress(byte_planes.tobytes(), 1)

    def packed_texts(self) -> bytes:
        return zstandard.compress(get_bytes_and_offsets(self.texts)[0], 1)

    @classmethod
    def unpack(cls, packed_locations: bytes, packed_texts: bytes) -> "Segments":
        locations = unpack_locations(packed_locations)
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(locations["length"])),
            pa.py_buffer(zstandard.decompress(packed_texts)),
        ]
        texts = pa.Array.from_buffers(pa.large_binary(), len(locations), buffers)
        return cls(
            locations["doc_id"],
            locations["start"].astype(np.int64),
            texts,
            locations["anchor"],
        )


def unpack_locations(packed: bytes) -> np.ndarray:
    """Deserialize one record of ``anchor``, ``doc_id``, ``start`` and ``length`` per segment."""
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        _LOCATION_DTYPE.itemsize, -1
    )
    return np.frombuffer(byte_planes.T.tobytes(), _LOCATION_DTYPE)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
