"""Binary shard format that stores the token ids of consecutive documents.

All fields are little-endian. The layout is: ``MAGIC`` (8 bytes); the document count and the count of trailing documents
with a null id (4 bytes each); each document's id (8 bytes) and token count (4 bytes); and finally all token ids,
encoded with :mod:`~claimloom.llm.direct_codes`.
"""

import re
import struct
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path, PurePosixPath

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from claimloom.llm import direct_codes

MAGIC = b"TOKDAC\x00\x01"
_HEADER = struct.Struct("<8sII")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4")])


def write_shard(
    path: str, doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray
) -> None:
    """Write one shard file. Null ``doc_ids`` must come last."""
    documents = np.rec.fromarrays(
        [doc_ids.fill_null(0).to_numpy(), lengths], dtype=_DOCUMENT_DTYPE
    )
    file_system, location = _resolve_filesystem(path)
    file_system.create_dir(str(PurePosixPath(location).parent))
    with file_system.open_output_stream(location, compression=None) as file:
        file.write(
            _HEADER.pack(MAGIC, len(documents), doc_ids.null_count)
            + documents.tobytes()
        )
        file.write(direct_codes.encode(token_ids))


class Shard:
    """Reader for an open shard file. ``tokens`` supports both random access by position and reading all token ids."""

    def __init__(self, read: direct_codes.ReadFn) -> None:
        self._read = read
        magic, self._n_documents, self._n_unnamed = _HEADER.unpack(
            read(0, _HEADER.size)
        )
        if magic != MAGIC:
            raise ValueError("not a token file")
        self.tokens = direct_codes.DirectCodes(
            read, _HEADER.size + self._n_documents * _DOCUMENT_DTYPE.itemsize
        )

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the document ids and their token counts."""
        table = np.frombuffer(
            self._read(_HEADER.size, self._n_documents * _DOCUMENT_DTYPE.itemsize),
            _DOCUMENT_DTYPE,
        )
        null_mask = np.arange(len(table)) >= len(table) - self._n_unnamed
        return pa.array(table["doc_id"].copy(), mask=null_mask), table["n_tokens"]


@contextmanager
def open_shard(path: str) -> Iterator[Shard]:
    """Open a shard for reading. Does not require Spark, so it can be used from a training loop."""
    file_system, location = _resolve_filesystem(path)
    with file_system.open_input_file(location) as file:

        def read(offset: int, size: int) -> bytes:
            data = file.read_at(size, offset)
            if len(data) < size:
                raise EOFError(f"{path} is cut short")
            return data

        yield Shard(read)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    has_scheme = re.match(r"\w+:/", path)
    return FileSystem.from_uri(
        re.sub("^s3a:", "s3:", path) if has_scheme else Path(path).resolve()
    )
