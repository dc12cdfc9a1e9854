"""Write and read single checksummed files of any size in bounded memory."""

from __future__ import annotations

import hashlib
import itertools
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs

_BUFFER_BYTES = 1 << 20


class StoredFile(NamedTuple):
    file_path: str
    sha256: str
    file_size_bytes: int


def write_sorted_files(
    files: fs.FileSystem, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[int, StoredFile]]:
    """Write one file per group of consecutive (key, path, bytes) rows with the same key, using the first row's path."""
    key_buffers = itertools.chain.from_iterable(map(_iter_key_buffers, batches))
    for key, group in itertools.groupby(key_buffers, lambda key_buffer: key_buffer[0]):
        _, path, first_chunk = next(group)
        yield key, write_once(
            files,
            path,
            itertools.chain([first_chunk], (content for _, _, content in group)),
        )


def write_once(
    files: fs.FileSystem, path: str, chunks: Iterable[bytes | pa.Buffer]
) -> StoredFile:
    """Write ``chunks`` to ``path``, or to a suffixed path if it already holds different content. Never overwrites.

    Data goes to a temporary file that is renamed only once complete, so failed tasks are safe to retry.
    """
    directory, (stem, suffix) = posixpath.dirname(path), posixpath.splitext(path)
    temp_path = f"{directory}/.{uuid.uuid4().hex}"
    digest = hashlib.sha256()
    size = 0
    files.create_dir(directory)
    with files.open_output_stream(temp_path, buffer_size=_BUFFER_BYTES) as stream:
        for chunk in chunks:
            digest.update(chunk)
            size += stream.write(chunk)
    for attempt in itertools.count():
        target = (
            f"{stem}.{digest.hexdigest()[:12]}-{attempt}{suffix}" if attempt else path
        )
        if files.get_file_info(target).type == fs.FileType.NotFound:
            files.move(temp_path, target)
        elif any(
            checksum == digest.hexdigest()
            for _, _, checksum in read_file_chunks(files, target, _BUFFER_BYTES)
        ):
            files.delete_file(temp_path)
        else:
            continue
        return StoredFile(target, digest.hexdigest(), size)


def read_file_chunks(
    files: fs.FileSystem, path: str, chunk_bytes: int
) -> Iterator[tuple[float, bytes, str | None]]:
    """Yield (start offset as a fraction of the file size, chunk, checksum), splitting the file at line boundaries.

    CSV files are never split inside quotes. Only the last chunk carries the file's SHA-256. A missing file is treated
    as empty.
    """
    info = files.get_file_info(path)
    digest = hashlib.sha256()
    buffer = b""
    offset = 0
    if info.is_file:
        with files.open_input_file(path) as stream:
            while data := stream.read(max(chunk_bytes, len(buffer))):
                end = buffer.rfind(b"\n") + 1
                while path.endswith(".csv") and buffer.count(b'"', 0, end) % 2:
                    end = buffer.rfind(b"\n", 0, buffer.rfind(b'"', 0, end)) + 1
                if end:
                    yield offset / info.size, buffer[:end], None
                digest.update(data)
                buffer, offset = buffer[end:] + data, offset + end
    yield offset / (info.size or 1), buffer, digest.hexdigest()


def _iter_key_buffers(
    batch: pa.RecordBatch,
) -> Iterator[tuple[int, str | None, pa.Buffer]]:
    """Yield (key, path, bytes) for each key in a batch, slicing the Arrow buffer instead of iterating over rows."""
    keys = batch.column(0).to_numpy()
    paths = batch.column(1)
    texts = batch.column(2).cast(pa.large_binary())
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :]
    for start, stop in itertools.pairwise(
        [0, *np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]
    ):
        yield int(keys[start]), paths[start].as_py(), content[
            offsets[start] : offsets[stop]
        ]
