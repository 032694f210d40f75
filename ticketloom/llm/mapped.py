"""Store flat arrays in Arrow IPC files that tasks memory-map instead of loading."""

import re
import uuid
from collections.abc import Iterator, Sequence
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs

from ticketloom.llm.arrays import to_lists


def _resolve_filesystem(url: str) -> tuple[fs.FileSystem, str]:
    if urlsplit(url).scheme in ("", "file"):
        return fs.LocalFileSystem(use_mmap=True), urlsplit(url).path
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", url))


def write_arrays(url: str, arrays: Sequence[np.ndarray]) -> None:
    """Write ``arrays`` to a file atomically. A retried task writes the same bytes."""
    batch = pa.record_batch(
        {
            str(i): to_lists(np.array([0, len(array)]), array)
            for i, array in enumerate(arrays)
        }
    )
    filesystem, path = _resolve_filesystem(url)
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path) as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write_batch(batch)
    filesystem.move(temp_path, path)


def map_arrays(url: str) -> Iterator[np.ndarray]:
    """Return the stored arrays in order. Local or mounted files are memory-mapped; others are read into memory."""
    filesystem, path = _resolve_filesystem(url)
    with filesystem.open_input_file(path) as file:
        return (
            column.values.to_numpy()
            for column in pa.ipc.open_file(file).get_batch(0).columns
        )
