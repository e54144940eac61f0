"""Binary files that tasks write to and read from shared storage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


@contextmanager
def writing(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Opens a new file in a folder of any store that Arrow knows, creating the folder."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    with store.open_output_stream(f"{path}/{name}", compression=None) as out:
        yield out


@contextmanager
def reading(path: str) -> Iterator[pa.NativeFile]:
    """Opens a file for reading at any position."""
    store, inner = fs.FileSystem.from_uri(path)
    with store.open_input_file(inner) as source:
        yield source


def file_size(path: str) -> int:
    store, inner = fs.FileSystem.from_uri(path)
    return store.get_file_info(inner).size
