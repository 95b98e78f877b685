"""Files that tasks write and read themselves, and the vocabulary files that they are sent."""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    if uri.startswith("file:"):
        return LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


@contextmanager
def new_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write under a hidden name, then rename. A lost or repeated task attempt never leaves half a file in sight."""
    file_system, path = _resolve_uri(folder)
    draft = f"{path}/.{name}.{uuid4().hex}"
    with file_system.open_output_stream(
        draft, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(draft, f"{path}/{name}")


def open_stream(uri: str) -> pa.NativeFile:
    """Read a file from its start, decompressing it if its name asks for that."""
    file_system, path = _resolve_uri(uri)
    return file_system.open_input_stream(path)


def open_seekable(uri: str) -> pa.NativeFile:
    file_system, path = _resolve_uri(uri)
    return file_system.open_input_file(path)


def get_vocabulary_path(name: str, folder: str | os.PathLike | None = None) -> Path:
    """A tokenizer's file in ``folder``, which defaults to the environment variable ``TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name
