"""Files in shared storage, as tasks reach them through Arrow's file systems."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


def open_file(uri: str) -> pa.NativeFile:
    """A file of which any range can be read."""
    files, path = _resolve_uri(uri)
    return files.open_input_file(path)


def map_or_read_file(uri: str) -> tuple[pa.Buffer, bool]:
    """A file's content, and whether it is memory-mapped; from an unmounted store it is fetched."""
    files, path = _resolve_uri(uri)
    is_mounted = isinstance(files, fs.LocalFileSystem)
    with pa.memory_map(path) if is_mounted else files.open_input_file(path) as file:
        return file.read_buffer(), is_mounted


@contextmanager
def new_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a file that appears whole or not at all, so that a task can safely be repeated."""
    files, path = _resolve_uri(folder)
    files.create_dir(path)
    draft = f"{path}/_draft-{uuid.uuid4().hex}"
    with files.open_output_stream(
        draft, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    files.move(draft, f"{path}/{name}")


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    path = re.sub("^file:(//)?", "", uri)
    return (
        (fs.LocalFileSystem(), path)
        if path.startswith("/")
        else fs.FileSystem.from_uri(uri)
    )
