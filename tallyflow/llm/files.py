"""Files that tasks write and read themselves, on storage that all executors share."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path as Hadoop prints it: with its scheme, and nothing escaped."""
    return fs.FileSystem.from_uri(quote(path, safe="/:@"))


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random access. On a mounted file system it is memory-mapped."""
    system, name = _resolve_path(path)
    if isinstance(system, fs.LocalFileSystem):
        return pa.memory_map(name)
    return system.open_input_file(name)


@contextmanager
def creating(path: str) -> Iterator[pa.NativeFile]:
    """Write a hidden file that takes the name ``path`` once it is complete.

    A task that dies leaves nothing that readers see, and the task that repeats it starts afresh.
    All attempts must write the same content, because the first to finish counts.
    """
    system, name = _resolve_path(path)
    draft = f"{name.rpartition('/')[0]}/_attempt-{uuid.uuid4().hex}"
    with system.open_output_stream(
        draft, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    if system.get_file_info(name).type == fs.FileType.NotFound:
        system.move(draft, name)
    else:
        system.delete_file(draft)
