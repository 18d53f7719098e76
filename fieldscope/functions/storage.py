"""Single files on shared storage, read and written by tasks: mounted folders, HDFS and object stores."""

from __future__ import annotations

import re

from pyarrow import fs


def storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path on it."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))


def read_file(path: str) -> bytes:
    files, at = storage(path)
    with files.open_input_stream(at) as stream:
        return stream.read()
