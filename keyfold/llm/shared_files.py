"""Array files that tasks write to the session's shared folder and workers map into memory.

Workers map files of a mounted file system where they lie. From other stores
(HDFS, object stores) a worker fetches a file once, into a temporary folder
that it removes when it ends.
"""

from __future__ import annotations

import functools
import os
import shutil
import tempfile
import urllib.parse
import uuid
import weakref

import numpy as np
from pyarrow import fs

#: Files that a worker keeps mapped. Tasks go through all files of a model again and again, so fewer than these would be
#: mapped anew each time; Linux allows 65,530 by default.
MAPPED = 1 << 15


def _place(uri: str) -> tuple[fs.FileSystem, str]:
    parts = urllib.parse.urlparse(uri)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), urllib.parse.unquote(parts.path)
    return fs.FileSystem.from_uri(uri)


def write_array(uri: str, values: np.ndarray) -> None:
    """Write a .npy file; readers see all of it or nothing, also if the task runs twice."""
    system, path = _place(uri)
    system.create_dir(os.path.dirname(path), recursive=True)
    part = f"{path}.{uuid.uuid4().hex}"
    with system.open_output_stream(part) as out:
        np.lib.format.write_array_header_2_0(out, np.lib.format.header_data_from_array_1_0(values))
        out.write(np.ascontiguousarray(values).data)
    system.move(part, path)


class _Fetched:
    def __init__(self) -> None:
        self.folder = tempfile.mkdtemp(prefix="keyfold-arrays-")
        weakref.finalize(self, shutil.rmtree, self.folder, ignore_errors=True)


_fetched = functools.cache(_Fetched)


@functools.lru_cache(MAPPED)
def map_array(uri: str) -> np.ndarray:
    system, path = _place(uri)
    if not isinstance(system, fs.LocalFileSystem):
        local = os.path.join(_fetched().folder, uuid.uuid4().hex)
        fs.copy_files(path, local, source_filesystem=system, destination_filesystem=fs.LocalFileSystem())
        path = local
    return np.load(path, mmap_mode="r").view(np.ndarray)  # plain arrays are sliced faster
