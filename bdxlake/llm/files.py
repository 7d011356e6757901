"""Binary files in the cluster's shared folder, written and read by executor tasks.

A task writes under a name of its own and reports it only when done. What a
lost or repeated task leaves behind is named by no one and never read.
"""

from __future__ import annotations

import uuid

from pyarrow import NativeFile
from pyarrow.fs import FileSystem


def create(folder: str, suffix: str) -> tuple[str, NativeFile]:
    """(path, open file) of a new, uniquely named file in `folder`, which is made if missing."""
    system, root = FileSystem.from_uri(folder)
    system.create_dir(root, recursive=True)
    path = f"{folder}/{uuid.uuid4().hex}{suffix}"
    # By default the stream would compress again whatever is named like a compressed file.
    return path, system.open_output_stream(FileSystem.from_uri(path)[1], compression=None)


def open_file(path: str) -> NativeFile:
    """A file open for reading at any position."""
    system, name = FileSystem.from_uri(path)
    return system.open_input_file(name)
