"""Direct file I/O from tasks, for formats that have no Spark data source.

Each task attempt writes to a unique file name and returns that name as a row. Spark commits the rows of only
one attempt per task to the directory's manifest, and readers open only the files listed there. Executor loss
or speculative execution can therefore leave orphaned files, but cannot produce incorrect results.
"""

import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext

MANIFEST = "manifest"


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(use_mmap=True), path.removeprefix(
            "file://"
        ).removeprefix("file:")
    return fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))


def task_attempt_file_name(suffix: str) -> str:
    """Return a file name that is unique to the current task attempt and sorts by partition id."""
    return (
        f"shard-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex[:12]}{suffix}"
    )


def create(path: str) -> pa.NativeFile:
    """Open a new file for writing."""
    file_system, fs_path = _resolve_filesystem(path)
    return file_system.open_output_stream(fs_path, compression=None, buffer_size=2**20)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads. Local files are memory-mapped."""
    file_system, fs_path = _resolve_filesystem(path)
    return file_system.open_input_file(fs_path)
