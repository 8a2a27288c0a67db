"""Binary file writes and byte-range reads from tasks, on any file system that PyArrow supports.

Each task attempt writes to a unique file name, and readers only open files listed in a manifest
that Spark commits. A lost executor may therefore leave an orphaned file, but it is never read.
"""

import posixpath
import uuid
from functools import lru_cache
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from ridetally.sources.small_files import SmallFiles

# Hadoop URI schemes mapped to their PyArrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def to_absolute_uri(spark: SparkSession, path: str) -> str:
    """Resolve a directory to a URI on its underlying file system that is the same on every node."""
    return SmallFiles(spark, path).real_folder()


def to_arrow_uri(uri: str) -> str:
    """Convert a URI from `to_absolute_uri` to the format that PyArrow expects."""
    scheme, is_remote, location = uri.partition("://")
    if not is_remote:
        return uri.removeprefix("file:")
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}://{quote(location, safe='/:@')}"


def unique_file_name(stem: str, suffix: str) -> str:
    """Generate a file name that is unique across task attempts."""
    return f"{stem}-{uuid.uuid4().hex}{suffix}"


def create(base_dir: str, name: str) -> pa.NativeFile:
    """Create a file and open it for writing."""
    fs, path = _resolve_path(base_dir, name)
    fs.create_dir(posixpath.dirname(path))
    return fs.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_file(base_dir: str, name: str) -> pa.NativeFile:
    """Open a file for sequential (`read`) and random-access (`read_at`) reads."""
    fs, path = _resolve_path(base_dir, name)
    return fs.open_input_file(path)


def _resolve_path(base_dir: str, name: str) -> tuple[FileSystem, str]:
    fs, path = _get_filesystem(base_dir)
    return fs, posixpath.join(path, name)


@lru_cache(maxsize=8)
def _get_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(to_arrow_uri(uri))
