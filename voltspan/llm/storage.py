"""Files that tasks write to, and read from, the cluster's shared storage."""

from __future__ import annotations

from pyarrow import fs


def shared_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path within it that ``uri`` names.

    Accepts the spellings Spark uses (``file:/x``, ``s3a://``) besides those
    pyarrow knows (``file:///x``, ``s3://``, ``hdfs://``, an absolute path).
    """
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = uri.removeprefix("file:")
    if uri.startswith("s3a://"):
        uri = "s3://" + uri.removeprefix("s3a://")
    return fs.FileSystem.from_uri(uri)


def create_file(uri: str):
    """An output stream to a new file, whose folder is created if needed."""
    store, path = shared_filesystem(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    return store.open_output_stream(path, compression=None)


def open_file(uri: str):
    """A seekable input file."""
    store, path = shared_filesystem(uri)
    return store.open_input_file(path)
