"""Binary files in the cluster's shared folder, written and read by tasks as streams."""

from __future__ import annotations

from pyarrow import NativeFile, fs


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    # Spark's name for S3 addresses is not known here.
    return fs.FileSystem.from_uri("s3://" + uri.removeprefix("s3a://") if uri.startswith("s3a://") else uri)


def create(uri: str) -> NativeFile:
    """Open a new file for writing, and make its folder if there is none."""
    store, path = _store(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    return store.open_output_stream(path, compression=None)


def read(uri: str) -> NativeFile:
    """Open a file for reading from its start."""
    store, path = _store(uri)
    return store.open_input_stream(path, compression=None)
