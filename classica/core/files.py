"""File access inside tasks through pyarrow's file systems (local, HDFS, S3, ...)."""

from __future__ import annotations


def arrow_fs(path: str):
    """(file system, inner path) for a plain path or a Hadoop-style URI such as file:/x or hdfs://h/x."""
    import pyarrow.fs as pafs

    if path.startswith("file:") and not path.startswith("file://"):
        path = "file://" + path[len("file:"):]
    elif "://" not in path:
        path = "file://" + path
    return pafs.FileSystem.from_uri(path)


def open_input(path: str):
    fs, inner = arrow_fs(path)
    return fs.open_input_file(inner)


def open_output(path: str):
    """A new output stream; parent folders are created as needed."""
    fs, inner = arrow_fs(path)
    fs.create_dir(inner.rsplit("/", 1)[0], recursive=True)
    return fs.open_output_stream(inner)
