"""Hadoop FileSystem utilities for operations that DataFrame readers and writers don't provide."""

from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark import SparkContext


def _get_fs_and_path(context: SparkContext, path: str):
    hadoop_path = context._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()), hadoop_path


def exists(context: SparkContext, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(context, path)
    return fs.exists(hadoop_path)


def list_names(context: SparkContext, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(context, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_qualified_uri(context: SparkContext, path: str) -> str:
    """Return the fully qualified, ASCII-encoded URI of an existing path, for use by other libraries."""
    fs, hadoop_path = _get_fs_and_path(context, path)
    if not fs.exists(hadoop_path):
        raise ValueError(f"There is nothing at {path}.")
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def create_marker(context: SparkContext, path: str, text: str = "") -> None:
    """Create a marker file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(context, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_marker(context: SparkContext, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(context, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_temporary_folder(context: SparkContext, path: str) -> str:
    """Create a new folder that is deleted on application exit, and return its fully qualified URI."""
    fs, hadoop_path = _get_fs_and_path(context, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


@contextmanager
def temporary_folder(context: SparkContext, path: str) -> Iterator[str]:
    """Create a new folder and delete it when the ``with`` block exits."""
    folder_uri = create_temporary_folder(context, path)
    try:
        yield folder_uri
    finally:
        fs, hadoop_path = _get_fs_and_path(context, folder_uri)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def rename(context: SparkContext, source: str, target: str) -> None:
    fs, source_path = _get_fs_and_path(context, source)
    if not fs.rename(source_path, _get_fs_and_path(context, target)[1]):
        raise OSError(f"Cannot rename {source} to {target}.")
