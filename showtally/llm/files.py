"""Helpers for streaming files between tasks and shared storage, for formats that have no Spark writer."""

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

MANIFEST_FILE = "manifest.parquet"


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Resolve a path to a fully qualified URI as Spark would, so tasks use the same location on every executor."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toUri()
        .toASCIIString()
    )


def create_output_folder(spark: SparkSession, path: str) -> str:
    """Create an output folder and return its URI. Raise ``FileExistsError`` if it exists and is not empty."""
    uri = resolve_uri(spark, path)
    filesystem, folder = fs.FileSystem.from_uri(uri)
    if filesystem.get_file_info(fs.FileSelector(folder, allow_not_found=True)):
        raise FileExistsError(f"{path} is not empty.")
    filesystem.create_dir(folder)
    return uri


@contextmanager
def publishing(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so a failed task can be retried safely."""
    filesystem, folder = fs.FileSystem.from_uri(folder_uri)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as sink:
        yield sink
    filesystem.move(temp_path, f"{folder}/{name}")


def open_file(uri: str, mapped: bool = False) -> pa.NativeFile:
    """Open a file for reading, memory-mapping it if ``mapped`` is set and it is on a locally mounted file system."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    return (
        pa.memory_map(path)
        if mapped and isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    )
