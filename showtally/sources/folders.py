"""Hadoop FileSystem helpers for individual files and directories, for when listing a whole table is too expensive."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession

# Spark's placeholder for a null value in a partition directory name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its URI as returned by ``DataFrame.inputFiles``."""
    fs, path = _get_fs_and_path(spark, spark._jvm.java.net.URI(uri))
    return fs.getFileStatus(path).getLen()


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether the location is an existing directory."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.isDirectory(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, path = _get_fs_and_path(spark, folder)
    if not fs.isDirectory(path):
        return []
    # Concatenate the paths in the JVM to avoid a Py4J round trip per entry.
    jvm_paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(path))
    child_paths = (
        spark._jvm.scala.Predef.genericWrapArray(jvm_paths).mkString("\n").splitlines()
    )
    return sorted(child_path.rpartition("/")[2] for child_path in child_paths)


def list_partitions(
    spark: SparkSession, table_path: str, partition_column: str
) -> dict[str, str | None]:
    """Map each partition directory of a table to its partition value as a string."""
    names = [
        name
        for name in list_names(spark, table_path)
        if name.startswith(f"{partition_column}=")
    ]
    return {f"{table_path}/{name}": parse_partition_value(name) for name in names}


def parse_partition_value(folder: str) -> str | None:
    """Return the value in a partition directory name as a string, or None for the null partition."""
    value = folder.rpartition("=")[2]
    return None if value == _NULL_PARTITION else value


def leave_marker(spark: SparkSession, file_path: str) -> None:
    """Create an empty marker file and its parent directories, unless it already exists."""
    fs, path = _get_fs_and_path(spark, file_path)
    fs.createNewFile(path)


def read_text(spark: SparkSession, file_path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, path = _get_fs_and_path(spark, file_path)
    with closing(fs.open(path)) as input_stream:
        return input_stream.readAllBytes().decode()


def try_create_folder_atomically(
    spark: SparkSession, folder: str, file_name: str, content: str
) -> bool:
    """Atomically create a directory containing one file, and return whether this writer won the race.

    Renaming a file could overwrite a concurrent writer's file. A directory renamed onto a non-empty one is moved
    inside it instead.
    """
    staging_dir = f"{folder}-{uuid.uuid4().hex}"
    fs, staging_file = _get_fs_and_path(spark, f"{staging_dir}/{file_name}")
    with closing(fs.create(staging_file)) as output_stream:
        output_stream.write(content.encode())
    fs.rename(staging_file.getParent(), _get_fs_and_path(spark, folder)[1])
    return read_text(spark, f"{folder}/{file_name}") == content


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, so that a catalog does not resolve it against its own warehouse directory."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def _get_fs_and_path(spark: SparkSession, location: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
