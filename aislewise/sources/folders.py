"""Utilities for small files on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


def unique_name(prefix: str) -> str:
    """Generate a unique directory name with the given prefix."""
    return f"{prefix}-{uuid.uuid4().hex}"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in a directory, or return an empty list if it does not exist."""
    fs, path = resolve_hadoop_path(spark, folder)
    return (
        [status.getPath().getName() for status in fs.listStatus(path)]
        if fs.exists(path)
        else []
    )


def read_text(spark: SparkSession, file: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, path = resolve_hadoop_path(spark, file)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_file(spark: SparkSession, file: str, content: bytes) -> None:
    """Create a small file atomically. Raise `FileExistsError` if it already exists."""
    fs, path = resolve_hadoop_path(spark, file)
    temp_path = path.suffix(unique_name(".draft"))
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(f"{file} was written by another run")
