"""File operations that PySpark doesn't expose, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, uri: str) -> int:
    """Return the size of a file in bytes, given its URI from `DataFrame.inputFiles`."""
    fs, hadoop_path = _locate(spark, getattr(spark._jvm, "java.net.URI")(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, hadoop_path = _locate(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(entry.getPath().getName() for entry in entries)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_bytes(spark: SparkSession, data: bytes, path: str) -> None:
    """Write a new file; an existing one is never overwritten."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(data)
    finally:
        stream.close()


def write_text_atomically(
    spark: SparkSession, text: str, draft: str, path: str
) -> None:
    """Write `text` to the temporary file `draft` and rename it to `path`, so readers never see a partial file."""
    fs, temp_path = _locate(spark, draft)
    _, target_path = _locate(spark, path)
    write_bytes(spark, text.encode(), draft)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder in `parent` and delete only that folder on exit."""
    path = f"{parent}/temporary-{uuid.uuid4().hex}"
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)
