"""Directory operations and I/O for small JSON documents on the session's configured Hadoop file system."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def create(spark: SparkSession, path: str) -> None:
    """Create the directory ``path`` if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def create_temporary(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory in ``parent`` that is deleted when the application exits."""
    path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield a new, uniquely named directory in ``parent`` that is deleted when the context exits."""
    path = create_temporary(spark, parent, prefix)
    try:
        yield path
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def publish(spark: SparkSession, staging_path: str, path: str) -> None:
    """Rename a staged file or directory to its final path, so that it becomes visible to readers atomically."""
    fs, source = _get_fs_and_path(spark, staging_path)
    if not fs.rename(source, _get_fs_and_path(spark, path)[1]):
        raise OSError(f"Could not publish {staging_path} as {path}.")


def write_json_document(
    spark: SparkSession, path: str, document: dict[str, Any]
) -> None:
    """Write a JSON document to ``path``, overwriting any existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(document).encode())
    finally:
        stream.close()


def read_json_document(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a JSON document written by ``write_json_document``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(
            getattr(spark._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        )
    finally:
        stream.close()
